"""Score documents for toxicity and identify offending sentences, using only document-level labels.

The model (see ``jobtide.llm.noisy_or``) is trained on a bounded sample of the labelled documents.
Feature selection and featurization run on the executors, so no text leaves the cluster.
Scoring is a single scan of all texts, with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    get,
    log,
    octet_length,
    size,
    when,
)

from jobtide.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_binary_array,
    find_runs,
    to_byte_buffer,
)
from jobtide.llm.corpus import (
    sample_by_id_hash,
    read_corpus_table,
    stored,
    get_texts_by_id,
)
from jobtide.llm.noisy_or import Bags, NoisyOr, find_sentence_boundaries
from jobtide.llm.tasks import Columns, map_batches, map_partitions

THRESHOLD = 0.7
SENTENCE_THRESHOLD = 0.5
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_BYTES = 24 << 20

# A feature must appear in this many toxic documents and be strongly overrepresented in them (G-test).
MIN_DOCUMENT_FREQUENCY = 2
MIN_EVIDENCE = 12.0

SCORE_SCHEMA = "doc_id bigint, score double, offending array<struct<sentence: bigint, score: double, text: string>>"


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> NoisyOr:
    """Fit the model to ``labels(doc_id, toxic)`` using a random sample stratified by class.

    Each class contributes at most ``max_documents`` untruncated texts totalling at most ``max_bytes``.
    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. Unless both classes
    are present, no word contributes to a sentence's score.
    """
    texts = get_texts_by_id(docs)
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sizes = texts.select("doc_id", octet_length("text").alias("size")).filter(
        col("size") <= max_bytes
    )
    sizes = stored(sizes.join(valid_labels, "doc_id"), "labelled")

    class_samples = []
    for label in (0, 1):
        candidates = sample_by_id_hash(
            sizes.filter(col("toxic") == label), max_documents
        ).toArrow()
        class_samples.append(
            candidates.filter(np.cumsum(candidates["size"].to_numpy()) <= max_bytes)
        )
    sampled_labels = docs.sparkSession.createDataFrame(
        pa.concat_tables(class_samples), sizes.schema
    )
    sample = stored(texts.join(broadcast(sampled_labels), "doc_id"), "sample")
    features = _select_features(sample, *map(len, class_samples))
    return NoisyOr.fit(
        features, _featurize_sentences(sample, features).toArrow().sort_by("doc_id")
    )


def score_toxicity(
    docs: DataFrame, model: NoisyOr, sentence_threshold: float = SENTENCE_THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, offending)``, where ``score`` is the noisy-OR of the sentence scores.

    ``offending`` holds the zero-based index, score and text of each sentence at or above the threshold.
    Texts that are null, empty or contain no words score 0. Rows with a null id are dropped, rows are
    deduplicated by id, extra columns are ignored, and empty input returns an empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        table = model_bc.value.table()
        for batch in batches:
            bags = Bags.of(batch["text"])
            hazards = model_bc.value.hazards(bags, table)
            scores = 1 - np.exp(-np.bincount(bags.document, hazards, bags.documents))
            yield batch["doc_id"], scores, _extract_offending_sentences(
                batch["text"], 1 - np.exp(-hazards), sentence_threshold
            )

    return map_partitions(get_texts_by_id(docs), score_partition, SCORE_SCHEMA)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    return score_toxicity(
        docs, train_toxicity(docs, labels.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("offending").alias("n_offending"),
        get("offending", 0)["text"].alias("first_offending"),
    )


def _select_features(sample: DataFrame, n_clean: int, n_toxic: int) -> np.ndarray:
    """Select features that are overrepresented in toxic documents, using a G-test.

    Dropping the rest prevents overfitting to rare words in the few toxic documents.
    """

    def count_documents(batch: pa.RecordBatch) -> Columns:
        bags = Bags.of(batch["text"])
        pairs = np.sort(bags.features << 32 | bags.document[bags.sentence], axis=None)
        pairs = pairs[find_runs(pairs)[0]]
        starts, doc_counts = find_runs(pairs >> 32)
        return (
            pairs[starts] >> 32,
            doc_counts,
            np.add.reduceat(batch["toxic"].to_numpy()[pairs & 0xFFFFFFFF], starts),
        )

    counts = map_batches(
        sample, count_documents, "feature bigint, documents bigint, toxic bigint"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    doc_freq = col("documents")
    toxic_freq = col("toxic")
    n_docs = n_clean + n_toxic
    cells = [
        (observed, marginal * class_size / n_docs)
        for class_size, class_freq in (
            (n_toxic, toxic_freq),
            (n_clean, doc_freq - toxic_freq),
        )
        for observed, marginal in (
            (class_freq, doc_freq),
            (class_size - class_freq, n_docs - doc_freq),
        )
    ]
    g_stat = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    is_overrepresented = (toxic_freq >= MIN_DOCUMENT_FREQUENCY) & (
        toxic_freq * n_docs > doc_freq * n_toxic
    )
    return np.sort(
        totals.filter(is_overrepresented & (g_stat >= MIN_EVIDENCE))
        .select("feature")
        .toArrow()[0]
        .to_numpy()
    )


def _featurize_sentences(sample: DataFrame, features: np.ndarray) -> DataFrame:
    """Return one row per sentence with a selected feature, plus one per document for its remaining sentences."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        bags = Bags.of(batch["text"])
        word_indices, feature_types = np.nonzero(
            np.isin(bags.features, features, kind="table").T
        )
        starts, sizes = find_runs(bags.sentence[word_indices])
        matched_docs = bags.document[bags.sentence[word_indices[starts]]]
        n_unmatched = np.bincount(
            bags.document[bags.wordy()], None, len(batch)
        ) - np.bincount(matched_docs, None, len(batch))
        labelled = batch.select(["doc_id", "toxic"]).take(
            np.append(matched_docs, np.arange(len(batch)))
        )
        feature_indices = np.searchsorted(
            features, bags.features[feature_types, word_indices]
        )
        repeats = np.append(np.ones_like(matched_docs), n_unmatched)
        offsets = lengths_to_offsets(np.pad(sizes, (0, len(batch))))
        return *labelled.columns, repeats, to_list_array(feature_indices, offsets)

    return map_batches(
        sample,
        featurize_batch,
        "doc_id bigint, toxic int, repeats int, columns array<int>",
    )


def _extract_offending_sentences(
    texts: pa.Array, scores: np.ndarray, threshold: float
) -> pa.Array:
    boundaries, offsets = find_sentence_boundaries(texts)
    flagged = np.flatnonzero(scores >= threshold)
    indices_in_doc = flagged - offsets[np.searchsorted(offsets, flagged, "right") - 1]
    sentences = (
        to_binary_array(to_byte_buffer(texts)[0], boundaries)
        .take(flagged)
        .cast(pa.string())
    )
    entries = pa.StructArray.from_arrays(
        [indices_in_doc, scores[flagged], sentences], ["sentence", "score", "text"]
    )
    return to_list_array(entries, np.searchsorted(flagged, offsets))
