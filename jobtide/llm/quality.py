"""Select documents that resemble a target corpus using importance resampling (DSIR).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to
their weights. See Xie, Santurkar, Ma and Liang, "Data selection for language models via
importance resampling", NeurIPS 2023.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, log, shiftrightunsigned, xxhash64

from jobtide.llm.arrays import (
    GOLDEN_RATIO_64,
    WORDS_AND_MARKS,
    offsets_to_segment_ids,
    split_tokens,
)
from jobtide.llm.corpus import (
    sample_by_id_hash,
    read_corpus_table,
    stored,
    get_texts_by_id,
)
from jobtide.llm.tasks import Columns, map_batches, map_partitions
from jobtide.operators.running import assign_range_blocks, with_preceding_aggregates

BUCKET_BITS = 13
NUM_BUCKETS = 1 << BUCKET_BITS
# Shrink the target counts towards the raw model by up to this many standard errors.
NOISE_MARGIN = 3
# Below this threshold, a document is over 1,000 times more likely under the raw model than the target model.
PLAUSIBLE_LOG_WEIGHT = -math.log(1_000)
MAX_TARGET_DOCUMENTS = 100_000


def compute_importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``(doc_id, log_weight)``, fitting the raw model on all of ``docs`` and the target model on all of ``target``."""
    texts = get_texts_by_id(docs)
    log_ratios = _compute_log_ratios(
        _count_ngrams(target.select("text").dropna()), _count_ngrams(texts)
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        unigrams, bigrams, offsets = _ngram_buckets(batch["text"])
        return batch["doc_id"], np.bincount(
            offsets_to_segment_ids(offsets),
            log_ratios[unigrams] + log_ratios[bigrams],
            len(batch),
        )

    return map_batches(texts, score_batch, "doc_id bigint, log_weight double")


def gumbel_top_k(weights: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Add ``draw``, the rank in a weighted sample without replacement, and flag the top ``size`` rows as ``kept``.

    The noise is derived from a hash of ``doc_id``, so task retries are deterministic. Ranking is
    range-partitioned because ``size`` may cover most of the corpus.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    sort_cols = ["arrival", "doc_id"]
    perturbed = weights.withColumn("arrival", log(-log(uniform)) - col("log_weight"))
    ranked = with_preceding_aggregates(
        assign_range_blocks(perturbed, sort_cols), [], sort_cols, sums={"draw": lit(1)}
    )
    return ranked.select(*weights.columns, "draw", (col("draw") < size).alias("kept"))


def resample(
    docs: DataFrame, target: DataFrame, size: int | None = None, seed: int = 0
) -> DataFrame:
    """Return ``(doc_id, log_weight, draw, kept)`` for every document, with ``size`` of them flagged as kept.

    ``size`` defaults to the number of documents at or above ``PLAUSIBLE_LOG_WEIGHT``, so this acts
    as a quality filter. Null or empty text has log weight 0, as does all text if the target is
    empty. Ties go to the lower ID. Rows with a null ID are dropped, rows are deduplicated by ID,
    extra columns are ignored, and empty input yields an empty result.
    """
    weights = stored(compute_importance_weights(docs, target), "weights")
    if size is None:
        size = weights.filter(col("log_weight") >= PLAUSIBLE_LOG_WEIGHT).count()
    return gumbel_top_k(weights, size, seed)


def select_target_corpus(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Return the documents whose ``quality`` label is 1, downsampled to at most ``max_documents``."""
    positive_ids = labels.filter(col("quality") == 1).select("doc_id").distinct()
    matched_ids = positive_ids.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    return docs.join(
        broadcast(sample_by_id_hash(matched_ids, max_documents)), "doc_id", "left_semi"
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by similarity to those labelled high quality, and flag a weighted sample as kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return resample(
        docs, select_target_corpus(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def _compute_log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    Without ``NOISE_MARGIN``, sampling noise from a small target would accumulate and reject every long document.
    """
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + NUM_BUCKETS)
    expected_counts = raw_probs * max(target_counts.sum(), 1)
    margin = NOISE_MARGIN * np.sqrt(expected_counts)
    smoothed_counts = np.clip(
        expected_counts, target_counts - margin, target_counts + margin
    )
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def _count_ngrams(texts: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in batches:
            unigrams, bigrams, _ = _ngram_buckets(batch["text"])
            counts += np.bincount(unigrams, minlength=NUM_BUCKETS) + np.bincount(
                bigrams, minlength=NUM_BUCKETS
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_partitions(
            texts.select("text"), count_partition, "bucket bigint, ngrams bigint"
        )
        .groupBy("bucket")
        .sum("ngrams")
    )
    buckets, ngram_counts = totals.toArrow().columns
    return np.bincount(buckets.to_numpy(), ngram_counts.to_numpy(), NUM_BUCKETS)


def _ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, along with the text offsets.

    Tokens are case-sensitive words and runs of punctuation. A token equal to the previous one is
    replaced by a sentinel, so consecutive repeats map to the same feature regardless of vocabulary.
    """
    tokens = split_tokens(texts, WORDS_AND_MARKS)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.append(np.uint64(0), values)
        shifted[tokens.offsets] = 0
        return shifted[:-1]

    unigrams = tokens.hashes()
    unigrams[unigrams == lag(unigrams)] = GOLDEN_RATIO_64
    bigrams = (lag(unigrams) * GOLDEN_RATIO_64 + unigrams) * GOLDEN_RATIO_64
    return (
        (unigrams >> 64 - BUCKET_BITS).view(np.int64),
        (bigrams >> 64 - BUCKET_BITS).view(np.int64),
        tokens.offsets,
    )
