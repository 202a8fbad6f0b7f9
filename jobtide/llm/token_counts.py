"""Count tokens per document, tokenizing each distinct pre-token only once.

A corpus has hundreds of times fewer distinct pre-tokens than occurrences. The token count of each
pre-token is joined to the per-document frequencies and summed, so token ids are never stored.
Frequent pre-tokens would be hot keys in that join, so they are joined map-side against a
size-bounded broadcast. Only rare pre-tokens are shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    inline_outer,
    octet_length,
    zeroifnull,
)

from jobtide.llm.arrays import to_list_array, offsets_to_segment_ids
from jobtide.llm.corpus import read_corpus_table, stored, get_texts_by_id
from jobtide.llm.pre_tokens import get_added_tokens, split_pre_tokens
from jobtide.llm.tasks import Columns, map_batches
from jobtide.llm.tokenizer_files import (
    load_tokenizer,
    broadcast_tokenizer,
    resolve_tokenizer_path,
)
from jobtide.operators.joins import find_hot_keys, salted_join

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

# Broadcast limits: the number of pre-tokens, and the size of each in bytes.
MAX_COMMON_PRE_TOKENS = 500_000
MAX_COMMON_BYTES = 32
BATCH_BYTES = 3 << 20

FREQUENCY_SCHEMA = "doc_id bigint, n_bytes bigint, common bigint, rare array<struct<pre_token: binary, uses: bigint>>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` using a byte-level BPE tokenizer, without BOS or EOS tokens.

    A special token appearing in a text counts as one token. Null or empty texts have zero tokens,
    and texts are never truncated. Rows with a null id are dropped, rows are deduplicated by id,
    extra columns are ignored, and empty input returns an empty result.
    """
    texts = get_texts_by_id(docs)
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    added_tokens = get_added_tokens(tokenizer_bc.value)
    vocabulary = stored(
        _build_vocabulary(texts, tokenizer_bc, added_tokens), "pre-tokens"
    )
    is_short = octet_length("pre_token") <= MAX_COMMON_BYTES
    is_common = is_short & (
        col("total") > _find_frequency_cutoff(vocabulary.filter(is_short), max_common)
    )
    common_bc = docs.sparkSession.sparkContext.broadcast(
        vocabulary.filter(is_common).drop("total").toArrow()
    )

    frequencies = map_batches(
        texts,
        lambda batch: _count_pre_tokens(batch, added_tokens, common_bc.value),
        FREQUENCY_SCHEMA,
        batch_bytes=BATCH_BYTES,
    )
    # Give each document without rare pre-tokens a unique join key to avoid skew on null.
    occurrences = frequencies.select(
        "doc_id", "n_bytes", "common", inline_outer("rare")
    ).withColumn(
        "pre_token", coalesce("pre_token", col("doc_id").cast("string").cast("binary"))
    )
    rare = vocabulary.filter(~is_common)
    joined = salted_join(
        occurrences,
        rare.drop("total"),
        find_hot_keys(rare, ["pre_token"], "total"),
        "doc_id",
        "left",
    )
    n_tokens = F.max("common") + zeroifnull(F.sum(col("uses") * col("pieces")))
    return joined.groupBy("doc_id").agg(
        F.max("n_bytes").alias("n_bytes"), n_tokens.alias("n_tokens")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 1,024-token context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def _build_vocabulary(
    texts: DataFrame, tokenizer_bc: Broadcast, added_tokens: list[str]
) -> DataFrame:
    """Return ``(pre_token, total, pieces)``: each distinct pre-token with its frequency and token count."""

    def count_occurrences(batch: pa.RecordBatch) -> Columns:
        return pc.value_counts(
            split_pre_tokens(batch["text"], added_tokens)[0]
        ).flatten()

    def count_pieces(batch: pa.RecordBatch) -> Columns:
        strings = batch["pre_token"].cast(pa.string()).to_pylist()
        encodings = load_tokenizer(tokenizer_bc.value).encode_batch_fast(
            strings, add_special_tokens=False
        )
        return *batch.columns, list(map(len, encodings))

    counts = map_batches(
        texts.select("text"),
        count_occurrences,
        "pre_token binary, uses bigint",
        batch_bytes=BATCH_BYTES,
    )
    totals = counts.groupBy("pre_token").agg(F.sum("uses").alias("total"))
    return map_batches(
        totals,
        count_pieces,
        "pre_token binary, total bigint, pieces bigint",
        "pre_token",
    )


def _find_frequency_cutoff(vocabulary: DataFrame, max_common: int) -> int:
    """Return the lowest frequency exceeded by at most ``max_common`` pre-tokens, using the top of the histogram."""
    top_bins = (
        vocabulary.groupBy("total")
        .count()
        .orderBy(desc("total"))
        .limit(max_common + 1)
        .toArrow()
    )
    return int(
        top_bins["total"]
        .to_numpy()[np.cumsum(top_bins["count"].to_numpy()) > max_common]
        .max(initial=0)
    )


def _count_pre_tokens(
    batch: pa.RecordBatch, added_tokens: list[str], common: pa.Table
) -> Columns:
    """Return each document's token count for common pre-tokens and its frequency of each rare pre-token."""
    pre_tokens, offsets = split_pre_tokens(batch["text"], added_tokens)
    encoded = pre_tokens.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary())
    pairs, counts = np.unique(
        offsets_to_segment_ids(offsets) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    row_indices = pairs >> 32
    codes = pairs & 0xFFFFFFFF

    # Hash the batch's pre-tokens, the smaller side. Unmatched common pre-tokens go to a trailing sentinel slot.
    pieces_by_code = np.full(len(distinct) + 1, -1)
    pieces_by_code[
        pc.index_in(common["pre_token"], distinct).fill_null(-1).to_numpy()
    ] = common["pieces"].to_numpy()
    pieces = pieces_by_code[codes]
    rare = np.flatnonzero(pieces < 0)
    rare_counts = pa.StructArray.from_arrays(
        [distinct.take(codes[rare]), pa.array(counts[rare])], ["pre_token", "uses"]
    )
    return (
        batch["doc_id"],
        pc.binary_length(batch["text"]),
        np.bincount(row_indices, counts * np.maximum(pieces, 0), len(batch)).astype(
            np.int64
        ),
        to_list_array(
            rare_counts, np.searchsorted(row_indices[rare], np.arange(len(batch) + 1))
        ),
    )
