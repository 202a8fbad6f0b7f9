"""Byte-level substring deduplication across documents using one suffix array per shard.

Suffixes that start with the same window are adjacent in the suffix array. Within each such group,
those in the document with the lowest ID are first occurrences and the rest are duplicates. See
``jobtide.llm.passages`` for sharding and ``jobtide.llm.suffix_sort`` for suffix array construction.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from jobtide.llm.anchors import WindowConfig
from jobtide.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    concat_ranges,
    to_byte_buffer,
)
from jobtide.llm.corpus import read_corpus_table, get_texts_by_id
from jobtide.llm.passages import SHARD_BYTES, compute_keep_mask, with_repeated_spans
from jobtide.llm.suffix_sort import SuffixSorter
from jobtide.llm.tasks import Columns, map_batches

WINDOW_BYTES = 50

RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept_bytes binary"


def remove_repeated_bytes(
    docs: DataFrame, width: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate byte sequences and return ``(doc_id, n_bytes, n_removed, spans, kept_bytes)`` per document.

    A UTF-8 byte is removed if it falls in a window of ``width`` bytes that also occurs in a document
    with a lower ID. Repeats within a single document are kept. ``spans`` holds the removed ranges.
    ``kept_bytes`` is binary because a span boundary may split a multi-byte character.

    Null and empty texts have no bytes, and nothing is removed from texts shorter than a window.
    Rows with a null ID are dropped, rows are deduplicated by ID, extra columns are ignored, and
    empty input yields an empty result. ``shard_bytes`` bounds memory and does not affect the result.
    """
    if width < 8:
        raise ValueError("a window needs at least eight bytes")
    config = WindowConfig(width, of_words=False, within_document=False)
    return map_batches(
        with_repeated_spans(get_texts_by_id(docs), config, _find_repeats, shard_bytes),
        _remove_spans,
        RESULT_SCHEMA,
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents. Return per-document counts and a hash of the kept bytes."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        digest,
    )


def _find_repeats(passages: pa.Array, doc_ids: np.ndarray, width: int) -> np.ndarray:
    data, offsets = to_byte_buffer(passages)
    lengths = np.diff(offsets)
    window_starts = concat_ranges(offsets[:-1], lengths - width + 1)
    doc_rank_by_byte = np.repeat(
        np.unique(doc_ids, return_inverse=True)[1].astype(np.int32), lengths
    )
    sorter = SuffixSorter(data)
    is_repeat = np.zeros(len(data), bool)
    for suffixes in sorter.buckets(window_starts):
        group_starts = np.flatnonzero(np.append(True, ~sorter.agree(suffixes, width)))
        doc_ranks = doc_rank_by_byte[suffixes]
        min_doc_ranks = np.repeat(
            np.minimum.reduceat(doc_ranks, group_starts),
            np.diff(group_starts, append=len(suffixes)),
        )
        is_repeat[suffixes] = doc_ranks > min_doc_ranks
    return is_repeat[window_starts]


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = to_byte_buffer(batch["text"])
    keep_mask, n_kept = compute_keep_mask(batch["spans"], offsets)
    n_bytes = np.diff(offsets)
    return (
        batch["doc_id"],
        n_bytes,
        n_bytes - n_kept,
        batch["spans"],
        to_binary_array(data[keep_mask], lengths_to_offsets(n_kept)),
    )
