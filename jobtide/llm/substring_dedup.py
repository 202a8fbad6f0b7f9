"""Word-level substring deduplication using one FM-index per shard.

Each shard's passages are streamed through its index. A window is a duplicate when its matching
statistic is at least the window width. Sharding is handled by ``jobtide.llm.passages``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from jobtide.llm.anchors import WindowConfig
from jobtide.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_tokens,
)
from jobtide.llm.corpus import read_corpus_table, get_texts_by_id
from jobtide.llm.fm_index import FMIndex
from jobtide.llm.passages import SHARD_BYTES, compute_keep_mask, with_repeated_spans
from jobtide.llm.tasks import Columns, map_batches

WINDOW_WORDS = 20
# Windows per vectorized search lane. Passages are split into overlapping lanes so long ones don't become stragglers.
LANE_WINDOWS = 45

RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept_text string"


def remove_repeated_words(
    docs: DataFrame, width: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove duplicate word sequences and return ``(doc_id, n_words, n_removed, spans, kept_text)`` per document.

    A word is removed if it falls in a window of ``width`` words that also occurs earlier, either in
    a document with a lower ID or in the same document. Words are split on ASCII whitespace and
    compared without normalisation. ``spans`` holds the removed ranges as word offsets, and
    ``kept_text`` joins the remaining words with single spaces.

    Null and empty texts have no words, and nothing is removed from texts shorter than a window.
    Rows with a null ID are dropped, rows are deduplicated by ID, extra columns are ignored, and
    empty input yields an empty result. ``shard_bytes`` bounds memory and does not affect the result.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    config = WindowConfig(width, of_words=True, within_document=True)
    return map_batches(
        with_repeated_spans(get_texts_by_id(docs), config, _find_repeats, shard_bytes),
        _remove_spans,
        RESULT_SCHEMA,
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the first occurrence of each 20-word passage. Return per-document counts and a hash of the kept text."""
    deduplicated = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def _find_repeats(passages: pa.Array, _doc_ids: np.ndarray, width: int) -> np.ndarray:
    words = split_tokens(passages)
    word_ids = np.insert(
        words.strings().dictionary_encode().indices.to_numpy().astype(np.int64) + 1,
        words.offsets[1:],
        0,
    )
    starts = words.offsets[:-1] + np.arange(len(passages))
    window_counts = np.diff(words.offsets) - width + 1

    lane_counts = -(-window_counts // LANE_WINDOWS)
    lane_starts = (
        np.repeat(starts, lane_counts)
        + concat_ranges(np.zeros_like(lane_counts), lane_counts) * LANE_WINDOWS
    )
    lane_ends = (
        np.minimum(
            lane_starts + LANE_WINDOWS, np.repeat(starts + window_counts, lane_counts)
        )
        + width
        - 1
    )
    match_lengths = FMIndex(word_ids, LANE_WINDOWS + width - 1).matching_statistics(
        word_ids, lane_starts, lane_ends
    )
    return match_lengths[concat_ranges(starts, window_counts)] >= width


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = split_tokens(batch["text"])
    keep_mask, n_kept = compute_keep_mask(batch["spans"], words.offsets)
    kept_words = (
        words._replace(starts=words.starts[keep_mask], ends=words.ends[keep_mask])
        .strings()
        .cast(pa.binary())
    )
    n_words = np.diff(words.offsets)
    return (
        batch["doc_id"],
        n_words,
        n_words - n_kept,
        batch["spans"],
        pc.binary_join(to_list_array(kept_words, lengths_to_offsets(n_kept)), b" "),
    )
