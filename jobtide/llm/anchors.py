"""Assign partition keys to the sliding windows of a corpus so that identical windows are co-located.

A window's anchor is its minimizer: the smallest hash among its n-grams. Identical windows have the
same anchor, and adjacent windows usually share one, so far fewer anchors than windows are shuffled.
A window with a unique anchor cannot be a duplicate and needs no partition key. For the others, the
key (the ``home`` column) identifies the corpus segment where the anchor first occurs. All windows
of a duplicated passage therefore get the same key, and the passage can be shuffled as a single span.

See Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003. Hash collisions only add candidates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    min_by,
    octet_length,
    pmod,
    xxhash64,
)

from jobtide.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    find_runs,
    split_tokens,
    stable_argsort,
    to_byte_buffer,
)
from jobtide.llm.tasks import Columns, map_groups, map_partitions

# A run covers windows [start, start + count) of a document. Its key is initially the anchor, then the partition key.
RUN_DTYPE = np.dtype(
    [("key", "u4"), ("doc_id", "i8"), ("start", "i4"), ("count", "u2"), ("state", "u1")]
)
PLAIN, RECURRING, SETTLED = range(3)

MAX_RUN_LENGTH = 65_535
WINDOWS_PER_PARTITION_KEY = 8_192
TEXT_BYTES_PER_BUCKET = 4 << 20
MIN_BUCKETS = 64
RUNS_PER_FLUSH = 400_000

# Hot anchors are detected in a sample and take their partition keys from it, to avoid skewed buckets.
SAMPLE_ONE_IN = 256
HOT_ANCHOR_RUNS = 16_384
MAX_HOT_ANCHORS = 500_000


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings: ``width`` in words or bytes, and whether duplicates within a document count."""

    width: int
    of_words: bool
    within_document: bool

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of word hashes or bytes, and the offset of each text in it."""
        if not self.of_words:
            return to_byte_buffer(texts)
        words = split_tokens(texts)
        return words.hashes(), words.offsets


def assign_partition_keys(
    texts: DataFrame, windows: WindowConfig, hot_threshold: int = HOT_ANCHOR_RUNS
) -> DataFrame:
    """Return runs of windows that share a partition key, as ``(doc_id, start, count, home)``.

    The runs cover every duplicated window. Anchors are serialized into one binary value per bucket
    for the shuffles, since one row per anchor would take several times the size of the corpus.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(total_bytes // TEXT_BYTES_PER_BUCKET, MIN_BUCKETS)
    hot_anchors = _broadcast_hot_anchors(texts, windows, hot_threshold)

    def bucket_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for anchors, runs in _coalesce_chunks(
            chunk for batch in batches for chunk in _iter_anchor_runs(batch, windows)
        ):
            _salt_hot_anchors(anchors, runs, *hot_anchors.value)
            yield _serialize_runs(runs, (anchors >> 32) % num_buckets)

    def bucket_by_document(batch: pa.RecordBatch) -> Columns:
        buckets = (
            batch.slice(start, size)
            for start, size in zip(*find_runs(batch["bucket"].to_numpy()))
        )
        candidates = np.concatenate(
            [
                _key_by_first_occurrence(
                    _deserialize_runs(bucket), windows.within_document
                )
                for bucket in buckets
            ]
        )
        return _serialize_runs(candidates, mix64(candidates["doc_id"]) % num_buckets)

    bucket_schema = "bucket bigint, runs binary"
    keyed_runs = map_groups(
        map_partitions(texts, bucket_by_anchor, bucket_schema),
        ["bucket"],
        bucket_by_document,
        bucket_schema,
        "runs",
    )
    return map_groups(
        keyed_runs,
        ["bucket"],
        _merge_runs,
        "doc_id bigint, start int, count int, home bigint",
        "runs",
    )


def _iter_anchor_runs(
    batch: pa.RecordBatch, windows: WindowConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(anchors, runs)`` chunks for a batch, where a run covers consecutive windows with the same anchor."""
    symbols, offsets = windows.symbols(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    width = windows.width
    log2_ngram_size = max(2 * width // 3, 1).bit_length() - 1
    multipliers = mix64(np.arange(1, log2_ngram_size + 1)) | 1
    ngrams_per_window = width - (1 << log2_ngram_size) + 1
    boundaries = np.concatenate([offsets, offsets - width + 1])

    for chunk_start in range(0, len(symbols) - width + 1, MAX_RUN_LENGTH):
        hashes = symbols[chunk_start : chunk_start + MAX_RUN_LENGTH + width - 1].astype(
            np.uint64
        )
        for level, multiplier in enumerate(multipliers):
            hashes = hashes[: -(1 << level)] * multiplier + hashes[1 << level :]
        hashes *= GOLDEN_RATIO_64
        minimizers, span = hashes, 1
        while step := min(span, ngrams_per_window - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step

        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_run_start[
            boundaries[
                (boundaries >= chunk_start)
                & (boundaries < chunk_start + len(is_run_start))
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        row_indices = np.searchsorted(offsets, run_starts + chunk_start, "right") - 1
        anchors = mix64(minimizers[run_starts])
        runs = np.zeros(len(run_starts), RUN_DTYPE)
        runs["key"], runs["doc_id"] = anchors, doc_ids[row_indices]
        runs["start"], runs["count"] = run_starts + chunk_start - offsets[
            row_indices
        ], np.diff(run_starts, append=len(is_run_start))
        if windows.within_document:
            repeat_positions = np.flatnonzero(
                (hashes[ngrams_per_window - 1 :] == minimizers) & ~is_run_start
            )
            runs["state"][np.searchsorted(run_starts, repeat_positions) - 1] = RECURRING
        valid_indices = np.flatnonzero(
            run_starts + chunk_start + width <= offsets[row_indices + 1]
        )
        yield anchors[valid_indices], runs.take(valid_indices)


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    buffer, num_runs = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (num_runs := num_runs + len(chunk[0])) >= RUNS_PER_FLUSH:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, num_runs = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _broadcast_hot_anchors(
    texts: DataFrame, windows: WindowConfig, hot_threshold: int
) -> Broadcast:
    """Broadcast the sorted hot anchors and their partition keys. These affect load balancing, never the result."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for anchors, runs in _iter_anchor_runs(batch, windows):
                yield anchors.view(np.int64), runs[
                    "doc_id"
                ].copy(), _compute_partition_key(runs["doc_id"], runs["start"])

    sampling_factor = min(SAMPLE_ONE_IN, hot_threshold)
    sample = texts.filter(pmod(xxhash64("doc_id"), lit(sampling_factor)) == 0)
    sampled_anchors = map_partitions(
        sample, extract_anchors, "anchor bigint, doc_id bigint, home bigint"
    )
    anchor_counts = sampled_anchors.groupBy("anchor").agg(
        count("*").alias("runs"), min_by("home", "doc_id").alias("home")
    )
    hot_anchors = (
        anchor_counts.filter(col("runs") * sampling_factor >= hot_threshold)
        .orderBy(desc("runs"))
        .limit(MAX_HOT_ANCHORS)
    )
    table = hot_anchors.toArrow().sort_by("anchor")
    return texts.sparkSession.sparkContext.broadcast(
        (table["anchor"].to_numpy(), table["home"].to_numpy())
    )


def _salt_hot_anchors(
    anchors: np.ndarray,
    runs: np.ndarray,
    hot_anchors: np.ndarray,
    hot_partition_keys: np.ndarray,
) -> None:
    """Assign partition keys to runs with hot anchors, and salt the anchors in place to spread them across buckets."""
    if len(hot_anchors):
        lookup_indices = np.searchsorted(hot_anchors[:-1], anchors.view(np.int64))
        hot_indices = np.flatnonzero(
            hot_anchors[lookup_indices] == anchors.view(np.int64)
        )
        runs["key"][hot_indices], runs["state"][hot_indices] = (
            hot_partition_keys[lookup_indices[hot_indices]],
            SETTLED,
        )
        anchors[hot_indices] ^= mix64(runs["doc_id"][hot_indices])


def _compute_partition_key(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return (
        mix64(doc_ids).view(np.int64) + starts // WINDOWS_PER_PARTITION_KEY
    ) & 0xFFFFFFFF


def _key_by_first_occurrence(runs: np.ndarray, within_document: bool) -> np.ndarray:
    """Return the runs with a repeated anchor, keyed by its first occurrence. ``SETTLED`` runs pass through."""
    is_assigned = runs["state"] == SETTLED
    unassigned_indices = np.flatnonzero(~is_assigned)
    order = unassigned_indices[stable_argsort(runs["key"][unassigned_indices])]
    _, group_sizes = find_runs(runs["key"][order])
    candidates = runs.take(
        order[
            np.repeat(group_sizes > 1, group_sizes)
            | (runs["state"][order] == RECURRING)
        ]
    )

    group_starts, group_sizes = find_runs(candidates["key"])
    doc_ids = candidates["doc_id"].copy()
    min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
    first_doc_starts = np.where(
        doc_ids == np.repeat(min_doc_ids, group_sizes),
        candidates["start"],
        np.iinfo(np.int32).max,
    )
    candidates["key"] = np.repeat(
        _compute_partition_key(
            min_doc_ids, np.minimum.reduceat(first_doc_starts, group_starts)
        ),
        group_sizes,
    )
    keep_mask = within_document | (
        np.maximum.reduceat(doc_ids, group_starts) > min_doc_ids
    )
    return np.concatenate(
        [
            candidates.compress(np.repeat(keep_mask, group_sizes)),
            runs.compress(is_assigned),
        ]
    )


def _merge_runs(batch: pa.RecordBatch) -> Columns:
    """Merge contiguous runs with the same partition key, up to a bounded length."""
    runs = _deserialize_runs(batch)
    runs = runs.take(np.lexsort([runs["start"], runs["doc_id"]]))
    counts = runs["count"].astype(np.int64)
    cumulative_gaps = runs["start"] - (np.cumsum(counts) - counts)
    group_starts, _ = find_runs(
        runs["doc_id"],
        runs["key"],
        cumulative_gaps,
        runs["start"] // WINDOWS_PER_PARTITION_KEY,
    )
    return (
        runs["doc_id"][group_starts],
        runs["start"][group_starts],
        np.add.reduceat(counts, group_starts),
        runs["key"][group_starts],
    )


def _serialize_runs(runs: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    """Serialize runs into one binary value per bucket, transposed into byte planes for better compression."""
    order = stable_argsort(bucket_ids)
    starts, sizes = find_runs(bucket_ids[order])
    byte_matrix = runs.take(order).view(np.uint8).reshape(-1, RUN_DTYPE.itemsize)
    payloads = [
        byte_matrix[start : start + size].T.tobytes()
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return bucket_ids[order[starts]], payloads


def _deserialize_runs(batch: pa.RecordBatch) -> np.ndarray:
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(RUN_DTYPE.itemsize, -1)
        for payload in batch["runs"].to_pylist()
    ]
    return np.ascontiguousarray(np.hstack(byte_planes).T).view(RUN_DTYPE).ravel()
