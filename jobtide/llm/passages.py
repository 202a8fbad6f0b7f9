"""Partition a corpus into shards that can be searched independently without missing duplicates.

Naive sharding would require comparing every pair of shards. Instead, candidate passages are
partitioned by the ``home`` key (see ``jobtide.llm.anchors``), so all occurrences of a window land in
the same shard and the work scales linearly with the corpus. The index then finds the actual duplicates.

A skewed key that is too large for one shard is salted into slices. The first pass resolves duplicates
within each slice. The first occurrence of each window in a slice is then repartitioned by its text
and indexed in a second pass.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from jobtide.llm.anchors import WindowConfig, assign_partition_keys
from jobtide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_runs,
    split_tokens,
    to_byte_buffer,
)
from jobtide.llm.corpus import stored
from jobtide.llm.tasks import Columns, map_batches, map_groups
from jobtide.operators.joins import lookup_join

SHARD_BYTES = 2 << 20
# Estimates used only for sizing: bytes per word (including its space) and per run of windows.
BYTES_PER_WORD = 7
BYTES_PER_RUN = 128

# Takes a shard's passages in corpus order, their document IDs and the window width.
# Returns a duplicate flag for each window of each passage.
RepeatFinder = Callable[[pa.Array, np.ndarray, int], np.ndarray]

PASSAGE_SCHEMA = (
    "doc_id bigint, start int, count int, slice bigint, sliced boolean, text binary"
)
SEARCH_RESULT_SCHEMA = "doc_id bigint, start int, count int, text binary"


def with_repeated_spans(
    texts: DataFrame,
    windows: WindowConfig,
    index: RepeatFinder,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``spans``: the sorted, maximal ``(start, end)`` ranges covered by repeated windows, in words or bytes."""
    search = partial(
        map_groups,
        order=["slice"],
        function=partial(_search_shard, windows=windows, index=index),
        schema=SEARCH_RESULT_SCHEMA,
        batch_bytes=shard_bytes,
    )
    keyed_runs = stored(
        assign_partition_keys(texts, windows, shard_bytes // BYTES_PER_RUN + 1), "homes"
    )
    runs_by_doc = (
        _split_skewed_keys(keyed_runs, windows, shard_bytes)
        .groupBy("doc_id")
        .agg(collect_list("run").alias("runs"))
    )
    passages = map_batches(
        texts.join(runs_by_doc.hint("shuffle_hash"), "doc_id"),
        partial(_extract_passages, windows=windows),
        PASSAGE_SCHEMA,
    )
    first_pass = stored(search(passages), "verdicts")

    unresolved = first_pass.filter(col("text").isNotNull())
    second_pass = search(
        unresolved.withColumns({"slice": xxhash64("text"), "sliced": lit(False)})
    )
    spans = _merge_spans(
        first_pass.filter(col("text").isNull()).union(second_pass), windows.width
    )
    return texts.join(spans.hint("shuffle_hash"), "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )


def compute_keep_mask(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the words or bytes outside ``spans``, and their count for each text delimited by ``offsets``."""
    rows = offsets_to_segment_ids(lengths_to_offsets(spans.value_lengths().to_numpy()))
    starts, ends = (
        column.to_numpy() + offsets[rows] for column in spans.flatten().flatten()
    )
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
    )
    n_removed = np.bincount(rows, ends - starts, len(spans)).astype(np.int64)
    return (
        np.repeat(np.arange(len(lengths)) % 2 == 0, lengths),
        np.diff(offsets) - n_removed,
    )


def _split_skewed_keys(
    keyed_runs: DataFrame, windows: WindowConfig, shard_bytes: int
) -> DataFrame:
    estimated_bytes = F.sum(col("count") + windows.width - 1) * (
        BYTES_PER_WORD if windows.of_words else 1
    )
    slice_counts = keyed_runs.groupBy("home").agg(
        ceil(estimated_bytes / shard_bytes).alias("slices")
    )
    joined = lookup_join(
        keyed_runs,
        stored(slice_counts.filter(col("slices") > 1), "large-homes"),
        "home",
        "left",
    )
    salted_key = xxhash64("home", pmod(xxhash64("doc_id", "start"), "slices"))
    run = struct(
        "start",
        "count",
        salted_key.alias("slice"),
        col("slices").isNotNull().alias("sliced"),
    )
    return joined.select("doc_id", run.alias("run"))


def _extract_passages(batch: pa.RecordBatch, windows: WindowConfig) -> Columns:
    rows = offsets_to_segment_ids(
        lengths_to_offsets(batch["runs"].value_lengths().to_numpy())
    )
    starts, counts, slice_keys, is_sliced = batch["runs"].flatten().flatten()
    passages = _get_passage_bytes(
        batch["text"], rows, starts.to_numpy(), counts.to_numpy(), windows
    )
    return batch["doc_id"].take(rows), starts, counts, slice_keys, is_sliced, passages


def _get_passage_bytes(
    texts: pa.Array,
    rows: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    windows: WindowConfig,
) -> list:
    """Return the bytes covered by ``counts`` windows from ``starts``. Word windows are joined with single spaces."""
    words = split_tokens(texts) if windows.of_words else None
    data, offsets = (words.data, words.offsets) if words else to_byte_buffer(texts)
    passage_starts = offsets[rows] + starts
    passage_ends = passage_starts + counts + windows.width - 1
    if words:
        passage_starts, passage_ends = (
            words.starts[passage_starts],
            words.ends[passage_ends - 1],
        )
    buffer = data.tobytes()
    passages = [
        buffer[start:end]
        for start, end in zip(passage_starts.tolist(), passage_ends.tolist())
    ]
    return [b" ".join(passage.split()) for passage in passages] if words else passages


def _search_shard(
    shard: pa.RecordBatch, windows: WindowConfig, index: RepeatFinder
) -> Columns:
    """Return runs of repeated windows with null text, and unresolved windows of salted keys with their text."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids = shard["doc_id"].to_numpy()
    offsets = lengths_to_offsets(shard["count"].to_numpy())
    is_repeat = index(shard["text"], doc_ids, windows.width)
    passage_ids = offsets_to_segment_ids(offsets)
    run_starts, counts = find_runs(passage_ids, is_repeat)
    run_starts, counts = (
        run_starts[is_repeat[run_starts]],
        counts[is_repeat[run_starts]],
    )
    unresolved = np.flatnonzero(
        ~is_repeat & shard["sliced"].to_numpy(False)[passage_ids]
    )

    selected = np.concatenate([run_starts, unresolved])
    rows = passage_ids[selected]
    counts = np.concatenate([counts, np.ones_like(unresolved)])
    relative_starts = selected - offsets[rows]
    tail = slice(len(run_starts), None)
    texts = (
        _get_passage_bytes(
            shard["text"], rows[tail], relative_starts[tail], counts[tail], windows
        )
        if len(unresolved)
        else []
    )
    return (
        doc_ids[rows],
        shard["start"].to_numpy()[rows] + relative_starts,
        counts,
        [None] * len(run_starts) + texts,
    )


def _merge_spans(repeats: DataFrame, width: int) -> DataFrame:
    """Merge overlapping or adjacent runs per document. All steps share one shuffle, and text length bounds group size."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    intervals = repeats.select(
        "doc_id", "start", (col("start") + col("count") + width - 1).alias("end")
    )
    with_gap_flags = intervals.withColumn(
        "apart", col("start") > lag("end").over(window_spec)
    )
    with_span_ids = with_gap_flags.withColumn(
        "span", count_if("apart").over(window_spec)
    )
    merged = with_span_ids.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
