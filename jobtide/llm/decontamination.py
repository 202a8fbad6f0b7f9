"""Detect benchmark contamination in training documents, allowing for a few word substitutions.

Words are lowercased runs of letters and digits. A document overlaps a benchmark item when they
match on 11 of 13 consecutive words. A spaced seed hashes only the words selected by a fixed mask,
so it tolerates substitutions at the other positions. Document seeds are joined to benchmark seeds,
and each hit is verified by comparing the surrounding words.

Almost all corpus seeds have no match. A size-bounded Bloom filter discards them during the scan,
so only short excerpts around the remaining seeds are materialized or shuffled.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    zeroifnull,
)

from jobtide.llm.arrays import (
    ALPHANUMERIC,
    normalize_text,
    hash_ngrams,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_tokens,
)
from jobtide.llm.corpus import read_corpus_table, stored, get_texts_by_id
from jobtide.llm.tasks import Columns, map_batches
from jobtide.operators.joins import find_hot_keys, lookup_join, salted_join
from jobtide.operators.projection import with_computed_once

WINDOW = 13
MAX_SUBSTITUTIONS = 2
# For any two substitutions in a window, at least one mask fits with every # on an unchanged word.
SEED_MASKS = ("#######", "###-#-###", "###-#----###")
# Shorter items occur in ordinary text by chance.
MIN_ITEM_WORDS = 8

EXCERPT_WORDS = 256
FILTER_PROBES = 6
MAX_FILTER_BITS = 22  # 2**22 blocks of eight bytes

EXCERPT_SCHEMA = "id bigint, first bigint, total bigint, words array<string>, seeds array<struct<seed: bigint, at: bigint>>"


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``(doc_id, item_id, doc_start, item_start, length, matches)`` for each overlapping alignment.

    Starts and lengths are in words and span the first matching window to the last. Items of 8 to 10
    words must match in full; shorter and null items never match. Duplicate benchmark rows count
    once, distinct texts with the same ``item_id`` are all checked, and ``item_id`` may be null.
    """
    items = (
        benchmark.select("item_id", col("text").cast("string"))
        .dropna(subset="text")
        .distinct()
    )
    items = stored(items.withColumn("item", monotonically_increasing_id()), "items")
    item_excerpts = stored(
        map_batches(items.select("item", "text"), _extract_excerpts, EXCERPT_SCHEMA),
        "test-excerpts",
    )
    item_excerpts = item_excerpts.toDF(
        "item", "item_first", "item_total", "item_words", "seeds"
    )
    item_seeds = item_excerpts.select(
        "item", "item_first", inline("seeds").alias("seed", "item_at")
    )
    size = item_seeds.count()

    extract_candidates = partial(
        _extract_excerpts, screen=_build_bloom_filter(item_seeds, size)
    )
    doc_excerpts = stored(
        map_batches(get_texts_by_id(docs), extract_candidates, EXCERPT_SCHEMA),
        "training-excerpts",
    )
    doc_excerpts = doc_excerpts.toDF(
        "doc_id", "doc_first", "doc_total", "doc_words", "seeds"
    )
    hits = lookup_join(
        doc_excerpts.select("doc_id", "doc_first", inline("seeds")),
        item_seeds,
        "seed",
        size=size,
    )
    shift = (col("at") - col("item_at")).alias("shift")
    alignments = stored(
        hits.select("doc_id", "doc_first", "item", "item_first", shift).distinct(),
        "alignments",
    )

    hot_keys = find_hot_keys(
        alignments.groupBy("item", "item_first").count(),
        ["item", "item_first"],
        "count",
    )
    item_lookup = item_excerpts.drop("seeds").join(items.drop("text"), "item")
    excerpt_pairs = salted_join(
        alignments.join(doc_excerpts.drop("seeds"), ["doc_id", "doc_first"]),
        item_lookup,
        hot_keys,
        "doc_id",
    )
    return (
        _find_matching_positions(excerpt_pairs)
        .groupBy("doc_id", "item", "item_id", "shift")
        .agg(
            F.min("at").alias("doc_start"),
            (F.min("at") - col("shift")).alias("item_start"),
            (F.max("at") - F.min("at") + 1).alias("length"),
            count_distinct("at").alias("matches"),
        )
        .drop("item", "shift")
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``(doc_id, contaminated, n_overlaps, matched_words, item_id)`` for each document.

    The last two columns describe the overlap with the most matching words, breaking ties by lowest
    ``item_id``. Null and empty texts are never flagged, and an empty benchmark flags nothing. Rows
    with a null id are dropped, duplicate ids count once, and other columns are ignored.
    """
    best_overlap = F.min(struct((-col("matches")).alias("fewer"), "item_id"))
    overlap_stats = (
        find_overlaps(docs, benchmark)
        .groupBy("doc_id")
        .agg(count("*").alias("overlaps"), best_overlap.alias("best"))
    )
    ids = docs.select(col("doc_id").cast("bigint")).dropna().distinct()
    return ids.join(overlap_stats, "doc_id", "left").select(
        "doc_id",
        col("overlaps").isNotNull().alias("contaminated"),
        zeroifnull("overlaps").alias("n_overlaps"),
        zeroifnull(-col("best.fewer")).alias("matched_words"),
        "best.item_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the best-matching item."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def _build_bloom_filter(seeds: DataFrame, size: int) -> Broadcast:
    """Build and broadcast a blocked Bloom filter of at most 32 MB. Saturation only lets more seeds reach the join."""
    index_bits = min((4 * size + 1).bit_length(), MAX_FILTER_BITS)
    probe_masks = (
        expr(f"shiftleft(1L, int(shiftright(seed, {6 * probe}) & 63))")
        for probe in range(FILTER_PROBES)
    )
    populated_blocks = seeds.groupBy(shiftrightunsigned("seed", 64 - index_bits)).agg(
        bit_or(reduce(Column.bitwiseOR, probe_masks))
    )
    block_indices, values = populated_blocks.toArrow().columns
    blocks = np.zeros(1 << index_bits, np.int64)
    blocks[block_indices.to_numpy()] = values.to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))


def _probe_bloom_filter(seeds: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    seed_blocks = blocks[(seeds >> 65 - len(blocks).bit_length()).view(np.int64)]
    hit_indices = np.flatnonzero((seed_blocks >> (seeds & 63) & 1).astype(bool))
    for probe in range(1, FILTER_PROBES):
        hit_indices = hit_indices[
            seed_blocks[hit_indices] >> (seeds[hit_indices] >> 6 * probe & 63) & 1 == 1
        ]
    return hit_indices


def _extract_excerpts(
    batch: pa.RecordBatch, screen: Broadcast | None = None
) -> Columns:
    """Group nearby seeds that pass the optional Bloom filter ``screen`` into excerpts covering all their windows."""
    tokens = split_tokens(normalize_text(batch["text"]), ALPHANUMERIC)
    hashes, offsets = tokens.hashes(), tokens.offsets
    candidates = []
    for mask in SEED_MASKS:
        seeds = hash_ngrams(
            hashes, [offset for offset, char in enumerate(mask) if char == "#"]
        )
        positions = (
            _probe_bloom_filter(seeds, screen.value)
            if screen
            else np.arange(len(seeds))
        )
        seed_rows = np.searchsorted(offsets, positions, "right") - 1
        candidates.append(
            np.stack([positions, seed_rows, seeds[positions].view(np.int64)])[
                :, positions + len(mask) <= offsets[seed_rows + 1]
            ]
        )
    candidates = np.hstack(candidates)
    positions, seed_rows, seeds = candidates[
        :, np.argsort(candidates[0], kind="stable")
    ]

    text_positions = positions - offsets[seed_rows]
    group_starts, group_sizes = find_runs(seed_rows, text_positions // EXCERPT_WORDS)
    excerpt_rows = seed_rows[group_starts]
    excerpt_starts = np.maximum(positions[group_starts] - WINDOW, offsets[excerpt_rows])
    lengths = (
        np.minimum(
            positions[group_starts + group_sizes - 1] + WINDOW,
            offsets[excerpt_rows + 1],
        )
        - excerpt_starts
    )
    token_indices = concat_ranges(excerpt_starts, lengths)
    words = tokens.strings().take(token_indices).cast(pa.string())
    return (
        batch[0].take(excerpt_rows),
        excerpt_starts - offsets[excerpt_rows],
        np.diff(offsets)[excerpt_rows],
        to_list_array(words, lengths_to_offsets(lengths)),
        to_list_array(
            pa.StructArray.from_arrays([seeds, text_positions], ["seed", "at"]),
            lengths_to_offsets(group_sizes),
        ),
    )


def _find_matching_positions(excerpt_pairs: DataFrame) -> DataFrame:
    """Align excerpt pairs by ``shift`` and return the matching document positions in windows with enough matches."""
    positions = sequence("doc_first", col("doc_first") + F.size("doc_words") - 1)

    def is_match(position: Column) -> Column:
        doc_index = position - col("doc_first")
        item_index = position - col("shift") - col("item_first")
        return get("doc_words", doc_index.cast("int")) == get(
            "item_words", item_index.cast("int")
        )

    min_matches = least(
        greatest("item_total", lit(MIN_ITEM_WORDS)), lit(WINDOW - MAX_SUBSTITUTIONS)
    ).cast("int")

    def get_window_matches(position: Column, index: Column) -> Column:
        return when(
            get("equal", index + min_matches - 1) - position < WINDOW,
            F.slice("equal", index + 1, min_matches),
        )

    overlap_positions = array_distinct(
        flatten(array_compact(transform("equal", get_window_matches)))
    )
    pairs_with_matches = with_computed_once(
        excerpt_pairs, "equal", F.filter(positions, is_match)
    )
    return pairs_with_matches.select(
        "doc_id", "item", "item_id", "shift", explode(overlap_positions).alias("at")
    )
