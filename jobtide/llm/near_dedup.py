"""Near-duplicate clustering with MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

Exact duplicates are collapsed first. The members of each LSH bucket are then linked in up to three
passes, none of which materialises all pairs:

1. Each member is compared with the bucket's representative (its lowest id). This resolves all
   typical duplicate groups.
2. A bucket that still spans several components is partitioned into blocks. Within a block, the most
   likely matches are verified first, and only until the components have merged.
3. If a multi-block bucket still spans several components, each block of members outside its largest
   component is compared with every block, so no candidate is skipped.

Before each of the last two passes, large buckets are pruned of members that have too many exclusive
shingles to reach the threshold with any other member. This eliminates, in linear time, the many
documents that only share a template or a common passage.
"""

from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    reduce,
    sequence,
    xxhash64,
    zeroifnull,
    zip_with,
)

from jobtide.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_runs,
)
from jobtide.llm.corpus import (
    filter_by_ids,
    read_corpus_table,
    stored,
    get_texts_by_id,
    exclude_ids,
)
from jobtide.llm.odd_sketches import (
    SimilarityConfig,
    estimate_similarity,
    compute_minhash_samples,
    hamming_distances,
    build_odd_sketches,
)
from jobtide.llm.tasks import Columns, map_batches, map_groups
from jobtide.operators.components import connected_components
from jobtide.operators.dedup import keep_first
from jobtide.operators.joins import find_hot_keys, lookup_join, salted_join

REPORTED_SIMILARITY = SimilarityConfig(threshold=0.85)

BLOCK_SHINGLES = 200_000
# Fixed per-member overhead, measured in shingles. This also bounds the number of members per block.
MEMBER_SHINGLES = 50
LARGE_BUCKET_THRESHOLD = 32
SHINGLES_PER_SHARD = 1_000_000
SHINGLE_SET_CACHE_SIZE = 256

SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, sketch array<bigint>, buckets array<bigint>"
EDGE_SCHEMA = "a bigint, b bigint"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)``, keeping the lowest id per component of similar texts.

    Null, empty and blank texts have no shingles and match nothing, not even each other. A pair
    exactly at the threshold is linked. Rows without an id are dropped, rows with the same id count
    once, other columns are ignored, and empty input gives an empty result.
    ``block_shingles`` bounds per-task memory and does not affect the result.
    """
    texts = get_texts_by_id(docs)
    signatures = stored(
        map_batches(
            texts, partial(_compute_signatures, similarity=similarity), SIGNATURE_SCHEMA
        ),
        "signatures",
    )
    non_empty = signatures.filter(col("n_shingles") > 0)
    duplicates = stored(
        _with_representative(non_empty.select("doc_id", "digest"), "digest").filter(
            "doc_id <> first"
        ),
        "copies",
    )
    banded = exclude_ids(non_empty, duplicates).select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    members = stored(_with_representative(banded, "bucket"), "members")
    candidates = stored(
        members.select("doc_id").distinct(), "candidates", members.count()
    )
    sketches = filter_by_ids(
        signatures.select("doc_id", "n_shingles", "sketch"), candidates
    )
    candidate_docs = stored(
        filter_by_ids(texts, candidates).join(sketches, "doc_id"), "profiles"
    )

    components = _find_connected_components(
        _link_to_representatives(members, candidate_docs, similarity).union(
            duplicates.select("doc_id", "first")
        )
    )
    for build_tiles in (_build_intra_block_tiles, _across_blocks):
        members = _find_remaining_candidates(
            members, components, candidate_docs, similarity, block_shingles
        )
        if members.isEmpty():
            break
        tile_rows = build_tiles(members).join(
            candidate_docs.drop("n_shingles"), "doc_id"
        )
        new_edges = map_groups(
            tile_rows,
            ["tile", "doc_id"],
            partial(_find_batch_edges, similarity=similarity),
            EDGE_SCHEMA,
        )
        components = _merge_components(components, stored(new_edges, "merges"))
        members = members.filter(col("blocks") > 1)
        if members.isEmpty():
            break

    labelled = _with_component_id(signatures.select("doc_id", "n_shingles"), components)
    return labelled.withColumn("kept", col("doc_id") == col("component_id"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component, linking texts with similarity >= 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), REPORTED_SIMILARITY
    )


def _compute_signatures(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    hashes, offsets = similarity.hashed_shingles(batch["text"])
    samples = compute_minhash_samples(hashes, offsets)
    digests = [sha256(text.as_buffer()).digest() for text in batch["text"]]
    matrices = build_odd_sketches(samples), similarity.band_keys(samples)
    list_columns = (
        to_list_array(matrix.ravel(), np.arange(len(batch) + 1) * matrix.shape[1])
        for matrix in matrices
    )
    return batch["doc_id"], np.diff(offsets), digests, *list_columns


def _with_representative(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows with a non-unique ``key``, adding the lowest id of each group as ``first``."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    return lookup_join(
        rows,
        stored(groups.filter(col("size") > 1).drop("size"), "firsts", rows.count()),
        key,
    )


def _link_to_representatives(
    members: DataFrame, candidate_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges from members to the representatives of their buckets, where the two are similar.

    Texts are joined only for pairs that pass the sketch filter.
    """
    pairs = stored(
        members.filter("doc_id <> first").select("doc_id", "first").distinct(),
        "pairs",
        members.count(),
    )
    hot_keys = stored(
        find_hot_keys(pairs.groupBy("first").count(), ["first"], "count"), "hubs"
    )

    def join_pair_values(rows: DataFrame, column: str) -> DataFrame:
        values = candidate_docs.select("doc_id", column)
        return salted_join(
            rows.join(values, "doc_id"),
            values.toDF("first", f"first_{column}"),
            hot_keys,
            "doc_id",
        )

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        is_similar = []
        cached_text = None
        first_shingles = set()
        for text, first_text in zip(
            *(
                batch[name].cast(pa.binary()).to_pylist()
                for name in ("text", "first_text")
            )
        ):
            if first_text != cached_text:
                cached_text = first_text
                first_shingles = similarity.shingles(first_text)
            shingles = similarity.shingles(text)
            is_similar.append(
                similarity.reached(
                    len(shingles & first_shingles), len(shingles), len(first_shingles)
                )
            )
        return batch.select(["doc_id", "first"]).filter(is_similar).columns

    xor_popcounts = zip_with(
        "sketch", "first_sketch", lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    distance = reduce(xor_popcounts, lit(0), lambda acc, x: acc + x)
    likely_pairs = join_pair_values(pairs, "sketch").filter(
        distance <= similarity.max_odd_bits
    )
    return map_batches(
        join_pair_values(likely_pairs.select("doc_id", "first"), "text"),
        verify_pairs,
        EDGE_SCHEMA,
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(doc_id, component_id)`` for the documents in ``edges``, labelling each component by its lowest id."""
    components = connected_components(edges).toDF("doc_id", "component")
    return stored(
        _with_representative(components, "component").select(
            "doc_id", col("first").alias("component_id")
        ),
        "components",
    )


def _merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``new_edges``, whose endpoints are component ids."""
    if new_edges.isEmpty():
        return components
    merged = _find_connected_components(new_edges)
    relabelled = lookup_join(
        components, merged.toDF("component_id", "into"), "component_id", "left"
    )
    combined = merged.union(
        relabelled.select("doc_id", coalesce("into", "component_id"))
    )
    return stored(combined.distinct(), "components", combined.count())


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(rows, components, "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_remaining_candidates(
    members: DataFrame,
    components: DataFrame,
    candidate_docs: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the bucket members that could still link two components."""
    labelled = _with_component_id(
        members.select("bucket", "doc_id", "n_shingles"), components
    )
    size = members.count()
    unresolved = _filter_multi_component_buckets(labelled, size, block_shingles)
    large_bucket_docs = stored(
        unresolved.filter("crowded").select("doc_id", "n_shingles").distinct(),
        "crowd",
        size,
    )
    if not (total_shingles := large_bucket_docs.agg(F.sum("n_shingles")).first()[0]):
        return unresolved
    exclusive_counts = _count_exclusive_shingles(
        filter_by_ids(candidate_docs, large_bucket_docs),
        similarity,
        total_shingles // SHINGLES_PER_SHARD + 1,
    )
    max_overlap = col("n_shingles") - zeroifnull("private")
    # The overlap bound is computed from members of large buckets only, so it is valid only for those buckets.
    may_match = ~col("crowded") | similarity.reached(
        max_overlap, col("n_shingles"), greatest(max_overlap, "smallest")
    )
    remaining = lookup_join(
        unresolved, stored(exclusive_counts, "private", size), "doc_id", "left"
    ).filter(may_match)
    return _filter_multi_component_buckets(
        remaining.select(*labelled.columns), size, block_shingles
    )


def _filter_multi_component_buckets(
    members: DataFrame, size: int, block_shingles: int
) -> DataFrame:
    """Return the members of buckets that span several components, with the statistics needed to assign blocks.

    Similar texts collide in many bands, so buckets with identical members are deduplicated.
    """
    component_stats = members.groupBy("bucket", "component_id").agg(
        count("*").alias("members"),
        F.sum(least(col("n_shingles") + MEMBER_SHINGLES, lit(block_shingles))).alias(
            "load"
        ),
        F.min("n_shingles").alias("smallest"),
        bit_xor(xxhash64("doc_id")).alias("roster"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        max_by("component_id", "load").alias("largest"),
        F.min("smallest").alias("smallest"),
        bit_xor("roster").alias("roster"),
        (F.sum("members") > LARGE_BUCKET_THRESHOLD).alias("crowded"),
        ceil(F.sum("load") / block_shingles).alias("blocks"),
        ceil((F.sum("load") - F.max("load")) / block_shingles).alias("outsider_blocks"),
    )
    unresolved = keep_first(
        bucket_stats.filter(col("outsider_blocks") > 0),
        ["roster", "largest"],
        ["bucket"],
    )
    return stored(
        lookup_join(
            members, stored(unresolved.drop("roster"), "buckets", size), "bucket"
        ),
        "members",
    )


def _count_exclusive_shingles(
    docs: DataFrame, similarity: SimilarityConfig, shards: int
) -> DataFrame:
    """Return ``(doc_id, private)``, counting each document's shingles that occur nowhere else in ``docs``.

    Each batch emits every distinct shingle once, packed by shard, so frequent shingles do not cause skew.
    """

    def pack_by_shard(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = similarity.hashed_shingles(batch["text"])
        distinct, first_idx, doc_counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        shard_ids = (distinct >> 32) * shards >> 32
        doc_ids = batch["doc_id"].take(offsets_to_segment_ids(offsets)[first_idx])
        starts, lengths = find_runs(shard_ids)
        columns = distinct.view(np.int64), doc_ids, doc_counts == 1
        return shard_ids[starts], *(
            to_list_array(column, lengths_to_offsets(lengths)) for column in columns
        )

    def count_exclusive(batch: pa.RecordBatch) -> Columns:
        hashes, doc_ids, unique_in_batch = (
            column.flatten().to_numpy(False) for column in batch.columns[1:]
        )
        _, first_idx, batch_counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        return np.unique(
            doc_ids[first_idx[(batch_counts == 1) & unique_in_batch[first_idx]]],
            return_counts=True,
        )

    packed_schema = "shard bigint, hashes array<bigint>, holders array<bigint>, alone array<boolean>"
    sharded = map_batches(docs.select("doc_id", "text"), pack_by_shard, packed_schema)
    partial_counts = map_groups(
        sharded,
        ["shard"],
        count_exclusive,
        "doc_id bigint, private bigint",
        None,
        numbered_groups=shards,
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("private").alias("private"))


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, in which members outside the largest component probe for matches."""
    return _assign_tiles(
        members, col("component_id") != col("largest"), _block_id("blocks")
    )


def _across_blocks(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of members outside the largest component with each block of the bucket."""
    outside_largest = members.filter(col("component_id") != col("largest"))
    probes = outside_largest.withColumn(
        "met", explode(sequence(lit(0), col("blocks") - 1))
    )
    targets = members.withColumn(
        "met", explode(sequence(lit(0), col("outsider_blocks") - 1))
    )
    probe_tiles = _assign_tiles(
        probes, lit(True), _block_id("outsider_blocks"), col("met")
    )
    return probe_tiles.union(
        _assign_tiles(targets, lit(False), col("met"), _block_id("blocks"))
    )


def _block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), num_blocks_col)


def _assign_tiles(
    members: DataFrame, is_probe: Column, *block_ids: Column
) -> DataFrame:
    tile = xxhash64("bucket", *block_ids).alias("tile")
    return members.select(
        tile, is_probe.alias("seeking"), "doc_id", "component_id", "n_shingles"
    )


def _find_batch_edges(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    tiles = (
        batch.slice(start, length)
        for start, length in zip(*find_runs(batch["tile"].to_numpy()))
    )
    edges = [edge for tile in tiles for edge in _find_tile_edges(tile, similarity)]
    return [a for a, _ in edges], [b for _, b in edges]


def _count_cross_component_shingles(
    texts: pa.Array, component_ids: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Count each text's shingles that occur in another component, an upper bound on any cross-component overlap."""
    hashes, offsets = similarity.hashed_shingles(texts)
    order = np.argsort(hashes)
    rows, (starts, doc_counts) = offsets_to_segment_ids(offsets)[order], find_runs(
        hashes[order]
    )
    spans_components = np.minimum.reduceat(
        component_ids[rows], starts
    ) < np.maximum.reduceat(component_ids[rows], starts)
    return np.bincount(
        rows[np.repeat(spans_components, doc_counts)], minlength=len(texts)
    )


def _find_tile_edges(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return a minimal set of component edges that connects each probe row to all similar texts in its tile."""
    sketches = tile["sketch"].flatten().to_numpy().reshape(len(tile), -1)
    sizes, component_ids = (
        tile[name].to_numpy().copy() for name in ("n_shingles", "component_id")
    )
    max_overlap = (
        _count_cross_component_shingles(tile["text"], component_ids, similarity)
        if len(tile) > LARGE_BUCKET_THRESHOLD
        else sizes
    )
    get_shingles = lru_cache(SHINGLE_SET_CACHE_SIZE)(
        lambda row: similarity.shingles(tile["text"][row].as_buffer().to_pybytes())
    )
    edges = []
    for probe in np.flatnonzero(tile["seeking"].to_numpy(False)).tolist():
        may_match = similarity.reached(
            np.minimum(max_overlap, max_overlap[probe]), sizes, sizes[probe]
        )
        targets = np.flatnonzero(may_match & (component_ids != component_ids[probe]))
        distances = hamming_distances(sketches[targets], sketches[probe])
        is_likely = distances <= similarity.max_odd_bits
        for target in targets[is_likely][
            np.argsort(-estimate_similarity(distances[is_likely]))
        ].tolist():
            if component_ids[target] == component_ids[probe]:
                continue
            probe_shingles = get_shingles(probe)
            target_shingles = get_shingles(target)
            if similarity.reached(
                len(probe_shingles & target_shingles),
                len(probe_shingles),
                len(target_shingles),
            ):
                edges.append((int(component_ids[probe]), int(component_ids[target])))
                component_ids[component_ids == component_ids[target]] = component_ids[
                    probe
                ]
    return edges
