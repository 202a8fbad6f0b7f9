"""Exact deduplication of document batches against immutable snapshots of earlier batches.

A snapshot stores one binary fuse filter per digest shard, plus exact buckets that map each digest
to its document ids. A new batch is first deduplicated internally. The remaining digests are probed
against the filters, and only the positives are joined to the buckets. Digests can collide, so two
documents count as duplicates only after a byte-for-byte comparison.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sha2,
    shiftright,
    xxhash64,
    zeroifnull,
)

from jobtide.llm.corpus import filter_by_ids, read_corpus_table, stored, get_texts_by_id
from jobtide.llm.fuse_filter import FuseFilter
from jobtide.llm.tasks import ship_package
from jobtide.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from jobtide.sources.scratch import create_scratch_folder

DIGESTS_PER_SHARD = 50_000
FILTER_SCHEMA = (
    "shard bigint, shards bigint, seed bigint, segment_bits bigint, cells binary"
)
BUCKET_SCHEMA = "digest bigint, keep_id bigint"


@dataclass(frozen=True)
class Snapshot:
    """An index of the distinct texts in ``docs``, stored in ``folder``. Neither may change afterwards."""

    folder: str
    docs: DataFrame

    @classmethod
    def write(
        cls,
        folder: str,
        docs: DataFrame,
        dedup_results: DataFrame,
        digests_per_shard: int = DIGESTS_PER_SHARD,
    ) -> "Snapshot":
        """Index the documents kept by ``deduplicate_batch`` in a new folder, without copying their texts."""
        ship_package(docs.sparkSession)
        buckets = dedup_results.filter("kept").select("digest", "keep_id")
        num_shards = buckets.count() // digests_per_shard + 1

        def build_shard_filter(digests: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.build(digests["digest"].to_numpy())
            row = {
                "shard": digests["shard"][0].as_py(),
                "shards": num_shards,
                **fuse_filter._asdict(),
            }
            return pa.Table.from_pylist([row | {"cells": fuse_filter.cells.tobytes()}])

        buckets.write.parquet(f"{folder}/buckets")
        sharded = buckets.select(
            "digest", pmod("digest", lit(num_shards)).alias("shard")
        )
        sharded.groupBy("shard").applyInArrow(
            build_shard_filter, FILTER_SCHEMA
        ).write.parquet(f"{folder}/filters")
        return cls(folder, docs)

    def positives(self, incoming: DataFrame) -> DataFrame:
        """Return the rows of ``incoming(doc_id, digest)`` that pass the filters, including false positives.

        Filters and digests are cogrouped by shard. A batch larger than the snapshot is salted into
        several groups per shard (the ``lane`` column), with the filter replicated to each.
        """
        ship_package(incoming.sparkSession)
        filters = self._read("filters", FILTER_SCHEMA)
        num_shards = (filters.select("shards").first() or [1])[0]
        num_salts = incoming.count() // (num_shards * DIGESTS_PER_SHARD) + 1
        shard = pmod("digest", lit(num_shards))
        salt = pmod(xxhash64("doc_id"), lit(num_salts))
        salted = incoming.select(
            "doc_id", "digest", shard.alias("shard"), salt.alias("lane")
        )
        replicated = filters.withColumn(
            "lane", explode(sequence(lit(0).cast("bigint"), lit(num_salts - 1)))
        )
        cogrouped = salted.groupBy("shard", "lane").cogroup(
            replicated.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_filters, "doc_id bigint, digest bigint")

    def find(self, texts: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return ``(doc_id, keep_id)`` for the ``incoming`` documents whose text is already in the snapshot.

        A small batch is broadcast to the snapshot's scans, so only the matching rows are shuffled.
        """
        num_rows = incoming.count()
        matched = self._read("buckets", BUCKET_SCHEMA).join(
            broadcast_if_small(self.positives(incoming), num_rows), "digest"
        )
        candidates = stored(matched, "claims")
        kept_texts = get_texts_by_id(
            filter_by_ids(
                self.docs.select("doc_id", "text"),
                candidates.select("keep_id").toDF("doc_id"),
            )
        )
        pairs = (
            filter_by_ids(texts, candidates)
            .join(candidates, "doc_id")
            .join(kept_texts.toDF("keep_id", "kept_text"), "keep_id")
        )
        return pairs.filter(col("text") == col("kept_text")).select("doc_id", "keep_id")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.docs.sparkSession.read.schema(schema).parquet(
            f"{self.folder}/{name}"
        )


def deduplicate_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot] = (), digest_bits: int = 64
) -> DataFrame:
    """Return ``(doc_id, keep_id, kept, digest, text_sha256)`` for every document in a new batch.

    If a text is already in a snapshot, ``keep_id`` refers to the snapshot's document. Otherwise, the
    largest id among identical texts is kept. Texts are compared without normalisation; null and empty
    ones form one group. ``digest_bits`` must match the snapshots; it affects performance but not the
    result. Irregular rows are handled as described in ``jobtide.llm.corpus``.
    """
    texts = get_texts_by_id(batch)
    digest = shiftright(xxhash64("text"), 64 - digest_bits).alias("digest")
    digests = stored(
        texts.select("doc_id", digest, sha2("text", 256).alias("text_sha256")),
        "digests",
    )
    num_rows = digests.count()
    shared_digests = stored(
        digests.groupBy("digest").count().filter(col("count") > 1),
        "shared-digests",
        num_rows,
    )
    with_keep_id = digests.join(
        _find_duplicates_in_batch(texts.select("*", digest), shared_digests),
        "doc_id",
        "left",
    )
    results = stored(
        with_keep_id.withColumn("keep_id", coalesce("keep_id", "doc_id")),
        "verdicts",
        num_rows,
    )
    is_kept = col("doc_id") == col("keep_id")
    if snapshots:
        matches = reduce(
            DataFrame.union,
            (snapshot.find(texts, results.filter(is_kept)) for snapshot in snapshots),
        )
        id_mapping = stored(
            matches.groupBy("doc_id").agg(F.max("keep_id")).toDF("keep_id", "known_as"),
            "known",
            num_rows,
        )
        results = lookup_join(results, id_mapping, "keep_id", "left")
        results = results.withColumn("keep_id", coalesce("known_as", "keep_id"))
        is_kept &= col("known_as").isNull()
    return results.select(
        "doc_id", "keep_id", is_kept.alias("kept"), "digest", "text_sha256"
    )


def find_exact_duplicates(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)``, keeping the largest id per distinct text.

    The upper half of the ids is written as a snapshot, and the lower half is deduplicated against it.
    Null and empty texts are duplicates of each other. Rows without an id are dropped, rows with the
    same id count once, other columns are ignored, and empty input gives an empty result.
    """
    median_id = (
        docs.agg(percentile_approx(col("doc_id").cast("bigint"), 0.5, 100)).first()[0]
        or 0
    )
    upper = docs.filter(col("doc_id") > median_id)
    lower = docs.filter(col("doc_id") <= median_id)
    upper_results = deduplicate_batch(upper, digest_bits=digest_bits)
    snapshot = Snapshot.write(
        create_scratch_folder(docs.sparkSession, "snapshot"), upper, upper_results
    )
    results = upper_results.union(deduplicate_batch(lower, [snapshot], digest_bits))
    duplicates = results.filter(~col("kept"))
    duplicate_counts = stored(
        duplicates.groupBy("keep_id").agg(count("*").alias("dropped")),
        "sizes",
        duplicates.count(),
    )
    with_counts = lookup_join(results, duplicate_counts, "keep_id", "left")
    return with_counts.select(
        "doc_id",
        "keep_id",
        (zeroifnull("dropped") + 1).alias("group_size"),
        "kept",
        "text_sha256",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kept id and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def _find_duplicates_in_batch(texts: DataFrame, shared_digests: DataFrame) -> DataFrame:
    """Return ``(doc_id, keep_id)`` for documents that share a digest. Only their texts are grouped."""
    candidates = stored(
        lookup_join(texts, shared_digests.drop("count"), "digest", "left_semi"),
        "suspects",
    )
    groups = (
        candidates.groupBy("digest", "text")
        .agg(F.max("doc_id"))
        .toDF("digest", "kept_text", "keep_id")
    )
    pairs = salted_join(
        candidates, groups, find_hot_keys(shared_digests, ["digest"], "count"), "doc_id"
    )
    return pairs.filter(col("text") == col("kept_text")).select("doc_id", "keep_id")


def _probe_filters(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    is_positive = np.zeros(len(incoming), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_bits"], np.frombuffer(row["cells"], np.uint8)
        )
        is_positive |= fuse_filter.may_contain(incoming["digest"].to_numpy())
    return incoming.select(["doc_id", "digest"]).filter(is_positive)
