"""Broadcast and salted joins for small lookup tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 1_000
MAX_SHARDS = 1_000
ROWS_PER_SHARD = 10_000


def broadcast_if_small(keys: DataFrame, rows: int) -> DataFrame:
    """Broadcast ``keys`` if ``rows``, an upper bound on its row count, is within ``MAX_BROADCAST_KEYS``.

    Above the limit no hint is added, and the join falls back to a regular shuffle join.
    """
    return broadcast(keys) if rows <= MAX_BROADCAST_KEYS else keys


def find_hot_keys(
    counts: DataFrame,
    keys: Sequence[str],
    rows: str,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return the most frequent keys in ``counts``, with the number of shards to split each into.

    The result has at most ``MAX_HOT_KEYS`` rows, so it is safe to broadcast. A key cut off by that
    limit holds less than ``1 / MAX_HOT_KEYS`` of all rows, so it is safe to join without salting.
    """
    hot_keys = (
        counts.filter(col(rows) > rows_per_shard)
        .orderBy(desc(rows), *keys)
        .limit(MAX_HOT_KEYS)
    )
    num_shards = least(ceil(col(rows) / rows_per_shard), lit(MAX_SHARDS))
    return hot_keys.select(*keys, num_shards.alias("_shards"))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    hot_keys: DataFrame,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join on the key columns of ``hot_keys``, the output of ``find_hot_keys``.

    Rows with a hot key are distributed across its shards by a hash of ``salt_by``, and the matching
    rows in ``other`` are replicated to every shard. The result is the same as an unsalted join.
    """
    join_keys = [name for name in hot_keys.columns if name != "_shards"]
    num_shards = coalesce("_shards", lit(1))
    salted = rows.join(broadcast(hot_keys), join_keys, "left").withColumn(
        "_shard", pmod(xxhash64(salt_by), num_shards)
    )
    replicated = other.join(broadcast(hot_keys), join_keys, "left").withColumn(
        "_shard", explode(sequence(lit(0), num_shards - 1))
    )
    return (
        salted.drop("_shards")
        .join(replicated.drop("_shards"), [*join_keys, "_shard"], how)
        .drop("_shard")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a narrow, materialized lookup table.

    The lookup table is counted unless ``size`` gives an upper bound on its row count. A small table
    is broadcast. Otherwise, the keys of ``rows`` are counted first so that hot keys can be salted.
    """
    if (lookup.count() if size is None else size) <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    hot_keys = find_hot_keys(rows.groupBy(key).count(), [key], "count")
    return salted_join(
        rows, lookup, hot_keys, struct(*(f"`{name}`" for name in rows.columns)), how
    )
