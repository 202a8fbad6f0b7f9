"""Running sums and maxima over ordered groups that may be too large for one task.

A regular window sorts a whole group in one task. Here a large group is split into consecutive blocks;
the window runs within each block, and one summary row per block carries over the preceding blocks' aggregates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from jobtide.operators.joins import ROWS_PER_SHARD, find_hot_keys
from jobtide.sources.scratch import materialize

BLOCK_COLUMN = "block"
MAX_BLOCKS = 20_000


def assign_range_blocks(
    df: DataFrame, order: Sequence[str], num_blocks: int | None = None
) -> DataFrame:
    """Range-partition the rows evenly and add a ``block`` number that increases with ``order``.

    Spark picks range boundaries by random sampling, so the result is materialized to keep them stable.
    If ``num_blocks`` is omitted, the number of blocks depends on the data size.
    """
    partitioned = (
        df.repartitionByRange(num_blocks, *order)
        if num_blocks
        else df.repartitionByRange(*order)
    )
    return materialize(
        partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()), "blocks"
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named ``sums`` and ``maxima`` over all preceding rows in each row's group.

    For a group's first row, sums are 0 and maxima are null. If ``df`` has a ``block`` column, which
    must be non-decreasing in ``order``, the window runs per block. ``group_keys`` must not contain nulls.
    """
    agg_specs = [(name, value, F.sum, _add) for name, value in (sums or {}).items()]
    agg_specs += [
        (name, value, F.max, greatest) for name, value in (maxima or {}).items()
    ]
    partition_keys = (
        [*group_keys, BLOCK_COLUMN] if BLOCK_COLUMN in df.columns else list(group_keys)
    )
    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_local_aggs = df.withColumns(
        {
            name: agg_func(value).over(preceding_rows)
            for name, value, agg_func, _ in agg_specs
        }
    )
    if BLOCK_COLUMN not in partition_keys:
        return with_local_aggs.withColumns(
            {
                name: merge_func(col(name), lit(None))
                for name, _, _, merge_func in agg_specs
            }
        )

    preceding_blocks = (
        Window.partitionBy(*group_keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_summaries = df.groupBy(*partition_keys).agg(
        *(agg_func(value).alias(name) for name, value, agg_func, _ in agg_specs)
    )
    prefix_aggs = block_summaries.select(
        *partition_keys,
        struct(
            *(
                agg_func(name).over(preceding_blocks).alias(name)
                for name, _, agg_func, _ in agg_specs
            )
        ).alias("_carried"),
        count("*").over(preceding_blocks).alias("_earlier_blocks"),
    )
    carryover = prefix_aggs.filter(col("_earlier_blocks") > 0).drop("_earlier_blocks")
    merged_columns = {
        name: merge_func(col(name), col("_carried")[name])
        for name, _, _, merge_func in agg_specs
    }
    return (
        with_local_aggs.join(carryover, partition_keys, "left")
        .withColumns(merged_columns)
        .drop("_carried")
    )


def apply_skew_aware_window(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    rows_per_block: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Apply a ``transform`` built on ``with_preceding_aggregates``, splitting only hot groups into blocks.

    ``find_hot_keys`` caps the number of hot groups. All others use a regular window with a single shuffle.
    """
    hashed = df.withColumn("_group", xxhash64(*group_keys))
    hot_group_shards = dict(
        find_hot_keys(
            hashed.groupBy("_group").count(), ["_group"], "count", rows_per_block
        ).collect()
    )
    if not hot_group_shards:
        return transform(df)
    is_hot = xxhash64(*group_keys).isin(list(hot_group_shards))
    hot_blocks = assign_range_blocks(
        df.filter(is_hot),
        [*group_keys, *order],
        min(sum(hot_group_shards.values()), MAX_BLOCKS),
    )
    return transform(df.filter(~is_hot)).unionByName(
        transform(hot_blocks).drop(BLOCK_COLUMN)
    )


def _add(first: Column, second: Column) -> Column:
    return coalesce(first, lit(0)) + coalesce(second, lit(0))
