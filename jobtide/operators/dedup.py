"""Deterministic deduplication by key, using an explicit ordering.

``dropDuplicates`` does not guarantee which row it keeps. These operators use aggregations instead,
so each task partially aggregates its rows before the shuffle and a hot key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

ORDER_IN_RUN = ["query_rank", "page", "pos"]


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any ``aggregates`` over all rows for that key."""
    return _deduplicate_by_key(F.min, df, keys, order, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any ``aggregates`` over all rows for that key."""
    return _deduplicate_by_key(F.max, df, keys, order, aggregates)


def deduplicate_run_hits(hits: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the first hit for each raw id within a run, across search terms and pages.

    This runs before validation, so ids are compared as exact strings and all nulls count as one id.
    """
    return keep_first(hits, ["run_id", "id"], ORDER_IN_RUN, *aggregates)


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order, *value_columns)).alias("_row"), *aggregates
    )
    original_columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduplicated.select(
        *original_columns, *deduplicated.columns[len(keys) + 1 :]
    )
