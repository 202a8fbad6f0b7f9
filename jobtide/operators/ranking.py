"""Top-N rankings. Each task keeps its local top N rows, so only those are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)


def collect_top_n(counts: DataFrame, label: str, size: int) -> DataFrame:
    """Return one row whose ``top`` lists the ``size`` largest counts as ``(name, count)``, breaking ties by label."""
    top_counts = counts.orderBy(desc("count"), label).limit(size)
    sorted_counts = sort_array(
        collect_list(struct((-col("count")).alias("negated"), label))
    )
    entries = transform(
        sorted_counts,
        lambda row: struct(row[label].alias("name"), (-row["negated"]).alias("count")),
    )
    return top_counts.agg(entries.alias("top"))


def rank_counts(counts: DataFrame, label: str, size: int) -> DataFrame:
    """Return ``(rank, label, count)`` for the ``size`` largest counts in rank order, breaking ties by label."""
    entries = collect_top_n(counts, label, size).select(
        posexplode("top").alias("index", "entry")
    )
    rank = (col("index") + 1).cast("bigint")
    return entries.select(
        rank.alias("rank"), col("entry.name").alias(label), "entry.count"
    )


def get_top_values(df: DataFrame, label: str, size: int) -> DataFrame:
    """Return ``(rank, label, count)`` for the ``size`` most frequent values of a column."""
    return rank_counts(df.groupBy(label).count(), label, size)


def get_top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], score: str, label: str, size: int
) -> DataFrame:
    """Return the ``size`` highest-scoring rows per group with their ``rank``, breaking ties by label.

    Spark applies the limit on both sides of the shuffle, so a skewed group shuffles only ``size`` rows per task.
    """
    rank_window = Window.partitionBy(*group_keys).orderBy(desc(score), label)
    ranked = df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= size
    )
    return ranked.withColumn("rank", col("rank").cast("bigint"))
