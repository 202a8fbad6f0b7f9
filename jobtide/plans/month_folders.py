"""Partition the postings table by publication month, so a load rewrites only the affected partitions.

An update to ``posted_at`` can move a posting between partitions. Both are then rewritten and
replaced in a single commit; a partition that becomes empty is dropped from the table.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count_if, explode, lit

from jobtide.functions.dates import month_or_undated
from jobtide.operators.key_sets import KeySet
from jobtide.operators.upsert import (
    TRACKED_COLUMNS,
    TRACKED_POSTINGS,
    batch_from_hits,
    changed_postings,
    highest_id,
)
from jobtide.operators.validation import get_valid_records
from jobtide.sources import files
from jobtide.sources.scratch import cached, materialize, create_scratch_folder
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table


def create_month_table(postings: DataFrame, root: str) -> Store:
    """Store postings under ``root``, with one dataset per month."""
    table = Store(postings.sparkSession, root)
    _overwrite_month_partitions(table, table.names(), postings)
    return table


def read_months(table: Store, months: Iterable[str] | None = None) -> DataFrame:
    """Read postings for the given months (all by default). Other partitions are pruned before file listing."""
    folders = [
        table.folder(month)
        for month in (table.names() if months is None else months)
        if month in table
    ]
    return table.spark.read.schema(TRACKED_POSTINGS).parquet(*folders)


def upsert_months(table: Store, batch: DataFrame) -> DataFrame:
    """Upsert a batch with one row per ad, and return ``(ad_id, old_month, month)`` for each changed posting."""
    existing_df = read_months(table)
    with cached(batch):
        matched_df = materialize(
            KeySet(batch.select("ad_id")).keep(existing_df), "matches"
        )
        changes = materialize(
            _with_months(
                matched_df, changed_postings(matched_df, batch, highest_id(existing_df))
            ),
            "changes",
        )

    affected_months_df = changes.select(
        explode(array_compact(array("month", "old_month")))
    ).distinct()
    # Safe to collect: there is at most one row per calendar month.
    affected_months = [month for (month,) in affected_months_df.collect()]
    if affected_months:
        unchanged_df = KeySet(changes.select("ad_id")).remove(
            read_months(table, affected_months)
        )
        _overwrite_month_partitions(
            table,
            affected_months,
            unchanged_df.unionByName(changes.select(*TRACKED_COLUMNS)),
        )
    return changes.select("ad_id", "old_month", "month")


def reconcile_monthly_counts(
    before_df: DataFrame, changes: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Count each month's postings before and after an upsert, and those inserted, moved in and moved out."""
    moved_df = changes.filter(col("old_month") != col("month"))
    metric_dfs = {
        "rows_before": before_df.select(month_or_undated("posted_at")),
        "inserted": changes.filter(col("old_month").isNull()).select("month"),
        "moved_in": moved_df.select("month"),
        "moved_out": moved_df.select("old_month"),
        "rows_after": after_df.select(month_or_undated("posted_at")),
    }
    labelled_dfs = (
        df.toDF("month").withColumn("entry", lit(name))
        for name, df in metric_dfs.items()
    )
    counts = (count_if(col("entry") == name).alias(name) for name in metric_dfs)
    return reduce(DataFrame.unionByName, labelled_dfs).groupBy("month").agg(*counts)


def _with_months(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Add ``month`` to ``after_df``, along with ``old_month`` for postings that exist in ``before_df``."""
    month = month_or_undated("posted_at")
    return after_df.withColumn("month", month).join(
        before_df.select("ad_id", month.alias("old_month")), "ad_id", "left"
    )


def _overwrite_month_partitions(
    table: Store, months: Iterable[str], postings: DataFrame
) -> None:
    folder = table.new_folder("months")
    # Rebalance to coalesce a small month into one file and split a large month across tasks.
    rebalanced_df = postings.withColumn("month", month_or_undated("posted_at")).hint(
        "rebalance", "month"
    )
    rebalanced_df.write.partitionBy("month").parquet(folder)
    for month in months:
        table.unregister(month)
    for name in files.list_names(table.spark, folder):
        table.register(
            name.removeprefix("month="), f"{folder}/{name}", TRACKED_POSTINGS
        )
    table.commit()


def refresh_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the postings by month, upsert all valid hits and reconcile the monthly row counts."""
    postings = read_table(spark, data_dir, "job_postings")
    table = create_month_table(postings, create_scratch_folder(spark, "months"))
    changes = upsert_months(
        table,
        batch_from_hits(get_valid_records(read_table(spark, data_dir, "search_hits"))),
    )
    return reconcile_monthly_counts(
        postings, changes, read_months(Store(spark, table.root))
    )
