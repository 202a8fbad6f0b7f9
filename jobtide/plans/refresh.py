"""Daily refresh pipeline: run ingest, load and report from a single entry point."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from jobtide.defaults import MAX_PAGES, REFRESH_TIME, SOURCE
from jobtide.plans.exports import SUMMARY
from jobtide.plans.ingest import sound_runs
from jobtide.plans.load import load_runs
from jobtide.plans.report import publish_report, extract_report_metrics
from jobtide.sources.landing import read_landed_pages, write_landed_pages
from jobtide.sources.postings import open_table, read_postings
from jobtide.sources.scratch import create_scratch_folder
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table, get_table_path


class RefreshCounters(NamedTuple):
    """Counts of rejected runs (failed page or oversized value), and of invalid rows and dates in the other runs."""

    void_runs: int
    invalid_rows: int
    invalid_dates: int


def refresh_market(
    landing_path: str,
    table: Store,
    report_root: str,
    as_of: datetime,
    source: str = SOURCE,
    max_pages: int = MAX_PAGES,
) -> RefreshCounters:
    """Load the responses in ``landing_path`` and publish a report from the updated table.

    An error in one stage stops the later ones. The load is committed before the report starts, so
    a report failure does not roll it back. Hits are loaded directly, without CSV staging.
    """
    with sound_runs(read_landed_pages(table.spark, landing_path), table, max_pages) as (
        hits,
        failed_run_count,
    ):
        load_stats = load_runs(hits, table, source)
    publish_report(read_postings(table), report_root, as_of)
    return RefreshCounters(
        failed_run_count + load_stats.rolled_back,
        load_stats.invalid_rows,
        load_stats.invalid_dates,
    )


def market_refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored postings from the archived responses.

    Returns ``(figure, value)`` rows for the summary metrics, monthly posting counts and refresh counters.
    """
    work_dir = create_scratch_folder(spark, "refresh")
    write_landed_pages(
        read_table(spark, data_dir, "search_pages"), f"{work_dir}/landing"
    )
    table = open_table(
        spark, f"{work_dir}/table", get_table_path(data_dir, "job_postings")
    )
    counters = refresh_market(
        f"{work_dir}/landing", table, f"{work_dir}/report", REFRESH_TIME
    )

    metrics_df = extract_report_metrics(Store(spark, f"{work_dir}/report")).filter(
        col("section").isin(SUMMARY, "months")
    )
    counter_structs = (
        struct(lit(name), lit(value).cast("bigint"))
        for name, value in counters._asdict().items()
    )
    counters_df = spark.range(1, numPartitions=1).select(
        inline(array(*counter_structs))
    )
    return metrics_df.select(col("label").alias("figure"), "value").union(counters_df)
