"""Build a report from the postings table and publish it atomically as a folder of CSV datasets."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobtide.defaults import REPORT_TIME
from jobtide.market.rankings import rank_cities, rank_companies, rank_titles
from jobtide.market.summary import SUMMARY_METRICS
from jobtide.market.trends import count_by_day, count_by_month, filter_by_region
from jobtide.operators.cleaning import clean_postings
from jobtide.plans.exports import (
    CLEANED,
    SUMMARY,
    select_cleaned_export_columns,
    export_in_place,
    read_export,
    build_summary_row,
    write_export,
)
from jobtide.sources.scratch import create_scratch_folder
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table

# Maps each ranking and time series in the report to its label column.
SECTIONS = {
    "cities": "city",
    "companies": "company",
    "titles": "title",
    "months": "month",
    "trend": "day",
    "regional_trend": "day",
}


def publish_report(
    postings: DataFrame, root: str, as_of: datetime = REPORT_TIME
) -> Store:
    """Write the cleaned postings, the summary and all ``SECTIONS``, then atomically replace the previous report.

    Each output runs its own scan of the columns it needs, so ``postings`` must return the same rows
    on every read. A ``Store`` read does; ``materialize`` a database table first. Outputs are written
    concurrently so that the large export does not block the small ones.
    """
    cleaned_df = clean_postings(postings)
    outputs = {
        CLEANED: select_cleaned_export_columns(cleaned_df),
        SUMMARY: build_summary_row(cleaned_df, as_of),
        "cities": rank_cities(cleaned_df),
        "companies": rank_companies(cleaned_df),
        "titles": rank_titles(cleaned_df),
        "months": count_by_month(cleaned_df),
        "trend": count_by_day(cleaned_df, as_of),
        "regional_trend": count_by_day(filter_by_region(cleaned_df), as_of),
    }
    report = Store(postings.sparkSession, root)

    @inheritable_thread_target(report.spark)
    def write_output(name: str) -> None:
        write_export(report, name, outputs[name])

    with ThreadPoolExecutor(len(outputs)) as pool:
        list(pool.map(write_output, outputs))
    report.commit()
    return report


def export_report(report: Store, folder: str) -> None:
    """Copy each dataset of a published report to ``folder/NAME/``, keeping paths stable across runs."""
    for name in report.names():
        df = read_export(report, name)
        # Rankings and time series are small, so write each as one sorted file for use in spreadsheets.
        export_df = (
            df
            if name == CLEANED
            else df.coalesce(1).sortWithinPartitions(df.columns[0])
        )
        export_in_place(export_df, f"{folder}/{name}")


def extract_report_metrics(report: Store) -> DataFrame:
    """Return all metrics of a published report as ``(section, label, value)`` rows."""
    summary_df = read_export(report, SUMMARY).withColumn("section", lit(SUMMARY))
    section_dfs = (
        read_export(report, name).select(
            lit(name), col(label_col).cast("string"), "count"
        )
        for name, label_col in SECTIONS.items()
    )
    return reduce(
        DataFrame.union,
        section_dfs,
        summary_df.unpivot("section", SUMMARY_METRICS, "label", "value"),
    )


def publish_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report on the stored postings and read back its metrics."""
    return extract_report_metrics(
        publish_report(
            read_table(spark, data_dir, "job_postings"),
            create_scratch_folder(spark, "report"),
        )
    )
