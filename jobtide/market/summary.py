"""Summary metrics: current values, daily history, and totals by geographic level and month."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    greatest,
    inline,
    lit,
    struct,
    to_date,
)

from jobtide.defaults import REPORT_TIME, SUMMARY_LIST_SIZE, MISSING_DATE_LABEL
from jobtide.functions.aggregates import sum_if
from jobtide.functions.dates import posted_within
from jobtide.functions.text import blank_to_null
from jobtide.market.postings import read_cleaned
from jobtide.operators.cleaning import with_company
from jobtide.operators.ranking import collect_top_n

RECENT_WINDOWS = {"jobs_last_30_days": 30, "jobs_last_7_days": 7}
SUMMARY_METRICS = ["total_jobs", "companies_distinct", *RECENT_WINDOWS]

SUBTOTAL_LABEL = "all"


def compute_summary_metrics(
    cleaned: DataFrame, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return one row with counts of all postings, distinct companies, and postings in the last 30 and 7 days."""
    return cleaned.agg(
        count("*").alias("total_jobs"),
        count_distinct(blank_to_null("company")).alias("companies_distinct"),
        *(
            count_if(posted_within(as_of, days)).alias(name)
            for name, days in RECENT_WINDOWS.items()
        ),
    )


def summarize(
    cleaned: DataFrame,
    as_of: datetime = REPORT_TIME,
    list_size: int = SUMMARY_LIST_SIZE,
) -> DataFrame:
    """Return the summary metrics, plus the top cities and titles as ordered lists of name and count.

    Unlike the city ranking, the city list uses the first component of every location, at any geographic level.
    """
    return compute_summary_metrics(cleaned, as_of).select(
        lit(as_of.isoformat(sep=" ", timespec="seconds")).alias("generated_at"),
        *SUMMARY_METRICS,
        collect_top_n(cleaned.groupBy("city").count(), "city", list_size)
        .scalar()
        .alias("top_cities"),
        collect_top_n(cleaned.groupBy("title").count(), "title", list_size)
        .scalar()
        .alias("top_titles"),
    )


def compute_metrics_by_load_day(cleaned: DataFrame) -> DataFrame:
    """Compute point-in-time summary metrics, as a noon report would show them on each load date.

    To avoid recounting per day, each posting emits a positive delta on its load date and a negative
    delta when it leaves the window. Each metric is then a running sum over one row per calendar day.
    """
    loaded_postings = cleaned.filter(col("created_at").isNotNull()).withColumn(
        "loaded", to_date("created_at")
    )
    load_date = col("loaded")
    posting_count = col("count")

    deltas = [_metric_delta("total_jobs", load_date, posting_count)]
    for name, days in RECENT_WINDOWS.items():
        expiry_date = greatest(load_date, date_add("posted_at", days))
        deltas += [
            _metric_delta(name, load_date, posting_count),
            _metric_delta(name, expiry_date, -posting_count),
        ]
    posting_deltas = (
        loaded_postings.groupBy("loaded", "posted_at")
        .count()
        .select(inline(array(*deltas)))
    )
    first_seen = (
        with_company(loaded_postings)
        .groupBy("company")
        .agg(F.min(load_date).alias("loaded"))
    )
    company_deltas = first_seen.select(
        inline(array(_metric_delta("companies_distinct", load_date, lit(1))))
    )

    delta_sums = (
        sum_if(col("figure") == name, "change").alias(name) for name in SUMMARY_METRICS
    )
    daily_deltas = (
        posting_deltas.unionByName(company_deltas)
        .groupBy("report_day")
        .agg(*delta_sums)
    )
    running_window = Window.orderBy("report_day")
    return (
        daily_deltas.withColumn("has_load", col("total_jobs") > 0)
        .withColumns(
            {name: F.sum(name).over(running_window) for name in SUMMARY_METRICS}
        )
        .filter("has_load")
        .drop("has_load")
    )


def count_by_level_and_month(cleaned: DataFrame) -> DataFrame:
    """Count postings and distinct companies per geographic level and month; ``all`` marks a subtotal."""
    per_company = cleaned.groupBy(
        "geo_level",
        coalesce("month", lit(MISSING_DATE_LABEL)).alias("month"),
        blank_to_null("company").alias("company"),
    ).count()
    totals = per_company.cube("geo_level", "month").agg(
        F.sum("count").alias("postings"), count_distinct("company").alias("companies")
    )
    # A cube over empty input has no grand total, so union in a row of zeros.
    zero_row = cleaned.sparkSession.sql("VALUES (NULL, NULL, 0, 0)")
    return (
        totals.union(zero_row)
        .fillna(SUBTOTAL_LABEL)
        .groupBy("geo_level", "month")
        .agg(F.sum("postings").alias("postings"), F.sum("companies").alias("companies"))
    )


def _metric_delta(metric: str, day: Column, delta: Column) -> Column:
    return struct(
        lit(metric).alias("figure"), day.alias("report_day"), delta.alias("change")
    )


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four summary metrics for each historical load date."""
    return compute_metrics_by_load_day(read_cleaned(spark, data_dir))


def geo_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting and distinct company counts by geographic level and month, with subtotals."""
    return count_by_level_and_month(read_cleaned(spark, data_dir))
