"""Posting volume over time: by month, by day, by region and by city."""

from collections.abc import Iterable
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    trunc,
    try_divide,
    unix_date,
)

from jobtide.defaults import FOCUS_REGION, REPORT_TIME, TREND_DAYS
from jobtide.functions.dates import (
    effective_day,
    effective_within,
    month_number,
    month_of,
)
from jobtide.functions.text import has_whole_word
from jobtide.market.postings import read_cleaned
from jobtide.operators.cleaning import filter_dated_postings, filter_city_postings
from jobtide.operators.terms import Vocabulary
from jobtide.sources.tables import read_table

SMOOTHING_DAYS = 7


def count_by_month(cleaned: DataFrame) -> DataFrame:
    """Count postings by publication month, in chronological order. Months with no postings are omitted."""
    counts = (
        filter_dated_postings(cleaned)
        .groupBy(trunc("posted_at", "month").alias("first_day"))
        .count()
    )
    return counts.orderBy("first_day").select(
        month_of("first_day").alias("month"), "count"
    )


def count_by_day(
    cleaned: DataFrame, as_of: datetime = REPORT_TIME, days: int = TREND_DAYS
) -> DataFrame:
    """Count postings by day over the trailing window, in chronological order. Undated postings use their load date."""
    counts = (
        cleaned.filter(effective_within(as_of, days))
        .groupBy(effective_day().alias("day"))
        .count()
    )
    return counts.orderBy("day")


def filter_by_region(
    cleaned: DataFrame, terms: Iterable[str] = FOCUS_REGION
) -> DataFrame:
    """Return postings whose location contains any of ``terms`` as a whole word."""
    return cleaned.filter(has_whole_word(col("location"), terms))


def build_region_time_series(
    postings: DataFrame,
    region_terms: DataFrame,
    as_of: datetime = REPORT_TIME,
    days: int = TREND_DAYS,
) -> DataFrame:
    """Return daily posting counts and a seven-day moving average per region for the last ``days`` days."""
    last_day = as_of.date()
    first_day = last_day - timedelta(days=days - 1)
    in_lookback = effective_within(
        datetime.combine(first_day, time.min), SMOOTHING_DAYS - 1
    )

    # Aggregate before term matching, since there are far fewer locations than postings.
    location_counts = (
        postings.filter(in_lookback & (effective_day() <= last_day))
        .groupBy("location", effective_day().alias("day"))
        .agg(count("*").alias("postings"))
    )
    tagged = Vocabulary(region_terms, "region_name").tag(
        location_counts, "location", "regions"
    )
    observed = tagged.select(explode("regions").alias("region_name"), "day", "postings")
    date_spine = explode(sequence(lit(first_day), lit(last_day))).alias("day")
    zeros = (
        region_terms.select("region_name")
        .distinct()
        .select("region_name", date_spine, lit(0).alias("postings"))
    )

    daily = (
        observed.unionByName(zeros)
        .groupBy("region_name", "day")
        .agg(F.sum("postings").alias("postings"))
    )
    window = (
        Window.partitionBy("region_name")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - SMOOTHING_DAYS, 0)
    )
    return daily.withColumn(
        "avg_7d", F.sum("postings").over(window) / SMOOTHING_DAYS
    ).filter(col("day") >= first_day)


def compute_city_growth(cleaned: DataFrame) -> DataFrame:
    """Return monthly counts per city with prior-month and prior-year counts, monthly growth and a running total."""
    monthly = (
        filter_dated_postings(filter_city_postings(cleaned))
        .groupBy("city", trunc("posted_at", "month").alias("first_day"))
        .agg(count("*").alias("postings"))
        .withColumn("month_number", month_number("first_day"))
    )
    city_window = Window.partitionBy("city").orderBy("month_number")

    def get_lagged_count(months: int) -> Column:
        return coalesce(
            F.sum("postings").over(city_window.rangeBetween(-months, -months)), lit(0)
        )

    return monthly.select(
        "city",
        month_of("first_day").alias("month"),
        "postings",
        get_lagged_count(1).alias("previous_month"),
        get_lagged_count(12).alias("previous_year"),
        try_divide(col("postings") - get_lagged_count(1), get_lagged_count(1)).alias(
            "growth"
        ),
        F.sum("postings").over(city_window).alias("running_total"),
    )


def jobs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting counts by publication month over the full history."""
    return count_by_month(read_cleaned(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily posting counts for the last 90 days."""
    return count_by_day(read_cleaned(spark, data_dir))


def regional_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily posting counts in Rome and Lazio for the last 90 days."""
    return count_by_day(filter_by_region(read_cleaned(spark, data_dir)))


def all_region_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zero-filled 90-day time series with a seven-day moving average for each region in ``region_terms``."""
    return build_region_time_series(
        read_table(spark, data_dir, "job_postings"),
        read_table(spark, data_dir, "region_terms"),
    )


def city_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's monthly volume with the previous month and the same month of the previous year."""
    return compute_city_growth(read_cleaned(spark, data_dir))
