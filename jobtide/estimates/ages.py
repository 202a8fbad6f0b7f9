"""Approximate age distribution of the ads in search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    percentile_approx,
    to_date,
    trunc,
)

from jobtide.operators.validation import get_valid_records
from jobtide.schemas import HIT_KEY
from jobtide.sources.tables import read_table

QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def estimate_age_quantiles(
    hits: DataFrame, max_rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quantiles of ad age (days from publication to fetch) per search term and week.

    Hits with a missing or future publication date are excluded.
    """
    fetch_date = to_date("fetched_at")
    ages = get_valid_records(hits).select(
        *HIT_KEY,
        "query",
        trunc(fetch_date, "week").alias("week_start"),
        datediff(fetch_date, "posted_at").alias("age")
    )
    approx_quantiles = percentile_approx(
        col("age").cast("bigint"), list(QUANTILES.values()), int(1 / max_rank_error)
    )
    weekly_stats = (
        ages.filter(col("age") >= 0)
        .distinct()
        .groupBy("query", "week_start")
        .agg(count("*").alias("hits"), approx_quantiles.alias("quantiles"))
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return weekly_stats.withColumns(quantile_cols).drop("quantiles")


def approx_listing_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ad age per search term and week."""
    return estimate_age_quantiles(read_table(spark, data_dir, "search_hits"))
