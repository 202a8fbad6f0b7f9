"""Forecast daily posting counts per city.

Most cities have too few postings to estimate their own weekly seasonality, so the forecast is
top-down: the recent national level is distributed across weekdays and multiplied by the city's share.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    datediff,
    get,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    struct,
    try_divide,
    zeroifnull,
)

from jobtide.functions.aggregates import sum_if
from jobtide.market.postings import read_cleaned
from jobtide.operators.cleaning import filter_city_postings
from jobtide.operators.joins import lookup_join
from jobtide.sources.scratch import materialize

FORECAST_START = date(2024, 3, 1)

RECENT_DAYS = 28
# Half-life of the exponential decay weights applied to the full history.
HALF_LIFE_DAYS = 364

# Daily volume above this multiple of the weighted median is treated as bulk posting and capped.
BULK_FACTOR = 2

# Prior strength: at this many postings, a city's recent volume and long-run share have equal weight.
PRIOR_POSTINGS = 200


def forecast_cities(
    cleaned: DataFrame,
    start: date = FORECAST_START,
    days: int = 28,
    min_postings: int = 30,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast ``days`` days of postings for each city with at least ``min_postings`` before ``start``.

    Each ``forecast`` is returned with the observed count (``actual``) and the recent daily mean (``baseline``).
    The forecast uses all postings before ``start`` and none on or after it.
    """
    age, count = col("age"), col("count")
    postings = filter_city_postings(cleaned).filter(
        col("posted_at") < start + timedelta(days=days)
    )
    daily = materialize(
        postings.groupBy(
            "city", datediff(lit(start), "posted_at").alias("age")
        ).count(),
        "daily",
    )
    history = materialize(_compute_daily_weights(daily, half_life_days), "history")

    city_stats = (
        lookup_join(daily, history, "age", "left")
        .groupBy("city")
        .agg(
            sum_if(age >= 1, count).alias("earlier"),
            (sum_if(age.between(1, RECENT_DAYS), count) / RECENT_DAYS).alias(
                "baseline"
            ),
            sum_if(age >= 1, count * col("scale") * col("decay")).alias("long_run"),
            sum_if(age.between(1, RECENT_DAYS), count * col("scale")).alias("recent"),
            array(*(sum_if(age == -offset, count) for offset in range(days))).alias(
                "actuals"
            ),
        )
    )
    eligible = city_stats.filter(col("earlier") >= min_postings).withColumn(
        "national", _estimate_national_factors(history)
    )
    expected = col("long_run") * col("national.recent_share")
    weekly_level = (
        expected
        * (col("recent") + PRIOR_POSTINGS)
        / (expected + PRIOR_POSTINGS)
        * 7
        / RECENT_DAYS
    )
    forecast = weekly_level * get("national.share_by_weekday", col("n") % 7)
    return eligible.select("*", posexplode("actuals").alias("n", "actual")).select(
        "city",
        date_add(lit(start), "n").alias("day"),
        "actual",
        "baseline",
        forecast.alias("forecast"),
    )


def _compute_daily_weights(daily: DataFrame, half_life_days: float) -> DataFrame:
    """Compute each historical day's national ``volume``, outlier-capping ``scale`` and ``decay`` weight.

    ``age`` is the number of days before the forecast start, so the preceding day has age 1.
    """
    volumes = (
        daily.filter(col("age") >= 1).groupBy("age").agg(F.sum("count").alias("volume"))
    )
    weighted = volumes.withColumn("decay", F.pow(0.5, col("age") / half_life_days))
    median_volume = weighted.agg(
        percentile("volume", 0.5, ceil(1_000 * col("decay")))
    ).scalar()
    return weighted.withColumn(
        "scale", least(BULK_FACTOR * median_volume / col("volume"), lit(1.0))
    )


def _estimate_national_factors(history: DataFrame) -> Column:
    """Estimate the national ratio of recent to long-run volume and each weekday's share of volume.

    Weekday 0 is the weekday of the forecast start.
    """
    age = col("age")
    capped_volume = col("volume") * col("scale")
    long_run = capped_volume * col("decay")

    def compute_share(condition: Column, volume: Column) -> Column:
        return zeroifnull(try_divide(sum_if(condition, volume), F.sum(long_run)))

    weekday_shares = array(
        *(
            compute_share(pmod(-age, lit(7)) == weekday, long_run)
            for weekday in range(7)
        )
    )
    recent_share = compute_share(age <= RECENT_DAYS, capped_volume)
    return history.agg(
        struct(
            recent_share.alias("recent_share"), weekday_shares.alias("share_by_weekday")
        )
    ).scalar()


def forecast_city_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of daily forecasts and actuals for each city with enough postings."""
    return forecast_cities(read_cleaned(spark, data_dir))
