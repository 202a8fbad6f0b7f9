"""Approximate distinct counts using HyperLogLog sketches, which merge without rescanning the data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from jobtide.functions.dates import month_or_undated
from jobtide.functions.text import blank_to_null
from jobtide.market.postings import read_cleaned
from jobtide.market.summary import SUBTOTAL_LABEL
from jobtide.operators.validation import get_valid_records
from jobtide.sources.scratch import create_scratch_folder
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table

# 2 ** 14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

DAILY_SKETCHES = "daily_sketches"
ACTIVE_WINDOWS = {"ads_7d": 7, "ads_30d": 30}


def estimate_distinct_by_month(cleaned_postings: DataFrame) -> DataFrame:
    """Count postings exactly and estimate distinct companies and titles, per month and overall (``all``)."""
    monthly_sketches = cleaned_postings.groupBy(
        trunc("posted_at", "month").alias("first_day")
    ).agg(
        count("*").alias("postings"),
        hll_sketch_agg(blank_to_null("company"), SKETCH_BITS).alias("companies"),
        hll_sketch_agg(blank_to_null("title"), SKETCH_BITS).alias("titles"),
    )
    agg_exprs = [
        coalesce(F.sum("postings"), lit(0)).alias("postings"),
        _estimate_distinct_count(col("companies")).alias("companies_estimate"),
        _estimate_distinct_count(col("titles")).alias("titles_estimate"),
    ]
    grand_total = monthly_sketches.agg(lit(SUBTOTAL_LABEL).alias("month"), *agg_exprs)
    return (
        monthly_sketches.groupBy(month_or_undated("first_day").alias("month"))
        .agg(*agg_exprs)
        .unionByName(grand_total)
    )


def update_daily_sketches(hits: DataFrame, store: Store) -> None:
    """Merge the ad ids of valid hits into the stored sketch for each search term and day.

    Updates are idempotent, and a late-arriving run can be merged separately.
    """
    sketches = (
        get_valid_records(hits)
        .groupBy("query", to_date("fetched_at").alias("day"))
        .agg(hll_sketch_agg("ad_id", SKETCH_BITS).alias("ads"))
    )
    if DAILY_SKETCHES in store:
        all_sketches = sketches.unionByName(store.read(DAILY_SKETCHES))
        sketches = all_sketches.groupBy("query", "day").agg(
            hll_union_agg("ads").alias("ads")
        )
    store.replace(DAILY_SKETCHES, sketches)
    store.commit()


def estimate_active_adverts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ads over trailing 7- and 30-day windows for each stored search term and day."""
    age = col("age")
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(ACTIVE_WINDOWS.values()) - 1)))
    )
    rolling_counts = exploded.groupBy("query", date_add("day", age).alias("day")).agg(
        *(
            _estimate_distinct_count(when(age < days, col("ads"))).alias(name)
            for name, days in ACTIVE_WINDOWS.items()
        ),
        bool_or(age == 0).alias("observed"),
    )
    return rolling_counts.filter("observed").drop("observed")


def _estimate_distinct_count(sketch_col: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def approx_distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies and titles, per month and overall."""
    return estimate_distinct_by_month(read_cleaned(spark, data_dir))


def approx_active_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ads per search term over rolling windows, using only stored daily sketches."""
    store = Store(spark, create_scratch_folder(spark, "sketches"))
    update_daily_sketches(read_table(spark, data_dir, "search_hits"), store)
    return estimate_active_adverts(store.read(DAILY_SKETCHES))
