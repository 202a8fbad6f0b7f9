"""Listing lifecycle metrics from daily observations: churn, survival and search term overlap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    desc,
    explode,
    lag,
    max_by,
    product,
    size,
    sort_array,
    to_date,
    when,
)

from jobtide.functions.aggregates import sum_if
from jobtide.operators.pairs import explode_pairs, generate_pairs
from jobtide.operators.validation import get_valid_records
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import read_table


def get_valid_hits_with_day(hits: DataFrame) -> DataFrame:
    """Return valid hits with the fetch date in a ``day`` column."""
    return get_valid_records(hits).withColumn("day", to_date("fetched_at"))


def compute_daily_churn(hits: DataFrame) -> DataFrame:
    """Count new, continuing, returned and dropped ads for each day with listings.

    Days with no collected data are skipped, so an outage does not look like mass closure.
    """
    daily_ads = get_valid_hits_with_day(hits).select("ad_id", "day").distinct()
    transitions = (
        daily_ads.withColumn(
            "last_seen", lag("day").over(Window.partitionBy("ad_id").orderBy("day"))
        )
        .groupBy("day", "last_seen")
        .count()
    )
    # The previous collection day is not known yet, but only the maximum last_seen can match it.
    daily_counts = transitions.groupBy("day").agg(
        F.sum("count").alias("listed"),
        sum_if(col("last_seen").isNull(), "count").alias("new_ads"),
        F.max("last_seen").alias("latest_seen"),
        max_by("count", "last_seen").alias("seen_then"),
    )
    day_window = Window.orderBy("day")
    continuing = when(
        col("latest_seen") == lag("day").over(day_window), col("seen_then")
    ).otherwise(0)
    return daily_counts.withColumn("continuing", continuing).select(
        "day",
        "listed",
        "new_ads",
        "continuing",
        (col("listed") - col("new_ads") - col("continuing")).alias("returned"),
        (lag("listed", default=0).over(day_window) - col("continuing")).alias(
            "dropped"
        ),
    )


def estimate_survival(hits: DataFrame, closed_after_days: int = 7) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of listings for each search term.

    A listing is closed once it has not been seen for ``closed_after_days``. Listings present on
    the feed's first day are excluded because their start date is unknown.
    """
    listings = (
        get_valid_hits_with_day(hits)
        .groupBy("query", "ad_id")
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
    )
    spans = materialize(listings.groupBy("query", "first", "last").count(), "spans")
    feed_start = spans.agg(F.min("first")).scalar()
    feed_end = spans.agg(F.max("last")).scalar()

    durations = (
        spans.filter(col("first") > feed_start)
        .withColumn(
            "closed",
            when(
                datediff(feed_end, "last") >= closed_after_days, col("count")
            ).otherwise(0),
        )
        .groupBy("query", (datediff("last", "first") + 1).cast("bigint").alias("days"))
        .agg(F.sum("count").alias("ended"), F.sum("closed").alias("closed"))
    )
    term_window = Window.partitionBy("query")
    survival_probability = product(1 - col("closed") / col("at_risk")).over(
        term_window.orderBy("days")
    )
    return durations.withColumn(
        "at_risk", F.sum("ended").over(term_window.orderBy(desc("days")))
    ).select(
        "query", "days", "at_risk", "closed", survival_probability.alias("survival")
    )


def compute_term_overlap(hits: DataFrame) -> DataFrame:
    """For each pair of search terms, count their shared ads and the ads exclusive to each across all terms.

    Ads are pre-aggregated by term set, so pairs are generated between terms, never between ads.
    """
    ad_terms = get_valid_records(hits).select("ad_id", "query").distinct()
    term_sets = ad_terms.groupBy("ad_id").agg(
        sort_array(collect_list("query")).alias("terms")
    )
    term_sets = materialize(term_sets.groupBy("terms").count(), "term-sets")

    term_counts = (
        term_sets.withColumn("query", explode("terms"))
        .groupBy("query")
        .agg(
            F.sum("count").alias("ads"),
            sum_if(size("terms") == 1, "count").alias("exclusive"),
        )
    )
    pairs = generate_pairs(term_counts, "query", "a", "b").select(
        *(
            col(side)[name].alias(f"{name}_{side}")
            for name in term_counts.columns
            for side in "ab"
        )
    )
    shared_counts = (
        explode_pairs(term_sets, "terms", "query_a", "query_b")
        .groupBy("query_a", "query_b")
        .agg(F.sum("count").alias("shared"))
    )
    jaccard = col("shared") / (col("ads_a") + col("ads_b") - col("shared"))
    return (
        pairs.join(shared_counts, ["query_a", "query_b"], "left")
        .fillna(0)
        .withColumn("jaccard", jaccard)
        .select(
            "query_a",
            "query_b",
            "ads_a",
            "ads_b",
            "shared",
            "jaccard",
            "exclusive_a",
            "exclusive_b",
        )
    )


def daily_listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returned and dropped ads per day."""
    return compute_daily_churn(read_table(spark, data_dir, "search_hits"))


def listing_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long ads stay listed per search term, treating open listings as right-censored."""
    return estimate_survival(read_table(spark, data_dir, "search_hits"))


def search_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overlap between search terms to show which add coverage and which are redundant."""
    return compute_term_overlap(read_table(spark, data_dir, "search_hits"))
