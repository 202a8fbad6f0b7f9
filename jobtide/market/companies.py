"""Company reports: rankings, profiles, concentration by city, cohort retention and volume spikes.

Postings can be heavily skewed towards a single agency. They are therefore always aggregated first,
so a window partitioned by company processes only one row per day or month.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    lit,
    min_by,
    struct,
    trunc,
    unix_date,
    when,
)

from jobtide.defaults import RANKING_SIZE, REPORT_TIME
from jobtide.functions.dates import month_number, month_of, posted_within
from jobtide.functions.text import blank_to_null
from jobtide.market.postings import read_cleaned
from jobtide.operators.cleaning import (
    filter_dated_postings,
    filter_city_postings,
    with_company,
)
from jobtide.operators.joins import broadcast_if_small
from jobtide.operators.ranking import get_top_n_per_group
from jobtide.sources.scratch import materialize


def rank_companies_by_month(cleaned: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return each month's top companies with their rank and posting count in the previous calendar month.

    To avoid a full sort of each month, the previous rank is computed as one plus the number of
    companies that ranked higher.
    """
    counts = materialize(_count_by_company_and_month(cleaned), "company-months")
    previous_counts = counts.select(
        add_months("first_day", 1).alias("first_day"),
        "company",
        col("postings").alias("previous_postings"),
    )
    top_n = get_top_n_per_group(counts, ["first_day"], "postings", "company", size)
    leaders = materialize(
        top_n.join(previous_counts, ["first_day", "company"], "left"), "leaders"
    )

    sort_key = struct((-col("previous_postings")).alias("negated"), "company")
    previous_ranks = (
        previous_counts.select("first_day", sort_key.alias("rival"))
        .join(
            broadcast_if_small(
                leaders.dropna(subset="previous_postings"), leaders.count()
            ),
            "first_day",
        )
        .groupBy("first_day", "rank")
        .agg((count_if(col("rival") < sort_key) + 1).alias("previous_rank"))
    )
    return leaders.join(previous_ranks, ["first_day", "rank"], "left").select(
        month_of("first_day").alias("month"),
        "rank",
        "company",
        "postings",
        "previous_rank",
        coalesce("previous_postings", lit(0)).alias("previous_postings"),
    )


def profile_companies(cleaned: DataFrame, as_of: datetime = REPORT_TIME) -> DataFrame:
    """Return each company's posting volume, distinct title and location counts, top title and recent activity."""
    postings = with_company(cleaned).select(
        "company",
        blank_to_null("title").alias("title"),
        blank_to_null("location").alias("location"),
        trunc("posted_at", "month").alias("first_day"),
        "posted_at",
    )
    # Aggregate each company by title, location and month in one scan. The month grouping counts every posting once.
    dimensions = ["title", "location", "first_day"]
    counts = postings.groupingSets(
        [["company", dimension] for dimension in dimensions], "company", *dimensions
    ).agg(
        count("*").alias("postings"),
        count_if(posted_within(as_of, 30)).alias("recent"),
        F.min("posted_at").alias("first_posted"),
        F.max("posted_at").alias("last_posted"),
        (grouping("first_day") == 0).alias("by_month"),
    )
    by_month = col("by_month")
    title_sort_key = when(col("title").isNotNull(), struct(-col("postings"), "title"))
    return counts.groupBy("company").agg(
        F.sum(when(by_month, col("postings"))).alias("postings"),
        count("title").alias("titles"),
        count("location").alias("locations"),
        min_by("title", title_sort_key).alias("main_title"),
        F.min("first_posted").alias("first_posted"),
        F.max("last_posted").alias("last_posted"),
        count("first_day").alias("active_months"),
        F.sum(when(by_month, col("recent"))).alias("jobs_last_30_days"),
    )


def compute_concentration_by_city(cleaned: DataFrame) -> DataFrame:
    """Return each city's Herfindahl index (the sum of squared employer shares) and top employer."""
    counts = (
        with_company(filter_city_postings(cleaned)).groupBy("city", "company").count()
    )
    total_postings = F.sum("count")
    return counts.groupBy("city").agg(
        total_postings.alias("postings"),
        count("*").alias("companies"),
        (F.sum(F.pow("count", 2)) / F.pow(total_postings, 2)).alias("concentration"),
        min_by("company", struct(-col("count"), "company")).alias("top_company"),
        (F.max("count") / total_postings).alias("top_share"),
    )


def compute_cohort_retention(cleaned: DataFrame) -> DataFrame:
    """Compute monthly company retention, with cohorts defined by the month of the first posting."""
    first_month = F.min("first_day").over(Window.partitionBy("company"))
    months_since = (month_number("first_day") - month_number("cohort")).cast("bigint")
    return (
        _count_by_company_and_month(cleaned)
        .withColumn("cohort", first_month)
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(count("*").alias("active_companies"), F.sum("postings").alias("postings"))
        .withColumn(
            "cohort_size", F.max("active_companies").over(Window.partitionBy("cohort"))
        )
        .withColumns(
            {
                "retention": col("active_companies") / col("cohort_size"),
                "cohort": month_of("cohort"),
            }
        )
    )


def detect_volume_spikes(
    cleaned: DataFrame, days: int = 30, factor: int = 5, min_postings: int = 5
) -> DataFrame:
    """Find days when a company posts at least ``factor`` times its daily mean over the preceding ``days``."""
    postings = filter_dated_postings(with_company(cleaned)).withColumnRenamed(
        "posted_at", "day"
    )
    daily = postings.groupBy("company", "day").agg(count("*").alias("postings"))
    day_totals = daily.groupBy("day").agg(F.sum("postings").alias("day_postings"))

    lookback = (
        Window.partitionBy("company").orderBy(unix_date("day")).rangeBetween(-days, -1)
    )
    is_spike = (col("postings") >= min_postings) & (
        col("postings") * days >= col("prior_postings") * factor
    )
    spikes = daily.withColumn(
        "prior_postings", coalesce(F.sum("postings").over(lookback), lit(0))
    ).filter(is_spike)
    day_share = col("postings") / col("day_postings")
    return spikes.join(day_totals, "day").select(
        "company", "day", "postings", "prior_postings", day_share.alias("day_share")
    )


def _count_by_company_and_month(cleaned: DataFrame) -> DataFrame:
    month_start = trunc("posted_at", "month").alias("first_day")
    return (
        filter_dated_postings(with_company(cleaned))
        .groupBy("company", month_start)
        .agg(count("*").alias("postings"))
    )


def monthly_company_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 15 hiring companies with their rank in the previous month."""
    return rank_companies_by_month(read_cleaned(spark, data_dir))


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a profile of each hiring company."""
    return profile_companies(read_cleaned(spark, data_dir))


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employer concentration metrics for each city."""
    return compute_concentration_by_city(read_cleaned(spark, data_dir))


def company_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention of hiring companies, grouped by the month of their first posting."""
    return compute_cohort_retention(read_cleaned(spark, data_dir))


def company_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spikes in company posting volume, which distort trends."""
    return detect_volume_spikes(read_cleaned(spark, data_dir))
