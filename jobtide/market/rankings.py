"""Location, company and title rankings. Values are grouped by exact match, with ties broken lexicographically."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, when

from jobtide.defaults import RANKING_SIZE, REPORT_TIME
from jobtide.market.postings import read_cleaned
from jobtide.operators.cleaning import filter_city_postings, with_company
from jobtide.operators.ranking import get_top_n_per_group, get_top_values


def rank_cities(cleaned: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the most frequent cities, excluding province- and country-level postings, which would dominate."""
    return get_top_values(cleaned.filter(col("geo_level") == "city"), "city", size)


def rank_provinces(cleaned: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the most frequent provinces among province-level postings."""
    return get_top_values(
        cleaned.filter(col("geo_level") == "province"), "province", size
    )


def rank_companies(cleaned: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the most frequent companies, excluding postings without a company."""
    return get_top_values(with_company(cleaned), "company", size)


def rank_titles(cleaned: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the most frequent titles. Empty titles are ranked like any other value."""
    return get_top_values(cleaned, "title", size)


def rank_titles_by_city(cleaned: DataFrame, size: int = 10) -> DataFrame:
    """Return each city's most frequent titles with their share of the city's postings."""
    counts = (
        filter_city_postings(cleaned)
        .groupBy("city", "title")
        .agg(count("*").alias("postings"))
    )
    totals = counts.groupBy("city").agg(F.sum("postings").alias("city_postings"))
    ranked = get_top_n_per_group(counts, ["city"], "postings", "title", size).join(
        totals, "city"
    )
    share = col("postings") / col("city_postings")
    return ranked.select("city", "rank", "title", "postings", share.alias("share"))


def rank_title_changes(
    cleaned: DataFrame,
    as_of: datetime = REPORT_TIME,
    days: int = 30,
    size: int = RANKING_SIZE,
) -> DataFrame:
    """Return the lowercased titles with the largest gains and losses in the last ``days`` versus the prior period."""
    today = as_of.date()
    is_recent = col("posted_at") > today - timedelta(days=days)
    changes = (
        cleaned.filter(
            col("posted_at").between(today - timedelta(days=2 * days - 1), today)
            & (col("title") != "")
        )
        .groupBy(lower("title").alias("title"))
        .agg(count_if(is_recent).alias("recent"), count_if(~is_recent).alias("earlier"))
        .withColumn("change", col("recent") - col("earlier"))
        .filter(col("change") != 0)
        .withColumn("direction", when(col("change") > 0, "rising").otherwise("falling"))
        .withColumn("magnitude", F.abs("change"))
    )
    top_changes = get_top_n_per_group(
        changes, ["direction"], "magnitude", "title", size
    )
    return top_changes.select(
        "direction", "rank", "title", "recent", "earlier", "change"
    )


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 cities with the most city-level postings."""
    return rank_cities(read_cleaned(spark, data_dir))


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 provinces with the most province-level postings."""
    return rank_provinces(read_cleaned(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 companies with the most postings."""
    return rank_companies(read_cleaned(spark, data_dir))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent job titles."""
    return rank_titles(read_cleaned(spark, data_dir))


def top_titles_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent job titles in each city."""
    return rank_titles_by_city(read_cleaned(spark, data_dir))


def rising_and_falling_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 rising and top 15 falling titles by change in posting count over the last 30 days."""
    return rank_title_changes(read_cleaned(spark, data_dir))
