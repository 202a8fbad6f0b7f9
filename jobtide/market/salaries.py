"""Advertised minimum salaries, extracted from the raw responses because ingestion drops them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, posexplode, when

from jobtide.functions.aggregates import sum_if
from jobtide.functions.fields import parse_ad_id
from jobtide.operators.dedup import keep_last
from jobtide.operators.joins import find_hot_keys, salted_join
from jobtide.operators.paging import parse_with_marked_strings
from jobtide.operators.running import apply_skew_aware_window, with_preceding_aggregates
from jobtide.schemas import HIT_KEY, PAGE_KEY
from jobtide.sources.scratch import materialize, create_scratch_folder
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table

SALARIES = "salaries"
QUARTILES = {"p25_salary": 1, "median_salary": 2, "p75_salary": 3}

# Matches an unsigned JSON number, or a string of digits with an optional fractional part.
_AMOUNT_PATTERN = r"^(?:[0-9].*| [0-9]+(?:\.[0-9]+)?)\z"


def extract_salary_mentions(pages: DataFrame) -> DataFrame:
    """Extract results with an integer id from valid pages. ``salary`` is null unless a positive amount is given."""
    parsed = parse_with_marked_strings(
        pages, "struct<` id`: string, ` salary_min`: string>"
    )
    results = parsed.select(
        "country", "query", *PAGE_KEY, posexplode("results").alias("pos", "result")
    )
    raw_id = col("result")[" id"]
    raw_salary = col("result")[" salary_min"]
    salary = nullif(
        when(raw_salary.rlike(_AMOUNT_PATTERN), raw_salary.try_cast("double")), lit(0.0)
    )
    return (
        results.withColumns({"ad_id": parse_ad_id(raw_id), "salary": salary})
        .drop("result")
        .dropna(subset="ad_id")
    )


def get_latest_salaries(mentions: DataFrame) -> DataFrame:
    """Return ``(country, ad_id, salary)``: the latest non-null salary per country and ad, across search terms."""
    with_salary = mentions.filter(col("salary").isNotNull()).drop("query")
    return keep_last(with_salary, ["country", "ad_id"], HIT_KEY).drop(*HIT_KEY)


def compute_salary_quartiles(mentions: DataFrame, salaries: DataFrame) -> DataFrame:
    """Compute total ads, ads with a salary and exact salary quartiles per country and search term.

    Ads are pre-aggregated by salary. Terms with many distinct salaries compute their running totals in blocks.
    """
    keys, count = ["country", "query"], col("count")
    ads = (
        mentions.select(*keys, "ad_id")
        .distinct()
        .join(salaries, ["country", "ad_id"], "left")
    )
    histogram = materialize(ads.groupBy(*keys, "salary").count(), "amounts")
    has_salary = col("salary").isNotNull()
    totals = histogram.groupBy(*keys).agg(
        F.sum(count).alias("ads"),
        sum_if(has_salary, count).alias("with_salary"),
        F.count("*").alias("amounts"),
    )
    sum_exprs = {"lower": when(has_salary, count)}
    ranked = apply_skew_aware_window(
        histogram,
        keys,
        ["salary"],
        lambda df: with_preceding_aggregates(df, keys, ["salary"], sum_exprs),
    )
    quartiles = (
        F.min(
            when(
                4 * (col("lower") + count) >= quartile * col("with_salary"),
                col("salary"),
            )
        ).alias(name)
        for name, quartile in QUARTILES.items()
    )
    joined = salted_join(
        ranked, totals, find_hot_keys(totals, keys, "amounts"), "salary"
    )
    return joined.groupBy(*keys, "ads", "with_salary").agg(*quartiles)


def publish_salaries(pages: DataFrame, root: str) -> DataFrame:
    """Write the ``salaries`` table under ``root`` and return its quartiles per country and search term."""
    mentions = materialize(extract_salary_mentions(pages), "mentions")
    store = Store(pages.sparkSession, root)
    salaries = store.replace(SALARIES, get_latest_salaries(mentions))
    store.commit()
    return compute_salary_quartiles(mentions, salaries)


def salary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles of advertised minimum salaries per country and search term."""
    return publish_salaries(
        read_table(spark, data_dir, "search_pages"),
        create_scratch_folder(spark, "salaries"),
    )
