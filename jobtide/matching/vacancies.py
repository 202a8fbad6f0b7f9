"""Group duplicate postings into vacancies to avoid double-counting demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    last,
    lit,
    pmod,
    regexp_extract,
    struct,
    unix_date,
    when,
    xxhash64,
)

from jobtide.functions.dates import month_of
from jobtide.functions.text import folded, stripped
from jobtide.matching.reposts import MAX_GAP_DAYS, MATCH_COLUMNS, is_comparable
from jobtide.operators.components import connected_components
from jobtide.operators.joins import MAX_SHARDS, find_hot_keys, salted_join
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import read_table


def group_vacancies(postings: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Return each posting's vacancy ID (the group's lowest ``ad_id``), group size and first posting date.

    Postings match if they share a landing page, or have the same title, company and location at most
    ``max_gap_days`` apart. Matching is transitive: each connected component is one vacancy.
    """
    components = connected_components(
        _build_edges(postings, max_gap_days)
    ).withColumnRenamed("node", "ad_id")
    dates = postings.select("ad_id", "posted_at")
    per_component = components.join(dates, "ad_id").groupBy("component")
    vacancies = materialize(
        per_component.agg(
            F.min("ad_id").alias("vacancy_id"),
            count("*").alias("size"),
            F.min("posted_at").alias("first_posted"),
        ),
        "vacancies",
    )
    members = salted_join(
        components, vacancies, find_hot_keys(vacancies, ["component"], "size"), "ad_id"
    )
    return dates.join(members, "ad_id", "left").select(
        "ad_id",
        coalesce("vacancy_id", "ad_id").alias("vacancy_id"),
        coalesce("size", lit(1)).alias("vacancy_postings"),
        coalesce("first_posted", "posted_at").alias("first_posted"),
    )


def count_monthly_vacancies(postings: DataFrame) -> DataFrame:
    """Count vacancies, their postings and readvertised vacancies by the month they were first posted."""
    vacancies = (
        group_vacancies(postings)
        .filter(col("ad_id") == col("vacancy_id"))
        .dropna(subset="first_posted")
    )
    return vacancies.groupBy(month_of("first_posted").alias("month")).agg(
        count("*").alias("vacancies"),
        F.sum("vacancy_postings").alias("postings"),
        count_if(col("vacancy_postings") > 1).alias("readvertised"),
    )


def _extract_match_keys(postings: DataFrame) -> DataFrame:
    """Return ``(ad_id, trait, day)`` per posting and match key. URL keys use day 0 to match regardless of date."""
    base_url = regexp_extract(stripped("url"), "^[^?#]*", 0)
    url_key = struct(array(base_url).alias("trait"), lit(0).alias("day"))
    content_key = struct(
        array(*map(folded, MATCH_COLUMNS)).alias("trait"),
        unix_date("posted_at").alias("day"),
    )
    match_keys = array(
        when(base_url != "", url_key), when(is_comparable(), content_key)
    )
    return postings.select("ad_id", inline(match_keys)).filter(col("trait").isNotNull())


def _build_edges(postings: DataFrame, max_gap_days: int) -> DataFrame:
    """Build at most one edge per posting and match key, giving the same components as all matching pairs.

    Postings with the same key and day are sharded by hash and linked to the shard's leader (lowest ``ad_id``).
    Only leaders enter the per-key window, which splits them into sessions at gaps over ``max_gap_days``
    and links each to the first posting of its session.
    """
    shard_window = Window.partitionBy(
        "trait", "day", pmod(xxhash64("ad_id"), lit(MAX_SHARDS))
    )
    sharded = _extract_match_keys(postings).withColumn(
        "leader", F.min("ad_id").over(shard_window)
    )
    is_leader = col("ad_id") == col("leader")

    key_window = Window.partitionBy("trait").orderBy("day", "ad_id")
    within_max_gap = col("day") - lag("day").over(key_window) <= max_gap_days
    leader_edges = (
        sharded.filter(is_leader)
        .withColumn("start", when(within_max_gap, None).otherwise(col("ad_id")))
        .select("ad_id", last("start", ignorenulls=True).over(key_window))
    )
    return (
        sharded.filter(~is_leader)
        .select("ad_id", "leader")
        .union(leader_edges)
        .toDF("a", "b")
    )


def duplicate_vacancy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored posting to its vacancy."""
    return group_vacancies(read_table(spark, data_dir, "job_postings"))


def vacancies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly demand, deduplicated by vacancy."""
    return count_monthly_vacancies(read_table(spark, data_dir, "job_postings"))
