"""Detect vacancies reposted under a new ID, which deduplication by ID misses."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, when, xxhash64

from jobtide.functions.text import folded, stripped
from jobtide.operators.joins import ROWS_PER_SHARD
from jobtide.operators.running import apply_skew_aware_window, with_preceding_aggregates
from jobtide.sources.tables import read_table

MAX_GAP_DAYS = 30
MATCH_COLUMNS = ["title", "company", "location"]

# The hash comes first so that sorts compare numbers; the match columns only guard against collisions.
_GROUP_KEYS = ["hash", *MATCH_COLUMNS]
_TIME_ORDER = ["posted_at", "ad_id"]


def is_comparable() -> Column:
    """Check whether a posting has the date, title, company and location required for repost detection."""
    has_title, has_company, has_location = (
        stripped(name) != "" for name in MATCH_COLUMNS
    )
    return col("posted_at").isNotNull() & has_title & has_company & has_location


def find_reposts(
    postings: DataFrame,
    max_gap_days: int = MAX_GAP_DAYS,
    rows_per_block: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return postings published at most ``max_gap_days`` after one with the same title, company and location.

    Each row includes the previous posting, the original posting and its position in the repost chain.
    Groups with more than ``rows_per_block`` postings are split across tasks to mitigate skew.
    """
    rows = postings.filter(is_comparable()).select(
        *(folded(name).alias(name) for name in MATCH_COLUMNS), *_TIME_ORDER
    )
    rows = rows.withColumn("hash", xxhash64(*MATCH_COLUMNS))
    return apply_skew_aware_window(
        rows,
        _GROUP_KEYS,
        _TIME_ORDER,
        partial(_build_repost_chains, max_gap_days=max_gap_days),
        rows_per_block,
    )


def _build_repost_chains(rows: DataFrame, max_gap_days: int) -> DataFrame:
    with_previous = with_preceding_aggregates(
        rows,
        _GROUP_KEYS,
        _TIME_ORDER,
        sums={"place": lit(1)},
        maxima={"previous": struct(*_TIME_ORDER)},
    ).withColumn("gap_days", datediff("posted_at", "previous.posted_at").cast("bigint"))
    is_repost = coalesce(col("gap_days") <= max_gap_days, lit(False))
    chain_start = when(~is_repost, struct("place", "ad_id"))
    with_original = with_preceding_aggregates(
        with_previous, _GROUP_KEYS, _TIME_ORDER, maxima={"original": chain_start}
    )
    return with_original.filter(is_repost).select(
        "ad_id",
        col("previous.ad_id").alias("previous_ad_id"),
        "gap_days",
        col("original.ad_id").alias("original_ad_id"),
        (col("place") - col("original.place")).alias("repost_no"),
    )


def repost_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored repost, linked to its original posting."""
    return find_reposts(read_table(spark, data_dir, "job_postings"))
