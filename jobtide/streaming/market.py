"""Streaming market metrics that reflect ad updates: daily trends and the company ranking."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from jobtide.defaults import FOCUS_REGION, RANKING_SIZE, REFRESH_TIME, TREND_DAYS
from jobtide.functions.dates import effective_day, effective_within
from jobtide.functions.text import has_whole_word, stripped
from jobtide.operators.cleaning import with_company
from jobtide.operators.dedup import keep_last
from jobtide.operators.ranking import rank_counts
from jobtide.operators.validation import get_valid_records
from jobtide.schemas import HIT_KEY
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table
from jobtide.streaming.replay import replay
from jobtide.streaming.runner import RESULT
from jobtide.streaming.totals import IncrementalTotals


def start_daily_trend(
    hits: DataFrame,
    output: str,
    postings: DataFrame,
    as_of: datetime = REFRESH_TIME,
    days: int = TREND_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish daily national and regional posting counts, from ``days`` before ``as_of`` onward.

    Counts are initialized from ``postings``. Both ``postings`` and ``as_of`` are fixed for the stream's lifetime.
    When an ad's date or location changes, it is retracted from its old count and added to the new one.
    """

    def get_trend_contributions(ads: DataFrame) -> DataFrame:
        return ads.filter(effective_within(as_of, days)).select(
            effective_day().alias("day"),
            lit(1).alias("postings"),
            has_whole_word(col("location"), FOCUS_REGION)
            .cast("int")
            .alias("regional_postings"),
            "sign",
        )

    def compute_trend_deltas(ads: DataFrame) -> DataFrame:
        """Add the contribution of each ad's latest hit and retract that of its stored posting."""
        created_at = when(col("stored").isNull(), col("first_seen")).otherwise(
            col("stored.created_at")
        )
        addition = struct(
            "location", "posted_at", created_at.alias("created_at"), "sign"
        )
        retraction = col("stored").withField("sign", -col("sign"))
        return get_trend_contributions(ads.select(inline(array(addition, retraction))))

    valid_hits = get_valid_records(hits).select(
        "ad_id", *HIT_KEY, "fetched_at", "location", "posted_at"
    )
    latest_hits = keep_last(
        valid_hits, ["ad_id"], HIT_KEY, F.min("fetched_at").alias("first_seen")
    )
    trends = IncrementalTotals(
        key=["ad_id"],
        groups=["day"],
        measures=["postings", "regional_postings"],
        contributions=compute_trend_deltas,
        context=postings.select(
            "ad_id", struct("location", "posted_at", "created_at").alias("stored")
        ),
        opening=get_trend_contributions(postings.withColumn("sign", lit(1))).drop(
            "sign"
        ),
    )
    return trends.start(
        latest_hits.select("ad_id", "location", "posted_at", "first_seen"),
        output,
        interval,
    )


def start_top_companies(
    hits: DataFrame, output: str, size: int = RANKING_SIZE, interval: str | None = None
) -> StreamingQuery:
    """Publish the top companies by ad count. Each ad is attributed to the company in its latest valid hit."""
    latest_hits = keep_last(
        get_valid_records(hits).select("ad_id", *HIT_KEY, "company"), ["ad_id"], HIT_KEY
    )
    ad_companies = latest_hits.select(
        "ad_id", stripped("company").alias("company"), lit(1).alias("count")
    )
    ranking = IncrementalTotals(
        key=["ad_id"],
        groups=["company"],
        measures=["count"],
        contributions=with_company,
        present=partial(rank_counts, label="company", size=size),
    )
    return ranking.start(ad_companies, output, interval)


def stream_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived hits on top of the stored postings and return the national and regional 90-day trends."""
    start_query = partial(
        start_daily_trend, postings=read_table(spark, data_dir, "job_postings")
    )
    return Store(spark, replay(spark, data_dir, "search_hits", start_query)).read(
        RESULT
    )


def stream_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived hits through the streaming ranking and return the top 15 companies."""
    return Store(
        spark, replay(spark, data_dir, "search_hits", start_top_companies)
    ).read(RESULT)
