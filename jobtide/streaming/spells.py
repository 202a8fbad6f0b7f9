"""Sessionize sightings into spells: periods during which an advert was continuously listed.

Spark's streaming session windows either drop late rows or rewrite every session in every micro-batch.
Instead, each micro-batch appends its sightings and recomputes the spells of the affected adverts, so a
late-arriving run can extend a spell or merge two at any time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    make_dt_interval,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from jobtide.defaults import PAGE_SIZE
from jobtide.operators.joins import ROWS_PER_SHARD
from jobtide.operators.key_sets import KeySet
from jobtide.operators.running import apply_skew_aware_window, with_preceding_aggregates
from jobtide.operators.validation import get_valid_records
from jobtide.sources.store import Store
from jobtide.streaming.replay import replay
from jobtide.streaming.runner import RESULT, start_stream

MAX_GAP_DAYS = 3
SIGHTINGS = "sightings"


def aggregate_daily_sightings(hits: DataFrame) -> DataFrame:
    """Aggregate valid hits to one row per advert, run and day. This is safe as no intraday gap can end a spell."""
    position = (col("page") - 1) * PAGE_SIZE + col("pos") + 1
    return (
        get_valid_records(hits)
        .groupBy("ad_id", "run_id", to_date("fetched_at").alias("day"))
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min(position).alias("best_position"),
        )
    )


def sessionize_sightings(
    sightings: DataFrame,
    max_gap_days: int = MAX_GAP_DAYS,
    rows_per_block: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Group each advert's sightings into spells, starting a new one after a gap of more than ``max_gap_days``.

    Duplicate sightings do not affect the result. Adverts seen by many runs are processed in blocks to handle skew.
    """

    def with_spell(df: DataFrame) -> DataFrame:
        seen_until_df = with_preceding_aggregates(
            df, ["ad_id"], ["first_seen"], maxima={"seen_until": col("last_seen")}
        )
        is_after_gap = col("first_seen") > col("seen_until") + make_dt_interval(
            lit(max_gap_days)
        )
        flagged_df = seen_until_df.withColumn(
            "returned", when(is_after_gap, col("first_seen"))
        )
        order_cols = ["first_seen", "seen_until"]
        last_return_df = with_preceding_aggregates(
            flagged_df, ["ad_id"], order_cols, maxima={"last_return": col("returned")}
        )
        return last_return_df.withColumn("spell", coalesce("returned", "last_return"))

    return (
        apply_skew_aware_window(
            sightings, ["ad_id"], ["first_seen"], with_spell, rows_per_block
        )
        .groupBy("ad_id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count_distinct("run_id").alias("runs"),
            F.min("best_position").alias("best_position"),
        )
        .drop("spell")
    )


def update_spells(
    hits: DataFrame, store: Store, max_gap_days: int = MAX_GAP_DAYS
) -> None:
    """Append the sightings from a batch of hits, upsert the recomputed spells of the affected adverts, and commit."""
    new_sightings = store.append(SIGHTINGS, aggregate_daily_sightings(hits), "ad_id")
    history = store.read(
        SIGHTINGS, only=KeySet(new_sightings.select("ad_id").distinct())
    )
    store.upsert(RESULT, sessionize_sightings(history, max_gap_days), ["ad_id"])
    store.commit()


def start_listing_spells(
    hits: DataFrame,
    output: str,
    max_gap_days: int = MAX_GAP_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes the spells of every advert in a stream of hits, including open spells."""
    spark = hits.sparkSession
    return start_stream(
        hits,
        output,
        lambda batch_df, _: update_spells(batch_df, Store(spark, output), max_gap_days),
        interval,
    )


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived hits as a stream and return all resulting spells."""
    return Store(
        spark, replay(spark, data_dir, "search_hits", start_listing_spells)
    ).read(RESULT)
