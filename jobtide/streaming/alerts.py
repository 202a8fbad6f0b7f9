"""Streaming alerts for new ads, emitted once per region when an ad first appears there."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.streaming import StreamingQuery

from jobtide.operators.dedup import keep_first
from jobtide.operators.key_sets import KeySet
from jobtide.operators.terms import Vocabulary
from jobtide.operators.validation import get_valid_records
from jobtide.sources import files
from jobtide.sources.scratch import cached
from jobtide.sources.tables import read_table
from jobtide.streaming.replay import replay
from jobtide.streaming.runner import start_stream

_SCHEMA = "region_name string, ad_id bigint, title string, location string, fetched_at timestamp_ntz, batch bigint"


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts emitted so far. ``batch`` is the ID of the micro-batch that wrote each one."""
    return spark.read.schema(_SCHEMA).parquet(f"{output}/announcements")


def announce(
    hits: DataFrame,
    batch_id: int,
    output: str,
    postings: DataFrame,
    regions: Vocabulary,
) -> None:
    """Append alerts for the batch's ads that are not in ``postings`` and have no alert for their region yet.

    The output is the only state, so retries are idempotent: even after a partial write, only the
    missing alerts are appended.
    """
    spark = postings.sparkSession
    files.make_folder(spark, f"{output}/announcements")
    valid_hits = get_valid_records(hits).select(
        "ad_id", "title", "location", "fetched_at"
    )
    ad_locations = keep_first(
        valid_hits, ["ad_id", "location"], ["fetched_at", "title"]
    )
    tagged_df = regions.tag(ad_locations, "location", "regions")
    ad_regions = tagged_df.select(
        explode("regions").alias("region_name"), *ad_locations.columns
    )

    with cached(
        keep_first(
            ad_regions, ["region_name", "ad_id"], ["fetched_at", "title", "location"]
        )
    ) as candidates:
        ad_ids = KeySet(candidates.select("ad_id"))
        existing_postings = ad_ids.keep(postings)
        existing_alerts = ad_ids.keep(read_alerts(spark, output))
        new_alerts = candidates.join(existing_postings, "ad_id", "left_anti").join(
            existing_alerts, ["region_name", "ad_id"], "left_anti"
        )
        new_alerts.withColumn("batch", lit(batch_id).cast("bigint")).write.parquet(
            f"{output}/announcements", mode="append"
        )


def start_regional_alerts(
    hits: DataFrame,
    output: str,
    postings: DataFrame,
    region_terms: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes alerts under ``output`` for ads not already in ``postings``."""
    regions = Vocabulary(region_terms, "region_name")
    return start_stream(
        hits,
        output,
        partial(announce, output=output, postings=postings, regions=regions),
        interval,
    )


def stream_new_regional_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived hits against the stored postings and return all alerts."""
    start_query = partial(
        start_regional_alerts,
        postings=read_table(spark, data_dir, "job_postings"),
        region_terms=read_table(spark, data_dir, "region_terms"),
    )
    return read_alerts(spark, replay(spark, data_dir, "search_hits", start_query)).drop(
        "batch"
    )
