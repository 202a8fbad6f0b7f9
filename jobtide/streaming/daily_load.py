"""Streaming daily load: each landed run is deduplicated, validated and upserted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobtide.defaults import SOURCE
from jobtide.plans.load import load_runs
from jobtide.sources.postings import open_table, read_postings
from jobtide.sources.store import Store
from jobtide.sources.tables import get_table_path
from jobtide.streaming.replay import replay
from jobtide.streaming.runner import start_stream


def start_daily_load(
    hits: DataFrame,
    table_root: str,
    start_from: str | None = None,
    source: str = SOURCE,
    interval: str | None = None,
) -> StreamingQuery:
    """Load a stream of complete runs into the postings table under ``table_root``.

    The table is the only state. Each micro-batch commits its changes and run counters atomically.
    A late-arriving run cannot overwrite a newer one, and reloading a run is a no-op.
    """
    spark = hits.sparkSession

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_runs(batch_df, open_table(spark, table_root, start_from), source)

    return start_stream(hits, table_root, load_batch, interval)


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived runs on top of the stored postings and return the resulting table."""
    start_query = partial(
        start_daily_load, start_from=get_table_path(data_dir, "job_postings")
    )
    return read_postings(
        Store(
            spark, replay(spark, data_dir, "search_hits", start_query, whole_runs=True)
        )
    ).drop("id")
