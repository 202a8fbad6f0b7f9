"""Start a streaming query that applies each micro-batch to stored results.

Runs can arrive days late and none may be dropped, so these streams set no watermark. Instead, every batch
handler is idempotent: Spark replays the last micro-batch after a failure, and reprocessing it has no effect.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobtide.session import is_local_mode, session_defaults

RESULT = "result"

# State grows unbounded without a watermark, so keep it on disk rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    output: str,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
    checkpoint: str = "_checkpoint",
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``batch_handler``, resuming from ``output``/``checkpoint``.

    With an ``interval`` such as ``"5 minutes"``, the query runs until it is stopped. Without one,
    it processes all available data and terminates, which suits a scheduled job.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/{checkpoint}"
    )
    spark = stream_df.sparkSession
    settings = dict(STATE_DEFAULTS)
    if is_local_mode(spark):
        # State partitions are never coalesced, and Spark's default of 200 is too slow on a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A streaming query copies the session config when it starts.
    with session_defaults(spark, settings):
        return writer.foreachBatch(batch_handler).trigger(**trigger).start()
