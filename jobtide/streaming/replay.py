"""Backfill a stream by replaying an archived table in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from jobtide.operators.joins import broadcast_if_small
from jobtide.sources import files
from jobtide.sources.landing import stream_deliveries
from jobtide.sources.scratch import materialize, create_scratch_folder
from jobtide.sources.tables import read_table

NUM_DELIVERIES = 3


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    whole_runs: bool = False,
    num_deliveries: int = NUM_DELIVERIES,
) -> str:
    """Replay a table, unchanged, through the stream started by ``start_query(df, output)``, and return ``output``.

    The stream is restarted for each delivery, as it would be by a scheduler, and resumes from its
    checkpoint. With ``whole_runs``, each run is delivered in full, based on its latest ``landed_at``.
    """
    work_dir = create_scratch_folder(spark, "replay")
    pending_dir = f"{work_dir}/pending"
    landing_dir = f"{work_dir}/landing"
    output = f"{work_dir}/output"
    archive_df = read_table(spark, data_dir, table_name)
    _with_delivery(archive_df, whole_runs, num_deliveries).write.partitionBy(
        "delivery"
    ).parquet(pending_dir)
    if not files.list_names(spark, pending_dir):
        # Create one delivery even for an empty archive, so that the stream publishes its initial state.
        archive_df.write.parquet(f"{pending_dir}/delivery=0")

    files.make_folder(spark, landing_dir)
    for delivery in sorted(
        files.list_names(spark, pending_dir),
        key=lambda name: int(name.partition("=")[2]),
    ):
        files.move(spark, f"{pending_dir}/{delivery}", f"{landing_dir}/{delivery}")
        start_query(
            stream_deliveries(spark, landing_dir, table_name), output
        ).awaitTermination()
    return output


def _with_delivery(
    archive_df: DataFrame, whole_runs: bool, num_deliveries: int
) -> DataFrame:
    """Add a ``delivery`` column that splits rows by ``landed_at`` into ``num_deliveries`` roughly equal buckets."""
    if whole_runs:
        runs = materialize(
            archive_df.groupBy("run_id").agg(F.max("landed_at").alias("landed_at")),
            "runs",
        )
        run_deliveries = _with_delivery(runs, False, num_deliveries).drop("landed_at")
        return archive_df.join(
            broadcast_if_small(run_deliveries, runs.count()), "run_id"
        )
    percentiles = [(i + 1) / num_deliveries for i in range(num_deliveries)]
    upper_bounds = archive_df.agg(
        percentile_approx("landed_at", percentiles, 100)
    ).scalar()
    delivery = size(F.filter("_ends", lambda bound: bound < col("landed_at")))
    return (
        archive_df.withColumn("_ends", upper_bounds)
        .withColumn("delivery", delivery)
        .drop("_ends")
    )
