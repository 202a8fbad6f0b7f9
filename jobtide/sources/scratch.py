"""Materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobtide.session import session_defaults
from jobtide.sources import files

CACHE_DEFAULTS = {
    # Let adaptive query execution size the cached partitions by data volume.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Titles and URLs compress poorly with the cache's encodings, and compression slows down loads.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a single-machine session without that setting falls back to the temporary folder.
    """
    return files.make_temporary_folder(
        spark, _get_scratch_root(spark), f"jobtide-{label}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, to truncate lineage and get accurate size statistics."""
    folder = f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    with session_defaults(rows.sparkSession, CACHE_DEFAULTS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
