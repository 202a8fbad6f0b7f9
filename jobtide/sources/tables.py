"""Archived input tables, each stored as a ``NAME.parquet`` file or folder in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.schemas import TABLES


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(get_table_path(data_dir, name))
