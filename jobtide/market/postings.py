"""Shared input for the market reports."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators.cleaning import clean_postings
from jobtide.sources.tables import read_table


def read_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the ``job_postings`` table in ``data_dir``."""
    return clean_postings(read_table(spark, data_dir, "job_postings"))
