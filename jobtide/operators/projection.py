"""Prevent an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_computed_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate it once per row, e.g. for a parse reused downstream.

    The optimizer pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot do that with the output of a generator, even one that yields a single row.
    """
    return df.withColumn(name, explode(array(expression)))
