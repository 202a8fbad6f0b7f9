"""Aggregates that Spark lacks: a conditional sum and a bitmap-based distinct count of positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    when,
)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if no row in the group matches."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )


def position_block(position: Column | str) -> Column:
    """Return the index of the 64-position block containing ``position``. Group by it to use ``count_positions``."""
    return shiftright(position, 6)


def count_positions(position: Column | str, condition: Column | None = None) -> Column:
    """Count the distinct positions in one block by aggregating them into a bigint bitmap.

    Duplicate rows set the same bit, so they are counted once without being shuffled.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(position, lit(64)).cast("int")
    )
    if condition is not None:
        bit = when(condition, bit).otherwise(0)
    return bit_count(bit_or(bit)).cast("bigint")
