"""Generate pairs of vocabulary entries, such as skills or search terms. Not intended for full data tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, sequence, size, struct

from jobtide.operators.running import assign_range_blocks, with_preceding_aggregates

PAIRS_PER_TASK = 1_000_000


def explode_pairs(
    df: DataFrame, array_column: str, first: str, second: str
) -> DataFrame:
    """Return one row per pair of elements in ``array_column``, the earlier as ``first``, the later as ``second``."""
    later_items = F.slice(array_column, col("_index") + 2, size(array_column))
    exploded = df.select("*", posexplode(array_column).alias("_index", first))
    return exploded.withColumn(second, explode(later_items)).drop(
        array_column, "_index"
    )


def generate_pairs(
    entries: DataFrame, order: str, first: str, second: str
) -> DataFrame:
    """Return every pair of entries as structs, with the earlier by ``order`` as ``first``.

    Entries are indexed and each is joined to its successors by index, so no single task holds them all.
    """
    blocks = assign_range_blocks(entries, [order])
    entry_count = blocks.count()
    index = col("_place")
    indexed = with_preceding_aggregates(
        blocks, [], [order], sums={"_place": lit(1)}
    ).select(index, struct(*entries.columns))
    left_entries = (
        indexed.toDF("_place", first)
        .filter(index < entry_count - 1)
        .repartition(entry_count * entry_count // PAIRS_PER_TASK + 1, index)
    )
    with_successor_index = left_entries.select(
        first, explode(sequence(index + 1, lit(entry_count - 1))).alias("_place")
    )
    return with_successor_index.join(indexed.toDF("_place", second), "_place").drop(
        "_place"
    )
