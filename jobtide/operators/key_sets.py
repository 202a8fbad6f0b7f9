"""Look up a batch of keys in a much larger table without shuffling that table."""

from functools import cached_property
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, shiftright

from jobtide.operators.joins import MAX_BROADCAST_KEYS

# Candidate widths, in bits, of the id ranges that summarise a large key set. The narrowest that fits is used.
RANGE_BITS = (8, 16, 24, 32)

# Limits on the id spans pushed down to a scan and the cells (id buckets) they derive from, and candidate cell widths.
MAX_SPANS = 32
MAX_CELLS = 16_384
CELL_BITS = (12, 24, 36, 50)


class KeySet:
    """A set of keys for filtering other tables by semi join or anti join.

    ``keys`` is read more than once, so it should be materialized or cached. Its first column must be
    a non-null integer id.

    Ids increase over time and a batch mostly contains recent ones, which allows two optimisations.
    The spans covering the ids are pushed down to the scan, enabling data skipping on a table clustered
    by id. And if there are more than ``max_broadcast`` keys, their id ranges are broadcast instead,
    so that only the rows in those ranges reach the shuffle join.
    """

    def __init__(self, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS):
        self._id = col(keys.columns[0])
        self._cells = self._find_cells(keys)
        self.size = sum(count for _, _, count in self._cells)
        self._keys = broadcast(keys) if self.size <= max_broadcast else keys
        self._ranges = (
            None if self.size <= max_broadcast else self._find_ranges(max_broadcast)
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        df = df.filter(self._in_spans)
        return self._join_keys(
            self._join_ranges(df, "left_semi") if self._ranges else df, "left_semi"
        )

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if not self.size:
            return df
        if not self._ranges:
            return self._join_keys(df, "left_anti")
        unmatched_in_range = self._join_keys(
            self._join_ranges(df, "left_semi"), "left_anti"
        )
        return self._join_ranges(df, "left_anti").unionByName(unmatched_in_range)

    def _find_cells(self, keys: DataFrame) -> list[tuple[int, int, int]]:
        """Return the min id, max id and key count per non-empty cell. The widest cells always fit ``MAX_CELLS``."""
        for bits in CELL_BITS:
            by_cell = keys.groupBy(shiftright(self._id, bits).alias("_cell"))
            cell_stats = by_cell.agg(
                F.min(self._id), F.max(self._id), F.count("*")
            ).drop("_cell")
            if len(cells := cell_stats.take(MAX_CELLS + 1)) <= MAX_CELLS:
                break
        return sorted(cells)

    @cached_property
    def _in_spans(self) -> Column:
        """A predicate matching ids from the minimum to the maximum, excluding the widest gaps."""
        if not self._cells:
            return lit(False)
        gaps = [
            (prev_max, next_min)
            for (_, prev_max, _), (next_min, _, _) in pairwise(self._cells)
        ]
        wide_gaps = [
            (prev_max, next_min)
            for prev_max, next_min in gaps
            if next_min - prev_max > 1 << CELL_BITS[0]
        ]
        widest_gaps = sorted(
            nlargest(MAX_SPANS - 1, wide_gaps, key=lambda gap: gap[1] - gap[0])
        )
        bounds = [
            self._cells[0][0],
            *(bound for gap in widest_gaps for bound in gap),
            self._cells[-1][1],
        ]
        predicates = (
            f"`{self._keys.columns[0]}` BETWEEN {low}L AND {high}L"
            for low, high in zip(bounds[::2], bounds[1::2])
        )
        return expr(" OR ".join(predicates))

    def _find_ranges(self, max_broadcast: int) -> tuple[int, DataFrame] | None:
        for bits in RANGE_BITS:
            ranges = self._keys.select(
                shiftright(self._id, bits).alias("_range")
            ).distinct()
            if ranges.count() <= max_broadcast:
                return bits, broadcast(ranges)
        return None

    def _join_ranges(self, df: DataFrame, how: str) -> DataFrame:
        bits, ranges = self._ranges
        return df.join(ranges, shiftright(self._id, bits) == col("_range"), how)

    def _join_keys(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._keys, self._keys.columns, how).select(*df.columns)
