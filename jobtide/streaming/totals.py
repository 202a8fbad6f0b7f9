"""Incrementally maintain totals over streamed records that may be duplicated or updated.

A streaming aggregation keeps one row per page or advert, which handles duplicates and late arrivals.
Spark cannot chain a second aggregation onto those updates. So each micro-batch upserts the updated rows,
retracts their previous versions from the totals, and adds the new versions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from jobtide.operators.key_sets import KeySet
from jobtide.sources.store import Store
from jobtide.streaming.runner import RESULT, start_stream

DETAILS = "details"
TOTALS = "totals"


@dataclass(frozen=True, kw_only=True)
class IncrementalTotals:
    """Sums of ``measures`` grouped by ``groups``, over the latest row for each ``key``.

    A group is dropped when its first measure sums to zero. The optional fields are:

    * ``contributions`` derives group and measure columns missing from the input, and must preserve ``sign``.
    * ``context`` is a static lookup table, left-joined on ``key`` before ``contributions`` is called.
    * ``opening`` holds the initial totals, before the first batch.
    * ``present`` transforms the totals into the published ``result``.
    """

    key: Sequence[str]
    groups: Sequence[str]
    measures: Sequence[str]
    contributions: Callable[[DataFrame], DataFrame] | None = None
    context: DataFrame | None = None
    opening: DataFrame | None = None
    present: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self, updates_df: DataFrame, output: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start applying a stream of updated rows to the store at ``output``."""
        spark = updates_df.sparkSession
        return start_stream(
            updates_df,
            output,
            lambda batch_df, _: self.apply(spark, batch_df, output),
            interval,
        )

    def apply(self, spark: SparkSession, updates_df: DataFrame, output: str) -> None:
        """Apply and commit one micro-batch. This is idempotent: a replayed batch retracts exactly what it adds."""
        committed_store = Store(spark, output)
        store = Store(spark, output)
        updates_df = store.upsert(DETAILS, updates_df, self.key)
        updated_keys = KeySet(updates_df.select(*self.key))
        signed_df = updates_df.withColumn("sign", lit(1))
        if DETAILS in committed_store:
            signed_df = signed_df.unionByName(
                committed_store.read(DETAILS, only=updated_keys).withColumn(
                    "sign", lit(-1)
                )
            )
        if self.context is not None:
            signed_df = signed_df.join(
                updated_keys.keep(self.context), list(self.key), "left"
            )
        if self.contributions:
            signed_df = self.contributions(signed_df)

        deltas_df = signed_df.select(
            *self.groups,
            *((col(name) * col("sign")).alias(name) for name in self.measures)
        )
        previous_df = store.read(TOTALS) if TOTALS in store else self.opening
        combined_df = (
            deltas_df if previous_df is None else deltas_df.unionByName(previous_df)
        )
        sums_df = combined_df.groupBy(*self.groups).agg(
            *(F.sum(name).alias(name) for name in self.measures)
        )
        totals_df = store.replace(TOTALS, sums_df.filter(col(self.measures[0]) != 0))

        if self.present:
            store.replace(RESULT, self.present(totals_df))
        else:
            store.register(RESULT, store.folder(TOTALS), store.schema(TOTALS))
        store.commit()
