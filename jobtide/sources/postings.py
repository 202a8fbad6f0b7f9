"""The postings table, stored as a dataset in a ``Store`` alongside its load ledgers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from jobtide.operators.key_sets import KeySet
from jobtide.operators.upsert import TRACKED_POSTINGS, changed_postings
from jobtide.schemas import POSTING_COLUMNS
from jobtide.sources.scratch import cached
from jobtide.sources.store import Store

POSTINGS = "postings"


class TableSize(NamedTuple):
    """The row count and maximum ``id`` (0 if empty) of the postings table."""

    rows: int
    highest_id: int


def open_table(spark: SparkSession, root: str, start_from: str | None = None) -> Store:
    """Open the table under ``root`` for a load.

    A missing table is initialized empty, or from the Parquet table at ``start_from``, which is never modified.
    """
    store = Store(spark, root)
    if POSTINGS in store:
        store.set_schema(POSTINGS, TRACKED_POSTINGS)
    elif start_from is None:
        store.register_empty(POSTINGS, TRACKED_POSTINGS)
        store.notes(POSTINGS).update(rows=0, highest_id=0)
    else:
        store.register(POSTINGS, start_from, TRACKED_POSTINGS)
    return store


def read_postings(store: Store) -> DataFrame:
    """Read all postings, selecting only the nine ``POSTING_COLUMNS``."""
    return store.read(POSTINGS).select(*POSTING_COLUMNS)


def get_table_size(store: Store) -> TableSize:
    """Return the size recorded by the last load, scanning the table only if none is recorded."""
    if not (stats := store.notes(POSTINGS)):
        agg_exprs = count("*").alias("rows"), zeroifnull(F.max("id")).alias(
            "highest_id"
        )
        stats.update(store.read(POSTINGS).agg(*agg_exprs).first().asDict())
    return TableSize(**stats)


def upsert_batch(store: Store, batch_df: DataFrame, rewrite: bool = False) -> None:
    """Upsert a batch with one row per ``ad_id``. Changes become visible once the caller commits.

    The first load, or any load with ``rewrite``, writes the full table, range-partitioned by ``ad_id``.
    Other loads read only the ranges containing the batch's keys and write only the changed postings.
    """
    row_count, max_id = get_table_size(store)
    full_rewrite = rewrite or store.version == 0
    with cached(batch_df):
        ad_ids = KeySet(batch_df.select("ad_id"))
        changes = changed_postings(
            store.read(POSTINGS, only=ad_ids),
            batch_df,
            lit(max_id).cast("bigint"),
            full_rewrite,
        )
        if full_rewrite:
            written_df = store.replace(
                POSTINGS,
                changes.unionByName(ad_ids.remove(store.read(POSTINGS))),
                "ad_id",
            )
        else:
            written_df = store.upsert(POSTINGS, changes, ["ad_id"])
    num_inserted, new_max_id = (
        written_df.filter(col("id") > max_id).agg(count("*"), F.max("id")).first()
    )
    store.notes(POSTINGS).update(
        rows=row_count + num_inserted, highest_id=new_max_id if num_inserted else max_id
    )
