"""Rebuild the postings table from the raw feed alone, for recovery or audit."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtide.functions.dates import moment
from jobtide.operators.key_sets import KeySet
from jobtide.plans.load import load_runs
from jobtide.schemas import CONTENT
from jobtide.sources.postings import POSTINGS, open_table
from jobtide.sources.scratch import cached, create_scratch_folder
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table

AUDIT_TIME = datetime(2024, 4, 21)


def rebuild_table(hits: DataFrame, root: str, as_of: datetime) -> Store:
    """Build a new table under ``root`` from the runs that had fully landed by ``as_of``."""
    table = open_table(hits.sparkSession, root)
    if table.version:
        raise FileExistsError(f"{root} is in use; a rebuild needs a place of its own")
    is_after_cutoff = col("landed_at") > moment(as_of)
    with cached(
        hits.filter(is_after_cutoff).select("run_id").distinct()
    ) as incomplete_runs:
        load_runs(KeySet(incomplete_runs).remove(hits.filter(~is_after_cutoff)), table)
    return table


def rebuild_table_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AUDIT_TIME
) -> DataFrame:
    """Rebuild the postings snapshot at ``as_of`` from archived hits, including each posting's last run ID."""
    table = rebuild_table(
        read_table(spark, data_dir, "search_hits"),
        create_scratch_folder(spark, "rebuild"),
        as_of,
    )
    return table.read(POSTINGS).select("ad_id", *CONTENT, "created_at", "last_run_id")
