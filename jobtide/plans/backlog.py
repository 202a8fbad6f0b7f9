"""Load a backlog of staged files, tracking progress in a ledger so the job can stop and resume.

Files are loaded in bulk, with the same result as loading them sequentially: an ad counts as
inserted for the first file that contains it, and as matched for all later ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, percentile_approx, struct

from jobtide.defaults import SOURCE
from jobtide.operators.key_sets import KeySet
from jobtide.operators.running import assign_range_blocks, with_preceding_aggregates
from jobtide.operators.upsert import batch_from_files
from jobtide.operators.validation import parse_csv_records, with_file_origin
from jobtide.plans.load import FILE_QUALITY, screened_files
from jobtide.schemas import FILE_ORDER
from jobtide.sources.postings import POSTINGS, upsert_batch, open_table, get_table_size
from jobtide.sources.scratch import cached, create_scratch_folder
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table, get_table_path

LEDGER = "ledger"


def load_backlog(
    records: DataFrame,
    table: Store,
    through_file: int | None = None,
    source: str = SOURCE,
) -> None:
    """Load staged files not yet in the ledger, optionally only the numbered files up to ``through_file``.

    The ledger identifies a file by its number, or by its path if unnumbered, so a rewritten file is
    not reloaded. The table and ledger are committed atomically: a failure leaves both unchanged.
    """
    pending_df = with_file_origin(records)
    if through_file is not None:
        pending_df = pending_df.filter(
            col("file_name").isNull() & (col("file_id") <= through_file)
        )
    if LEDGER in table:
        pending_df = KeySet(table.read(LEDGER).select("file_id")).remove(pending_df)

    with screened_files(pending_df) as (accepted_df, quality_df):
        if LEDGER in table and quality_df.isEmpty():
            return
        table.append(
            LEDGER, _build_ledger_entries(accepted_df, quality_df, table), "file_id"
        )
        table.upsert(FILE_QUALITY, quality_df, ["file_id"])
        upsert_batch(table, batch_from_files(accepted_df, source))
    table.commit()


def _build_ledger_entries(
    accepted_df: DataFrame, quality_df: DataFrame, table: Store
) -> DataFrame:
    """Build one ledger entry per file with its outcome and row counts. Must be called before the upsert."""
    first_file = F.min(struct(*FILE_ORDER))["file_id"].alias("file_id")
    with cached(accepted_df.groupBy("ad_id").agg(first_file)) as first_seen_df:
        existing_df = table.read(POSTINGS, only=KeySet(first_seen_df.select("ad_id")))
        insert_counts = (
            first_seen_df.join(existing_df, "ad_id", "left_anti")
            .groupBy("file_id")
            .agg(count("*").alias("inserted"))
        )
        ad_counts = accepted_df.groupBy("file_id").agg(
            count_distinct("ad_id").alias("named")
        )
        file_stats = quality_df.select(*FILE_ORDER, "outcome").join(
            ad_counts, "file_id", "left"
        )
        stats_with_blocks = assign_range_blocks(
            file_stats.join(insert_counts, "file_id", "left").fillna(0), FILE_ORDER
        )

    running_totals = with_preceding_aggregates(
        stats_with_blocks, [], FILE_ORDER, sums={"inserted_earlier": col("inserted")}
    )
    return running_totals.select(
        "file_id",
        "outcome",
        "inserted",
        (col("named") - col("inserted")).alias("matched"),
        (get_table_size(table).rows + col("inserted_earlier") + col("inserted")).alias(
            "table_rows"
        ),
        "file_name",
    )


def resume_interrupted_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived files in two passes that share only persisted state, and return the ledger."""
    root = create_scratch_folder(spark, "backlog")
    archived_records = read_table(spark, data_dir, "staging_records")
    (median_file_id,) = (
        archived_records.select("file_id")
        .distinct()
        .agg(percentile_approx("file_id", 0.5))
        .first()
    )
    for through_file in (median_file_id, None):
        table = open_table(spark, root, get_table_path(data_dir, "job_postings"))
        load_backlog(parse_csv_records(archived_records), table, through_file)
    return Store(spark, root).read(LEDGER).drop("file_name")
