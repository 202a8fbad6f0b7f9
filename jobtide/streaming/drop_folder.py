"""Streaming ingestion of staging CSV from a drop folder, keeping the postings table and its exports up to date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from jobtide.defaults import REFRESH_TIME, SOURCE
from jobtide.operators.cleaning import clean_postings
from jobtide.operators.upsert import NUMBERED_FILE
from jobtide.plans.backlog import load_backlog
from jobtide.plans.exports import (
    CLEANED,
    SUMMARY,
    select_cleaned_export_columns,
    export_in_place,
    build_summary_row,
)
from jobtide.plans.load import FILE_QUALITY
from jobtide.sources import files
from jobtide.sources.postings import POSTINGS, open_table, read_postings
from jobtide.sources.scratch import create_scratch_folder
from jobtide.sources.staging import (
    staged_records,
    stream_staged_lines,
    write_plain_files,
)
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table, get_table_path
from jobtide.streaming.runner import start_stream

NUM_STREAM_RUNS = 2


def start_drop_folder(
    spark: SparkSession,
    drop_folder: str,
    table_root: str,
    export_folder: str,
    as_of: datetime = REFRESH_TIME,
    start_from: str | None = None,
    source: str = SOURCE,
    interval: str | None = None,
) -> StreamingQuery:
    """Atomically load each file moved into ``drop_folder``, and export the table after each micro-batch.

    Files are identified by name and tracked in the table's load ledger, so a touched or redelivered
    file is not loaded twice. A late-arriving file cannot overwrite data from a higher-numbered one.
    The cleaned postings and the summary are exported to fixed paths under ``export_folder``.
    """

    def load_batch(lines: DataFrame, _batch_id: int) -> None:
        store = open_table(spark, table_root, start_from)
        load_backlog(staged_records(lines), store, source=source)
        cleaned_df = clean_postings(read_postings(store))
        export_in_place(
            select_cleaned_export_columns(cleaned_df), f"{export_folder}/{CLEANED}"
        )
        export_in_place(
            build_summary_row(cleaned_df, as_of), f"{export_folder}/{SUMMARY}"
        )

    return start_stream(
        stream_staged_lines(spark, drop_folder),
        table_root,
        load_batch,
        interval,
        "_drop_checkpoint",
    )


def build_file_audit(store: Store, export_folder: str) -> DataFrame:
    """Return each numbered file's load outcome, error counts and current posting count, with the exported total."""
    file_postings = store.read(POSTINGS).filter(col("set_by") == NUMBERED_FILE)
    posting_counts = file_postings.groupBy(col("last_file_id").alias("file_id")).count()
    summary_df = store.spark.read.csv(
        f"{export_folder}/{SUMMARY}", header=True, escape='"', multiLine=True
    )
    return (
        store.read(FILE_QUALITY)
        .join(posting_counts, "file_id", "left")
        .select(
            "file_id",
            "outcome",
            "invalid_rows",
            "blank_lines",
            zeroifnull("count").alias("current_postings"),
            summary_df.select(col("total_jobs").cast("bigint"))
            .scalar()
            .alias("total_jobs"),
        )
    )


def stream_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files out of order, across a stream restart, and return the per-file audit."""
    work_dir = create_scratch_folder(spark, "drop")
    pending_dir, drop_dir, table_root, export_dir = (
        f"{work_dir}/{name}" for name in ("pending", "drop", "table", "exports")
    )
    write_plain_files(read_table(spark, data_dir, "staging_records"), pending_dir)
    partition_names = files.list_names(spark, pending_dir)
    files.make_folder(spark, drop_dir)
    if not partition_names:
        # Trigger one micro-batch even for an empty archive, so that the stored postings are exported.
        files.write_text(spark, f"{drop_dir}/empty.csv", "")

    postings_path = get_table_path(data_dir, "job_postings")
    for run_index in range(NUM_STREAM_RUNS):
        for name in partition_names[run_index::NUM_STREAM_RUNS]:
            (part_file,) = files.list_names(spark, f"{pending_dir}/{name}")
            files.move(
                spark, f"{pending_dir}/{name}/{part_file}", f"{drop_dir}/{name}.csv"
            )
        start_drop_folder(
            spark, drop_dir, table_root, export_dir, start_from=postings_path
        ).awaitTermination()
    return build_file_audit(Store(spark, table_root), export_dir)
