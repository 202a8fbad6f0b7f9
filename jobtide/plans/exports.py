"""CSV exports of the cleaned postings and the single-row summary."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    sequence,
    to_json,
    try_element_at,
)

from jobtide.defaults import REPORT_TIME, SUMMARY_LIST_SIZE, MISSING_DATE_LABEL
from jobtide.market.summary import SUMMARY_METRICS, summarize
from jobtide.operators.cleaning import clean_postings
from jobtide.schemas import REPORT_COLUMNS
from jobtide.sources import files
from jobtide.sources.csv_files import build_csv_reader, build_csv_writer
from jobtide.sources.scratch import create_scratch_folder
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table

CLEANED = "cleaned"
SUMMARY = "summary"

_PART_NAME = "part-{:05d}.csv"
_TOP_LISTS = ("top_cities", "top_titles")
_TOP_LIST_TYPE = "array<struct<name: string, count: bigint>>"


def write_export(store: Store, name: str, rows: DataFrame) -> None:
    """Write rows as a CSV dataset that replaces the previous version on the next commit."""
    folder = store.new_folder(name)
    build_csv_writer(rows).save(folder)
    store.register(name, folder, rows.schema.toNullable().toDDL())


def export_in_place(rows: DataFrame, folder: str) -> None:
    """Write rows as ``part-00000.csv`` and so on in ``folder``, for readers that need the same paths every time.

    The parts are written aside, and then each takes the place of its namesake. No path is ever
    removed: a part that a larger export left keeps only its header. Unlike a ``Store``, this can
    show a reader old and new parts together.
    """
    spark = rows.sparkSession
    with files.draft_folder(spark, folder) as temp_folder:
        build_csv_writer(rows).mode("append").save(temp_folder)
        parts = files.list_names(spark, temp_folder)
        existing_parts = set(files.list_names(spark, folder))
        while _PART_NAME.format(len(parts)) in existing_parts:
            parts.append(f"header-{len(parts)}")
            files.write_text(
                spark, f"{temp_folder}/{parts[-1]}", ",".join(rows.columns) + "\n"
            )
        for part_index, part in enumerate(parts):
            files.move_with_overwrite(
                spark,
                f"{temp_folder}/{part}",
                f"{folder}/{_PART_NAME.format(part_index)}",
            )


def read_export(store: Store, name: str) -> DataFrame:
    """Read a CSV dataset with the schema it was written with, filling null strings with ''."""
    return (
        build_csv_reader(store.spark, store.schema(name))
        .load(store.folder(name))
        .fillna("")
    )


def select_cleaned_export_columns(cleaned_df: DataFrame) -> DataFrame:
    """Select the fourteen columns of the cleaned export."""
    return cleaned_df.select(
        *REPORT_COLUMNS,
        col("city").alias("city_raw"),
        col("province").alias("province_raw"),
        "city",
        "province",
        "geo_level",
        coalesce("month", lit(MISSING_DATE_LABEL)).alias("month"),
    )


def build_summary_row(cleaned_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build the summary row, serializing each top-N list as JSON to fit one CSV field and preserve order."""
    return summarize(cleaned_df, as_of).withColumns(
        {name: to_json(name) for name in _TOP_LISTS}
    )


def read_summary(store: Store) -> DataFrame:
    """Read the exported summary, parsing its two top-N lists back into arrays."""
    return read_export(store, SUMMARY).withColumns(
        {name: from_json(name, _TOP_LIST_TYPE) for name in _TOP_LISTS}
    )


def export_cleaned(postings: DataFrame, root: str) -> Store:
    """Publish the cleaned postings under ``root``, replacing any previous export."""
    return _publish(
        root, CLEANED, select_cleaned_export_columns(clean_postings(postings))
    )


def export_summary(
    postings: DataFrame, root: str, as_of: datetime = REPORT_TIME
) -> Store:
    """Publish the summary under ``root``, replacing any previous summary."""
    return _publish(root, SUMMARY, build_summary_row(clean_postings(postings), as_of))


def _publish(root: str, name: str, rows: DataFrame) -> Store:
    store = Store(rows.sparkSession, root)
    write_export(store, name, rows)
    store.commit()
    return store


def export_cleaned_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned postings and read them back."""
    store = export_cleaned(
        read_table(spark, data_dir, "job_postings"),
        create_scratch_folder(spark, "export"),
    )
    return read_export(store, CLEANED)


def export_summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary, read it back and explode its top-N lists into one row per rank."""
    store = export_summary(
        read_table(spark, data_dir, "job_postings"),
        create_scratch_folder(spark, "export"),
    )
    exploded_df = read_summary(store).withColumn(
        "rank", explode(sequence(lit(1), lit(SUMMARY_LIST_SIZE)))
    )
    city, title = (try_element_at(name, "rank") for name in _TOP_LISTS)
    return exploded_df.select(
        col("rank").cast("bigint"),
        "generated_at",
        *SUMMARY_METRICS,
        city["name"].alias("city"),
        city["count"].alias("city_count"),
        title["name"].alias("title"),
        title["count"].alias("title_count"),
    )
