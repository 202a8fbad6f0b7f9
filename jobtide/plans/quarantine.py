"""Quarantine rejected staging records for inspection and reprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from jobtide.operators.validation import (
    validate_records,
    is_header,
    get_reject_reason,
    parse_csv_records,
)
from jobtide.schemas import RECORD_KEY, TABLES
from jobtide.sources import files
from jobtide.sources.scratch import create_scratch_folder
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def route_records(records: DataFrame, root: str) -> Store:
    """Route each archived record, with its original text, to the ``accepted`` or ``quarantine`` dataset.

    A single partitioned write produces both folders, so records are read and validated only once.
    """
    store = Store(records.sparkSession, root)
    validated_df = validate_records(
        parse_csv_records(records.filter(~is_header()).distinct())
    ).select(
        *records.columns,
        get_reject_reason().alias("reason"),
        when(col("valid"), ACCEPTED).otherwise(QUARANTINE).alias("status"),
    )
    folder = store.new_folder("records")
    validated_df.write.partitionBy("status").parquet(folder)
    for status in (ACCEPTED, QUARANTINE):
        files.make_folder(store.spark, f"{folder}/status={status}")
        store.register(
            status,
            f"{folder}/status={status}",
            f"{TABLES['staging_records']}, reason string",
        )
    store.commit()
    return store


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid staged records and read them back with their rejection reasons."""
    store = route_records(
        read_table(spark, data_dir, "staging_records"),
        create_scratch_folder(spark, "quarantine"),
    )
    return store.read(QUARANTINE).select(*RECORD_KEY, "reason", "csv_text")
