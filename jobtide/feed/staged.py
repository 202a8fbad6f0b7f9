"""Preview, parse and profile staged files before they are loaded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    dense_rank,
    lit,
    spark_partition_id,
)

from jobtide.defaults import SOURCE
from jobtide.operators.dedup import keep_last
from jobtide.operators.validation import (
    validate_records,
    compute_file_quality,
    is_header,
    parse_csv_records,
    get_valid_records,
)
from jobtide.schemas import CONTENT, RAW_FIELDS, RECORD_KEY
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import read_table


def preview_records(records: DataFrame, size: int = 5) -> DataFrame:
    """Return the first ``size`` records of each file, parsed into fields but not validated.

    Each input partition is limited to its own first records before the shuffle. Duplicates share a rank.
    """

    def take_first_records(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = dense_rank().over(
            Window.partitionBy(*partition_cols).orderBy("record_no")
        )
        return (
            df.withColumn("place", rank)
            .filter(col("place") <= size)
            .select(*RECORD_KEY, "csv_text")
        )

    splits = (
        records.select(*RECORD_KEY, "csv_text")
        .filter(~is_header())
        .withColumn("split", spark_partition_id())
    )
    candidates = take_first_records(splits, "file_id", "split").distinct()
    return parse_csv_records(take_first_records(candidates, "file_id")).select(
        *RECORD_KEY, "field_count", *RAW_FIELDS
    )


def parse_staged_batches(records: DataFrame, source: str = SOURCE) -> DataFrame:
    """Return the latest valid record per file and advert as a posting, with a count of ``superseded`` records.

    Records are parsed once and their text is shuffled once. The count only needs the record numbers.
    """
    keys = ["file_id", "ad_id"]
    valid_records = get_valid_records(parse_csv_records(records.filter(~is_header())))
    accepted = materialize(
        valid_records.select(*keys, "record_no", *CONTENT), "accepted"
    )
    superseded_counts = accepted.groupBy(*keys).agg(
        (count_distinct("record_no") - 1).alias("superseded")
    )
    latest = keep_last(accepted, keys, ["record_no"]).join(
        superseded_counts.hint("shuffle_hash"), keys
    )
    return latest.select(
        *keys, "record_no", lit(source).alias("source"), *CONTENT, "superseded"
    )


def preview_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each staged file."""
    return preview_records(read_table(spark, data_dir, "staging_records"))


def latest_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged file into a typed load batch with one row per advert."""
    return parse_staged_batches(read_table(spark, data_dir, "staging_records"))


def load_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loader's data quality counts for each staged file."""
    quality = compute_file_quality(
        validate_records(
            parse_csv_records(read_table(spark, data_dir, "staging_records"))
        )
    )
    return quality.select(
        "file_id", "records", "accepted", "invalid_rows", "blank_dates", "invalid_dates"
    )
