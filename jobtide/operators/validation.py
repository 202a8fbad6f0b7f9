"""Validation rules for loading raw records as postings: required fields and column size limits."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count_if,
    inline,
    lit,
    octet_length,
    size,
    struct,
    when,
)

from jobtide.functions.fields import (
    split_csv_record,
    get_csv_field,
    parse_ad_id,
    written_date,
)
from jobtide.functions.text import is_blank, trimmed
from jobtide.operators.dedup import keep_last
from jobtide.operators.key_sets import KeySet
from jobtide.operators.projection import with_computed_once
from jobtide.schemas import FILE_ORDER, HIT_KEY, RAW_FIELDS

# Each file or run loads atomically: it is rolled back if any valid record exceeds a size limit.
COMMITTED = "committed"
ROLLED_BACK = "rolled_back"


class SizeLimit(NamedTuple):
    """The maximum size of a postings table column and the function that measures its values."""

    max_size: int
    measure: Callable[[str], Column]


MAX_SOURCE_LENGTH = 50
SIZE_LIMITS = {
    "title": SizeLimit(255, char_length),
    "company": SizeLimit(255, char_length),
    "location": SizeLimit(255, char_length),
    "url": SizeLimit(65_535, octet_length),
}


def is_header() -> Column:
    """Return whether a staged record is its file's header, based on position rather than content."""
    return col("record_no") == 0


def parse_csv_records(records: DataFrame) -> DataFrame:
    """Parse ``csv_text`` into ``field_count`` and the six raw fields, which are null if empty or missing."""
    split_df = with_computed_once(records, "_fields", split_csv_record("csv_text"))
    fields = {
        name: get_csv_field("_fields", index) for index, name in enumerate(RAW_FIELDS)
    }
    return split_df.withColumns(
        {"field_count": size("_fields").cast("bigint"), **fields}
    ).drop("_fields")


def with_file_origin(records: DataFrame) -> DataFrame:
    """Add null ``file_time``, ``file_name`` and ``blank_line`` if missing. Only the plain-file reader sets them."""
    dtypes = {
        "file_time": "timestamp_ntz",
        "file_name": "string",
        "blank_line": "boolean",
    }
    return records.withColumns(
        {
            name: lit(None).cast(dtypes[name])
            for name in dtypes
            if name not in records.columns
        }
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Convert the six raw fields to typed columns and add validation flags.

    ``title``, ``company`` and ``location`` are trimmed, ``redirect_url`` becomes the trimmed ``url``,
    and ``id`` and ``created`` are parsed into ``ad_id`` and ``posted_at``. A record is ``valid`` if it
    has an integer id, a title, a location and a url. A valid record may still be flagged as
    ``blank_date`` or ``invalid_date``; it is then loaded with a null ``posted_at``.
    """
    is_undated = col("valid") & col("posted_at").isNull()
    date_flags = {
        "blank_date": is_undated & is_blank("created"),
        "invalid_date": is_undated & ~is_blank("created"),
    }
    return _with_typed_content(_with_validity(records)).withColumns(date_flags)


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records with trimmed, typed columns."""
    return _with_typed_content(_with_validity(records).filter("valid"))


def get_latest_valid_hits(hits: DataFrame) -> DataFrame:
    """Return the latest valid hit per ad. Trimming and date parsing run after deduplication to save work."""
    valid_hits = (
        _with_validity(hits)
        .filter("valid")
        .select("ad_id", *HIT_KEY, *RAW_FIELDS)
        .drop("id")
    )
    return _with_typed_content(keep_last(valid_hits, ["ad_id"], HIT_KEY))


def get_reject_reason() -> Column:
    """Return the first rule that a parsed and validated CSV record fails, or null if it is valid."""
    return (
        when(col("field_count") < len(RAW_FIELDS), "too_few_fields")
        .when(_any_blank("id", "title", "location", "url"), "missing_required")
        .when(col("ad_id").isNull(), "bad_id")
    )


def is_oversized() -> Column:
    """Return whether any text column of a validated record exceeds its size limit."""
    return reduce(
        or_,
        (limit.measure(name) > limit.max_size for name, limit in SIZE_LIMITS.items()),
    )


def find_oversized_values(validated_df: DataFrame) -> DataFrame:
    """Return one row per oversized value in a valid record, with its ``field``, ``size`` and ``max_size``."""
    sizes = [
        struct(
            lit(name).alias("field"),
            limit.measure(name).cast("bigint").alias("size"),
            lit(limit.max_size).cast("bigint").alias("max_size"),
        )
        for name, limit in SIZE_LIMITS.items()
    ]
    oversized_df = validated_df.filter(is_oversized() & col("valid"))
    return oversized_df.select("*", inline(array(*sizes))).filter(
        col("size") > col("max_size")
    )


def compute_run_quality(deduped_hits: DataFrame) -> DataFrame:
    """Compute data quality counts and the ``outcome`` per run from its validated, deduplicated hits."""
    return _count_flags(
        deduped_hits.select("run_id", *_build_quality_flags(lit(True))), "run_id"
    )


def compute_file_quality(validated_df: DataFrame) -> DataFrame:
    """Compute data quality counts and the ``outcome`` per file from its validated records.

    Duplicate records count once. Headers are excluded, so a header-only file has zero counts.
    """
    blank_flag = (~is_header() & col("blank_line")).alias("blank_lines")
    flags = (
        with_file_origin(validated_df)
        .select(
            *FILE_ORDER, "record_no", *_build_quality_flags(~is_header()), blank_flag
        )
        .distinct()
    )
    return _count_flags(flags.drop("record_no"), *reversed(FILE_ORDER))


def filter_loadable_records(
    validated_df: DataFrame, quality_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the valid records, excluding files or runs marked as rolled back in ``quality_df``."""
    return KeySet(
        quality_df.filter(col("outcome") == ROLLED_BACK).select(key_col)
    ).remove(validated_df.filter("valid"))


def _with_validity(records: DataFrame) -> DataFrame:
    ad_id = parse_ad_id(col("id"))
    is_valid = ad_id.isNotNull() & ~_any_blank("title", "location", "redirect_url")
    return records.withColumns({"ad_id": ad_id, "valid": is_valid})


def _with_typed_content(records: DataFrame) -> DataFrame:
    trimmed_cols = {
        name: trimmed(name) for name in ("title", "company", "location", "redirect_url")
    }
    typed_df = records.withColumns(
        {**trimmed_cols, "posted_at": written_date(trimmed("created"))}
    )
    return typed_df.withColumnRenamed("redirect_url", "url")


def _build_quality_flags(row_filter: Column) -> list[Column]:
    conditions = {
        "records": lit(True),
        "accepted": col("valid"),
        "invalid_rows": ~col("valid"),
        "blank_dates": col("blank_date"),
        "invalid_dates": col("invalid_date"),
        "oversized_rows": col("valid") & is_oversized(),
    }
    return [
        (row_filter & condition).alias(name) for name, condition in conditions.items()
    ]


def _count_flags(flags: DataFrame, *keys: str) -> DataFrame:
    counts = flags.groupBy(*keys).agg(
        *(count_if(name).alias(name) for name in flags.columns if name not in keys)
    )
    return counts.withColumn(
        "outcome", when(col("oversized_rows") > 0, ROLLED_BACK).otherwise(COMMITTED)
    )


def _any_blank(*col_names: str) -> Column:
    return reduce(or_, map(is_blank, col_names))
