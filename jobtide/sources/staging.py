"""Staging CSV, the interchange format between ingest and load: the six raw fields of each ad, in order.

There are three layouts. All are read into ``file_id``, ``record_no``, ``staged_at`` and the raw fields.

* *Numbered files*: ``file_id=N.csv``, or a ``file_id=N/`` or ``run_id=N/`` folder of part files, each
  with a header. Files are ordered by number, regardless of modification time.
* *Unnumbered files*: any other CSV file. It is identified by its path, which is stored as ``file_name`` and
  hashed to derive its ``file_id``. Its ``file_time`` only orders it among the unnumbered files of one load.
* *Bundles*: a few large files containing the records of many numbered files, each record prefixed with
  its source metadata. This avoids the small files problem for a large backlog.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    rtrim,
    sort_array,
    struct,
    when,
    xxhash64,
)

from jobtide.functions.dates import to_utc_ntz
from jobtide.operators.joins import lookup_join
from jobtide.operators.validation import is_header, parse_csv_records
from jobtide.schemas import FILE_ORDER, HIT_KEY, RAW_FIELDS, RAW_RECORD, RECORD_KEY
from jobtide.session import session_defaults
from jobtide.sources.csv_files import build_csv_reader, write_partitioned_csv
from jobtide.sources.landing import UNLIMITED_FILE_AGE
from jobtide.sources.scratch import materialize

_NUMBER_IN_PATH = r"/(?:run|file)_id=(-?[0-9]+)(?:/[^/]+|\.csv)$"
_LINE_READER_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
# Default offsets, for the first split of a file that has records (e.g. the only split of a small file).
_NO_OFFSETS = {
    "in_quotes": False,
    "started_before": 0,
    "in_earlier_parts": 0,
    "bare": False,
}


def write_staging(hits: DataFrame, path: str) -> None:
    """Write one folder per run, in arrival order and without the search term.

    Hits are range-partitioned by arrival order, so a large run produces several part files
    whose names sort in that order.
    """
    sorted_df = hits.repartitionByRange(
        _get_num_write_partitions(hits), *HIT_KEY
    ).sortWithinPartitions(*HIT_KEY)
    write_partitioned_csv(sorted_df.select("run_id", *RAW_FIELDS), "run_id", path)


def write_plain_files(records: DataFrame, path: str) -> None:
    """Write archived ``staging_records`` as their original CSV files, one per ``file_id=N`` folder."""
    headers = records.select("file_id", lit(0), lit(",".join(RAW_FIELDS)))
    lines = (
        records.filter(~is_header())
        .select(*RECORD_KEY, "csv_text")
        .union(headers)
        .dropDuplicates(RECORD_KEY)
    )
    sorted_df = lines.repartition(
        _get_num_write_partitions(lines), "file_id"
    ).sortWithinPartitions(*RECORD_KEY)
    sorted_df.drop("record_no").write.partitionBy("file_id").text(path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Read records from numbered and unnumbered files; see ``staged_records``. Raises if the path is missing."""
    # Spark would otherwise launch one listing task per folder and one scan task for every few small files.
    small_files_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    with session_defaults(spark, small_files_conf):
        return staged_records(
            _with_split_metadata(spark.read.options(**_LINE_READER_OPTIONS).text(path))
        )


def stream_staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files moved into ``folder``. Pass each micro-batch to ``staged_records``."""
    return _with_split_metadata(
        spark.readStream.options(
            **_LINE_READER_OPTIONS, maxFileAge=UNLIMITED_FILE_AGE
        ).text(folder)
    )


def staged_records(lines: DataFrame) -> DataFrame:
    """Parse text lines into CSV records, numbered from 1 within each file.

    Blank lines count as records, so Spark's CSV reader cannot be used. A file without records
    is represented by its header, as record 0. ``staged_at`` is the part file's modification
    time in UTC. Files are scanned once, and the splits of a large file are processed in parallel.
    """
    counted_df = materialize(_count_within_splits(lines), "staged")
    offsets_df = materialize(_compute_split_offsets(counted_df), "offsets")
    joined_df = lookup_join(counted_df, offsets_df, "split", "left").fillna(_NO_OFFSETS)
    index_in_part = col("started_before") + _count_record_starts() - 1
    numbered_df = joined_df.filter((index_in_part > 0) | col("bare")).withColumn(
        "record_no", col("in_earlier_parts") + index_in_part
    )
    records = _with_origin(_assemble_records(numbered_df))
    is_blank = (col("csv_text") == "").alias("blank_line")
    return parse_csv_records(records).select(
        *RECORD_KEY, "staged_at", *RAW_FIELDS, "file_name", "file_time", is_blank
    )


def write_bundles(records: DataFrame, path: str) -> None:
    """Write archived ``staging_records`` as bundles, with the text of every record unchanged."""
    records.select(concat_ws(",", *RECORD_KEY, "staged_at", "csv_text")).write.text(
        path
    )


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read records from bundles, including headers. Raises if the path is missing."""
    schema = f"file_id bigint, record_no bigint, staged_at timestamp_ntz, {RAW_RECORD}"
    return (
        build_csv_reader(spark, schema, header=False).option("lineSep", "\n").load(path)
    )


def _get_num_write_partitions(rows: DataFrame) -> int:
    """Return an explicit partition count to prevent coalescing by size, as small-file cost scales with file count."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_split_metadata(lines: DataFrame) -> DataFrame:
    file_path = col("_metadata.file_path").alias("part")
    block_start = col("_metadata.file_block_start").alias("start")
    modified_at = to_utc_ntz(col("_metadata.file_modification_time"))
    return lines.select(
        "value",
        struct(file_path, block_start).alias("split"),
        modified_at.alias("staged_at"),
    )


def _count_within_splits(lines: DataFrame) -> DataFrame:
    """Add running counts per split: ``lines``, and ``even_lines`` for those preceded by an even number of quotes."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    # A single task reads each split sequentially, so this ID preserves line order, even on a retry.
    indexed_df = lines.withColumns(
        {"line": monotonically_increasing_id(), "unpaired": quote_count % 2}
    )
    running_window = (
        Window.partitionBy("split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parity_df = indexed_df.withColumn(
        "even", (F.sum("unpaired").over(running_window) - col("unpaired")) % 2 == 0
    )
    counts = {
        "lines": count("*").over(running_window),
        "even_lines": count_if("even").over(running_window),
    }
    return parity_df.withColumns(counts).drop("line")


def _count_record_starts() -> Column:
    """Count lines that start a record: those with even quote parity, or odd if the split begins inside quotes."""
    return when(col("in_quotes"), col("lines") - col("even_lines")).otherwise(
        col("even_lines")
    )


def _compute_split_offsets(counted_df: DataFrame) -> DataFrame:
    """Compute whether each split begins inside quotes and how many records precede it.

    Splits matching ``_NO_OFFSETS`` are omitted, so the result does not grow with the number of small files.
    """
    agg_exprs = (
        F.sum("unpaired").alias("unpaired"),
        count("*").alias("lines"),
        count_if("even").alias("even_lines"),
    )
    splits_df = (
        counted_df.groupBy("split")
        .agg(*agg_exprs)
        .withColumn("file_id", _derive_file_id("split.part"))
    )
    file_window = Window.partitionBy("file_id")
    part_window = Window.partitionBy("file_id", "split.part").orderBy("split.start")
    # Sort by path length first, so that part 10 follows part 9.
    running_file_window = file_window.orderBy(length("split.part"), "split")
    parity_df = splits_df.withColumn(
        "in_quotes", (F.sum("unpaired").over(part_window) - col("unpaired")) % 2 == 1
    )
    record_starts = _count_record_starts()
    record_count = record_starts - (col("split.start") == 0).cast("int")
    offsets_df = parity_df.select(
        "split",
        "in_quotes",
        (F.sum(record_starts).over(part_window) - record_starts).alias(
            "started_before"
        ),
        (
            F.sum(record_count).over(running_file_window)
            - F.sum(record_count).over(part_window)
        ).alias("in_earlier_parts"),
        (F.sum(record_count).over(file_window) == 0).alias("bare"),
    )
    return offsets_df.filter(
        reduce(or_, (col(name) != value for name, value in _NO_OFFSETS.items()))
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Combine lines into one row per record. Only the lines of multiline records, which are rare, are shuffled."""
    group_cols = ["split.part", "record_no", "staged_at"]
    is_single_line = (col("even") != col("in_quotes")) & (col("unpaired") == 0)
    joined_text = array_join(
        sort_array(collect_list(struct("split.start", "lines", "value")))["value"], "\n"
    )
    records = (
        lines.filter(is_single_line)
        .select(*group_cols, "value")
        .union(lines.filter(~is_single_line).groupBy(*group_cols).agg(joined_text))
    )
    return records.withColumn("csv_text", rtrim("value", lit("\r")))


def _with_origin(records: DataFrame) -> DataFrame:
    is_unnumbered = _extract_file_number("part").isNull()
    origin_cols = (
        when(is_unnumbered, col("staged_at")),
        when(is_unnumbered, col("part")),
        _derive_file_id("part"),
    )
    return records.withColumns(dict(zip(FILE_ORDER, origin_cols)))


def _extract_file_number(path_col: str) -> Column:
    return regexp_extract(path_col, _NUMBER_IN_PATH, 1).try_cast("bigint")


def _derive_file_id(path_col: str) -> Column:
    return coalesce(_extract_file_number(path_col), xxhash64(path_col))
