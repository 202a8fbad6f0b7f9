"""Read and write standard CSV as used by spreadsheets and databases: a header row, embedded quotes doubled.

Spark's defaults would trim values, escape quotes with a backslash and split records at line
breaks. With these options any text round-trips unchanged, except that '' becomes null.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, struct, to_csv

from jobtide.sources import files

MAX_RECORDS_PER_FILE = 1_000_000

_RECORD_FORMAT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def build_csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Build a writer for UTF-8 CSV part files, each with a header. Call ``save(folder)`` to write them."""
    return rows.write.format("csv").options(
        header=True,
        encoding="UTF-8",
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
        **_RECORD_FORMAT,
    )


def write_partitioned_csv(rows: DataFrame, key: str, path: str) -> None:
    """Write CSV to a new ``path``, partitioned into ``key=N`` folders by an integer column.

    Each input partition must be sorted by ``key`` first and produce the same rows if recomputed.

    On a local or mounted disk, Hadoop without its native library spawns a ``chmod`` process for
    every folder, file and checksum, which dominates the cost of writing small files. For those paths,
    tasks write directly to a temporary folder, which is then published with a single rename.
    """
    spark = rows.sparkSession
    if files.get_local_path(spark, path) is None:
        build_csv_writer(rows).partitionBy(key).save(path)
        return
    data_cols = [name for name in rows.columns if name != key]
    partition_folder = concat(
        lit(f"{key}="), coalesce(col(key).cast("string"), lit(_NULL_PARTITION_VALUE))
    )
    lines = rows.select(
        partition_folder.alias("folder"),
        to_csv(struct(*data_cols), _RECORD_FORMAT).alias("line"),
    )
    with files.draft_folder(
        spark, files.qualify_path(spark, path).rpartition("/")[0]
    ) as temp_folder:
        temp_output = f"{temp_folder}/folders"
        files.make_folder(spark, temp_output)
        _write_part_files(
            lines,
            ",".join(data_cols),
            files.get_local_path(spark, temp_output),
            MAX_RECORDS_PER_FILE,
        )
        files.write_text(spark, f"{temp_output}/_SUCCESS", "")
        files.move(spark, temp_output, path)


def build_csv_reader(
    spark: SparkSession, schema: str, header: bool = True
) -> DataFrameReader:
    """Build a reader that maps fields by position, padding short records with nulls and ignoring extra fields.

    Values may contain line breaks, so files are not splittable and parallelism depends on the file count.
    """
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(
            header=header, multiLine=True, escape='"', charToEscapeQuoteEscaping='"'
        )
    )


def _write_part_files(
    lines: DataFrame, header: str, root: str, lines_per_part: int
) -> None:
    """Write each part to a hidden file, then rename it to a deterministic name so that retries are idempotent."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_partition(partition: Iterator[Row]) -> None:
        partition_id = TaskContext.get().partitionId()
        for folder_name, rows in groupby(partition, itemgetter(0)):
            folder = Path(root, folder_name)
            # Do not create parents: an executor that cannot see the root must fail, not write to its own disk.
            folder.mkdir(exist_ok=True)
            line_iter = (f"{line}\n" for _, line in rows)
            for part_index, first_line in enumerate(line_iter):
                temp_path = folder / f".{uuid.uuid4().hex}"
                with temp_path.open("x", encoding="utf-8", newline="") as part_file:
                    part_file.write(f"{header}\n{first_line}")
                    part_file.writelines(islice(line_iter, lines_per_part - 1))
                temp_path.replace(
                    folder / f"part-{partition_id:05d}-{part_index:05d}.csv"
                )

    lines.foreachPartition(write_partition)
