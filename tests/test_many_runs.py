"""Tests for staging many small runs, where per-file overhead outweighs the cost of processing records."""

import random

import pytest
from pyspark.sql.functions import col, raise_error, when

from jobtide.schemas import RAW_FIELDS
from jobtide.session import session_defaults
from jobtide.sources import csv_files, staging
from jobtide.sources.csv_files import write_partitioned_csv
from jobtide.sources.staging import read_staging, write_staging
from tests.rows import HEADER, make_df, make_hit, collect_sorted_tuples


def read_parts_by_folder(root):
    return {
        folder.name: [part.read_bytes() for part in sorted(folder.glob("*.csv"))]
        for folder in root.glob("*=*")
    }


def test_writes_one_file_per_small_run_on_local_filesystem(spark, tmp_path):
    write_staging(
        make_df(spark, "search_hits", [make_hit(run, "1") for run in range(20)]),
        f"{tmp_path}/staging",
    )

    assert [path.name for path in tmp_path.iterdir()] == ["staging"]
    file_counts = {
        run_dir.name: len(list(run_dir.iterdir()))
        for run_dir in tmp_path.glob("staging/run_id=*")
    }
    assert file_counts == {f"run_id={run}": 1 for run in range(20)}


def test_reads_small_files_in_one_partition_without_offsets(
    spark, tmp_path, monkeypatch
):
    partition_counts = []
    offset_counts = []
    original_read = staging.staged_records
    original_join = staging.lookup_join
    monkeypatch.setattr(
        staging,
        "staged_records",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_read(df),
    )
    monkeypatch.setattr(
        staging,
        "lookup_join",
        lambda *args: offset_counts.append(args[1].count()) or original_join(*args),
    )
    for file_id in range(100):
        (tmp_path / f"file_id={file_id}.csv").write_text(f"{HEADER}\na\nb\n")

    with session_defaults(spark, {"spark.sql.files.minPartitionNum": "1"}):
        records = read_staging(spark, str(tmp_path))

    expected = [
        (file_id, *record) for file_id in range(100) for record in [(1, "a"), (2, "b")]
    ]
    assert collect_sorted_tuples(records, "file_id", "record_no", "id") == expected
    assert (partition_counts, offset_counts) == ([1], [0])


def test_local_and_remote_writes_are_byte_identical(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORDS_PER_FILE", 100)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.elsewhere.link./out", tmp_path.as_uri()
    )
    rng = random.Random(3)
    # Generate random strings from characters that CSV writers treat specially.
    texts = [
        None,
        *(
            "".join(rng.choices('a ,"\\\n\r\t\x00#\xa0🚀', k=length % 5))
            for length in range(200)
        ),
    ]
    records = [
        (key, *rng.choices(texts, k=2)) for key in (None, -1, 7) for _ in range(300)
    ] + [(8, None, None)]
    df = make_df(spark, "key bigint, first string, last string", records).coalesce(1)

    write_partitioned_csv(df, "key", f"{tmp_path}/100% local")
    write_partitioned_csv(df, "key", "viewfs://elsewhere/out/remote")

    local_parts = read_parts_by_folder(tmp_path / "100% local")
    assert local_parts == read_parts_by_folder(tmp_path / "remote")
    assert sorted(map(len, local_parts.values())) == [1, 3, 3, 3]


def test_task_retry_does_not_duplicate_staged_records(spark, tmp_path, monkeypatch):
    hits = make_df(
        spark,
        "search_hits",
        [make_hit(run, str(pos), pos) for run in (1, 2) for pos in range(1, 10)],
    )
    original_foreach_partition = type(hits).foreachPartition
    monkeypatch.setattr(
        type(hits),
        "foreachPartition",
        lambda df, func: [original_foreach_partition(df, func) for _ in range(2)],
    )

    write_staging(hits, f"{tmp_path}/staging")

    expected = [(run, pos, str(pos)) for run in (1, 2) for pos in range(1, 10)]
    assert (
        collect_sorted_tuples(
            read_staging(spark, f"{tmp_path}/staging"), "file_id", "record_no", "id"
        )
        == expected
    )


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    title = when(col("id") < 9, "Analyst").otherwise(raise_error("no title"))
    with pytest.raises(Exception, match="no title"):
        write_partitioned_csv(
            spark.range(10, numPartitions=1).withColumn("title", title),
            "id",
            f"{tmp_path}/staging",
        )
    assert not list(tmp_path.iterdir())


def test_write_staging_does_not_overwrite_existing_directory(spark, tmp_path):
    write_staging(
        make_df(spark, "search_hits", [make_hit(1, None, **dict.fromkeys(RAW_FIELDS))]),
        f"{tmp_path}/staging",
    )
    with pytest.raises(FileExistsError):
        write_staging(
            make_df(spark, "search_hits", [make_hit(1, "1"), make_hit(2, "2")]),
            f"{tmp_path}/staging",
        )
    assert read_parts_by_folder(tmp_path / "staging") == {
        "run_id=1": [f"{HEADER}\n,,,,,\n".encode()]
    }
