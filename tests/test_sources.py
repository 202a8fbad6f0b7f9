import csv
import os
import random
import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from jobtide.operators.key_sets import KeySet
from jobtide.plans.exports import export_in_place
from jobtide.schemas import FILE_ORDER, RAW_FIELDS
from jobtide.session import session_defaults
from jobtide.sources import csv_files, files, staging
from jobtide.sources import store as store_module
from jobtide.sources.landing import read_landed_pages, write_landed_pages
from jobtide.sources.scratch import create_scratch_folder
from jobtide.sources.staging import read_bundles, read_staging, write_staging
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table
from tests.rows import HEADER, april_datetime, make_df, make_hit, collect_sorted_tuples

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_store_provides_snapshot_isolation(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    writer.replace("pairs", make_df(spark, KEY_VALUE_SCHEMA, [(1, "old")]))
    assert "pairs" not in Store(spark, str(tmp_path))
    writer.commit()

    reader = Store(spark, str(tmp_path))
    writer.replace("pairs", make_df(spark, KEY_VALUE_SCHEMA, [(2, "new")]))
    writer.commit()
    assert collect_sorted_tuples(reader.read("pairs")) == [(1, "old")]
    assert collect_sorted_tuples(Store(spark, str(tmp_path)).read("pairs")) == [
        (2, "new")
    ]


def test_only_paths_unreferenced_by_retained_commits_expire(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/store")
    partitioned_dir = store.new_folder("partitioned")
    orphaned_dir = store.new_folder("abandoned")
    for folder in (f"{partitioned_dir}/a", f"{partitioned_dir}/b", orphaned_dir):
        files.make_folder(spark, folder)
    for name, folder in {
        "a": f"{partitioned_dir}/a",
        "b": f"{partitioned_dir}/b",
        "adopted": str(tmp_path),
    }.items():
        store.register(name, folder)
    store.commit()
    store.unregister("b")
    store.unregister("adopted")
    store.commit()

    assert store.expired_paths(keep_commits=2) == [orphaned_dir]
    assert store.expired_paths(1) == [
        f"{store.root}/commits/0000000001.json",
        orphaned_dir,
        f"{partitioned_dir}/b",
    ]


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


@pytest.mark.parametrize("base_rows, base_rewritten", [(3, True), (100, False)])
def test_upsert_replaces_all_rows_for_matching_keys(
    spark, tmp_path, monkeypatch, base_rows, base_rewritten
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    store = Store(spark, str(tmp_path / "store"))
    expected = [(key, "base") for key in range(base_rows)]
    base_df = store.replace("pairs", make_df(spark, KEY_VALUE_SCHEMA, expected))
    for changes in (
        [(1, "a"), (1, "b")],
        [],
        [(1, "c"), (-1, "d")],
        [(2, None)],
        [(-1, "e")],
    ):
        store.upsert("pairs", make_df(spark, KEY_VALUE_SCHEMA, changes), ["key"])
        expected = sorted(
            [row for row in expected if row[0] not in dict(changes)] + changes
        )
        assert collect_sorted_tuples(store.read("pairs")) == expected
    store.commit()

    key_set = KeySet(make_df(spark, "key bigint", [(0,), (1,)]))
    assert collect_sorted_tuples(store.read("pairs", only=key_set)) == [
        (0, "base"),
        (1, "c"),
    ]
    assert (
        set(base_df.inputFiles()).isdisjoint(store.read("pairs").inputFiles())
        == base_rewritten
    )
    copied_df = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "copy"))
    ).read("pairs")
    assert collect_sorted_tuples(copied_df) == expected
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_landed_pages_round_trip_unchanged(spark, awkward_dir, tmp_path):
    pages_df = read_table(spark, awkward_dir, "search_pages")
    write_landed_pages(pages_df, f"{tmp_path}/landing")
    assert collect_sorted_tuples(
        read_landed_pages(spark, f"{tmp_path}/landing")
    ) == collect_sorted_tuples(pages_df)


def test_staging_preserves_order_and_text_across_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_RECORDS_PER_FILE", 40)
    rng = random.Random(2)
    # Synthetic titles built from characters that CSV readers often drop.
    titles = [
        "".join(rng.choices('a ,"\\\n\r\t\x00#\xa0🚀', k=rng.randint(0, 5)))
        for _ in range(500)
    ]
    hits = [
        make_hit(1, None, n % 50, page=n // 50, title=title)
        for n, title in enumerate(titles)
    ]
    hits += [make_hit(2, "#7"), make_hit(-3, None, **dict.fromkeys(RAW_FIELDS))]

    write_staging(
        make_df(spark, "search_hits", hits).repartition(5), f"{tmp_path}/staging"
    )

    part_paths = list(tmp_path.glob("staging/run_id=1/*.csv"))
    assert len(part_paths) > 10
    assert all(
        path.read_bytes().startswith(f"{HEADER}\n".encode()) for path in part_paths
    )
    assert collect_sorted_tuples(
        read_staging(spark, f"{tmp_path}/staging"),
        "file_id",
        "record_no",
        "id",
        "title",
    ) == [
        (-3, 1, None, None),
        *((1, n + 1, None, title or None) for n, title in enumerate(titles)),
        (2, 1, "#7", "Data Analyst"),
    ]


def test_standalone_staging_files_are_ordered_by_modification_time(spark, tmp_path):
    older_path = tmp_path / "z.csv"
    newer_path = tmp_path / "a.csv"
    older_path.write_bytes(b'any,header\r\n1,A,,"Roma, Lazio",,u1\r\n2,Short\r\n')
    newer_path.write_bytes(b"header\n3,B,Acme,Bari,,u3,extra")
    os.utime(older_path, (0, 1_711_951_200))
    os.utime(newer_path, (0, 1_711_951_201))
    records_df = read_staging(spark, str(tmp_path)).orderBy(*FILE_ORDER, "record_no")
    assert records_df.select(
        "record_no", "staged_at", "id", "redirect_url"
    ).collect() == [
        (1, april_datetime(1), "1", "u1"),
        (2, april_datetime(1), "2", None),
        (1, april_datetime(1, seconds=1), "3", "u3"),
    ]


def test_staging_file_is_scanned_once_in_splits_and_preserves_blank_lines(
    spark, tmp_path
):
    (tmp_path / "file_id=1.csv").write_text(
        HEADER + '\n1,"A\n\n""B""\r\n",,Bari,,u\n' * 30 + "\n"
    )
    (tmp_path / "file_id=2.csv").write_text(HEADER)
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        records_df = read_staging(spark, str(tmp_path))

    assert not any(path.endswith(".csv") for path in records_df.inputFiles())
    expected = [
        (1, n, 'A\n\n"B"\r\n' if n % 2 else None, not n % 2) for n in range(1, 61)
    ]
    assert collect_sorted_tuples(
        records_df, "file_id", "record_no", "title", "blank_line"
    ) == [*expected, (2, 0, "title", False)]


def test_large_part_file_is_read_in_parallel_when_multiline_fields_span_splits(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []
    original_materialize = staging.materialize
    monkeypatch.setattr(
        staging,
        "materialize",
        lambda df, label: materialized_dfs.append(original_materialize(df, label))
        or materialized_dfs[-1],
    )
    # Synthetic titles whose embedded lines look like CSV records out of context; some span more than one split.
    titles = [f"title {n}" + '\n7,"x",\n' * (n % 5 == 0) * n for n in range(1, 61)]
    (tmp_path / "file_id=3").mkdir()
    for file_name, record_numbers in {
        "part-9.csv": range(1, 56),
        "part-10.csv": range(56, 61),
    }.items():
        with open(tmp_path / "file_id=3" / file_name, "w", newline="") as csv_file:
            csv.writer(csv_file).writerows(
                [
                    ["a header\nof two lines"],
                    *([n, titles[n - 1]] for n in record_numbers),
                ]
            )

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_defaults(spark, small_split_conf):
        records_df = read_staging(spark, str(tmp_path))

    assert collect_sorted_tuples(records_df, "record_no", "id", "title") == [
        (n, str(n), title) for n, title in enumerate(titles, 1)
    ]
    lines_per_task = [
        row["count"]
        for row in materialized_dfs[0].groupBy("_metadata.file_name").count().collect()
    ]
    assert max(lines_per_task) < 0.7 * sum(lines_per_task)


@pytest.mark.parametrize("read", [read_staging, read_bundles, read_landed_pages])
def test_missing_input_path_raises(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, f"{tmp_path}/missing")


def test_smaller_export_truncates_stale_parts_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    for num_partitions in (2, 1):
        export_in_place(
            spark.range(
                num_partitions, 2 * num_partitions, numPartitions=num_partitions
            ),
            str(tmp_path),
        )
    contents = {path.name: path.read_text() for path in tmp_path.glob("[!.]*")}
    assert contents == {
        "notes.txt": "mine",
        "part-00000.csv": "id\n1\n",
        "part-00001.csv": "id\n",
    }
