import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from jobtide.operators.validation import parse_csv_records
from jobtide.plans.backlog import LEDGER, load_backlog
from jobtide.plans.rebuild import rebuild_table
from jobtide.sources.postings import open_table, read_postings
from jobtide.sources.staging import read_staging
from jobtide.sources.store import Store
from jobtide.sources.tables import get_table_path
from tests.rows import (
    HEADER,
    april_datetime,
    make_df,
    make_hit,
    posting,
    staged_file,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that opens a table seeded with ads 1 and 2. Ad 1 has a null ``created_at``."""
    seed_dir = write_tables(
        tmp_path / "stored",
        job_postings=[posting(1, id=50, created_at=None), posting(2, id=60)],
    )
    return lambda: open_table(
        spark, f"{tmp_path}/table", get_table_path(seed_dir, "job_postings")
    )


def make_parsed_records(spark, *files):
    return parse_csv_records(
        make_df(spark, "staging_records", [row for rows in files for row in rows])
    )


def test_plain_files_are_identified_by_path_regardless_of_mtime(
    spark, tmp_path, reopen
):
    def write_csv(name, record, mtime=0):
        (tmp_path / "drop").mkdir(exist_ok=True)
        (tmp_path / "drop" / name).write_text(f"{HEADER}\n{record}\n")
        os.utime(tmp_path / "drop" / name, (0, mtime))

    write_csv("a.csv", "3,From a,,Bari,,u")
    write_csv("b.csv", f"4,{'x' * 256},,Bari,,u")
    load_backlog(read_staging(spark, f"{tmp_path}/drop"), reopen())
    write_csv("c.csv", "3,From c,,Bari,,u")
    write_csv("a.csv", "3,From a,,Bari,,u", mtime=99)
    load_backlog(read_staging(spark, f"{tmp_path}/drop"), reopen())

    ledger = collect_sorted_tuples(
        reopen().read(LEDGER), "file_name", "outcome", "inserted", "matched"
    )
    assert [(Path(name).name, *rest) for name, *rest in ledger] == [
        ("a.csv", "committed", 1, 0),
        ("b.csv", "rolled_back", 0, 0),
        ("c.csv", "committed", 0, 1),
    ]
    assert collect_sorted_tuples(
        read_postings(reopen()).filter("ad_id > 2"), "ad_id", "title"
    ) == [(3, "From c")]


def test_backlog_resumes_after_failure_and_skips_files_in_ledger(
    spark, reopen, monkeypatch
):
    first_file = staged_file(1, "1,A,,Bari,,u", "3,A,,Bari,,u", "03,A,,Bari,,u")
    remaining_files = [
        staged_file(2),
        staged_file(3, f"4,{'x' * 256},,Bari,,u"),
        staged_file(4, "3,B,,Bari,,u", "4,B,,Bari,,u"),
    ]
    load_backlog(
        make_parsed_records(spark, first_file, *remaining_files),
        reopen(),
        through_file=1,
    )

    def fail_commit(_store):
        raise OSError("lost just before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "commit", fail_commit)
        load_backlog(make_parsed_records(spark, first_file, *remaining_files), reopen())
    assert collect_sorted_tuples(reopen().read(LEDGER), "file_id") == [(1,)]
    assert read_postings(reopen()).count() == 3

    load_backlog(
        make_parsed_records(
            spark,
            staged_file(1, "9,Would show if loaded again,,Bari,,u"),
            *remaining_files,
        ),
        reopen(),
    )
    assert collect_sorted_tuples(reopen().read(LEDGER).drop("file_name")) == [
        (1, "committed", 1, 1, 3),
        (2, "committed", 0, 0, 3),
        (3, "rolled_back", 0, 0, 3),
        (4, "committed", 1, 1, 4),
    ]
    assert collect_sorted_tuples(read_postings(reopen()), "ad_id", "title") == [
        (1, "A"),
        (2, "Data Analyst"),
        (3, "B"),
        (4, "B"),
    ]


def test_rebuild_uses_only_fully_landed_runs_and_rejects_existing_table(
    spark, tmp_path
):
    hits = [
        make_hit(1, "1"),
        make_hit(1, "2", 1, landed_at=april_datetime(3)),
        make_hit(2, "3"),
        make_hit(2, "4", 1, landed_at=april_datetime(3, seconds=1)),
    ]
    table = rebuild_table(
        make_df(spark, "search_hits", hits), str(tmp_path), april_datetime(3)
    )

    assert collect_sorted_tuples(read_postings(table), "ad_id", "source") == [
        (1, "board_it"),
        (2, "board_it"),
    ]
    assert read_postings(table).select("id").dropna().distinct().count() == 2
    with pytest.raises(FileExistsError):
        rebuild_table(
            make_df(spark, "search_hits", hits), str(tmp_path), april_datetime(9)
        )
