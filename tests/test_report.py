import csv
import json
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from jobtide.plans import report
from jobtide.plans.exports import CLEANED, SUMMARY, export_cleaned, read_export
from jobtide.plans.refresh import RefreshCounters, refresh_market
from jobtide.plans.report import publish_report, extract_report_metrics
from jobtide.sources.landing import write_landed_pages
from jobtide.sources.postings import open_table, read_postings
from jobtide.sources.store import Store
from tests.rows import (
    april_datetime,
    make_df,
    make_page,
    posting,
    result,
    collect_sorted_tuples,
)


def read_csv_rows(store, name):
    """Read a published dataset with the standard CSV parser, as an external consumer would."""
    (part_path,) = Path(urlparse(store.folder(name)).path).glob("*.csv")
    with part_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


@pytest.fixture
def landing(spark, tmp_path):
    pages = [
        make_page(1, 1, [result("1"), result("2", created="yesterday"), result("x")]),
        make_page(2, 1, [result("3")], status=500),
        make_page(3, 1, [result("4"), result("x"), result("5", title="x" * 256)]),
    ]
    write_landed_pages(make_df(spark, "search_pages", pages), f"{tmp_path}/landing")
    return f"{tmp_path}/landing"


def test_report_is_standard_csv_sorted_by_rank_or_time(spark, tmp_path):
    postings = [
        posting(1, title='BI "Lead", C\\D', posted_at=date(2024, 3, 30)),
        posting(2, location="Bari", posted_at=date(2023, 12, 1)),
        posting(3, location="Bari, Puglia", company=" ", posted_at=None),
        posting(4, location="Italia", company="ACME"),
    ]
    report_store = publish_report(
        make_df(spark, "job_postings", postings).coalesce(1), str(tmp_path)
    )

    assert read_csv_rows(report_store, "cities") == [
        ["rank", "city", "count"],
        ["1", "Bari", "2"],
        ["2", "Roma", "1"],
    ]
    assert read_csv_rows(report_store, "titles")[2] == ["2", 'BI "Lead", C\\D', "1"]
    assert read_csv_rows(report_store, "months") == [
        ["month", "count"],
        ["2023-12", "1"],
        ["2024-03", "2"],
    ]
    assert [day for day, _ in read_csv_rows(report_store, "trend")] == [
        "day",
        "2024-03-01",
        "2024-03-02",
        "2024-03-30",
    ]
    assert read_csv_rows(report_store, "regional_trend")[1:] == [["2024-03-30", "1"]]
    assert read_csv_rows(report_store, CLEANED)[3][8:] == [
        "Bari",
        "Puglia",
        "Bari",
        "Puglia",
        "city",
        "NaT",
    ]
    _, summary = read_csv_rows(report_store, SUMMARY)
    assert summary[:5] == ["2024-03-31 12:00:00", "4", "2", "1", "1"]
    assert [tuple(city.values()) for city in json.loads(summary[5])] == [
        ("Bari", 2),
        ("Italia", 1),
        ("Roma", 1),
    ]


def test_second_export_replaces_first(spark, tmp_path):
    for ad_id in (1, 2):
        export_cleaned(make_df(spark, "job_postings", [posting(ad_id)]), str(tmp_path))
    assert collect_sorted_tuples(
        read_export(Store(spark, str(tmp_path)), CLEANED), "ad_id"
    ) == [(2,)]


def test_refresh_skips_failed_runs_and_is_idempotent(spark, landing, tmp_path):
    def run_refresh():
        table = open_table(spark, f"{tmp_path}/table")
        counters = refresh_market(
            landing, table, f"{tmp_path}/report", april_datetime(30)
        )
        return (
            counters,
            collect_sorted_tuples(read_postings(table)),
            collect_sorted_tuples(
                extract_report_metrics(Store(spark, f"{tmp_path}/report"))
            ),
        )

    first_result = counters, postings, metrics = run_refresh()

    assert counters == RefreshCounters(void_runs=2, invalid_rows=1, invalid_dates=1)
    assert {row[2] for row in postings} == {1, 2}
    assert ("summary", "total_jobs", 2) in metrics
    assert run_refresh() == first_result


def test_failed_report_publishes_nothing_and_keeps_load_committed(
    spark, landing, tmp_path, monkeypatch
):
    original_write_export = report.write_export

    def fail_on_titles_export(store, name, df):
        if name == "titles":
            raise OSError("no space left")
        original_write_export(store, name, df)

    monkeypatch.setattr(report, "write_export", fail_on_titles_export)
    with pytest.raises(OSError):
        refresh_market(
            landing,
            open_table(spark, f"{tmp_path}/table"),
            f"{tmp_path}/report",
            april_datetime(30),
        )

    assert read_postings(Store(spark, f"{tmp_path}/table")).count() == 2
    assert Store(spark, f"{tmp_path}/report").names() == []


def test_malformed_landing_file_aborts_load_and_report(spark, landing, tmp_path):
    # Synthetic JSON line, deliberately truncated.
    Path(landing, "damaged.json").write_text('{"run_id": 4, "sta')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        refresh_market(
            landing,
            open_table(spark, f"{tmp_path}/table"),
            f"{tmp_path}/report",
            april_datetime(30),
        )

    assert (
        Store(spark, f"{tmp_path}/table").version
        == Store(spark, f"{tmp_path}/report").version
        == 0
    )
