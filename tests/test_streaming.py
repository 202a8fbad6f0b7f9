"""Micro-batch streaming tests that restart each query per delivery and replay batches to check idempotency."""

import os
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from jobtide.sources.landing import stream_deliveries
from jobtide.sources.store import Store
from jobtide.streaming.alerts import (
    read_alerts,
    start_regional_alerts,
    stream_new_regional_ads,
)
from jobtide.streaming.drop_folder import build_file_audit, start_drop_folder
from jobtide.streaming.market import start_daily_trend, start_top_companies
from jobtide.streaming.monitors import (
    start_fetch_health,
    start_reject_rates,
    start_term_completion,
)
from jobtide.streaming.runner import RESULT, STATE_DEFAULTS
from jobtide.streaming.spells import (
    aggregate_daily_sightings,
    sessionize_sightings,
    start_listing_spells,
)
from tests.rows import (
    HEADER,
    april_datetime,
    write_delivery,
    run_reference_sql,
    make_df,
    make_hit,
    make_page,
    posting,
    result,
    collect_sorted_tuples,
)


class StreamHarness:
    def __init__(self, spark, base_dir, table, start_query):
        self.spark = spark
        self.table = table
        self.start = start_query
        self.landing = base_dir / "landing"
        self.output = base_dir / "output"

    def receive(self, *rows):
        write_delivery(self.landing, self.table, rows)
        return self.resume()

    def resume(self):
        self.query = self.start(
            stream_deliveries(self.spark, str(self.landing), self.table),
            str(self.output),
        )
        self.query.awaitTermination()
        return Store(self.spark, str(self.output))

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between the sink write and the checkpoint commit."""
        batch_id = self.query.lastProgress["batchId"]
        for commit_file in (self.output / "_checkpoint" / "commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()
        store = self.resume()
        assert [progress["batchId"] for progress in self.query.recentProgress] == [
            batch_id
        ]
        return store


@pytest.fixture
def stream(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


def test_fetch_health_counts_pages_once_despite_duplicates_and_batch_failure(
    stream, monkeypatch
):
    harness = stream("search_pages", start_fetch_health)
    valid_page = make_page(1, 1, [result("1"), result("2")])
    assert collect_sorted_tuples(harness.receive(valid_page).read(RESULT)) == [
        (april_datetime(1), "it", 1, 0, 0, 2, 0)
    ]

    def fail_commit(_store):
        raise OSError("lost just before the commit")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", fail_commit)
        harness.receive(
            valid_page,
            make_page(1, 2, status=500),
            make_page(1, 3, body=None, landed_at=april_datetime(9)),
        )
    assert collect_sorted_tuples(harness.resume().read(RESULT)) == [
        (april_datetime(1), "it", 3, 1, 1, 2, 1)
    ]


def test_term_completion_status_updates_as_pages_arrive(stream):
    harness = stream("search_pages", start_term_completion)
    first_page = make_page(1, 1, [result("1")])

    assert collect_sorted_tuples(
        harness.receive(make_page(1, 3, status=500)).read(RESULT)
    ) == [(1, 0, None, 1, 0, "failed")]
    assert collect_sorted_tuples(harness.receive(make_page(1, 2)).read(RESULT)) == [
        (1, 0, 2, 1, 0, "open")
    ]
    assert collect_sorted_tuples(
        harness.receive(first_page, first_page, make_page(1, 2)).read(RESULT)
    ) == [(1, 0, 2, 2, 1, "complete")]


def test_reject_rates_count_each_hit_once_per_sliding_window(spark, stream):
    harness = stream("search_hits", start_reject_rates)
    harness.receive(make_hit(2, "1"))
    windows_df = harness.receive(make_hit(2, "1"), make_hit(2, "x", 1)).read(RESULT)

    assert collect_sorted_tuples(windows_df) == [
        (april_datetime(2, hour), "data analyst", 2, 1, 0, 0.5)
        for hour in (-12, -6, 0, 6)
    ]
    assert any(
        name.startswith("rocksdb")
        for name in harness.query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    assert [spark.conf.get(name, None) for name in STATE_DEFAULTS] == [None] * len(
        STATE_DEFAULTS
    )


def test_daily_trend_updates_when_ad_date_or_region_changes(spark, stream):
    postings_df = make_df(
        spark, "job_postings", [posting(1), posting(2, posted_at=date(2024, 3, 5))]
    )
    harness = stream("search_hits", partial(start_daily_trend, postings=postings_df))
    unchanged_row = (date(2024, 3, 5), 1, 1)

    store = harness.receive(make_hit(5, "1"), make_hit(5, "3", 1, created=None))
    assert collect_sorted_tuples(store.read(RESULT)) == [
        unchanged_row,
        (date(2024, 4, 1), 1, 1),
        (date(2024, 4, 5), 1, 1),
    ]

    harness.receive(make_hit(6, "1", location="Bari", created=None), make_hit(4, "3"))
    store = harness.repeat_last_batch()
    assert collect_sorted_tuples(store.read(RESULT)) == [
        (date(2024, 3, 2), 1, 0),
        unchanged_row,
        (date(2024, 4, 4), 1, 1),
    ]


def test_top_companies_applies_updates_and_ignores_stale_hits(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    write_delivery(
        landing_dir,
        "search_hits",
        [make_hit(2, str(ad_id), ad_id, company="Acme") for ad_id in (1, 2, 3)],
    )
    start_top_companies(
        stream_deliveries(spark, str(landing_dir), "search_hits"), output_dir
    ).awaitTermination()
    assert collect_sorted_tuples(Store(spark, output_dir).read(RESULT)) == [
        (1, "Acme", 3)
    ]

    write_delivery(
        landing_dir,
        "search_hits",
        [
            make_hit(1, "1", company="Late"),
            make_hit(3, "2", company="Beta"),
            make_hit(4, "3", company=""),
        ],
    )
    query = start_top_companies(
        stream_deliveries(spark, str(landing_dir), "search_hits"),
        output_dir,
        interval="1 second",
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert collect_sorted_tuples(Store(spark, output_dir).read(RESULT)) == [
        (1, "Acme", 1),
        (2, "Beta", 1),
    ]


def test_delivery_with_old_modification_time_is_not_skipped(stream):
    harness = stream("search_hits", start_listing_spells)
    harness.receive(make_hit(9, "1"))
    write_delivery(harness.landing, "search_hits", [make_hit(1, "2")])
    os.utime(harness.landing / "delivery-1" / "rows.parquet", (0, 0))
    assert collect_sorted_tuples(harness.resume().read(RESULT), "ad_id") == [(1,), (2,)]


def test_late_arriving_run_merges_two_listing_spells(stream):
    harness = stream("search_hits", start_listing_spells)
    unchanged_row = (2, april_datetime(1), april_datetime(1), 1, 2)
    store = harness.receive(
        make_hit(1, "1", 9), make_hit(1, "2", 1), make_hit(7, "1", 0, page=2)
    )
    assert collect_sorted_tuples(store.read(RESULT)) == [
        (1, april_datetime(1), april_datetime(1), 1, 10),
        (1, april_datetime(7), april_datetime(7), 1, 51),
        unchanged_row,
    ]

    harness.receive(make_hit(4, "1", 20), make_hit(1, "1", 5, query_rank=1))
    assert collect_sorted_tuples(harness.repeat_last_batch().read(RESULT)) == [
        (1, april_datetime(1), april_datetime(7), 3, 6),
        unchanged_row,
    ]


def test_sessionization_is_independent_of_block_boundaries(spark):
    days = [day for day in range(1, 60) if day % 15 < 9]
    hits = [
        make_hit(3 * day + run, "1", fetched_at=april_datetime(day))
        for day in days
        for run in range(3)
    ]
    spells_df = sessionize_sightings(
        aggregate_daily_sightings(make_df(spark, "search_hits", hits)),
        rows_per_block=10,
    )
    expected = [
        (april_datetime(1), april_datetime(8), 24),
        *((april_datetime(day), april_datetime(day + 8), 27) for day in (15, 30, 45)),
    ]
    assert (
        collect_sorted_tuples(spells_df, "first_seen", "last_seen", "runs") == expected
    )


def test_drop_folder_loads_out_of_order_files_once_and_preserves_export_paths(
    spark, tmp_path
):
    drop_dir, table_dir, exports_dir = (
        tmp_path / name for name in ("drop", "table", "exports")
    )

    def ingest_files(files):
        for name, records in files.items():
            (drop_dir / name).parent.mkdir(exist_ok=True)
            (drop_dir / name).write_text(
                "".join(f"{line}\n" for line in [HEADER, *records])
            )
            os.utime(drop_dir / name, (0, 0) if "=1" in name else None)
        start_drop_folder(
            spark, str(drop_dir), str(table_dir), str(exports_dir)
        ).awaitTermination()
        return set(exports_dir.glob("*/*.csv"))

    export_paths = ingest_files(
        {"file_id=2.csv": ["1,Second,,Bari,,u", "", "x"], "file_id=3.csv": []}
    )
    redelivered_records = ["9,Would show if loaded again,,Bari,,u"]
    late_records = ["1,First,,Bari,,u", "2,First,,Bari,,u"]
    assert (
        ingest_files(
            {
                "file_id=1.csv": late_records,
                "file_id=2.csv": redelivered_records,
                "again/file_id=3.csv": redelivered_records,
            }
        )
        >= export_paths
    )

    assert collect_sorted_tuples(
        build_file_audit(Store(spark, str(table_dir)), str(exports_dir))
    ) == [
        (1, "committed", 0, 0, 1, 2),
        (2, "committed", 2, 1, 1, 2),
        (3, "committed", 0, 0, 0, 2),
    ]
    exported_df = spark.read.csv(f"{exports_dir}/cleaned", header=True)
    assert collect_sorted_tuples(exported_df, "ad_id", "title") == [
        ("1", "Second"),
        ("2", "First"),
    ]


def test_alert_is_emitted_once_per_ad_and_region_in_first_matching_batch(spark, stream):
    region_terms_df = make_df(
        spark,
        "region_terms",
        [("Lazio", "Roma"), ("Lazio", "Lazio"), ("Puglia", "Bari")],
    )
    start_query = partial(
        start_regional_alerts,
        postings=make_df(spark, "job_postings", [posting(1)]),
        region_terms=region_terms_df,
    )
    harness = stream("search_hits", start_query)

    harness.receive(make_hit(2, "1"), make_hit(2, "2", 1))
    harness.receive(make_hit(1, "2"), make_hit(3, "2", location="Bari"))
    harness.repeat_last_batch()

    alerts_df = read_alerts(spark, str(harness.output))
    assert collect_sorted_tuples(
        alerts_df, "region_name", "ad_id", "fetched_at", "batch"
    ) == [
        ("Lazio", 2, april_datetime(2), 0),
        ("Puglia", 2, april_datetime(3), 1),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_new_regional_ad_has_alert_matching_one_of_its_hits(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    matching_hits = run_reference_sql(data_dir, "streaming", "new_regional_hits")
    alerts = collect_sorted_tuples(stream_new_regional_ads(spark, data_dir))

    assert [row[:2] for row in alerts] == sorted({row[:2] for row in matching_hits})
    assert set(alerts) <= set(matching_hits)
