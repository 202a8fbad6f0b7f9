"""Tests for the feed audits, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from jobtide.feed.history import build_version_history
from jobtide.feed.hits import (
    build_change_set,
    compute_ingest_funnel,
    find_length_violations,
)
from jobtide.feed.listings import (
    compute_daily_churn,
    estimate_survival,
    compute_term_overlap,
)
from jobtide.feed.pages import profile_schema_drift
from jobtide.plans.quarantine import ACCEPTED, QUARANTINE, route_records
from tests.rows import (
    april_datetime,
    make_df,
    make_hit,
    make_page,
    posting,
    staged_file,
    collect_sorted_tuples,
)


def make_daily_hits(days_by_ad_id, **overrides):
    return [
        make_hit(day, str(ad_id), ad_id, **overrides)
        for ad_id, days in days_by_ad_id.items()
        for day in days
    ]


def test_length_check_ignores_invalid_and_duplicate_hits(spark):
    oversized_hit = make_hit(1, "1", title="🚀" * 256, redirect_url="é" * 32_768)
    hits = [
        oversized_hit,
        oversized_hit,
        make_hit(1, "2", 1, title=f" {'🚀' * 255} ", redirect_url="u" * 65_535),
        make_hit(1, "2", 2, title="x" * 256),
        make_hit(1, "3", 3, title="x" * 256, location=""),
    ]
    assert collect_sorted_tuples(
        find_length_violations(make_df(spark, "search_hits", hits)),
        "ad_id",
        "field",
        "size",
        "max_size",
    ) == [
        (1, "title", 256, 255),
        (1, "url", 65_536, 65_535),
    ]


def test_invalid_first_occurrence_drops_ad_unless_another_raw_id_maps_to_it(spark):
    hits = [
        make_hit(1, "1", title=""),
        make_hit(1, "1", 1),
        make_hit(1, "2", 2, title=""),
        make_hit(1, "2", 3),
        make_hit(1, "02", 4),
    ]
    assert compute_ingest_funnel(
        make_df(spark, "search_hits", hits + hits[:1])
    ).first().asDict() == {
        "run_id": 1,
        "delivered": 6,
        "hits": 5,
        "unique_postings": 3,
        "invalid_rows": 2,
        "invalid_dates": 0,
        "ads": 1,
        "shadowed_ads": 1,
    }


def test_change_set_distinguishes_null_from_empty_string(spark):
    feed_defaults = {"url": "https://jobs.example/ad", "posted_at": date(2024, 4, 1)}
    postings = make_df(
        spark,
        "job_postings",
        [posting(1, **feed_defaults), posting(2, company=None, **feed_defaults)],
    )
    hits = make_df(
        spark,
        "search_hits",
        [
            make_hit(1, "1"),
            make_hit(1, "2", 1, company=None, created=None),
            make_hit(1, "3", 2),
        ],
    )
    assert collect_sorted_tuples(build_change_set(hits, postings)) == [
        (1, 1, "unchanged", ""),
        (2, 1, "update", "company,posted_at"),
        (3, 1, "insert", ""),
    ]


@pytest.mark.parametrize("rows_per_block", [1, 1000])
def test_reverted_content_creates_new_version(spark, rows_per_block):
    hits = [
        make_hit(run_id + 1, "1", title=title)
        for run_id, title in enumerate(["A", " A", "B", "A"])
    ]
    history = build_version_history(make_df(spark, "search_hits", hits), rows_per_block)
    assert collect_sorted_tuples(history, "version", "title", "runs", "valid_to") == [
        (1, "A", 2, april_datetime(3)),
        (2, "B", 1, april_datetime(4)),
        (3, "A", 1, None),
    ]


def test_churn_skips_days_without_runs(spark):
    hits = make_df(
        spark, "search_hits", make_daily_hits({1: [1, 2, 5], 2: [1, 5], 3: [2]})
    )
    assert [row[1:] for row in collect_sorted_tuples(compute_daily_churn(hits))] == [
        (2, 2, 0, 0, 0),
        (2, 1, 1, 0, 1),
        (2, 0, 1, 1, 1),
    ]


def test_survival_treats_open_listings_as_censored(spark):
    hits = make_df(
        spark,
        "search_hits",
        make_daily_hits({1: [1, 3], 2: [2], 3: [12, 13], 4: [14], 5: [18, 20]}),
    )
    assert collect_sorted_tuples(
        estimate_survival(hits), "days", "at_risk", "closed", "survival"
    ) == [
        (1, 4, 1, pytest.approx(0.75)),
        (2, 2, 1, pytest.approx(0.375)),
        (3, 1, 0, pytest.approx(0.375)),
    ]


def test_term_overlap_includes_disjoint_pairs(spark):
    ads_by_term = {"a": [1, 2], "b": [2], "c": [3]}
    hits = [
        make_hit(1, str(ad), ad, query=term, query_rank=ord(term))
        for term, ads in ads_by_term.items()
        for ad in ads
    ]
    assert collect_sorted_tuples(
        compute_term_overlap(make_df(spark, "search_hits", hits))
    ) == [
        ("a", "b", 2, 1, 1, 0.5, 1, 0),
        ("a", "c", 2, 1, 0, 0.0, 1, 1),
        ("b", "c", 1, 1, 0, 0.0, 0, 1),
    ]


def test_schema_drift_distinguishes_strings_from_numbers_and_ignores_nested_keys(spark):
    results = [{"pay": 5}, {"pay": "5"}, {"pay": None, "geo": {"pay": True}}, {}]
    drift = profile_schema_drift(
        make_df(spark, "search_pages", [make_page(1, 1, results)] * 2)
    )
    assert collect_sorted_tuples(drift, "field", "json_type", "results", "share") == [
        ("geo", "object", 1, 0.25),
        ("pay", "null", 1, 0.25),
        ("pay", "number", 1, 0.25),
        ("pay", "string", 1, 0.25),
    ]


def test_every_record_is_accepted_or_quarantined(spark, tmp_path):
    records = staged_file(
        1, "", "1,A,,Bari,", "1,A,,Bari,,", "1e3,A,,Bari,,u", "+1,\xa0,,Bari,bad date,u"
    )
    store = route_records(make_df(spark, "staging_records", records * 2), str(tmp_path))
    assert collect_sorted_tuples(store.read(QUARANTINE), "record_no", "reason") == [
        (1, "too_few_fields"),
        (2, "too_few_fields"),
        (3, "missing_required"),
        (4, "bad_id"),
    ]
    assert collect_sorted_tuples(store.read(ACCEPTED), "csv_text") == [
        (records[-1]["csv_text"],)
    ]
