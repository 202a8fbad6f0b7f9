"""Tests that compare sketch estimates with exact counts."""

import re
from collections import Counter
from itertools import pairwise

import pytest

from jobtide.estimates.ages import QUANTILES, approx_listing_age_quantiles
from jobtide.estimates.distinct import (
    DAILY_SKETCHES,
    estimate_active_adverts,
    approx_active_ads,
    approx_distinct_companies,
    update_daily_sketches,
)
from jobtide.estimates.phrases import (
    approx_frequent_title_phrases,
    find_frequent_phrases,
)
from jobtide.session import session_defaults
from jobtide.sources.store import Store
from tests.rows import (
    april_datetime,
    read_column_values,
    run_reference_sql,
    make_df,
    make_hit,
    posting,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    """Write a dataset with enough distinct values to force every sketch into estimation mode."""
    titles = (
        f"a{n} b{n} c{n} Data-Role{n % 100} Rare{n % 130} x" for n in range(40_000)
    )
    postings = [
        posting(n, title=title, company=f"c{n // 2}") for n, title in enumerate(titles)
    ]
    hits = [
        make_hit(
            1 + n % 9,
            str(n // 2),
            n,
            created=f"{april_datetime(-n % 3000 - 3000).date()}T10:00Z",
        )
        for n in range(40_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("varied"), job_postings=postings, search_hits=hits
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir", "varied_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_rows(rows):
    """Sort rows and apply a tolerance of 5% or 2 (capped at the expected value) to the last two columns."""
    return [
        (*row[:-2], *(pytest.approx(n, rel=0.05, abs=min(n, 2)) for n in row[-2:]))
        for row in sorted(rows)
    ]


def test_distinct_company_and_title_counts_are_within_tolerance(spark, data_dir):
    expected = run_reference_sql(data_dir, "estimates", "exact_distinct_by_month")
    assert collect_sorted_tuples(
        approx_distinct_companies(spark, data_dir)
    ) == approx_rows(expected)


def test_active_ad_counts_are_within_tolerance(spark, data_dir):
    expected = run_reference_sql(data_dir, "estimates", "exact_active_ads")
    assert collect_sorted_tuples(approx_active_ads(spark, data_dir)) == approx_rows(
        expected
    )


def test_merges_late_and_duplicate_hits_into_stored_sketches(spark, tmp_path):
    for hits in (
        [make_hit(1, "1"), make_hit(8, "2")],
        [make_hit(1, "1"), make_hit(1, "3", 1)],
    ):
        update_daily_sketches(
            make_df(spark, "search_hits", hits), Store(spark, str(tmp_path))
        )
    window_counts = estimate_active_adverts(
        Store(spark, str(tmp_path)).read(DAILY_SKETCHES)
    )
    assert collect_sorted_tuples(window_counts, "day", "ads_7d", "ads_30d") == [
        (april_datetime(1).date(), 2, 2),
        (april_datetime(8).date(), 1, 3),
    ]


def test_frequent_phrases_are_within_error_bounds(spark, data_dir):
    titles = [
        title or "" for title in read_column_values(data_dir, "job_postings", "title")
    ]
    word_lists = (re.findall(r"[^\W_]+", title.lower()) for title in titles)
    exact_counts = Counter(
        " ".join(bigram)
        for word_list in word_lists
        for bigram in set(pairwise(word_list))
    )

    estimated_counts = dict(approx_frequent_title_phrases(spark, data_dir).collect())

    assert {
        phrase for phrase, count in exact_counts.items() if count >= 0.01 * len(titles)
    } <= set(estimated_counts)
    for phrase, estimate in estimated_counts.items():
        assert exact_counts[phrase] >= 0.008 * len(titles)
        assert abs(estimate - exact_counts[phrase]) <= 0.001 * len(titles)


def test_phrase_sketch_merge_handles_empty_partitions(spark):
    postings = make_df(spark, "job_postings", [posting(1), posting(2, title="Tester")])
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted_tuples(find_frequent_phrases(postings)) == [
            ("data analyst", 1)
        ]


def test_age_quantiles_are_within_rank_error(spark, data_dir):
    expected = run_reference_sql(data_dir, "estimates", "exact_listing_ages")
    estimated = collect_sorted_tuples(approx_listing_age_quantiles(spark, data_dir))

    for row, (*group, ages) in zip(estimated, sorted(expected), strict=True):
        assert list(row[:3]) == group
        for value, quantile in zip(row[3:], QUANTILES.values(), strict=True):
            assert value in ages
            assert sum(age < value for age in ages) <= (quantile + 0.005) * len(ages)
            assert sum(age <= value for age in ages) >= (quantile - 0.005) * len(ages)
