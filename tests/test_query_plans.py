"""Check physical plans for performance problems that small test data would not reveal."""

import re

import pytest

from jobtide.catalog import QUERIES
from jobtide.feed import staged
from jobtide.operators.joins import MAX_BROADCAST_KEYS, broadcast_if_small
from jobtide.operators.key_sets import KeySet
from jobtide.sources.tables import read_table
from tests.rows import make_df


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, sample_dir, explain):
    return lambda name: explain(QUERIES[name](spark, sample_dir))


def test_ranking_prunes_columns_and_avoids_global_sort(plan):
    plan_text = plan("top_cities")
    assert re.findall(r"ReadSchema: (.*)", plan_text) == ["struct<location:string>"]
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize("name", ["daily_trend", "regional_trend", "all_region_trends"])
def test_trailing_window_filter_is_pushed_down(plan, name):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(posted_at.*GreaterThanOrEqual\(created_at",
        plan(name),
    )


@pytest.mark.parametrize(
    "name",
    [
        "page_result_counts",
        "failed_runs",
        "flatten_search_results",
        "reconcile_sources",
    ],
)
def test_response_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["preview_staging_files", "latest_typed_records", "load_quality_counts"]
)
def test_staged_records_are_parsed_once(plan, explain, monkeypatch, name):
    intermediate_plans = []
    original_materialize = staged.materialize
    monkeypatch.setattr(
        staged,
        "materialize",
        lambda df, label: intermediate_plans.append(explain(df))
        or original_materialize(df, label),
    )
    assert "".join([plan(name), *intermediate_plans]).count("regexp_extract_all(") == 1


@pytest.mark.parametrize(
    "name",
    ["top_titles_per_city", "rising_and_falling_titles", "preview_staging_files"],
)
def test_top_n_per_group_applies_limit_before_shuffle(plan, name):
    assert re.search(r"(row_number|dense_rank)\(.*, Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    ["dedup_first_arrival", "run_funnel", "company_profiles", "employer_concentration"],
)
def test_queries_on_skew_prone_keys_avoid_window_functions(plan, name):
    assert "Window" not in plan(name)


@pytest.mark.parametrize(
    "name",
    ["kpi_history", "skill_pair_lift", "search_term_overlap", "near_duplicate_titles"],
)
def test_pair_and_history_queries_avoid_cross_joins_and_python_udfs(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan(name))


@pytest.mark.parametrize(
    "name", ["dedup_first_arrival", "latest_typed_records", "flatten_search_results"]
)
def test_text_columns_are_shuffled_once(plan, name):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan(name))
    assert (
        sum(
            bool(re.search(r"\b(min|max|buf|title|csv_text|results|body)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )


def test_keys_are_broadcast_only_up_to_the_limit(spark, explain):
    df = spark.range(10**12)
    for row_count, expect_broadcast in [
        (MAX_BROADCAST_KEYS, True),
        (MAX_BROADCAST_KEYS + 1, False),
    ]:
        assert (
            "BroadcastHashJoin"
            in explain(df.join(broadcast_if_small(df, row_count), "id"))
        ) == expect_broadcast


def test_key_set_range_filter_is_pushed_down(spark, sample_dir, explain):
    matched_df = KeySet(make_df(spark, "ad_id bigint", [(5,), (9,)])).keep(
        read_table(spark, sample_dir, "job_postings")
    )
    assert "GreaterThanOrEqual(ad_id,5), LessThanOrEqual(ad_id,9)" in explain(
        matched_df
    )
