from pathlib import Path
from urllib.parse import urlparse

from jobtide.operators.paging import classify_pages, parse_pages
from jobtide.plans.ingest import FAILED_RUNS, STAGING, ingest
from jobtide.sources.landing import write_landed_pages
from jobtide.sources.staging import read_staging
from tests.awkward_tables import EMPTY_BODIES, MALFORMED_BODIES
from tests.rows import make_df, make_page, result, collect_sorted_tuples


def test_page_body_must_be_single_json_object(spark):
    invalid_bodies = [*MALFORMED_BODIES, "{}]}", "{},{}", '{"a": NaN}', '"text"', "5"]
    invalid_bodies += [
        '{}], "x": [1',
        '{"id":"9"}], "tags": ["a"',
        '{}, {"seal": "0"}]}',
        '{}], "bodies": [1',
    ]
    pages = [
        make_page(1, page_number, body=body)
        for page_number, body in enumerate(invalid_bodies + EMPTY_BODIES)
    ]
    counts = [
        count
        for _, count in collect_sorted_tuples(
            parse_pages(make_df(spark, "search_pages", pages)), "page", "result_count"
        )
    ]
    assert counts == [None] * len(invalid_bodies) + [0] * len(EMPTY_BODIES)


def test_only_first_empty_page_marks_end_of_pagination(spark):
    results = [result("1")]
    pages = [
        make_page(1, 1, results, status=203),
        make_page(1, 2, status=500),
        make_page(1, 4, results),
        make_page(1, 4, results),
        make_page(1, 5),
        make_page(1, 6, status=500),
        make_page(1, 7, results),
        make_page(2, 300, results),
        make_page(2, 301),
    ]
    classified_df = classify_pages(parse_pages(make_df(spark, "search_pages", pages)))
    assert collect_sorted_tuples(classified_df, "page", "result_count", "state") == [
        (1, 1, "read"),
        (2, None, "failed"),
        (4, 1, "read"),
        (5, 0, "end"),
        (6, None, "ignored"),
        (7, 1, "ignored"),
        (300, 1, "read"),
        (301, 0, "ignored"),
    ]


def test_ingest_deduplicates_hits_and_reports_failed_runs_without_staging_them(
    spark, tmp_path
):
    pages = [
        make_page(1, 1, [result(1, salary=5), result("2", company=None)]),
        make_page(1, 2),
        make_page(1, 3, status=500),
        make_page(
            1,
            1,
            [
                result("2", title="Later"),
                result(None, title="Kept"),
                result(None),
                result("1"),
            ],
            query_rank=1,
        ),
        make_page(2, 1, [result("8"), result("9")]),
        make_page(2, 1, query_rank=1, status=429),
    ]
    write_landed_pages(make_df(spark, "search_pages", pages), f"{tmp_path}/landing")

    output = ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/output")

    assert collect_sorted_tuples(
        read_staging(spark, output.folder(STAGING)),
        "record_no",
        "id",
        "title",
        "company",
    ) == [
        (1, "1", "Data Analyst", "Acme"),
        (2, "2", "Data Analyst", None),
        (3, None, "Kept", "Acme"),
    ]
    assert [
        run_dir.name
        for run_dir in Path(urlparse(output.folder(STAGING)).path).glob("run_id=*")
    ] == ["run_id=1"]
    assert collect_sorted_tuples(output.read(FAILED_RUNS)) == [
        (2, 1, 1, "data analyst", 429, "http_error", 1, 2)
    ]


def test_ingest_preserves_previously_recorded_failures(spark, tmp_path):
    for day, status in enumerate([500, 200, 429], 1):
        write_landed_pages(
            make_df(spark, "search_pages", [make_page(day, 1, status=status)]),
            f"{tmp_path}/day-{day}",
        )
        output = ingest(spark, f"{tmp_path}/day-{day}", f"{tmp_path}/output")
    assert collect_sorted_tuples(output.read(FAILED_RUNS), "run_id", "status") == [
        (1, 500),
        (3, 429),
    ]
