"""Test queries on small inputs against hand-computed results. Each covers a tie, a null and a boundary case."""

from datetime import date, datetime

import pytest

from jobtide.catalog import QUERIES
from tests.rows import (
    to_multiset,
    make_hit,
    make_page,
    posting,
    result,
    staged_file,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
SKILLS = [
    ("C++", "C++"),
    ("Java", "Java"),
    ("Java", "JAVA"),
    ("SQL", "SQL"),
    ("Nothing", ""),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that takes posting field overrides and extra tables and returns a multiset of rows."""

    def run_query(query_name, *posting_overrides, **tables):
        postings = [
            posting(ad_id, **fields) for ad_id, fields in enumerate(posting_overrides)
        ]
        return to_multiset(
            QUERIES[query_name](
                spark, write_tables(tmp_path, job_postings=postings, **tables)
            ).collect()
        )

    return run_query


def make_rows_with_values(column, *values, **shared_fields):
    return [{column: value, **shared_fields} for value in values]


def test_top_provinces(run):
    unique_locations = [f"X, Provincia di P{n:02d}" for n in range(14)]
    included = [
        "A, Provincia di Pisa",
        "Italia,\xa0Provincia di Pisa ",
        "B, PROVINCIA DI Pisa",
        "C, Provincia di A, B",
    ]
    excluded = [
        None,
        "Provincia di Pisa",
        "Provincia di Pisa, Toscana",
        "D, Provincia di ",
    ]
    assert run(
        "top_provinces",
        *make_rows_with_values("location", *unique_locations, *included, *excluded),
    ) == to_multiset(
        [
            (1, "Provincia di Pisa", 2),
            (2, "PROVINCIA DI Pisa", 1),
            (3, "Provincia di A, B", 1),
        ]
        + [(n + 4, f"Provincia di P{n:02d}", 1) for n in range(12)]
    )


def test_top_companies(run):
    names = [
        *(f"c{n:02d}" for n in range(14)),
        "Zeta",
        "\xa0Zeta\t",
        "ZETA",
        None,
        " ",
        "",
    ]
    assert run(
        "top_companies", *make_rows_with_values("company", *names, posted_at=None)
    ) == to_multiset(
        [(1, "Zeta", 2), (2, "ZETA", 1), *((n + 3, f"c{n:02d}", 1) for n in range(13))]
    )


def test_top_employers(run):
    names = [
        "Acme Data",
        "Acme Data",
        "ACME DATA",
        "Acme Date",
        "Beta",
        "Alfa",
        "Alfo",
        None,
    ]
    assert run(
        "top_employers", *make_rows_with_values("company", *names)
    ) == to_multiset(
        [(1, "Acme Data", 4), (2, "Alfa", 1), (3, "Alfo", 1), (4, "Beta", 1)]
    )


def test_top_titles_per_city(run):
    rome_postings = make_rows_with_values("title", "Z", " Z", None, *"abcdefghi")
    other_postings = make_rows_with_values(
        "location", "Bari", "Italia", "Bari, Provincia di Bari", None, ", Lazio"
    )
    expected_ties = [
        ("Roma", rank, title, 1, 1 / 12)
        for rank, title in enumerate(["", *"abcdefgh"], 2)
    ]
    assert run("top_titles_per_city", *rome_postings, *other_postings) == to_multiset(
        [
            ("Roma", 1, "Z", 2, 2 / 12),
            *expected_ties,
            ("Bari", 1, "Data Analyst", 1, 1.0),
        ]
    )


def test_rising_and_falling_titles(run):
    recent = make_rows_with_values(
        "title", "Up", "UP ", "Level", "Also", None, posted_at=date(2024, 3, 2)
    )
    earlier = make_rows_with_values("title", "Up", "Level", "Down", "", posted_at=MARCH)
    edge_cases = make_rows_with_values(
        "posted_at", date(2024, 1, 31), FEBRUARY, date(2024, 4, 1), None, title="Down"
    )
    assert run(
        "rising_and_falling_titles", *recent, *earlier, *edge_cases
    ) == to_multiset(
        [
            ("rising", 1, "also", 1, 0, 1),
            ("rising", 2, "up", 2, 1, 1),
            ("falling", 1, "down", 0, 2, -2),
        ]
    )


def test_all_region_trends(run):
    rows = run(
        "all_region_trends",
        *make_rows_with_values(
            "posted_at", date(2023, 12, 26), date(2023, 12, 27), date(2024, 4, 1)
        ),
        *make_rows_with_values(
            "created_at", datetime(2024, 3, 31, 23), None, posted_at=None
        ),
        *make_rows_with_values("location", "Emilia-Romagna", "Roma_", None),
        region_terms=[("Lazio", "Roma"), ("Lazio", "lazio"), ("Molise", "")],
    )
    assert rows.total() == 2 * 90
    assert to_multiset(row for row in rows if row[3]) == to_multiset(
        [("Lazio", date(2024, 1, 2), 0, 1 / 7), ("Lazio", date(2024, 3, 31), 1, 1 / 7)]
    )


def test_city_monthly_growth(run):
    days = [
        date(2023, 1, 31),
        date(2023, 12, 1),
        date(2023, 12, 31),
        JANUARY,
        FEBRUARY,
        None,
    ]
    assert run(
        "city_monthly_growth",
        *make_rows_with_values("posted_at", *days),
        {"location": "Italia"},
    ) == to_multiset(
        [
            ("Roma", "2023-01", 1, 0, 0, None, 1),
            ("Roma", "2023-12", 2, 0, 0, None, 3),
            ("Roma", "2024-01", 1, 2, 1, -0.5, 4),
            ("Roma", "2024-02", 1, 1, 0, 0.0, 5),
        ]
    )


def test_kpi_history(run):
    first_day = make_rows_with_values(
        "posted_at", MARCH, date(2024, 2, 7), None, created_at=datetime(2024, 3, 7, 23)
    )
    second_day = make_rows_with_values(
        "company",
        " Acme",
        "ACME",
        None,
        posted_at=date(2024, 5, 1),
        created_at=datetime(2024, 3, 8),
    )
    assert run(
        "kpi_history",
        *first_day,
        *second_day,
        {"company": "Unknown", "created_at": None},
    ) == to_multiset([(date(2024, 3, 7), 3, 1, 2, 1), (date(2024, 3, 8), 6, 2, 4, 3)])


def test_geo_month_totals(run):
    city_postings = [{}, {"location": None, "company": "Acme ", "posted_at": None}]
    other_postings = make_rows_with_values(
        "location", "Italiano", "Italia, provincia di X", company=None
    )
    assert run("geo_month_totals", *city_postings, *other_postings) == to_multiset(
        [("city", "2024-03", 1, 1), ("city", "NaT", 1, 1), ("city", "all", 2, 1)]
        + [
            (level, month, 1, 0)
            for level in ("country", "province")
            for month in ("2024-03", "all")
        ]
        + [("all", "2024-03", 3, 1), ("all", "NaT", 1, 1), ("all", "all", 4, 1)]
    )


def test_skill_demand_by_month(run):
    titles = make_rows_with_values(
        "title", "C++/SQL", "java, Java and sql", "Java", "JavaScript", None
    )
    assert run(
        "skill_demand_by_month",
        *titles,
        {"title": "SQL", "posted_at": None},
        skill_terms=SKILLS,
    ) == to_multiset(
        [
            ("2024-03", "Java", 2, 0.4, 1),
            ("2024-03", "SQL", 2, 0.4, 1),
            ("2024-03", "C++", 1, 0.2, 3),
        ]
    )


def test_skill_pair_lift(run):
    titles = make_rows_with_values(
        "title",
        "C++/SQL",
        "java, Java and sql",
        "Java",
        "JavaScript SQL_",
        None,
        posted_at=None,
    )
    assert run("skill_pair_lift", *titles, skill_terms=SKILLS) == to_multiset(
        [("C++", "SQL", 1, 1, 2, 2.5), ("Java", "SQL", 1, 2, 2, 1.25)]
    )


def test_monthly_company_leaders(run):
    december = make_rows_with_values(
        "company", *(f"c{n:02d}" for n in range(16)), posted_at=date(2023, 12, 31)
    )
    january = make_rows_with_values(
        "company", "c15", "c15 ", "New", None, posted_at=JANUARY
    )
    assert run(
        "monthly_company_leaders",
        *december,
        *january,
        {"company": "New"},
        {"posted_at": None},
    ) == to_multiset(
        [("2023-12", n + 1, f"c{n:02d}", 1, None, 0) for n in range(15)]
        + [
            ("2024-01", 1, "c15", 2, 16, 1),
            ("2024-01", 2, "New", 1, None, 0),
            ("2024-03", 1, "New", 1, None, 0),
        ]
    )


def test_company_profiles(run):
    rows = run(
        "company_profiles",
        {"title": "b"},
        {"title": "B", "posted_at": date(2024, 3, 2), "location": " Roma, Lazio"},
        *make_rows_with_values(
            "title", None, " ", posted_at=date(2025, 3, 1), location="Roma"
        ),
        {"company": "Beta", "title": None, "location": None, "posted_at": None},
        {"company": None},
    )
    assert rows == to_multiset(
        [
            ("Acme", 4, 2, 2, "B", MARCH, date(2025, 3, 1), 2, 3),
            ("Beta", 1, 0, 0, *[None] * 3, 0, 0),
        ]
    )


def test_employer_concentration(run):
    rome_postings = make_rows_with_values("company", "b", "b", "B", " B", "A", None)
    assert run(
        "employer_concentration",
        *rome_postings,
        *make_rows_with_values("location", "Bari", "Bari, Provincia di Bari", None),
    ) == to_multiset([("Roma", 5, 3, 0.36, "B", 0.4), ("Bari", 1, 1, 1.0, "Acme", 1.0)])


def test_company_cohort_retention(run):
    acme = make_rows_with_values(
        "posted_at", date(2023, 12, 31), JANUARY, MARCH, MARCH, None
    )
    assert run(
        "company_cohort_retention",
        *acme,
        *make_rows_with_values("company", "Beta", None, posted_at=date(2023, 12, 1)),
    ) == to_multiset(
        [
            ("2023-12", 0, 2, 2, 2, 1.0),
            ("2023-12", 1, 1, 1, 2, 0.5),
            ("2023-12", 3, 1, 2, 2, 0.5),
        ]
    )


def test_company_volume_spikes(run):
    inside_window = date(2024, 1, 31)
    outside_window = date(2024, 1, 30)
    counts = [
        ("A", inside_window, 30),
        ("A", outside_window, 4),
        ("B", inside_window, 31),
        ("A", MARCH, 5),
        ("B", MARCH, 5),
    ]
    postings = [
        {"company": company, "posted_at": day}
        for company, day, count in counts
        for _ in range(count)
    ]
    assert run(
        "company_volume_spikes", *postings, {"company": None}, {"posted_at": None}
    ) == to_multiset(
        [
            ("A", inside_window, 30, 4, 30 / 61),
            ("B", inside_window, 31, 0, 31 / 61),
            ("A", MARCH, 5, 30, 0.5),
        ]
    )


def test_postings_column_profile(run):
    titles = make_rows_with_values(
        "title", None, "\xa0", " 🚀é ", "🚀é", "🚀É", source=None, url="u"
    )
    assert run("postings_column_profile", *titles) == to_multiset(
        [
            ("source", 5, 5, 0, 0, 0, 0, None),
            ("title", 5, 1, 1, 1, 2, 1, 4),
            ("company", 5, 0, 0, 0, 1, 1, 4),
            ("location", 5, 0, 0, 0, 1, 1, 11),
            ("url", 5, 0, 0, 0, 1, 1, 1),
        ]
    )


def test_discovery_lag_by_month(run):
    days = [date(2024, 3, day) for day in (10, 9, 9, 2, 1)]
    march = make_rows_with_values(
        "posted_at", *days, None, created_at=datetime(2024, 3, 9, 23)
    )
    assert run(
        "discovery_lag_by_month",
        *march,
        *make_rows_with_values("created_at", datetime(2024, 2, 29), None),
    ) == to_multiset(
        [("2024-03", 4, 1, 1, 3.75, 0, 8), ("2024-02", 0, 1, 0, None, None, None)]
    )


def test_vacancies_by_month(run):
    reposts = make_rows_with_values(
        "posted_at", date(2024, 1, 31), MARCH, MARCH, date(2024, 4, 1), None
    )
    assert run(
        "vacancies_by_month", *reposts, {"title": "Other", "posted_at": JANUARY}
    ) == to_multiset([("2024-01", 2, 4, 1), ("2024-04", 1, 1, 0)])


def test_preview_staging_files(run):
    records = staged_file(
        1, "", ' 1 ,"A ""B"",\nC",,\\', "1,2,3,4,5,6,7", "x", "x", "sixth"
    )
    assert run(
        "preview_staging_files", staging_records=records * 2 + staged_file(2)
    ) == to_multiset(
        [
            (1, 1, 1, *[None] * 6),
            (1, 2, 4, " 1 ", 'A "B",\nC', None, "\\", None, None),
            (1, 3, 7, *"123456"),
            *((1, record_number, 1, "x", *[None] * 5) for record_number in (4, 5)),
        ]
    )


def test_latest_typed_records(run):
    first_file = staged_file(
        1,
        "007,A,,Bari,,u",
        "7,B,,Bari,,u",
        "+7, C ,,Bari,2024-03-01T00:30:00+02:00,u",
        "7,,,Bari,,u",
    )
    second_file = staged_file(2, "7,D,Acme,Bari,2024-02-30T10:00Z,u")
    assert run(
        "latest_typed_records", staging_records=first_file * 2 + second_file
    ) == to_multiset(
        [
            (1, 7, 3, "board_it", "C", "", "Bari", "u", MARCH, 2),
            (2, 7, 1, "board_it", "D", "Acme", "Bari", "u", None, 0),
        ]
    )


def test_flatten_search_results(run):
    duplicate_page = make_page(
        1,
        1,
        [
            {"id": 7, "title": "", "company": {}},
            {"id": 7, "location": {"display_name": "Forlì"}},
        ],
    )
    pages = [
        duplicate_page,
        duplicate_page,
        make_page(1, 2, [result("8")], status=400),
        make_page(1, 3),
        make_page(1, 4, [result("9")]),
    ]
    pages += [make_page(2, page_number, [{}]) for page_number in (300, 301)]
    assert run("flatten_search_results", search_pages=pages) == to_multiset(
        [
            (1, 0, 1, 0, "data analyst", "7", "", None, None, None, None),
            (1, 0, 1, 1, "data analyst", "7", None, None, "Forlì", None, None),
            (2, 0, 300, 0, "data analyst", *[None] * 6),
        ]
    )


def test_reconcile_sources(run):
    rows = run(
        "reconcile_sources",
        {},
        {},
        search_pages=[
            make_page(1, 301, [result(1), result("5"), result(None)]),
            make_page(1, 1, [result("6")], status=400),
        ],
        search_hits=[
            make_hit(1, raw_id, pos, title=None)
            for pos, raw_id in enumerate([" 001", "6", "-6", "6.0"])
        ],
        staging_records=staged_file(1, '"+1"', "9223372036854775808"),
    )
    assert rows == to_multiset(
        [
            (True,) * 4 + (1, 1),
            (True, False, False, False, 1, 5),
            (False, True, False, False, 2, -6),
        ]
        + [(False, False, False, True, 1, 0)]
    )


def test_page_depth_yield(run):
    first_run_hits = [
        make_hit(1, "1"),
        make_hit(1, "2", 1, title=None),
        make_hit(1, "2", page=2),
        make_hit(1, "01", 1, page=2),
    ]
    second_run_hits = [make_hit(2, "1"), make_hit(2, "2", query="tester", query_rank=1)]
    assert run(
        "page_depth_yield", search_hits=first_run_hits * 2 + second_run_hits
    ) == to_multiset(
        [
            ("data analyst", 1, 2, 1, 0.5),
            ("data analyst", 2, 1, 1, 1.0),
            ("tester", 1, 1, 0, None),
        ]
    )


def test_salary_benchmarks(run):
    valid_results = [
        result(n, salary_min=value) for n, value in enumerate([99, "20.5", 20.5, 4e22])
    ]
    invalid_salaries = [None, 0, -5, "1e3", "5.", " 5", "٣", True, [5], {"a": 5}]
    invalid_results = [result(" 01", salary_min=value) for value in invalid_salaries]
    pages = [
        make_page(1, 1, [*valid_results, result("9"), result("x", salary_min=1)])
    ] * 2
    pages += [
        make_page(
            2, 301, [result("0", salary_min="10"), *invalid_results], query="tester"
        )
    ]
    pages += [
        make_page(3, 1, [result("0")], country="de"),
        make_page(4, 1, [result("0", salary_min=1)], status=500),
    ]
    assert run("salary_benchmarks", search_pages=pages) == to_multiset(
        [
            ("it", "data analyst", 5, 4, 10.0, 20.5, 20.5),
            ("it", "tester", 2, 2, 10.0, 10.0, 20.5),
            ("de", "data analyst", 1, 0, None, None, None),
        ]
    )
