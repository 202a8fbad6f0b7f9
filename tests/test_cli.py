import pytest

from jobtide.catalog import QUERIES
from jobtide.cli import main
from jobtide.plans.exports import read_summary
from jobtide.sources.landing import write_landed_pages
from jobtide.sources.postings import read_postings
from jobtide.sources.store import Store
from tests.rows import (
    HEADER,
    write_delivery,
    make_df,
    make_hit,
    make_page,
    posting,
    result,
    collect_sorted_tuples,
    write_tables,
)

AS_OF_ARGS = ["--as-of", "2024-04-05 12:00"]


def test_ingest_load_report_matches_refresh(spark, tmp_path, capsys):
    pages = [
        make_page(1, 1, [result("1"), result("2", title='A "B",\nC')]),
        make_page(2, 1, [result("1", title="Edited")]),
    ]
    write_landed_pages(make_df(spark, "search_pages", pages), f"{tmp_path}/landing")

    main(["ingest", f"{tmp_path}/landing", f"{tmp_path}/staged files"])
    main(["load", capsys.readouterr().out.strip(), f"{tmp_path}/table"])
    main(["report", f"{tmp_path}/table", f"{tmp_path}/stepwise", *AS_OF_ARGS])
    main(
        [
            "refresh",
            f"{tmp_path}/landing",
            f"{tmp_path}/other-table",
            f"{tmp_path}/at-once",
            *AS_OF_ARGS,
        ]
    )

    stepwise_summary, refresh_summary = (
        read_summary(Store(spark, f"{tmp_path}/{name}")).first()
        for name in ("stepwise", "at-once")
    )
    assert stepwise_summary == refresh_summary
    assert stepwise_summary.top_titles == [('A "B",\nC', 1), ("Edited", 1)]


def test_report_export_paths_are_stable_across_runs(spark, tmp_path):
    paths_by_run = []
    for city in ("Bari", "Pisa"):
        (tmp_path / "adverts.csv").write_text(f"{HEADER}\n2,Tester,Beta,{city},,u\n")
        main(["load", f"{tmp_path}/adverts.csv", f"{tmp_path}/table"])
        main(
            [
                "report",
                f"{tmp_path}/table",
                f"{tmp_path}/report",
                *AS_OF_ARGS,
                "--export-to",
                f"{tmp_path}/latest",
            ]
        )
        assert (
            tmp_path / "latest/cities/part-00000.csv"
        ).read_text() == f"rank,city,count\n1,{city},1\n"
        paths_by_run.append(sorted(tmp_path.glob("latest/*/*.csv")))
    assert paths_by_run[0] == paths_by_run[1] and len(paths_by_run[0]) == 8


def test_bundled_backlog_respects_through_file_option(spark, tmp_path):
    (tmp_path / "bundle.csv").write_text(
        "".join(f"{n},1,2024-04-01 06:00:00,{n},Tester,,Bari,,u\n" for n in (1, 2))
    )
    main(
        [
            "backlog",
            f"{tmp_path}/bundle.csv",
            f"{tmp_path}/table",
            "--bundled",
            "--through-file",
            "1",
        ]
    )
    assert collect_sorted_tuples(Store(spark, f"{tmp_path}/table").read("ledger")) == [
        (1, "committed", 1, 0, 1, None)
    ]


def test_watch_daily_trend_requires_static_tables(spark, tmp_path):
    write_delivery(tmp_path / "landing", "search_hits", [make_hit(1, "2")])
    command = ["watch", "daily-trend", f"{tmp_path}/landing", f"{tmp_path}/trend"]
    with pytest.raises(SystemExit, match="--tables"):
        main(command)

    main(
        [
            *command,
            "--tables",
            write_tables(tmp_path / "data", job_postings=[posting(1)]),
        ]
    )
    assert Store(spark, f"{tmp_path}/trend").read("result").count() == 2


def test_stream_and_rebuild_produce_same_table(spark, tmp_path):
    hits = [make_hit(1, "1"), make_hit(2, "1", title="Edited"), make_hit(2, "2", 1)]
    write_delivery(tmp_path / "landing", "search_hits", hits)

    main(["stream", f"{tmp_path}/landing", f"{tmp_path}/streamed"])
    main(
        [
            "rebuild",
            write_tables(tmp_path / "data", search_hits=hits),
            f"{tmp_path}/rebuilt",
            "2024-05-01",
        ]
    )

    streamed, rebuilt = (
        collect_sorted_tuples(read_postings(Store(spark, f"{tmp_path}/{name}")))
        for name in ("streamed", "rebuilt")
    )
    assert streamed == rebuilt and len(streamed) == 2


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )

    main(
        [
            "query",
            "top_cities",
            write_tables(tmp_path, job_postings=[posting(1)]),
            "--to",
            f"{tmp_path}/result",
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/result")) == [
        (1, "Roma", 1)
    ]
