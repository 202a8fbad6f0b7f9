"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobtide.catalog import QUERIES
from jobtide.defaults import MAX_PAGES, SOURCE
from jobtide.plans.backlog import load_backlog
from jobtide.plans.database import load_database
from jobtide.plans.ingest import STAGING, ingest
from jobtide.plans.load import load_files
from jobtide.plans.rebuild import rebuild_table
from jobtide.plans.refresh import refresh_market
from jobtide.plans.report import export_report, publish_report
from jobtide.schemas import JOB_POSTINGS
from jobtide.session import build_session
from jobtide.sources.jdbc import PostingsDatabase, read_properties
from jobtide.sources.landing import stream_deliveries
from jobtide.sources.postings import POSTINGS, open_table, read_postings
from jobtide.sources.scratch import materialize
from jobtide.sources.staging import read_bundles, read_staging
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table
from jobtide.streaming.alerts import start_regional_alerts
from jobtide.streaming.daily_load import start_daily_load
from jobtide.streaming.drop_folder import start_drop_folder
from jobtide.streaming.market import start_daily_trend, start_top_companies
from jobtide.streaming.monitors import (
    start_fetch_health,
    start_reject_rates,
    start_term_completion,
)
from jobtide.streaming.spells import start_listing_spells

# Monitor name -> (start function, streaming source table, required static tables).
_STREAMING_MONITORS = {
    "fetch-health": (start_fetch_health, "search_pages", []),
    "term-completion": (start_term_completion, "search_pages", []),
    "reject-rates": (start_reject_rates, "search_hits", []),
    "top-companies": (start_top_companies, "search_hits", []),
    "listing-spells": (start_listing_spells, "search_hits", []),
    "daily-trend": (start_daily_trend, "search_hits", ["job_postings"]),
    "regional-alerts": (
        start_regional_alerts,
        "search_hits",
        ["job_postings", "region_terms"],
    ),
}

_ARGUMENTS = {
    "landing": {"help": "folder that the collectors write to"},
    "staging": {"help": "staging CSV: one file, or a folder of them"},
    "table": {"help": "folder of the postings table"},
    "postings": {
        "help": "folder of the postings table, or the JDBC url of its database"
    },
    "output": {"help": "folder to publish in"},
    "moment": {
        "type": datetime.fromisoformat,
        "help": "use the runs that had landed by this time",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "a query, as shown by the list command",
    },
    "data_dir": {"help": "folder of the input tables"},
    "result": {"choices": list(_STREAMING_MONITORS), "help": "what to keep current"},
    "--ad-id-column": {
        "default": "ad_id",
        "help": "what a database table calls the board's advert id",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time of the report (default: now)",
    },
    "--bundled": {
        "action": "store_true",
        "help": "each record is preceded by its file, number and time",
    },
    "--every": {
        "help": "keep running, with this pause between batches, e.g. '5 minutes'"
    },
    "--export-to": {
        "help": "also keep the report's CSV files at fixed paths in this folder"
    },
    "--jdbc-properties": {
        "help": "properties file with the database's user, password and other settings"
    },
    "--max-pages": {
        "type": int,
        "default": MAX_PAGES,
        "help": "last page of a search term to read",
    },
    "--source": {"default": SOURCE, "help": "label for the rows that are loaded"},
    "--start-from": {"help": "Parquet postings that a new table starts with"},
    "--tables": {
        "help": "folder of the input tables, for the results that also need fixed ones"
    },
    "--through-file": {"type": int, "help": "stop after the file with this id"},
    "--to": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest landed responses, load them and publish the report."""
    table = open_table(spark, args.table, args.start_from)
    print(
        refresh_market(
            args.landing,
            table,
            args.output,
            args.as_of or datetime.now(),
            args.source,
            args.max_pages,
        )
    )
    _output_report(Store(spark, args.output), args)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Convert landed responses to staging CSV and print the output directory."""
    print(ingest(spark, args.landing, args.output, args.max_pages).folder(STAGING))


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Upsert staging CSV into the postings table."""
    records = _read_staged_records(spark, args)
    if _is_jdbc_url(args.postings):
        database = _open_database(spark, args)
        if not database.exists():
            database.create(
                spark.read.schema(JOB_POSTINGS).parquet(
                    *filter(None, [args.start_from])
                )
            )
        print(load_database(records, database, args.source))
    else:
        print(
            load_files(
                records, open_table(spark, args.postings, args.start_from), args.source
            )
        )


def _run_backlog(spark: SparkSession, args: Namespace) -> None:
    """Load staged files not yet recorded in the table's ledger."""
    table = open_table(spark, args.table, args.start_from)
    load_backlog(
        _read_staged_records(spark, args), table, args.through_file, args.source
    )


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Publish the market report and print its output directories."""
    if _is_jdbc_url(args.postings):
        postings = materialize(_open_database(spark, args).read(), "table")
    else:
        postings = read_postings(Store(spark, args.postings))
    _output_report(
        publish_report(postings, args.output, args.as_of or datetime.now()), args
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load newly landed search hits."""
    hits = stream_deliveries(spark, args.landing, "search_hits")
    start_daily_load(
        hits, args.table, args.start_from, args.source, args.every
    ).awaitTermination()


def _run_drop_folder(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load staging CSV from the drop folder and export the table to fixed paths."""
    settings = args.as_of or datetime.now(), args.start_from, args.source, args.every
    start_drop_folder(
        spark, args.staging, args.table, args.output, *settings
    ).awaitTermination()


def _run_watch(spark: SparkSession, args: Namespace) -> None:
    """Update a streaming monitor with newly landed data."""
    start_query, stream_table, static_tables = _STREAMING_MONITORS[args.result]
    if static_tables and not args.tables:
        raise SystemExit(
            f"{args.result} needs --tables, a folder with {' and '.join(static_tables)}"
        )
    static_dfs = (read_table(spark, args.tables, name) for name in static_tables)
    start_query(
        stream_deliveries(spark, args.landing, stream_table),
        args.output,
        *static_dfs,
        interval=args.every,
    ).awaitTermination()


def _run_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build a new point-in-time postings table from archived search hits."""
    print(
        rebuild_table(
            read_table(spark, args.data_dir, "search_hits"), args.table, args.moment
        ).folder(POSTINGS)
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one query on a directory of input tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(truncate=60)


def _read_staged_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_bundles(spark, args.staging)
        if args.bundled
        else read_staging(spark, args.staging)
    )


def _is_jdbc_url(postings: str) -> bool:
    return postings.startswith("jdbc:")


def _open_database(spark: SparkSession, args: Namespace) -> PostingsDatabase:
    properties = (
        read_properties(spark, args.jdbc_properties) if args.jdbc_properties else {}
    )
    return PostingsDatabase(
        spark, args.postings, ad_id_column=args.ad_id_column, properties=properties
    )


def _output_report(report: Store, args: Namespace) -> None:
    if args.export_to:
        export_report(report, args.export_to)
    for name in report.names():
        print(f"{name}: {report.folder(name)}")


_LOAD_OPTIONS = ["--start-from", "--source"]
_REPORT_OPTIONS = ["--as-of", "--export-to"]
_JDBC_OPTIONS = ["--ad-id-column", "--jdbc-properties"]

_JOBS: dict[str, tuple[Callable[[SparkSession, Namespace], None], list[str]]] = {
    "refresh": (
        _run_refresh,
        ["landing", "table", "output", *_LOAD_OPTIONS, *_REPORT_OPTIONS, "--max-pages"],
    ),
    "ingest": (_run_ingest, ["landing", "output", "--max-pages"]),
    "load": (
        _run_load,
        ["staging", "postings", "--bundled", *_LOAD_OPTIONS, *_JDBC_OPTIONS],
    ),
    "backlog": (
        _run_backlog,
        ["staging", "table", "--bundled", *_LOAD_OPTIONS, "--through-file"],
    ),
    "report": (_run_report, ["postings", "output", *_REPORT_OPTIONS, *_JDBC_OPTIONS]),
    "stream": (_run_stream, ["landing", "table", "--every", *_LOAD_OPTIONS]),
    "drop-folder": (
        _run_drop_folder,
        ["staging", "table", "output", "--every", "--as-of", *_LOAD_OPTIONS],
    ),
    "watch": (_run_watch, ["result", "landing", "output", "--every", "--tables"]),
    "rebuild": (_run_rebuild, ["data_dir", "table", "moment"]),
    "query": (_run_query, ["name", "data_dir", "--to"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = ArgumentParser(
        prog="jobtide", description="Job-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for name, (job, arguments) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("jobtide").setLevel(logging.INFO)
    job, _ = _JOBS[args.command]
    job(build_session(), args)
