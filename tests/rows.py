"""Input row builders with valid defaults, so tests only need to specify the relevant fields."""

import json
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from jobtide.schemas import TABLES
from jobtide.statements import build_sql_statement

HEADER = "id,title,company,location,created,redirect_url"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def april_datetime(day, hour=6, **timedelta_kwargs):
    return datetime(2024, 4, 1) + timedelta(
        days=day - 1, hours=hour, **timedelta_kwargs
    )


def posting(ad_id, **overrides):
    return {
        "id": ad_id,
        "source": "import",
        "ad_id": ad_id,
        "title": "Data Analyst",
        "company": "Acme",
        "location": "Roma, Lazio",
        "url": f"https://jobs.example/{ad_id}",
        "posted_at": date(2024, 3, 1),
        "created_at": datetime(2024, 3, 2, 6),
    } | overrides


def make_hit(run_id, raw_id, pos=0, **overrides):
    """Build a search hit for the run on day ``run_id`` of April."""
    return {
        "run_id": run_id,
        "fetched_at": april_datetime(run_id),
        "landed_at": april_datetime(run_id, minutes=5),
        "query": "data analyst",
        "query_rank": 0,
        "page": 1,
        "pos": pos,
        "id": raw_id,
        "title": "Data Analyst",
        "company": "Acme",
        "location": "Roma, Lazio",
        "created": "2024-04-01T10:00:00Z",
        "redirect_url": "https://jobs.example/ad",
    } | overrides


def result(raw_id, **overrides):
    return {
        "id": raw_id,
        "title": "Data Analyst",
        "company": {"display_name": "Acme"},
        "location": {"display_name": "Roma, Lazio"},
        "created": "2024-04-01T10:00:00Z",
        "redirect_url": "https://jobs.example/ad",
    } | overrides


def make_page(run_id, page_number, results=(), **overrides):
    return {
        "run_id": run_id,
        "fetched_at": april_datetime(run_id),
        "landed_at": april_datetime(run_id, minutes=5),
        "country": "it",
        "query": "data analyst",
        "query_rank": 0,
        "page": page_number,
        "status": 200,
        "body": json.dumps({"results": list(results)}),
    } | overrides


def staged_file(file_id, *records):
    """Build archive rows for a CSV file (header plus ``records``) staged on day ``file_id`` of April."""
    return [
        {
            "file_id": file_id,
            "record_no": record_no,
            "staged_at": april_datetime(file_id),
            "csv_text": text,
        }
        for record_no, text in enumerate([HEADER, *records])
    ]


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. ``schema`` is a table name or a DDL string."""
    columns = [column.split() for column in TABLES.get(schema, schema).split(",")]
    names = [name for name, _ in columns]
    records = [row if isinstance(row, dict) else dict(zip(names, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLES.get(schema, schema)
    )


def write_tables(data_dir, **rows_by_table):
    """Write every table to ``data_dir`` as Parquet and return the path. Unspecified tables are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def write_delivery(landing_dir, table, rows):
    """Write ``rows`` as a new delivery in a stream's landing directory."""
    landing_dir.mkdir(exist_ok=True)
    delivery_dir = landing_dir / f"delivery-{len(list(landing_dir.iterdir()))}"
    delivery_dir.mkdir()
    pq.write_table(make_arrow_table(table, rows), delivery_dir / "rows.parquet")


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (default: all) as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_multiset(rows):
    """Return a multiset of rows for order-independent comparison, rounding floats to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(data_dir, package, name):
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return (
        connect_duckdb(data_dir)
        .execute(build_sql_statement(f"jobtide.{package}", name))
        .fetchall()
    )


def read_column_values(data_dir, table, column):
    return pq.read_table(f"{data_dir}/{table}.parquet")[column].to_pylist()
