"""Audits of landed search responses: pagination, failed runs, the flattened feed and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    map_entries,
    posexplode,
    replace,
    struct,
    substr,
    to_date,
    when,
)

from jobtide.defaults import MAX_PAGES
from jobtide.functions.aggregates import count_positions, position_block
from jobtide.operators.paging import (
    NO_FIELDS,
    flatten_results,
    classify_pages,
    parse_pages,
    parse_with_marked_strings,
    find_failed_runs,
)
from jobtide.schemas import PAGE_KEY
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import read_table

# Maps a JSON value's first character to its type. Assumes strings have been prefixed with a space.
_TYPE_BY_FIRST_CHARACTER = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def flatten_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Flatten the pages read by ingestion into one hit per result, even if another page fails the run.

    A single aggregation per term deduplicates pages and finds the first empty one, so the text is
    shuffled once. Each group collects at most ``max_pages`` distinct pages.
    """
    parsed = parse_pages(pages.filter(col("page") <= max_pages))
    result_count = col("result_count")
    pages_by_term = parsed.groupBy("run_id", "query_rank").agg(
        collect_set(
            when(result_count > 0, struct("page", "query", "fetched_at", "results"))
        ).alias("pages"),
        F.min(when(result_count == 0, col("page"))).alias("end"),
    )
    non_empty_pages = pages_by_term.select(
        "run_id", "query_rank", "end", inline("pages")
    )
    return flatten_results(
        non_empty_pages.filter(col("end").isNull() | (col("page") < col("end")))
    )


def profile_schema_drift(pages: DataFrame) -> DataFrame:
    """Return the frequency and first and last seen dates for each result field and JSON type."""
    results = parse_with_marked_strings(pages, "map<string, string>").select(
        *PAGE_KEY,
        to_date("fetched_at").alias("day"),
        posexplode("results").alias("pos", "result")
    )
    # Append a null sentinel entry to each result to count all results in the same pass over the bodies.
    entries = results.withColumn(
        "entry", explode(concat(map_entries("result"), array(lit(None))))
    )
    page_counts = entries.groupBy(
        *PAGE_KEY,
        position_block("pos"),
        "day",
        "entry.key",
        _infer_json_type(col("entry.value")).alias("json_type")
    ).agg(count_positions("pos").alias("results"))
    totals = page_counts.groupBy("key", "json_type").agg(
        F.sum("results").alias("results"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    totals = materialize(totals, "fields")

    result_count = totals.filter(col("key").isNull()).select("results").scalar()
    field = replace(substr("key", lit(2)), lit('" '), lit('"'))
    share = col("results") / result_count
    return totals.filter(col("key").isNotNull()).select(
        field.alias("field"),
        "json_type",
        "results",
        share.alias("share"),
        "first_day",
        "last_day",
    )


def _infer_json_type(value: Column) -> Column:
    json_type = when(value.isNull(), "null")
    for first_character, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(value.startswith(first_character), type_name)
    return json_type.otherwise("number")


def page_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result count and ingestion state of each landed page."""
    classified_pages = classify_pages(
        parse_pages(read_table(spark, data_dir, "search_pages"), NO_FIELDS)
    )
    return classified_pages.select(*PAGE_KEY, "query", "result_count", "state")


def failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs aborted by an HTTP error or malformed response body, with the page that failed."""
    return find_failed_runs(
        classify_pages(
            parse_pages(read_table(spark, data_dir, "search_pages"), NO_FIELDS)
        )
    )


def flatten_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the results of all pages read by ingestion into one feed, keeping duplicates."""
    return flatten_pages(read_table(spark, data_dir, "search_pages")).drop("fetched_at")


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile result fields and JSON types across all valid pages, including when each was seen."""
    return profile_schema_drift(read_table(spark, data_dir, "search_pages"))
