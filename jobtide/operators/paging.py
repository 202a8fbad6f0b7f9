"""Parse landed search responses into a flat feed of hits.

A collector paginates through each search term until it reaches an empty page, and aborts the whole
run if a page fails. These operators apply the same rules to pages that have already landed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    get,
    lit,
    posexplode,
    replace,
    struct,
    when,
    xxhash64,
)

from jobtide.defaults import MAX_PAGES
from jobtide.operators.projection import with_computed_once
from jobtide.schemas import PAGE_KEY, SEARCH_RESULT

# Result type for callers that only count results, so that the parser skips all result fields.
NO_FIELDS = "struct<>"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def http_error() -> Column:
    """Return whether a page's status is an HTTP error."""
    return col("status") >= 400


def parse_pages(
    pages: DataFrame, result_type: str = SEARCH_RESULT, results_key: str = "results"
) -> DataFrame:
    """Replace ``body`` with the parsed ``results`` and ``result_count``. Unknown keys are ignored.

    A page fails, and both columns are null, if it has an error status or its body is not exactly
    one JSON object. ``from_json`` ignores any content after the first object, so the body is parsed
    as the first element of an array whose second element must be a sentinel (``seal``). The sentinel
    is the body's hash, so a body cannot contain its own.
    """
    with_sentinel = pages.withColumn("_seal", xxhash64("body").cast("string"))
    envelope = concat(
        lit('{"bodies": ['), "body", lit(', {"seal": "'), "_seal", lit('"}]}')
    )
    schema = f"bodies array<struct<`{results_key}`: array<{result_type}>, seal: string>>, malformed string"
    parsed = with_computed_once(
        with_sentinel,
        "_parsed",
        when(~http_error(), from_json(envelope, schema, _STRICT_JSON)),
    )

    body = get("_parsed.bodies", 0)
    sentinel = get("_parsed.bodies", 1)["seal"]
    is_valid = (
        col("_parsed.malformed").isNull()
        & (sentinel == col("_seal"))
        & body.isNotNull()
    )
    result_count = coalesce(array_size(body[results_key]), lit(0)).cast("bigint")
    result_columns = {
        "results": when(is_valid, body[results_key]),
        "result_count": when(is_valid, result_count),
    }
    return parsed.withColumns(result_columns).drop("body", "_seal", "_parsed")


def parse_with_marked_strings(pages: DataFrame, result_type: str) -> DataFrame:
    """Parse like ``parse_pages``, but prefix every key and string value with a space.

    ``5`` and ``"5"`` are indistinguishable when read as strings. To tell them apart, a space is
    inserted after every quote before parsing, which JSON ignores everywhere except inside a string.
    """
    marked_pages = pages.withColumn("body", replace("body", lit('"'), lit('" ')))
    return parse_pages(marked_pages, result_type, results_key=" results")


def classify_pages(parsed: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Return one row per parsed page, with its ingest ``state``.

    A search term ends at its first empty page, whose state is ``end``. Pages after it, or beyond
    ``max_pages``, are ``ignored``. The rest are either ``failed`` or ``read``.
    """
    page = col("page")
    result_count = col("result_count")
    # Each page beyond the limit gets its own window partition, so no partition exceeds max_pages rows.
    term_window = Window.partitionBy(
        "run_id", "query_rank", when(page > max_pages, page)
    )
    state = (
        when((page > max_pages) | (page > col("_end")), "ignored")
        .when(result_count.isNull(), "failed")
        .when(result_count == 0, "end")
        .otherwise("read")
    )
    return (
        parsed.dropDuplicates(PAGE_KEY)
        .withColumn("_end", F.min(when(result_count == 0, page)).over(term_window))
        .withColumn("state", state)
        .drop("_end")
    )


def find_failed_runs(page_states: DataFrame) -> DataFrame:
    """Return one row per failed run: its first failed page, the reason, and failed page and lost result counts."""
    reached_pages = page_states.filter(col("state") != "ignored")
    is_failed = col("state") == "failed"
    run_stats = reached_pages.groupBy("run_id").agg(
        F.min(when(is_failed, struct("query_rank", "page", "query", "status"))).alias(
            "first"
        ),
        count_if(is_failed).alias("failed_pages"),
        coalesce(F.sum("result_count"), lit(0)).alias("lost_results"),
    )
    reason = when(http_error(), "http_error").otherwise("bad_body").alias("reason")
    return (
        run_stats.filter(col("failed_pages") > 0)
        .select("*", "first.*")
        .select(*PAGE_KEY, "query", "status", reason, "failed_pages", "lost_results")
    )


def flatten_results(parsed: DataFrame) -> DataFrame:
    """Explode results into one row per hit, with its position, search term, fetch time and six raw fields."""
    results = parsed.select(
        *PAGE_KEY, "query", "fetched_at", posexplode("results").alias("pos", "result")
    )
    return results.select(
        *PAGE_KEY,
        col("pos").cast("bigint"),
        "query",
        "fetched_at",
        "result.id",
        "result.title",
        col("result.company.display_name").alias("company"),
        col("result.location.display_name").alias("location"),
        "result.created",
        "result.redirect_url",
    )


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union the per-term feeds, keeping duplicates. Argument order sets ``query_rank``."""
    ranked = (
        feed.withColumn("query_rank", lit(rank).cast("bigint"))
        for rank, feed in enumerate(feeds)
    )
    return reduce(DataFrame.unionByName, ranked)
