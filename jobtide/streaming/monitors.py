"""Streaming monitors for the collectors: fetch health, search term completion and reject rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    collect_set,
    exists,
    lit,
    make_dt_interval,
    size,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from jobtide.defaults import MAX_PAGES
from jobtide.functions.aggregates import count_positions, position_block
from jobtide.functions.dates import truncate_to_hour
from jobtide.operators.paging import NO_FIELDS, http_error, parse_pages
from jobtide.operators.validation import validate_records
from jobtide.schemas import PAGE_KEY
from jobtide.sources.store import Store
from jobtide.streaming.replay import replay
from jobtide.streaming.runner import RESULT, start_stream
from jobtide.streaming.totals import IncrementalTotals

LATE_AFTER_HOURS = 1
REJECT_WINDOW = "24 hours"
REJECT_WINDOW_STEP = "6 hours"


def start_fetch_health(
    pages: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish counts of fetched pages, errors, results and late-arriving pages per hour and country."""
    metrics = {
        "pages": lit(1),
        "http_errors": http_error(),
        "bad_bodies": ~http_error() & col("result_count").isNull(),
        "results": coalesce("result_count", lit(0)),
        "late_pages": col("landed_at")
        > col("fetched_at") + make_dt_interval(hours=lit(LATE_AFTER_HOURS)),
    }
    page_metrics = (
        parse_pages(pages, NO_FIELDS)
        .groupBy(
            *PAGE_KEY, truncate_to_hour("fetched_at").alias("hour_start"), "country"
        )
        .agg(
            *(
                F.max(metric.cast("bigint")).alias(name)
                for name, metric in metrics.items()
            )
        )
    )
    totals = IncrementalTotals(
        key=PAGE_KEY, groups=["hour_start", "country"], measures=list(metrics)
    )
    return totals.start(page_metrics, output, interval)


def compute_term_progress(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Classify each run's search terms as ``complete``, ``failed`` or ``open``. Accepts streaming or batch input.

    A term requires all pages from 1 to its first empty page, or to ``max_pages``. Its state is the set
    of pages received so far, which deduplicates them and never exceeds ``max_pages`` small entries.
    """
    page = col("page")
    result_count = col("result_count")
    terms = (
        parse_pages(pages.filter(page.between(1, max_pages)), NO_FIELDS)
        .groupBy("run_id", "query_rank")
        .agg(
            F.min(when(result_count == 0, page)).alias("end_page"),
            collect_set(struct(page, result_count)).alias("seen"),
        )
    )
    last_required_page = coalesce("end_page", lit(max_pages))
    counts = F.filter("seen", lambda entry: entry["page"] <= last_required_page)[
        "result_count"
    ]
    state = (
        when(exists("counts", lambda count: count.isNull()), "failed")
        .when(size("counts") == last_required_page, "complete")
        .otherwise("open")
    )
    return terms.withColumn("counts", counts).select(
        "run_id",
        "query_rank",
        "end_page",
        size("counts").cast("bigint").alias("pages_received"),
        aggregate(
            array_compact("counts"), lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("results"),
        state.alias("state"),
    )


def start_term_completion(
    pages: DataFrame,
    output: str,
    max_pages: int = MAX_PAGES,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each search term's progress. A micro-batch upserts only the terms it contains pages for."""
    spark = pages.sparkSession

    def upsert_progress(batch_df: DataFrame, _batch_id: int) -> None:
        store = Store(spark, output)
        store.upsert(RESULT, batch_df, ["run_id", "query_rank"])
        store.commit()

    return start_stream(
        compute_term_progress(pages, max_pages), output, upsert_progress, interval
    )


def start_reject_rates(
    hits: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish counts of hits, invalid rows and invalid dates per search term and sliding window.

    Hits are deduplicated with a bitmap of positions, so the state has one row per page rather than per hit.
    """
    metric_filters = {
        "hits": None,
        "invalid_rows": ~col("valid"),
        "invalid_dates": col("invalid_date"),
    }
    key_cols = [*PAGE_KEY, "positions", "query", "fetched_at"]
    page_metrics = (
        validate_records(hits)
        .withColumn("positions", position_block("pos"))
        .groupBy(*key_cols)
        .agg(
            *(
                count_positions("pos", condition).alias(name)
                for name, condition in metric_filters.items()
            )
        )
    )
    totals = IncrementalTotals(
        key=key_cols,
        groups=["window_start", "query"],
        measures=list(metric_filters),
        contributions=_with_sliding_windows,
        present=_with_reject_rate,
    )
    return totals.start(page_metrics, output, interval)


def _with_sliding_windows(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "window_start", window("fetched_at", REJECT_WINDOW, REJECT_WINDOW_STEP)["start"]
    )


def _with_reject_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("reject_rate", col("invalid_rows") / col("hits"))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived pages and return the fetch health metrics."""
    return Store(
        spark, replay(spark, data_dir, "search_pages", start_fetch_health)
    ).read(RESULT)


def stream_term_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived pages and return each search term's progress."""
    return Store(
        spark, replay(spark, data_dir, "search_pages", start_term_completion)
    ).read(RESULT)


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived hits and return the reject rates."""
    return Store(
        spark, replay(spark, data_dir, "search_hits", start_reject_rates)
    ).read(RESULT)
