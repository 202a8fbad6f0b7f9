"""Ingest landed search responses into one staged CSV file per run."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtide.defaults import MAX_PAGES
from jobtide.operators.dedup import deduplicate_run_hits
from jobtide.operators.key_sets import KeySet
from jobtide.operators.paging import (
    flatten_results,
    classify_pages,
    parse_pages,
    find_failed_runs,
)
from jobtide.schemas import PAGE_KEY, RAW_FIELDS
from jobtide.sources.landing import read_landed_pages, write_landed_pages
from jobtide.sources.scratch import cached, create_scratch_folder
from jobtide.sources.staging import read_staging, write_staging
from jobtide.sources.store import Store
from jobtide.sources.tables import read_table

STAGING = "staging"
FAILED_RUNS = "failed_runs"

log = logging.getLogger(__name__)


@contextmanager
def sound_runs(
    pages: DataFrame, store: Store, max_pages: int = MAX_PAGES
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the hits from successful runs and the number of failed runs.

    A run fails if its pagination reaches a failed page, and is then upserted into the store's
    ``failed_runs``. Each response body is parsed once, and only its result counts are shuffled.
    Duplicate pages are retained because hits are deduplicated downstream.
    """
    capped_pages = pages.filter(col("page") <= max_pages).drop("country", "landed_at")
    with cached(parse_pages(capped_pages)) as parsed_pages, cached(
        classify_pages(parsed_pages.drop("results"), max_pages)
    ) as page_states:
        failed_run_ids = KeySet(
            store.upsert(FAILED_RUNS, find_failed_runs(page_states), ["run_id"]).select(
                "run_id"
            )
        )
        if failed_run_ids.size:
            log.warning(
                "%d runs reach a failed page; see %s in %s",
                failed_run_ids.size,
                FAILED_RUNS,
                store.root,
            )
        ignored_page_keys = KeySet(
            page_states.filter(col("state") == "ignored").select(*PAGE_KEY)
        )
        yield flatten_results(
            ignored_page_keys.remove(failed_run_ids.remove(parsed_pages))
        ), failed_run_ids.size


def ingest(
    spark: SparkSession, landing_path: str, output: str, max_pages: int = MAX_PAGES
) -> Store:
    """Stage the first occurrence of each ad per successful run, and record failed runs in the same store."""
    store = Store(spark, output)
    with sound_runs(read_landed_pages(spark, landing_path), store, max_pages) as (
        hits,
        _,
    ):
        folder = store.new_folder(STAGING)
        write_staging(deduplicate_run_hits(hits.drop("query", "fetched_at")), folder)
    store.register(STAGING, folder)
    store.commit()
    return store


def ingest_pages_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the archived responses and read back the staged records."""
    work_dir = create_scratch_folder(spark, "ingest")
    write_landed_pages(
        read_table(spark, data_dir, "search_pages"), f"{work_dir}/landing"
    )
    staged_df = read_staging(
        spark,
        ingest(spark, f"{work_dir}/landing", f"{work_dir}/output").folder(STAGING),
    )
    return staged_df.select(col("file_id").alias("run_id"), "record_no", *RAW_FIELDS)
