"""Reconciliation of ad ids between the raw sources and the postings table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, getbit, inline, lit

from jobtide.functions.fields import parse_ad_id
from jobtide.operators.paging import parse_pages
from jobtide.operators.validation import is_header, parse_csv_records
from jobtide.sources.tables import read_table


def count_memberships(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the distinct ``ad_id`` values in each combination of sources, with one flag column per source.

    Membership is a per-ad bitmask, so any number of sources needs one shuffle of ids and no join.
    """
    tagged_dfs = (
        df.select("ad_id", lit(1 << bit).alias("bits"))
        for bit, df in enumerate(sources.values())
    )
    ad_bitmasks = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .dropna()
        .groupBy("ad_id")
        .agg(bit_or("bits").alias("bits"))
    )
    flags = (
        (getbit("bits", lit(bit)) == 1).alias(name) for bit, name in enumerate(sources)
    )
    return ad_bitmasks.groupBy(*flags).agg(
        count("*").alias("ads"), F.min("ad_id").alias("lowest_ad_id")
    )


def reconcile(
    pages: DataFrame, hits: DataFrame, staged_records: DataFrame, postings: DataFrame
) -> DataFrame:
    """Count ads by which of the four sources contain them. Only the id has to be valid."""
    result_ids = parse_pages(pages, "struct<id: string>").select(inline("results"))
    return count_memberships(
        {
            "in_pages": result_ids.select(_ad_id()),
            "in_hits": hits.select(_ad_id()),
            "in_staging": parse_csv_records(staged_records.filter(~is_header())).select(
                _ad_id()
            ),
            "in_table": postings,
        }
    )


def _ad_id() -> Column:
    return parse_ad_id(col("id")).alias("ad_id")


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads in each combination of landed pages, flattened feed, staged files and postings table."""
    table_names = ("search_pages", "search_hits", "staging_records", "job_postings")
    return reconcile(*(read_table(spark, data_dir, name) for name in table_names))
