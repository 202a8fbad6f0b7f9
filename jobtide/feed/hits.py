"""Dry-run analysis of loading the flattened feed: duplicates, rejects, rollbacks, inserts and updates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from jobtide.functions.aggregates import count_positions, position_block
from jobtide.operators.dedup import ORDER_IN_RUN, keep_first
from jobtide.operators.key_sets import KeySet
from jobtide.operators.validation import (
    validate_records,
    get_latest_valid_hits,
    find_oversized_values,
)
from jobtide.schemas import CONTENT, HIT_KEY, PAGE_KEY, RAW_FIELDS
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import read_table


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """Return the first hit per run and raw id, unchanged, with its occurrence count in ``copies``.

    Text columns are shuffled once: counts use only the key columns, and the join reuses the partitioning.
    """
    join_keys = ["run_id", "id_key"]
    # Use a null-safe join key so that rows with a null id still match.
    id_key = coalesce(concat(lit("="), "id"), lit("")).alias("id_key")
    keyed_hits = hits.select(*HIT_KEY, "query", *RAW_FIELDS, id_key)
    hit_counts = keyed_hits.groupBy(*join_keys).agg(
        count_distinct(*ORDER_IN_RUN).alias("copies")
    )
    deduplicated = keep_first(keyed_hits, join_keys, ORDER_IN_RUN).join(
        hit_counts.hint("shuffle_hash"), join_keys
    )
    return deduplicated.select(*HIT_KEY, "query", *RAW_FIELDS, "copies")


def find_length_violations(hits: DataFrame) -> DataFrame:
    """Find values too long for the postings table in valid hits that are the first for their run and id.

    Violations are rare, so they are found first and only their ids are checked for earlier
    duplicates. The feed's text columns are scanned once and never shuffled.
    """
    oversized_values = find_oversized_values(validate_records(hits))
    candidates = materialize(
        oversized_values.select(
            *HIT_KEY, "id", "field", "ad_id", "size", "max_size"
        ).distinct(),
        "overlong",
    )
    matching_hits = KeySet(candidates.select("run_id", "id")).keep(
        hits.select(*HIT_KEY, "id")
    )
    return candidates.join(
        keep_first(matching_hits, ["run_id", "id"], ORDER_IN_RUN), HIT_KEY, "left_semi"
    ).drop("id")


def compute_ingest_funnel(hits: DataFrame) -> DataFrame:
    """Count the hits remaining at each stage from delivery to load, per run.

    ``shadowed_ads`` counts ads that have a valid hit but are dropped because an invalid duplicate came first.
    """
    delivery_counts = (
        hits.groupBy(*PAGE_KEY, position_block("pos"))
        .agg(count("*").alias("delivered"), count_positions("pos").alias("hits"))
        .groupBy("run_id")
        .agg(F.sum("delivered").alias("delivered"), F.sum("hits").alias("hits"))
    )
    validated = validate_records(hits)
    validation_flags = validated.select(
        *HIT_KEY, "id", "ad_id", "valid", "invalid_date"
    )
    deduplicated = keep_first(
        validation_flags,
        ["run_id", "id"],
        ORDER_IN_RUN,
        bool_or("valid").alias("any_valid"),
    )
    ad_metrics = deduplicated.groupBy("run_id", "ad_id").agg(
        count("*").alias("unique_postings"),
        count_if(~col("valid")).alias("invalid_rows"),
        count_if("invalid_date").alias("invalid_dates"),
        bool_or("valid").cast("bigint").alias("ads"),
        (bool_or("any_valid") & ~bool_or("valid")).cast("bigint").alias("shadowed_ads"),
    )
    metric_cols = ad_metrics.drop("run_id", "ad_id").columns
    return delivery_counts.join(
        ad_metrics.groupBy("run_id").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        ),
        "run_id",
    )


def compute_yield_by_page(hits: DataFrame) -> DataFrame:
    """Count requests and newly discovered ads per search term and page number.

    Each ad is attributed to the page with its first valid hit in the whole feed. ``share_so_far``
    is the cumulative share of the term's discovered ads, which shows where pagination could stop.
    """
    validated = validate_records(hits)
    requests = (
        validated.select(*PAGE_KEY, "query")
        .distinct()
        .withColumn("discovery", lit(False))
    )
    first_hits = keep_first(
        validated.filter("valid").select("ad_id", *HIT_KEY, "query"), ["ad_id"], HIT_KEY
    )
    events = requests.unionByName(
        first_hits.select(*PAGE_KEY, "query", lit(True).alias("discovery"))
    )
    page_counts = events.groupBy("query", "page").agg(
        count_if(~col("discovery")).alias("requests"),
        count_if("discovery").alias("discovered"),
    )
    term_window = Window.partitionBy("query")
    discovered = F.sum("discovered")
    return page_counts.withColumn(
        "share_so_far",
        try_divide(
            discovered.over(term_window.orderBy("page")), discovered.over(term_window)
        ),
    )


def build_change_set(hits: DataFrame, postings: DataFrame) -> DataFrame:
    """Classify each ad's latest valid hit as insert, update or unchanged relative to ``postings``."""
    latest_hits = get_latest_valid_hits(hits)
    stored = col("stored")
    changed_fields = (
        when(stored.isNotNull() & ~col(name).eqNullSafe(stored[name]), name)
        for name in CONTENT
    )
    action = (
        when(stored.isNull(), "insert")
        .when(col("changed_fields") != "", "update")
        .otherwise("unchanged")
    )
    return (
        latest_hits.join(
            postings.select("ad_id", struct(*CONTENT).alias("stored")), "ad_id", "left"
        )
        .withColumn("changed_fields", concat_ws(",", *changed_fields))
        .select("ad_id", "run_id", action.alias("action"), "changed_fields")
    )


def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first hit per ad and run, with its occurrence count."""
    return deduplicate_hits(read_table(spark, data_dir, "search_hits"))


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find oversized values, any of which would roll back its entire run."""
    return find_length_violations(read_table(spark, data_dir, "search_hits"))


def run_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits at each ingestion stage, per run."""
    return compute_ingest_funnel(read_table(spark, data_dir, "search_hits"))


def page_depth_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new ads per search term and page, for tuning the collectors' pagination depth."""
    return compute_yield_by_page(read_table(spark, data_dir, "search_hits"))


def upsert_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert of the whole feed into the stored postings without writing anything."""
    return build_change_set(
        read_table(spark, data_dir, "search_hits"),
        read_table(spark, data_dir, "job_postings"),
    )
