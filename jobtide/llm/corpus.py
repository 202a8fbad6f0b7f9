"""Corpus tables, and the null and duplicate handling shared by all document operators.

Operators read only ``doc_id`` and ``text``, ignoring other columns regardless of name. Null text is
treated as empty. Rows with a null ``doc_id`` cannot be referenced and are dropped. Rows are
deduplicated by ``doc_id``, keeping the lexicographically greatest text. Empty input gives empty output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from jobtide.operators.joins import broadcast_if_small, lookup_join
from jobtide.session import session_defaults
from jobtide.sources import files
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import get_table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

NARROW_ROWS_PER_TASK = 50_000
REPARTITION_SIZE_RANGE = range(4 << 20, 128 << 20)

STEP_DEFAULTS = {
    # Shuffle files are as large as the corpus here, too large to keep until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is buffered several times, always outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a data directory.

    A single medium-sized file usually has one row group, which would be processed by only one core.
    In that case, the documents table is repartitioned across all cores.
    """
    path = get_table_path(data_dir, name)
    df = spark.read.schema(TABLES[name]).parquet(path)
    if (
        name == "documents"
        and len(df.inputFiles()) == 1
        and files.size(spark, path) in REPARTITION_SIZE_RANGE
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return df


def stored(df: DataFrame, label: str, size: int | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its upstream shuffle files.

    For a narrow table, pass an upper bound on the input row count as ``size`` to limit the number of files.
    """
    if size is not None:
        df = df.coalesce(size // NARROW_ROWS_PER_TASK + 1)
    with session_defaults(df.sparkSession, STEP_DEFAULTS):
        return materialize(df, label)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop null ids and keep one row per id with the greatest ``order_by`` values, preserving all columns.

    Duplicate detection reads only the id column, and only rows with duplicate ids are grouped in full.
    """
    valid_df = df.filter(col(key).isNotNull())
    duplicate_ids = valid_df.groupBy(key).count().filter(col("count") > 1).select(key)
    if not (size := duplicate_ids.count()):
        return valid_df
    max_row = max_by(struct("*"), struct(*order_by)).alias("row")
    deduplicated_df = (
        lookup_join(valid_df, duplicate_ids, key, "left_semi", size)
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return deduplicated_df.unionByName(
        lookup_join(valid_df, duplicate_ids, key, "left_anti", size)
    ).select(*_quote_column_names(df))


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with unique ids and no nulls."""
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    )
    return texts.withColumn("text", coalesce("text", lit("")))


def sample_by_id_hash(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest id hashes, in hash order, as a random sample for model fitting.

    Rows are prefiltered to about twice the sample size, so that task output is also bounded.
    """
    normalized_hash = shiftrightunsigned(xxhash64("doc_id"), 1) / 2.0**63
    return (
        df.filter(normalized_hash * df.count() <= 2 * size + 100)
        .orderBy(normalized_hash)
        .limit(size)
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``. This counts ``ids``, so it should be cheap to compute."""
    return _join_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids``. This counts ``ids``, so it should be cheap to compute."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(ids.select("doc_id"), ids.count())
    return docs.join(join_keys, "doc_id", how).select(*_quote_column_names(docs))


def _quote_column_names(df: DataFrame) -> list[str]:
    return [f"`{name.replace('`', '``')}`" for name in df.columns]
