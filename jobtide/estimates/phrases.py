"""Frequent bigrams in job titles, estimated with a fixed-size frequent-items sketch."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    spark_partition_id,
    transform,
)

from jobtide.functions.text import word_bigrams, split_words
from jobtide.sources.tables import read_table

# A phrase's count error is at most this factor times (total occurrences / number of sketch counters).
SKETCH_ERROR_FACTOR = 3.5

# Partial sketches are first merged in this many groups, so no single task has to read them all.
MERGE_GROUPS = 128


def find_frequent_phrases(
    postings: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Return the lowercased bigrams that occur in at least ``min_share`` of posting titles.

    The count error is at most ``max_error`` times the number of postings. There are no false
    negatives, and no phrase with a true share below ``min_share - 2 * max_error`` is returned.
    """
    # Each additional bigram needs at least two more characters, giving a cheap upper bound on occurrences.
    row_count, total_chars = postings.agg(
        count("*"), coalesce(F.sum(length("title")), lit(0))
    ).first()
    phrases_per_posting = max(total_chars / 2 / max(row_count, 1), 1)
    max_items_tracked = lit(
        math.ceil(SKETCH_ERROR_FACTOR * phrases_per_posting / max_error)
    )
    top_k = lit(math.ceil(phrases_per_posting / (min_share - 2 * max_error)))

    titles = postings.select(
        split_words("title").alias("words"),
        (spark_partition_id() % MERGE_GROUPS).alias("group"),
    )
    phrases = array_distinct(
        transform(word_bigrams(col("words")), lambda phrase: lower(phrase))
    )
    sketch = (
        titles.select("group", explode(phrases).alias("phrase"))
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("phrase"), max_items_tracked
            ).alias("sketch")
        )
        # Without a grouping key, a task that has no sketch to combine fails.
        .groupBy(lit("all"))
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch")
        )
    )
    estimates = sketch.select(
        inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    )
    return estimates.filter(col("count") >= (min_share - max_error) * row_count).toDF(
        "phrase", "postings_estimate"
    )


def approx_frequent_title_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bigrams that occur in at least 1% of stored titles."""
    return find_frequent_phrases(read_table(spark, data_dir, "job_postings"))
