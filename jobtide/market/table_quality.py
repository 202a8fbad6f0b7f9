"""Data quality metrics for the postings table: text column profiling and ingestion lag."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count_if,
    datediff,
    explode,
    lit,
    lower,
    to_date,
    trunc,
    try_divide,
    when,
)

from jobtide.functions.aggregates import sum_if
from jobtide.functions.dates import month_of
from jobtide.functions.text import stripped
from jobtide.sources.tables import read_table

TEXT_COLUMNS = ["source", "title", "company", "location", "url"]


def profile_text(postings: DataFrame) -> DataFrame:
    """Return null, blank, padded and distinct counts and the maximum length for each text column.

    Counts are aggregated by trimmed value, then by lowercased value, then by column, which gives
    both distinct counts in a single scan.
    """
    raw, value = col("raw"), col("value")
    conditions = {
        "total_rows": lit(True),
        "null_rows": raw.isNull(),
        "blank_rows": raw.isNotNull() & (value == ""),
        "padded_rows": (value != "") & (value != raw),
    }
    sum_exprs = [F.sum(name).alias(name) for name in conditions]
    max_length = F.max("max_length").alias("max_length")

    unpivoted = postings.select(*TEXT_COLUMNS).unpivot(
        [], TEXT_COLUMNS, "column_name", "raw"
    )
    value_stats = (
        unpivoted.withColumns(
            {"value": stripped(raw), "max_length": char_length(raw).cast("bigint")}
        )
        .groupBy("column_name", "value")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            max_length,
        )
    )
    lowercase_stats = value_stats.groupBy(
        "column_name", lower(value).alias("folded")
    ).agg(*sum_exprs, count_if(value != "").alias("spellings"), max_length)
    column_stats = lowercase_stats.groupBy("column_name").agg(
        *sum_exprs,
        F.sum("spellings").alias("distinct_values"),
        count_if(col("folded") != "").alias("distinct_ignoring_case"),
        max_length,
    )
    names = postings.sparkSession.range(1, numPartitions=1).select(
        explode(lit(TEXT_COLUMNS)).alias("column_name")
    )
    count_columns = [*conditions, "distinct_values", "distinct_ignoring_case"]
    return names.join(column_stats, "column_name", "left").fillna(0, count_columns)


def compute_discovery_lag(postings: DataFrame) -> DataFrame:
    """Summarise the lag in days between publication and first load, by load month.

    Exact quantiles are computed from a histogram with one row per lag, to avoid sorting each month's postings.
    """
    lag, count = col("lag"), col("count")
    load_date = to_date("created_at")
    histogram = (
        postings.filter(col("posted_at").isNotNull() & col("created_at").isNotNull())
        .withColumns(
            {
                "first_day": trunc(load_date, "month"),
                "lag": datediff(load_date, "posted_at").cast("bigint"),
            }
        )
        .groupBy("first_day", "lag")
        .count()
    )

    def quantile(percent: int) -> Column:
        return F.min(
            when(
                (lag >= 0) & (col("up_to_here") * 100 >= col("in_month") * percent), lag
            )
        )

    month_window = Window.partitionBy("first_day")
    valid_count = sum_if(lag >= 0, count)
    return (
        histogram.withColumns(
            {
                "up_to_here": valid_count.over(month_window.orderBy("lag")),
                "in_month": valid_count.over(month_window),
            }
        )
        .groupBy("first_day")
        .agg(
            valid_count.alias("postings"),
            sum_if(lag < 0, count).alias("future_dated"),
            sum_if(lag > 7, count).alias("over_7_days"),
            try_divide(F.sum(when(lag >= 0, lag * count)), valid_count).alias(
                "mean_lag"
            ),
            quantile(50).alias("median_lag"),
            quantile(90).alias("p90_lag"),
        )
        .withColumn("first_day", month_of("first_day"))
        .withColumnRenamed("first_day", "load_month")
    )


def postings_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text columns of ``job_postings`` to show how much data cleaning affects."""
    return profile_text(read_table(spark, data_dir, "job_postings"))


def discovery_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ingestion lag statistics, which indicate how incomplete recent counts are."""
    return compute_discovery_lag(read_table(spark, data_dir, "job_postings"))
