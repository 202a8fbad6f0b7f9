"""Demand and co-occurrence reports for technical skills mentioned in job titles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    explode,
    lit,
    rank,
    trunc,
)

from jobtide.functions.dates import month_of
from jobtide.operators.cleaning import filter_dated_postings
from jobtide.operators.pairs import explode_pairs
from jobtide.operators.terms import Vocabulary
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import read_table


def compute_monthly_skill_demand(
    postings: DataFrame, skill_terms: DataFrame
) -> DataFrame:
    """Compute each skill's posting count, share of all postings and rank per month."""
    titles = filter_dated_postings(postings).select(
        "title", trunc("posted_at", "month").alias("first_day")
    )
    tagged = Vocabulary(skill_terms, "skill").tag(titles, "title", "skills")
    # Append a null skill to every posting to get the monthly total in the same pass.
    mentions = tagged.withColumn(
        "skill", explode(array_append("skills", lit(None).cast("string")))
    )
    counts = mentions.groupBy("first_day", "skill").agg(count("*").alias("postings"))

    month_window = Window.partitionBy("first_day")
    return (
        counts.withColumn(
            "share", col("postings") / F.max("postings").over(month_window)
        )
        .filter(col("skill").isNotNull())
        .withColumn(
            "rank", rank().over(month_window.orderBy(desc("postings"))).cast("bigint")
        )
        .select(
            month_of("first_day").alias("month"), "skill", "postings", "share", "rank"
        )
    )


def compute_skill_lift(postings: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Compute lift (observed over expected co-occurrence) for each pair of skills that share a posting.

    Postings are pre-aggregated by skill set, so pairs are generated once per set rather than per posting.
    """
    tagged = Vocabulary(skill_terms, "skill").tag(
        postings.select("title"), "title", "skills"
    )
    skill_sets = materialize(tagged.groupBy("skills").count(), "skill-sets")
    skill_counts = (
        skill_sets.select(explode("skills").alias("skill"), "count")
        .groupBy("skill")
        .agg(F.sum("count"))
    )
    pair_counts = (
        explode_pairs(skill_sets, "skills", "skill_a", "skill_b")
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("count").alias("together"))
    )
    n_postings = skill_sets.agg(F.sum("count")).scalar()
    lift = (
        col("together").cast("double")
        * n_postings
        / (col("postings_a").cast("double") * col("postings_b"))
    )
    return (
        pair_counts.join(skill_counts.toDF("skill_a", "postings_a"), "skill_a")
        .join(skill_counts.toDF("skill_b", "postings_b"), "skill_b")
        .select(
            "skill_a",
            "skill_b",
            "together",
            "postings_a",
            "postings_b",
            lift.alias("lift"),
        )
    )


def skill_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share and rank of each ``skill_terms`` skill found in job titles."""
    return compute_monthly_skill_demand(
        read_table(spark, data_dir, "job_postings"),
        read_table(spark, data_dir, "skill_terms"),
    )


def skill_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill pairs that co-occur in job titles, with their lift."""
    return compute_skill_lift(
        read_table(spark, data_dir, "job_postings"),
        read_table(spark, data_dir, "skill_terms"),
    )
