"""Resolve company name variants so that each employer is ranked as a single entity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    min_by,
    overlay,
    regexp_replace,
    sequence,
    struct,
    when,
)

from jobtide.defaults import RANKING_SIZE
from jobtide.market.postings import read_cleaned
from jobtide.operators.cleaning import with_company
from jobtide.operators.components import connected_components
from jobtide.operators.joins import find_hot_keys, salted_join
from jobtide.operators.ranking import rank_counts
from jobtide.sources.scratch import materialize

# Shorter names that differ by one character are too often different employers.
MIN_LENGTH_FOR_TYPOS = 8


def group_aliases(
    cleaned: DataFrame, min_length: int = MIN_LENGTH_FOR_TYPOS
) -> DataFrame:
    """Map each company alias to its group's most frequent name and the group totals.

    Names are normalised to lowercase letters and digits. Two keys match if they are equal, or if both have
    at least ``min_length`` characters and their edit distance is 1. Each connected component is a group.
    """
    match_key = regexp_replace(lower("company"), r"[^\p{L}\p{N}]+", "")
    counts = with_company(cleaned).groupBy("company").agg(count("*").alias("postings"))
    aliases = materialize(counts.withColumn("key", match_key), "spellings")

    long_keys = aliases.filter(length("key") >= min_length).select("key").distinct()
    components = connected_components(
        _build_single_edit_edges(long_keys)
    ).withColumnRenamed("node", "key")
    # A name with no letters or digits is its own group ID, which cannot collide with a normalised key.
    group_id = when(col("key") == "", col("company")).otherwise(
        coalesce("component", "key")
    )
    members = aliases.join(components, "key", "left").select(
        "company", "postings", group_id.alias("group")
    )

    totals = members.groupBy("group").agg(
        min_by("company", struct(-col("postings"), "company")).alias("preferred_name"),
        count("*").alias("group_spellings"),
        F.sum("postings").alias("group_postings"),
    )
    groups = materialize(totals, "employers")
    return salted_join(
        members, groups, find_hot_keys(groups, ["group"], "group_spellings"), "company"
    ).drop("group")


def rank_employers(cleaned: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the top employers by posting count across all aliases, listed under their preferred names."""
    employers = group_aliases(cleaned).filter(col("company") == col("preferred_name"))
    return rank_counts(
        employers.select("preferred_name", "group_postings").toDF("employer", "count"),
        "employer",
        size,
    )


def _build_single_edit_edges(keys: DataFrame) -> DataFrame:
    """Build edges that connect all keys at edit distance 1, without pairwise comparison.

    Each key is expanded to itself and its single-character deletions. Keys that match after deleting the
    same position differ by a substitution; a deletion variant that equals another key indicates an insertion.
    Each window partition holds at most one key per position and alphabet character.
    """
    key = col("key")
    position = col("position")
    variant = col("rest")
    variants = keys.withColumn(
        "position", explode(sequence(lit(0), length(key)))
    ).withColumn(
        "rest", when(position == 0, key).otherwise(overlay(key, lit(""), position, 1))
    )
    variant_is_key = F.min(position).over(Window.partitionBy(variant)) == 0
    min_substitution_key = F.min(key).over(Window.partitionBy(variant, position))
    return variants.select(
        key.alias("a"),
        when(variant_is_key, variant).otherwise(min_substitution_key).alias("b"),
    )


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored company alias with its employer's preferred name."""
    return group_aliases(read_cleaned(spark, data_dir))


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 employers by posting count after resolving aliases."""
    return rank_employers(read_cleaned(spark, data_dir))
