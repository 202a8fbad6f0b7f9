"""Infer the hierarchy of districts, towns, provinces and regions from location strings alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    element_at,
    explode,
    get,
    min_by,
    size,
    split,
    struct,
    when,
)

from jobtide.defaults import COUNTRY_PREFIX
from jobtide.functions.aggregates import sum_if
from jobtide.functions.text import folded
from jobtide.operators.joins import find_hot_keys, salted_join
from jobtide.sources.scratch import materialize
from jobtide.sources.tables import read_table


def infer_place_parents(
    postings: DataFrame, country: str = COUNTRY_PREFIX
) -> DataFrame:
    """Return ``(place, parent, postings)``, where the parent is the name that most often follows the place.

    Names that occur only as a parent are also included. The country has no parent.
    """
    place, candidate = col("place"), col("vote")
    first, second = (
        folded(get(split("location", ",", 3), index)) for index in range(2)
    )
    locations = (
        postings.groupBy("location")
        .count()
        .select(first.alias("place"), second.alias("vote"), "count")
    )
    candidate_counts = (
        locations.filter(place != "")
        .groupBy("place", "vote")
        .agg(F.sum("count").alias("votes"))
    )

    is_valid_parent = (
        (candidate != "") & (candidate != place) & (place != country.lower())
    )
    place_parents = candidate_counts.groupBy("place").agg(
        min_by(
            candidate, when(is_valid_parent, struct(-col("votes"), candidate))
        ).alias("parent"),
        F.sum("votes").alias("postings"),
    )
    is_place_row = col("name") == place
    return (
        place_parents.withColumn(
            "name", explode(array_compact(array("place", "parent")))
        )
        .groupBy("name")
        .agg(
            F.max(when(is_place_row, col("parent"))).alias("parent"),
            sum_if(is_place_row, "postings").alias("postings"),
        )
        .withColumnRenamed("name", "place")
    )


def with_ancestor_chains(places: DataFrame) -> DataFrame:
    """Add a ``chain`` column listing the place and its ancestors, ending at a root or before a repeated node.

    Uses pointer jumping: each iteration appends the last ancestor's chain, doubling the depth covered.
    Swapped names can form cycles; a chain that fails to double has reached a cycle or a root and is complete.
    """
    chains = materialize(
        places.withColumn("chain", array_compact(array("place", "parent"))), "chains"
    )
    depth = 1
    while not (active := chains.filter(size("chain") > depth)).isEmpty():
        suffixes = chains.select(
            col("place").alias("last"), col("chain").alias("onward")
        )
        prefixes = active.withColumn("last", element_at("chain", -1))
        hot_keys = find_hot_keys(prefixes.groupBy("last").count(), ["last"], "count")
        extended = salted_join(prefixes, suffixes, hot_keys, "place").withColumn(
            "chain", array_union("chain", "onward")
        )
        completed = chains.filter(size("chain") <= depth)
        chains = materialize(
            completed.unionByName(extended.select(*chains.columns)), "chains"
        )
        depth *= 2
    return chains


def roll_up_places(postings: DataFrame, country: str = COUNTRY_PREFIX) -> DataFrame:
    """Return each place's parent, root, depth, direct posting count and total including descendants."""
    chains = with_ancestor_chains(infer_place_parents(postings, country))
    totals = (
        chains.select(explode("chain").alias("place"), "postings")
        .groupBy("place")
        .agg(F.sum("postings").alias("total_postings"))
    )
    root = element_at("chain", -1)
    depth = (size("chain") - 1).cast("bigint")
    return chains.join(totals, "place").select(
        "place",
        "parent",
        root.alias("root"),
        depth.alias("depth"),
        "postings",
        "total_postings",
    )


def place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy of stored locations with rolled-up posting counts."""
    return roll_up_places(read_table(spark, data_dir, "job_postings"))
