"""Connected components by randomised contraction.

Each pass merges every node into the neighbour with the lowest hash, unless its own hash is lowest.
On average this removes a constant fraction of the nodes regardless of graph topology, so even a
long chain converges in O(log n) passes over a shrinking edge set. See Boegeholz, Brand
and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from jobtide.operators.joins import lookup_join
from jobtide.sources.scratch import materialize

# Callers connect a group's members to its minimum node. The first passes pick the minimum neighbour
# by value rather than by hash, which contracts such a star graph in one pass regardless of its size.
ORDERED_PASSES = 2
EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another node in ``edges(a, b)``.

    A component is identified by one of its nodes. Neighbourhoods are reduced by partial aggregation
    and never collected. Edges are counted in every pass to set the number of partitions and to
    choose between broadcasting the node mapping and salting high-degree nodes.
    """
    edges = materialize(_normalise_edges(edges), "links")
    empty_result = edges.select(col("a").alias("node"), col("b").alias("component"))
    pass_mappings = []
    while edge_count := edges.count():
        num_partitions = edge_count // EDGES_PER_TASK + 1
        max_nodes = 2 * edge_count
        mapping = materialize(
            _choose_representatives(edges, len(pass_mappings)).coalesce(num_partitions),
            "leaders",
        )
        pass_mappings.append((mapping, max_nodes))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, max_nodes), "b", mapping, max_nodes
        )
        edges = materialize(
            _normalise_edges(relabelled).coalesce(num_partitions), "links"
        )
    if not pass_mappings:
        return empty_result

    components, max_lookup_rows = pass_mappings.pop()
    for mapping, max_nodes in reversed(pass_mappings):
        components = materialize(
            _relabel_nodes(mapping, "component", components, max_lookup_rows),
            "components",
        )
        max_lookup_rows = max_nodes
    return components.select("node", "component")


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _choose_representatives(edges: DataFrame, pass_no: int) -> DataFrame:
    candidates = [
        struct(
            xxhash64(lit(pass_no), endpoint).alias("hash"), col(endpoint).alias("node")
        )
        for endpoint in ("a", "b")
    ]
    representative = (
        F.min("a") if pass_no < ORDERED_PASSES else F.min(least(*candidates))["node"]
    )
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(representative.alias("component"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, max_nodes: int
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias(column), col("component").alias("_into"))
    joined = lookup_join(df, lookup, column, "left", max_nodes)
    return joined.withColumn(column, coalesce("_into", column)).drop("_into")
