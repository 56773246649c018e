"""Connected components of a graph represented as a DataFrame of edges.

Label propagation needs as many iterations as the graph's diameter. The large-star/small-star
algorithm needs roughly the logarithm of that, and never increases the edge count (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``.

    ``pairs`` is a two-column list of undirected edges. Nodes with only self-loops are omitted.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    members = edges.select(col("high").alias("node"), col("low").alias("component"))
    roots = members.select(col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_safe_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    joined = skew_safe_join(edges, _min_neighbours(edges), ["high"])
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    unconverged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
