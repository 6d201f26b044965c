"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from loanloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's minimum id.

    Roots get no row of their own. Each step is a min aggregation with a map-side combine, then a
    join whose skewed keys Spark can split, so no task has to hold all of a node's neighbours.
    """
    id_cols = edges.columns
    edges = edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    joined = edges.join(materialize(_min_neighbors(edges, "root")), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    joined = edges.join(materialize(_min_neighbors(edges, "node")), "node")
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_larger", "id"))
    nodes = endpoints.groupBy("id").agg(
        F.max("is_larger").alias("tied"), count("*").alias("degree")
    )
    return nodes.filter("tied = 1 AND degree > 1").count() == 0
