"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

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

from barcast.llm.frames import join_lookup
from barcast.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node, where root is its component's smallest id.

    ``edges`` has two columns of node ids and is undirected; self-loops and duplicates are ignored.
    The number of iterations is logarithmic in component size, and each one is materialized.
    """
    graph = _orient_edges(edges)
    while not _is_star_forest(graph):
        # Connect each node's larger neighbours (large-star), then its smaller neighbours
        # (small-star), to the minimum of its neighbourhood.
        parents = _find_parents(graph).withColumnRenamed("node", "root")
        with_parents = join_lookup(graph, parents, ["root"], "node")
        graph = _orient_edges(with_parents.select("node", coalesce("parent", "root")))
        with_parents = join_lookup(graph, _find_parents(graph), ["node"], "root")
        child = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
        graph = _orient_edges(with_parents.select(child, "parent"))
    return graph


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a != b")
    oriented = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    return materialize(oriented.distinct())


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").count() == 0
