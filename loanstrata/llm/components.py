"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanstrata.operators.joins import lookup_join
from loanstrata.sources.storage import materialize

_MAX_ITERATIONS = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, map each non-root `node` to its `component`, identified by its smallest node (the root).

    In each iteration, a node picks its smallest neighbour as its parent, if that is smaller than the node itself.
    Its parent edge is then redirected to the grandparent, and its other edges to the parents of their endpoints
    (Liu and Tarjan, 2019). Every iteration halves the path lengths, and none collects a node's adjacency list.
    """
    for _ in range(_MAX_ITERATIONS):
        oriented_edges = edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")
        )
        distinct_edges = materialize(
            oriented_edges.filter("node != lower").distinct(), "links"
        )
        if _is_star_forest(distinct_edges):
            return distinct_edges.withColumnRenamed("lower", "component")
        parents = materialize(
            distinct_edges.groupBy("node").agg(F.min("lower").alias("parent")),
            "parents",
        )
        with_parents = lookup_join(
            distinct_edges, parents.toDF("lower", "above"), ["lower"], "left"
        )
        with_parents = lookup_join(with_parents, parents, ["node"])
        upper = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = with_parents.select(
            upper.alias("a"), F.coalesce("above", "lower").alias("b")
        )
    raise RuntimeError(f"Components did not settle in {_MAX_ITERATIONS} steps")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("is_upper", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(F.expr("max(is_upper) = 1 AND count(*) > 1").alias("open"))
        .filter("open")
        .isEmpty()
    )
