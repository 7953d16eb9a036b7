"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from areashift.functions.sql import aliased_exprs
from areashift.llm.tables import salted_lookup, stored
from areashift.operators.joins import lookup


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``). Roots have no row of their own.

    Input edges must point from a ``node`` to a smaller ``root``. Each step is an aggregation and a join that Spark
    can split, so no task has to collect all of a node's neighbours. Edges are materialized as tables so that Spark
    knows their size. A checkpoint would inherit the size estimate of the upstream joins, whose number of digits
    quadruples with every iteration until query planning stalls.
    """
    edges = stored(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*aliased_exprs(degree="count(*)", least="min(neighbour)"))
    )
    return nodes.filter("degree > 1 AND least < node").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(*aliased_exprs(least="min(root)"))
        .withColumnRenamed("node", "root")
    )
    return salted_lookup(edges, min_neighbours, "root", salt="node").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(*aliased_exprs(least="min(root)"))
    joined_df = lookup(edges, min_neighbours.hint("merge"), ["node"])
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
