"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Each step is a map-side min aggregation followed by a join, so adjacency lists are never collected
and the edge count never grows. Edges are directed from a `node` to a smaller `root`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from linelytics.functions.sql import to_columns
from linelytics.llm.workspace import RowBound, Workspace, broadcast_if_small


def star_components(undirected_edges: DataFrame, work: Workspace) -> DataFrame:
    """Return `(node, root)` for each non-root node of the edges `(a, b)`, where `root` is the smallest node in its component."""
    directed_edges = undirected_edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = work.store(directed_edges.distinct())
    bound = RowBound(edges.count())
    while not _has_converged(edges, bound):
        edges = work.store(bound.packed(_small_star(_large_star(edges, bound), bound)))
    return edges


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with the root of its component."""
    joined = df.join(
        broadcast_if_small(components.withColumnRenamed("node", column)), column, "left"
    )
    return joined.withColumn(column, coalesce("root", column)).select(*df.columns)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*to_columns("min(root) AS lowest"))


def _large_star(edges: DataFrame, bound: RowBound) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = bound.lookup(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame, bound: RowBound) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = bound.lookup(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame, bound: RowBound) -> bool:
    """Return whether every component is a star, i.e. every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("posexplode(array(root, node)) AS (points, node)")
    degrees = endpoints.groupBy("node").agg(
        *to_columns("max(points) AS points", "count(*) AS degree")
    )
    return bound.packed(degrees).where("points = 1 AND degree > 1").isEmpty()
