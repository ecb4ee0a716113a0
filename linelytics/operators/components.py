"""Connected components by iterative graph contraction."""

import math
from functools import partial

from pyspark.sql import DataFrame

from linelytics.functions.sql import to_columns
from linelytics.operators import recurrences
from linelytics.session import materialize

EDGES_PER_TASK = 50_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node of the undirected edges `(a, b)` with its component's root. Node ids are strings or bigints.

    Returns `(node, root)`; the choice of root is arbitrary. In each iteration, every task runs
    union-find on its edges in chunks of `edges_per_task`, and each node is contracted into its
    lowest-ranked local root. Ranks are rehashed on every iteration, so a constant fraction of the
    nodes is expected to be eliminated, and the iteration count is logarithmic in the graph's size
    regardless of its diameter. The first iteration uses the input partitioning, so it is fastest
    when neighbouring nodes are in the same partition.
    """
    contractions = []
    remaining_edges = partitioned_edges = edges
    num_partitions = math.inf
    while num_partitions > 1:
        local_roots_df = _local_roots(
            partitioned_edges, edges_per_task, seed=len(contractions)
        )
        roots_df = materialize(
            local_roots_df.groupBy("node").agg(
                *to_columns("min_by(root, struct(rank, root)) AS root")
            )
        )
        contractions.append(roots_df)
        remaining_edges = materialize(_contract_edges(remaining_edges, roots_df))
        num_partitions = math.ceil(remaining_edges.count() / edges_per_task)
        # Range partitioning co-locates similar ids, which are often neighbours.
        partitioned_edges = remaining_edges.repartitionByRange(
            max(num_partitions, 1), "a", "b"
        )

    # The count above guarantees that the remaining edges fit in a single task.
    labels_df = _local_roots(partitioned_edges, edges_per_task, seed=0)
    for roots_df in reversed(contractions):
        labels_df = materialize(_relabel(roots_df, "root", labels_df))
    return labels_df


def _local_roots(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS a_rank", f"xxhash64(b, {seed}) AS b_rank"
    )
    find_local_roots = partial(recurrences.local_roots, chunk_size=edges_per_task)
    return ranked_edges.mapInArrow(
        find_local_roots, f"node {node_type}, root {node_type}, rank bigint"
    )


def _contract_edges(edges: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace edge endpoints with their roots, then drop self-loops and duplicate edges."""
    root_edges = _relabel(_relabel(edges, "a", roots_df), "b", roots_df).where("a <> b")
    return (
        root_edges.selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
        .distinct()
        .toDF("a", "b")
    )


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root from `labels_df`, leaving unmatched nodes unchanged."""
    joined_df = df.join(
        labels_df.selectExpr(f"node AS {column}", "root AS label").hint("merge"),
        column,
        "left",
    )
    return joined_df.selectExpr(
        f"* EXCEPT ({column}, label)", f"coalesce(label, {column}) AS {column}"
    )
