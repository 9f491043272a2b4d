"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import CheckpointedFrame, save


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each undirected ``source``-``target`` edge into one (``node``, ``neighbour``) row per direction."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)", *extra_cols
    )


def relabel(
    df: DataFrame, node_col: str, salt_col: str, labels: CheckpointedFrame
) -> DataFrame:
    """Map ``node_col`` through the ``node``-to-``label`` lookup in ``labels``, leaving unmatched nodes unchanged."""
    lookup_df = labels.frame.select(
        col("node").alias(node_col), col("label").alias("_label")
    )
    joined_df = SkewedJoin(df, node_col, [salt_col]).join(
        lookup_df, labels.bytes, "left"
    )
    return joined_df.withColumn(node_col, coalesce("_label", node_col)).drop("_label")


def connected_components(edges: DataFrame, edge_bytes: int) -> DataFrame:
    """Return the ``component`` of each ``node`` in an undirected edge list, identified by one of its member nodes.

    In each iteration, every node selects its first neighbour in a pseudo-random order, and nodes that resolve to
    the same target are merged. A star contracts in one iteration and a chain shrinks by a constant factor, so the
    iteration count is logarithmic in the longest chain, and each iteration runs on a smaller graph than the last.
    ``edge_bytes`` is an upper bound on the size of the ``source`` and ``target`` columns.
    """
    merge_history: list[CheckpointedFrame] = []
    for iteration in count():
        merge_history.append(save(_find_merge_targets(edges, edge_bytes, iteration)))
        relabeled_edges = relabel(
            relabel(edges, "source", "target", merge_history[-1]),
            "target",
            "source",
            merge_history[-1],
        )
        remaining_edges = save(
            relabeled_edges.filter("source != target")
            .selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            .distinct(),
            iteration,
        )
        if remaining_edges.rows == 0:
            break
        edges = remaining_edges.frame
        edge_bytes = remaining_edges.bytes

    # Propagate labels from the fully contracted graph back to the original nodes.
    labels = merge_history[-1].frame
    for merges in reversed(merge_history[:-1]):
        labels = relabel(merges.frame, "label", "node", save(labels))
    return labels.select("node", col("label").alias("component"))


def _find_merge_targets(edges: DataFrame, edge_bytes: int, iteration: int) -> DataFrame:
    """Return each node's ``label``: its parent or grandparent, whichever has the lower hash in this iteration.

    A node's parent is its neighbour with the lowest hash.
    """

    def sort_key(col_name: str) -> Column:
        return struct(
            xxhash64(lit(iteration), col_name).alias("rank"),
            col(col_name).alias("name"),
        )

    parents = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(sort_key("neighbour"))["name"].alias("pick"))
    )
    grandparents = parents.selectExpr("node AS pick", "pick AS onward")
    return (
        SkewedJoin(parents, "pick", ["node"])
        .join(grandparents, 2 * edge_bytes)
        .select(
            "node", least(sort_key("pick"), sort_key("onward"))["name"].alias("label")
        )
    )
