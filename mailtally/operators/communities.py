"""Community detection by greedy modularity merging."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from mailtally.operators.components import symmetrize_edges, relabel
from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import CheckpointedFrame, save


def detect_communities(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Assign a community ``label`` to each ``node`` of an undirected (``source``, ``target``, ``weight``) edge list.

    Each node starts in its own community. In each iteration, every community merges into the neighbour with the
    highest modularity gain, but only if that neighbour is larger, which prevents two communities from swapping labels.
    The graph is then contracted to one node per community. Merging stops once an iteration gains at most
    ``tolerance``, and a final refinement pass lets individual nodes move to a better community.

    ``degree`` is the node's weighted degree. With integer weights, the result is independent of edge order.
    """
    graph = save(
        symmetrize_edges(edges, "weight"), total=F.sum("weight").cast("double")
    )
    assignments = _compute_degrees(graph.frame).withColumn("label", col("node"))
    community_edges = graph
    total_weight = graph.observed["total"]
    if not total_weight:
        return assignments

    for iteration in count():
        merges = save(
            _find_merges(community_edges, total_weight), gain=zeroifnull(F.sum("gain"))
        )
        assignments = relabel(assignments, "label", "node", merges)
        if 2 * merges.observed["gain"] / total_weight <= tolerance:
            break
        relabeled_edges = relabel(
            relabel(community_edges.frame, "node", "neighbour", merges),
            "neighbour",
            "node",
            merges,
        )
        community_edges = save(
            relabeled_edges.groupBy("node", "neighbour").agg(
                F.sum("weight").alias("weight")
            ),
            iteration,
        )
    return _refine_communities(graph.frame, save(assignments), total_weight)


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.sum("weight").alias("degree"))


def _find_merges(edges: CheckpointedFrame, total_weight: float) -> DataFrame:
    """Return each ``node`` that merges into a larger neighbour, with its new ``label`` and the modularity ``gain``."""
    degrees = _compute_degrees(edges.frame)
    with_node_degree = SkewedJoin(edges.frame, "node", ["neighbour"]).join(
        degrees, edges.bytes
    )
    with_both_degrees = SkewedJoin(with_node_degree, "neighbour", ["node"]).join(
        degrees.toDF("neighbour", "volume"), edges.bytes
    )
    return (
        with_both_degrees.filter("node != neighbour")
        .groupBy("node", "degree")
        .agg(
            expr(
                f"max(struct(weight - degree / {total_weight}d * volume AS gain, volume, neighbour)) AS best"
            )
        )
        .filter(
            "best.gain > 0 AND (best.volume > degree OR (best.volume = degree AND best.neighbour > node))"
        )
        .selectExpr("node", "best.neighbour AS label", "best.gain")
    )


def _refine_communities(
    edges: DataFrame, assignments: CheckpointedFrame, total_weight: float
) -> DataFrame:
    """Move each node to the neighbouring community that improves modularity most, if any does."""
    volumes = assignments.frame.groupBy("label").agg(F.sum("degree").alias("volume"))
    nodes = save(
        SkewedJoin(assignments.frame, "label", ["node"]).join(
            volumes, assignments.bytes
        )
    )
    node_community_weights = (
        SkewedJoin(edges, "neighbour", ["node"])
        .join(
            nodes.frame.selectExpr(
                "node AS neighbour", "label AS other", "volume AS other_volume"
            ),
            nodes.bytes,
        )
        .groupBy("node", "other", "other_volume")
        .agg(F.sum("weight").alias("pull"))
    )
    current_gain_expr = f"zeroifnull(max(pull) FILTER (WHERE other = label)) - degree / {total_weight}d * (volume - degree)"
    best_move_expr = f"max(struct(pull - degree / {total_weight}d * other_volume AS gain, other)) FILTER (WHERE other != label)"
    return (
        SkewedJoin(node_community_weights, "node", ["other"])
        .join(nodes.frame, nodes.bytes)
        .groupBy("node", "degree", "label", "volume")
        .agg(expr(f"{current_gain_expr} AS staying"), expr(f"{best_move_expr} AS best"))
        .selectExpr(
            "node", "degree", "if(best.gain > staying, best.other, label) AS label"
        )
    )
