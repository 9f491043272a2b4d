"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import FIELD_BYTES, CheckpointedFrame, save

# Real node IDs are non-negative; this one is reserved for the virtual node (see ``_build_transitions``).
_VIRTUAL_NODE_ID = -1
_ITERATIONS_PER_CHECKPOINT = 4


def pagerank(
    edges_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``score`` of every ``node`` from ``source``-``target`` edges with a positive ``weight``.

    Scores start uniform and always sum to 1. A dangling node (no outgoing edges) distributes its score to all nodes.
    """
    graph_df = save(edges_df).frame
    nodes = save(
        graph_df.selectExpr(
            "stack(2, source, double(weight), target, 0d) AS (node, weight)"
        )
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"))
        .withColumn("id", monotonically_increasing_id())
    )
    transitions_df = save(_build_transitions(graph_df, nodes)).frame
    score_bytes = (nodes.rows + 1) * 2 * FIELD_BYTES

    # The virtual node sends 1/N to every node, so its edges also provide the initial scores and the teleport term.
    is_virtual_source = col("source") == _VIRTUAL_NODE_ID
    scores_df = transitions_df.filter(is_virtual_source).selectExpr(
        "target AS source", "share AS score"
    )
    contribution = col("share") * (
        damping * col("score") + when(is_virtual_source, 1 - damping).otherwise(0)
    )
    target_node = col("target").alias("source")
    new_score = F.sum(contribution).alias("score")
    with SkewedJoin(transitions_df, "source", ["target"]) as outgoing_edges:
        for iteration in range(1, iterations + 1):
            scores_df = (
                outgoing_edges.join(scores_df, score_bytes)
                .groupBy(target_node)
                .agg(new_score)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores_df = save(scores_df).frame
    return nodes.frame.join(scores_df.withColumnRenamed("source", "id"), "id").select(
        "node", "score"
    )


def _build_transitions(edges_df: DataFrame, nodes: CheckpointedFrame) -> DataFrame:
    """Build the transition probabilities (``share``) between ``source`` and ``target`` IDs, adding a virtual node.

    The virtual node links to every node, and every edge into a dangling node is duplicated into the virtual node.
    It therefore always holds and redistributes the total dangling score, so each iteration needs only one join
    and one sum, with no global aggregation to wait for.
    """

    def encode_node_ids(df: DataFrame, node_col: str, salt_col: str) -> DataFrame:
        joined_df = SkewedJoin(df, node_col, [salt_col]).join(
            nodes.frame.withColumnRenamed("node", node_col), nodes.bytes
        )
        return joined_df.drop(node_col).withColumnRenamed("id", node_col)

    normalized_df = encode_node_ids(edges_df, "source", "target").selectExpr(
        "source", "target", "weight / outflow AS share"
    )
    virtual_edges_df = nodes.frame.select(
        lit(_VIRTUAL_NODE_ID).alias("source"),
        col("id").alias("target"),
        lit(1 / max(nodes.rows, 1)).alias("share"),
        "outflow",
    )
    return (
        encode_node_ids(normalized_df, "target", "source")
        .unionByName(virtual_edges_df)
        .selectExpr(
            "source",
            f"stack(2, target, share, {_VIRTUAL_NODE_ID}L, if(outflow = 0, share, 0)) AS (target, share)",
        )
        # Keep the virtual node's self-loop even at zero weight, so that the node is present in every iteration.
        .filter(f"share > 0 OR source = {_VIRTUAL_NODE_ID}")
        .groupBy("source", "target")
        .agg(F.sum("share").alias("share"))
    )
