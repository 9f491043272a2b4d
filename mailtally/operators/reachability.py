"""Breadth-first search over a directed graph."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import save

_LEVELS_PER_MERGE = 16


def shortest_hops(edges_df: DataFrame, start_nodes_df: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from a start ``node`` along ``source``-``target`` edges, with no depth limit.

    ``hops`` is the shortest path length. ``via`` is the smallest predecessor on a shortest path, and is
    null for start nodes. Each level joins only the frontier, the nodes discovered by the previous level.
    """
    frontier = save(
        start_nodes_df.selectExpr("node", "0 AS hops", "string(NULL) AS via").distinct()
    )
    level_dfs = [frontier.frame]
    with SkewedJoin(
        save(edges_df.select("source", "target")).frame, "source", ["target"]
    ) as outgoing_edges:
        while frontier.rows:
            visited_df = reduce(DataFrame.union, level_dfs)
            if len(level_dfs) >= _LEVELS_PER_MERGE:
                visited_df = save(visited_df.hint("rebalance")).frame
                level_dfs = [visited_df]
            sources_df = frontier.frame.selectExpr("node AS source", "hops + 1 AS hops")
            reached_df = outgoing_edges.join(sources_df, frontier.bytes).selectExpr(
                "target AS node", "hops", "source AS via"
            )
            # Union in the visited nodes with a null ``via``, so one aggregation deduplicates nodes and excludes visited ones.
            frontier = save(
                reached_df.unionByName(
                    visited_df.select("node"), allowMissingColumns=True
                )
                .groupBy("node")
                .agg(
                    F.min("hops").alias("hops"),
                    F.min("via").alias("via"),
                    expr("every(via IS NOT NULL) AS new"),
                )
                .filter("new")
                .drop("new")
            )
            level_dfs.append(frontier.frame)
    return reduce(DataFrame.union, level_dfs)
