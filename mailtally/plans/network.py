"""Graph analysis of mail traffic. Edges run from an item's sender to its recipients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    size,
    transform,
)

from mailtally.functions.numbers import div
from mailtally.operators.communities import detect_communities
from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import save
from mailtally.operators.pagerank import pagerank
from mailtally.operators.reachability import shortest_hops
from mailtally.plans.address_book import AddressBook
from mailtally.plans.extraction import filter_mail_items
from mailtally.settings import Settings

# Edge weights are scaled to integers so that sums, and therefore communities, do not depend on summation order.
_MAIL_WEIGHT_SCALE = 720_720


def build_mail_edges(items: DataFrame, settings: Settings) -> DataFrame:
    """Count emails (``weight``) per lowercased ``source`` and ``target`` address, excluding self-loops."""
    recipients = array_distinct(
        transform("recipient_addresses", lambda address: lower(address))
    )
    return (
        filter_mail_items(items, settings)
        .select(
            lower("sender_address").alias("source"), explode(recipients).alias("target")
        )
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def rank_correspondents(
    items: DataFrame, settings: Settings, iterations: int = 20
) -> DataFrame:
    """Compute each address's PageRank ``score`` in the mail graph."""
    return pagerank(build_mail_edges(items, settings), iterations).withColumnRenamed(
        "node", "address"
    )


def compute_escalation_hops(
    items: DataFrame, address_book: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the hop count and predecessor on the shortest path from the desk to each address."""
    desk_address = lit(settings.desk_address)
    aliases = address_book.filter(col("smtp") == desk_address).select("address")
    start_nodes = aliases.union(
        items.sparkSession.range(1, numPartitions=1).select(desk_address)
    )
    hops = shortest_hops(
        build_mail_edges(items, settings),
        start_nodes.select(lower("address").alias("node")),
    )
    return hops.withColumnRenamed("node", "address")


def build_colleague_edges(
    items: DataFrame, address_book: AddressBook, settings: Settings
) -> DataFrame:
    """Build undirected colleague edges weighted by mail volume. The desk is excluded because it emails everyone.

    Each email's weight is split among the colleagues who receive it, so mass emails create only weak edges.
    """
    participants = filter_mail_items(items, settings).selectExpr(
        "message_id", "concat(array(sender_address), recipient_addresses) AS parties"
    )
    return (
        address_book.colleagues(keep_unnamed=True)
        .translate(participants, "message_id", "parties", "people")
        .selectExpr(
            "people[0] AS writer",
            "array_except(people, array(people[0], NULL)) AS readers",
        )
        .select(
            "writer",
            size("readers").alias("audience"),
            explode("readers").alias("reader"),
        )
        .filter("writer != reader")
        .groupBy(
            least("writer", "reader").alias("source"),
            greatest("writer", "reader").alias("target"),
        )
        .agg(F.sum(div(lit(_MAIL_WEIGHT_SCALE), col("audience"))).alias("weight"))
    )


def detect_correspondent_groups(
    items: DataFrame, address_book: AddressBook, settings: Settings
) -> DataFrame:
    """Group colleagues who exchange mail into informal teams using community detection.

    A ``team`` is named after its member with the highest weighted degree. ``mails`` is the mail volume a
    colleague sends to and receives from other colleagues; ``team_mails`` sums it over all ``team_size`` members.
    """
    members = save(
        detect_communities(build_colleague_edges(items, address_book, settings))
    )
    teams = members.frame.groupBy("label").agg(
        expr("min_by(node, struct(-degree, node)) AS team"),
        expr("count(*) AS team_size"),
        expr(f"sum(degree) / {_MAIL_WEIGHT_SCALE} AS team_mails"),
    )
    return (
        SkewedJoin(members.frame, "label", ["node"])
        .join(teams, 2 * members.bytes)
        .selectExpr(
            "node AS colleague",
            "team",
            "team_size",
            f"degree / {_MAIL_WEIGHT_SCALE} AS mails",
            "team_mails",
        )
    )
