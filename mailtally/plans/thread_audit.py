"""Audits of message threading and of the causes of inflated counts. Inputs come from ``enrich``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    year,
)

from mailtally.functions.clock import seconds_since_reference, seconds_between
from mailtally.functions.numbers import div
from mailtally.operators.components import connected_components
from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import save
from mailtally.operators.ranking import top_per_group
from mailtally.operators.timeline import with_adjacent_values
from mailtally.plans.threads import (
    AREA_KEYS,
    AREA_THREAD_KEYS,
    THREAD_KEYS,
    filter_threaded,
)

_SLOTS_PER_BLOCK = 720


def followup_groups(messages: DataFrame) -> DataFrame:
    """Return the (recipients, ticket) pairs with multiple final replies in a year, reported as follow-ups."""
    return (
        messages.filter("is_final_reply AND recipients IS NOT NULL")
        .groupBy("archive_year", "recipients", "ticket_id")
        .agg(
            expr("count(*) - 1 AS followups"),
            expr("min(sent_at) AS first_reply_at"),
            expr("max(sent_at) AS last_reply_at"),
        )
        .filter("followups > 0")
    )


def impute_ticket_ids(messages: DataFrame) -> DataFrame:
    """Impute missing ticket IDs from the ticketed message nearest in time in the same conversation and year.

    Ties are broken by the later message, since a question precedes its ticket, then by the smallest ticket ID.
    """
    conversation_keys = ("archive_year", "conversation_id")
    sent_at = col("sent_at")
    by_timestamp = (
        messages.filter("conversation_id IS NOT NULL")
        .groupBy(*conversation_keys, "sent_at")
        .agg(
            expr("count_if(ticket_id IS NULL) AS messages"),
            F.min("ticket_id").alias("ticket_id"),
        )
    )
    ticket_event = when(isnotnull("ticket_id"), struct("sent_at", "ticket_id"))
    earlier_is_nearer = isnull("later") | (
        sent_at - col("earlier.sent_at") < col("later.sent_at") - sent_at
    )
    nearest = coalesce(ticket_event, when(earlier_is_nearer, col("earlier")), "later")
    return (
        with_adjacent_values(
            by_timestamp,
            conversation_keys,
            ["sent_at"],
            ticket_event,
            previous="earlier",
            following="later",
        )
        .filter("messages > 0")
        .withColumn("nearest", nearest)
        .select(
            *conversation_keys,
            sent_at,
            "messages",
            col("nearest.ticket_id").alias("adopted_ticket_id"),
            seconds_between(sent_at, col("nearest.sent_at")).alias("offset_s"),
        )
    )


def archive_year_spill(messages: DataFrame) -> DataFrame:
    """Count messages by archive year and sent year, along with the threads that span multiple archives."""
    thread_year_counts = messages.groupBy(
        "archive_year", year("sent_at").alias("sent_year"), "thread_key"
    ).agg(
        count("*").alias("messages"), count_if("is_final_reply").alias("final_replies")
    )
    # Window partitions stay small: one row per (archive_year, sent_year), regardless of thread size.
    thread_window = Window.partitionBy("thread_key")
    is_shared = F.min("archive_year").over(thread_window) != F.max("archive_year").over(
        thread_window
    )
    return (
        thread_year_counts.withColumn("is_shared", is_shared)
        .groupBy("archive_year", "sent_year")
        .agg(
            expr("sum(messages) AS messages"),
            expr("sum(final_replies) AS final_replies"),
            expr("count(thread_key) AS threads"),
            expr("count_if(is_shared AND thread_key IS NOT NULL) AS shared_threads"),
        )
    )


def mail_bursts(
    messages: DataFrame, max_gap_s: int = 120, min_messages: int = 10
) -> DataFrame:
    """Find bursts such as reply loops: at least ``min_messages`` in a thread with no gap over ``max_gap_s``.

    Messages are bucketed into slots of ``max_gap_s`` seconds, so a slot always falls within one session. Slots
    are sessionized within blocks of about a day. Only the few sessions that have enough messages or touch a
    block boundary are then merged across blocks. Senders are counted in a second pass over the bursts' slots.
    """

    def to_slot(timestamp_col: str) -> Column:
        return div(seconds_since_reference(col(timestamp_col)), max_gap_s)

    def sessionize(intervals: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("started_at")
        gap_s = seconds_between(lag("ended_at").over(window), col("started_at"))
        session_id = count_if(col("pause_s") > max_gap_s).over(window)
        return (
            intervals.withColumn("pause_s", gap_s)
            .withColumn("run", session_id)
            .groupBy(*keys, "run")
            .agg(*agg_exprs)
        )

    metrics = {
        "started_at": F.min,
        "ended_at": F.max,
        "messages": F.sum,
        "final_replies": F.sum,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in metrics.items()]
    slotted_messages = filter_threaded(messages).withColumn("slot", to_slot("sent_at"))
    slots = slotted_messages.groupBy(*THREAD_KEYS, "slot").agg(
        expr("min(sent_at) AS started_at"),
        expr("max(sent_at) AS ended_at"),
        expr("count(*) AS messages"),
        expr("count_if(is_final_reply) AS final_replies"),
        expr(f"slot div {_SLOTS_PER_BLOCK} AS block"),
    )

    first_slot = to_slot("started_at")
    last_slot = to_slot("ended_at")
    is_burst = col("messages") >= min_messages
    at_boundary = (first_slot % _SLOTS_PER_BLOCK == 0) | (
        (last_slot + 1) % _SLOTS_PER_BLOCK == 0
    )
    bursts = sessionize(
        sessionize(slots, *THREAD_KEYS, "block").filter(is_burst | at_boundary),
        *THREAD_KEYS,
    ).filter(is_burst)

    join_key = struct(*THREAD_KEYS, "slot").alias("thread_slot")
    exploded_bursts = bursts.withColumn(
        "slot", explode(sequence(first_slot, last_slot))
    )
    burst_slots = save(exploded_bursts.select(join_key, *metrics))
    return (
        SkewedJoin(
            slotted_messages.select(join_key, "sender", "sent_at"),
            "thread_slot",
            ["sender", "sent_at"],
        )
        .join(burst_slots.frame, burst_slots.bytes)
        .groupBy("thread_slot.archive_year", "thread_slot.thread_key", *metrics)
        .agg(count_distinct("sender").alias("senders"))
    )


def linked_cases(messages: DataFrame) -> DataFrame:
    """Group tickets and conversations into cases: connected components linked by messages that have both IDs.

    Node IDs are prefixed with ``T:`` for tickets and ``C:`` for conversations. The smallest is the case key.
    """
    edges = save(
        filter_threaded(messages)
        .groupBy(
            expr("'C:' || conversation_id AS source"),
            expr("'T:' || ticket_id AS target"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
        )
    )
    components = connected_components(
        edges.frame.dropna(subset=["source", "target"]), edges.bytes
    )

    # Attribute a message with both IDs to its conversation only, to avoid double counting.
    unpivot_expr = "stack(2, source, messages, target, if(source IS NULL, messages, 0)) AS (node, messages)"
    nodes = (
        edges.frame.selectExpr(unpivot_expr, "first_at", "last_at")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            expr("sum(messages) AS messages"),
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
        )
    )
    return (
        nodes.join(components, "node", "left")
        .groupBy(coalesce("component", "node").alias("case"))
        .agg(
            expr("min(node) AS case_key"),
            expr("count_if(startswith(node, 'T:')) AS tickets"),
            expr("count_if(startswith(node, 'C:')) AS conversations"),
            expr("sum(messages) AS messages"),
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
        )
        .drop("case")
    )


def audit_sample(messages: DataFrame, per_area: int = 5, seed: int = 0) -> DataFrame:
    """Sample answered threads uniformly within each area, including the stratum size as ``population``.

    Threads are ranked by a seeded hash of their key, so the sample does not depend on row order.
    """
    answered = (
        filter_threaded(messages)
        .filter("is_final_reply")
        .select(*AREA_THREAD_KEYS)
        .distinct()
    )
    sample_hash = xxhash64(lit(seed), *AREA_THREAD_KEYS)
    populations = answered.groupBy(*AREA_KEYS).agg(count("*").alias("population"))
    return (
        top_per_group(answered, AREA_KEYS, [sample_hash, "thread_key"], per_area)
        .drop("place")
        .join(populations, list(AREA_KEYS))
    )
