"""Service metrics: response times, open questions, backlog and handoffs. Inputs come from ``enrich``.

Thread sizes can be heavily skewed: one thread, such as a web form's, can hold a large share of all mail. To avoid
sorting or collecting a whole thread in one task, plans pre-aggregate by day or week and then merge the results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    flatten,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from mailtally.functions.clock import DAY, seconds_between
from mailtally.functions.durations import weekend_adjusted
from mailtally.operators.timeline import week_index, with_adjacent_values
from mailtally.plans.threads import (
    AREA_KEYS,
    AREA_THREAD_KEYS,
    THREAD_KEYS,
    spans,
    filter_threaded,
)


def filter_questions_and_replies(messages: DataFrame) -> DataFrame:
    """Keep only external questions and final replies that belong to a thread."""
    return filter_threaded(messages).filter("is_question OR is_final_reply")


def find_first_answers(messages: DataFrame) -> DataFrame:
    """Find each thread's earliest question (``asked_at``) and first final reply at or after it (``answered_at``).

    Each day has only two candidate answers: its first reply, and the first at or after its first question.
    This bounds aggregation state to one timestamp per second for a day, and two per day for a thread.
    """
    sent_at = col("sent_at")
    answered_at = expr(
        "array_min(filter(replies, replied_at -> replied_at >= asked_at))"
    )
    daily_activity = (
        filter_questions_and_replies(messages)
        .groupBy(*THREAD_KEYS, sent_at.cast("date").alias("day"))
        .agg(
            F.min(when(col("is_question"), sent_at)).alias("asked_at"),
            collect_set(when(col("is_final_reply"), sent_at)).alias("replies"),
        )
    )
    candidates = flatten(collect_list(array(array_min("replies"), answered_at)))
    return (
        daily_activity.groupBy(*THREAD_KEYS)
        .agg(F.min("asked_at").alias("asked_at"), candidates.alias("replies"))
        .filter("asked_at IS NOT NULL")
        .select(*THREAD_KEYS, "asked_at", answered_at.alias("answered_at"))
    )


def compute_first_response_times(messages: DataFrame) -> DataFrame:
    """Return ``find_first_answers`` with the weekend-adjusted wait time, which is null for unanswered threads."""
    wait_seconds = weekend_adjusted(col("asked_at"), col("answered_at"))
    return find_first_answers(messages).withColumn("wait_s", wait_seconds)


def summarize_reply_waits(messages: DataFrame) -> DataFrame:
    """Match each question to its thread's next final reply and aggregate wait times by area and month."""
    events = (
        filter_questions_and_replies(messages)
        .groupBy(*THREAD_KEYS, "sent_at", "is_final_reply", "area", "month")
        .count()
    )
    reply_time = when(col("is_final_reply"), col("sent_at"))
    # Replies sort after questions with the same timestamp, so they count as answers to those questions.
    matched = with_adjacent_values(
        events,
        THREAD_KEYS,
        ["sent_at", "is_final_reply"],
        reply_time,
        following="replied_at",
    )
    return (
        matched.filter("NOT is_final_reply")
        .withColumn("wait_s", seconds_between(col("sent_at"), col("replied_at")))
        .groupBy(*AREA_KEYS, "month")
        .agg(
            expr("sum(count) AS questions"),
            expr("sum(if(wait_s IS NOT NULL, count, 0)) AS answered"),
            expr(f"sum(if(wait_s <= {DAY}, count, 0)) AS within_day"),
            expr("sum(count * double(wait_s)) AS total_wait_s"),
        )
        .withColumn("mean_wait_s", try_divide("total_wait_s", "answered"))
        .drop("total_wait_s")
    )


def find_unanswered_threads(messages: DataFrame) -> DataFrame:
    """Find threads, across archive years, with questions that have no subsequent final reply."""

    def merge_periods(periods: DataFrame, *keys: str) -> DataFrame:
        """Merge time periods by ``keys``. A reply in a later period closes all open questions in earlier ones."""
        last_reply = F.max("replied_at").over(Window.partitionBy(*keys))
        is_open = expr(
            "open_questions > 0 AND (replied_at IS NULL OR waiting_since > replied_at)"
        )

        def null_unless_open(name: str) -> Column:
            return when(is_open, col(name))

        return (
            periods.withColumn("replied_at", last_reply)
            .groupBy(*keys)
            .agg(
                F.max("replied_at").alias("replied_at"),
                F.sum(null_unless_open("open_questions")).alias("open_questions"),
                F.min(null_unless_open("waiting_since")).alias("waiting_since"),
                F.max(null_unless_open("latest")).alias("latest"),
            )
        )

    events = (
        filter_questions_and_replies(messages)
        .groupBy("thread_key", "sent_at", "area")
        .agg(
            count_if("is_question").alias("open_questions"),
            bool_or("is_final_reply").alias("replied"),
        )
        .withColumns(
            {
                "week": week_index(col("sent_at")),
                "replied_at": when(col("replied"), col("sent_at")),
                "waiting_since": col("sent_at"),
                "latest": struct("sent_at", "area"),
            }
        )
    )
    thread_summaries = merge_periods(
        merge_periods(events, "thread_key", "week"), "thread_key"
    )
    return thread_summaries.filter("open_questions > 0").select(
        "thread_key",
        "latest.area",
        "open_questions",
        "waiting_since",
        isnotnull("replied_at").alias("reopened"),
    )


def daily_backlog(messages: DataFrame) -> DataFrame:
    """Count threads opened, closed and still open per area and calendar day, including days with no activity."""
    changes = (
        spans(filter_threaded(messages), AREA_THREAD_KEYS)
        .selectExpr(
            "area",
            "stack(2, date(first_at), 1, 0, date(last_at), 0, 1) AS (day, opened, closed)",
        )
        .groupBy("area", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    # Each area has at most one row per day here. Its backlog is forward-filled over the gap until the next row.
    area_window = Window.partitionBy("area").orderBy("day")
    gap_days = coalesce(datediff(lead("day").over(area_window), "day") - 1, lit(0))
    return (
        changes.withColumns(
            {
                "backlog": expr("sum(opened - closed)").over(area_window),
                "quiet": gap_days,
            }
        )
        .withColumn("step", explode(sequence(lit(0), "quiet")))
        .selectExpr(
            "area",
            "date_add(day, step) AS day",
            "if(step = 0, opened, 0) AS opened",
            "if(step = 0, closed, 0) AS closed",
            "backlog",
        )
    )


def area_handoffs(messages: DataFrame) -> DataFrame:
    """Count area changes between consecutive messages in a thread and compute the mean gap between those messages."""
    events = (
        filter_threaded(messages).select(*THREAD_KEYS, "sent_at", "area").distinct()
    )
    sort_columns = ["sent_at", "area"]
    return (
        with_adjacent_values(
            events, THREAD_KEYS, sort_columns, struct(*sort_columns), previous="earlier"
        )
        .filter("earlier.area != area")
        .groupBy(
            "archive_year",
            col("earlier.area").alias("from_area"),
            col("area").alias("to_area"),
        )
        .agg(
            count("*").alias("handoffs"),
            count_distinct("thread_key").alias("threads"),
            avg(seconds_between(col("earlier.sent_at"), col("sent_at"))).alias(
                "mean_gap_s"
            ),
        )
    )
