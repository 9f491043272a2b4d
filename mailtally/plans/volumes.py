"""Mail volume by area, channel and time. Inputs come from ``threads.enrich``.

Window functions run only after aggregation, over one row per area or per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    lit,
    rank,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from mailtally.functions.clock import iso_weekday
from mailtally.plans.report import final_by_area
from mailtally.plans.threads import AREA_KEYS, THREAD_KEYS, filter_threaded

_AREA_MONTH_KEYS = (*AREA_KEYS, "month")


def _rollup_level() -> Column:
    """Return an aggregate expression that labels the grouping level of a year, area and month rollup."""
    return expr(
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'area' WHEN 3 THEN 'year' ELSE 'total' END AS level"
    )


def reply_rollup(messages: DataFrame) -> DataFrame:
    """Roll up message, thread and reply counts by year, area and month. Thread counts are exact at each level."""
    counts = {
        "emails": F.count("*"),
        "threads": count_distinct("thread_key"),
        "final_replies": count_if("is_final_reply"),
        "direct_replies": expr("count_if(is_final_reply AND is_direct_reply)"),
    }
    totals = messages.rollup(*_AREA_MONTH_KEYS).agg(
        _rollup_level(), *(count.alias(name) for name, count in counts.items())
    )
    return totals.select("level", *_AREA_MONTH_KEYS, *counts)


def build_hll_sketches(messages: DataFrame, precision: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of threads and senders per year, area and month.

    A sketch has ``2 ** precision`` registers; the default uses at most 16 KB with a relative error of about 0.8%.
    """

    def build_sketch(col_name: str) -> Column:
        # Hash values first because the sketch would skip empty strings.
        return hll_sketch_agg(when(isnotnull(col_name), xxhash64(col_name)), precision)

    sketches = build_sketch("thread_key").alias("threads"), build_sketch(
        "sender"
    ).alias("senders")
    return messages.groupBy(*_AREA_MONTH_KEYS).agg(*sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct threads and senders per month, area and year from the output of ``build_hll_sketches``."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("threads", "senders")
    ]
    grouped = sketches.groupingSets(
        [_AREA_MONTH_KEYS, AREA_KEYS, ["archive_year"]], *_AREA_MONTH_KEYS
    )
    return grouped.agg(_rollup_level(), *estimates).select(
        "level", *_AREA_MONTH_KEYS, "threads", "senders"
    )


def area_year_over_year(messages: DataFrame) -> DataFrame:
    """Compute each area's reply count, share, rank and year-over-year growth for every year with replies."""
    counts = final_by_area(messages)
    year_totals = counts.groupBy("archive_year").agg(F.sum("replies").alias("total"))
    replies_by_year = expr(
        "map_from_entries(collect_list(struct(archive_year, replies)))"
    )
    total_by_year = year_totals.agg(
        expr("map_from_entries(collect_list(struct(archive_year, total)))")
    )
    area_year_grid = (
        counts.groupBy("area")
        .agg(replies_by_year.alias("replies_in"))
        .withColumn("total_in", total_by_year.scalar())
        .select("*", explode("total_in").alias("archive_year", "total"))
        .selectExpr(
            *AREA_KEYS,
            "total",
            "coalesce(replies_in[archive_year], 0) AS replies",
            "nvl2(total_in[archive_year - 1], coalesce(replies_in[archive_year - 1], 0), NULL) AS previous",
        )
    )
    return area_year_grid.select(
        *AREA_KEYS,
        "replies",
        expr("replies / total AS share"),
        rank()
        .over(Window.partitionBy("archive_year").orderBy(desc("replies")))
        .alias("place"),
        col("previous").alias("previous_replies"),
        expr("try_divide(replies, previous) - 1 AS growth"),
    )


def ticket_channel_mix(messages: DataFrame) -> DataFrame:
    """Count new threads per month by channel (``crm``, ``request`` or ``none``), with each channel's share."""
    channel = expr(
        "CASE WHEN bool_or(is_crm AND ticket_id IS NOT NULL) THEN 'crm'"
        " WHEN bool_or(ticket_id IS NOT NULL) THEN 'request' ELSE 'none' END AS channel"
    )
    month_total = F.sum("threads").over(Window.partitionBy("archive_year", "month"))
    return (
        filter_threaded(messages)
        .groupBy(*THREAD_KEYS)
        .agg(
            channel,
            expr("month(min(sent_at)) AS month"),
            expr("bool_or(is_final_reply) AS answered"),
        )
        .groupBy("archive_year", "month", "channel")
        .agg(F.count("*").alias("threads"), count_if("answered").alias("answered"))
        .withColumn("share", col("threads") / month_total)
    )


def weekday_hour_load(messages: DataFrame) -> DataFrame:
    """Count messages, questions and final replies for each of the 168 hours of the week."""
    all_hours = messages.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) + 1 AS weekday", "int(id % 24) AS hour"
    )
    return (
        messages.withColumns(
            {"weekday": iso_weekday(col("sent_at")), "hour": hour("sent_at")}
        )
        .unionByName(all_hours, allowMissingColumns=True)
        .groupBy("weekday", "hour")
        .agg(
            F.count("sent_at").alias("emails"),
            count_if("is_question").alias("questions"),
            count_if("is_final_reply").alias("final_replies"),
        )
    )


def area_volume_spikes(
    messages: DataFrame,
    lookback_days: int = 28,
    factor: int = 4,
    min_questions: int = 5,
) -> DataFrame:
    """Find the days on which an area's question count exceeds ``factor`` times its trailing daily mean."""
    questions = col("questions")
    prior_questions = col("prior_questions")
    lookback_window = (
        Window.partitionBy("area")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        messages.filter("is_question")
        .groupBy("area", col("sent_at").cast("date").alias("day"))
        .agg(F.count("*").alias("questions"))
        .withColumn(
            "prior_questions", coalesce(F.sum(questions).over(lookback_window), lit(0))
        )
        .filter(
            (questions >= min_questions)
            & (questions * lookback_days > prior_questions * factor)
        )
        .withColumn("ratio", try_divide(questions * lookback_days, prior_questions))
    )
