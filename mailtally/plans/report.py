"""The annual report: seven tables per archive year and their underlying metrics.

``messages`` is the result of ``threads.enrich``. ``years`` has one ``archive_year`` per row; tables with a
fixed set of rows include each of these years, even if it has no reportable mail.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from mailtally.functions.clock import HOUR
from mailtally.functions.durations import (
    format_duration,
    duration_text,
    is_valid_duration,
)
from mailtally.functions.numbers import div, floor_mean, percent, format_percent
from mailtally.plans.threads import (
    AREA_KEYS,
    AREA_THREAD_KEYS,
    THREAD_KEYS,
    compute_area_spans,
    compute_closing_spans,
    compute_media_spans,
    spans,
)
from mailtally.settings import Settings

# The report's tables in order, each with the column that identifies its rows within a year.
ROW_KEYS = {
    "general_statistics": "metric",
    "media_histogram": "hours",
    "media_durations": "thread_key",
    "area_workload": "area",
    "direct_by_area": "area",
    "area_month_pivot": "area",
    "direct_by_month": "month",
}

ADDRESSED_REPLY_FILTER = "is_final_reply AND recipients IS NOT NULL"
CRM_REPLY_FILTER = "is_final_reply AND is_crm"
QUERY_METRICS = (
    "emails",
    "distinct_queries",
    "crm_queries",
    "addressed_replies - first_replies AS followups",
)


def select_years(message_table: DataFrame) -> DataFrame:
    """Select the distinct archive years of a message table. Call before ``enrich`` to keep spam-only years."""
    return message_table.select("archive_year").distinct()


def list_years(message_table: DataFrame) -> list[int]:
    """Collect the archive years of a message table in ascending order."""
    return sorted(row.archive_year for row in select_years(message_table).collect())


def create_years_df(spark: SparkSession, years: list[int]) -> DataFrame:
    """Create a ``years`` DataFrame from a list, removing duplicates."""
    years_array = lit(sorted(set(years))).cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        explode(years_array).alias("archive_year")
    )


def headline_counts(messages: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Compute the yearly counts and the direct reply percentage in a single scan.

    Messages without a ticket count as one extra ticket, within which repeat replies to the same recipients are
    follow-ups. ``final_replies`` adds every media thread to the replies, so an answered media thread counts twice.
    If ``years`` is None, ``messages`` must come from ``enrich_with_spam`` and every year in it gets a row.
    """
    # Tickets and media threads share one grouping key column, so a row is duplicated only if its two keys differ.
    ticket_filter = "NOT is_spam AND key <=> ticket_id"
    metrics = {
        "emails": ticket_filter,
        "replies": f"{ticket_filter} AND is_final_reply",
        "direct": f"{ticket_filter} AND is_final_reply AND is_direct_reply",
        "crm_replies": f"{ticket_filter} AND {CRM_REPLY_FILTER}",
        "addressed_replies": f"{ticket_filter} AND {ADDRESSED_REPLY_FILTER}",
        "media_mail": "NOT is_spam AND is_media AND key = thread_key",
    }
    keys_expr = "if(is_media AND NOT thread_key <=> ticket_id, array(ticket_id, thread_key), array(ticket_id))"
    recipients_hash = expr(
        f"if({metrics['addressed_replies']}, unhex(sha2(recipients, 256)), NULL)"
    )
    counts_by_key = (
        (messages if years is None else messages.withColumn("is_spam", lit(False)))
        .selectExpr("*", f"explode({keys_expr}) AS key")
        .groupBy("archive_year", "key", recipients_hash)
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metrics.items()
            )
        )
        .groupBy("archive_year", "key")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            expr("count_if(addressed_replies > 0) AS first_replies"),
        )
    )
    if years is not None:
        counts_by_key = counts_by_key.unionByName(years, allowMissingColumns=True)

    final_replies = expr("replies + media_queries")
    return (
        counts_by_key.groupBy("archive_year")
        .agg(
            *(
                expr(f"zeroifnull(sum({name})) AS {name}")
                for name in [*metrics, "first_replies"]
            ),
            expr("count_if(emails > 0) AS distinct_queries"),
            expr("count_if(crm_replies > 0) AS crm_queries"),
            expr("count_if(media_mail > 0) AS media_queries"),
        )
        .select(
            "archive_year",
            *map(expr, QUERY_METRICS),
            final_replies.alias("final_replies"),
            col("direct").alias("direct_replies"),
            percent(col("direct"), final_replies).alias("direct_pct"),
            "media_queries",
        )
    )


def mean_close_time(
    messages: DataFrame, years: DataFrame | None, settings: Settings
) -> DataFrame:
    """Compute the yearly mean of positive thread durations below the cap, with a formatted label.

    ``years`` may be None, as in ``headline_counts``.
    """
    if years is None:
        eligible_key = expr(
            "if(counts_for_close_time AND NOT is_spam, thread_key, NULL)"
        )
        threads = spans(messages.withColumn("thread_key", eligible_key), THREAD_KEYS)
    else:
        threads = compute_closing_spans(messages).unionByName(
            years, allowMissingColumns=True
        )
    is_valid = isnotnull("thread_key") & is_valid_duration(
        col("duration_s"), settings.close_cap_days
    )
    duration = when(is_valid, col("duration_s"))
    return (
        threads.groupBy("archive_year")
        .agg(count(duration).alias("threads"), floor_mean(duration).alias("mean_s"))
        .withColumn("label", format_duration(col("mean_s")))
    )


def general_statistics(
    messages: DataFrame, years: DataFrame | None, settings: Settings
) -> DataFrame:
    """Return each year's nine headline metrics as strings, one per row. See ``headline_counts`` for ``years``."""
    count_columns = (
        "emails",
        "distinct_queries",
        "crm_queries",
        "followups",
        "final_replies",
        "direct_replies",
    )
    metrics = {name: col(name).cast("string") for name in count_columns} | {
        "direct_pct": format_percent(col("direct_pct")),
        "media_queries": col("media_queries").cast("string"),
        "mean_close_time": col("label"),
    }
    rows = [
        struct(
            lit(position).alias("position"),
            lit(metric).alias("metric"),
            value.alias("value"),
        )
        for position, (metric, value) in enumerate(metrics.items(), start=1)
    ]
    yearly_stats = headline_counts(messages, years).join(
        mean_close_time(messages, years, settings), "archive_year"
    )
    return yearly_stats.select("archive_year", inline(array(*rows)))


def media_durations(messages: DataFrame) -> DataFrame:
    """Return the duration of every media thread, with no duration filter."""
    label = duration_text(col("duration_s"))
    return compute_media_spans(messages).select(
        *THREAD_KEYS, "duration_s", label.alias("duration_text")
    )


def media_histogram(
    durations: DataFrame, years: DataFrame, settings: Settings
) -> DataFrame:
    """Build a histogram of ``media_durations`` in hours, including empty bins.

    Bins are labeled by their lower bound, and only the last includes its upper bound. Zero-duration
    threads and those beyond the last bin are excluded.
    """
    bin_width = settings.histogram_band_hours
    num_bins = settings.histogram_bands
    duration = col("duration_s")
    binned_threads = durations.filter(
        duration.between(1, num_bins * bin_width * HOUR)
    ).select(
        "archive_year",
        least(div(duration, bin_width * HOUR), lit(num_bins - 1)).alias("band"),
        "thread_key",
    )
    all_bins = years.withColumn("band", explode(sequence(lit(0), lit(num_bins - 1))))
    return (
        binned_threads.unionByName(all_bins, allowMissingColumns=True)
        .groupBy("archive_year", (col("band") * bin_width).cast("int").alias("hours"))
        .agg(count("thread_key").alias("queries"))
    )


def area_workload(messages: DataFrame, settings: Settings) -> DataFrame:
    """Compute the assisted reply count and mean thread duration for each area that has both.

    The metrics cover different messages: the mean includes media and unanswered threads, while the count
    includes unthreaded replies. Both come from a single scan, with unthreaded rows in a separate group.
    """
    reply_count = expr("count_if(is_final_reply AND NOT is_media) AS replies")
    duration = col("duration_s")
    is_valid = isnotnull("thread_key") & is_valid_duration(
        duration, settings.area_cap_days
    )
    return (
        spans(messages.filter("NOT is_direct_reply"), AREA_THREAD_KEYS, reply_count)
        .groupBy(*AREA_KEYS)
        .agg(
            F.sum("replies").alias("replies"),
            floor_mean(when(is_valid, duration)).alias("mean_s"),
        )
        .filter("replies > 0 AND mean_s IS NOT NULL")
        .withColumn("label", format_duration(col("mean_s")))
    )


def mean_time_by_area(messages: DataFrame, settings: Settings) -> DataFrame:
    """Compute the mean thread duration per area, including areas with no replies."""
    duration = col("duration_s")
    return (
        compute_area_spans(messages)
        .filter(is_valid_duration(duration, settings.area_cap_days))
        .groupBy(*AREA_KEYS)
        .agg(count("*").alias("threads"), floor_mean(duration).alias("mean_s"))
    )


def final_by_area(messages: DataFrame) -> DataFrame:
    """Count final ``replies`` per area, broken down into ``assisted``, ``direct`` and ``media``.

    Assisted replies are neither direct nor media; a reply can be both direct and media.
    """
    return (
        messages.filter("is_final_reply")
        .groupBy(*AREA_KEYS)
        .agg(
            expr("count(*) AS replies"),
            expr("count_if(NOT is_direct_reply AND NOT is_media) AS assisted"),
            expr("count_if(is_direct_reply) AS direct"),
            expr("count_if(is_media) AS media"),
        )
    )


def to_reply_counts(messages: DataFrame) -> DataFrame:
    """Map each final reply to the ``count_replies_by_area_month`` schema. The next three functions accept either."""
    return messages.filter("is_final_reply").selectExpr(
        *AREA_KEYS,
        "month",
        "1L AS replies",
        "if(is_direct_reply, 1L, 0L) AS direct_replies",
    )


def count_replies_by_area_month(counts: DataFrame) -> DataFrame:
    """Sum final ``replies`` and their ``direct_replies`` subset by year, area and month, omitting empty groups."""
    return counts.groupBy(*AREA_KEYS, "month").agg(
        *(F.sum(name).alias(name) for name in ("replies", "direct_replies"))
    )


def direct_replies(counts: DataFrame, group_key: str) -> DataFrame:
    """Count the desk's unassisted replies by year and ``area`` or ``month``, omitting empty groups."""
    direct_counts = counts.filter("direct_replies > 0")
    return direct_counts.groupBy("archive_year", group_key).agg(
        F.sum("direct_replies").alias("replies")
    )


def area_month_pivot(counts: DataFrame) -> DataFrame:
    """Pivot final reply counts per area into columns ``m01`` to ``m12``. Months with no replies are null."""
    month_columns = [
        expr(f"sum(replies) FILTER (WHERE month = {month}) AS m{month:02d}")
        for month in range(1, 13)
    ]
    return counts.groupBy(*AREA_KEYS).agg(*month_columns)


def build_report(
    messages: DataFrame,
    years: DataFrame,
    settings: Settings,
    share: Callable[[list[DataFrame]], list[DataFrame]] = list,
) -> dict[str, DataFrame]:
    """Build the seven report tables, keyed by name. None of them reads the subject or body columns.

    Five tables derive from two small intermediate DataFrames. These are passed through ``share`` so that a
    caller computing all tables can checkpoint them.
    """
    durations, counts = share(
        [
            media_durations(messages),
            count_replies_by_area_month(to_reply_counts(messages)),
        ]
    )
    return {
        "general_statistics": general_statistics(messages, years, settings),
        "media_histogram": media_histogram(durations, years, settings),
        "media_durations": durations,
        "area_workload": area_workload(messages, settings),
        "direct_by_area": direct_replies(counts, "area"),
        "area_month_pivot": area_month_pivot(counts),
        "direct_by_month": direct_replies(counts, "month"),
    }


def sort_report_table(name: str, table: DataFrame) -> DataFrame:
    """Sort a report table for output by its row key, or by position for the headline metrics.

    Only ``media_durations`` grows with mail volume. The other tables are repartitioned to one file per year.
    """
    sort_columns = "archive_year", (
        "position" if name == "general_statistics" else ROW_KEYS[name]
    )
    if name == "media_durations":
        return table.orderBy(*sort_columns)
    return table.repartition("archive_year").sortWithinPartitions(*sort_columns)


def unpivot_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Unpivot all report tables into one long table of non-null strings, for dashboards and run comparisons."""

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        row_key = ROW_KEYS[name]
        cast_exprs = [
            f"string({column}) AS {column}"
            for column in table.columns
            if column != "archive_year"
        ]
        return (
            table.selectExpr("archive_year", *cast_exprs)
            .unpivot(["archive_year", row_key], None, "column_name", "cell")
            .filter("cell IS NOT NULL")
            .selectExpr(
                "archive_year",
                f"'{name}' AS table_name",
                f"{row_key} AS row_key",
                "column_name",
                "cell",
            )
        )

    return reduce(
        DataFrame.union, (unpivot_table(name, table) for name, table in tables.items())
    )
