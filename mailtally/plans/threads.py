"""Message enrichment and thread aggregation, on which all statistics are based."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from mailtally.functions import paths
from mailtally.functions.addresses import is_external_address
from mailtally.functions.clock import HOUR, seconds_between
from mailtally.functions.durations import weekday_count, weekend_adjusted
from mailtally.functions.text import contains_any, null_if_missing
from mailtally.settings import Settings

THREAD_KEYS = ("archive_year", "thread_key")
AREA_KEYS = ("archive_year", "area")
AREA_THREAD_KEYS = (*AREA_KEYS, "thread_key")


def enrich(messages: DataFrame, settings: Settings) -> DataFrame:
    """Clean and enrich a batch or streaming message table for use by downstream plans.

    Spam is dropped, and missing-value tokens in tickets, recipients and conversations become null.
    Added columns:

    - ``thread_key``: the ticket ID, falling back to the conversation ID. It is derived per row, so an opening
      question without a ticket is not in the same thread as its ticketed reply.
    - ``area``: the folder name.
    - ``is_question``: true for messages from external senders that are not final replies.
    - ``counts_for_close_time``: false for folders excluded from the overall time to close.
    """
    is_reported, cleaned_cols, derived_cols = _build_enrichment_exprs(settings)
    return (
        messages.filter(is_reported).withColumns(cleaned_cols).withColumns(derived_cols)
    )


def enrich_with_spam(messages: DataFrame, settings: Settings) -> DataFrame:
    """Like ``enrich``, but keep spam and flag it as ``is_spam``, so that spam-only years are preserved."""
    is_reported, cleaned_cols, derived_cols = _build_enrichment_exprs(settings)
    return messages.withColumns(cleaned_cols).withColumns(
        derived_cols | {"is_spam": ~is_reported}
    )


@cache
def _build_enrichment_exprs(
    settings: Settings,
) -> tuple[Column, dict[str, Column], dict[str, Column]]:
    path = col("full_path")
    cleaned_cols = {
        name: null_if_missing(col(name))
        for name in ("ticket_id", "recipients", "conversation_id")
    }
    is_external = coalesce(is_external_address(col("sender"), settings), lit(False))
    derived_cols = {
        "thread_key": coalesce("ticket_id", "conversation_id"),
        "area": paths.extract_area(path),
        "is_question": ~col("is_final_reply") & is_external,
        "counts_for_close_time": ~contains_any(path, settings.close_time_exclusions),
    }
    return ~paths.is_spam(path, settings), cleaned_cols, derived_cols


def filter_threaded(messages: DataFrame) -> DataFrame:
    """Return the messages that belong to a thread."""
    return messages.filter("thread_key IS NOT NULL")


def spans(messages: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute ``first_at``, ``last_at``, the weekend-adjusted ``duration_s`` and any extra aggregates per group."""
    return (
        messages.groupBy(*keys)
        .agg(
            *aggregates,
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
        )
        .withColumn("duration_s", _span_duration())
    )


@cache
def _span_duration() -> Column:
    return weekend_adjusted(col("first_at"), col("last_at"))


def compute_closing_spans(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the thread spans used for the overall time to close."""
    return spans(
        filter_threaded(messages).filter("counts_for_close_time"),
        THREAD_KEYS,
        *aggregates,
    )


def compute_media_spans(messages: DataFrame) -> DataFrame:
    """Compute thread spans over media (press) messages."""
    return spans(filter_threaded(messages).filter("is_media"), THREAD_KEYS)


def compute_area_spans(messages: DataFrame) -> DataFrame:
    """Compute spans per area and thread, excluding direct replies."""
    return spans(
        filter_threaded(messages).filter("NOT is_direct_reply"), AREA_THREAD_KEYS
    )


def compute_thread_durations(messages: DataFrame) -> DataFrame:
    """Compute each thread's span, elapsed time, weekday count and weekend-adjusted duration."""
    first_at = col("first_at")
    last_at = col("last_at")
    return spans(
        filter_threaded(messages), THREAD_KEYS, count("*").alias("messages")
    ).select(
        *THREAD_KEYS,
        "messages",
        first_at,
        last_at,
        seconds_between(first_at, last_at).alias("elapsed_s"),
        weekday_count(first_at, last_at).alias("weekdays"),
        "duration_s",
        (col("duration_s") / HOUR).alias("duration_hours"),
    )
