"""Queries on thread durations and on how accurately threads represent support cases."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.plans import handling_times, thread_audit, threads
from mailtally.queries import inputs
from mailtally.settings import EXAMPLE_DESK, Settings


def enrich_messages(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return non-spam messages with their thread key and area, normalizing missing values to null."""
    key_columns = "ticket_id", "conversation_id", "recipients", "thread_key", "area"
    flag_columns = "is_final_reply", "is_direct_reply", "is_media", "is_crm"
    return inputs.messages(spark, data_dir, settings).select(
        "archive_year", "sent_at", "month", *key_columns, *flag_columns
    )


def thread_durations(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return each thread's time span, weekday count and weekend-adjusted duration."""
    return threads.compute_thread_durations(inputs.messages(spark, data_dir, settings))


def duration_band_losses(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Count the threads excluded from each of the report's three averages as instantaneous or too long."""
    return handling_times.duration_band_losses(
        inputs.messages(spark, data_dir, settings), settings
    )


def weekend_rule_gap(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Compare the report's weekend-adjusted durations with the actual time elapsed on weekdays."""
    return handling_times.weekend_rule_gap(inputs.messages(spark, data_dir, settings))


def close_time_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Compute exact median and tail percentiles of handling time per area, uncapped to include slow threads."""
    return handling_times.compute_close_time_percentiles(
        inputs.messages(spark, data_dir, settings)
    )


def approx_close_time_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Estimate the median and tail quantiles of time to close per year, using bounded memory."""
    return handling_times.approx_close_time_quantiles(
        inputs.messages(spark, data_dir, settings)
    )


def slowest_threads(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return the ten longest-running threads per area and year."""
    return handling_times.slowest_threads(inputs.messages(spark, data_dir, settings))


def followup_groups(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return the recipients and tickets that needed more than one final reply."""
    return thread_audit.followup_groups(inputs.messages(spark, data_dir, settings))


def adopt_ticket_ids(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Impute missing ticket IDs from the nearest ticket in the same conversation."""
    return thread_audit.impute_ticket_ids(inputs.messages(spark, data_dir, settings))


def archive_year_spill(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Report messages whose archive year differs from the year sent, and threads counted in multiple reports."""
    return thread_audit.archive_year_spill(inputs.messages(spark, data_dir, settings))


def mail_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Detect message bursts within a thread, such as auto-reply loops, that inflate the counts."""
    return thread_audit.mail_bursts(inputs.messages(spark, data_dir, settings))


def linked_cases(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Group tickets and conversations that share messages into cases."""
    return thread_audit.linked_cases(inputs.messages(spark, data_dir, settings))


def audit_sample(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return a reproducible random sample of five answered threads per area and year for quality checks."""
    return thread_audit.audit_sample(inputs.messages(spark, data_dir, settings))
