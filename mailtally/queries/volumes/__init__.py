"""Queries on message volume by area, channel and time."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.jobs.reporting import store_distinct_sketches
from mailtally.plans import volumes
from mailtally.queries import inputs
from mailtally.settings import EXAMPLE_DESK, Settings
from mailtally.sources.tables import read_table
from mailtally.workspace import new_workspace


def reply_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Count messages, threads and replies by year, area and month, with subtotals and a grand total."""
    return volumes.reply_rollup(inputs.messages(spark, data_dir, settings))


def approx_distinct_queries(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Estimate distinct threads and senders per month, area and year from stored monthly sketches."""
    message_log = read_table(spark, data_dir, "message_log")
    return volumes.estimate_distinct_counts(
        store_distinct_sketches(message_log, new_workspace(spark, "sketches"), settings)
    )


def area_year_over_year(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Compare each area's replies year over year by share, rank and growth."""
    return volumes.area_year_over_year(inputs.messages(spark, data_dir, settings))


def ticket_channel_mix(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Count new threads per month by channel: CRM ticket, request ticket or no ticket."""
    return volumes.ticket_channel_mix(inputs.messages(spark, data_dir, settings))


def weekday_hour_load(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Summarize inbound questions and outbound replies by weekday and hour for shift planning."""
    return volumes.weekday_hour_load(inputs.messages(spark, data_dir, settings))


def area_volume_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Detect days when an area's question volume spiked relative to the preceding four weeks."""
    return volumes.area_volume_spikes(inputs.messages(spark, data_dir, settings))
