"""Service-level queries: response times, backlog and handoffs."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.plans import service
from mailtally.queries import inputs
from mailtally.settings import EXAMPLE_DESK, Settings


def first_response_times(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Compute the time from each thread's first external question to a final reply."""
    return service.compute_first_response_times(
        inputs.messages(spark, data_dir, settings)
    )


def reply_waits(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Summarize reply wait times by area and month for all external questions, including follow-ups."""
    return service.summarize_reply_waits(inputs.messages(spark, data_dir, settings))


def unanswered_threads(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Find the threads with an external question that is still awaiting a reply."""
    return service.find_unanswered_threads(inputs.messages(spark, data_dir, settings))


def daily_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Count the threads opened, closed and still open per area and day."""
    return service.daily_backlog(inputs.messages(spark, data_dir, settings))


def area_handoffs(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Compute the frequency and duration of thread handoffs between areas."""
    return service.area_handoffs(inputs.messages(spark, data_dir, settings))
