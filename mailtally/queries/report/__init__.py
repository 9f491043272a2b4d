"""Queries for the annual report: publishing jobs, individual tables and the underlying metrics."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.jobs import reporting
from mailtally.plans import handling_times, report
from mailtally.queries import inputs
from mailtally.settings import EXAMPLE_DESK, Settings
from mailtally.sources.bundles import unpack_csv_exports
from mailtally.sources.tables import read_table
from mailtally.workspace import new_workspace


def mailbox_to_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_DESK,
    year: int = 2024,
) -> DataFrame:
    """Extract one archive year, publish its seven tables and return them unpivoted."""
    output_dir = new_workspace(spark, "report")
    return report.unpivot_report(
        reporting.mailbox_to_report(spark, data_dir, output_dir, year, settings)
    )


def csv_to_report(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Load the exported CSV files, publish every year's seven tables and return them unpivoted."""
    output_dir = new_workspace(spark, "report")
    unpack_csv_exports(
        read_table(spark, data_dir, "csv_exports"), f"{output_dir}/files"
    )
    return report.unpivot_report(
        reporting.csv_to_report(spark, f"{output_dir}/files", output_dir, settings)
    )


def publish_report_tables(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_DESK,
    revised_year: int = 2020,
) -> DataFrame:
    """Publish all years of the message log, republish ``revised_year`` and return the tables unpivoted."""
    output_dir = new_workspace(spark, "report")
    message_log = read_table(spark, data_dir, "message_log")
    years = report.list_years(message_log)
    tables = reporting.publish_report(message_log, output_dir, settings, years)
    if revised_year in years:
        tables = reporting.publish_report(
            message_log, output_dir, settings, [revised_year]
        )
    return report.unpivot_report(tables)


def general_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Build the report table of nine labelled headline metrics per year."""
    return report.general_statistics(
        inputs.read_messages_with_spam(spark, data_dir, settings), None, settings
    )


def media_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Build the report table of media query counts per two-hour response time bucket."""
    durations = report.media_durations(inputs.messages(spark, data_dir, settings))
    return report.media_histogram(durations, inputs.years(spark, data_dir), settings)


def media_durations(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Build the report table of weekend-adjusted durations per media thread."""
    return report.media_durations(inputs.messages(spark, data_dir, settings))


def area_workload(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Build the report table of assisted reply counts and handling time per area."""
    return report.area_workload(inputs.messages(spark, data_dir, settings), settings)


def direct_by_area(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Build the report table of direct (unassisted) replies per area."""
    return report.direct_replies(
        report.to_reply_counts(inputs.messages(spark, data_dir, settings)), "area"
    )


def area_month_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Build the report table of final replies per area, pivoted by month."""
    return report.area_month_pivot(
        report.to_reply_counts(inputs.messages(spark, data_dir, settings))
    )


def direct_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Build the report table of direct (unassisted) replies per month."""
    return report.direct_replies(
        report.to_reply_counts(inputs.messages(spark, data_dir, settings)), "month"
    )


def headline_counts(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return yearly counts of messages, queries, follow-ups and replies as numeric columns."""
    return report.headline_counts(
        inputs.read_messages_with_spam(spark, data_dir, settings)
    )


def mean_close_time(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Compute the mean weekend-adjusted time to close a query, per year."""
    return report.mean_close_time(
        inputs.read_messages_with_spam(spark, data_dir, settings), None, settings
    )


def media_summary(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Compute the mean, spread and exact quartiles of media query durations, per year."""
    messages = inputs.messages(spark, data_dir, settings)
    return handling_times.summarize_media_durations(
        messages, inputs.years(spark, data_dir), settings
    )


def final_by_area(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Count final replies per area, broken down into assisted, direct and media."""
    return report.final_by_area(inputs.messages(spark, data_dir, settings))


def mean_time_by_area(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Compute mean handling time per area, including areas with no replies, which the workload table omits."""
    return report.mean_time_by_area(
        inputs.messages(spark, data_dir, settings), settings
    )


def area_month_counts(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Count final and direct replies per area and month. This is the pivot's data in long format for charting."""
    return report.count_replies_by_area_month(
        report.to_reply_counts(inputs.messages(spark, data_dir, settings))
    )
