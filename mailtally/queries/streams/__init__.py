"""Streaming queries. Each replays a stored table in several micro-batches and returns the final result."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.plans.changes import count_folder_movements
from mailtally.queries import inputs
from mailtally.settings import EXAMPLE_DESK, Settings
from mailtally.sources.tables import read_table
from mailtally.streaming.counts import AreaMonthReplies, HeadlineCounts, HourlyArrivals
from mailtally.streaming.live import LiveTable
from mailtally.streaming.mailbox import ExtractedMessages, ItemFolders
from mailtally.streaming.replay import replay
from mailtally.streaming.threads import OverdueThreads, ThreadDurations
from mailtally.workspace import new_workspace


def stream_extract_messages(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Extract messages from all archives as items arrive, writing each message exactly once."""
    extractor = inputs.create_extractor(spark, data_dir, settings)
    live_table = ExtractedMessages(
        spark, new_workspace(spark, "live-messages"), extractor
    )
    return replay(inputs.read_item_texts(spark, data_dir), "raw_messages", live_table)


def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Count deduplicated messages by hour sent as they are filed, and report those filed late."""
    columns = "item_class", "sent_on", "sender_address", "subject", "filed_at"
    live_table = HourlyArrivals(spark, new_workspace(spark, "live-arrivals"), settings)
    return replay(
        inputs.items(spark, data_dir).select(*columns),
        "raw_messages",
        live_table,
        order_by="filed_at",
    )


def stream_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to track each item's current folder, and return the change in each folder's size."""
    items = inputs.items(spark, data_dir)
    live_table = ItemFolders(spark, new_workspace(spark, "live-folders"))
    live_table.load(items)
    columns = "change_id", "message_id", "change_kind", "changed_at", "folder_path"
    changes = read_table(spark, data_dir, "item_changes").select(*columns)
    return count_folder_movements(items, replay(changes, "item_changes", live_table))


def stream_area_month_replies(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Incrementally count final replies per area and month."""
    return _replay_log(
        data_dir,
        AreaMonthReplies(spark, new_workspace(spark, "live-replies"), settings),
    )


def stream_headline_counts(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Incrementally maintain exact yearly counts of messages, queries and follow-ups."""
    return _replay_log(
        data_dir, HeadlineCounts(spark, new_workspace(spark, "live-counts"), settings)
    )


def stream_thread_durations(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Incrementally maintain a table of thread durations, handling out-of-order messages."""
    return _replay_log(
        data_dir, ThreadDurations(spark, new_workspace(spark, "live-threads"), settings)
    )


def stream_overdue_threads(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Maintain alerts for threads with no final reply 48 hours after their first question."""
    return _replay_log(
        data_dir, OverdueThreads(spark, new_workspace(spark, "live-alerts"), settings)
    )


def _replay_log(data_dir: str, live_table: LiveTable) -> DataFrame:
    message_log = read_table(live_table.spark, data_dir, "message_log")
    return replay(message_log.drop("subject", "body", "cc"), "message_log", live_table)
