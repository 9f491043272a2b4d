"""Streaming jobs for mailbox items and their change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from mailtally.plans.changes import get_latest_changes
from mailtally.plans.extraction import EXTRACTED_SCHEMA, Extractor
from mailtally.schemas import ITEM_SCHEMA
from mailtally.sources import quarantine
from mailtally.sources.quarantine import ValidationResult
from mailtally.sources.versioned import VersionedTable
from mailtally.streaming.live import LiveTable


class ExtractedMessages(LiveTable):
    """The message table for all archives, built statelessly from a stream of items.

    The table is partitioned by status and year. Each micro-batch is committed as one version, so it is
    applied exactly once and compacted later.
    """

    def __init__(self, spark: SparkSession, path: str, extractor: Extractor):
        super().__init__(spark, path)
        schema = StructType(
            [field for field in EXTRACTED_SCHEMA if field.name != "archive_year"]
        )
        schema.add("status", StringType()).add(EXTRACTED_SCHEMA["archive_year"])
        self.table = VersionedTable(
            spark, f"{path}/messages", [], partition_by=schema.names[-2:], schema=schema
        )
        self._extractor = extractor

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*ITEM_SCHEMA.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            quarantine.with_status(self._extractor.extract_archives(batch_df)), batch_id
        )

    def read(self) -> DataFrame:
        return self.loaded().accepted

    def loaded(self) -> ValidationResult:
        """Return the accepted messages and the quarantined items."""
        return quarantine.split(
            self.table.read().select(*EXTRACTED_SCHEMA.names, "status")
        )


class ItemFolders(LiveTable):
    """Each item's current folder, from an exported snapshot and a change feed.

    The state store holds the latest change for every changed item, including deletes, so an older change
    that arrives out of order cannot overwrite it.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = VersionedTable(spark, f"{path}/item_folders", ["message_id"])

    def load(self, items_df: DataFrame) -> None:
        """Initialize the table from the exported items, unless it already exists. Call this before ``start``."""
        if not self.table.exists():
            self.table.replace(items_df.select("message_id", "folder_path"), version=0)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        changes_df = stream_df.select(
            "message_id", "change_id", "changed_at", "change_kind", "folder_path"
        )
        return get_latest_changes(changes_df).selectExpr(
            "message_id", "if(deleted, NULL, folder_path) AS folder_path"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, version=batch_id + 1)

    def read(self) -> DataFrame:
        return self.table.read().filter("folder_path IS NOT NULL")
