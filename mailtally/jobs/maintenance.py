"""Jobs that update stored tables incrementally, writing only changed rows (see ``VersionedTable``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from mailtally.operators.materialize import save
from mailtally.plans import tickets
from mailtally.plans.changes import (
    CDC_COLUMNS,
    get_pending_changes,
    with_default_cdc_columns,
)
from mailtally.plans.extraction import Extractor
from mailtally.plans.threads import enrich
from mailtally.schemas import ITEM_SCHEMA
from mailtally.settings import Settings
from mailtally.sources import quarantine
from mailtally.sources.quarantine import ValidationResult
from mailtally.sources.versioned import VersionedTable


class ItemStore:
    """Mailbox items, loaded from a full export and updated from the change feed."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, ["message_id"])

    def load(self, items: DataFrame) -> None:
        """Overwrite the table with a full export."""
        self.table.replace(with_default_cdc_columns(items.select(*ITEM_SCHEMA.names)))

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes. The result is independent of their order, duplication and batching."""
        self.table.upsert(
            get_pending_changes(changes, self.table.read()).select(
                *ITEM_SCHEMA.names, *CDC_COLUMNS
            )
        )

    def read(self) -> DataFrame:
        """Return the non-deleted items, each with its ``last_change_id``."""
        return (
            self.table.read()
            .filter("NOT deleted")
            .select(*ITEM_SCHEMA.names, "last_change_id")
        )


class MessageStore:
    """Extracted messages for one archive year, updated incrementally by extracting only changed items."""

    def __init__(self, spark: SparkSession, path: str, extractor: Extractor, year: int):
        self.table = VersionedTable(spark, path, ["message_id"])
        self._extractor = extractor
        self._year = year

    def load(self, items: DataFrame) -> None:
        """Overwrite the table with the year's messages extracted from a full export."""
        self.table.replace(
            with_default_cdc_columns(self._extractor.extract_year(items, self._year))
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes. Items that move out of the archive or are no longer mail are soft-deleted."""
        target_df = self.table.read()
        pending_df = save(get_pending_changes(changes, target_df)).frame
        items = pending_df.filter("NOT deleted").dropna(
            subset=["folder_path", "item_class", "recipient_addresses"]
        )
        extracted_df = self._extractor.extract_year(items, self._year)
        updates_df = pending_df.select("message_id", *CDC_COLUMNS).join(
            extracted_df, "message_id", "left"
        )
        self.table.upsert(
            updates_df.withColumn("deleted", isnull("archive_year")).select(
                *target_df.columns
            )
        )

    def read(self) -> ValidationResult:
        """Return the year's messages and its currently malformed items."""
        return quarantine.split(
            self.table.read().filter("NOT deleted").drop(*CDC_COLUMNS)
        )


class TicketRegister:
    """A table with one row per ticket across all loaded archive years."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings):
        self.table = VersionedTable(spark, path, ["ticket_id"])
        self._settings = settings

    def merge_year(self, messages: DataFrame, year: int) -> None:
        """Upsert one year of messages into the register, replacing any earlier load of that year."""
        entries = tickets.build_year_entries(enrich(messages, self._settings), year)
        if self.table.exists():
            entries = tickets.get_changed_entries(self.table.read(), entries, year)
        self.table.upsert(entries)

    def read(self) -> DataFrame:
        """Return the tickets with their aggregated metrics."""
        return tickets.compute_ticket_totals(self.table.read())
