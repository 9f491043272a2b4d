"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.plans.address_book import AddressBook
from mailtally.plans.extraction import Extractor
from mailtally.plans.report import select_years
from mailtally.plans.threads import enrich, enrich_with_spam
from mailtally.settings import Settings
from mailtally.sources.tables import read_table, repartition_if_needed


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw mailbox items."""
    return read_table(spark, data_dir, "raw_messages")


def read_item_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``items``, but repartition if needed so that queries processing every body use all cores."""
    return repartition_if_needed(items(spark, data_dir))


def address_book(spark: SparkSession, data_dir: str, settings: Settings) -> AddressBook:
    """Load the address book for lookups."""
    return AddressBook(read_table(spark, data_dir, "address_book"), settings)


def create_extractor(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Extractor:
    """Create an extractor from the mailbox's folders and address book."""
    folders, entries = (
        read_table(spark, data_dir, name) for name in ("mail_folders", "address_book")
    )
    return Extractor(folders, entries, settings)


def messages(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the message log and enrich it for analysis."""
    return enrich(read_table(spark, data_dir, "message_log"), settings)


def read_messages_with_spam(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Like ``messages``, but keep and flag spam so that metrics cover every year without an extra scan."""
    return enrich_with_spam(read_table(spark, data_dir, "message_log"), settings)


def read_message_texts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Like ``messages``, but repartition if needed so that queries processing every body use all cores."""
    return enrich(
        repartition_if_needed(read_table(spark, data_dir, "message_log")), settings
    )


def years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive years in the message log, including spam-only years."""
    return select_years(read_table(spark, data_dir, "message_log"))
