"""Queries that update stored tables incrementally instead of rebuilding them."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.jobs.maintenance import ItemStore, MessageStore, TicketRegister
from mailtally.plans.report import list_years
from mailtally.queries import inputs
from mailtally.settings import EXAMPLE_DESK, Settings
from mailtally.sources.tables import read_table
from mailtally.workspace import new_workspace


def merge_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the mailbox items, merge the change feed into them and return the updated table."""
    store = ItemStore(spark, new_workspace(spark, "items"))
    store.load(inputs.read_item_texts(spark, data_dir))
    store.merge(read_table(spark, data_dir, "item_changes"))
    return store.read()


def refresh_extracted_messages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_DESK,
    year: int = 2024,
) -> DataFrame:
    """Store one year's messages, re-extract the changed items and return the updated table."""
    store = MessageStore(
        spark,
        new_workspace(spark, "messages"),
        inputs.create_extractor(spark, data_dir, settings),
        year,
    )
    store.load(inputs.read_item_texts(spark, data_dir))
    store.merge(read_table(spark, data_dir, "item_changes"))
    return store.read().accepted.drop("archive_year")


def upsert_ticket_register(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Upsert each archive year into the ticket register, then reload the latest year, which is still open."""
    message_log = read_table(spark, data_dir, "message_log")
    register = TicketRegister(spark, new_workspace(spark, "tickets"), settings)
    years = list_years(message_log)
    for year in [*years, max(years, default=0)]:
        register.merge_year(message_log, year)
    return register.read()
