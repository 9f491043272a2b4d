"""Queries for the end-to-end extraction pipeline and its individual steps."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from mailtally.jobs import extraction as jobs
from mailtally.plans import extraction, folders
from mailtally.queries import inputs
from mailtally.settings import EXAMPLE_DESK, Settings
from mailtally.sources import message_csv, quarantine
from mailtally.sources.tables import read_table
from mailtally.workspace import new_workspace

# Folders that hold the desk's work in progress.
_DRAFTS, _ON_HOLD = "Drafts", "Hold/Review"


def extract_archive_year(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_DESK,
    year: int = 2024,
) -> DataFrame:
    """Extract one archive year, write it as Parquet and CSV, and return its message table."""
    output_dir = new_workspace(spark, "extraction")
    return jobs.extract_year(spark, data_dir, output_dir, year, settings).accepted.drop(
        "archive_year"
    )


def extract_folder_tree(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_DESK,
    closed_year: int = 2023,
) -> DataFrame:
    """Append two folder subtrees to one CSV dataset and return its valid records.

    The first is the inbox, excluding work in progress and one closed archive; the second is ``Pending``.
    """
    path = f"{new_workspace(spark, 'folder-tree')}/messages"
    closed_archive = f"{settings.archive_prefix}{closed_year}"
    jobs.extract_tree(
        spark,
        data_dir,
        path,
        settings.inbox,
        [_DRAFTS, _ON_HOLD, closed_archive],
        settings,
    )
    jobs.extract_tree(
        spark, data_dir, path, rf"{settings.inbox}\Pending", [_DRAFTS], settings
    )
    records = message_csv.validate_records(
        message_csv.read_fields(spark, path, by_year=False)
    )
    return quarantine.split(records).accepted


def backfill_archives(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Backfill the oldest archive, resume with the rest, and summarize the stored table by year and month."""
    output_dir = new_workspace(spark, "backfill")
    jobs.backfill(spark, data_dir, output_dir, settings, max_years=1)
    jobs.backfill(spark, data_dir, output_dir, settings)
    return extraction.summarize_by_month(
        jobs.read_extracted(spark, output_dir).accepted
    )


def select_archive_folders(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return the folders scanned in each archive with their item counts, excluding work in progress."""
    scan_settings = replace(
        settings, excluded_folders=(*settings.excluded_folders, _DRAFTS, _ON_HOLD)
    )
    selected = folders.select_archives(
        read_table(spark, data_dir, "mail_folders"), scan_settings
    )
    return folders.with_item_counts(selected, inputs.items(spark, data_dir))


def screen_items(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return each item's reason for exclusion from extraction, if any. Malformed items are also quarantined."""
    well_formed, malformed = jobs.screen(
        spark, data_dir, new_workspace(spark, "screening"), settings
    )
    return well_formed.union(malformed.select("message_id", "reason"))


def resolve_senders(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Resolve each item's sender against the address book and report which rule matched."""
    resolved = inputs.address_book(spark, data_dir, settings).with_sender(
        inputs.items(spark, data_dir)
    )
    return resolved.select("message_id", "sender", "resolved_by")


def resolve_recipients(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Resolve each item's recipients to the string used to group follow-ups, and count the unresolved ones."""
    resolved = inputs.address_book(spark, data_dir, settings).with_parties(
        inputs.items(spark, data_dir)
    )
    return resolved.select("message_id", "recipients", "unresolved")


def parse_subjects(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Parse each subject into cleaned text and a ticket ID, flagging malformed ticket markers."""
    parsed = extraction.with_ticket(
        inputs.items(spark, data_dir).filter("subject IS NOT NULL"), settings
    )
    return parsed.selectExpr(
        "message_id", "subject_stem AS subject", "ticket_id", "is_crm", "malformed"
    )


def classify_items(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return each mail item's timestamp, month, path and area, with its final reply, direct reply and media flags."""
    mail_items = extraction.filter_mail_items(inputs.items(spark, data_dir), settings)
    resolved = inputs.address_book(spark, data_dir, settings).with_sender(mail_items)
    return extraction.with_classification(resolved, settings).select(
        "message_id",
        "sent_at",
        "month",
        "full_path",
        "area",
        "is_final_reply",
        "is_direct_reply",
        "is_media",
    )


def extraction_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Count, per folder, the items that reach the report and those dropped at each step."""
    return inputs.create_extractor(spark, data_dir, settings).reconcile(
        inputs.items(spark, data_dir)
    )


def folder_inventory(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return the folder tree with item counts for each folder and its subtree."""
    return folders.build_folder_inventory(
        read_table(spark, data_dir, "mail_folders"),
        inputs.items(spark, data_dir),
        settings,
    )
