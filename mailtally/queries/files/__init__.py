"""Queries for file ingestion, file export and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.jobs import loading
from mailtally.plans import export_quality
from mailtally.queries import inputs
from mailtally.settings import EXAMPLE_DESK, Settings
from mailtally.sources import message_csv
from mailtally.sources.bundles import unpack_csv_exports, unpack_json_lines
from mailtally.sources.quarantine import ValidationResult
from mailtally.sources.tables import read_table, repartition_if_needed
from mailtally.workspace import new_workspace


def load_message_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported CSV files into a typed table and return it, quarantining invalid records."""
    return _load_csv_exports(spark, data_dir).accepted


def rejected_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by CSV file and reason, to identify the files that need re-exporting."""
    rejects = _load_csv_exports(spark, data_dir).rejected
    return (
        rejects.groupBy("archive_year", "file_name", "reason")
        .count()
        .withColumnRenamed("count", "records")
    )


def export_message_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the message log as one CSV dataset per year and read back the raw fields."""
    path = new_workspace(spark, "csv-export")
    message_csv.replace_csv_years(
        repartition_if_needed(read_table(spark, data_dir, "message_log")), path
    )
    return (
        message_csv.read_fields(spark, path)
        .select("archive_year", *message_csv.HEADERS)
        .fillna("")
    )


def ingest_item_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON Lines export into a typed table and return its items, quarantining invalid lines."""
    output_dir = new_workspace(spark, "json-load")
    unpack_json_lines(read_table(spark, data_dir, "item_json"), f"{output_dir}/files")
    return loading.ingest_json(spark, f"{output_dir}/files", output_dir).accepted


def validate_mailbox_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the items, folders and address book before extraction and count the violations."""
    return loading.validate_export(spark, data_dir, new_workspace(spark, "validation"))


def address_book_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Find the internal addresses that the address book cannot resolve, with affected message counts."""
    entries = read_table(spark, data_dir, "address_book")
    return export_quality.address_book_gaps(
        inputs.items(spark, data_dir), entries, settings
    )


def duplicate_filings(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Find messages filed more than once. These duplicates inflate the report's counts."""
    return export_quality.duplicate_filings(inputs.items(spark, data_dir), settings)


def _load_csv_exports(spark: SparkSession, data_dir: str) -> ValidationResult:
    output_dir = new_workspace(spark, "csv-load")
    unpack_csv_exports(
        read_table(spark, data_dir, "csv_exports"), f"{output_dir}/files"
    )
    return loading.load_csv(spark, f"{output_dir}/files", output_dir)
