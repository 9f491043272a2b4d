"""Jobs that ingest and validate external files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from mailtally.errors import InvalidInput
from mailtally.functions.text import digest
from mailtally.jobs.concurrency import run_concurrently
from mailtally.plans import export_quality
from mailtally.schemas import ITEM_SCHEMA, TABLE_SCHEMAS
from mailtally.session import session_settings
from mailtally.sources import item_json, message_csv, quarantine
from mailtally.sources.files import Location
from mailtally.sources.quarantine import ValidationResult
from mailtally.sources.tables import MAILBOX_TABLES, read_mailbox, read_stored_schema
from mailtally.sources.versioned import VersionedTable

_UNIQUE_KEYS = {
    "raw_messages": "message_id",
    "mail_folders": "folder_path",
    "address_book": "address",
}
_MAX_ERROR_EXAMPLES = 5
_CSV_BYTES_PER_TASK = 64 * 2**20


def load_csv(
    spark: SparkSession, source: str, output: str, year: int | None = None
) -> ValidationResult:
    """Load message CSV files, overwrite their year partitions in ``output/messages`` and return all stored rows.

    Files are read from ``source/archive_year=N``. If ``year`` is given, ``source`` is instead a file or directory
    for that year. Invalid records are quarantined with their file name and a rejection reason.
    """
    raw_df = message_csv.read_fields(spark, source, by_year=year is None)
    if year is None:
        years = message_csv.list_csv_years(spark, source)
        if not years and raw_df.inputFiles():
            raise InvalidInput(
                f"{source} has no archive_year=N folders, so its year must be given"
            )
    else:
        raw_df = raw_df.withColumn("archive_year", lit(year))
        years = [year]

    # Coalesce to avoid small output files: Spark packs only a few dozen small input files into each task.
    num_tasks = max(
        Location(spark, source).total_bytes() // _CSV_BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    validated_df = message_csv.validate_records(raw_df).coalesce(num_tasks)
    return quarantine.store(validated_df, f"{output}/messages", archive_year=years)


def ingest_json(spark: SparkSession, source: str, output: str) -> ValidationResult:
    """Append deduplicated items from the JSON Lines files in ``source`` to ``output/items``; return all stored rows.

    Invalid lines are quarantined with their text, file name and a rejection reason. A row is appended only if its
    content hash (``fingerprint``) is not already stored, so the load is idempotent and can be resumed.
    """
    path = f"{output}/items"
    Location(spark, path).make_folder()
    existing_df = (
        spark.read.schema("fingerprint binary").parquet(path).select("fingerprint")
    )
    with session_settings(spark, item_json.PARSER_CONF):
        validated_df = item_json.validate_lines(item_json.read_lines(spark, source))
        fingerprinted_df = validated_df.withColumn(
            "fingerprint", digest(*ITEM_SCHEMA.names, "rejected")
        )
        new_df = fingerprinted_df.dropDuplicates(["fingerprint"]).join(
            existing_df, "fingerprint", "anti"
        )
        quarantine.with_status(new_df).write.partitionBy("status").mode(
            "append"
        ).parquet(path)
    return quarantine.read_validated(spark, path, validated_df.schema)


def validate_export(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Run data quality checks on a mailbox export, write the results to ``output/validation`` and return them.

    Raises:
        InvalidInput: If a column is missing or has the wrong type, or if a unique key has duplicates.
    """
    mailbox = read_mailbox(spark, source)
    checks = (
        partial(_find_fatal_errors, source, name, table)
        for name, table in zip(MAILBOX_TABLES, mailbox, strict=True)
    )
    errors = [
        error
        for table_errors in run_concurrently(spark, checks)
        for error in table_errors
    ]
    if errors:
        raise InvalidInput("; ".join(errors))

    results_table = VersionedTable(spark, f"{output}/validation", ["check_name"])
    results_table.replace(export_quality.check_export(mailbox))
    return results_table.read()


def _find_fatal_errors(source: str, name: str, table: DataFrame) -> list[str]:
    actual_types = {
        field.name: field.dataType.simpleString()
        for field in read_stored_schema(table.sparkSession, source, name)
    }
    schema_errors = [
        f"{name}.{field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in TABLE_SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if schema_errors:
        return schema_errors

    key = _UNIQUE_KEYS[name]
    duplicates = (
        export_quality.find_duplicate_keys(table, key)
        .orderBy(desc("count"), key)
        .take(_MAX_ERROR_EXAMPLES)
    )
    return [
        f"{name}.{key} must be unique but {value!r} occurs {count} times"
        for value, count in duplicates
    ]
