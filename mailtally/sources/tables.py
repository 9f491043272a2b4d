"""Read tables from an export directory, stored as ``<name>.parquet``, ``<name>.orc`` or ``<name>.json``.

The output directory of a job that writes messages or items can also be read as an export.
"""

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from mailtally.schemas import TABLE_SCHEMAS
from mailtally.sources.files import Location

MAILBOX_TABLES = ("raw_messages", "mail_folders", "address_book")
_FORMATS = ("parquet", "orc", "json")
_SMALL_TABLE_BYTES = 8 * 2**20
_JOB_OUTPUT_PATHS = {
    "message_log": "messages/status=accepted",
    "raw_messages": "items/status=accepted",
}


class Mailbox(NamedTuple):
    """An exported mailbox: its items, its folder list and the organisation's address book."""

    items: DataFrame
    folders: DataFrame
    address_book: DataFrame


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a table with its schema from ``schemas.TABLE_SCHEMAS``, failing on JSON that does not match it."""
    path, fmt = _locate_table(spark, source_dir, table_name)
    return (
        spark.read.schema(TABLE_SCHEMAS[table_name])
        .format(fmt)
        .option("mode", "FAILFAST")
        .load(path)
    )


def read_mailbox(spark: SparkSession, source_dir: str) -> Mailbox:
    """Read the three tables required for extraction."""
    return Mailbox(
        *(read_table(spark, source_dir, table_name) for table_name in MAILBOX_TABLES)
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a newly read table if its file layout would leave most cores idle.

    Export tools often write a single file with one row group, which only one task can read. Call this before
    expensive per-row work. Tables that are small or already have enough input splits are returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if (
        2 * len(files) >= parallelism
        or sum(Location(spark, unquote(file)).total_bytes() for file in files)
        < _SMALL_TABLE_BYTES
    ):
        return df
    num_nonempty_partitions = df.select(spark_partition_id()).distinct().count()
    return (
        df
        if 2 * num_nonempty_partitions >= parallelism
        else df.repartition(parallelism)
    )


def read_stored_schema(
    spark: SparkSession, source_dir: str, table_name: str
) -> StructType:
    """Return the schema embedded in a table's files, or the declared schema for JSON, which embeds none."""
    path, fmt = _locate_table(spark, source_dir, table_name)
    return (
        TABLE_SCHEMAS[table_name]
        if fmt == "json"
        else spark.read.format(fmt).load(path).schema
    )


def stream_table(
    spark: SparkSession, source_dir: str, table_name: str, fmt: str = "parquet"
) -> DataFrame:
    """Stream a table's files from a directory and its subdirectories, regardless of file age."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).format(fmt)
    return reader.options(recursiveFileLookup=True, maxFileAge="36500d").load(
        source_dir
    )


def _locate_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> tuple[str, str]:
    candidates = [(f"{source_dir}/{table_name}.{fmt}", fmt) for fmt in _FORMATS]
    if table_name in _JOB_OUTPUT_PATHS:
        candidates.append((f"{source_dir}/{_JOB_OUTPUT_PATHS[table_name]}", "parquet"))
    for path, fmt in candidates:
        if Location(spark, path).exists():
            return path, fmt
    raise FileNotFoundError(
        f"{source_dir} has no table {table_name} in any of the formats {', '.join(_FORMATS)}."
    )
