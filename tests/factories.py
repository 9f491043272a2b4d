"""Factories for small test tables. All people, addresses and emails in the tests are fictional."""

import csv
import io
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from mailtally import EXAMPLE_DESK
from mailtally.plans.threads import enrich
from mailtally.schemas import TABLE_SCHEMAS
from mailtally.sources.message_csv import HEADERS

ARCHIVE_ROOT = EXAMPLE_DESK.archive_root(2024)
at = datetime.fromisoformat


def item(message_id: int, folder: str = "Rates", **overrides: object) -> dict:
    """Build a mailbox item that defaults to a typical question in the 2024 archive."""
    return {
        "message_id": message_id,
        "folder_path": rf"{ARCHIVE_ROOT}\{folder}",
        "item_class": 43,
        "sent_on": at("2024-01-08 09:00"),
        "subject": "Question",
        "body": "Hello",
        "sender_address": "ann@example.net",
        "recipient_addresses": ["desk@example.org"],
        "to_text": "desk@example.org",
        "cc_text": "",
        "conversation_id": f"c{message_id}",
        "filed_at": at("2024-01-08 10:00"),
    } | overrides


def make_change(
    change_id: int,
    message_id: int,
    kind: str,
    changed_at: str,
    folder: str = "Rates",
    **overrides: object,
) -> dict:
    """Build a change feed row."""
    after_image = (
        {"message_id": message_id}
        if kind == "delete"
        else item(message_id, folder, **overrides)
    )
    return after_image | {
        "change_id": change_id,
        "change_kind": kind,
        "changed_at": at(changed_at),
    }


def make_message(
    sent_at: str | datetime, folder: str = "Rates", **overrides: object
) -> dict:
    """Build a message log row that defaults to an external question in the 2024 archive."""
    sent_at = at(sent_at) if isinstance(sent_at, str) else sent_at
    return {
        "sent_at": sent_at,
        "sender": "ann@example.net",
        "full_path": rf"{ARCHIVE_ROOT}\{folder}",
        "is_final_reply": False,
        "is_direct_reply": "Direct Replies" in folder,
        "is_media": "Media" in folder,
        "is_crm": False,
        "month": sent_at.month,
        "archive_year": 2024,
    } | overrides


def folders(*paths: str) -> list[dict]:
    """Build a ``mail_folders`` row for each path."""
    return [{"folder_path": path} for path in paths]


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given export table; missing fields are null."""
    schema = TABLE_SCHEMAS[table_name]
    return spark.createDataFrame(_to_arrow_table(table_name, rows), schema)


def make_enriched_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create an enriched DataFrame from message log rows."""
    return enrich(frame(spark, "message_log", rows), EXAMPLE_DESK)


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write every export table as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def make_csv_text(
    records: list[list], line_terminator: str = "\r\n", **dialect: object
) -> str:
    """Serialize message records, with a header row, using Python's ``csv`` writer."""
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator, **dialect).writerows(
        [HEADERS.values(), *records]
    )
    return buffer.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples; nulls sort first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))
