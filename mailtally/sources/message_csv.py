"""Read and write the 14-column message CSV, the interchange format between extraction and reporting.

Files are UTF-8 with a header. Fields are quoted as needed, with embedded quotes doubled. The reader accepts
CRLF or LF record terminators; the writer uses LF. Line breaks inside fields are preserved exactly.
Each file's records are assembled by a single task, so large tables should use many files or Parquet.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, lpad, size, when

from mailtally.functions.clock import format_time, parse_time
from mailtally.functions.text import null_if_missing
from mailtally.sources.csv_records import read_records, split_fields, unquote_field
from mailtally.sources.files import Location
from mailtally.sources.partitions import overwrite_partitions
from mailtally.sources.quarantine import build_rejected_column

# CSV header for each message column, in file order.
HEADERS = {
    "sent_at": "Received Time",
    "ticket_id": "ID",
    "subject": "Subject",
    "sender": "Sender",
    "recipients": "Recipients",
    "body": "Body",
    "cc": "CC",
    "full_path": "Full path",
    "conversation_id": "conversationID",
    "is_final_reply": "is_final_reply",
    "is_direct_reply": "is_direct_reply",
    "is_media": "is_media",
    "is_crm": "is_crm",
    "month": "months",
}
_FLAG_COLUMNS = ("is_final_reply", "is_direct_reply", "is_media", "is_crm")
_NO_TICKET = "NA"
# Keep output files small enough to be read back without a shuffle.
_FILE_SIZE_OPTIONS = {"maxRecordsPerFile": 10_000}

# By default Spark escapes with backslashes, trims spaces and rewrites line breaks inside fields.
CSV_DIALECT = {
    "header": True,
    "multiLine": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def append_csv(messages: DataFrame, path: str) -> None:
    """Append messages to a CSV dataset as new files, creating it with a header if it does not exist."""
    _to_csv_fields(messages).write.options(**CSV_DIALECT, **_FILE_SIZE_OPTIONS).mode(
        "append"
    ).csv(path)


def replace_csv_years(
    messages: DataFrame, path: str, years: Iterable[int] = ()
) -> None:
    """Write messages as CSV partitioned by ``archive_year``, overwriting each affected year's partition."""
    csv_df = _to_csv_fields(messages, "archive_year")
    overwrite_partitions(
        csv_df,
        path,
        {"archive_year": years},
        "csv",
        **CSV_DIALECT,
        **_FILE_SIZE_OPTIONS,
    )


def list_csv_years(spark: SparkSession, path: str) -> list[int]:
    """The years that have an ``archive_year=N`` folder at the path."""
    partitions = (name.partition("=") for name in Location(spark, path).names())
    return [int(year) for column, _, year in partitions if column == "archive_year"]


def read_fields(spark: SparkSession, path: str, by_year: bool = True) -> DataFrame:
    """Read each record as 14 string columns plus ``file_name``, converting empty fields to null.

    ``misshapen`` holds the raw text of any record with the wrong field count. If ``by_year`` is true,
    files are expected in ``archive_year=N`` partitions, and that column is included.
    """
    records = read_records(spark, path)
    year = col("archive_year") if "archive_year" in records.columns else lit(None)
    unquoted_fields = {name: unquote_field(col(name)) for name in HEADERS}
    return (
        records.withColumn("written", split_fields(col("record")))
        .withColumns(
            {name: get("written", index) for index, name in enumerate(HEADERS)}
        )
        .select(
            *(
                when(~col(name).isin("", '""'), value).alias(name)
                for name, value in unquoted_fields.items()
            ),
            when(size("written") != len(HEADERS), col("record")).alias("misshapen"),
            *([year.cast("int").alias("archive_year")] if by_year else []),
            "file_name",
        )
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Cast the output of ``read_fields`` to typed columns and flag invalid records (see ``sources.quarantine``)."""
    typed_columns = {name: col(name) for name in HEADERS}
    typed_columns |= {
        name: null_if_missing(col(name))
        for name in ("ticket_id", "recipients", "conversation_id")
    }
    typed_columns |= {name: col(name) == "True" for name in _FLAG_COLUMNS}
    typed_columns |= {"sent_at": col("_sent_at"), "month": col("month").try_cast("int")}

    flags_are_valid = reduce(
        and_, (col(name).isin("True", "False") for name in _FLAG_COLUMNS)
    )
    reason = (
        when(col("misshapen").isNotNull(), "field_count")
        .when(col("_sent_at").isNull(), "bad_time")
        .when(col("full_path").isNull(), "no_path")
        .when(~_null_to_false(flags_are_valid), "bad_flag")
        .when(
            ~_null_to_false(
                col("month").isin([f"{month:02d}" for month in range(1, 13)])
            ),
            "bad_month",
        )
    )
    return records.withColumn("_sent_at", parse_time(col("sent_at"))).select(
        *(name for name in records.columns if name == "archive_year"),
        *(value.alias(name) for name, value in typed_columns.items()),
        build_rejected_column(reason, "file_name", "misshapen", *HEADERS),
    )


def _to_csv_fields(messages: DataFrame, *partition_columns: str) -> DataFrame:
    fields = {name: col(name) for name in HEADERS}
    fields |= {
        name: when(col(name), "True").otherwise("False") for name in _FLAG_COLUMNS
    }
    fields |= {
        "sent_at": format_time(col("sent_at")),
        "ticket_id": coalesce("ticket_id", lit(_NO_TICKET)),
        "month": lpad(col("month").cast("string"), 2, "0"),
    }
    return messages.select(
        *(value.alias(HEADERS[name]) for name, value in fields.items()),
        *partition_columns,
    )


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
