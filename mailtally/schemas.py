"""Declared schemas for all tables. Timestamps are wall-clock times without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ITEM_FIELDS = {
    "folder_path": _TEXT,
    "item_class": _INT,
    "sent_on": _TIME,
    "subject": _TEXT,
    "body": _TEXT,
    "sender_address": _TEXT,
    "recipient_addresses": ArrayType(_TEXT),
    "to_text": _TEXT,
    "cc_text": _TEXT,
    "conversation_id": _TEXT,
}

_MESSAGE_FIELDS = {
    "sent_at": _TIME,
    "ticket_id": _TEXT,
    "subject": _TEXT,
    "sender": _TEXT,
    "recipients": _TEXT,
    "body": _TEXT,
    "cc": _TEXT,
    "full_path": _TEXT,
    "conversation_id": _TEXT,
    "is_final_reply": _FLAG,
    "is_direct_reply": _FLAG,
    "is_media": _FLAG,
    "is_crm": _FLAG,
    "month": _INT,
}

ITEM_SCHEMA = _schema(message_id=_LONG, **_ITEM_FIELDS)
MESSAGE_SCHEMA = _schema(**_MESSAGE_FIELDS)

TABLE_SCHEMAS = {
    "raw_messages": _schema(message_id=_LONG, **_ITEM_FIELDS, filed_at=_TIME),
    "mail_folders": _schema(folder_path=_TEXT),
    "address_book": _schema(address=_TEXT, kind=_TEXT, smtp=_TEXT),
    "item_changes": _schema(
        change_id=_LONG,
        message_id=_LONG,
        change_kind=_TEXT,
        changed_at=_TIME,
        **_ITEM_FIELDS
    ),
    "item_json": _schema(line_id=_LONG, file_name=_TEXT, line_text=_TEXT),
    "message_log": _schema(**_MESSAGE_FIELDS, archive_year=_INT),
    "csv_exports": _schema(file_name=_TEXT, archive_year=_INT, content=_TEXT),
}
