"""Read JSON Lines exports of mailbox items and validate them strictly against the item schema.

Spark's JSON reader coerces numbers and objects to strings, accepts arrays of objects and ignores trailing
content after a complete value. Lines are therefore parsed as variants, which preserve each field's type.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType, StructField, TimestampNTZType

from mailtally.functions.clock import parse_iso_time
from mailtally.schemas import ITEM_SCHEMA
from mailtally.sources.files import (
    FILE_NAME_PREFIX,
    parse_file_name_label,
    source_file_name,
)
from mailtally.sources.quarantine import build_rejected_column

# Session config required for validation: duplicate keys are allowed, and the last value is used.
PARSER_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_REQUIRED_FIELDS = ("message_id", "folder_path", "item_class", "recipient_addresses")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_name`` and ``line_text`` of every non-blank line."""
    raw_lines = spark.read.text(path, lineSep="\n")
    lines = raw_lines.select(
        parse_file_name_label(col("value"), source_file_name(raw_lines)).alias(
            "file_name"
        ),
        regexp_replace("value", rf"\A{FILE_NAME_PREFIX}[^\t]*\t", "").alias(
            "line_text"
        ),
    )
    return lines.filter(col("line_text").rlike(r"\S"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``schemas.ITEM_SCHEMA`` rows and flag invalid ones (see ``sources.quarantine``)."""
    # Wrap each line in a JSON array with its own hash appended as a sentinel. The sentinel is the
    # second element only if the line is exactly one JSON value.
    sentinel = F.hex(xxhash64("line_text"))
    wrapped_json = try_parse_json(
        concat(lit("["), "line_text", lit(',"'), sentinel, lit('"]'))
    )
    is_single_value = try_variant_get("_json", "$[1]", "string").eqNullSafe(sentinel)

    reason = when(~is_single_value, "not_json")
    for field in ITEM_SCHEMA:
        reason = reason.when(~_matches_field_type(field), f"bad_{field.name}")

    return (
        lines.withColumn("_json", wrapped_json)
        .withColumns({field.name: _value(field) for field in ITEM_SCHEMA})
        .select(
            *ITEM_SCHEMA.names, build_rejected_column(reason, "file_name", "line_text")
        )
    )


def _get_json_field(field: StructField, target_type: str) -> Column:
    return try_variant_get("_json", f"$[0].{field.name}", target_type)


def _value(field: StructField) -> Column:
    """Extract the field as its declared type, or null if it is missing, null or of a different JSON type."""
    if isinstance(field.dataType, TimestampNTZType):
        return parse_iso_time(_get_json_field(field, "string"))
    if isinstance(field.dataType, IntegralType):
        allowed_types = ["BIGINT"]
    elif isinstance(field.dataType, ArrayType):
        allowed_types = ["ARRAY<STRING>", "ARRAY<VOID>"]
    else:
        allowed_types = ["STRING"]
    has_allowed_type = schema_of_variant(_get_json_field(field, "variant")).isin(
        allowed_types
    )
    return when(has_allowed_type, _get_json_field(field, field.dataType.simpleString()))


def _matches_field_type(field: StructField) -> Column:
    has_value = col(field.name).isNotNull()
    if field.name in _REQUIRED_FIELDS:
        return has_value
    raw_value = _get_json_field(field, "variant")
    return has_value | raw_value.isNull() | is_variant_null(raw_value)
