"""Write valid rows and quarantine invalid ones in a single pass over the input.

A *validated* DataFrame has the data columns plus a ``rejected`` struct, which is null for valid rows and
holds the rejection reason and original content for invalid ones. It is written as one Parquet dataset
partitioned by ``status``, so the input is read once and both partitions are committed by the same job.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StringType, StructType

from mailtally.sources.partitions import read_partitions, overwrite_partitions

_ACCEPTED, _REJECTED = "accepted", "rejected"


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validated DataFrame."""

    accepted: DataFrame
    rejected: DataFrame


def build_rejected_column(reason: Column, *source_columns: Column | str) -> Column:
    """Build the ``rejected`` struct column. ``reason`` must be null for valid rows."""
    return when(
        reason.isNotNull(), struct(reason.alias("reason"), *source_columns)
    ).alias(_REJECTED)


def with_status(validated_df: DataFrame) -> DataFrame:
    """Add the ``status`` partition column to a validated DataFrame."""
    return validated_df.withColumn(
        "status", when(col(_REJECTED).isNull(), _ACCEPTED).otherwise(_REJECTED)
    )


def split(validated_df: DataFrame) -> ValidationResult:
    """Split into accepted and rejected rows. Rejected rows keep their ``archive_year`` column, if present."""
    df = validated_df if "status" in validated_df.columns else with_status(validated_df)
    year_columns = [name for name in df.columns if name == "archive_year"]
    return ValidationResult(
        accepted=df.filter(col("status") == _ACCEPTED).drop("status", _REJECTED),
        rejected=df.filter(col("status") == _REJECTED).select(
            *year_columns, f"{_REJECTED}.*"
        ),
    )


def store(
    validated_df: DataFrame, path: str, **partition_values: Iterable
) -> ValidationResult:
    """Overwrite both ``path/status=...`` partitions and return the full stored dataset.

    Keyword arguments such as ``archive_year=[2024]`` define subpartitions, and only those are overwritten.
    """
    overwrite_partitions(
        with_status(validated_df),
        path,
        {"status": [_ACCEPTED, _REJECTED], **partition_values},
    )
    return read_validated(validated_df.sparkSession, path, validated_df.schema)


def read_validated(
    spark: SparkSession, path: str, schema: StructType
) -> ValidationResult:
    """Read a stored validated DataFrame using its original schema. Each result scans only its own partition."""
    return split(
        read_partitions(
            spark, path, StructType(list(schema)).add("status", StringType())
        )
    )
