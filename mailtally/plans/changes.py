"""The mailbox's CDC feed: new, moved, edited and deleted items, possibly out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit, struct

from mailtally.operators.ranking import latest_per_key

# Each stored row records the last change applied to it, and deleted items are kept as tombstones.
# This allows late-arriving, stale changes to be detected and ignored.
CDC_COLUMNS = ("last_change_id", "last_changed_at", "deleted")


def with_default_cdc_columns(df: DataFrame) -> DataFrame:
    """Add the CDC columns with their defaults for rows that have had no changes applied."""
    defaults = lit(None).cast("bigint"), lit(None).cast("timestamp_ntz"), lit(False)
    return df.withColumns(dict(zip(CDC_COLUMNS, defaults, strict=True)))


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return each item's latest change as item fields and CDC columns, breaking ties by highest change ID."""
    cdc_df = (
        changes_df.withColumnsRenamed(
            {"change_id": "last_change_id", "changed_at": "last_changed_at"}
        )
        .withColumn("deleted", col("change_kind") == "delete")
        .drop("change_kind")
    )
    return latest_per_key(cdc_df, ["message_id"], ["last_changed_at", "last_change_id"])


def get_pending_changes(changes_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each item's latest change, unless the target table already reflects it or a newer one."""
    version = struct("last_changed_at", "last_change_id")
    applied_df = target_df.filter("last_change_id IS NOT NULL").select(
        "message_id", version.alias("applied")
    )
    return (
        get_latest_changes(changes_df)
        .join(applied_df, "message_id", "left")
        .filter(isnull("applied") | (version > col("applied")))
        .drop("applied")
    )


def count_folder_movements(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count each folder's items, arrivals and departures across two snapshots of ``message_id`` and ``folder_path``."""
    moves_df = (
        before_df.selectExpr("message_id", "folder_path AS origin")
        .join(
            after_df.selectExpr("message_id", "folder_path AS target"),
            "message_id",
            "full",
        )
        .groupBy("origin", "target")
        .agg(count("*").alias("items"))
    )
    return (
        moves_df.selectExpr(
            "stack(2, origin, items, 0L, target, 0L, items) AS (folder_path, at_start, at_end)",
            "origin IS DISTINCT FROM target AS moved",
        )
        .filter("folder_path IS NOT NULL")
        .groupBy("folder_path")
        .agg(
            expr("sum(at_start) AS items_before"),
            expr("sum(at_end) AS items_after"),
            expr("sum(if(moved, at_end, 0)) AS arrived"),
            expr("sum(if(moved, at_start, 0)) AS departed"),
        )
    )
