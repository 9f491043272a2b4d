"""Data quality checks on a mailbox export, before extraction."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    lower,
    size,
    when,
    zeroifnull,
)

from mailtally.functions import paths
from mailtally.functions.text import digest, null_if_missing
from mailtally.plans.extraction import filter_mail_items
from mailtally.settings import Settings
from mailtally.sources.tables import Mailbox

# A mailbox's root path, such as \\name, splits into this many segments and has no parent folder.
_MAILBOX_SEGMENTS = 3


def check_export(mailbox: Mailbox) -> DataFrame:
    """Return one row per check, with counts of rows ``checked`` and ``violations``. Items are scanned only once."""
    folders_df = mailbox.folders.withColumn("listed", lit(True))
    nullable_fields = ("sent_on", "subject", "body", "sender_address", "to_text")
    item_violations = {f"null_{name}": isnull(name) for name in nullable_fields} | {
        "no_recipients": F.expr("size(recipient_addresses) = 0"),
        "null_recipient": F.expr(
            "exists(recipient_addresses, address -> address IS NULL)"
        ),
        "missing_conversation": null_if_missing(col("conversation_id")).isNull(),
        "sent_after_filed": F.expr("sent_on > filed_at"),
    }
    folder_counts_df = mailbox.items.groupBy("folder_path").agg(
        count("*").alias("items"),
        *(
            count_if(condition).alias(name)
            for name, condition in item_violations.items()
        ),
    )
    item_checks_df = _count_violations(
        folder_counts_df.join(folders_df, "folder_path", "left"),
        F.sum("items"),
        unlisted_folder=F.expr("sum(items) FILTER (WHERE listed IS NULL)"),
        **{name: F.sum(name) for name in item_violations},
    )

    address_book_checks_df = _count_violations(
        mailbox.address_book,
        count("*"),
        empty_smtp=F.expr("count_if(smtp = '')"),
        unknown_kind=F.expr("count_if(kind NOT IN ('user', 'list'))"),
    )

    path = col("folder_path")
    parent_path = when(
        size(paths.split_path(path)) > _MAILBOX_SEGMENTS, paths.parent(path)
    )
    child_counts_df = mailbox.folders.groupBy(parent_path.alias("folder_path")).agg(
        count("*").alias("children")
    )
    folder_checks_df = _count_violations(
        child_counts_df.join(folders_df, "folder_path", "left"),
        F.sum("children"),
        orphan_folder=F.expr(
            "sum(children) FILTER (WHERE folder_path IS NOT NULL AND listed IS NULL)"
        ),
    )
    return reduce(
        DataFrame.union, [item_checks_df, address_book_checks_df, folder_checks_df]
    )


def _count_violations(
    rows: DataFrame, checked: Column, **violations: Column
) -> DataFrame:
    agg_exprs = {"checked": checked, **violations}
    return (
        rows.agg(*(zeroifnull(expr).alias(name) for name, expr in agg_exprs.items()))
        .unpivot("checked", list(violations), "check_name", "violations")
        .select("check_name", "checked", "violations")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of a column that should be unique, with their ``count``."""
    return df.groupBy(key).count().filter("count > 1")


def address_book_gaps(
    items_df: DataFrame, address_book_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the legacy addresses in use that do not resolve to an SMTP address, with their message counts.

    Messages are aggregated by address first, so only distinct addresses are joined to the address book.
    """
    parties_expr = "concat(array(sender_address), array_distinct(recipient_addresses))"
    traffic_df = (
        filter_mail_items(items_df, settings)
        .selectExpr("sent_on", f"posexplode({parties_expr}) AS (position, address)")
        .filter("startswith(address, '/')")
        .groupBy("address")
        .agg(
            F.expr("count_if(position = 0) AS sent"),
            F.expr("count_if(position > 0) AS received"),
            F.expr("max(sent_on) AS last_seen_at"),
        )
    )
    lowercase_addresses_df = address_book_df.select(
        lower("address").alias("folded")
    ).distinct()
    gap_reason = F.expr(
        "CASE WHEN smtp = '' THEN 'empty_smtp' WHEN folded IS NULL THEN 'no_entry' ELSE 'case_mismatch' END"
    )
    return (
        traffic_df.join(address_book_df, "address", "left")
        .filter("smtp IS NULL OR smtp = ''")
        .join(lowercase_addresses_df, lower("address") == col("folded"), "left")
        .select("address", gap_reason.alias("gap"), "sent", "received", "last_seen_at")
    )


def duplicate_filings(items_df: DataFrame, settings: Settings) -> DataFrame:
    """Return the first message ID, number of copies and folders of each message that was filed more than once.

    Duplicates are matched on a SHA-256 fingerprint, so bodies are read but never shuffled.
    """
    content_hash = digest("sender_address", "subject", "body", "recipient_addresses")
    return (
        filter_mail_items(items_df, settings)
        .filter("sent_on IS NOT NULL")
        .groupBy("sent_on", content_hash.alias("content"))
        .agg(
            F.expr("min(struct(filed_at, message_id)).message_id AS first_message_id"),
            F.expr("count(*) AS copies"),
            F.expr("sort_array(collect_set(folder_path)) AS folder_paths"),
        )
        .filter("copies > 1")
        .drop("sent_on", "content")
    )
