"""Sender and recipient resolution against the organisation's address book."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, expr, size, when

from mailtally.functions.addresses import (
    format_recipients,
    resolve_sender,
    classify_sender,
)
from mailtally.operators.lookups import ArrayLookup, SkewedJoin, estimate_lookup_bytes
from mailtally.settings import Settings


class AddressBook:
    """Address book lookups. The table size is estimated once and reused across DataFrames and batches.

    The desk's address appears on nearly every item, so each lookup has a hot key; see ``operators.lookups``.
    """

    def __init__(self, entries_df: DataFrame, settings: Settings):
        self._entries = entries_df
        self._settings = settings

    @cached_property
    def _bytes(self) -> int:
        return estimate_lookup_bytes(self._entries)

    @cached_property
    def users(self) -> ArrayLookup:
        """A lookup from each user's address to their SMTP address, which may be empty."""
        return self._lookup(expr("kind = 'user'"))

    def colleagues(self, keep_unnamed: bool = False) -> ArrayLookup:
        """Return an SMTP address lookup for users other than the desk.

        Users without an SMTP address are excluded, or map to their original address if ``keep_unnamed`` is set.
        """
        is_colleague = (col("kind") == "user") & ~col("smtp").contains(
            self._settings.desk_marker
        )
        if keep_unnamed:
            return self._lookup(is_colleague, "if(smtp = '', address, smtp)")
        return self._lookup(is_colleague & (col("smtp") != ""))

    def with_sender(self, items_df: DataFrame) -> DataFrame:
        """Add ``sender`` and ``resolved_by``, the rule used to resolve it."""
        entries_df = self._entries.selectExpr(
            "address AS sender_address", "kind AS _kind", "smtp AS _smtp"
        )
        address = col("sender_address")
        kind = col("_kind")
        smtp = col("_smtp")
        return (
            SkewedJoin(items_df, "sender_address", ["message_id"])
            .join(entries_df, self._bytes, "left")
            .withColumn(
                "resolved_by", classify_sender(address, kind, smtp, self._settings)
            )
            .withColumn(
                "sender",
                resolve_sender(col("resolved_by"), address, smtp, self._settings),
            )
            .drop("_kind", "_smtp")
        )

    def with_parties(self, items_df: DataFrame) -> DataFrame:
        """Add the sender, the ``recipients`` text and the number of ``unresolved`` recipients.

        Only users resolve as recipients. The text is null if a recipient is unresolved and there is no To line.
        """
        resolved_df = self.users.translate(
            items_df, "message_id", "recipient_addresses", "_smtps"
        )
        unresolved_count = size("_smtps") - size(array_compact("_smtps"))
        recipients_text = format_recipients(
            col("_smtps"), col("to_text"), col("sender")
        )
        return (
            self.with_sender(resolved_df.withColumn("unresolved", unresolved_count))
            .withColumn(
                "recipients",
                when(expr("unresolved = 0 OR to_text IS NOT NULL"), recipients_text),
            )
            .drop("_smtps")
        )

    def _lookup(self, condition: Column, value_expr: str = "smtp") -> ArrayLookup:
        lookup_df = self._entries.filter(condition).selectExpr(
            "address AS key", f"{value_expr} AS value"
        )
        return ArrayLookup(lookup_df, self._bytes)
