"""Sender and recipient expressions, applied after the address book lookup."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, lower, upper, when

from mailtally.functions.text import substring_after_last, remove_substrings
from mailtally.settings import Settings


def is_external_address(address: Column, settings: Settings) -> Column:
    """Return whether ``address`` is an email address outside the organisation, or null for null input."""
    return address.contains("@") & ~lower(address).endswith(settings.internal_suffix)


def extract_legacy_account(address: Column) -> Column:
    """Extract the trailing account name from a legacy address such as ``/o=org/cn=name``."""
    return substring_after_last(substring_after_last(address, "/"), "=")


def classify_sender(
    address: Column, entry_type: Column, smtp: Column, settings: Settings
) -> Column:
    """Return the sender resolution rule: ``user``, ``list``, ``legacy``, ``internal``, ``raw`` or ``none``.

    ``entry_type`` and ``smtp`` come from the address book and are null if the address has no entry.
    """
    has_legacy_prefix = upper(extract_legacy_account(address)).startswith(
        settings.legacy_prefix.upper()
    )
    user_rule = (
        when(smtp != "", "user").when(has_legacy_prefix, "legacy").otherwise("internal")
    )
    return (
        when(entry_type == "user", user_rule)
        .when(entry_type == "list", "list")
        .when(address.isNotNull(), "raw")
        .otherwise("none")
    )


def resolve_sender(
    rule: Column, address: Column, smtp: Column, settings: Settings
) -> Column:
    """Resolve the sender using a rule from ``classify_sender``. The result is never null."""
    return (
        when(rule == "raw", address)
        .when(rule == "legacy", extract_legacy_account(address))
        .when(rule == "internal", settings.unknown_internal)
        .when(rule == "none", settings.no_sender)
        .otherwise(smtp)
    )


def format_recipients(
    smtp_addresses: Column, to_text: Column, sender: Column
) -> Column:
    """Concatenate the recipients and remove the sender. Each unresolved recipient falls back to the full To line.

    Follow-up counts depend on this exact string, so leftover separators are deliberately preserved.
    """
    recipients = call_function(
        "array_join", smtp_addresses, lit("; "), coalesce(to_text, lit(""))
    )
    return remove_substrings(recipients, [sender, " ;"])
