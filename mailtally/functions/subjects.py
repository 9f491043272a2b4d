"""Subject line cleaning and ticket tag parsing."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from mailtally.functions.text import (
    substring_before_first,
    contains_any,
    null_if_missing,
    remove_substrings,
    extract_second_field,
)
from mailtally.settings import Settings


class ParsedSubject(NamedTuple):
    """Fields parsed from a cleaned subject. The first three are undefined when ``malformed`` is true."""

    stem: Column
    ticket_id: Column
    is_crm: Column
    malformed: Column


def is_bounce(raw_subject: Column, settings: Settings) -> Column:
    """Return whether the raw subject indicates a delivery failure or a recall."""
    return contains_any(raw_subject, settings.bounce_markers)


def clean_subject(raw_subject: Column, settings: Settings) -> Column:
    """Remove reply prefixes and punctuation wherever they occur, so ``EUR: rate`` becomes ``EU rate``."""
    return remove_substrings(raw_subject, settings.subject_noise)


def parse_subject(subject: Column, settings: Settings) -> ParsedSubject:
    """Parse a cleaned subject into its stem (the text before the ticket tag) and ticket ID.

    A CRM tag takes precedence over a request tag, and is malformed if it lacks the separator before the number.
    """
    is_crm = subject.contains(settings.crm_open)
    crm_tag = extract_second_field(subject, settings.crm_open)
    crm_ticket_id = substring_before_first(
        extract_second_field(crm_tag, settings.crm_separator), settings.crm_close
    )

    is_request = subject.contains(settings.request_prefix)
    request_number = extract_second_field(subject, settings.request_prefix).substr(
        1, settings.request_length
    )
    request_ticket_id = concat(lit(settings.request_prefix), request_number)

    return ParsedSubject(
        stem=when(is_crm, substring_before_first(subject, settings.crm_open)).otherwise(
            substring_before_first(subject, settings.request_prefix)
        ),
        ticket_id=when(is_crm, null_if_missing(crm_ticket_id)).when(
            is_request, request_ticket_id
        ),
        is_crm=is_crm,
        malformed=is_crm & ~crm_tag.contains(settings.crm_separator),
    )
