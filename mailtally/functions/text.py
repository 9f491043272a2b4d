"""Literal, case-sensitive string operations. None of them trims whitespace or uses regular expressions."""

from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    replace,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

# Null placeholders that spreadsheets and CSV tools introduce into message tables.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_missing(text: Column) -> Column:
    """Replace values that exactly match a missing-value token with null."""
    return when(~text.isin(_missing_literals()), text)


@cache
def _missing_literals() -> list[Column]:
    return [lit(token) for token in MISSING_TOKENS]


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Return whether the text contains any of ``substrings``, or false if none are given."""
    return reduce(or_, map(text.contains, substrings)) if substrings else lit(False)


def remove_substrings(text: Column, substrings: Iterable[str | Column]) -> Column:
    """Remove the substrings in order, one pass each. Order matters: a removal can create a later match."""
    return reduce(lambda acc, substring: replace(acc, lit(substring)), substrings, text)


def substring_before_first(text: Column, separator: str) -> Column:
    """Return the text before the first separator, or the whole string if there is none."""
    return substring_index(text, separator, 1)


def substring_after_last(text: Column, separator: str) -> Column:
    """Return the text after the last separator, or the whole string if there is none."""
    return substring_index(text, separator, -1)


def extract_second_field(text: Column, separator: str) -> Column:
    """Return the second field of a delimited string. The separator must occur at least once."""
    return substring_after_last(substring_index(text, separator, 2), separator)


def digest(*columns: str) -> Column:
    """Compute a 32-byte SHA-256 hash of the columns, so long strings can be compared without shuffling them.

    The hash distinguishes null from an empty string and is sensitive to array order and fractional seconds.
    """
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return unhex(sha2(to_json(struct(*columns), json_options), 256))
