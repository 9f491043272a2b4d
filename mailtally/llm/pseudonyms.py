"""Format-preserving pseudonymisation of personal data, using only DataFrame expressions and no shuffle.

Each valid value is parsed into digits, permuted by a keyed Feistel network and written back in its original layout,
so card numbers and dates remain valid. A value maps to the same pseudonym in every document regardless of spacing,
and distinct values never collide. No lookup table is stored, and the mapping is reversible with the key.
"""

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from mailtally.llm.feistel import let, permute
from mailtally.llm.formats import FORMATS, Format, replace_matches
from mailtally.llm.frames import temp_column_name


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Replace valid values in ``text`` with pseudonyms, and list their kinds in order in a ``replaced`` column.

    Values that fail their format's validation and all other text are left unchanged. A null text stays null and
    gets an empty list. A digest of the key appears in the query plan, so treat plans and event logs as secrets too.
    """
    return _rewrite_sensitive_values(docs, key, formats, inverse=False)


def restore(
    docs: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and formats."""
    return _rewrite_sensitive_values(docs, key, formats, inverse=True)


def _rewrite_sensitive_values(
    docs: DataFrame, key: str, formats: Sequence[Format], inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key.")
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())
    combined_pattern = rf"(?<!\w)(?:{'|'.join(fmt.pattern for fmt in formats)})(?!\w)"

    def detect_format(value: Column) -> Column:
        candidates = (
            when(value.rlike(rf"\A(?:{fmt.pattern})\z") & fmt.is_valid(value), index)
            for index, fmt in enumerate(formats)
        )
        return struct(value.alias("value"), coalesce(*candidates).alias("format"))

    def dispatch_format(
        match: Column, build_expr: Callable[[Format], Column]
    ) -> Column:
        cases = [
            (match["format"] == index, build_expr(fmt))
            for index, fmt in enumerate(formats)
        ]
        return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))

    def get_kind(match: Column) -> Column:
        return dispatch_format(match, lambda fmt: lit(fmt.kind))

    def build_replacement(match: Column) -> Column:
        value = match["value"]
        permuted = permute(
            dispatch_format(match, lambda fmt: fmt.read(value)),
            key_digest,
            get_kind(match),
            inverse,
        )["value"]
        formatted = let(
            permuted,
            lambda digits: dispatch_format(match, lambda fmt: fmt.write(value, digits)),
        )
        return when(match["format"].isNull(), value).otherwise(formatted)

    matches_col = temp_column_name()
    rewritten = replace_matches(
        col("text"), combined_pattern, transform(matches_col, build_replacement)
    )
    return (
        docs.withColumn(
            matches_col,
            transform(
                regexp_extract_all("text", lit(combined_pattern), 0), detect_format
            ),
        )
        .withColumns(
            {
                "text": when(size(matches_col) > 0, rewritten).otherwise(col("text")),
                "replaced": coalesce(
                    array_compact(transform(matches_col, get_kind)), array()
                ),
            }
        )
        .drop(matches_col)
    )
