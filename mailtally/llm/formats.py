"""PII formats: how each type of value is matched, validated, parsed into digits and formatted again.

A format writes a valid value of the same kind for any digits, so permutations never need a retry (cycle walking).
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    forall,
    get,
    isnotnull,
    left,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    split,
    struct,
    substr,
    to_csv,
    transform,
    translate,
    try_to_date,
    when,
    zip_with,
)

from mailtally.llm.feistel import digit, let

_SYMBOL = "[A-Za-z0-9]"


@dataclass(frozen=True)
class Format(ABC):
    """A PII type (``kind``) and the Java regular expression that matches it."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        """Check whether a value that matches the pattern is valid."""
        return lit(True)

    @abstractmethod
    def read(self, value: Column) -> Column:
        """Parse a value into the mixed-radix digits that identify it, ignoring separators and case."""

    @abstractmethod
    def write(self, value: Column, new_digits: Column) -> Column:
        """Return the value with its digits replaced by the integers in the ``new_digits`` array."""


@dataclass(frozen=True)
class AlphanumericFormat(Format):
    """A format that preserves character classes (digit, upper, lower), the ``head`` prefix and the ``tail`` suffix."""

    head: str = ""
    tail: str = ""

    def read(self, value: Column) -> Column:
        def to_digit(char: Column) -> Column:
            return digit(
                F.ascii(char) - _char_class_base(char),
                when(char <= "9", 10).otherwise(26),
            )

        return transform(_extract_matches(self._part(value, 2), _SYMBOL), to_digit)

    def write(self, value: Column, new_digits: Column) -> Column:
        body = self._part(value, 2)
        new_chars = zip_with(
            _extract_matches(body, _SYMBOL),
            new_digits,
            lambda char, new_digit: F.char(_char_class_base(char) + new_digit),
        )
        return concat(
            self._part(value, 1),
            replace_matches(body, _SYMBOL, new_chars),
            self._part(value, 3),
        )

    def _part(self, value: Column, group_index: int) -> Column:
        return regexp_extract(
            value, rf"\A({self.head})(.*)({self.tail})\z", group_index
        )


class CardFormat(AlphanumericFormat):
    """A payment card number that ends in a Luhn check digit."""

    def is_valid(self, value: Column) -> Column:
        return value == self._checked(value)

    def write(self, value: Column, new_digits: Column) -> Column:
        return let(super().write(value, new_digits), self._checked)

    @staticmethod
    def _checked(value: Column) -> Column:
        def apply_luhn_weight(char: Column, index: Column) -> Column:
            return (
                when(index % 2 == 0, translate(char, "0123456789", "0246813579"))
                .otherwise(char)
                .cast("int")
            )

        payload = left(value, length(value) - 1)
        total = aggregate(
            transform(reverse(_extract_matches(payload, r"\d")), apply_luhn_weight),
            lit(0),
            lambda acc, x: acc + x,
        )
        return concat(payload, pmod(-total, lit(10)).cast("string"))


class IbanFormat(AlphanumericFormat):
    """An international bank account number, whose third and fourth characters are mod-97 check digits."""

    def is_valid(self, value: Column) -> Column:
        return value == self._checked(value)

    def write(self, value: Column, new_digits: Column) -> Column:
        return let(super().write(value, new_digits), self._checked)

    @staticmethod
    def _checked(value: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            return (
                remainder * when(char <= "9", 10).otherwise(100)
                + conv(char, 36, 10).cast("int")
            ) % 97

        rotated = concat(substr(value, lit(5)), left(value, lit(2)), lit("00"))
        check_digits = 98 - aggregate(
            _extract_matches(rotated, _SYMBOL), lit(0), update_remainder
        )
        return overlay(value, lpad(check_digits.cast("string"), 2, "0"), 3)


@dataclass(frozen=True)
class NumericFieldsFormat(Format):
    """Numeric fields matched by the ``field`` regex. Each must be in one of its ``ranges`` and stays in that range."""

    field: str
    ranges: Sequence[Sequence[range]]

    def is_valid(self, value: Column) -> Column:
        return forall(self._own_ranges(value), isnotnull)

    def read(self, value: Column) -> Column:
        def to_digit(field: Column, bounds: Column) -> Column:
            return digit(field.cast("int") - bounds[0], bounds[1] - bounds[0])

        return zip_with(
            _extract_matches(value, self.field), self._own_ranges(value), to_digit
        )

    def write(self, value: Column, new_digits: Column) -> Column:
        fields = zip_with(
            self._own_ranges(value),
            new_digits,
            lambda bounds, new_digit: (bounds[0] + new_digit).cast("string"),
        )
        padded = zip_with(
            _extract_matches(value, self.field),
            fields,
            lambda old, new: lpad(new, length(old), "0"),
        )
        return replace_matches(value, self.field, padded)

    def _own_ranges(self, value: Column) -> Column:
        def find_containing_range(field: Column, allowed_ranges: Column) -> Column:
            return get(
                F.filter(
                    allowed_ranges,
                    lambda bounds: field.cast("int").between(bounds[0], bounds[1] - 1),
                ),
                0,
            )

        ranges = lit(
            [
                [[bounds.start, bounds.stop] for bounds in allowed_ranges]
                for allowed_ranges in self.ranges
            ]
        )
        return zip_with(
            _extract_matches(value, self.field), ranges, find_containing_range
        )


@dataclass(frozen=True)
class DateFormat(Format):
    """A date from ``first`` to ``last`` inclusive, formatted with the Spark datetime pattern ``layout``."""

    layout: str
    first: date = date(1900, 1, 1)
    last: date = date(2099, 12, 31)
    # Must divide the number of days in the range, so that a date maps to exactly two mixed-radix digits.
    radix: int = 17

    def is_valid(self, value: Column) -> Column:
        return try_to_date(value, self.layout).between(self.first, self.last)

    def read(self, value: Column) -> Column:
        day_offset = datediff(try_to_date(value, self.layout), lit(self.first))
        num_days = (self.last - self.first).days + 1
        return array(
            digit(floor(day_offset / self.radix), num_days // self.radix),
            digit(day_offset % self.radix, self.radix),
        )

    def write(self, value: Column, new_digits: Column) -> Column:
        new_date = date_add(lit(self.first), new_digits[0] * self.radix + new_digits[1])
        # Unlike date_format, to_csv does not convert through the session time zone, in which the date may not exist.
        return to_csv(struct(new_date), {"dateFormat": self.layout, "sep": "|"})


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th element of ``replacements``."""
    return array_join(
        zip_with(
            split(text, pattern),
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _char_class_base(char: Column) -> Column:
    return when(char <= "9", ord("0")).when(char <= "Z", ord("A")).otherwise(ord("a"))


_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_OCTET = (range(10), range(10, 100), range(100, 256))
_SECRET_KEY = r"""(?i:password|passwd|secret|token|api_key)["']?\s*+"""
# The match excludes the closing quote. Only quoted values may contain spaces or start on the next line.
_SECRET_VALUE = r"""\s*+"[^"\v]{6,}+(?="|\z)|\s*+'[^'\v]{6,}+(?='|\z)|\h*+[!-~]{6,}"""

# If two patterns match at the same position, the one listed first takes precedence.
FORMATS: tuple[Format, ...] = (
    AlphanumericFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        tail="@.*",
    ),
    CardFormat(
        "card",
        r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        head=r"\d",
        tail=r"\d",
    ),
    IbanFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: \d[A-Z0-9]{3}){1,6}(?: \d{1,3})?)",
        head=".{4}",
    ),
    NumericFieldsFormat(
        "social_security",
        r"\d{3}-\d\d-\d{4}",
        r"\d+",
        [(range(1, 666), range(667, 900)), (range(1, 100),), (range(1, 10_000),)],
    ),
    NumericFieldsFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        r"\d{4}\z|\d{3}(?=(?:\D*\d){4}\z|(?:\D*\d){7}\z)",
        [(range(200, 1000),), (range(200, 1000),), (range(10_000),)],
    ),
    AlphanumericFormat(
        "phone", r"\+[1-9](?:[ .()-]{0,2}\d){7,14}", head=r"\+\d{1,3}(?=\D)|\+\d\d"
    ),
    NumericFieldsFormat(
        "ip_address", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", r"\d+", [_OCTET] * 4
    ),
    DateFormat("date", r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    DateFormat("date", r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    DateFormat("date", r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    DateFormat("date", rf"[1-9]\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
    DateFormat("date", rf"{_MONTH} [1-9]\d?, \d{{4}}", "MMMM d, yyyy"),
    AlphanumericFormat("access_key", r"AKIA[A-Z0-9]{16}", head="AKIA"),
    AlphanumericFormat(
        "password", rf"{_SECRET_KEY}=(?:{_SECRET_VALUE})", head=r"[^=]+=\s*"
    ),
)
