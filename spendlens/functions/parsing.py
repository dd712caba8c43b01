"""Parsing typed values out of free text, without ever failing a row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import strip

# A plain decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent.  Thousands separators, currency signs and
# NaN are deliberately not numbers.  Surrounding Unicode white space is
# allowed and dropped.
NUMBER_PATTERN = r"(?U)^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Year-month-day with one- or two-digit month and day, optionally followed by
# a clock time after a space or a 'T', with surrounding white space allowed.
ISO_DATE_PATTERN = (
    r"(?U)^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?\s*$"
)
_BLANK = r"(?U)^\s*$"


def is_blank(text: Column) -> Column:
    """Null, empty or only white space."""
    return text.isNull() | text.rlike(_BLANK)


def parse_amount(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Text to a decimal rounded half up to ``scale``; null when not a number.

    One anchored regular expression both validates and trims the text; it
    goes straight to decimal (never through a double), so ``12d`` or ``NaN``
    cannot sneak through and the rounding happens exactly once.
    """
    return F.regexp_extract(text, NUMBER_PATTERN, 1).try_cast(f"decimal({precision},{scale})")


def parse_iso_date(text: Column) -> Column:
    """Text to a date: ``yyyy-m-d`` (optionally with a time); null when not a real date.

    One regular-expression pass reduces a valid text to ``y-m-d`` and any other
    to nothing; the cast then rejects impossible dates such as 2025-09-31.
    """
    return F.regexp_extract(text, ISO_DATE_PATTERN, 1).try_cast("date")


def parse_date(text: Column, formats=()) -> Column:
    """ISO dates first, then each extra ``formats`` pattern in order."""
    parsed = parse_iso_date(text)
    t = strip(text)
    for fmt in formats:
        parsed = F.coalesce(parsed, F.try_to_date(t, fmt))
    return parsed
