"""Strict text field parsers that return null unless the entire value has the expected format.

Spark's casts are more lenient (they trim whitespace and accept ``2024-1`` as a date), so each
value is validated against a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.money import MONEY_TYPE

# Accepted formats for feed fields.
INTEGER_PATTERN = r"[+-]?[0-9]+"
AMOUNT_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
PLAIN_AMOUNT_PATTERN = r"-?[0-9]{1,15}\.[0-9]{1,2}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
UTC_TIMESTAMP_PATTERN = DATE_PATTERN + r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"

AMOUNT_LIMIT = 10**15


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the regex ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def to_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a signed 32-bit integer."""
    return F.when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("int"))


def to_amount(text: Column) -> Column:
    """Parse a finite decimal below 10^15 in magnitude, rounding half away from zero to cents.

    Non-standard formats are range-checked as doubles first, because a decimal cast would expand
    every digit of a value such as ``1e-999999999``.
    """
    amount = text.try_cast(MONEY_TYPE)
    magnitude = F.abs(text.try_cast("double"))
    below_limit = F.abs(text.try_cast("decimal(38,22)")) < AMOUNT_LIMIT
    return (
        F.when(matches_pattern(text, PLAIN_AMOUNT_PATTERN), amount)
        .when(~matches_pattern(text, AMOUNT_PATTERN) | (magnitude > AMOUNT_LIMIT), None)
        .when(magnitude < 0.001, F.lit(0).cast(MONEY_TYPE))
        .when(below_limit, amount)
    )


def to_day(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(matches_pattern(text, DATE_PATTERN), text.try_cast("date"))


def to_utc_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-ddTHH:mm:ssZ`` timestamp, regardless of the session time zone."""
    return F.when(
        matches_pattern(text, UTC_TIMESTAMP_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def evaluate_once(**columns: Column) -> Column:
    """Project expensive ``columns`` so that downstream filters reuse their values.

    Predicate pushdown inlines a projected expression into every pushed filter, which would parse
    each line several times. The optimizer does not inline the output of a generator.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
