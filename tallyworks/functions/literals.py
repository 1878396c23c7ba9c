"""Literal expressions for query plans."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType


def date_literal(value: date | None) -> Column:
    """Build a date literal. ``lit`` fails before year 1000, which feeds use for unknown dates."""
    return F.lit(value and value.isoformat()).cast("date")


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Return whether ``date_col`` is one of ``dates``."""
    return date_col.isin([date_literal(value) for value in dates])


def numeric_array_literal(
    values: Iterable[int | Decimal], element_type: DataType | None = None
) -> Column:
    """Build an array literal, of bigints by default. ``lit`` would call the JVM per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        ArrayType(element_type or LongType())
    )
