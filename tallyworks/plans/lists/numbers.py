"""Overflow-safe map, filter and reduce operations on the 32-bit integer column ``num``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_squares(numbers: DataFrame) -> DataFrame:
    """Add a ``square`` column, computed as bigint to avoid overflow."""
    num = F.col("num").cast("bigint")
    return numbers.withColumn("square", num * num)


def square_sum(numbers: DataFrame) -> DataFrame:
    """Return one row with the value count and the sum of squares (null if there are no values)."""
    return with_squares(numbers).agg(
        F.count("num").alias("value_count"),
        F.sum(F.col("square").cast("decimal(38,0)")).alias("square_sum"),
    )


def filter_even_numbers(numbers: DataFrame) -> DataFrame:
    """Return the even numbers, including zero and negative values."""
    return numbers.filter(F.col("num") % 2 == 0)
