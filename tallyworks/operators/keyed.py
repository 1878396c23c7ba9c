"""Per-key reductions and folds. All are plain aggregates, so hot keys combine map-side.

Null keys form their own group, and null values are ignored. For custom operations or any number
of key columns, see ``folding``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.products import exact_product, product_log10, product_sign

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


class Operation(NamedTuple):
    """An associative integer operation with its neutral and optional absorbing element."""

    aggregate: Callable[[Column], Column]
    neutral: int
    absorbing: int | None = None


OPERATIONS = {
    "sum": Operation(F.sum, neutral=0),
    "product": Operation(exact_product, neutral=1, absorbing=0),
    "min": Operation(F.min, neutral=_LONG_MAX, absorbing=_LONG_MIN),
    "max": Operation(F.max, neutral=_LONG_MIN, absorbing=_LONG_MAX),
}


def count_by_key(df: DataFrame, key: Column | str, output_col: str) -> DataFrame:
    """Count the rows for each key."""
    return df.groupBy(key).agg(F.count("*").alias(output_col))


def reduce_by_key(df: DataFrame, key: str, value: str, operation: str) -> DataFrame:
    """Reduce each key's values with one of ``OPERATIONS``. Keys without values yield null."""
    return df.groupBy(key).agg(
        _get_operation(operation).aggregate(F.col(value)).alias(value)
    )


def fold_by_key(
    df: DataFrame, key: str, value: str, folds: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Fold each key's values in one pass, returning one column per (operation, initial value)."""
    return df.groupBy(key).agg(
        *(
            fold_aggregate(F.col(value), *spec).alias(name)
            for name, spec in folds.items()
        )
    )


def fold_aggregate(value: Column, operation: str, initial: int) -> Column:
    """Build an aggregate expression that folds a group's values, starting from ``initial``.

    A distributed fold applies its initial value once per partition. Only a neutral or absorbing
    element makes the result independent of the partitioning, so other values are rejected.
    """
    op = _get_operation(operation)
    if initial is None or initial not in (op.neutral, op.absorbing):
        raise ValueError(
            f"start value {initial} is neither neutral nor absorbing for {operation}"
        )
    initial_literal = F.lit(initial).cast("bigint")
    if initial == op.absorbing:
        return initial_literal
    return F.when(F.count(value) == 0, initial_literal).otherwise(op.aggregate(value))


def multiply_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the sign and magnitude of each key's product, and its value if it fits in 64 bits."""
    factor = F.col(value)
    return df.groupBy(key).agg(
        exact_product(factor).alias("product"),
        product_sign(factor).alias("product_sign"),
        product_log10(factor).alias("log10_magnitude"),
    )


def summarize_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the row count, non-null value count, sum, min, max and mean for each key."""
    return df.groupBy(key).agg(
        F.count("*").alias("row_count"),
        F.count(value).alias("value_count"),
        F.sum(value).alias("value_sum"),
        F.min(value).alias("value_min"),
        F.max(value).alias("value_max"),
        F.try_divide(F.sum(value), F.count(value)).alias("value_mean"),
    )


def _get_operation(name: str) -> Operation:
    if name not in OPERATIONS:
        raise ValueError(
            f"unknown operation {name!r}; choose from {sorted(OPERATIONS)}"
        )
    return OPERATIONS[name]
