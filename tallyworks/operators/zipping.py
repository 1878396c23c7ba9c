"""Positional join (zip) of two ordered DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyworks.operators.ordering import with_row_number_and_count


class UnequalLengthError(ValueError):
    """Raised when two DataFrames cannot be zipped because their row counts differ."""


def zip_lists(
    left: DataFrame, right: DataFrame, position_col: str = "pos"
) -> DataFrame:
    """Join the i-th rows of ``left`` and ``right``, adding the 1-based row number as ``place``.

    ``position_col`` must be unique and is only used for ordering; it may have gaps and differ
    between the inputs. Each input is sorted once, then hash-joined on its row number, so the data
    cannot skew the join.
    """
    if shared_cols := set(left.columns) & set(right.columns) - {position_col}:
        raise ValueError(f"both lists have the columns {sorted(shared_cols)}")
    left_numbered, left_count = with_row_number_and_count(left, [position_col])
    right_numbered, right_count = with_row_number_and_count(right, [position_col])
    if left_count != right_count:
        raise UnequalLengthError(
            f"cannot pair lists of {left_count} and {right_count} elements"
        )
    return left_numbered.drop(position_col).join(
        right_numbered.drop(position_col).hint("shuffle_hash"), "place"
    )
