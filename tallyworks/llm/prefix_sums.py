"""Distributed prefix sums using built-in DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    SortOrder,
    row_number_in_partition,
    sort_into_range_partitions,
)


def with_prefix_sums(
    df: DataFrame,
    order: SortOrder,
    value_cols: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum of each of ``value_cols``, in ``order``, per ``within`` group.

    Rows are range-partitioned, so a skewed group spans many partitions, each summed independently.
    The only window over a whole group reads one total per partition. Null keys form a regular
    group, and tied rows are accumulated one at a time.
    """
    partitioned = sort_into_range_partitions(
        df, [*within, *order], _turn=row_number_in_partition()
    )
    partitioned = partitioned.withColumn(
        "_part",
        F.struct(RANGE_PARTITION_COLUMN, F.struct(F.lit(0), *within).alias("group")),
    )

    def limit_to_preceding(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    preceding_partitions = limit_to_preceding(
        Window.partitionBy("_part.group").orderBy(f"_part.{RANGE_PARTITION_COLUMN}")
    )
    preceding_rows = limit_to_preceding(Window.partitionBy("_part").orderBy("_turn"))
    totals = partitioned.groupBy("_part").agg(
        *(F.sum(col).alias(name) for name, col in value_cols.items())
    )
    partition_offsets = totals.select(
        "_part",
        *(
            F.sum(name).over(preceding_partitions).alias(f"_carried_{name}")
            for name in value_cols
        ),
    )
    prefix_sums = (
        (
            F.zeroifnull(f"_carried_{name}")
            + F.zeroifnull(F.sum(col).over(preceding_rows))
        ).alias(name)
        for name, col in value_cols.items()
    )
    return partitioned.join(partition_offsets, "_part").select(
        *df.columns, *prefix_sums
    )
