"""Ranks, running totals and order statistics without a window over a whole table or group.

Rows are range-partitioned by the sort order. Each partition is processed independently, and a
summary with one row per partition supplies the cumulative offset from preceding partitions.
"""

from __future__ import annotations

import decimal
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.literals import numeric_array_literal
from tallyworks.operators.joins import null_safe_join
from tallyworks.workspace import checkpoint

SortOrder = Sequence[Column | str]

RANGE_PARTITION_COLUMN = "_slice"

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def row_number_in_partition() -> Column:
    """Return the 1-based row number within a partition, without the shuffle a window requires."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1


def sort_into_range_partitions(
    rows: DataFrame, order: SortOrder, **labels: Column
) -> DataFrame:
    """Sort ``rows``, then add the range partition ID and any extra columns in ``labels``.

    A skewed group spans many partitions. Spark samples the range boundaries, so the result is
    checkpointed to ensure that every consumer and retried task sees the same partitioning.
    """
    return checkpoint(
        rows.orderBy(*order).withColumns(
            {RANGE_PARTITION_COLUMN: F.spark_partition_id(), **labels}
        )
    )


def with_row_number(
    rows: DataFrame, order: SortOrder, output_col: str = "place"
) -> DataFrame:
    """Sort ``rows`` and add consecutive 1-based row numbers, using a single shuffle."""
    sorted_df = sort_into_range_partitions(
        rows, order, **{output_col: row_number_in_partition()}
    )
    if _get_num_partitions(sorted_df) > 1:
        offsets = _compute_partition_offsets(sorted_df, {output_col: F.lit(1)})[
            output_col
        ]
        sorted_df = sorted_df.withColumn(
            output_col, offsets[F.col(RANGE_PARTITION_COLUMN)] + F.col(output_col)
        )
    return sorted_df.drop(RANGE_PARTITION_COLUMN)


def with_row_number_and_count(
    rows: DataFrame, order: SortOrder
) -> tuple[DataFrame, int]:
    """Like ``with_row_number``, but also return the row count without an extra pass."""
    sorted_df = sort_into_range_partitions(rows, order, place=row_number_in_partition())
    partition_sizes = dict(sorted_df.groupBy(RANGE_PARTITION_COLUMN).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0) for i in range(_get_num_partitions(sorted_df))
        ),
    ]
    row_number = numeric_array_literal(offsets)[F.col(RANGE_PARTITION_COLUMN)] + F.col(
        "place"
    )
    return (
        sorted_df.withColumn("place", row_number).drop(RANGE_PARTITION_COLUMN),
        offsets[-1],
    )


def with_running_totals(
    rows: DataFrame,
    order: SortOrder,
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total, in ``order``, for each of ``measures`` (must be non-null).

    ``<name>_total`` holds the grand total. With ``within``, both are computed per group.
    """
    sorted_df = sort_into_range_partitions(rows, [*within, *order])
    num_partitions = _get_num_partitions(sorted_df)
    window = Window.partitionBy(RANGE_PARTITION_COLUMN, *within).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        name: F.sum(measure).over(running_window) for name, measure in measures.items()
    }
    sums |= {
        f"{name}_total": F.sum(measure).over(full_window)
        for name, measure in measures.items()
    }

    # Assigning range i to partition i keeps the tasks balanced and the output sorted.
    partitioned = sorted_df.repartitionById(num_partitions, RANGE_PARTITION_COLUMN)
    if num_partitions > 1:
        if within:
            partitioned = _add_group_offsets(partitioned, sorted_df, measures, within)
        else:
            partitioned = _add_global_offsets(partitioned, sorted_df, measures)
        sums = {
            name: local_sum + F.zeroifnull(f"_carried_{name}")
            for name, local_sum in sums.items()
        }
    return partitioned.select(
        *rows.columns, *(total.alias(name) for name, total in sums.items())
    )


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    For ``n`` up to 1,000, Spark applies the limit to each input partition before the shuffle,
    so no single task receives all rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def first_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group_cols, order, 1, "_first").drop("_first")


def top_n(
    rows: DataFrame, order: SortOrder, n: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1, without a full sort."""
    top_rows = rows.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_rows.withColumn(output_col, row_number_in_partition())


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles per group, returning one column per probability.

    The quantile for probability p is the value at rank ``ceil(p * n)`` in ascending order.
    Equal values are counted first, so only a histogram is sorted. Nulls are ignored.
    """
    histogram = rows.dropna(subset=[value]).groupBy(*group_cols, value).count()
    cumulative = with_running_totals(
        histogram, [value], {"seen": F.col("count")}, within=group_cols
    )

    def compute_quantile(p: Fraction) -> Column:
        reaches_rank = (
            F.col("seen") * p.denominator >= F.col("seen_total") * p.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value)))

    return cumulative.groupBy(*group_cols).agg(
        *(compute_quantile(p).alias(name) for name, p in probabilities.items())
    )


def _get_num_partitions(sorted_df: DataFrame) -> int:
    """Return the checkpoint's partition count. A small input has only one and needs no offsets."""
    return max(sorted_df.rdd.getNumPartitions(), 1)


def _compute_partition_offsets(
    sorted_df: DataFrame, measures: Mapping[str, Column]
) -> dict[str, Column]:
    """Return an array per measure: the prefix sum before each partition, then the grand total.

    This collects one row per partition to the driver.
    """
    sums = sorted_df.groupBy(RANGE_PARTITION_COLUMN).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    by_partition = {row[RANGE_PARTITION_COLUMN]: row for row in sums.collect()}
    offsets = {}
    for name in measures:
        subtotals = (
            by_partition[i][name] if i in by_partition else 0
            for i in range(_get_num_partitions(sorted_df))
        )
        with decimal.localcontext(prec=decimal.MAX_PREC):
            offsets[name] = numeric_array_literal(
                accumulate(subtotals, initial=0), sums.schema[name].dataType
            )
    return offsets


def _add_global_offsets(
    partitioned: DataFrame, sorted_df: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Add each measure's offsets: its sum over preceding partitions and over all other ones."""
    offset_cols = {}
    for name, offsets in _compute_partition_offsets(sorted_df, measures).items():
        sum_before = offsets[F.col(RANGE_PARTITION_COLUMN)]
        sum_after = (
            F.element_at(offsets, -1) - offsets[F.col(RANGE_PARTITION_COLUMN) + 1]
        )
        offset_cols |= {
            f"_carried_{name}": sum_before,
            f"_carried_{name}_total": sum_before + sum_after,
        }
    return partitioned.withColumns(offset_cols)


def _add_group_offsets(
    partitioned: DataFrame,
    sorted_df: DataFrame,
    measures: Mapping[str, Column],
    within: Sequence[str],
) -> DataFrame:
    """Add per-group offsets for groups that span multiple partitions; other groups get null.

    The windows process one row per group and partition. A partition has only two boundaries, so
    the broadcast table has at most two rows per partition.
    """
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy(RANGE_PARTITION_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    agg_exprs = [F.count("*").over(group_window).alias("_slices")]
    for name, measure in measures.items():
        local_sum = F.sum(measure)
        agg_exprs.append(
            F.sum(local_sum).over(preceding_window).alias(f"_carried_{name}")
        )
        agg_exprs.append(
            (F.sum(local_sum).over(group_window) - local_sum).alias(
                f"_carried_{name}_total"
            )
        )
    group_offsets = (
        sorted_df.groupBy(RANGE_PARTITION_COLUMN, *within)
        .agg(*agg_exprs)
        .filter("_slices > 1")
    )
    return null_safe_join(
        partitioned,
        F.broadcast(group_offsets),
        [RANGE_PARTITION_COLUMN, *within],
        "left",
    )
