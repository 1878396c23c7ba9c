"""Explicit partition assignment, and reports on partition contents and skew."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.keyed import count_by_key
from tallyworks.operators.ordering import SortOrder, with_row_number


def partition_id_for_key(key: str, partitions: int) -> Column:
    """Return the partition ID of an integer key: ``pmod(key, partitions)``, or 0 for null."""
    _validate_partition_count(partitions)
    return F.coalesce(F.pmod(F.col(key), partitions), F.lit(0)).cast("int")


def repartition_by_key(
    df: DataFrame, key: str, partitions: int, partition_col: str | None = None
) -> DataFrame:
    """Repartition by ``partition_id_for_key``. Check for skew with ``find_hot_keys`` first.

    If given, ``partition_col`` stores the partition ID. Including it in the grouping columns lets
    Spark reuse the partitioning and avoid another shuffle.
    """
    if partition_col is None:
        return df.repartitionById(partitions, partition_id_for_key(key, partitions))
    return df.withColumn(
        partition_col, partition_id_for_key(key, partitions)
    ).repartitionById(partitions, partition_col)


def repartition_evenly(df: DataFrame, order: SortOrder, partitions: int) -> DataFrame:
    """Split the sorted rows into contiguous partitions whose sizes differ by at most 1.

    For N rows indexed from 0, partition i starts at index ``floor(i * N / partitions)``.
    """
    _validate_partition_count(partitions)
    partition_id = F.expr(f"int((_place * {partitions} - 1) div {max(df.count(), 1)})")
    partitioned = with_row_number(df, order, "_place").repartitionById(
        partitions, partition_id
    )
    return partitioned.sortWithinPartitions("_place").drop("_place")


def with_partition_id(df: DataFrame) -> DataFrame:
    """Add a ``partition_id`` column with each row's physical partition."""
    return df.withColumn("partition_id", F.spark_partition_id())


def with_empty_partitions(report: DataFrame, partitions: int) -> DataFrame:
    """Pad a report keyed by ``partition_id`` with a row of nulls for each empty partition."""
    partition_ids = report.sparkSession.range(partitions, numPartitions=1)
    return partition_ids.selectExpr("int(id) AS partition_id").join(
        report, "partition_id", "left"
    )


def find_hot_keys(
    df: DataFrame, key: str, partitions: int, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return keys with at least ``min_share`` of all rows, and their share of their partition."""
    row_count = F.col("row_count")
    total_rows = df.count()
    partition_id = partition_id_for_key(key, partitions).alias("partition_id")
    hot_keys = count_by_key(df, key, "row_count").filter(
        row_count >= math.ceil(min_share * total_rows)
    )
    key_stats = hot_keys.select("*", partition_id).join(
        count_by_key(df, partition_id, "load"), "partition_id"
    )
    return key_stats.select(
        key,
        row_count,
        (row_count / total_rows).alias("table_share"),
        "partition_id",
        (row_count / F.col("load")).alias("partition_share"),
    )


def _validate_partition_count(partitions: int) -> None:
    if partitions < 1:
        raise ValueError(f"there must be at least 1 partition, not {partitions}")
