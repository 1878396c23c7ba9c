"""Jobs that repartition rows and report per-partition statistics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.gathering import collect_runs, count_values, decode_runs
from tallyworks.operators.layout import (
    repartition_by_key,
    repartition_evenly,
    with_empty_partitions,
    with_partition_id,
)
from tallyworks.operators.rows import repeat


class KeyLayout(NamedTuple):
    """Co-partitioned pairs and per-key lists of non-null values, with a report on both."""

    pairs: DataFrame
    lists: DataFrame
    report: DataFrame

    def gathered_contents(self) -> DataFrame:
        """Return each list with its ``partition_id``; empty partitions get a null key and list."""
        empty_partitions = self.report.filter(
            "stage = 'gathered' AND key_count = 0"
        ).select("partition_id")
        return with_partition_id(self.lists).unionByName(
            empty_partitions, allowMissingColumns=True
        )


class EvenLayout(NamedTuple):
    """A list split into contiguous partitions, with a per-partition report."""

    numbers: DataFrame
    report: DataFrame


def lay_out_by_key(pairs: DataFrame, partitions: int = 4) -> KeyLayout:
    """Partition the pairs and their per-key value lists by ``pair_key`` mod ``partitions``.

    The report has one row per partition for each stage: 'hashed' (one record per pair) and
    'gathered' (one record per key). It uses Spark's actual partition ids instead of recomputing
    them. Duplicate pairs are pre-aggregated across the cluster and shuffled as one row, so a hot
    key does not overload its partition. They are expanded again only if the caller reads them.
    """
    key, frequency = "pair_key", F.col("times")
    partitioned = repartition_by_key(
        count_values(pairs, key, F.col("pair_value")), key, partitions, "home"
    )
    grouped = (
        partitioned.withColumn("hashed_in", F.spark_partition_id())
        .groupBy("home", "hashed_in", key)
        .agg(
            collect_runs(keep_nulls=False).alias("runs"),
            F.sum(frequency).alias("pairs"),
            F.sum(F.when(F.isnotnull("value"), frequency)).alias("size"),
            F.sum(F.col("value") * frequency).alias("sum"),
        )
    )
    return KeyLayout(
        pairs=repeat(partitioned, "times").select(
            key, F.col("value").alias("pair_value")
        ),
        lists=grouped.select(key, decode_runs(F.col("runs")).alias("value_list")),
        report=_stage_report(grouped.drop("runs"), partitions),
    )


def _stage_report(key_stats: DataFrame, partitions: int) -> DataFrame:
    """Compute partition statistics for both stages in a single pass.

    Each key counts toward the partition of its pairs ('hashed') and of its list ('gathered').
    """
    stage_rows = key_stats.withColumn("gathered_in", F.spark_partition_id()).selectExpr(
        "*",
        """stack(2, 'hashed', hashed_in, pairs, 'gathered', gathered_in, 1L)
           AS (stage, partition_id, records)""",
    )
    partition_stats = stage_rows.groupBy("stage", "partition_id").agg(
        F.sum("records").alias("record_count"),
        F.count("*").alias("key_count"),
        F.sum("size").alias("value_count"),
        F.sum("sum").alias("value_sum"),
        F.max("size").alias("largest_key_values"),
    )
    all_partitions = key_stats.sparkSession.range(
        partitions, numPartitions=1
    ).selectExpr(
        "explode(array('hashed', 'gathered')) AS stage", "int(id) AS partition_id"
    )
    return all_partitions.join(partition_stats, all_partitions.columns, "left").fillna(
        0
    )


def lay_out_evenly(numbers: DataFrame, partitions: int = 12) -> EvenLayout:
    """Split a list of (``pos``, ``num``) rows into partitions whose sizes differ by at most 1."""
    partitioned = repartition_evenly(numbers, ["pos"], partitions)
    partition_stats = (
        with_partition_id(partitioned)
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
            F.sum("num").alias("num_sum"),
        )
    )
    report = with_empty_partitions(partition_stats, partitions).fillna(
        0, ["row_count", "num_sum"]
    )
    return EvenLayout(partitioned, report)
