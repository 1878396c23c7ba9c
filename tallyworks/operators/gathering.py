"""Collect each key's values into sorted arrays.

Duplicate values are counted before collection, so a hot key is shuffled as a short run-length
encoded list of (value, times) *runs* and decoded only in the final projection. An array is still a
single cell, which Spark limits to 2 GB; ``collect_sorted_chunks`` has no such limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.ordering import with_running_totals


def count_values(pairs: DataFrame, key: str, value: Column) -> DataFrame:
    """Return one row per ``key`` and distinct ``value``, with its count as ``times``."""
    return pairs.groupBy(key, value.alias("value")).agg(F.count("*").alias("times"))


def collect_runs(keep_nulls: bool) -> Column:
    """Aggregate a key's ``count_values`` rows into an ascending array of runs, nulls last."""
    is_null = F.isnull("value")
    run = F.struct(is_null.alias("missing"), "value", "times")
    return F.sort_array(F.collect_list(run if keep_nulls else F.when(~is_null, run)))


def decode_runs(runs: Column) -> Column:
    """Expand run-length encoded ``runs`` into the full array of values."""
    return F.flatten(
        F.transform(
            runs, lambda run: F.array_repeat(run["value"], run["times"].cast("int"))
        )
    )


def collect_sorted_values(
    pairs: DataFrame, key: str, value: Column, output_col: str, keep_nulls: bool = True
) -> DataFrame:
    """Collect each key's values into an ascending array, with duplicates kept and nulls last."""
    value_counts = count_values(pairs, key, value)
    return value_counts.groupBy(key).agg(
        decode_runs(collect_runs(keep_nulls)).alias(output_col)
    )


def collect_sorted_chunks(
    pairs: DataFrame, key: str, value: Column, output_col: str, chunk_size: int
) -> DataFrame:
    """Return the arrays of ``collect_sorted_values``, split into rows of ``chunk_size`` values.

    ``chunk_no`` starts at 1. No task holds all of a key's values, so keys can be of any size.
    """
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be at least 1, not {chunk_size}")
    run_length = F.col("times")
    run_end = F.col("last")
    chunk_no = F.col("chunk_no")
    runs = with_running_totals(
        count_values(pairs, key, value),
        [F.asc_nulls_last("value")],
        {"last": run_length},
        within=[key],
    )
    chunk_numbers = F.expr(
        f"sequence((last - times) div {chunk_size} + 1, (last - 1) div {chunk_size} + 1)"
    )
    chunk_end = chunk_no * chunk_size
    overlap = F.least(run_end, chunk_end) - F.greatest(
        run_end - run_length, chunk_end - chunk_size
    )
    split_runs = runs.withColumn("chunk_no", F.explode(chunk_numbers)).withColumn(
        "times", overlap
    )
    return split_runs.groupBy(key, "chunk_no").agg(
        decode_runs(collect_runs(True)).alias(output_col)
    )
