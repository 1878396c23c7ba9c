"""Run detection, sessionization and lookback counts over each key's time-ordered events.

A bot can produce a third of all events, so these operators never put all of a key's events into
one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    row_number_in_partition,
)
from tallyworks.workspace import materialize


def collapse_value_runs(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreaker: str,
    value: str,
    measure: str,
) -> DataFrame:
    """Collapse each key's events into maximal runs of the same ``value``. Inputs must be non-null.

    Each run has a 1-based ``run_no``, its start time as ``valid_from``, the next run's start time
    as ``valid_to``, and the sum of ``measure``. Runs are detected within each range partition of
    the sorted events and then merged across partition boundaries.
    """
    local_runs = materialize(
        _find_runs_within_partitions(events, key, time_col, tiebreaker, value, measure)
    )
    boundaries = local_runs.groupBy(RANGE_PARTITION_COLUMN, key).agg(
        F.min_by(value, "_row").alias("opening"),
        F.max_by(value, "_row").alias("closing"),
        F.count("*").alias("pieces"),
    )

    # This window has one row per key and partition. A run that spans partitions keeps its number.
    key_window = Window.partitionBy(key).orderBy(RANGE_PARTITION_COLUMN)
    is_continuation = (
        F.lag("closing").over(key_window).eqNullSafe(F.col("opening")).cast("int")
    )
    offsets = boundaries.withColumn(
        "new_runs", F.col("pieces") - is_continuation
    ).select(
        RANGE_PARTITION_COLUMN,
        key,
        (F.sum("new_runs").over(key_window) - F.col("pieces")).alias("_offset"),
    )
    local_run_no = F.row_number().over(
        Window.partitionBy(RANGE_PARTITION_COLUMN, key).orderBy("_row")
    )
    numbered_runs = local_runs.join(offsets, [RANGE_PARTITION_COLUMN, key]).withColumn(
        "_piece", local_run_no
    )

    # Also emit each local run under the previous run number to supply that run's valid_to.
    is_current_run = F.col("_back") == 0
    run_no = (F.col("_offset") + F.col("_piece") - F.col("_back")).cast("int")
    return (
        numbered_runs.withColumn("_back", F.explode(F.lit([0, 1])))
        .groupBy(key, run_no.alias("run_no"))
        .agg(
            F.max(F.when(is_current_run, F.col(value))).alias(value),
            F.min(F.when(is_current_run, F.col("valid_from"))).alias("valid_from"),
            F.min(F.when(~is_current_run, F.col("valid_from"))).alias("valid_to"),
            F.sum(F.when(is_current_run, F.col(measure))).alias(measure),
        )
        .filter(F.col("run_no") > 0)
    )


def _find_runs_within_partitions(
    events: DataFrame,
    key: str,
    time_col: str,
    tiebreaker: str,
    value: str,
    measure: str,
) -> DataFrame:
    """Find the runs in each range partition of the sorted events, with their starting ``_row``.

    Uses gaps-and-islands: rows are numbered by time, then by value and time. The difference is
    constant within a run and identifies it, so the events are shuffled only for the sort.
    """
    return (
        events.orderBy(key, time_col, tiebreaker)
        .withColumns(
            {
                RANGE_PARTITION_COLUMN: F.spark_partition_id(),
                "_row": row_number_in_partition(),
            }
        )
        .sortWithinPartitions(key, value, "_row")
        .withColumn("_run", F.col("_row") - row_number_in_partition())
        .groupBy(RANGE_PARTITION_COLUMN, key, value, "_run")
        .agg(
            F.min("_row").alias("_row"),
            F.min(time_col).alias("valid_from"),
            F.sum(measure).alias(measure),
        )
        .drop("_run")
    )


def merge_sessions(
    intervals: DataFrame, key: str, measure: str, gap: timedelta
) -> DataFrame:
    """Merge each key's intervals (``session_start``, ``session_end``) at most ``gap`` apart.

    An event is a zero-length interval, and earlier results can be merged incrementally with new
    events. Intervals starting in the same time bucket of length ``gap`` always share a session and
    are pre-aggregated, so a key's window has one row per bucket regardless of its event count.
    """
    session_aggs = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum(measure).alias(measure),
    )
    buckets = intervals.groupBy(key, time_bucket("session_start", gap)).agg(
        *session_aggs
    )
    key_window = Window.partitionBy(key).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_opens", F.col("session_start") > max_previous_end + F.lit(gap)
        )
        .withColumn("_session", F.count_if("_opens").over(key_window))
        .groupBy(key, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )


def lookback_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Add the event count (``matches``) and latest event time (``last_match``) to each probe row.

    Events match from ``lookback`` before the probe up to the probe's time, both inclusive. Keys and
    times must be non-null. To avoid a pairwise range join, time is split into buckets of length
    ``lookback``. Per key and bucket, a running sum adds arriving events and subtracts those from
    the previous bucket as they expire. Inputs are first reduced to distinct times, so a one-hour
    bucket has at most three rows per second if times are whole seconds.
    """
    arrival, probe, expiry = 0, 1, 2
    step, event_count = F.col("_step"), F.col("count")
    event_steps = (
        events.groupBy(*keys, time_col)
        .count()
        .withColumn("_step", F.explode(F.lit([arrival, expiry])))
        .withColumn(
            "_at",
            F.when(step == expiry, F.col(time_col) + F.lit(lookback)).otherwise(
                F.col(time_col)
            ),
        )
    )
    probe_times = probes.select(*keys, time_col).distinct()
    probe_steps = probe_times.withColumns(
        {"_step": F.lit(probe), "_at": F.col(time_col)}
    )
    timeline = probe_steps.unionByName(event_steps, allowMissingColumns=True)

    bucket_window = Window.partitionBy(*keys, "_slot").orderBy("_at", "_step")
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    added, expired = (
        F.when(step == step_type, event_count).otherwise(0)
        for step_type in (arrival, expiry)
    )
    matches = F.sum(expired).over(full_window) + F.sum(added - expired).over(
        running_window
    )
    latest_event_time = F.coalesce(
        F.max(F.when(step == arrival, F.col(time_col))).over(running_window),
        F.max(F.when(step == expiry, F.col(time_col))).over(full_window),
    )
    match_stats = (
        timeline.withColumn("_slot", time_bucket("_at", lookback))
        .withColumns(
            {"matches": matches, "last_match": F.when(matches > 0, latest_event_time)}
        )
        .filter(step == probe)
        .select(*probe_times.columns, "matches", "last_match")
    )
    joined = lookup_join(probes, match_stats, probe_times.columns)
    return joined.select(*probes.columns, "matches", "last_match")


def time_bucket(time_col: str, duration: timedelta) -> Column:
    """Return the index of a timestamp's ``duration``-long bucket, in any session time zone."""
    if duration <= timedelta(0):
        raise ValueError(f"the length of time must be positive, not {duration}")
    elapsed = F.col(time_col) - F.expr("TIMESTAMP_NTZ '0001-01-01'")
    return F.call_function("div", elapsed, F.lit(duration))
