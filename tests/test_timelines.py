"""Test value runs, sessionization and lookback counts against brute-force implementations."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest

from tallyworks.operators.timelines import (
    lookback_join,
    merge_sessions,
    collapse_value_runs,
)
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("cluster_like")

START = datetime(2024, 3, 10)
HOUR = timedelta(hours=1)


def random_boundary_timestamps(
    rng: Random, count: int, num_buckets: int
) -> list[datetime]:
    """Return random timestamps on, just before or just after half-hour bucket boundaries."""
    return [
        START
        + timedelta(minutes=30 * rng.randrange(num_buckets), microseconds=offset_us)
        for offset_us in rng.choices([-1, 0, 0, 1, 60_000_000], k=count)
    ]


@pytest.mark.parametrize("values", ["a", "aaaaaaaaaaaaab", "ab"])
def test_value_runs_are_merged_across_buckets(spark, values):
    rng = Random(1)
    events = sorted(
        (rng.choice([1, 2, 2, 2, 2, 3]), ts, n, rng.choice(values), rng.randint(0, 2))
        for n, ts in enumerate(random_boundary_timestamps(rng, 200, 3))
    )
    expected = []
    for key, key_events in groupby(events, lambda event: event[0]):
        runs = [list(run) for _, run in groupby(key_events, lambda event: event[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for run_number, (run, end) in enumerate(zip(runs, end_times), start=1):
            expected.append(
                (key, run_number, run[0][3], run[0][1], end, sum(e[4] for e in run))
            )
    df = spark.createDataFrame(
        events, "key int, at timestamp_ntz, id int, value string, n int"
    )
    assert_rows(collapse_value_runs(df, "key", "at", "id", "value", "n"), expected)


def test_incremental_session_merge_matches_full_merge(spark):
    timestamps = random_boundary_timestamps(Random(2), 150, 200)
    sessions = []
    for ts in sorted(timestamps):
        if not sessions or ts - sessions[-1][-1] > HOUR / 2:
            sessions.append([])
        sessions[-1].append(ts)

    schema = "key int, session_start timestamp_ntz, session_end timestamp_ntz, n bigint"
    rows = [(1, ts, ts, 1) for ts in timestamps]
    old_df, new_df = (spark.createDataFrame(rows[n::2], schema) for n in (0, 1))
    for df in (
        old_df.union(new_df),
        merge_sessions(old_df, "key", "n", HOUR / 2).union(new_df),
    ):
        merged_df = merge_sessions(df, "key", "n", HOUR / 2)
        assert_rows(
            merged_df,
            [(1, session[0], session[-1], len(session)) for session in sessions],
        )


def test_lookback_window_bounds_are_inclusive(spark):
    rng = Random(3)
    events = [(rng.choice("aab"), ts) for ts in random_boundary_timestamps(rng, 80, 60)]
    probes = [
        (rng.choice("abc"), ts) for ts in random_boundary_timestamps(rng, 300, 64)
    ]
    expected = []
    for key, ts in probes:
        matches = [
            event_ts
            for k, event_ts in events
            if k == key and ts - HOUR <= event_ts <= ts
        ]
        expected.append((key, ts, len(matches), max(matches, default=None)))
    dfs = (
        spark.createDataFrame(r, "key string, at timestamp_ntz")
        for r in (probes, events)
    )
    assert_rows(lookback_join(*dfs, ["key"], "at", HOUR), expected)
