"""Streaming event jobs. Each returns its output table; ``every`` is the trigger interval."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import filter_by_membership, lookup_join
from tallyworks.operators.rows import filter_not_null
from tallyworks.operators.timelines import time_bucket, lookback_join, merge_sessions
from tallyworks.plans.activity.pushes import flatten_pushes, is_push
from tallyworks.plans.activity.report import parse_pushes
from tallyworks.sources.store import Change, Store, Table, append, replace
from tallyworks.streaming.runner import upsert_stream, run_stream
from tallyworks.workspace import checkpoint

EMPLOYEE_PUSHES = Table("employee_pushes", key=["login"])
HOURLY_COUNTS = Table("hourly_counts", "month", "trunc(date(hour_start), 'month')")
SESSIONS = Table(
    "sessions",
    "end_day",
    "date(session_end)",
    key=["login", "session_end"],
    deleted="pushes = 0",
)
SESSION_DAYS = Table("session_days")
SEEN_EVENTS = Table("seen_events", "event_day", "date(created_at)")
PULL_REQUESTS = Table(
    "pull_requests", "opened_day", "date(opened_at)", key=["event_id"]
)


def keep_employee_pushes(
    lines: DataFrame, employees: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain each employee's push count and latest push time, skipping malformed JSON lines."""
    counts = (
        filter_by_membership(flatten_pushes(parse_pushes(lines)), employees, "login")
        .groupBy("login")
        .agg(F.count("*").alias("pushes"), F.max("created_at").alias("last_push_at"))
    )
    return upsert_stream(counts, output, EMPLOYEE_PUSHES, every)


def keep_hourly_counts(
    events: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain distinct event counts per hour and event type.

    Processed ids are stored by day, so duplicates are dropped no matter how late they arrive.
    """
    store = Store(events.sparkSession, output)
    group_cols = ["hour_start", "event_type"]

    def build_changes(new_events: DataFrame) -> list[Change]:
        hour_start = F.window("created_at", "1 hour")["start"].alias("hour_start")
        counts = new_events.select(
            hour_start, "event_type", F.lit(1).alias("event_count")
        )
        months = []
        if store.has(HOURLY_COUNTS):
            months = HOURLY_COUNTS.partitions_of(counts)
            counts = counts.unionByName(
                store.read(HOURLY_COUNTS, months).select(*counts.columns)
            )
        totals = counts.groupBy(*group_cols).agg(
            F.sum("event_count").alias("event_count")
        )
        return [append(SEEN_EVENTS, new_events), replace(HOURLY_COUNTS, totals, months)]

    valid_events = filter_not_null(events, "created_at").select(
        "event_id", "event_type", "created_at"
    )
    run_stream(
        valid_events,
        store,
        build_changes,
        every,
        prepare=partial(_deduplicate_events, store),
    )
    return store.read(HOURLY_COUNTS)


def keep_push_sessions(
    events: DataFrame,
    output: str,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> DataFrame:
    """Sessionize each login's pushes, grouping consecutive pushes at most ``gap`` apart.

    The output table holds the state. New pushes are merged with the same login's sessions in the
    candidate date partitions, and only changed sessions are written. Late pushes can thus extend
    or merge sessions, and open sessions are visible immediately. Spark's session windows would
    delay results until the watermark passes and drop pushes that arrive after it.
    """
    store = Store(events.sparkSession, output)

    def build_changes(pushes: DataFrame) -> list[Change]:
        stored, stored_ranges = pushes.limit(0), []
        if store.has(SESSIONS):
            candidates = store.read(
                SESSIONS, _find_candidate_session_days(store, pushes, gap)
            ).drop("end_day")
            stored = lookup_join(
                candidates, pushes.select("login").distinct(), ["login"], "left_semi"
            )
            stored_ranges = [store.read(SESSION_DAYS)]
        changed = checkpoint(_changed_sessions(stored, pushes, gap))
        date_ranges = SESSIONS.with_partition(changed)
        date_ranges = date_ranges.selectExpr(
            "end_day", "date(session_start) AS first_day"
        )
        by_end_day = reduce(DataFrame.unionByName, stored_ranges, date_ranges).groupBy(
            "end_day"
        )
        first_days = by_end_day.agg(F.min("first_day").alias("first_day"))
        return [append(SESSIONS, changed), replace(SESSION_DAYS, first_days)]

    pushes = filter_not_null(flatten_pushes(events), "login", "created_at").selectExpr(
        "login",
        "created_at AS session_start",
        "created_at AS session_end",
        "1L AS pushes",
    )
    run_stream(pushes, store, build_changes, every)
    return store.read(SESSIONS)


def _changed_sessions(
    stored: DataFrame, pushes: DataFrame, gap: timedelta
) -> DataFrame:
    """Return new and updated sessions, plus tombstones (0 pushes) for obsolete session keys."""
    merged = merge_sessions(stored.unionByName(pushes), "login", "pushes", gap)
    joined = merged.alias("new").join(stored.alias("old"), list(SESSIONS.key), "full")
    return joined.filter("NOT new.pushes <=> old.pushes").selectExpr(
        "login",
        "coalesce(new.session_start, old.session_start) AS session_start",
        "session_end",
        "zeroifnull(new.pushes) AS pushes",
    )


def _find_candidate_session_days(
    store: Store, pushes: DataFrame, gap: timedelta
) -> list[date]:
    """Return the date partitions containing sessions that ``pushes`` may extend.

    ``SESSION_DAYS`` indexes each partition's earliest session start, so no sessions are scanned,
    and a very late push reads only nearby days rather than all later ones. Collects one row per day.
    """
    margin_days = gap.days + 1
    nearby_days = _shift_days(
        SESSIONS.partitions_of(pushes), range(-margin_days, margin_days + 1)
    )
    date_ranges = store.read(SESSION_DAYS).collect()
    return [
        end
        for end, start in date_ranges
        if any(start <= day <= end for day in nearby_days)
    ]


def keep_pull_request_pushes(
    events: DataFrame,
    output: str,
    span: timedelta = timedelta(hours=1),
    every: str | None = None,
) -> DataFrame:
    """For each opened pull request, count its author's pushes to the repo in the prior ``span``.

    Deduplicated pushes and pull requests are stored by day. A batch recomputes only pull requests
    with a matching author and repository in the same or next time bucket of length ``span``, so a
    push is counted even if it arrives long after its pull request.
    """
    store = Store(events.sparkSession, output)
    join_keys = ["login", "repo_id"]
    bucket = time_bucket("created_at", span)
    margin_days = (2 * span).days + 1

    def find_nearby_events(
        new_events: DataFrame, candidates: DataFrame, offsets: list[int]
    ) -> DataFrame:
        buckets = new_events.select(
            *join_keys, F.explode(F.array(*(bucket + n for n in offsets))).alias("slot")
        )
        bucketed = candidates.select(*new_events.columns, bucket.alias("slot"))
        matched = lookup_join(
            bucketed, buckets.distinct(), buckets.columns, "left_semi"
        )
        return matched.select(*new_events.columns)

    def build_changes(new_events: DataFrame) -> list[Change]:
        pull_requests = new_events.filter("opens")
        pushes = new_events.filter("NOT opens")
        if store.has(SEEN_EVENTS):
            days = _shift_days(
                SEEN_EVENTS.partitions_of(new_events),
                range(-margin_days, margin_days + 1),
            )
            stored = store.read(SEEN_EVENTS, days)
            pull_requests = pull_requests.union(
                find_nearby_events(pushes, stored.filter("opens"), [0, 1])
            )
            pushes = pushes.union(
                find_nearby_events(new_events, stored.filter("NOT opens"), [-1, 0, 1])
            )
        push_counts = lookback_join(
            pull_requests, pushes, join_keys, "created_at", span
        )
        push_counts = push_counts.drop("opens").withColumnsRenamed(
            {
                "created_at": "opened_at",
                "matches": "pushes",
                "last_match": "last_push_at",
            }
        )
        return [append(SEEN_EVENTS, new_events), append(PULL_REQUESTS, push_counts)]

    is_pr_opened = (F.col("event_type") == "PullRequestEvent") & (
        F.col("payload.action") == "opened"
    )
    relevant_events = events.filter(is_push() | is_pr_opened).select(
        "event_id",
        "actor.login",
        F.expr("repo.id AS repo_id"),
        "created_at",
        is_pr_opened.alias("opens"),
    )
    relevant_events = filter_not_null(relevant_events, "login", "repo_id", "created_at")
    run_stream(
        relevant_events,
        store,
        build_changes,
        every,
        prepare=partial(_deduplicate_events, store),
    )
    return store.read(PULL_REQUESTS)


def _deduplicate_events(store: Store, batch: DataFrame) -> DataFrame:
    """Deduplicate events within the batch and against ``SEEN_EVENTS``.

    Duplicates are exact copies, so only the batch's date partitions are read. A streaming
    ``dropDuplicates`` would keep every id in state and shuffle all copies of an id to one task.
    """
    if not store.has(SEEN_EVENTS):
        return batch.distinct()
    seen_events = store.read(SEEN_EVENTS, SEEN_EVENTS.partitions_of(batch))
    return batch.distinct().join(
        seen_events.select("event_id"), "event_id", "left_anti"
    )


def _shift_days(days: Iterable[date], offsets: Iterable[int]) -> list[date]:
    """Apply each offset to each day and return the distinct dates, dropping out-of-range ones."""
    ordinals = {day.toordinal() + offset for offset in offsets for day in days}
    return [
        date.fromordinal(n) for n in sorted(ordinals) if 1 <= n <= date.max.toordinal()
    ]
