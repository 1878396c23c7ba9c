"""Merge hourly event files into a deduplicated event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.ordering import first_per_group
from tallyworks.plans.ingest.loading import FILES_PER_COMMIT, load_new_files
from tallyworks.sources.archive import parse_events
from tallyworks.sources.store import Change, Store, Table, append

HISTORY = Table("history", partition="event_day", derived_from="date(created_at)")

EVENT_COLUMNS = ("event_id", "event_type", "actor", "repo", "payload", "created_at")


def merge_events(
    spark: SparkSession,
    feed_path: str,
    output: str,
    initial: DataFrame | None = None,
    strict: bool = False,
    files_per_commit: int = FILES_PER_COMMIT,
) -> DataFrame:
    """Insert new events from unprocessed files into the ``history`` table and return the table.

    The table is seeded with the deduplicated ``initial`` events, with ``origin`` 'history'. New
    events get ``origin`` 'archive' and are deduplicated by keeping the first occurrence across all
    new files, in hour order. Existing events are never updated. Events without an id are
    quarantined as 'no_id'.
    """
    store = Store(spark, output)
    if initial is not None and not store.has(HISTORY):
        deduplicated = first_per_group(initial, ["event_id"], ["event_id"])
        store.commit(append(HISTORY, _with_origin(deduplicated, "history")))

    def insert_new_events(events: DataFrame) -> Change:
        new_events = first_per_group(events, ["event_id"], ["line_id"])
        if store.has(HISTORY):
            # Ids mostly increase over time, so Parquet predicate pushdown skips most of the history.
            min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
            existing = store.read(HISTORY).filter(
                F.col("event_id").between(min_id, max_id)
            )
            new_events = new_events.join(
                existing.select("event_id"), "event_id", "left_anti"
            )
        return append(HISTORY, _with_origin(new_events, "archive"))

    load_new_files(
        store, feed_path, _parse_with_ids, insert_new_events, strict, files_per_commit
    )
    return store.read(HISTORY)


def _parse_with_ids(lines: DataFrame) -> DataFrame:
    reason = F.coalesce("reason", F.when(F.isnull("event_id"), "no_id"))
    return parse_events(lines).withColumn("reason", reason)


def _with_origin(events: DataFrame, origin: str) -> DataFrame:
    return events.select(*EVENT_COLUMNS, F.lit(origin).alias("origin"))
