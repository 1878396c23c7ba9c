"""Test that streaming results match batch results regardless of micro-batching or restarts."""

import os
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest

from tallyworks.functions.money import cast_decimals_to_double
from tallyworks.sources.feeds import open_feed
from tallyworks.sources.store import QUARANTINE, Store
from tallyworks.sources.tables import read_table, stream_table
from tallyworks.streaming import activity, retail
from tests.awkward_data import make_edge_case_tables, write_part
from tests.support import (
    assert_matches_sql_definition,
    assert_rows,
    stopping_at_commit,
    write_lines,
)


def promoted(lines, output):
    return retail.promote_purchases(lines, output).selectExpr(
        "line_id",
        "line_kind = 'bonus' AS is_bonus",
        *("txn_date", "customer_id", "item_id", "items_num", "total_price"),
    )


# Maps each SQL definition name to (job, streaming source table, *static tables).
JOBS = {
    "stream_promotions": (promoted, "purchase_lines"),
    "stream_customer_totals": (retail.keep_customer_totals, "purchases"),
    "stream_daily_product_revenue": (
        retail.keep_daily_revenue,
        "purchases",
        "products",
    ),
    "stream_employee_push_counts": (
        activity.keep_employee_pushes,
        "archive_lines",
        "employee_logins",
    ),
    "stream_hourly_event_counts": (activity.keep_hourly_counts, "repo_events"),
    "stream_push_sessions": (activity.keep_push_sessions, "repo_events"),
    "stream_pushes_before_pull_request": (
        activity.keep_pull_request_pushes,
        "repo_events",
    ),
}
PARTITION_COLUMNS = ("week", "month", "end_day", "opened_day")


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_after_restarts_and_late_data(
    spark, awkward_dir, tmp_path, name
):
    job, source_table, *static_tables = JOBS[name]
    rows = make_edge_case_tables()[source_table]
    output = str(tmp_path / "out")

    def run_job():
        stream = stream_table(spark, tmp_path, source_table, files_per_batch=1)
        return job(
            stream, *(read_table(spark, awkward_dir, t) for t in static_tables), output
        )

    for part_number in range(3):
        write_part(tmp_path, source_table, part_number, rows[5 + part_number :: 3])
    with stopping_at_commit(2, published=False):
        run_job()
    with stopping_at_commit(2, published=True):
        run_job()
    write_part(tmp_path, source_table, 3, [])
    write_part(tmp_path, source_table, 4, rows[:5])
    result_df = cast_decimals_to_double(run_job().drop(*PARTITION_COLUMNS))
    assert Store(spark, output).last_batch() == 4
    assert_matches_sql_definition(result_df, name, awkward_dir)


def test_applies_promotions_to_incoming_text_files(spark, tmp_path):
    # Synthetic lines, one of them malformed.
    for name in ("1.txt", "2.txt.gz"):
        write_lines(tmp_path / "feed" / name, ["2024-01-01#t#1#81#5#9", "bad"])
        stream = open_feed(spark, tmp_path / "feed").stream()
        result_df = retail.promote_purchases(stream, tmp_path / "out")
    expected = [(name, item) for name in ("1.txt", "2.txt.gz") for item in (81, 70)]
    assert_rows(result_df.select("file_name", "item_id"), expected)
    assert_rows(result_df.select("line_id"), zip([1, 1, 3, 3]))
    assert Store(spark, tmp_path / "out").read(QUARANTINE).count() == 2


def test_late_push_merges_sessions_across_midnight_without_rewriting_later_days(
    spark, tmp_path
):
    def ingest_pushes(part_number, *timestamps):
        pushes = [
            (part_number, "PushEvent", (1, "ann"), None, None, ts) for ts in timestamps
        ]
        write_part(tmp_path, "repo_events", part_number, pushes)
        return activity.keep_push_sessions(
            stream_table(spark, tmp_path, "repo_events"), store.path
        )

    store = Store(spark, tmp_path / "out")
    start = datetime(2024, 1, 1, 23, 20)
    end = datetime(2024, 1, 2, 0, 20)
    later = datetime(2024, 1, 9, 12)
    ingest_pushes(0, start, end, later)
    later_files = store.read(activity.SESSIONS, [date(2024, 1, 9)]).inputFiles()
    sessions_df = ingest_pushes(1, datetime(2024, 1, 1, 23, 50))
    assert_rows(
        sessions_df.drop("end_day"), [("ann", start, end, 3), ("ann", later, later, 1)]
    )
    assert (
        store.read(activity.SESSIONS, [date(2024, 1, 9)]).inputFiles()
        == later_files
        != []
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    for name, mtime in [
        ("new.txt", datetime(2024, 6, 1)),
        ("old.txt", datetime(2020, 1, 1)),
    ]:
        # A synthetic purchase line.
        path = write_lines(tmp_path / "feed" / name, ["2020-01-01#t#1#2#3#4"])
        os.utime(path, (mtime.timestamp(),) * 2)
        stream = open_feed(spark, tmp_path / "feed").stream()
        result_df = retail.promote_purchases(stream, tmp_path / "out")
    assert_rows(result_df.select("file_name"), [("new.txt",), ("old.txt",)])


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    retail.keep_customer_totals(stream_table(spark, awkward_dir, "purchases"), tmp_path)
    assert (
        "RocksDBStateStoreProvider" in Path(tmp_path, "_stream/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def rows_written_by_late_push(spark, tmp_path, job, table):
    """Seed 20 logins over nine days, then return the rows written for a late push by 'user 3'."""

    def make_event(event_id, event_type, user, day, minute):
        actor = (user, f"user {user}")
        created_at = datetime(2024, 1, day, 12, minute)
        return (
            event_id,
            event_type,
            actor,
            (1, "repo"),
            (None, "opened", None),
            created_at,
        )

    event_specs = [("PushEvent", 0), ("PullRequestEvent", 30)]
    cases = enumerate(product(event_specs, range(20), range(1, 10)))
    on_time = [
        make_event(n, kind, user, day, minute)
        for n, ((kind, minute), user, day) in cases
    ]
    for part_number, events in enumerate(
        [on_time, [make_event(-1, "PushEvent", 3, 2, 9)]]
    ):
        write_part(tmp_path, "repo_events", part_number, events)
        assert (
            job(stream_table(spark, tmp_path, "repo_events"), tmp_path / "out").count()
            == 180
        )
    return spark.read.parquet(str(max((tmp_path / "out" / table.name).iterdir())))


def test_late_push_rewrites_only_affected_session(spark, tmp_path):
    df = rows_written_by_late_push(
        spark, tmp_path, activity.keep_push_sessions, activity.SESSIONS
    )
    session_ends_df = df.selectExpr(
        "login", "day(session_end)", "minute(session_end)", "pushes"
    )
    assert_rows(session_ends_df, [("user 3", 2, 0, 0), ("user 3", 2, 9, 2)])


def test_late_push_recomputes_only_affected_pull_request(spark, tmp_path):
    job = activity.keep_pull_request_pushes
    table = activity.PULL_REQUESTS
    df = rows_written_by_late_push(spark, tmp_path, job, table)
    assert_rows(
        df.select("login", "opened_day", "pushes"), [("user 3", date(2024, 1, 2), 2)]
    )
