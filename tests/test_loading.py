"""Tests for loads and merges under reruns and interrupted commits. All input is synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tallyworks.plans.ingest import loading
from tallyworks.plans.ingest.catalog import CATALOG, upsert_catalog
from tallyworks.plans.ingest.daily_sales import DAILY_SALES, update_daily_sales
from tallyworks.plans.ingest.history import merge_events
from tallyworks.sources.delimited import PRODUCT_LINES
from tallyworks.sources.feeds import MalformedLineError
from tallyworks.sources.store import QUARANTINE, Store, append
from tallyworks.sources.tables import table_path
from tests.awkward_data import write_part
from tests.support import assert_rows, stopping_at_commit, table, write_lines

VALID_LINES = {
    loading.ingest_purchases: "2024-01-01#t#1#2#3#4",
    loading.ingest_products: "1#name#2#3",
    loading.ingest_events: '{"created_at":"2024-01-01T00:00:00Z"}',
}


@pytest.fixture
def feed(tmp_path):
    return tmp_path / "feed"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


@pytest.mark.parametrize("ingest", VALID_LINES)
def test_each_file_is_loaded_exactly_once(spark, feed, store, ingest):
    valid_line = VALID_LINES[ingest]
    write_lines(feed / "1.gz", [valid_line, valid_line, "bad"])
    ingest(spark, feed, store.path)
    write_lines(feed / "2.gz", [valid_line, ""])
    with stopping_at_commit():
        ingest(spark, feed, store.path)
    for _ in range(2):
        loaded = ingest(spark, feed, store.path)
        assert_rows(loaded.groupBy("file_name").count(), [("1.gz", 2), ("2.gz", 1)])
    assert_rows(store.read(QUARANTINE).select("line_text"), [("bad",), ("",)])
    is_partitioned_by_day = all("=2024-01-01/" in path for path in loaded.inputFiles())
    assert is_partitioned_by_day == (ingest is not loading.ingest_products)


@pytest.mark.parametrize("ingest", VALID_LINES)
def test_strict_load_rejects_malformed_file_until_fixed(spark, feed, store, ingest):
    write_lines(feed / "1.txt", [VALID_LINES[ingest], "bad"])
    with pytest.raises(MalformedLineError, match="1.txt"):
        ingest(spark, feed, store.path, strict=True)
    write_lines(feed / "1.txt", [VALID_LINES[ingest]])
    assert ingest(spark, feed, store.path, strict=True).count() == 1


def test_backlog_load_resumes_after_last_commit(feed, store):
    for n in range(5):
        write_lines(feed / f"{n}.txt", [f"{n}#name#2#3"])

    def load():
        loading.load_new_files(
            store,
            feed,
            PRODUCT_LINES.parse,
            lambda df: append(loading.PRODUCTS, df),
            False,
            2,
        )

    with stopping_at_commit(2):
        load()
    assert store.read(loading.PRODUCTS).count() == 2
    load()
    assert_rows(store.read(loading.PRODUCTS).select("product_id"), zip(range(5)))


def test_catalog_upsert(spark, feed, store):
    price = Decimal(1)
    existing = [
        (1, "same", None, 1),
        (2, "twice", price, 1),
        (2, "twice", price, 1),
        (3, "old", price, 1),
    ]
    existing += [(4, "kept", price, 1)] * 2
    write_lines(feed / "a.txt", ["1#same#n/a#1", "2#twice#1#1", "3#overruled#1#1"])
    corrections = ["3#also overruled, in a larger file#1#1", "3#new#1#1", "5##1#1", "?"]
    write_lines(feed / "b.txt", corrections)
    merged = upsert_catalog(
        spark, feed, store.path, table(spark, "products", existing)
    ).collect()
    assert sorted(
        (row.product_id, row.product_name, row.outcome) for row in merged
    ) == [
        (1, "same", "unchanged"),
        (2, "twice", "updated"),
        (3, "new", "updated"),
        (4, "kept", "kept"),
        (4, "kept", "kept"),
        (5, "", "inserted"),
    ]
    rerun_result = upsert_catalog(spark, feed, store.path)
    assert_rows(rerun_result.drop("outcome"), [row[:4] for row in merged])
    assert store.read(QUARANTINE).count() == 1

    write_lines(feed / "c.txt", ["4#lost in the stop#1#1"])
    with stopping_at_commit():
        upsert_catalog(spark, feed, store.path)
    assert_rows(store.read(CATALOG), rerun_result.collect())


def test_first_upsert_creates_catalog(spark, feed, store):
    write_lines(feed / "a.txt", ["1#name#2#3"])
    assert_rows(
        upsert_catalog(spark, feed, store.path), [(1, "name", 2, 3, "inserted")]
    )


@pytest.mark.parametrize("published", [False, True])
def test_event_merge_deduplicates_by_event_id(spark, feed, store, published):
    def make_event(event_id, login):
        return json.dumps(
            {"id": event_id, "actor": {"login": login}, "payload": {"commits": [{}]}}
        )

    initial = table(
        spark, "repo_events", [(1, None, (None, "stored"), None, None, None)] * 2
    )
    incoming = [
        make_event("1", "x"),
        make_event("2", "first"),
        make_event("02", "x"),
        make_event(3, "x"),
    ]
    write_lines(feed / "1.gz", incoming)
    with stopping_at_commit(2, published):
        merge_events(spark, feed, store.path, initial)
    merge_events(spark, feed, store.path, initial)
    write_lines(feed / "2.gz", [make_event("2", "x"), make_event("3", "later")])
    history = merge_events(spark, feed, store.path, initial)
    assert_rows(
        history.selectExpr(
            "event_id", "actor.login", "array_size(payload.commits)", "origin"
        ),
        [
            (1, "stored", None, "history"),
            (2, "first", 1, "archive"),
            (3, "later", 1, "archive"),
        ],
    )
    assert_rows(
        store.read(QUARANTINE).select("line_text", "reason"),
        [(make_event(3, "x"), "no_id")],
    )


@pytest.mark.parametrize("published", [False, True])
def test_late_data_rewrites_only_affected_week_partitions(
    spark, feed, store, published
):
    january = date(2024, 1, 1)
    february = date(2024, 2, 5)
    history = [
        (day, "t", 1, 5, 1, Decimal(10), january) for day in (january, february, None)
    ]
    initial = table(spark, "purchases", history)
    write_lines(
        feed / "b.txt", ["2024-02-05#t#1#5#2#1.50", "undated#t#1#5#-1#-10", "bad"]
    )
    with stopping_at_commit(2, published):
        update_daily_sales(spark, feed, store.path, initial)
    january_files = store.read(DAILY_SALES, [january]).inputFiles()
    write_lines(feed / "a.txt", ["2024-02-05#t#1#5#2#1.50"])
    assert_rows(
        update_daily_sales(spark, feed, store.path, initial).drop("week"),
        [(january, 5, 1, 1, 10), (february, 5, 3, 5, 13), (None, 5, 2, 0, 0)],
    )
    assert store.read(DAILY_SALES, [january]).inputFiles() == january_files != []
    assert store.read(QUARANTINE).count() == 1


def test_same_file_name_in_two_folders_loads_both_with_unique_line_ids(
    spark, feed, store
):
    valid_line = VALID_LINES[loading.ingest_purchases]
    for folder in ("monday", "tuesday"):
        write_lines(feed / folder / "sales.txt.gz", [valid_line, "bad", valid_line])
        loaded = loading.ingest_purchases(spark, feed / folder, store.path)
    assert_rows(loaded.select("line_id"), zip([1, 3, 4, 6]))
    assert_rows(store.read(QUARANTINE).select("line_id"), zip([2, 5]))
    assert loading.ingest_purchases(spark, f"{feed}/*", store.path).count() == 4


def make_event_json(login: str, event_id: int) -> str:
    return json.dumps({"id": str(event_id), "actor": {"login": login}})


@pytest.mark.parametrize("files_per_commit", [1, 1000])
def test_merge_keeps_earliest_hour_regardless_of_file_size(
    spark, feed, store, files_per_commit
):
    write_lines(feed / "2024-04-22-2.json.gz", [make_event_json("early", 1)])
    write_lines(
        feed / "2024-04-22-10.json.gz", [make_event_json("late", n) for n in range(300)]
    )
    history = merge_events(spark, feed, store.path, files_per_commit=files_per_commit)
    assert_rows(history.filter("event_id = 1").select("actor.login"), [("early",)])


@pytest.mark.parametrize("files_per_commit", [1, 2, 1000])
def test_merge_keeps_lowest_line_id_when_files_interleave(
    spark, tmp_path, store, files_per_commit
):
    file_events = zip("abcabcd", [1, 2, 3, 3, 1, 2, 3])
    rows = [
        (n, file, make_event_json(f"line {n}", event_id))
        for n, (file, event_id) in enumerate(file_events)
    ]
    write_part(tmp_path, "archive_lines", 0, rows)
    feed = table_path(tmp_path, "archive_lines")
    with stopping_at_commit(1, published=True):
        merge_events(spark, feed, store.path, files_per_commit=files_per_commit)
    history = merge_events(spark, feed, store.path, files_per_commit=files_per_commit)
    expected = [(1, "line 0"), (2, "line 1"), (3, "line 2")]
    assert_rows(history.select("event_id", "actor.login"), expected)
