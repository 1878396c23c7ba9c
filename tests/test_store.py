"""Tests for atomic table commits and the shared workspace."""

from datetime import date
from types import SimpleNamespace

import pytest

from tallyworks.sources.filesystem import Location
from tallyworks.sources.store import Store, Table, append, replace
from tallyworks.workspace import materialize, get_shared_folder
from tests.support import assert_rows, stopping_at_commit

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
DAYS = Table("days", partition="day")
PLAIN = Table("plain")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "day date, key string, n int"
    )


def test_partition_overwrite_preserves_other_partitions(store, rows):
    store.commit(
        append(DAYS, rows((MONDAY, "a", 1), (TUESDAY, "a", 2), (None, "a", 3)))
    )
    store.commit(append(DAYS, rows((MONDAY, "b", 4))))
    tuesday_files = store.read(DAYS, [TUESDAY]).inputFiles()
    store.commit(replace(DAYS, rows((MONDAY, "c", 5)), [MONDAY, None]))
    assert_rows(store.read(DAYS), [(MONDAY, "c", 5), (TUESDAY, "a", 2)])
    assert store.read(DAYS, [TUESDAY]).inputFiles() == tuesday_files
    assert store.days(DAYS) == [MONDAY, TUESDAY]


KEYED_TABLES = [
    Table("days", partition="day", key=["day", "key"]),
    Table("plain", key=["day", "key"]),
    Table("weeks", "week", "trunc(day, 'week')", key=["day", "key"]),
]


@pytest.mark.parametrize("target", KEYED_TABLES, ids=lambda table: table.name)
def test_upsert_matches_null_keys(store, rows, target):
    initial_df = rows((MONDAY, None, 1), (MONDAY, "a", 1), (None, "a", 1))
    updates_df = rows((MONDAY, None, 2), (None, "a", 2), (TUESDAY, "a", 2))
    for batch_df in (initial_df, updates_df):
        store.commit(append(target, batch_df))
    assert_rows(
        store.read(target).drop("week"), [*updates_df.collect(), (MONDAY, "a", 1)]
    )


@pytest.mark.parametrize("target", KEYED_TABLES, ids=lambda table: table.name)
def test_merged_upserts_keep_latest_row_per_key(store, rows, target, monkeypatch):
    monkeypatch.setattr("tallyworks.sources.store.FOLDERS_PER_MERGE", 2)
    for n in range(7):
        store.commit(
            append(target, rows((None, "always", n), (MONDAY, f"once {n}", n)))
        )
        expected = [
            (None, "always", n),
            *((MONDAY, f"once {i}", i) for i in range(n + 1)),
        ]
        assert_rows(store.read(store.table(target.name)).drop("week"), expected)


def test_merging_upserts_preserves_older_files_and_tombstones(store, rows, monkeypatch):
    monkeypatch.setattr("tallyworks.sources.store.FOLDERS_PER_MERGE", 3)
    target = Table("plain", key=["key"], deleted="n = 0")

    def upsert_and_list_files(*updates) -> set[str]:
        for update in updates:
            store.commit(append(target, rows((MONDAY, *update))))
        return set(store.read(target).inputFiles())

    first_merge_files = upsert_and_list_files(("a", 1), ("b", 1), ("c", 1), ("a", 0))
    second_merge_files = upsert_and_list_files(("b", 2), ("d", 1), ("d", 2))
    assert len(first_merge_files & second_merge_files) == 1
    assert_rows(store.read(target).drop("day"), [("b", 2), ("c", 1), ("d", 2)])


@pytest.mark.parametrize("target", [DAYS, PLAIN], ids=lambda table: table.name)
def test_compaction_preserves_rows_and_leaves_old_folders_unused(store, rows, target):
    for n in range(3):
        store.commit(append(target, rows((MONDAY, "a", n))))
    assert store.unused_folders() == []
    store.compact(target)
    assert_rows(store.read(target), [(MONDAY, "a", n) for n in range(3)])
    (file,), unused_folders = store.read(target).inputFiles(), store.unused_folders()
    assert len(unused_folders) == 3 and not any(
        folder in file for folder in unused_folders
    )


def test_interrupted_commit_leaves_all_tables_unchanged(store, rows):
    old_df = rows((MONDAY, "old", 1))
    new_df = rows((MONDAY, "new", 2))
    store.commit(append(DAYS, old_df), append(PLAIN, old_df))
    with stopping_at_commit():
        store.commit(append(DAYS, new_df), replace(PLAIN, new_df))
    assert_rows(store.read(DAYS), old_df.collect())
    assert_rows(store.read(PLAIN), old_df.collect())


def test_reads_have_snapshot_isolation(store, rows):
    store.commit(append(PLAIN, rows((MONDAY, "old", 1))))
    snapshot_df = store.read(PLAIN)
    store.commit(replace(PLAIN, rows()))
    assert (snapshot_df.count(), store.read(PLAIN).count()) == (1, 0)


def test_empty_table_keeps_schema_and_missing_table_raises(store, rows):
    store.commit(append(DAYS, rows()))
    assert store.read(DAYS).dtypes == rows().dtypes
    with pytest.raises(FileNotFoundError, match="no table 'plain'"):
        store.read(PLAIN)


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, tmp_path / "1.json")
    location.publish_text("first")
    with pytest.raises(FileExistsError):
        location.publish_text("second")
    assert location.read_text() == "first"


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path).make_temporary_folder()


def test_materialize_writes_to_configured_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("target", [DAYS, PLAIN], ids=lambda table: table.name)
def test_small_appends_are_merged_to_limit_manifest_size(
    store, rows, target, monkeypatch
):
    monkeypatch.setattr("tallyworks.sources.store.FOLDERS_PER_MERGE", 2)
    for n in range(8):
        store.commit(append(target, rows((MONDAY, "a", n))))
    assert_rows(store.read(target), [(MONDAY, "a", n) for n in range(8)])
    assert (
        len({path.rpartition("/")[0] for path in store.read(target).inputFiles()}) == 4
    )


def test_deleted_key_is_excluded_until_reinserted(store, rows):
    target = Table("plain", key=["key"], deleted="n = 0")
    for batch in ([("a", 1), ("b", 1)], [("a", 0), ("b", 0)], [("b", 2)]):
        store.commit(append(target, rows(*((MONDAY, *row) for row in batch))))
    assert_rows(store.read(store.table("plain")), [(MONDAY, "b", 2)])
