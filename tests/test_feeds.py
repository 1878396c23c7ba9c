"""Tests for reading text files, hour ranges and the employee list."""

from datetime import datetime

import pytest

from tallyworks.sources.archive import (
    build_hourly_glob,
    read_employees,
    read_json_events,
)
from tallyworks.sources.feeds import expand_ranges, open_feed
from tests.support import (
    assert_rows,
    partition_sizes,
    settings,
    collect_tuples,
    write_lines,
)


def test_text_feed_reads_all_lines_from_plain_and_compressed_files(spark, tmp_path):
    write_lines(tmp_path / "a.txt", ["x", "", "x"])
    write_lines(tmp_path / "b.txt.gz", ["é"])
    lines_df = open_feed(spark, tmp_path).lines()
    assert lines_df.columns == ["line_id", "file_name", "line_text"]
    assert len({row.line_id for row in lines_df.collect()}) == 4
    expected = [("a.txt", "x"), ("a.txt", ""), ("a.txt", "x"), ("b.txt.gz", "é")]
    assert_rows(lines_df.drop("line_id"), expected)


def test_only_requested_files_are_opened(spark, tmp_path):
    write_lines(tmp_path / "a b.txt", ["x"])
    # Deliberately corrupt file that cannot be decompressed.
    (tmp_path / "broken.gz").write_bytes(b"not gzip")
    feed = open_feed(spark, tmp_path)
    paths = sorted(row.file_path for row in feed.files().collect())
    assert len(paths) == 2
    assert [row.line_text for row in feed.lines_in_order(paths[:1]).collect()] == ["x"]


def test_line_ids_are_sequential_across_splits_and_files(spark, tmp_path):
    texts = [f"line {n}" for n in range(300)]
    write_lines(tmp_path / "1.txt", texts[:20])
    write_lines(tmp_path / "2.txt", texts[20:])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        lines_df = open_feed(spark, tmp_path).lines_in_order().orderBy("line_id")
        assert collect_tuples(lines_df.select("line_id", "line_text")) == list(
            enumerate(texts, start=1)
        )


def test_large_compressed_file_is_repartitioned(spark, tmp_path):
    write_lines(tmp_path / "a.gz", ["the same line"] * 1000)
    feed = open_feed(spark, tmp_path)
    baseline_df = feed.lines()
    with settings(spark, {"spark.tallyworks.largeFileBytes": "10"}):
        repartitioned_df = feed.lines()
    assert (
        partition_sizes(baseline_df) == [1000]
        and max(partition_sizes(repartitioned_df)) < 400
    )
    assert_rows(repartitioned_df, baseline_df.collect())


def test_expands_shell_brace_ranges():
    assert expand_ranges("{08..10}-{0..2}-{a,b}") == "{08,09,10}-{0,1,2}-{a,b}"
    assert expand_ranges("{0..10}").endswith(",9,10}")


def test_hour_range_crosses_midnight_and_skips_missing_hours(spark, tmp_path):
    for name in ("22-22", "22-23", "23-1", "23-2", "23-10"):
        write_lines(tmp_path / f"2024-04-{name}.json.gz", [name])
    pattern = build_hourly_glob(
        tmp_path, datetime(2024, 4, 22, 23, 30), datetime(2024, 4, 23, 1)
    )
    assert_rows(
        open_feed(spark, pattern).lines().select("line_text"), [("22-23",), ("23-1",)]
    )
    with pytest.raises(ValueError, match="before it starts"):
        build_hourly_glob(tmp_path, datetime(2024, 4, 23), datetime(2024, 4, 22))


def test_reads_json_events_with_inferred_or_explicit_schema(spark, tmp_path):
    write_lines(
        tmp_path / "h-0.json.gz",
        ['{"type":"PushEvent","actor":{"login":"a"},"extra":1}'],
    )
    pattern = f"{tmp_path}/h-{{0..23}}.json.gz"
    assert collect_tuples(
        read_json_events(spark, pattern).select("actor.login", "extra")
    ) == [("a", 1)]
    assert collect_tuples(read_json_events(spark, pattern, "type string")) == [
        ("PushEvent",)
    ]


def test_employee_list_is_deduplicated_without_normalization(spark, tmp_path):
    path = write_lines(tmp_path / "staff.txt", ["ann", "ann", "Ann", " ann", ""])
    assert_rows(read_employees(spark, path), [("ann",), ("Ann",), (" ann",), ("",)])
    with pytest.raises(
        FileNotFoundError, match="employee list .*nobody.txt does not exist"
    ):
        read_employees(spark, tmp_path / "nobody.txt")
