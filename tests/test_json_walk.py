"""Tests for JSON schema inference. All input is synthetic, including deliberate edge cases."""

import json

from tallyworks.plans.activity.all_fields import read_pushes
from tallyworks.plans.ingest.archive_checks import infer_fields
from tallyworks.sources.archive import parse_events
from tests.support import assert_rows, lines, get_physical_plan, write_lines


def test_field_counts_exclude_only_quarantined_lines(spark):
    oversized_values = [
        "[" * 1_100 + "]" * 1_100,
        "1" * 1_200,
        json.dumps({"k" * 60_000: 1}),
    ]
    valid_values = ["[" * 40 + "]" * 40, "1" * 200, json.dumps('\\":' * 100_000)]
    archive_df = lines(
        spark,
        [
            f'{{"seen": true, "x": {value}}}'
            for value in oversized_values + valid_values
        ],
    )
    assert_rows(
        parse_events(archive_df).groupBy("reason").count(), [(None, 3), ("bad_json", 3)]
    )
    fields_df = infer_fields(archive_df)
    counts = {
        (row.field_path, row.json_kind): row.line_count for row in fields_df.collect()
    }
    assert counts["seen", "boolean"] == 3 and counts["x" + "[]" * 39, "array"] == 1
    assert "Arrow" not in get_physical_plan(
        fields_df
    ) and "Python" not in get_physical_plan(fields_df)


def test_distinguishes_keys_from_key_like_values(spark):
    text = r'{"a1" : "x\":", "b\"-2": [-1.5e3, "7", null, false], "c": {"d": 1}, "c": {"e": {}}}'
    expected = [("a1", "string"), ('b"-2', "array"), ("c", "object"), ("c.e", "object")]
    mixed_type_rows = [
        ('b"-2[]', json_type, 2, True)
        for json_type in ("number", "string", "null", "boolean")
    ]
    fields_df = infer_fields(lines(spark, [text, text, text + "x"]))
    assert_rows(
        fields_df, [*((*field, 2, False) for field in expected), *mixed_type_rows]
    )


def test_push_schema_includes_fields_from_entire_archive(spark, tmp_path):
    json_lines = [
        '{"type":"PushEvent","n":1,"N":[{"ok":true},{}],"OBJECT<":null,"VOID":[]}',
        '{"type":"PushEvent","n":"1"}',
        '{"type":"WatchEvent","stars":3}',
        '{"type":"PushEvent"',
    ]
    pushes = read_pushes(spark, write_lines(tmp_path / "hour.json.gz", json_lines))
    expected = [
        *((n, "type", "PushEvent", None, None) for n in (1, 2)),
        (1, "n", None, 1.0, None),
        (1, "N[0].ok", None, None, True),
        (2, "n", "1", None, None),
    ]
    assert_rows(pushes.values(), expected)
    first, second = (row.event for row in pushes.preview().collect())
    assert set(first.asDict()) == {"type", "n", "N", "OBJECT<", "VOID", "stars"}
    assert (first.n.toPython(), second.n.toPython(), first.N[0].ok) == (1, "1", True)


def test_archive_without_valid_lines_returns_no_pushes(spark, tmp_path):
    assert (
        read_pushes(spark, write_lines(tmp_path / "hour.json", ["?"]))
        .preview()
        .collect()
        == []
    )
