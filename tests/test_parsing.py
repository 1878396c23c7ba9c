"""Tests for the raw line parsers. All input, including the malformed lines, is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyworks.functions.parsing import to_amount, to_day, to_integer, to_utc_time
from tallyworks.plans.ingest.archive_checks import infer_fields
from tallyworks.sources.archive import file_hour, parse_events
from tallyworks.sources.delimited import PRODUCT_LINES, PURCHASE_LINES
from tallyworks.sources.feeds import get_well_formed_rows
from tests.support import assert_rows, lines, get_physical_plan, table, collect_tuples

PARSER_CASES = {
    to_integer: {
        "+2": 2,
        "025": 25,
        "-0": 0,
        "0" * 40 + "1": 1,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2147483648", " 1", "1 ", "1\n", "1.0", "", "+", "1L", "١", "1e1"]
        ),
    },
    to_amount: {
        "12.34": Decimal("12.34"),
        " -1.005 ": Decimal("-1.01"),
        "1.004" + "9" * 50: Decimal("1.00"),
        ".5": Decimal("0.50"),
        "+5.": Decimal("5.00"),
        "1234e-2": Decimal("12.34"),
        "0.005": Decimal("0.01"),
        "0e99999999999": Decimal(0),
        "1e-999999999": Decimal(0),
        "999999999999999.99": Decimal("999999999999999.99"),
        "999999999999999.995": Decimal(10**15),
        **dict.fromkeys(
            ["1e15", "-1000000000000000.00", "1e2147483647", "NaN", "Infinity"]
        ),
        **dict.fromkeys(["1,50", "", ".", "e1", "1d", "0x1p3", "\t1", "1.50\n", "1 0"]),
    },
    to_day: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "2024-02", "2024-02-29 ", "0000-01-01", ""]
        ),
    },
    to_utc_time: {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2024-03-10T24:00:00Z", "2024-03-10T23:59:60Z", "2024-02-30T00:00:00Z"]
        ),
        **dict.fromkeys(
            ["2024-03-10T02:30:00", "2024-03-10 02:30:00Z", "2024-03-10T02:30:00.0Z"]
        ),
    },
    file_hour: {
        "2024-03-10-2.json.gz": datetime(2024, 3, 10, 2),
        "2024-03-10-23.json.gz": datetime(2024, 3, 10, 23),
        **dict.fromkeys(
            ["2024-03-10-02.json.gz", "2024-03-10-24.json.gz", "2024-03-10-2.json"]
        ),
        **dict.fromkeys(["old/2024-03-10-2.json.gz", "2024-02-30-2.json.gz"]),
    },
}


@pytest.mark.parametrize("read", PARSER_CASES)
def test_field_parsers(spark, cluster_like, read):
    df = lines(spark, list(PARSER_CASES[read]))
    assert (
        dict(collect_tuples(df.select("line_text", read(F.col("line_text")))))
        == PARSER_CASES[read]
    )


@pytest.mark.parametrize(
    ("read", "line", "column"),
    [
        (to_day, "{}#t#1#1#1#1.00", "txn_date"),
        (to_integer, "2024-01-01#t#1#1#{}#1.00", "items_num"),
        (to_amount, "2024-01-01#t#1#1#1#{}", "total_price"),
    ],
)
def test_line_parser_matches_field_parsers(spark, read, line, column):
    parsed = PURCHASE_LINES.parse(
        lines(spark, [line.format(text) for text in PARSER_CASES[read]])
    )
    assert [row[column] for row in parsed.collect()] == list(
        PARSER_CASES[read].values()
    )


def test_purchase_line_rejection_reasons(spark):
    reasons = {
        "junk##1#2#3#4": None,
        "##1#2#3#4#surplus##": None,
        "": "blank",
        " ": "short",
        "######": "short",
        "d#t#1#2#3#": "short",
        "d#t#x#2#3###": "short",
        "d#t##2#3#x": "bad_integer",
        "d#t#1#2#3##surplus": "bad_amount",
    }
    parsed = PURCHASE_LINES.parse(lines(spark, list(reasons)))
    assert dict(collect_tuples(parsed.select("line_text", "reason"))) == reasons


def test_product_lines_require_only_valid_id_and_four_fields(spark):
    texts = [
        '1# "a",  b #1.5#2#z',
        "2##1.5#2",
        "3#a#b#1.5#2",
        "4#x##",
        "5#x#1.5",
        "6.0#x#1#1",
    ]
    products = get_well_formed_rows(PRODUCT_LINES.parse(lines(spark, texts))).drop(
        "line_id", "file_name"
    )
    assert collect_tuples(products) == [
        (1, ' "a",  b ', Decimal("1.5"), 2),
        (2, "", Decimal("1.5"), 2),
        (3, "a", None, None),
    ]


def test_json_line_must_contain_exactly_one_object(spark):
    valid = ["{}", ' \t{"a" : 1} ', '{"a":1,"a":2}', '{"a":"],1]"}', '{"a":1e999}']
    invalid = [
        "{}{}",
        "{} x",
        "{},{}",
        "{},1",
        "{}]",
        "{},1]",
        "[{}]",
        "null",
        '"{}"',
        " ",
        '{"a":1',
    ]
    invalid += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{a:1}",
        '{"a":"\t"}',
        "{}//",
    ]
    reasons = [
        row.reason
        for row in parse_events(lines(spark, [*valid, *invalid, ""])).collect()
    ]
    assert reasons == [None] * len(valid) + ["bad_json"] * len(invalid) + ["blank"]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    texts = [
        '{"id":7,"type":["PushEvent"],"actor":{"id":"1","login":"a"},"repo":{"id":1.0,"name":2}}',
        '{"id":"007","actor":"{\\"login\\":\\"a\\"}","repo":{"id":9223372036854775808},"Type":"x"}',
        '{"id":"1234567890123456789","type":"","repo":{"id":-5},"payload":{"commits":{}}}',
        '{"id":"+1","payload":{"ref":"r","commits":[{"sha":"1","author":2},null,3]}}',
        '{"payload":{"commits":[{"sha":"1","author":"a","message":"m"},{"sha":2,"message":{}}]}}',
    ]
    events = parse_events(lines(spark, texts))
    assert collect_tuples(
        events.select("event_id", "event_type", "actor", "repo", "payload")
    ) == [
        (None, None, (None, "a"), (None, None), None),
        (7, None, None, (None, None), None),
        (None, "", None, (-5, None), (None, None, None)),
        (None, None, None, None, ("r", None, [("1", None, None), None, None])),
        (None, None, None, None, (None, None, [("1", "a", "m"), (None, None, None)])),
    ]


def test_duplicate_json_keys_use_last_value_and_escapes_are_decoded(spark):
    texts = [
        '{"type":"A","\\u0074ype":"Push\\u0045vent","actor":{"login":"a","login":"b"}}',
        '{"type":"A","type":1,"actor":{"login":"a"},"actor":"gone"}',
    ]
    events = parse_events(lines(spark, texts)).select("event_type", "actor.login")
    assert collect_tuples(events) == [("PushEvent", "b"), (None, None)]


def test_parsed_events_match_event_table_schema(spark):
    parsed = get_well_formed_rows(parse_events(lines(spark, ["{}"]))).drop(
        "line_id", "file_name"
    )
    assert parsed.dtypes == table(spark, "repo_events", []).dtypes


def test_filters_do_not_reparse_json(spark):
    events = get_well_formed_rows(parse_events(lines(spark, ["{}"]))).filter(
        "event_type = 'PushEvent'"
    )
    assert get_physical_plan(events).count("parseJson") == 1


def test_inferred_fields(spark):
    texts = [
        '{"a":1,"a":[[1,null],{"b":true},2,2]}',
        '{"a":null,"\\u0041":{"":"x"}}',
        '{"z":1}}',
    ]
    texts += ['{"z":NaN}', '[{"z":1}]', "", '{"z":' + "[" * 100_000]
    assert_rows(
        infer_fields(lines(spark, [*texts, texts[1]])),
        [
            ("a", "array", 1, False),
            ("a", "null", 2, False),
            ("a[]", "array", 1, True),
            ("a[]", "object", 1, True),
            ("a[]", "number", 1, True),
            ("a[][]", "number", 1, False),
            ("a[][]", "null", 1, False),
            ("a[].b", "boolean", 1, False),
            ("A", "object", 2, False),
            ("A.", "string", 2, False),
        ],
    )
