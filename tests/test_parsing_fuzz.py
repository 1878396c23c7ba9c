"""Fuzz the line parsers against Python reference parsers using randomly mutated synthetic lines."""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from tallyworks.sources.archive import parse_events
from tallyworks.sources.delimited import PRODUCT_LINES, PURCHASE_LINES
from tallyworks.sources.feeds import get_malformed_lines, get_well_formed_rows
from tests.support import assert_rows, lines

PURCHASES = [
    "2024-02-28#10:00:00#214748364#25#-2#12.34",
    "0001-01-01##+7#025#0#99999999999999.995",
]
PRODUCTS = ["17#kettle#1.5e2#214748364", "-2147483648#a, b#.50#1"]
EVENTS = [
    '{"id":"12","type":"Push","actor":{"id":922337203685477580,"login":"a"},"x":[1.5,null]}',
    '{"created_at":"2024-02-28T23:59:59Z","payload":{"commits":[{"sha":"1"},{}]},"type":"\\u0041"}',
]


def mutate_texts(texts: list[str], alphabet: str, count: int = 20_000) -> list[str]:
    """Return sampled texts, each with up to three characters inserted, replaced or deleted."""
    rng, results = Random(1), []
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            replacement = rng.choice([*alphabet, "", "", ""])
            text = text[:index] + replacement + text[index + rng.randint(0, 1) :]
        results.append(text)
    return results


def read(text, pattern: str, convert):
    """Convert `text`, returning None if it does not match `pattern` or the conversion fails."""
    try:
        return convert(text) if re.fullmatch(pattern, text, re.ASCII) else None
    except (TypeError, ValueError):
        return None


def integer(text: str) -> int | None:
    value = read(text, r"[+-]?\d+", int)
    return value if value is not None and -(2**31) <= value < 2**31 else None


def reference_parse_amount(text: str) -> Decimal | None:
    value = read(text, r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", Decimal)
    if value is None or value.copy_abs() >= 10**15:
        return None
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def purchase(text: str) -> tuple | None:
    fields = text.rstrip("#").split("#")
    if len(fields) < 6 or None in (
        numbers := [*map(integer, fields[2:5]), reference_parse_amount(fields[5])]
    ):
        return None
    return read(fields[0], r"\d{4}-\d\d-\d\d", date.fromisoformat), fields[1], *numbers


def product(text: str) -> tuple | None:
    fields = text.rstrip("#").split("#")
    if len(fields) < 4 or integer(fields[0]) is None:
        return None
    return (
        integer(fields[0]),
        fields[1],
        reference_parse_amount(fields[2]),
        integer(fields[3]),
    )


def event(text: str) -> tuple | None:
    document = read(text, r"(?s)\s*\{.*", json.loads)

    def get_field(expected_type: type, *path: str):
        value = document
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return value if type(value) is expected_type else None

    if document is None:
        return None
    actor_id = get_field(int, "actor", "id")
    commits = get_field(list, "payload", "commits")
    timestamp_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"
    created_at = read(
        get_field(str, "created_at"), timestamp_pattern, datetime.fromisoformat
    )
    return (
        read(get_field(str, "id"), r"\d{1,18}", int),
        get_field(str, "type"),
        actor_id if actor_id is not None and -(2**63) <= actor_id < 2**63 else None,
        get_field(str, "actor", "login"),
        created_at and created_at.replace(tzinfo=None),
        None if commits is None else len(commits),
    )


def build_expected_rows(texts: list[str], reference_parser) -> list[tuple]:
    rows = [
        (line_id, *row)
        for line_id, row in enumerate(map(reference_parser, texts))
        if row
    ]
    assert 0.1 < len(rows) / len(texts) < 0.9
    return rows


def test_fuzzed_purchase_and_product_lines_match_reference(spark):
    for line_format, reference_parser, valid_lines in [
        (PURCHASE_LINES, purchase, PURCHASES),
        (PRODUCT_LINES, product, PRODUCTS),
    ]:
        texts = mutate_texts(valid_lines, "00159#+-. eEd,\t\n٣")
        df = lines(spark, texts)
        parsed = line_format.parse(df)
        assert_rows(
            get_well_formed_rows(parsed).drop("file_name"),
            build_expected_rows(texts, reference_parser),
        )
        assert_rows(
            get_malformed_lines(line_format.parse_unusual(df)),
            get_malformed_lines(parsed).collect(),
        )


def test_fuzzed_json_lines_match_reference(spark):
    texts = mutate_texts(EVENTS, '0189{}[]",:\\ -.eu\t\n\x00\x0cé\ufeff')
    events = get_well_formed_rows(parse_events(lines(spark, texts))).selectExpr(
        "line_id",
        "event_id",
        "event_type",
        "actor.*",
        "created_at",
        "array_size(payload.commits)",
    )
    assert_rows(events, build_expected_rows(texts, event))
