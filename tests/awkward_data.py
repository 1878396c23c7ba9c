"""Small edge-case datasets with many nulls, ties, duplicates, boundary values and hot keys.

All data, including the corrupted lines and email addresses, is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.tables import SCHEMAS, table_path

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
NAMES = ["", " ", "a", "A", "a ", "b", "Z", "é", "é", "～", "\U0001f9fa", 'x,"y']
LOGINS = ["", "Ann", "ann", " ann", "Émile", "～", "\U0001f9fa", "@7", "7"] + [
    f"user{n}" for n in range(30)
]
EVENT_TYPES = (
    ["PushEvent"] * 6 + ["PullRequestEvent"] * 3 + ["pushevent", "PushEvent ", "Watch"]
)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    events = _make_events(rng, range(1, 700))
    return {
        "purchases": _make_purchases(rng),
        "products": _make_products(rng),
        "purchase_lines": _make_purchase_lines(rng),
        "product_lines": _make_product_lines(rng),
        "repo_events": rng.sample(
            with_duplicates := events + events[::9] * 2, len(with_duplicates)
        ),
        "archive_lines": _make_archive_lines(rng),
        "employee_logins": [
            (login,) for login in ["", "ann", "ann", "USER1 ", "user2", "nobody"]
        ],
        "word_list": _make_list_rows(rng, lambda: _skewed_choice(rng, "a", NAMES)),
        "number_list": _make_list_rows(rng, lambda: _random_number(rng)),
        "int_pairs": [
            (_skewed_choice(rng, 5, range(-60, 60)), _random_number(rng))
            for _ in range(1800)
        ]
        + [
            (-(2**63), None),
            (2**63 - 1, INT_MIN),
            (2**63 - 1, INT_MIN),
            (2**63 - 1, -2),
        ],
    }


def make_boundary_value_tables() -> dict[str, list[tuple]]:
    """Build the edge-case tables with extra rows for minimum and maximum dates and numbers."""
    tables = make_edge_case_tables()
    max_price = Decimal("9999999999999999.99")
    boundaries = [
        (datetime.min, -(2**63), -max_price),
        (datetime.max, 2**63 - 1, max_price),
    ]
    for index, (timestamp, number, price) in enumerate(boundaries * 2):
        day, row_id = timestamp.date(), 10**6 + 2 * index
        for item_id in (25, number):
            tables["purchases"].append((day, "t", number, item_id, 2, price, day))
        tables["products"].append((number, "far", price, INT_MIN))
        tables["purchase_lines"].append(
            (row_id, "d.txt", f"{day}#t#1#25#2#999999999999999.99")
        )
        nested_fields = [
            {"id": number, "login": "far"},
            {"id": number},
            {"action": "opened"},
        ]
        tables["repo_events"].append((row_id, "PushEvent", *nested_fields, timestamp))
        tables["repo_events"].append(
            (row_id + 1, "PullRequestEvent", *nested_fields, timestamp)
        )
        event = {
            "id": "9" * 18,
            "created_at": f"{timestamp.isoformat(timespec='seconds')}Z",
        }
        tables["archive_lines"].append((row_id, "far.json.gz", json.dumps(event)))
    return tables


def write_tables(folder: Path, tables: dict[str, list[tuple]], files: int = 3) -> str:
    for name, rows in tables.items():
        for part_index in range(files):
            write_part(folder, name, part_index, rows[part_index::files])
    return str(folder)


def write_part(folder: Path, name: str, part_index: int, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path = Path(table_path(folder, name)) / f"part-{part_index}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def _skewed_choice(rng: Random, hot_value, other_values):
    """Return ``hot_value`` a third of the time, else one of ``other_values`` or, rarely, None."""
    return (
        hot_value
        if rng.random() < 1 / 3
        else _maybe_null(rng, rng.choice(other_values))
    )


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.06 else value


def _random_number(rng: Random):
    edge_value = rng.choice([0, INT_MIN, INT_MAX, 257, 263, -1, -7])
    return _maybe_null(rng, edge_value if rng.random() < 0.08 else rng.randint(1, 12))


def _make_list_rows(rng: Random, make_value) -> list[tuple]:
    positions = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 10**6), 199)]
    return [(position, make_value()) for position in positions]


def _make_purchases(rng: Random) -> list[tuple]:
    days = [
        date(2023, 12, 29) + timedelta(n)
        for n in (0, 2, 3, 4, 9, 20, 21, 33, 40, 47, 55)
    ]
    prices = [
        Decimal(text) for text in "0 0.01 0.05 1.01 2.50 10 10 -10 99.99 25000".split()
    ]
    rows = [
        (
            _skewed_choice(rng, days[3], days),
            _skewed_choice(rng, "10:00:00", ["", "10:00", "23:59:59"]),
            _skewed_choice(rng, 7, range(-2, 25)),
            _skewed_choice(rng, 25, [81, 81, 81, -1, *range(1, 14)]),
            _skewed_choice(rng, 1, [-1, 0, 1, 2, 2, 3, 4, 5, 11, INT_MAX]),
            _maybe_null(rng, rng.choice(prices)),
            rng.choice(days),
        )
        for _ in range(900)
    ]
    null_customer_row = (date(2024, 1, 5), None, None, 3, 1, None, days[0])
    return [*rows, *rows[:30], *[rows[0]] * 50, null_customer_row]


def _make_products(rng: Random) -> list[tuple]:
    ids = [*range(4, 20), 4, 5, 70, 81, *[25] * 12]
    return [
        (
            product_id,
            _skewed_choice(rng, "a", NAMES),
            _skewed_choice(rng, Decimal(1), [Decimal(2)]),
            count,
        )
        for product_id, count in zip(ids, rng.choices([1, 1, None], k=len(ids)))
    ]


def _make_feed_rows(lines: list[str], files: list[str], rng: Random) -> list[tuple]:
    return [(3 * n, rng.choice(files), line) for n, line in enumerate(lines)]


def _make_purchase_lines(rng: Random) -> list[tuple]:
    field_choices = [
        ["2024-01-02"] * 4 + ["2024-02-29", "2023-02-29", "2024-1-2", "", "02/01/2024"],
        ["10:00:00", "", '"9:30'],
        ["7"] * 6 + ["+3", "003", "-1", "4", "5", " 1", "2147483648"],
        ["25", "25", "025", "81", "81", "5", "6", "7", "900", "1.0"],
        ["1", "2", "4", "5", "+5", "-1", "0", "2147483647", ""],
        ["10.00"] * 6
        + ["1.005", "-1.005", " 2.5 ", ".5", "5.", "1e2", "1e15", "NaN", "1,50", ""],
    ]
    lines = [
        "#".join(map(rng.choice, field_choices))
        + rng.choice(["", "", "", "##", "#surplus"])
        for _ in range(400)
    ]
    lines += ["", "#", "a#b", "a#b#c#d#e#f", *lines[:20]]
    return _make_feed_rows(lines, ["a.txt", "b.txt", "c.txt"], rng)


def _make_product_lines(rng: Random) -> list[tuple]:
    field_choices = [
        [*map(str, range(1, 12)), "25", "25", "+70", "81", " 4", "x"],
        ["a"] * 6 + NAMES + ["no#1"],
        ["1", "1.00", "2.004", "n/a", ""],
        ["1", "1", "1", "1.0", ""],
    ]
    lines = ["#".join(map(rng.choice, field_choices)) for _ in range(60)] + [
        "",
        "9#short",
    ]
    return _make_feed_rows(lines, ["new.txt", "old.txt"], rng)


def _make_events(rng: Random, ids: range) -> list[tuple]:
    def make_commit():
        authors = [
            "a@mail.invalid",
            "A@MAIL.invalid",
            " a@mail.invalid",
            "É@x.invalid",
            "",
        ]
        fields = {
            "sha": _skewed_choice(rng, "00", ["0a", "0A", "1", "2"]),
            "message": "text",
        }
        return _maybe_null(
            rng, fields | {"author": _maybe_null(rng, rng.choice(authors))}
        )

    def make_event(event_id: int) -> tuple:
        user_index = _skewed_choice(rng, 0, range(len(LOGINS)))
        login = (
            "bot" if user_index == 0 and rng.random() < 0.8 else LOGINS[user_index or 0]
        )
        repo = {
            "id": _maybe_null(rng, (user_index or 0) // 3 + (rng.random() < 0.04)),
            "name": "r",
        }
        payload = {
            "ref": _maybe_null(rng, "main"),
            "action": _skewed_choice(rng, "opened", ["opened", "closed", "Opened"]),
            "commits": _maybe_null(
                rng, [make_commit() for _ in range(rng.randint(0, 3))]
            ),
        }
        # This three-day range spans the start of daylight saving time in New York.
        created_at = datetime(2024, 3, 9) + timedelta(
            minutes=30 * rng.randrange(144), seconds=rng.choice([0, 0, 1])
        )
        actor = {"id": user_index and user_index // 2, "login": _maybe_null(rng, login)}
        values = (rng.choice(EVENT_TYPES), actor, repo, payload, created_at)
        return (event_id, *(_maybe_null(rng, value) for value in values))

    return [make_event(event_id) for event_id in ids]


def _make_archive_lines(rng: Random) -> list[tuple]:
    lines = []
    for event_id, event_type, actor, repo, payload, created_at in _make_events(
        rng, range(650, 900)
    ):
        record = {
            "id": str(event_id - event_id % 2),
            "type": event_type,
            "actor": actor,
            "repo": repo,
        }
        record |= {
            "payload": payload,
            "created_at": created_at and f"{created_at.isoformat()}Z",
        }
        if rng.random() < 0.25:
            invalid_values = [
                7,
                1.5,
                "x",
                "2024-02-30T00:00:00Z",
                True,
                [[1], "a"],
                {"id": "1", "login": 1},
            ]
            record[rng.choice(list(record))] = rng.choice(invalid_values)
        line = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        mutations = [
            line[:-9],
            line + "x",
            line + line,
            f" {line} ",
            line.replace("hE", "h\\u0045"),
        ]
        lines.append(rng.choice(mutations) if rng.random() < 0.15 else line)
    lines += ["", " ", "[]", "null", "{}", "plain text", *lines[:10]]
    files = [f"2024-03-10-{hour}.json.gz" for hour in (0, 2, 2, 3, 10, "05", 24)]
    return _make_feed_rows(
        lines, [*files, "2024-03-09-23.json.gz", "2024-02-30-1.json.gz"], rng
    )
