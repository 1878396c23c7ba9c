"""Test queries against hand-computed results on synthetic rows with ties, nulls and edge values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyworks.registry import QUERIES
from tests.awkward_data import write_tables
from tests.support import assert_rows

# The 1st, 8th and 15th are Mondays.
D1, D2, D7, D8, D15 = (date(2024, 1, day) for day in (1, 2, 7, 8, 15))
EVE = datetime(2024, 1, 1, 23, 59, 59)
MIDNIGHT = datetime(2024, 1, 2)
LOWEST, HIGHEST = -(2**31), 2**31 - 1


def make_purchase(day, customer_id, item_id, units, price, arrived=None) -> tuple:
    return (
        day,
        "t",
        customer_id,
        item_id,
        units,
        price and Decimal(price),
        arrived or day,
    )


def make_push_payload(*commits: tuple) -> tuple:
    return "main", None, [(sha, author, "text") for sha, author in commits]


ANN_PUSH_PAYLOAD = make_push_payload(
    ("s1", "A@x.invalid"), ("s1", "a@x.invalid"), (None, "a@x.invalid")
)
TABLES = {
    "purchases": [
        make_purchase(D1, 1, 25, 2, "100"),
        make_purchase(D1, 2, 25, 1, "10"),
        make_purchase(D1, 2, 25, 1, "10", arrived=D7),
        make_purchase(D7, 3, 81, 5, "95"),
        make_purchase(D8, 2, 81, 4, None),
        make_purchase(D15, 1, 25, -1, "-50"),
        make_purchase(None, None, None, None, "7", arrived=D1),
        make_purchase(D8, 4, 25, 1, "100.01"),
        make_purchase(D8, 5, 25, 1, "1.00"),
        make_purchase(D8, 5, 25, 1, "0.99"),
        make_purchase(D8, None, 9, 1, "45"),
    ],
    "products": [
        (25, "b", Decimal(1), 1),
        (25, "b", None, 1),
        (81, "B", Decimal(2), 2),
        (81, None, Decimal(2), 2),
        (70, "a", Decimal(1), 1),
    ],
    "repo_events": [
        *[(1, "PushEvent", (1, "ann"), (10, "r"), ANN_PUSH_PAYLOAD, EVE)] * 2,
        (
            2,
            "PushEvent",
            (2, "Bob"),
            (10, "r"),
            make_push_payload(("s2", "a@x.invalid")),
            EVE,
        ),
        (3, "PushEvent", (2, "Bob"), (11, "q"), make_push_payload(), MIDNIGHT),
        (4, "PushEvent", (1, ""), (11, "q"), None, MIDNIGHT),
        (5, "PushEvent", None, (10, "r"), None, None),
        (6, "pushevent", (3, "cy"), None, None, MIDNIGHT),
    ],
    "employee_logins": [("ann",), ("ann",), ("",), ("cy",), (" BOB",), ("dee",)],
    "archive_lines": [
        (
            1,
            "2024-01-01-23.json.gz",
            '{"type":"PushEvent","created_at":"2024-01-01T23:00:00Z"}',
        ),
        (2, "2024-01-01-23.json.gz", '{"created_at":"2024-01-01T22:59:59Z"}'),
        (3, "2024-01-02-1.json.gz", "{"),
        (4, "2024-01-02-05.json.gz", "{}"),
    ],
    "number_list": [(1, LOWEST), (2, LOWEST), (5, None), (7, 0), (9, -3)],
    "word_list": list(enumerate(["b", "B", "", None, "b"])),
    "int_pairs": [*[(-1, HIGHEST), (None, None)] * 2, (3, 5), *[(4, 1)] * 195],
}

EXPECTED_REVENUE_BY_NAME = [
    (1, 81, "B", 2, 2, 95),
    (2, 25, "b", 1, 1, 172),
    (3, 25, "b", None, 1, 172),
    (4, 81, None, 2, 2, 95),
]
EXPECTED_THRESHOLD_SWEEP = {
    (25, 1): (6, 4, 11.1),
    (25, 2): (1, 1, 5),
    **{(81, units): (2, 2, 4.75) for units in (1, 2, 3, 4)},
    (81, 5): (1, 1, 4.75),
    (9, 1): (1, 0, 2.25),
}
EXPECTED = {
    "customer_leaderboard": [
        (1, 2, 45, 2, 3),
        (2, 3, 20, 1, 4),
        (3, 2, 95, 3, 2),
        (4, 1, 100.01, 5, 1),
        (5, 2, 1.99, 4, 5),
    ],
    "customer_stats": [
        (1, 2, 1, -50, 100, 50, 25, D1, D15),
        (2, 3, 2, 10, 10, 20, 10, D1, D8),
        (3, 1, 1, 95, 95, 95, 95, D7, D7),
        (4, 1, 1, 100.01, 100.01, 100.01, 100.01, D8, D8),
        (5, 2, 1, 0.99, 1, 1.99, 0.995, D8, D8),
        (None, 2, 1, 7, 45, 52, 26, D8, D8),
    ],
    "customer_rfm_scores": [
        (1, 0, 2, 50, 5, 3, 3),
        (2, 7, 3, 20, 2, 5, 2),
        (3, 8, 1, 95, 1, 1, 4),
        (4, 7, 1, 100.01, 2, 1, 5),
        (5, 7, 2, 1.99, 2, 3, 1),
    ],
    "customer_cohort_retention": [
        (D1, True, 0, 2, 2, 1),
        (D1, True, 2, 1, 2, 0.5),
        (D1, False, 0, 1, 1, 1),
        (D1, False, 1, 1, 1, 1),
        (D8, False, 0, 2, 2, 1),
    ],
    "top_customers_per_product": [
        (25, 1, 4, 100.01, 1),
        (25, 2, 1, 50, 2),
        (25, 3, 2, 20, 2),
        (81, 1, 3, 95, 1),
        (81, 2, 2, 0, 1),
    ],
    "product_revenue": EXPECTED_REVENUE_BY_NAME,
    "product_revenue_top10": EXPECTED_REVENUE_BY_NAME,
    "product_revenue_share": [
        (25, 172, 1, 172, 172 / 312),
        (81, 95, 2, 267, 267 / 312),
        (9, 45, 3, 312, 1),
    ],
    "promo_bonus_count": [(12, 1)],
    "promo_daily_cost": [
        (D1, 1, 5, 0, 1, 115),
        (D7, 0, 0, 1, 1, 95),
        (D8, 0, 0, 0, 0, 147),
        (D15, 0, 0, 0, 0, -50),
        (None, 0, 0, 0, 0, 7),
    ],
    "promo_missed_by_split_lines": [(2, D1, 25, 2, 2, 20), (5, D8, 25, 2, 2, 1.99)],
    "promo_returns": [(1, 25, D15, 1, 1, D1)],
    "promo_threshold_sweep": [
        (item, units, *EXPECTED_THRESHOLD_SWEEP.get((item, units), (0, 0, 0)))
        for item in (25, 81, 9)
        for units in range(1, 11)
    ],
    "unknown_items_sold": [(9, 1, 45, D8, D8), (None, 1, 7, None, None)],
    "repeated_purchases": [(D1, "t", 2, 25, 1, 10, 2, D1, D7, 10)],
    "purchase_lateness": [(0, 9, 302, 0.9), (6, 1, 10, 1)],
    "unit_price_outliers": [(D8, 4, 25, 1, 100.01, 10), (D8, 5, 25, 1, 0.99, 10)],
    "push_event_extract": [
        *[(1, EVE, "ann", "r", "main", 3)] * 2,
        (2, EVE, "Bob", "r", "main", 1),
        (3, MIDNIGHT, "Bob", "q", "main", 0),
        (4, MIDNIGHT, "", "q", None, None),
        (5, None, None, "r", None, None),
    ],
    "push_leaderboard": [
        ("Bob", 2, 1, False, None),
        ("ann", 2, 2, True, 1),
        ("", 1, 3, True, 2),
        (None, 1, 4, False, None),
    ],
    "event_leaderboard_top10": [("Bob", 2, 1), ("ann", 2, 2), ("", 1, 3), (None, 1, 4)],
    "allowlisted_leaderboard": [("ann", 2, 1), ("", 1, 2)],
    "account_leaderboard": [(1, "", 2, 1), (2, "Bob", 2, 2)],
    "daily_top_pushers": [
        (D1, 1, "ann", 2, None),
        (D1, 2, "Bob", 1, None),
        (D2, 1, "", 1, None),
        (D2, 2, "Bob", 1, 2),
    ],
    "repo_employee_share": [(10, 4, 2, 2, 1, 0.5), (11, 2, 2, 1, 1, 0.5)],
    "commit_author_totals": [("a@x.invalid", 2, 2, 1)],
    "employee_list_audit": [
        ("ann", 2, 2, 2, "pushing"),
        ("", 1, 1, 1, "pushing"),
        ("cy", 1, 1, 0, "no_pushes"),
        (" BOB", 1, 0, 0, "near_match"),
        ("dee", 1, 0, 0, "unseen"),
    ],
    "archive_hour_coverage": [
        (datetime(2024, 1, 1, 23), 2, 0, 1, 1),
        (MIDNIGHT, 0, 0, 0, 0),
        (datetime(2024, 1, 2, 1), 1, 1, 0, 0),
    ],
    "square_map": [
        (1, LOWEST, 2**62),
        (2, LOWEST, 2**62),
        (5, None, None),
        (7, 0, 0),
        (9, -3, 9),
    ],
    "sum_of_squares": [(4, Decimal(2**63 + 9))],
    "even_filter": [(1, LOWEST), (2, LOWEST), (7, 0)],
    "key_count_sorted": [("", 1, 1), ("B", 1, 2), ("b", 2, 3), (None, 1, 4)],
    "combine_stats": [
        (-1, 2, 2, 2 * HIGHEST, HIGHEST, HIGHEST, HIGHEST),
        (None, 2, 0, None, None, None, None),
        (3, 1, 1, 5, 5, 5, 5),
        (4, 195, 195, 195, 1, 1, 1),
    ],
    "key_skew_report": [
        (-1, 2, 0.01, 3, 2 / 3),
        (None, 2, 0.01, 0, 2 / 197),
        (4, 195, 0.975, 0, 195 / 197),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("examples"), TABLES, files=2)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    result_df = QUERIES[name](spark, example_dir)
    double_mask = [dtype == "double" for _, dtype in result_df.dtypes]

    def cast_doubles(row: tuple) -> list:
        fields = zip(row, double_mask, strict=True)
        return [
            float(val) if is_double and val is not None else val
            for val, is_double in fields
        ]

    assert_rows(result_df, map(cast_doubles, EXPECTED[name]))


def test_bundle_rules_include_confidence_of_exactly_20_percent(spark, tmp_path):
    baskets = [[1, 2, 2]] * 5 + [[1]] * 16 + [[1, 4]] * 4 + [[3, None]] * 5
    rows = [
        make_purchase(D1, n, item, 1, "1")
        for n, items in enumerate(baskets)
        for item in items
    ]
    rules_df = QUERIES["bundle_rules"](
        spark, write_tables(tmp_path, {"purchases": rows})
    )
    assert_rows(rules_df, [("1", 2, 5, 0.2, 1.2), ("2", 1, 5, 1.0, 1.2)])


def test_sales_use_catalog_price_as_of_transaction_date(spark, tmp_path):
    file1 = "catalog-2024-01-02.txt"
    file2 = "catalog-2024-01-08.txt"
    catalog = [
        (file1, "1#old#9#9"),
        (file1, "1#a#0.05#2"),
        (file2, "1#b#1#0"),
        ("x", "1#c#1#1"),
    ]
    sales = [
        ("2024-01-01", 1),
        ("2024-01-02", 1),
        ("2024-01-07", -1),
        ("2024-01-08", 1),
        ("?", 1),
    ]
    tables = {
        "product_lines": [(n, *line) for n, line in enumerate(catalog)],
        "purchase_lines": [
            (n, "f", f"{d}#t#7#1#{units}#1") for n, (d, units) in enumerate(sales)
        ],
    }
    priced_df = QUERIES["sales_at_catalog_price"](spark, write_tables(tmp_path, tables))
    expected = [
        (0, D1, 1, 1.0, None, None, None, None),
        (1, D2, 1, 1.0, D2, "a", 0.03, 0.97),
        (2, D7, 1, 1.0, D2, "a", -0.03, 1.03),
        (3, D8, 1, 1.0, D8, "b", None, None),
        (4, None, 1, 1.0, None, None, None, None),
    ]
    assert_rows(priced_df, expected)


def test_sales_cube_distinguishes_subtotals_from_nulls(spark, example_dir):
    cube_df = QUERIES["sales_cube"](spark, example_dir).filter(
        "rolled_up >= 5 AND item_id IS NULL"
    )
    expected = [
        (5, None, None, None, 1, 0, 0, 7.0),
        (6, None, None, "bonus", 1, 1, 1, 0.0),
        (6, None, None, "discounted", 1, 1, 2, 95.0),
        (6, None, None, "regular", 10, 5, 14, 219.0),
        (7, None, None, None, 12, 5, 17, 314.0),
    ]
    assert_rows(cube_df, expected)


def test_warehouse_deduplicates_commits_and_uses_current_names(spark, example_dir):
    expected = [
        (10, "s1", "r", 1, EVE, 1, "ann", "A@x.invalid", "text", 1),
        (10, "s2", "r", 2, EVE, 2, "Bob", "a@x.invalid", "text", 1),
    ]
    assert_rows(QUERIES["event_warehouse_load"](spark, example_dir), expected)
