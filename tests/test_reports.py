"""File-based tests for the retail report, push report and backfill. All input is synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tallyworks.plans.activity.report import run_push_report
from tallyworks.plans.retail.backfill import backfill_daily_report
from tallyworks.plans.retail.products import not_sold, unsold_streaks
from tallyworks.plans.retail.promotions import Promotions, apply_promotions
from tallyworks.plans.retail.report import sort_report, run_retail_report
from tallyworks.sources.feeds import MalformedLineError
from tallyworks.sources.store import QUARANTINE, Store
from tests.support import assert_rows, table, collect_tuples, write_lines

CATALOG = ["25#kettle#1#1", "81#Atlas#1#1", "70#comb#1#1", "3#Zither#1#1", "oops"]
PURCHASES = [
    "2024-01-01#09:00#1#25#2#100.00",
    "2024-01-01#09:00#2#25#1#48.00",
    "2024-01-01#09:00#2#25#1#48.00",
    "2024-01-01#09:00#3#81#5#10.00",
    "2024-01-01#09:00#3#81#4#10.00",
    "2024-01-01#09:00#4#999#1#1.00",
    "2024-01-01#09:00#4#3#1#NaN",
]
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def paths(tmp_path):
    catalog_path = write_lines(tmp_path / "catalog.txt", CATALOG)
    return (
        catalog_path,
        write_lines(tmp_path / "purchases.txt", PURCHASES),
        str(tmp_path / "out"),
    )


def purchases(spark, *lines):
    rows = [
        (day, "t", 1, item, units, Decimal(price), MONDAY)
        for day, item, units, price in lines
    ]
    return table(spark, "purchases", rows)


def test_retail_report(spark, paths):
    assert collect_tuples(sort_report(run_retail_report(spark, *paths))) == [
        ("transactions", None, None, 7, None),
        ("most_transactions", 3, None, 3, None),
        ("highest_spend", 2, None, None, 96.0),
        ("product_revenue", 81, "Atlas", 1, 20.0),
        ("product_revenue", 25, "kettle", 2, 196.0),
        ("not_sold", 3, "Zither", None, None),
        ("not_sold", 70, "comb", None, None),
    ]
    quarantine = (
        Store(spark, paths[2])
        .read(QUARANTINE)
        .select("file_name", "line_text", "reason")
    )
    expected = [
        ("catalog.txt", "oops", "short"),
        ("purchases.txt", PURCHASES[-1], "bad_amount"),
    ]
    assert_rows(quarantine, expected)


def test_retail_report_with_custom_promotions(spark, paths):
    promotions = Promotions(
        discount_rate=Decimal("0.001"), bonus_item=25, bonus_min_items=1
    )
    report = sort_report(run_retail_report(spark, *paths, promotions))
    assert collect_tuples(report.select("subject_id", "n", "amount"))[:3] == [
        (None, 9, None),
        (2, 4, None),
        (1, None, 99.9),
    ]


def test_strict_retail_report_fails_without_writing_output(spark, paths, tmp_path):
    with pytest.raises(MalformedLineError, match="catalog.txt: short line 'oops'"):
        run_retail_report(spark, *paths, strict=True)
    assert not (tmp_path / "out").exists()


def test_line_can_qualify_for_both_promotions(spark):
    promotions = Promotions(bonus_item=25, bonus_min_items=2, gift_item=25)
    result = apply_promotions(purchases(spark, (MONDAY, 25, 2, "0.01")), promotions)
    assert collect_tuples(result.select("items_num", "total_price", "line_kind")) == [
        (2, Decimal("0.0095"), "discounted"),
        (1, 0, "bonus"),
    ]
    with pytest.raises(ValueError, match="discount rate"):
        Promotions(discount_rate=Decimal(5))


def test_finds_unsold_products_for_given_day(spark):
    sales = purchases(spark, (MONDAY, 70, 0, "0"), (TUESDAY, 81, 5, "1"))
    catalog = table(spark, "products", [(70, None, None, None), (81, None, None, None)])
    for day, expected in [(None, [70]), (MONDAY, [81]), (WEDNESDAY, [70, 81])]:
        assert (
            sorted(row.product_id for row in not_sold(sales, catalog, day).collect())
            == expected
        )


def test_unsold_streaks_handle_minimum_date(spark):
    sales = purchases(
        spark, (date.min, 1, 1, "1"), (MONDAY, 1, 1, "1"), (WEDNESDAY, 2, 1, "1")
    )
    streaks = unsold_streaks(sales, table(spark, "products", [(1, None, None, None)]))
    assert_rows(streaks, [(1, 2, (MONDAY - date.min).days - 1, date(1, 1, 2), 2)])


def test_backfill_overwrites_only_requested_days(spark, tmp_path):
    catalog = table(spark, "products", [])
    initial = purchases(
        spark, *((day, 1, 1, "1") for day in (MONDAY, TUESDAY, WEDNESDAY))
    )
    backfill_daily_report(initial, catalog, tmp_path)
    corrected = purchases(spark, (MONDAY, 1, 1, "2"), (TUESDAY, 1, 1, "2"))
    stored = backfill_daily_report(
        corrected, catalog, tmp_path, days=[TUESDAY, WEDNESDAY]
    )
    assert_rows(stored.select("txn_date", "top_spend"), [(MONDAY, 1), (TUESDAY, 2)])


def test_push_report(spark, tmp_path):
    def make_events(event_type, logins):
        return [
            json.dumps({"type": event_type, "actor": {"login": login}})
            for login in logins
        ]

    users = [f"user{n:02}" for n in range(12)]
    write_lines(
        tmp_path / "d-0.json.gz", make_events("PushEvent", [*users, "ann", *[None] * 3])
    )
    write_lines(
        tmp_path / "d-1.json.gz",
        [*make_events("PushEvent", users), '{"type":"PushEvent"'],
    )
    write_lines(
        tmp_path / "d-2.json.gz", make_events("WatchEvent", ["bob", "PushEvent"])
    )
    write_lines(tmp_path / "d-9.json.gz", make_events("PushEvent", ["bob"]))
    employees_path = write_lines(
        tmp_path / "staff.txt", ["ann", "ann", "bob", "USER00", "user11"]
    )

    report = run_push_report(spark, f"{tmp_path}/d-{{0..5}}.json.gz", employees_path)
    assert report.preview.count() == 10
    expected = [("all", 1, None, 3), *(("all", i + 2, users[i], 2) for i in range(9))]
    expected += [("employees", 1, "user11", 2), ("employees", 2, "ann", 1)]
    assert_rows(report.boards, expected)
