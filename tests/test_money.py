"""Tests for exact sums of monetary amounts."""

from decimal import Decimal

from tallyworks.functions.money import MONEY_TYPE, money_sum, money_sum_or_zero
from tests.support import assert_rows

GROUPS = [
    ["0.01", "0.02"],
    ["999999.99", "1000000.00", "1000000.01"],
    ["-1000000.01", "2.50", None],
    ["5000000.25", "-5000000.25"],
    ["9999999999999999.99"] * 20,
]


def test_sums_are_exact_above_and_below_one_million(spark):
    rows = [
        (key, text and Decimal(text))
        for key, texts in enumerate(GROUPS)
        for text in texts
    ]
    amounts = spark.createDataFrame(
        [*rows, (-1, None)], f"key int, amount {MONEY_TYPE}"
    )
    expected_sums = [sum(Decimal(text) for text in texts if text) for texts in GROUPS]
    assert_rows(
        amounts.groupBy("key").agg(money_sum("amount"), money_sum_or_zero("amount")),
        [
            (-1, None, 0),
            *((key, total, total) for key, total in enumerate(expected_sums)),
        ],
    )
