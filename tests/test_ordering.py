"""Check distributed ranking, running totals, quantiles and zipping against plain Python."""

import math
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    exact_quantiles,
    sort_into_range_partitions,
    top_n,
    top_per_group,
    with_row_number,
    with_running_totals,
)
from tallyworks.operators.zipping import UnequalLengthError, zip_lists
from tests.support import assert_rows, get_physical_plan, table, collect_tuples

pytestmark = pytest.mark.usefixtures("cluster_like")

random = Random(1)
KEYS = ["hot"] * 6 + ["a", "b", None]
ROWS = [(random.choice(KEYS), n, random.randint(-5, 9)) for n in range(300)]
random.shuffle(ROWS)
GROUPS = {
    key: sorted(r[1:] for r in ROWS if r[0] == key) for key in ("hot", "a", "b", None)
}


@pytest.fixture
def frame(spark):
    return spark.createDataFrame(ROWS, "key string, id int, n int")


def test_row_numbers_are_consecutive_and_output_is_sorted(frame):
    ranked = sorted(ROWS, key=lambda row: (-row[2], row[1]))
    expected = [(*row, row_number) for row_number, row in enumerate(ranked, start=1)]
    assert collect_tuples(with_row_number(frame, [F.desc("n"), "id"])) == expected
    assert collect_tuples(top_n(frame, [F.desc("n"), "id"], 7)) == expected[:7]


def test_skewed_key_spans_multiple_range_partitions(frame):
    partitioned = sort_into_range_partitions(frame, ["key", "id"])
    assert (
        partitioned.filter("key = 'hot'")
        .select(RANGE_PARTITION_COLUMN)
        .distinct()
        .count()
        > 2
    )


def test_global_running_totals_are_exact_and_sorted(spark):
    cents = [10**33 + n for n in range(50)]
    amounts = spark.createDataFrame(
        [(Decimal(f"{c}e-2"),) for c in cents], "a decimal(38,2)"
    )
    result = with_running_totals(amounts, ["a"], {"sum": F.col("a")}).select(
        "sum", "sum_total"
    )
    expected = [
        (Decimal(f"{c}e-2"), Decimal(f"{sum(cents)}e-2")) for c in accumulate(cents)
    ]
    assert collect_tuples(result) == expected


def test_running_totals_reset_for_each_group(frame):
    result = with_running_totals(frame, ["id"], {"sum": F.col("n")}, within=["key"])
    expected = [
        (key, row_id, running_total, sum(n for _, n in rows))
        for key, rows in GROUPS.items()
        for (row_id, _), running_total in zip(rows, accumulate(n for _, n in rows))
    ]
    assert_rows(result.select("key", "id", "sum", "sum_total"), expected)


def test_exact_quantiles(frame):
    quantiles = {
        "fifth": Fraction(1, 5),
        "median": Fraction(1, 2),
        "largest": Fraction(1),
    }
    expected = [
        (
            key,
            *(
                sorted(n for _, n in rows)[math.ceil(q * len(rows)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, rows in GROUPS.items()
    ]
    assert_rows(exact_quantiles(frame, ["key"], "n", quantiles), expected)


def test_top_per_group_applies_limit_before_shuffle(frame):
    result = top_per_group(frame, ["key"], ["id"], 2)
    assert_rows(
        result, [(key, *rows[i], i + 1) for key, rows in GROUPS.items() for i in (0, 1)]
    )
    plan = get_physical_plan(result)
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


def test_zip_pairs_rows_by_sort_order_not_position_value(spark):
    words = table(spark, "word_list", [(10**15, "c"), (-3, "a"), (4, None)])
    numbers = table(spark, "number_list", [(5, 2), (4, 1), (6, None)])
    assert_rows(zip_lists(words, numbers), [(1, "a", 1), (2, None, 2), (3, "c", None)])
    with pytest.raises(UnequalLengthError, match="3 and 2"):
        zip_lists(words, numbers.filter("pos > 4"))
    with pytest.raises(ValueError, match="both lists have"):
        zip_lists(words, words)
