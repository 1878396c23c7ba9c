"""Tests for per-key reductions, folds, list collection and custom aggregations."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyworks.functions.products import exact_product
from tallyworks.operators.combining import aggregate_by_key, combine_by_key
from tallyworks.operators.gathering import collect_sorted_values, collect_sorted_chunks
from tallyworks.operators.keyed import fold_by_key, multiply_by_key, reduce_by_key
from tallyworks.operators.rows import repeat, replicate
from tallyworks.operators.zipping import UnequalLengthError
from tallyworks.plans.lists.words import summarize_words
from tests.support import assert_rows, partition_sizes, collect_tuples

VALUES = {"x": [4, 1, 4, None, 9], "y": [-3, 5], None: [2], "void": [None]}


@pytest.fixture(params=[1, 3, 16], ids="{} partitions".format)
def pairs(spark, request):
    rows = [(key, value) for key, values in VALUES.items() for value in values]
    return spark.createDataFrame(rows, "key string, value int").repartition(
        request.param
    )


def test_reduce_by_key(pairs):
    for operation, results in {
        "sum": (18, 2),
        "product": (144, -15),
        "max": (9, 5),
    }.items():
        expected = [*zip("xy", results), (None, 2), ("void", None)]
        assert_rows(reduce_by_key(pairs, "key", "value", operation), expected)


def test_fold_by_key_is_independent_of_partitioning(pairs):
    folds = {"a": ("sum", 0), "b": ("product", 0), "c": ("product", 1)}
    expected = [("x", 18, 0, 144), ("y", 2, 0, -15), (None, 2, 0, 2), ("void", 0, 0, 1)]
    assert_rows(fold_by_key(pairs, "key", "value", folds), expected)


@pytest.mark.parametrize(
    "rule", [("sum", 10), ("sum", None), ("product", 2), ("subtract", 0)]
)
def test_fold_by_key_rejects_invalid_initial_value_or_operation(spark, rule):
    with pytest.raises(
        ValueError, match="neither neutral nor absorbing|unknown operation"
    ):
        fold_by_key(spark.range(1), "id", "id", {"result": rule})


def factor_lists() -> list[list[int]]:
    """Generate factor lists whose products lose precision as doubles or straddle the int64 limit."""
    rng = Random(1)
    cases = [
        [2] * 62,
        [2] * 63,
        [-2] * 63,
        [3] * 39,
        [3] * 40,
        [2**31 - 1] * 99 + [0],
        [-1] * 7,
    ]
    cases += [[7, 7, 73, 127, 337, 92737, sign * 649657] for sign in (1, -1)]
    cases += [
        [2**63 - 1],
        [1 - 2**63],
        [-(2**63)],
        [27, 19, 43, 5419, 77158673929],
        [257, 263] * 3,
    ]
    for _ in range(3000):
        factors = []
        max_factor = rng.choice([3, 12, 300, 70_000])
        while abs(math.prod(factors)) < 2**40:
            factors.append(rng.choice([-1, 1]) * rng.randint(1, max_factor))
        target = rng.choice([2**63, 2**63, int(2 ** rng.uniform(52, 64))])
        if rng.random() < 0.5:
            factors += [3] * int(math.log(max(target / abs(math.prod(factors)), 1), 3))
        cases.append([*factors, target // math.prod(factors) + rng.randint(0, 1)])
    return cases


def test_products_are_exact_up_to_the_64_bit_limit(spark):
    cases = factor_lists()
    rows = [(key, factor) for key, factors in enumerate(cases) for factor in factors]
    pairs_df = spark.createDataFrame(rows, "key int, value bigint").repartition(5)
    expected = [
        (
            key,
            p if abs(p) < 2**63 else None,
            (p > 0) - (p < 0),
            math.log10(abs(p)) if p else None,
        )
        for key, p in enumerate(map(math.prod, cases))
    ]
    assert_rows(multiply_by_key(pairs_df, "key", "value"), expected)

    grouped_counts = pairs_df.groupBy("key", "value").count().groupBy("key")
    products_df = grouped_counts.agg(exact_product(F.col("value"), F.col("count")))
    assert_rows(products_df, [row[:2] for row in expected])


def test_collected_lists_are_sorted_and_complete(pairs):
    value_col = F.col("value")
    expected = [
        ("x", [1, 4, 4, 9, None]),
        ("y", [-3, 5]),
        (None, [2]),
        ("void", [None]),
    ]
    assert_rows(collect_sorted_values(pairs, "key", value_col, "list"), expected)
    expected = [("x", [2, 8, 8, 18]), ("y", [-6, 10]), (None, [4]), ("void", [])]
    assert_rows(
        collect_sorted_values(pairs, "key", value_col * 2, "list", keep_nulls=False),
        expected,
    )


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_chunks_concatenate_to_full_sorted_list(spark, cluster_like, size):
    values = [*range(20), *[20] * 50, *range(21, 40), None, None]
    pairs_df = spark.createDataFrame(
        [(None, value) for value in values], "key int, value int"
    )
    offsets = range(0, len(values), size)
    expected = [
        (None, offset // size + 1, values[offset : offset + size]) for offset in offsets
    ]
    assert_rows(
        collect_sorted_chunks(pairs_df, "key", F.col("value"), "list", size), expected
    )


@pytest.mark.parametrize("keys_in_memory", [1, 100])
def test_aggregate_by_key_supports_arbitrary_accumulator_types(pairs, keys_in_memory):
    histograms_df = aggregate_by_key(
        pairs,
        "key",
        "value",
        start=Counter,
        extend=lambda acc, value: acc + Counter([str(value)]),
        merge=lambda left, right: left + right,
        finish=dict,
        result_type="map<string, int>",
        keys_in_memory=keys_in_memory,
    )
    expected = {key: dict(Counter(map(str, values))) for key, values in VALUES.items()}
    assert dict(collect_tuples(histograms_df)) == expected


def test_combine_by_key_initializes_from_first_value(pairs):
    lcm_df = combine_by_key(
        pairs.dropna(subset=["value"]),
        "key",
        "value",
        create=abs,
        extend=math.lcm,
        merge=math.lcm,
        result_type="bigint",
    )
    assert_rows(lcm_df, [("x", 36), ("y", 15), (None, 2)])


@pytest.mark.parametrize("spread", [False, True])
def test_repeats_rows_across_block_boundaries(spark, spread):
    repeat_counts = [1, 100_000, 100_001, 2_000_000]
    df = spark.createDataFrame([(n,) for n in repeat_counts], "times bigint").coalesce(
        1
    )
    repeated_df = repeat(df, "times", spread=spread)
    summary_df = repeated_df.groupBy("times").agg(
        F.count("*"), F.max("copy_no"), F.sum("copy_no")
    )
    assert_rows(summary_df, [(n, n, n, n * (n + 1) // 2) for n in repeat_counts])
    assert (len(partition_sizes(repeated_df)) > 1) == spread


def test_replicated_rows_are_adjacent(spark):
    assert collect_tuples(replicate(spark.range(2), 2)) == [
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        replicate(spark.range(2), 0)


def test_summarize_words_accepts_in_memory_lists(spark):
    summary_df = summarize_words(
        spark, ["p", "Q", "p", None, "p", "Q"], [5, 0, -3, None, None, 7]
    )
    assert collect_tuples(summary_df) == [
        ("Q", 1, 2, 0, [0, 14]),
        ("p", 2, 3, -15, [-6, 10]),
        (None, 3, 1, None, []),
    ]
    with pytest.raises(UnequalLengthError):
        summarize_words(spark, ["p"], [])
