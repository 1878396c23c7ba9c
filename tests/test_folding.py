"""Tests for custom combiners and reducers across grouping key types."""

import math

import pytest
from pyspark.sql import functions as F

from tallyworks.operators.combining import combine_by_key
from tallyworks.operators.folding import fold_groups, make_reducer
from tests.support import (
    assert_rows,
    get_physical_plan,
    recorded_plans,
    collect_operator_metrics,
)

KEYS = {
    "nan": "double(array('NaN', '0.0', '-0.0', NULL)[id % 4])",
    "struct": "named_struct('a', array(id % 2), 'b', if(id % 3 = 0, NULL, double('NaN')))",
}


def normalize_rows(df):
    """Cast keys to strings, since NaN != NaN in Python, and strip signs so -0.0 matches 0.0."""
    return df.selectExpr("replace(string(key), '-', '')", df.columns[-1])


@pytest.mark.parametrize("key", KEYS.values(), ids=KEYS)
def test_key_grouping_matches_spark(spark, key):
    df = spark.range(24, numPartitions=3).selectExpr(f"{key} AS key", "id % 5 AS value")
    expected = normalize_rows(
        df.groupBy("key").agg(F.sum("value").alias("total"))
    ).collect()
    sum_reducer = make_reducer(lambda a, b: a + b, "bigint")
    folded_df = fold_groups(df, ["key"], "value", {"total": sum_reducer})
    assert_rows(normalize_rows(folded_df), expected)
    assert "Arrow" not in get_physical_plan(
        folded_df
    ) and "Python" not in get_physical_plan(folded_df)

    combiner_kwargs = {
        "create": int,
        "extend": int.__add__,
        "merge": int.__add__,
        "result_type": "bigint",
    }
    assert_rows(
        normalize_rows(combine_by_key(df, "key", "value", **combiner_kwargs)), expected
    )


@pytest.mark.parametrize("keys", [[], ["a"], ["a", "b"]], ids=len)
def test_hot_keys_are_salted_and_initial_value_is_applied_once(
    spark, cluster_like, keys
):
    df = spark.range(3_000).selectExpr(
        "nullif(id % 2, 0) AS a", "id < 9 AS b", "id % 700 AS n"
    )
    folded_df = fold_groups(
        df, keys, "n", {"total": make_reducer(lambda a, b: a + b, "bigint", 10)}
    )
    assert_rows(folded_df, df.groupBy(*keys).agg(F.sum("n") + 10).collect())
    assert "_salt" in get_physical_plan(folded_df)


def test_hot_key_does_not_cause_all_keys_to_be_aggregated_twice(spark, cluster_like):
    df = spark.range(2_000).selectExpr("if(id < 1000, id, NULL) AS key", "id AS n")
    folded_df = fold_groups(
        df, ["key"], "n", {"total": make_reducer(lambda a, b: a + b, "bigint")}
    )
    assert_rows(folded_df, df.groupBy("key").agg(F.sum("n")).collect())
    row_counts = collect_operator_metrics(
        folded_df, "ObjectHashAggregate", "numOutputRows"
    )
    # A single aggregation has two plan nodes: partial before the shuffle and final after it.
    assert len([count for count in row_counts if count >= 1_000]) == 2


EDGE_CASE_HOT_KEYS = KEYS | {
    "collated": "array('a', 'A', NULL)[int(id / 12) % 3] COLLATE UTF8_LCASE"
}


@pytest.mark.parametrize("key", EDGE_CASE_HOT_KEYS.values(), ids=EDGE_CASE_HOT_KEYS)
def test_equivalent_keys_group_together_when_only_some_are_hot(
    spark, cluster_like, key
):
    df = spark.range(40).filter("id NOT BETWEEN 14 AND 26")
    df = df.selectExpr(f"{key} AS key", "nullif(id % 5, 0) AS n")
    folded_df = fold_groups(
        df, ["key"], "n", {"total": make_reducer(lambda a, b: a + b, "bigint", 10)}
    )
    expected_df = df.groupBy("key").agg((F.zeroifnull(F.sum("n")) + 10).alias("total"))
    assert_rows(folded_df.select("total"), expected_df.select("total").collect())
    assert "_salt" in get_physical_plan(folded_df)


def test_key_names_do_not_collide_with_internal_columns(spark, cluster_like):
    keys = ["key_1", "key_0", "value", "times", "states"]
    df = spark.range(20).selectExpr(
        "id", *(f"{n} AS {name}" for n, name in enumerate(keys))
    )
    folded_df = fold_groups(
        df, keys, "id", {"most": make_reducer(F.greatest, "bigint")}
    )
    assert folded_df.columns == [*keys, "most"]
    assert_rows(folded_df, [(0, 1, 2, 3, 4, 19)])


def test_global_aggregation_skips_hot_key_detection(spark):
    with recorded_plans() as plans:
        fold_groups(
            spark.range(10), [], "id", {"most": make_reducer(F.greatest, "bigint")}
        )
    assert plans == []


def test_duplicate_values_are_applied_once_per_occurrence(spark):
    df = spark.range(12_345).selectExpr("if(id < 3, NULL, 7) AS n")
    product_reducer = make_reducer(lambda a, b: a * b % 1_000_003, "bigint")
    assert_rows(
        fold_groups(df, [], "n", {"product": product_reducer}),
        [(pow(7, 12_342, 1_000_003),)],
    )


def test_empty_input_reduces_to_null_and_folds_to_initial_value(spark):
    reducers = {
        "a": make_reducer(F.greatest, "double"),
        "b": make_reducer(F.least, "double", math.pi),
    }
    assert_rows(fold_groups(spark.range(0), [], "id", reducers), [(None, math.pi)])
