"""Tests for membership checks and skew handling in joins."""

import pytest

from tallyworks.operators.joins import (
    LookupTable,
    with_membership_flag,
    filter_by_membership,
    lookup_join,
    repeated_join,
)
from tests.support import assert_rows, partition_sizes, get_physical_plan, settings


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id", "if(id % 10 < 8, 1, nullif(id % 997, 8)) AS key"
    )


@pytest.fixture
def names(spark):
    return spark.range(500).selectExpr("id AS key", "string(id) AS name")


def test_membership_uses_exact_match_and_ignores_duplicates(spark):
    logins_df = spark.createDataFrame(
        [("a",), ("A",), ("a ",), ("",), (None,)], "login string"
    )
    members_df = spark.createDataFrame([("a",), ("a",), ("",), (None,)], "login string")
    assert_rows(filter_by_membership(logins_df, members_df, "login"), [("a",), ("",)])
    expected_flags = [
        ("a", True),
        ("A", False),
        ("a ", False),
        ("", True),
        (None, False),
    ]
    assert_rows(
        with_membership_flag(logins_df, members_df, "login", "listed"), expected_flags
    )


def test_small_lookup_is_broadcast(skewed, names):
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, names, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_with_large_lookup_matches_plain_join(
    cluster_like, skewed, names, how
):
    joined_df = lookup_join(skewed, names, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_rows(joined_df, skewed.join(names, "key", how).collect())


def test_exploded_rows_are_not_broadcast_when_lookup_is_large(spark, names):
    exploded_df = spark.range(3).selectExpr("id", "explode(sequence(0L, 9999L)) AS key")
    with settings(spark, {"spark.tallyworks.broadcastBytes": "1000"}):
        joined_df = lookup_join(exploded_df, names, ["key"])
    assert_rows(joined_df, [(key, n, str(key)) for key in range(500) for n in range(3)])
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_salted_join_supports_different_key_types(cluster_like, skewed, names):
    int_key_df = names.selectExpr("int(key) AS key", "name")
    assert_rows(
        lookup_join(skewed, int_key_df, ["key"]),
        skewed.join(int_key_df, "key").collect(),
    )


def test_broadcast_threshold_uses_in_memory_size(spark, names):
    with settings(spark, {"spark.tallyworks.broadcastBytes": "100000"}):
        assert LookupTable(names).small
        for large_value_expr in ("repeat('x', 1000)", "array_repeat(0L, 100)"):
            assert not LookupTable(
                names.selectExpr("key", f"{large_value_expr} AS name")
            ).small


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct", "copies"]
)
def test_salting_spreads_hot_key_across_partitions(
    cluster_like, skewed, names, columns
):
    assert max(partition_sizes(skewed.join(names, "key"))) >= 2400
    df = skewed.repartition(16, "id").select(*columns)
    assert max(partition_sizes(lookup_join(df, names, ["key"]))) < 1500


def test_repeated_join_does_not_reshuffle_cached_side(cluster_like, skewed, names):
    with repeated_join(skewed, ["key"]) as join:
        joined_df = join(names)
        assert_rows(joined_df, skewed.join(names, "key").collect())
        assert (
            "Exchange" not in get_physical_plan(joined_df).split("InMemoryTableScan")[0]
        )
