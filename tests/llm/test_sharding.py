"""Tests for consistent hashing: load balance, data movement and equivalence to sequential assignment."""

from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyworks.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def get_shard_assignments(spark, num_rows: int, ring: HashRing) -> dict[int, int]:
    return dict(
        assign_shards(spark.range(num_rows), "id", ring).select("id", "shard").collect()
    )


def test_assignments_match_sequential_ring_traversal(spark, cluster_like):
    ring = HashRing(shards=5, virtual_nodes=3)
    keys_df = spark.range(403).select(F.xxhash64("id").alias("at"), "id")
    sharded_rows = assign_shards(keys_df, "id", ring).collect()
    positions = [position for position, _ in ring.points]
    capacities = ring.capacities(403)
    loads = Counter()
    queue = sorted((bisect_right(positions, row.at) % 15, row) for row in sharded_rows)
    for vnode_index, row in queue:
        clockwise_shards = (
            shard for _, shard in ring.points[vnode_index:] + ring.points
        )
        shard = next(
            shard for shard in clockwise_shards if loads[shard] < capacities[shard]
        )
        assert (row.shard, row.slot) == (shard, loads[shard])
        loads[shard] += 1
    assert sorted(loads.values()) == [80, 80, 81, 81, 81]


def test_hot_key_overflows_and_edge_case_rows_are_assigned_slots(
    spark, cluster_like, tmp_path
):
    rows = edge_case_rows() + [
        (n, "hot" if n % 2 else str(n)) for n in range(1_000, 1_200)
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "shard", F.lit("old")
    )
    sharded_df = assign_shards(docs, "text", HashRing(8))
    sharded_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert_input_columns_preserved(sharded_rows)
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(26 + (shard < 4))
    ]
    assert sorted((row.shard, row.slot) for row in sharded_rows) == expected_slots
    assert_rows(assign_shards(docs.repartition(3), "text", HashRing(8)), sharded_rows)
    write_shards(sharded_df, path := str(tmp_path / "shards"))
    assert_rows(spark.read.parquet(path).select(*sharded_df.columns), sharded_rows)


def test_rows_with_same_key_are_colocated_when_capacity_allows(spark):
    df = spark.range(2_000).selectExpr("if(id < 600, id DIV 6, id) AS key")
    sharded_rows = assign_shards(df, "key", HashRing(8)).collect()
    assert len({(row.key, row.shard) for row in sharded_rows}) == 100 + 1_400
    assert set(Counter(row.shard for row in sharded_rows).values()) == {250}


@pytest.mark.parametrize("slack, most_moved", [(0.0, 0.2), (0.25, 0.14)])
def test_adding_shard_reassigns_bounded_fraction_of_rows(spark, slack, most_moved):
    before, after = (
        get_shard_assignments(spark, 9_000, HashRing(n, slack=slack)) for n in (8, 9)
    )
    assert sum(before[key] != after[key] for key in before) <= most_moved * 9_000
    assert max(Counter(after.values()).values()) <= 1_000 * (1 + slack)


def test_rejects_ring_with_zero_shards():
    with pytest.raises(ValueError):
        HashRing(0)
