"""Tests for the physical placement of rows under each partitioning strategy."""

import pytest

from tallyworks.operators.layout import repartition_by_key
from tallyworks.plans.lists.placement import lay_out_by_key, lay_out_evenly
from tests.support import assert_rows, sort_rows, table


def contents(df) -> list[list[tuple]]:
    return [sort_rows(partition) for partition in df.rdd.glom().collect()]


def test_pairs_and_lists_are_partitioned_by_key(spark):
    rows = [(1, 4), (1, 4), (6, 2), (1, None), (-1, 9), (None, None), (5, 3)]
    layout = lay_out_by_key(table(spark, "int_pairs", rows), partitions=5)
    assert contents(layout.pairs) == [
        [(5, 3), (None, None)],
        [(1, 4), (1, 4), (1, None), (6, 2)],
        [],
        [],
        [(-1, 9)],
    ]
    assert contents(layout.lists) == [
        [(5, [3]), (None, [])],
        [(1, [4, 4]), (6, [2])],
        [],
        [],
        [(-1, [9])],
    ]
    partition_stats = [
        (2, 1, 3, 1),
        (2, 3, 10, 2),
        (0, 0, 0, 0),
        (0, 0, 0, 0),
        (1, 1, 9, 1),
    ]
    row_counts = {"hashed": [2, 4, 0, 0, 1], "gathered": [2, 2, 0, 0, 1]}
    expected = [
        (stage, i, counts[i], *partition_stats[i])
        for stage, counts in row_counts.items()
        for i in range(5)
    ]
    assert_rows(layout.report, expected)


@pytest.mark.parametrize(("length", "partitions"), [(6, 8), (12, 8), (50, 7), (3, 1)])
def test_even_partitions_hold_contiguous_ranges(
    spark, cluster_like, length, partitions
):
    rows = [(n**3, n) for n in range(length)]
    layout = lay_out_evenly(table(spark, "number_list", rows[::-1]), partitions)
    boundaries = [i * length // partitions for i in range(partitions + 1)]
    expected = [rows[start:end] for start, end in zip(boundaries, boundaries[1:])]
    assert layout.numbers.rdd.glom().collect() == expected
    assert_rows(
        layout.report.select("partition_id", "row_count"), enumerate(map(len, expected))
    )


def test_repartition_by_key_rejects_zero_partitions(spark):
    with pytest.raises(ValueError, match="at least 1 partition"):
        repartition_by_key(spark.range(1), "id", 0)
