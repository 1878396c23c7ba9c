"""Tests for connected components and shortest paths, covering chains, hubs and tie-breaking."""

from collections import defaultdict
from unittest import mock

import pytest

from tallyworks.operators import graph
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("cluster_like")


def test_long_chains_and_hubs_converge_in_few_iterations(spark):
    chain_edges = [(n, n + 1) for n in range(999)]
    hub_edges = [(2000, n) for n in range(2001, 2400)]
    rows = [*chain_edges, *hub_edges, *hub_edges, (-1, -1), (-2, -3)]
    edges_df = spark.createDataFrame(rows, "source int, target int")
    with mock.patch.object(
        graph, "materialize", wraps=graph.materialize
    ) as materialize_spy:
        labels = graph.connected_components(edges_df, batches_per_block=1).collect()
    components = defaultdict(list)
    for node, component in sorted(labels):
        components[component].append(node)
    assert sorted(components.values()) == [
        [-3, -2],
        [-1],
        [*range(1000)],
        [*range(2000, 2400)],
    ]
    assert all(label in nodes for label, nodes in components.items())
    assert 2 < materialize_spy.call_count < 16


def test_nearest_source_minimizes_hops_and_breaks_ties_by_name(spark):
    groups = ["az", "ab", "bc", "cd", "de", "ey", "yf", "fbg", "mn"]
    rows = [
        (member, group_id)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    nearest_df = graph.find_nearest_sources(
        spark.createDataFrame(rows, "member string, group int"),
        spark.createDataFrame([("y",), ("z",)], "member string"),
    )
    expected = "y0y z0z a1z e1y f1y b2y d2y g2y c3y".split()
    assert_rows(
        nearest_df, [(member, int(hops), source) for member, hops, source in expected]
    )


def test_later_iterations_read_only_unvisited_memberships(spark):
    rows = [(member, 0) for member in range(300)] + [
        (299, 1),
        (300, 1),
        (300, 2),
        (301, 2),
    ]
    memberships_df = spark.createDataFrame(rows, "member int, group int")
    with mock.patch.object(
        graph, "materialize", wraps=graph.materialize
    ) as materialize_spy:
        nearest_df = graph.find_nearest_sources(
            memberships_df, memberships_df.filter("member = 0")
        )
    assert_rows(nearest_df.groupBy("hops").count(), [(0, 1), (1, 299), (2, 1), (3, 1)])
    assert [call.args[0].count() for call in materialize_spy.call_args_list] == [
        304,
        4,
        2,
        0,
    ]
