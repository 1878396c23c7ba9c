"""Graph analysis of contributors who push to the same repositories.

The graph is bipartite, so a popular repository adds one edge per contributor rather than per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.graph import connected_components, find_nearest_sources
from tallyworks.operators.joins import filter_by_membership, lookup_join
from tallyworks.operators.rows import filter_not_null
from tallyworks.plans.activity.pushes import flatten_pushes
from tallyworks.workspace import materialize


def _contribution_edges(events: DataFrame) -> DataFrame:
    pushes = filter_not_null(flatten_pushes(events), "login", "repo_id")
    return pushes.select("login", "repo_id").distinct()


def find_contributor_components(events: DataFrame) -> DataFrame:
    """Return the minimum login, login count and repo count of each pusher's connected component."""
    # Prefix login nodes with '@' so they cannot collide with repository IDs.
    edges = _contribution_edges(events).selectExpr(
        "'@' || login AS source", "string(repo_id) AS target"
    )
    login = F.when(F.col("node").startswith("@"), F.expr("substring(node, 2)"))
    nodes = materialize(
        connected_components(edges).select("component", login.alias("login"))
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("login").alias("group_login"),
        F.count("login").alias("group_size"),
        F.count_if(F.isnull("login")).alias("group_repos"),
    )
    return lookup_join(
        filter_not_null(nodes, "login"), component_stats, ["component"]
    ).drop("component")


def distance_to_employees(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Find each pusher's nearest employee and hop count via shared repos; null if unreachable."""
    memberships = materialize(_contribution_edges(events).toDF("member", "group"))
    pushers = memberships.select("member").distinct()
    source_nodes = filter_by_membership(
        pushers, employees.selectExpr("login AS member"), "member"
    )
    distances = pushers.join(
        find_nearest_sources(memberships, source_nodes), "member", "left"
    )
    return distances.selectExpr("member AS login", "hops", "origin AS nearest_employee")
