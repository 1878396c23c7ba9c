"""Push event aggregations and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import ascii_lower
from tallyworks.operators.joins import (
    LookupTable,
    with_membership_flag,
    filter_by_membership,
)
from tallyworks.operators.keyed import count_by_key
from tallyworks.operators.ordering import (
    top_n,
    top_per_group,
    with_row_number,
    with_running_totals,
)
from tallyworks.operators.rows import filter_not_null
from tallyworks.workspace import checkpoint

PUSH_EVENT_TYPE = "PushEvent"


def is_push() -> Column:
    """Return a predicate that matches push events."""
    return F.col("event_type") == PUSH_EVENT_TYPE


def push_count_order() -> list[Column]:
    """Return the sort order: push count descending, then login by code point with nulls last."""
    return [F.desc("pushes"), F.asc_nulls_last("login")]


def flatten_pushes(events: DataFrame) -> DataFrame:
    """Select push events and flatten their nested fields. Unused columns are pruned on read."""
    return events.filter(is_push()).selectExpr(
        "event_id",
        "created_at",
        "actor.login",
        "repo.id AS repo_id",
        "repo.name AS repo_name",
        "payload.ref AS ref_name",
        "array_size(payload.commits.sha) AS commit_count",
    )


def count_pushes_per_login(events: DataFrame) -> DataFrame:
    """Count ``pushes`` per ``login``. Null logins form their own group."""
    return count_by_key(flatten_pushes(events), "login", "pushes")


def top_pushers(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` logins by push count."""
    return top_n(count_pushes_per_login(events), push_count_order(), n)


def rank_employees(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Rank employees who pushed by push count. A small employee list filters before any shuffle."""
    return with_row_number(
        filter_by_membership(count_pushes_per_login(events), employees, "login"),
        push_count_order(),
    )


def build_leaderboard(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Rank all logins by push count, with a separate rank among employees."""
    counts = with_membership_flag(
        count_pushes_per_login(events), employees, "login", "is_employee"
    )
    rank_increments = {
        "place": F.lit(1),
        "employee_place": F.col("is_employee").cast("int"),
    }
    return with_running_totals(counts, push_count_order(), rank_increments).select(
        "login",
        "pushes",
        "place",
        "is_employee",
        F.when(F.col("is_employee"), F.col("employee_place")).alias("employee_place"),
    )


def daily_leaders(events: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` logins by push count, with their overall rank the previous day.

    To avoid a full ranking, the previous rank is the count of logins sorting at or before a leader.
    """
    daily_counts = checkpoint(
        filter_not_null(flatten_pushes(events), "created_at", "login")
        .groupBy(F.col("created_at").cast("date").alias("push_day"), "login")
        .agg(F.count("*").alias("pushes"))
    )
    leaders = LookupTable(
        top_per_group(daily_counts, ["push_day"], push_count_order(), n)
    )
    previous_counts = daily_counts.withColumn("push_day", F.date_add("push_day", 1))
    leader_previous_counts = leaders.join(
        previous_counts, ["push_day", "login"], "left_semi"
    )
    comparison_pairs = LookupTable(leader_previous_counts).join(
        previous_counts, ["push_day"], login="leader", pushes="mark"
    )
    previous_ranks = (
        comparison_pairs.filter("pushes > mark OR pushes = mark AND login <= leader")
        .groupBy("push_day", F.col("leader").alias("login"))
        .agg(F.count("*").alias("previous_place"))
    )
    ranked = leaders.table.join(previous_ranks, ["push_day", "login"], "left")
    return ranked.select("push_day", "place", "login", "pushes", "previous_place")


def employee_share_per_repo(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute total and employee pushes and pushers per repo, and the employee share of pushes."""
    pushers = (
        filter_not_null(flatten_pushes(events), "repo_id")
        .groupBy("repo_id", "login")
        .count()
    )
    return (
        with_membership_flag(pushers, employees, "login", "is_employee")
        .groupBy("repo_id")
        .agg(
            F.sum("count").alias("pushes"),
            F.count("login").alias("pushers"),
            F.sum(F.col("is_employee").cast("int") * F.col("count")).alias(
                "employee_pushes"
            ),
            F.count_if("is_employee").alias("employee_pushers"),
        )
        .withColumn("employee_share", F.col("employee_pushes") / F.col("pushes"))
    )


def author_totals(events: DataFrame) -> DataFrame:
    """Count distinct commits, pushes and repositories per commit author, ignoring ASCII case."""
    # Zip only these two fields instead of exploding whole commits, so long messages are not read.
    commits = F.arrays_zip(
        F.col("payload.commits.sha").alias("sha"),
        F.col("payload.commits.author").alias("author"),
    )
    pushed_commits = events.filter(is_push()).select(
        "event_id", "repo.id", F.inline(commits)
    )
    return (
        filter_not_null(pushed_commits, "sha", "author")
        .groupBy(ascii_lower(F.col("author")).alias("author"))
        .agg(
            F.count_distinct("sha").alias("commit_count"),
            F.count_distinct("event_id").alias("push_count"),
            F.count_distinct("id").alias("repo_count"),
        )
    )
