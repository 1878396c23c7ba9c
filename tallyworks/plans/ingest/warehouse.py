"""Normalize the nested event history into four flat tables linked by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import LookupTable
from tallyworks.operators.rows import filter_not_null
from tallyworks.plans.activity.pushes import is_push
from tallyworks.sources.store import Store, Table, replace

EVENTS = Table("events")
ACCOUNTS = Table("accounts")
REPOSITORIES = Table("repositories")
COMMITS = Table("commits")


def load_warehouse(events: DataFrame, output: str) -> DataFrame:
    """Write deduplicated events, accounts, repositories and commits; return commits with names.

    All four tables are replaced in one atomic commit. Each is built by a single aggregation over
    only the columns it needs, which also removes duplicate events.
    """
    store = Store(events.sparkSession, output)
    flat_events = events.selectExpr(
        "event_id",
        "event_type",
        "actor.id AS actor_id",
        "repo.id AS repo_id",
        "payload.ref AS ref_name",
        "payload.action",
        "created_at",
    )
    accounts = _get_latest_names(events, "actor.id", "actor.login").toDF(
        "actor_id", "login"
    )
    repositories = _get_latest_names(events, "repo.id", "repo.name").toDF(
        "repo_id", "repo_name"
    )
    store.commit(
        replace(EVENTS, flat_events.distinct()),
        replace(ACCOUNTS, accounts),
        replace(REPOSITORIES, repositories),
        replace(COMMITS, _aggregate_commits(events)),
    )
    return read_commits_with_names(store)


def read_commits_with_names(store: Store) -> DataFrame:
    """Read the stored commits, joined with their current repository names and pusher logins."""
    commits = store.read(COMMITS)
    for table, join_key in [(REPOSITORIES, "repo_id"), (ACCOUNTS, "actor_id")]:
        commits = LookupTable(store.read(table), stored=True).join(
            commits, [join_key], "left"
        )
    push_cols = "event_id", "pushed_at", "actor_id", "login"
    return commits.select(
        "repo_id", "sha", "repo_name", *push_cols, "author", "message", "push_count"
    )


def _get_latest_names(events: DataFrame, key_col: str, name_col: str) -> DataFrame:
    """Return the latest non-empty name for each id, treating null timestamps as earliest."""
    name_record = F.when(
        F.col(name_col) != "",
        F.struct("created_at", "event_id", F.col(name_col).alias("name")),
    )
    return (
        filter_not_null(events, key_col)
        .groupBy(key_col)
        .agg(F.max(name_record)["name"])
    )


def _aggregate_commits(events: DataFrame) -> DataFrame:
    """Deduplicate commits per repository, keeping each commit's first push and its push count."""
    pushed_commits = filter_not_null(events.filter(is_push()), "repo.id").selectExpr(
        "repo.id AS repo_id",
        "created_at AS pushed_at",
        "event_id",
        "actor.id AS actor_id",
        "posexplode(payload.commits) AS (position, commit)",
    )
    order_cols = "pushed_at", "event_id", "position"
    push_record = F.struct(*order_cols, "actor_id", "commit.author", "commit.message")
    return (
        filter_not_null(pushed_commits, "commit.sha")
        .groupBy("repo_id", "commit.sha")
        .agg(
            F.min(push_record).alias("first"),
            F.count_distinct("event_id").alias("push_count"),
        )
        .select("repo_id", "sha", "first.*", "push_count")
        .drop("position")
    )
