"""Diagnostics for pushes missing from a leaderboard due to employee list typos or login renames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import ascii_lower
from tallyworks.operators.keyed import count_by_key
from tallyworks.operators.ordering import with_row_number
from tallyworks.operators.rows import filter_not_null
from tallyworks.operators.timelines import collapse_value_runs
from tallyworks.plans.activity.pushes import is_push


def audit_employee_list(employees: DataFrame, events: DataFrame) -> DataFrame:
    """Return activity counts and the first matching ``status`` for each distinct employee login.

    The statuses are 'pushing', 'no_pushes' (other events only), 'near_match' (active under a login
    that differs only in leading or trailing spaces or ASCII case) and 'unseen'.
    """
    normalized_login = ascii_lower(F.trim("login")).alias("folded")
    employee_logins = count_by_key(employees, "login", "times_listed")
    login_activity = (
        events.groupBy("actor.login")
        .agg(F.count("*").alias("event_count"), F.count_if(is_push()).alias("pushes"))
        .select(normalized_login, F.col("login").alias("used"), "event_count", "pushes")
    )
    is_exact_match = F.col("used") == F.col("login")
    count_cols = ["event_count", "pushes"]
    matched = (
        login_activity.join(employee_logins.select(normalized_login, "login"), "folded")
        .groupBy("login")
        .agg(
            *(
                F.sum(F.when(is_exact_match, F.col(name)).otherwise(0)).alias(name)
                for name in count_cols
            )
        )
    )
    status = (
        F.when(F.col("pushes") > 0, "pushing")
        .when(F.col("event_count") > 0, "no_pushes")
        .when(F.col("event_count") == 0, "near_match")
        .otherwise("unseen")
    )
    return (
        employee_logins.join(matched, "login", "left")
        .withColumn("status", status)
        .fillna(0, count_cols)
    )


def rank_accounts(events: DataFrame) -> DataFrame:
    """Rank accounts by distinct pushes, labeling each with the latest non-null login of its pushes.

    Unlike ranking by login, this is unaffected by renames and duplicate events.
    """
    pushes = filter_not_null(events, "actor.id").filter(is_push())
    pushes = pushes.selectExpr(
        "actor.id AS actor_id", "created_at", "event_id", "actor.login"
    )
    recency_key = F.when(F.isnotnull("login"), F.struct("created_at", "event_id"))
    accounts = (
        pushes.distinct()
        .groupBy("actor_id")
        .agg(
            F.max_by("login", recency_key).alias("login"), F.count("*").alias("pushes")
        )
    )
    return with_row_number(accounts, [F.desc("pushes"), "actor_id"])


def login_history(events: DataFrame) -> DataFrame:
    """Deduplicate events and return each account's logins with validity periods and push counts."""
    actor_events = filter_not_null(
        events, "actor.id", "actor.login", "created_at"
    ).select(
        F.col("actor.id").alias("actor_id"),
        "created_at",
        "event_id",
        "actor.login",
        F.when(is_push(), 1).otherwise(0).alias("pushes"),
    )
    return collapse_value_runs(
        actor_events.distinct(), "actor_id", "created_at", "event_id", "login", "pushes"
    )
