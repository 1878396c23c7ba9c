"""Activity queries over ``repo_events``, ``archive_lines`` and ``employee_logins``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.activity import (
    accounts,
    all_fields,
    estimates,
    network,
    pushes,
    report,
)
from tallyworks.sources.tables import read_table, table_path


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_events")


def _read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_logins")


def employee_push_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pushers in the raw archive, overall and among employees."""
    return report.run_push_report(
        spark,
        table_path(data_dir, "archive_lines"),
        table_path(data_dir, "employee_logins"),
    ).boards


def push_event_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract push events from the event history and flatten their nested fields."""
    return pushes.flatten_pushes(_read_events(spark, data_dir)).drop("repo_id")


def push_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pushers in the history, flagging employees and also ranking them separately."""
    return pushes.build_leaderboard(
        _read_events(spark, data_dir), _read_employees(spark, data_dir)
    )


def event_leaderboard_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pushers in the history without a full sort."""
    return pushes.top_pushers(_read_events(spark, data_dir))


def allowlisted_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employees in the history by push count, without aggregating other logins."""
    return pushes.rank_employees(
        _read_events(spark, data_dir), _read_employees(spark, data_dir)
    )


def daily_top_pushers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pushers per day with their previous day's rank."""
    return pushes.daily_leaders(_read_events(spark, data_dir))


def repo_employee_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each repository's pushes made by employees."""
    return pushes.employee_share_per_repo(
        _read_events(spark, data_dir), _read_employees(spark, data_dir)
    )


def commit_author_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per commit author, deduplicating commits pushed more than once."""
    return pushes.author_totals(_read_events(spark, data_dir))


def employee_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why employees are missing from the leaderboard: no pushes, no events or a typo."""
    return accounts.audit_employee_list(
        _read_employees(spark, data_dir), _read_events(spark, data_dir)
    )


def actor_login_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's logins over time, since a rename splits its pushes across rows."""
    return accounts.login_history(_read_events(spark, data_dir))


def account_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pushers by account so that renames and duplicate events do not distort the counts."""
    return accounts.rank_accounts(_read_events(spark, data_dir))


def contributor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of contributors linked by the repositories they push to."""
    return network.find_contributor_components(_read_events(spark, data_dir))


def employee_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pusher's distance to the nearest employee, in shared-repository hops."""
    return network.distance_to_employees(
        _read_events(spark, data_dir), _read_employees(spark, data_dir)
    )


def approx_weekly_active_pushers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pushers per day and per trailing week."""
    return estimates.estimate_active_pushers(_read_events(spark, data_dir))


def approx_heavy_pushers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins with at least 0.5% of all pushes; counts are accurate to 0.1% of the total."""
    return estimates.estimate_heavy_hitters(_read_events(spark, data_dir))


def push_events_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every string, number and boolean in the archive's push events with its JSON path."""
    return all_fields.read_pushes(spark, table_path(data_dir, "archive_lines")).values()
