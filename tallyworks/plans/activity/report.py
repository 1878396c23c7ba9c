"""Push report that builds two leaderboards from hourly event files and an employee list."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import with_membership_flag
from tallyworks.operators.ordering import top_per_group
from tallyworks.operators.rows import add_derived_rows
from tallyworks.plans.activity.pushes import (
    PUSH_EVENT_TYPE,
    push_count_order,
    flatten_pushes,
    is_push,
    count_pushes_per_login,
)
from tallyworks.sources.archive import parse_events, read_employees
from tallyworks.sources.feeds import open_feed


class PushReport(NamedTuple):
    """A preview of the push events, plus the 'all' and 'employees' leaderboards."""

    preview: DataFrame
    boards: DataFrame


def run_push_report(
    spark: SparkSession, archive_path: str, employees_path: str, top_n: int = 10
) -> PushReport:
    """Rank the ``top_n`` pushers by push count, overall and among employees.

    ``archive_path`` is a file, a directory, a glob such as ``2024-04-22-{0..23}.json.gz`` or the
    result of ``build_hourly_glob``. Malformed lines are skipped. A missing employee list raises
    ``FileNotFoundError`` before any event is read.
    """
    employees = read_employees(spark, employees_path)
    events = parse_pushes(open_feed(spark, archive_path).lines())
    return PushReport(
        flatten_pushes(events).limit(top_n),
        build_leaderboards(events, employees, top_n),
    )


def parse_pushes(lines: DataFrame) -> DataFrame:
    """Parse push events from JSON lines.

    A push event's type appears either literally or with a Unicode escape, so lines containing
    neither are filtered out before parsing.
    """
    text = F.col("line_text")
    return parse_events(
        lines.filter(text.contains(PUSH_EVENT_TYPE) | text.contains("\\u"))
    ).filter(is_push())


def build_leaderboards(
    events: DataFrame, employees: DataFrame, top_n: int = 10
) -> DataFrame:
    """Build the overall and employee leaderboards in a single pass over the events."""
    counts = with_membership_flag(
        count_pushes_per_login(events), employees, "login", "is_employee"
    )
    entries = add_derived_rows(
        counts.withColumn("board", F.lit("all")),
        F.col("is_employee"),
        {"board": "employees"},
    )
    leaders = top_per_group(entries, ["board"], push_count_order(), top_n)
    return leaders.select("board", "place", "login", "pushes")
