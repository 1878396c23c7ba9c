"""Queries that run the streaming jobs over all data currently available in a data folder.

Each query writes to a new scratch folder and returns its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.money import cast_decimals_to_double
from tallyworks.sources.tables import read_table, stream_table
from tallyworks.streaming import activity, retail
from tallyworks.workspace import create_scratch_folder


def stream_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply promotions exactly once per purchase line and return the effective transactions."""
    lines = stream_table(spark, data_dir, "purchase_lines")
    transactions = retail.promote_purchases(
        lines, create_scratch_folder(spark, "transactions")
    )
    return cast_decimals_to_double(transactions).selectExpr(
        "line_id",
        "line_kind = 'bonus' AS is_bonus",
        "txn_date",
        "customer_id",
        "item_id",
        "items_num",
        "total_price",
    )


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each customer's line count, spend and latest purchase date."""
    purchases = stream_table(spark, data_dir, "purchases")
    totals = retail.keep_customer_totals(
        purchases, create_scratch_folder(spark, "customer-totals")
    )
    return cast_decimals_to_double(totals)


def stream_daily_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily revenue per catalog product, including late purchases."""
    revenue = retail.keep_daily_revenue(
        stream_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "products"),
        create_scratch_folder(spark, "daily-revenue"),
    )
    return cast_decimals_to_double(revenue.drop("week"))


def stream_employee_push_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count pushes per employee as hourly files arrive."""
    return activity.keep_employee_pushes(
        stream_table(spark, data_dir, "archive_lines"),
        read_table(spark, data_dir, "employee_logins"),
        create_scratch_folder(spark, "employee-pushes"),
    )


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct events per hour and type, handling late and duplicate events."""
    events = stream_table(spark, data_dir, "repo_events")
    return activity.keep_hourly_counts(
        events, create_scratch_folder(spark, "hourly")
    ).drop("month")


def stream_push_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each login's pushes; a gap of more than 30 minutes ends a session."""
    events = stream_table(spark, data_dir, "repo_events")
    return activity.keep_push_sessions(
        events, create_scratch_folder(spark, "sessions")
    ).drop("end_day")


def stream_pushes_before_pull_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the author's pushes in the hour before each pull request was opened."""
    events = stream_table(spark, data_dir, "repo_events")
    output = create_scratch_folder(spark, "requests")
    return activity.keep_pull_request_pushes(events, output).drop("opened_day")
