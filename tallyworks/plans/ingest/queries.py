"""Ingestion and data quality queries over the raw feeds in a data directory.

Each load writes to a new scratch directory and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.money import cast_decimals_to_double
from tallyworks.plans.ingest import (
    archive_checks,
    catalog,
    daily_sales,
    history,
    loading,
    warehouse,
)
from tallyworks.sources.archive import parse_events
from tallyworks.sources.delimited import PRODUCT_LINES, PURCHASE_LINES
from tallyworks.sources.feeds import union_malformed_lines
from tallyworks.sources.tables import read_table, table_path
from tallyworks.workspace import create_scratch_folder


def purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the purchase feed into a typed, day-partitioned table, quarantining malformed lines."""
    feed_path = table_path(data_dir, "purchase_lines")
    output = create_scratch_folder(spark, "purchases")
    return cast_decimals_to_double(loading.ingest_purchases(spark, feed_path, output))


def product_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog feed into a typed table, quarantining malformed lines."""
    feed_path = table_path(data_dir, "product_lines")
    output = create_scratch_folder(spark, "products")
    return cast_decimals_to_double(
        loading.ingest_products(spark, feed_path, output).drop("file_name")
    )


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event archive into a nested, day-partitioned table and return its main fields."""
    feed_path = table_path(data_dir, "archive_lines")
    output = create_scratch_folder(spark, "events")
    return loading.ingest_events(spark, feed_path, output).selectExpr(
        "line_id",
        "event_id",
        "event_type",
        "actor.id AS actor_id",
        "actor.login",
        "repo.id AS repo_id",
        "repo.name AS repo_name",
        "created_at",
        "array_size(payload.commits.sha) AS commit_count",
    )


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new product files into the catalog and return it with each row's merge outcome."""
    feed_path = table_path(data_dir, "product_lines")
    output = create_scratch_folder(spark, "catalog")
    existing = read_table(spark, data_dir, "products")
    return cast_decimals_to_double(
        catalog.upsert_catalog(spark, feed_path, output, initial=existing)
    )


def archive_event_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new hourly files into the event history, deduplicating by event id."""
    feed_path = table_path(data_dir, "archive_lines")
    output = create_scratch_folder(spark, "history")
    existing = read_table(spark, data_dir, "repo_events")
    merged = history.merge_events(spark, feed_path, output, initial=existing)
    return merged.select(
        "event_id", "event_type", "actor.login", "created_at", "origin"
    )


def daily_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the historical daily totals per item from new purchase files."""
    feed_path = table_path(data_dir, "purchase_lines")
    output = create_scratch_folder(spark, "daily-sales")
    existing = read_table(spark, data_dir, "purchases")
    totals = daily_sales.update_daily_sales(spark, feed_path, output, initial=existing)
    return cast_decimals_to_double(totals.drop("week"))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of all three feeds with their rejection reasons, for repair."""
    return union_malformed_lines(
        purchase_lines=PURCHASE_LINES.parse_unusual(
            read_table(spark, data_dir, "purchase_lines")
        ),
        product_lines=PRODUCT_LINES.parse_unusual(
            read_table(spark, data_dir, "product_lines")
        ),
        archive_lines=parse_events(read_table(spark, data_dir, "archive_lines")),
    )


def archive_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly archive coverage, showing missing files, malformed lines and late events."""
    return archive_checks.hour_coverage(read_table(spark, data_dir, "archive_lines"))


def archive_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema from all archive lines, showing optional fields and type conflicts."""
    return archive_checks.infer_fields(read_table(spark, data_dir, "archive_lines"))


def event_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the history into flat tables and return deduplicated commits with current names."""
    events = read_table(spark, data_dir, "repo_events")
    return warehouse.load_warehouse(events, create_scratch_folder(spark, "warehouse"))
