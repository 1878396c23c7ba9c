"""Upsert product feed updates into the stored catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import LookupTable
from tallyworks.plans.retail.products import CATALOG_COLUMNS
from tallyworks.sources.delimited import PRODUCT_LINES
from tallyworks.sources.feeds import (
    get_malformed_lines,
    open_feed,
    require_well_formed,
    get_well_formed_rows,
)
from tallyworks.sources.store import QUARANTINE, Store, Table, replace

CATALOG = Table("catalog")


def upsert_catalog(
    spark: SparkSession,
    feed_path: str,
    output: str,
    initial: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert a batch into the ``catalog`` table, seeded from ``initial``, and return the table.

    The catalog is replaced atomically. Its ``outcome`` column and the quarantine table reflect
    only the latest batch.
    """
    lines = open_feed(spark, feed_path).lines_in_order()
    rejected = get_malformed_lines(PRODUCT_LINES.parse_unusual(lines))
    if strict:
        require_well_formed(rejected)
    updates = get_well_formed_rows(PRODUCT_LINES.parse(lines))
    store = Store(spark, output)
    existing = store.read(CATALOG) if store.has(CATALOG) else initial
    merged = merge_catalog(updates.limit(0) if existing is None else existing, updates)
    store.commit(replace(CATALOG, merged), replace(QUARANTINE, rejected))
    return store.read(CATALOG)


def merge_catalog(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update per product id, replacing all existing rows with that id.

    ``outcome`` is 'inserted', 'updated', 'unchanged' (exactly one existing row, with identical
    values) or 'kept' (the id is not in ``updates``).
    """
    keys = ["product_id"]
    values = F.struct(*CATALOG_COLUMNS[1:])
    existing = existing.select(*CATALOG_COLUMNS)
    latest = LookupTable(
        updates.groupBy(*keys).agg(F.max_by(values, "line_id").alias("new"))
    )
    existing_by_key = existing.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.min(values).alias("old")
    )
    outcome = (
        F.when(F.isnull("rows"), "inserted")
        .when((F.col("rows") == 1) & (F.col("old") == F.col("new")), "unchanged")
        .otherwise("updated")
    )
    upserted = latest.table.join(existing_by_key, keys, "left").select(
        *keys, "new.*", outcome.alias("outcome")
    )
    unmatched = latest.join(existing, keys, "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    return unmatched.unionByName(upserted)
