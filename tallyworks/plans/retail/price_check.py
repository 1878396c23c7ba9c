"""Compare purchase prices with the catalog price in effect on the transaction date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.parsing import DATE_PATTERN, to_day
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.rows import filter_not_null
from tallyworks.sources.delimited import PRODUCT_LINES, PURCHASE_LINES
from tallyworks.sources.feeds import open_feed, get_well_formed_rows
from tallyworks.sources.store import Store, Table, replace
from tallyworks.workspace import materialize

CATALOG_VERSIONS = Table("catalog_versions")

CATALOG_FILE_PATTERN = rf"\Acatalog-({DATE_PATTERN})\.txt\z"


def run_price_check(
    spark: SparkSession, catalog_path: str, purchases_path: str, output: str
) -> DataFrame:
    """Write the ``catalog_versions`` table and price each purchase as of its transaction date.

    Malformed lines are skipped.
    """
    store = Store(spark, output)
    catalog = get_well_formed_rows(
        PRODUCT_LINES.parse(open_feed(spark, catalog_path).lines_in_order())
    )
    store.commit(replace(CATALOG_VERSIONS, daily_catalog_versions(catalog)))
    purchases = get_well_formed_rows(
        PURCHASE_LINES.parse(open_feed(spark, purchases_path).lines())
    )
    sales = purchases.select(
        "line_id", "txn_date", "item_id", "items_num", "total_price"
    )
    return with_catalog_price(materialize(sales), store.read(CATALOG_VERSIONS))


def daily_catalog_versions(catalog: DataFrame) -> DataFrame:
    """Return the last record per product and ``catalog_day``, using only dated catalog files."""
    file_date = to_day(F.regexp_extract("file_name", CATALOG_FILE_PATTERN, 1))
    attributes = F.struct(
        "product_name", "total_value", F.col("items_num").alias("lot_size")
    )
    return (
        filter_not_null(catalog.withColumn("catalog_day", file_date), "catalog_day")
        .groupBy("product_id", "catalog_day")
        .agg(F.max_by(attributes, "line_id").alias("last"))
        .select("product_id", "catalog_day", "last.*")
    )


def with_catalog_price(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join sales to catalog versions, adding the catalog price and price difference.

    Versions are resolved for distinct (item, date) pairs, so each item's window partition is
    bounded by the date range and each sale matches at most one version.
    """
    join_keys = ["item_id", "txn_date"]
    catalog_updates = versions.selectExpr(
        "product_id AS item_id", "catalog_day AS txn_date", "struct(*) AS version"
    )
    sale_keys = filter_not_null(sales, "txn_date").select(*join_keys).distinct()
    item_window = Window.partitionBy("item_id").orderBy("txn_date", F.isnull("version"))
    effective_versions = (
        catalog_updates.unionByName(sale_keys, allowMissingColumns=True)
        .withColumn("latest", F.last("version", ignorenulls=True).over(item_window))
        .filter("version IS NULL AND latest IS NOT NULL")
        .select(*join_keys, "latest.*")
    )
    return (
        lookup_join(sales, effective_versions, join_keys, "left")
        .withColumn("catalog_price", _prorated_lot_price())
        .selectExpr(
            "line_id",
            "txn_date",
            "item_id",
            "total_price",
            "catalog_day",
            "product_name",
            "catalog_price",
            "total_price - catalog_price AS price_gap",
        )
    )


def _prorated_lot_price() -> Column:
    """Compute ``items_num * total_value / lot_size``, rounded once to cents, half away from zero."""
    cents = (F.col("total_value") * 100).cast("decimal(18,0)") * F.col("items_num")
    lot_size = F.col("lot_size").cast("decimal(10,0)")
    numerator = F.abs(cents) + F.floor(lot_size / 2)
    amount = ((numerator - numerator % lot_size) / lot_size / 100).cast("decimal(28,2)")
    return F.when(lot_size > 0, F.when(cents < 0, -amount).otherwise(amount))
