"""Daily sales totals per item, updated incrementally as purchase files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.money import money_sum_or_zero
from tallyworks.plans.ingest.loading import load_new_files
from tallyworks.sources.delimited import PURCHASE_LINES
from tallyworks.sources.store import Change, Store, Table, append, replace

# Partition by week: rows arrive days or weeks late, so a file would touch dozens of daily partitions.
DAILY_SALES = Table(
    "daily_sales", partition="week", derived_from="trunc(txn_date, 'week')"
)

_KEY_COLUMNS = ("txn_date", "item_id")


def update_daily_sales(
    spark: SparkSession,
    feed_path: str,
    output: str,
    initial: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge new purchase files into the ``daily_sales`` table and return the table.

    The table is seeded with the totals of the ``initial`` purchases. Late-arriving rows count
    toward their transaction date, and only the affected weekly partitions are read and rewritten.
    """
    store = Store(spark, output)

    def build_sales_change(purchases: DataFrame) -> Change:
        new_sales = purchases.selectExpr(
            *_KEY_COLUMNS,
            "1L AS line_count",
            "items_num AS units",
            "total_price AS revenue",
        )
        if not store.has(DAILY_SALES):
            return append(DAILY_SALES, _aggregate_sales(new_sales))
        affected_weeks = DAILY_SALES.partitions_of(new_sales)
        existing = store.read(DAILY_SALES, affected_weeks).select(*new_sales.columns)
        return replace(
            DAILY_SALES,
            _aggregate_sales(existing.unionByName(new_sales)),
            affected_weeks,
        )

    if initial is not None and not store.has(DAILY_SALES):
        store.commit(build_sales_change(initial))
    load_new_files(store, feed_path, PURCHASE_LINES.parse, build_sales_change, strict)
    return store.read(DAILY_SALES)


def _aggregate_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*_KEY_COLUMNS).agg(
        F.sum("line_count").alias("line_count"),
        F.zeroifnull(F.sum("units")).alias("units"),
        money_sum_or_zero("revenue").alias("revenue"),
    )
