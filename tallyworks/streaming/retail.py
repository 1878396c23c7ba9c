"""Streaming purchase jobs. Each returns its output table; ``every`` is the trigger interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.money import MONEY_SUM_TYPE, money_sum_or_zero
from tallyworks.operators.rows import filter_not_null
from tallyworks.plans.ingest.loading import get_next_line_id, advance_next_line_id
from tallyworks.plans.retail.promotions import (
    DEFAULT_PROMOTIONS,
    Promotions,
    apply_promotions,
)
from tallyworks.sources.delimited import PURCHASE_LINES
from tallyworks.sources.feeds import (
    get_malformed_lines,
    assign_line_ids,
    get_well_formed_rows,
    drop_well_formed_text,
)
from tallyworks.sources.store import QUARANTINE, Change, Store, Table, append
from tallyworks.streaming.runner import upsert_stream, run_stream

TRANSACTIONS = Table("effective_transactions", partition="txn_date")
CUSTOMER_TOTALS = Table("customer_totals", key=["customer_id"])
DAILY_REVENUE = Table(
    "daily_revenue", "week", "trunc(txn_date, 'week')", key=["txn_date", "product_id"]
)


def promote_purchases(
    lines: DataFrame,
    output: str,
    promotions: Promotions = DEFAULT_PROMOTIONS,
    every: str | None = None,
) -> DataFrame:
    """Append effective transactions from ``#``-delimited lines and quarantine malformed lines.

    Text file lines are assigned ids that continue across batches; landed lines already have ids.
    """
    store = Store(lines.sparkSession, output)
    needs_line_ids = "line_id" not in lines.columns

    def parse_batch(batch: DataFrame) -> DataFrame:
        lines_with_ids = (
            assign_line_ids(batch, get_next_line_id(store)) if needs_line_ids else batch
        )
        return drop_well_formed_text(PURCHASE_LINES.parse(lines_with_ids))

    def build_changes(parsed: DataFrame) -> list[Change]:
        transactions = apply_promotions(get_well_formed_rows(parsed), promotions)
        changes = [
            append(TRANSACTIONS, transactions),
            append(QUARANTINE, get_malformed_lines(parsed)),
        ]
        return (
            [*changes, advance_next_line_id(parsed, get_next_line_id(store))]
            if needs_line_ids
            else changes
        )

    run_stream(lines, store, build_changes, every, prepare=parse_batch)
    return store.read(TRANSACTIONS)


def keep_customer_totals(
    purchases: DataFrame,
    output: str,
    promotions: Promotions = DEFAULT_PROMOTIONS,
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's line count and spend after promotions, and latest purchase date."""
    totals = (
        filter_not_null(purchases, "customer_id")
        .groupBy("customer_id")
        .agg(*promotions.customer_figures(), F.max("txn_date").alias("last_day"))
    )
    return upsert_stream(totals, output, CUSTOMER_TOTALS, every)


def keep_daily_revenue(
    purchases: DataFrame, catalog: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain daily line counts and revenue per catalog product, using the name that sorts first.

    The output table holds the state: batch totals are added to the stored totals for the affected
    weeks, so old partitions are read only when late data arrives for them. The catalog is joined
    after aggregation to avoid skew from best-selling products.
    """
    store = Store(purchases.sparkSession, output)
    key_cols = list(DAILY_REVENUE.key)
    product_names = catalog.groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )

    def build_changes(batch: DataFrame) -> list[Change]:
        totals = batch.groupBy(*key_cols).agg(
            F.count("*").alias("line_count"),
            money_sum_or_zero("total_price").alias("revenue"),
        )
        if store.has(DAILY_REVENUE):
            stored = store.read(DAILY_REVENUE, DAILY_REVENUE.partitions_of(batch))
            joined = totals.alias("new").join(stored.alias("old"), key_cols, "left")
            totals = joined.selectExpr(
                *key_cols,
                "new.line_count + zeroifnull(old.line_count) AS line_count",
                f"cast(new.revenue + zeroifnull(old.revenue) AS {MONEY_SUM_TYPE}) AS revenue",
            )
        enriched = totals.join(product_names, "product_id")
        enriched = enriched.select(*key_cols, "product_name", "line_count", "revenue")
        return [append(DAILY_REVENUE, enriched)]

    sales = filter_not_null(purchases, "txn_date", "item_id")
    sales = sales.selectExpr("txn_date", "item_id AS product_id", "total_price")
    run_stream(sales, store, build_changes, every)
    return store.read(DAILY_REVENUE)
