"""OLAP cube of sales after promotions by week, product and line kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.plans.retail.promotions import (
    DEFAULT_PROMOTIONS,
    Promotions,
    apply_promotions,
)
from tallyworks.sources.store import Store, Table, replace

SALES_CUBE = Table("sales_cube")

DIMENSIONS = ("week_start", "item_id", "line_kind")

_MEASURES = ("line_count", "units", "revenue")

# Week and line kind subtotals: maps each ``rolled_up`` bitmask to the dimensions it rolls up.
_ROLLED_UP_DIMENSIONS = {
    0: (),
    1: ("line_kind",),
    4: ("week_start",),
    5: ("week_start", "line_kind"),
}


def store_sales_cube(
    purchases: DataFrame, output: str, promotions: Promotions = DEFAULT_PROMOTIONS
) -> DataFrame:
    """Write and return the ``sales_cube`` table of line counts, buyers, units and revenue."""
    store = Store(purchases.sparkSession, output)
    store.commit(replace(SALES_CUBE, build_sales_cube(purchases, promotions)))
    return store.read(SALES_CUBE)


def build_sales_cube(
    purchases: DataFrame, promotions: Promotions = DEFAULT_PROMOTIONS
) -> DataFrame:
    """Aggregate sales over every subset of ``DIMENSIONS``, with exact distinct buyer counts.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1, in order) that distinguishes
    subtotals from null values. Each subtotal attributes a buyer to exactly one of its cells, which
    makes buyer counts additive, so no task has to hold every customer once per grouping set.
    """
    lines = apply_promotions(purchases, promotions)
    customer_totals = _aggregate_by_customer(
        lines.withColumn("week_start", F.trunc("txn_date", "week"))
    )
    revenue = F.col("revenue").cast(customer_totals.schema["revenue"].dataType)
    return (
        _aggregate_cells(customer_totals)
        .select(
            F.inline(F.array(*map(_subtotal_contribution, _ROLLED_UP_DIMENSIONS))),
            *_MEASURES,
        )
        .groupBy("rolled_up", *DIMENSIONS)
        .agg(*_sum_columns("buyers", *_MEASURES))
        .select("rolled_up", *DIMENSIONS, "line_count", "buyers", "units", revenue)
    )


def _aggregate_by_customer(lines: DataFrame) -> DataFrame:
    """Aggregate by customer, week and line kind, both per item and across all items."""
    base_keys = ["customer_id", "week_start", "line_kind"]
    item_keys = [*base_keys, "item_id"]
    return lines.groupingSets([item_keys, base_keys], *item_keys).agg(
        (F.grouping("item_id") * 2).alias("rolled_up"),
        F.count("*").alias("line_count"),
        F.zeroifnull(F.sum("items_num")).alias("units"),
        F.sum(F.zeroifnull("total_price")).alias("revenue"),
    )


def _aggregate_cells(customer_totals: DataFrame) -> DataFrame:
    """Aggregate customer totals into cube cells.

    ``buyers_<mask>`` counts the customers whose first occurrence in that subtotal is in this cell.
    Each window partition holds one row per week and line kind, regardless of how many lines its
    customer and item have.
    """
    window = Window.partitionBy("customer_id", "item_id", "rolled_up").orderBy(
        "week_start"
    )
    row_number = F.row_number().over(window)
    previous_kinds = F.collect_set("line_kind").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = customer_totals.withColumns(
        {
            "first_of_week": row_number == F.rank().over(window),
            "first_of_kind": ~F.array_contains(previous_kinds, F.col("line_kind")),
            "first_of_all": row_number == 1,
        }
    )
    has_customer_id = F.isnotnull("customer_id")
    return flagged.groupBy("rolled_up", *DIMENSIONS).agg(
        *_sum_columns(*_MEASURES),
        F.count_if(has_customer_id).alias("buyers_0"),
        F.count_if(has_customer_id & F.col("first_of_week")).alias("buyers_1"),
        F.count_if(has_customer_id & F.col("first_of_kind")).alias("buyers_4"),
        F.count_if(has_customer_id & F.col("first_of_all")).alias("buyers_5"),
    )


def _subtotal_contribution(mask: int) -> Column:
    """Build a struct of a cell's subtotal grouping key and the buyer count it contributes."""
    group_keys = (
        F.lit(None).alias(name) if name in _ROLLED_UP_DIMENSIONS[mask] else name
        for name in DIMENSIONS
    )
    rolled_up = F.col("rolled_up") + mask
    buyers = F.col(f"buyers_{mask}")
    return F.struct(rolled_up.alias("rolled_up"), *group_keys, buyers.alias("buyers"))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
