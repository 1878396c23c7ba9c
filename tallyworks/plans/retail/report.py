"""Build the retail report, one table with several sections, from raw purchase and catalog feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.money import money_sum_or_zero
from tallyworks.operators.joins import LookupTable
from tallyworks.operators.ordering import top_n
from tallyworks.plans.retail import customers, products
from tallyworks.plans.retail.promotions import DEFAULT_PROMOTIONS, Promotions
from tallyworks.sources.delimited import PRODUCT_LINES, PURCHASE_LINES
from tallyworks.sources.feeds import (
    union_malformed_lines,
    open_feed,
    require_well_formed,
    get_well_formed_rows,
    drop_well_formed_text,
)
from tallyworks.sources.store import QUARANTINE, Store, Table, replace
from tallyworks.workspace import materialize

REPORT = Table("report")

SECTIONS = (
    "transactions",
    "most_transactions",
    "highest_spend",
    "product_revenue",
    "not_sold",
)
_QUARANTINE_COLUMNS = ("line_id", "file_name", "line_text", "reason")
_REPORT_COLUMN_TYPES = {
    "subject_id": "bigint",
    "product_name": "string",
    "n": "bigint",
    "amount": "double",
}


def run_retail_report(
    spark: SparkSession,
    catalog_path: str,
    purchases_path: str,
    output_dir: str,
    promotions: Promotions = DEFAULT_PROMOTIONS,
    strict: bool = False,
    product_limit: int = 10,
) -> DataFrame:
    """Read both feeds, write the ``report`` and ``quarantine`` tables, and return the report.

    Report sections:

    - ``transactions``: the total line count ``n``, including gifts;
    - ``most_transactions``: the customer with the highest line count ``n``;
    - ``highest_spend``: the customer with the largest ``amount`` after discounts;
    - ``product_revenue``: the first ``product_limit`` sold products by name, with rank ``n`` and revenue;
    - ``not_sold``: every catalog row without a purchase line.

    Each feed is read and parsed once. With ``strict``, a malformed line raises
    ``MalformedLineError`` and no tables are written.
    """
    catalog = PRODUCT_LINES.parse(open_feed(spark, catalog_path).lines())
    catalog = materialize(drop_well_formed_text(catalog))

    # Only malformed lines keep their quarantine columns, so each survives aggregation as its own group.
    purchases = PURCHASE_LINES.parse(open_feed(spark, purchases_path).lines())
    quarantine_columns = {
        name: F.when(F.isnotnull("reason"), F.col(name)) for name in _QUARANTINE_COLUMNS
    }
    totals = _aggregate_totals(
        purchases.withColumns(quarantine_columns), promotions, apart=_QUARANTINE_COLUMNS
    )
    rejected = union_malformed_lines(
        product_lines=catalog, purchase_lines=totals.filter("of_customer")
    )
    if strict:
        require_well_formed(rejected)
    report = _build_sections(
        get_well_formed_rows(totals), get_well_formed_rows(catalog), product_limit
    )
    store = Store(spark, output_dir)
    store.commit(replace(REPORT, report), replace(QUARANTINE, rejected))
    return store.read(REPORT)


def _aggregate_totals(
    purchases: DataFrame, promotions: Promotions, apart: Sequence[str] = ()
) -> DataFrame:
    """Aggregate metrics per customer and per item, with ``apart`` as additional grouping columns."""
    keys = ["customer_id", "item_id"]
    return materialize(
        purchases.groupingSets([[key, *apart] for key in keys], *keys, *apart).agg(
            (F.grouping("customer_id") == 0).alias("of_customer"),
            *promotions.customer_figures(),
            money_sum_or_zero("total_price").alias("revenue"),
        )
    )


def _build_sections(
    totals: DataFrame, catalog: DataFrame, product_limit: int
) -> DataFrame:
    total_lines = totals.filter("of_customer").agg(
        F.zeroifnull(F.sum("line_count")).alias("line_count")
    )
    customer_totals = totals.filter(F.isnotnull("customer_id"))
    item_revenue = totals.filter(F.isnotnull("item_id")).selectExpr(
        "item_id AS product_id", "revenue"
    )
    revenue_lookup = LookupTable(item_revenue, stored=True)
    ranked_products = top_n(
        revenue_lookup.join(catalog, ["product_id"]),
        products.name_order(),
        product_limit,
    )
    product_columns = {"subject_id": "product_id", "product_name": "product_name"}

    sections = [
        _select_report_columns(total_lines, n="line_count"),
        _select_report_columns(
            customers.get_top_customer(customer_totals, "line_count"),
            subject_id="customer_id",
            n="line_count",
        ),
        _select_report_columns(
            customers.get_top_customer(customer_totals, "spend"),
            subject_id="customer_id",
            amount="spend",
        ),
        _select_report_columns(
            ranked_products, **product_columns, n="place", amount="revenue"
        ),
        _select_report_columns(
            revenue_lookup.join(catalog, ["product_id"], "left_anti"), **product_columns
        ),
    ]
    labeled_sections = (
        df.select(F.lit(name).alias("section"), "*")
        for name, df in zip(SECTIONS, sections)
    )
    return reduce(DataFrame.unionByName, labeled_sections)


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the report by section, then by rank or product."""
    section_order = F.array_position(F.lit(list(SECTIONS)), F.col("section"))
    return report.orderBy(section_order, "n", "subject_id", "product_name")


def _select_report_columns(rows: DataFrame, **column_mapping: str) -> DataFrame:
    def resolve_column(name: str) -> Column:
        return F.col(column_mapping[name]) if name in column_mapping else F.lit(None)

    return rows.select(
        *(
            resolve_column(name).cast(data_type).alias(name)
            for name, data_type in _REPORT_COLUMN_TYPES.items()
        )
    )
