"""Discount and free gift promotions: eligibility rules, costs and missed rewards."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.money import MONEY_SUM_TYPE, money_sum_or_zero
from tallyworks.operators.rows import add_derived_rows, replicate, filter_not_null
from tallyworks.operators.timelines import lookback_join


@dataclass(frozen=True)
class Promotions:
    """Rules for a discount on one item and a free gift with another, each with a minimum quantity.

    Eligibility is evaluated per purchase line; quantities are never summed per customer.
    """

    discount_item: int = 25
    discount_min_items: int = 2
    discount_rate: Decimal = Decimal("0.05")
    bonus_item: int = 81
    bonus_min_items: int = 5
    gift_item: int = 70

    def __post_init__(self) -> None:
        if not 0 <= self.discount_rate <= 1:
            raise ValueError(
                f"the discount rate must lie in 0..1, not {self.discount_rate}"
            )

    @property
    def rate(self) -> Column:
        """The discount rate as an exact decimal."""
        return F.lit(Decimal(str(self.discount_rate)))

    @property
    def discounted(self) -> Column:
        """Whether a line qualifies for the discount."""
        return qualifies(self.discount_item, self.discount_min_items)

    @property
    def earns_gift(self) -> Column:
        """Whether a line qualifies for the free gift."""
        return qualifies(self.bonus_item, self.bonus_min_items)

    @property
    def rewarded(self) -> Column:
        """Whether a line qualifies for either promotion."""
        return self.discounted | self.earns_gift

    @property
    def net_price(self) -> Column:
        """A line's price after the discount, unrounded."""
        price = F.col("total_price")
        return F.when(self.discounted, price * (1 - self.rate)).otherwise(price)

    @property
    def discount_given(self) -> Column:
        """Aggregate expression for a group's total discount, unrounded."""
        return (
            money_sum_or_zero(F.when(self.discounted, F.col("total_price"))) * self.rate
        )

    def customer_figures(self) -> list[Column]:
        """Return the aggregates ``line_count`` (including gifts) and ``spend`` (after discounts)."""
        line_count = F.sum(F.when(self.earns_gift, 2).otherwise(1))
        spend = money_sum_or_zero("total_price") - self.discount_given
        return [line_count.alias("line_count"), spend.alias("spend")]


DEFAULT_PROMOTIONS = Promotions()


def qualifies(item_id: int, min_items: int) -> Column:
    """Return a predicate matching lines with at least ``min_items`` units of ``item_id``."""
    return (F.col("item_id") == item_id) & (F.col("items_num") >= min_items)


def apply_promotions(
    purchases: DataFrame, promotions: Promotions = DEFAULT_PROMOTIONS
) -> DataFrame:
    """Apply discounts, add gift lines and set ``line_kind`` to 'regular', 'discounted' or 'bonus'.

    A bonus line holds one free unit of the gift and copies all other columns from the qualifying line.
    """
    line_kind = F.when(promotions.discounted, "discounted").otherwise("regular")
    priced_lines = purchases.withColumns(
        {"total_price": promotions.net_price, "line_kind": line_kind}
    )
    gift_overrides = {
        "item_id": promotions.gift_item,
        "items_num": 1,
        "total_price": 0,
        "line_kind": "bonus",
    }
    return add_derived_rows(priced_lines, promotions.earns_gift, gift_overrides)


def daily_cost(
    purchases: DataFrame, promotions: Promotions = DEFAULT_PROMOTIONS
) -> DataFrame:
    """Aggregate discounts, gifts, distinct rewarded customers and net revenue by day."""
    discount = promotions.discount_given
    rewarded_customer = F.when(promotions.rewarded, F.col("customer_id"))
    return purchases.groupBy("txn_date").agg(
        F.count_if(promotions.discounted).alias("discounted_lines"),
        discount.alias("discount_amount"),
        F.count_if(promotions.earns_gift).alias("bonus_lines"),
        F.count_distinct(rewarded_customer).alias("rewarded_customers"),
        (money_sum_or_zero("total_price") - discount).alias("net_revenue"),
    )


def missed_by_split_lines(
    purchases: DataFrame, promotions: Promotions = DEFAULT_PROMOTIONS
) -> DataFrame:
    """Find customers whose daily quantity meets a promotion's minimum although no single line does."""
    group_keys = ["customer_id", "txn_date", "item_id"]

    def missed_promotion(item_id: int, min_items: int) -> Column:
        only_total_qualifies = (F.col("units") >= min_items) & (
            F.col("largest") < min_items
        )
        return (F.col("item_id") == item_id) & only_total_qualifies

    return (
        filter_not_null(purchases, *group_keys, "items_num")
        .filter(F.col("item_id").isin(promotions.discount_item, promotions.bonus_item))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("items_num").alias("units"),
            money_sum_or_zero("total_price").alias("price_sum"),
            F.max("items_num").alias("largest"),
        )
        .filter(
            missed_promotion(promotions.discount_item, promotions.discount_min_items)
            | missed_promotion(promotions.bonus_item, promotions.bonus_min_items)
        )
        .drop("largest")
    )


def returns_after_reward(
    purchases: DataFrame,
    promotions: Promotions = DEFAULT_PROMOTIONS,
    lookback_days: int = 14,
) -> DataFrame:
    """Find returns made within ``lookback_days`` after the same item earned the customer a reward.

    The result has one row per customer, item and return date, with the ``last_reward_day`` and the
    number of ``rewarded_lines`` in the lookback window, which includes the return date.
    """
    join_keys = ["customer_id", "item_id"]
    lines = (
        filter_not_null(purchases, "customer_id", "txn_date")
        .filter(F.col("item_id").isin(promotions.discount_item, promotions.bonus_item))
        .withColumn("day", F.col("txn_date").cast("timestamp_ntz"))
    )
    returns = lines.filter("items_num < 0").groupBy(*join_keys, "day")
    returns = returns.agg(F.sum("items_num").alias("units"))
    joined = lookback_join(
        returns,
        lines.filter(promotions.rewarded),
        join_keys,
        "day",
        timedelta(lookback_days),
    )
    return joined.filter("matches > 0").selectExpr(
        *join_keys,
        "date(day) AS return_day",
        "-units AS returned_units",
        "matches AS rewarded_lines",
        "date(last_match) AS last_reward_day",
    )


def threshold_sweep(
    purchases: DataFrame,
    promotions: Promotions = DEFAULT_PROMOTIONS,
    max_threshold: int = 10,
) -> DataFrame:
    """Compute the discount's reach and cost per item and minimum quantity up to ``max_threshold``.

    Lines are pre-aggregated by quantity and customers by their maximum quantity. Only these few
    partial aggregates per item are then summed for each threshold that they meet.
    """
    clamped_quantity = F.least(F.greatest("items_num", F.lit(0)), F.lit(max_threshold))
    lines = filter_not_null(purchases, "item_id").withColumn("level", clamped_quantity)
    buyers = (
        filter_not_null(lines, "customer_id")
        .groupBy("item_id", "customer_id")
        .agg(F.max("level").alias("level"), F.lit(True).alias("is_buyer"))
    )
    level_metrics = F.struct(
        "level",
        F.count("is_line").alias("lines"),
        F.count("is_buyer").alias("buyers"),
        money_sum_or_zero("total_price").alias("price"),
    )
    item_metrics = (
        lines.withColumn("is_line", F.lit(True))
        .unionByName(buyers, allowMissingColumns=True)
        .groupBy("item_id", "level")
        .agg(level_metrics.alias("tally"))
        .groupBy("item_id")
        .agg(F.collect_list("tally").alias("tallies"))
    )

    def sum_qualifying(metric: str, data_type: str) -> Column:
        values = F.filter("tallies", lambda x: x["level"] >= F.col("min_items"))[metric]
        return F.aggregate(
            values, F.lit(0).cast(data_type), lambda acc, x: (acc + x).cast(data_type)
        )

    return replicate(item_metrics, max_threshold, "min_items").select(
        "item_id",
        "min_items",
        sum_qualifying("lines", "bigint").alias("qualifying_lines"),
        sum_qualifying("buyers", "bigint").alias("customers"),
        (sum_qualifying("price", MONEY_SUM_TYPE) * promotions.rate).alias(
            "discount_cost"
        ),
    )
