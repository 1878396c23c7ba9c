"""Model queries over the ``purchases`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.money import cast_decimals_to_double
from tallyworks.plans.models import demand, recommendations, returns, segments
from tallyworks.sources.tables import read_table


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased items per customer, holding out the last two weeks."""
    return recommendations.recommend(read_table(spark, data_dir, "purchases"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return cast_decimals_to_double(
        segments.segment_customers(read_table(spark, data_dir, "purchases"))
    )


def customer_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of purchasing during a two-week holdout period."""
    return returns.forecast_returns(read_table(spark, data_dir, "purchases"))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each item's unit sales for a one-week holdout period."""
    return demand.forecast_demand(read_table(spark, data_dir, "purchases"))
