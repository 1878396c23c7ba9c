"""One-week-ahead demand forecasting per item."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.models.timeline import with_age
from tallyworks.workspace import materialize

# Hyperparameter grid: the weekly decay factor and the units subtracted from the weighted mean.
# Weekly sales are skewed, so the median, which minimises absolute error, is below the mean.
DECAYS = (0.85, 1.0, 0.7, 0.5, 0.25, 0.0)
SAFETY_MARGINS = (0.0, 0.5, 1.0, 1.5, 2.0)


def forecast_demand(purchases: DataFrame, held_out_days: int = 7) -> DataFrame:
    """Return previous, actual and forecast weekly units for each item in the training period.

    The forecast for the next week is an exponentially weighted mean of weekly units, minus a
    margin. Decay and margin are chosen to minimise absolute error on the last training week. All
    candidates are evaluated on all items in a single pass.
    """
    sales = with_age(purchases, held_out_days, "item_id", "items_num")
    weekly_sales = materialize(
        sales.groupBy("item_id", F.floor(F.col("age") / 7).alias("week")).agg(
            F.sum("items_num").alias("units")
        )
    )
    num_weeks = (weekly_sales.agg(F.max("week")).first()[0] or 0) + 1
    decay, margin = _tune_hyperparameters(weekly_sales, num_weeks)
    return (
        weekly_sales.groupBy("item_id")
        .agg(
            F.max("week").alias("oldest"),
            F.expr("sum(if(week = 0, units, 0)) AS previous_units"),
            F.expr("sum(if(week = -1, units, 0)) AS actual_units"),
            F.expr(
                f"{_build_forecast_sql(decay, margin, 0, num_weeks)} AS forecast_units"
            ),
        )
        .filter("oldest >= 0")
        .drop("oldest")
    )


def _tune_hyperparameters(
    weekly_sales: DataFrame, num_weeks: int
) -> tuple[float, float]:
    """Grid search for (decay, margin) by backtesting on the last training week.

    Returns the first candidate if there is no earlier week to forecast from.
    """
    param_grid = list(product(DECAYS, SAFETY_MARGINS))
    error_exprs = [
        F.expr(
            f"abs({_build_forecast_sql(*params, 1, num_weeks)} - sum(if(week = 0, units, 0))) AS miss_{i}"
        )
        for i, params in enumerate(param_grid)
    ]
    item_errors = weekly_sales.filter("week >= 0").groupBy("item_id").agg(*error_exprs)
    total_errors = item_errors.selectExpr(
        *(f"sum(miss_{i})" for i in range(len(param_grid)))
    ).first()
    return min(
        zip(param_grid, total_errors), key=lambda trial: round(trial[1] or 0, 6)
    )[0]


def _build_forecast_sql(
    decay: float, margin: float, latest_week: int, num_weeks: int
) -> str:
    """Build the SQL aggregate that forecasts from weeks ``latest_week`` to ``num_weeks - 1``."""
    total_weight = sum(decay**lag for lag in range(max(num_weeks - latest_week, 1)))
    weighted_sum_sql = f"sum(if(week >= {latest_week}, units * pow({decay}D, week - {latest_week}), 0))"
    return f"greatest({weighted_sum_sql} / {total_weight}D - {margin}D, 0)"
