"""Time-based split of purchases into training and holdout periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.literals import date_literal
from tallyworks.operators.rows import filter_not_null


def with_age(
    purchases: DataFrame, held_out_days: int, *required_columns: str
) -> DataFrame:
    """Drop purchases with a null in ``txn_date`` or ``required_columns`` and add ``age`` in days.

    The last training day has age 0, and holdout days have negative ages.
    """
    valid_purchases = filter_not_null(purchases, "txn_date", *required_columns)
    max_date = valid_purchases.agg(F.max("txn_date")).first()[0]
    return valid_purchases.withColumn(
        "age", F.datediff(date_literal(max_date), "txn_date") - held_out_days
    )
