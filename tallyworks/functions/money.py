"""Money helpers. Jobs use exact decimals so that sums and ties do not depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"

_SMALL_MONEY_TYPE = "decimal(8,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of amounts with cent precision, or null if there are none.

    Spark sums decimals of up to eight digits as primitive integers and wider ones as objects, which
    is much slower. The rare larger amounts are therefore split into millions and a remainder,
    summed separately. The remainders may total up to 10^16, beyond which Spark reports an overflow.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    small_amount = amount.try_cast(_SMALL_MONEY_TYPE)
    million = F.lit(Decimal(10**6))
    remainder_sum = F.sum(
        F.coalesce(small_amount, (amount % million).cast(_SMALL_MONEY_TYPE))
    )
    millions_sum = F.sum(
        F.when(small_amount.isNull(), F.call_function("div", amount, million))
    )
    return F.coalesce(millions_sum * million + remainder_sum, remainder_sum).cast(
        MONEY_SUM_TYPE
    )


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return ``money_sum``, or 0 if there are no amounts. An overflow is never reported as 0."""
    return F.when(F.count(amount) > 0, money_sum(amount)).otherwise(
        F.lit(0).cast(MONEY_SUM_TYPE)
    )


def from_cents(cents_col: str) -> Column:
    """Convert a column of integer cents to a decimal amount."""
    return (F.col(cents_col) * Decimal("0.01")).cast(MONEY_TYPE)


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast every decimal column of a final report to double."""
    return report.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in report.schema
            if isinstance(field.dataType, DecimalType)
        }
    )
