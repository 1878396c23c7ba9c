"""Summaries that demonstrate custom aggregators and reducers."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.folding import Aggregator, fold_groups, make_reducer

MODULUS = 1_000_000_007

# Euclid's algorithm terminates within this many steps for inputs up to 2^31.
_EUCLID_STEPS = 47


def profile_values(pairs: DataFrame, top_n: int = 3) -> DataFrame:
    """Compute each key's non-null count, even count and ``top_n`` largest distinct values.

    Uses a custom aggregator because no built-in aggregate keeps only the top N distinct values.
    """

    def merge(left: Column, right: Column) -> Column:
        counts = (left[name] + right[name] for name in ("value_count", "even_count"))
        candidates = F.array_union(left["largest_values"], right["largest_values"])
        return F.struct(*counts, F.slice(F.sort_array(candidates, asc=False), 1, top_n))

    def add_value(acc: Column, value: Column) -> Column:
        is_even = (value % 2 == 0).cast("int")
        value_profile = {
            "value_count": 1,
            "even_count": is_even,
            "largest_values": F.array(value),
        }
        return F.when(value.isNull(), acc).otherwise(
            merge(acc, value_profile).cast(buffer_schema)
        )

    buffer_schema = (
        "struct<value_count bigint, even_count bigint, largest_values array<int>>"
    )
    aggregator = Aggregator(
        buffer_schema, F.struct(F.lit(0), F.lit(0), F.array()), add_value, merge
    )
    profiles = fold_groups(pairs, ["pair_key"], "pair_value", {"profile": aggregator})
    return profiles.select("pair_key", "profile.*")


def quantity_factors(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the absolute values of each group's non-zero quantities.

    Returns their ``value_count``, their GCD as ``common_divisor`` (the implied pack size) and
    their product modulo ``MODULUS`` (an order-independent checksum).
    """
    quantity = F.nullif(F.abs(F.col("items_num").cast("bigint")), F.lit(0))
    count_agg = Aggregator(
        "bigint", F.lit(0), lambda acc, x: acc + x.isNotNull().cast("int"), operator.add
    )
    aggregators = {
        "value_count": count_agg,
        "common_divisor": make_reducer(_gcd, "bigint"),
        "product_mod": make_reducer(lambda a, b: a * b % MODULUS, "bigint", start=1),
    }
    return fold_groups(purchases, keys, quantity, aggregators)


def _gcd(a: Column, b: Column) -> Column:
    def step(pair: Column, _: Column) -> Column:
        return F.when(pair[1] == 0, pair).otherwise(F.array(pair[1], pair[0] % pair[1]))

    gcd = F.aggregate(F.array_repeat(F.lit(0), _EUCLID_STEPS), F.array(a, b), step)[0]
    return F.when(b % a == 0, a).otherwise(gcd)
