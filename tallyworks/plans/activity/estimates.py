"""Approximate metrics from sketches, which merge map-side and have a bounded size for any input."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.rows import replicate, filter_not_null
from tallyworks.plans.activity.pushes import flatten_pushes

# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def estimate_active_pushers(
    events: DataFrame, window_days: int = 7, precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct pushers for each day with a push and for its trailing ``window_days``.

    Builds one HyperLogLog sketch per day (0.6% standard error at 15 bits) and unions them over the
    rolling window. Logins are hashed first because the sketch ignores empty strings.
    """
    sketches = (
        filter_not_null(flatten_pushes(events), "created_at", "login")
        .groupBy(F.col("created_at").cast("date").alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("login"), precision_bits).alias("sketch"))
    )
    daily_estimate = F.when(F.col("nth") == 1, F.hll_sketch_estimate("sketch"))
    return (
        replicate(sketches, window_days, "nth")
        .groupBy(F.date_add("day", F.col("nth") - 1).alias("push_day"))
        .agg(
            F.max(daily_estimate).alias("daily_pushers"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_pushers"),
        )
        .filter(F.isnotnull("daily_pushers"))
    )


def estimate_heavy_hitters(
    events: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every login with at least ``share`` of all pushes, and none below ``share - error``.

    A frequent-items sketch with m counters is off by at most 3.5 / m of all pushes. It is sized
    for ``error / 2`` and the threshold is the midpoint, so the guarantee holds for any input.
    """
    if not 0 < error < share <= 1:
        raise ValueError(f"expected 0 < error < share <= 1, got {error} and {share}")
    max_items = math.ceil(1 / (share - error))
    num_counters = max(math.ceil(7 / error), max_items)
    sketches = (
        filter_not_null(flatten_pushes(events), "login")
        .select("login", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(login, {num_counters}) AS sketch"),
            F.expr("count(*) n"),
        )
    )
    # Spark cannot combine zero sketches, so group by a constant to yield no rows on empty input.
    return (
        sketches.groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("n").alias("n"),
        )
        .selectExpr("n", f"inline(approx_top_k_estimate(sketch, {max_items}))")
        .filter(F.col("count") >= F.col("n") * (share - error / 2))
        .selectExpr("item AS login", "count AS pushes")
    )
