"""Mix data sources according to target weights, with word-level precision.

Each source gets a word budget and is repeated for as many full epochs as fit. For the final,
partial epoch, its documents are range-sorted by hash, and a prefix sum of their word counts locates
the budget cutoff. Only built-in DataFrame functions are used, no text is shuffled, and there may be
as many sources as documents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_CHAR_PATTERN,
    row_as_struct,
    word_count,
)
from tallyworks.llm.prefix_sums import with_prefix_sums
from tallyworks.operators.joins import LookupTable
from tallyworks.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one (``source``, ``source_size``) row per source.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up each source by name, defaulting to 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(0.0))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``cycle`` round-robin in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sums(
            sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
        )
        weights = F.array(*(F.lit(float(weight)) for weight in cycle))
        return ranked.withColumn(
            "weight", weights[(F.col("rank") % len(cycle)).cast("int")]
        )

    return assign_weights


@dataclass(frozen=True)
class MixtureConfig:
    """Word budget and source weights for a data mixture.

    ``budget`` words (by default, the corpus size) are allocated to sources by weight. Each source
    is capped at ``max_epochs`` times its size, and any excess is redistributed to the others up to
    their own caps. Sources without a positive weight contribute nothing. ``seed`` determines the
    sampling order within a source.
    """

    weighting: Weighting
    budget: int | None = None
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.max_epochs < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "a mixture needs at least one epoch and a budget of 0 or more"
            )


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute how many words to sample from each (``doc_id``, ``source``, ``text``) row.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (words
    sampled, including repeats), ``source``, ``epochs`` (full epochs), ``beyond`` (words sampled in
    the partial epoch) and the sampling ``key``. Per source, ``taken`` sums to the rounded target.

    Null and empty texts have size 0. Null sources and null ids are treated as regular values.
    Duplicate rows are counted and returned separately. Other columns are ignored, and empty input
    returns no rows. The result is independent of input partitioning.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            _source_join_key(),
            word_count("text").alias("size"),
            _sampling_key(config),
        )
    )
    sources = doc_sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    targets = LookupTable(_allocate_budget(config.weighting(sources), config))
    doc_offsets = with_prefix_sums(
        doc_sizes, ["key"], {"before": F.col("size")}, within=["origin"]
    )
    partial_words = F.greatest(
        F.lit(0), F.least("size", F.col("remainder") - F.col("before"))
    )
    return targets.join(doc_offsets, ["origin"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + partial_words).alias("taken"),
        "origin.source",
        "epochs",
        partial_words.alias("beyond"),
        "key",
    )


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the rows sampled by ``plan_mixture``, with all columns, repeated once per epoch.

    In each source, the copy at the budget cutoff is truncated after the last sampled word. Rows
    with no words are dropped. Each row's copy count is derived from its source's cutoff key, so
    only rows with that key are shuffled.
    """
    plan = materialize(
        plan_mixture(docs, config).select(_source_join_key(), "key", "epochs", "beyond")
    )
    last_key = F.max(F.when(F.col("beyond") > 0, F.col("key"))).alias("last_key")
    cutoffs = LookupTable(
        plan.groupBy("origin").agg(F.max("epochs").alias("epochs"), last_key)
    )
    non_empty_docs = docs.filter(F.col("text").rlike(WORD_CHAR_PATTERN))
    rows = cutoffs.join(
        non_empty_docs.select(
            row_as_struct(), _source_join_key(), _sampling_key(config)
        ),
        ["origin"],
    )

    num_copies = F.col("epochs") + F.when(
        F.col("key") < F.col("last_key"), 1
    ).otherwise(0)
    full_copies = rows.select(
        "row", F.explode(F.array_repeat(F.lit(0), num_copies.cast("int")))
    )

    cutoff_rows = (
        rows.filter("key = last_key").select("origin", "row").dropDuplicates(["origin"])
    )
    cutoff_plan = cutoffs.join(plan.drop("epochs"), ["origin"]).filter(
        "key = last_key AND beyond > 0"
    )
    words = F.split("row.text", f"(?<={WORD_CHAR_PATTERN})(?={WHITESPACE_PATTERN})")
    prefix = F.array_join(F.slice(words, 1, F.col("beyond").cast("int")), "")
    truncated = cutoff_plan.join(cutoff_rows, "origin").select(
        F.col("row").withField("text", prefix)
    )
    return full_copies.select("row").union(truncated).select("row.*")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct("source").alias("origin")


def _sampling_key(config: MixtureConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("key")


def _allocate_budget(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget by weight, and split each allocation into full epochs and a remainder.

    Uses water-filling: as the level (words per unit of weight) rises, sources reach their limits
    in order of limit / weight. Each source gives a candidate level by assuming that exactly the
    preceding sources are capped. No candidate exceeds the true level and one equals it, so the
    maximum candidate is the true level.
    """
    limit = F.col("source_size") * config.max_epochs
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialize(
        sources.select(
            _source_join_key(),
            "source_size",
            weight.alias("weight"),
            limit.alias("limit"),
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = total_words if config.budget is None else config.budget
    capped_totals = with_prefix_sums(
        sources.filter("weight > 0"),
        [F.col("limit") / F.col("weight"), "origin"],
        {"full_words": F.col("limit"), "full_weight": F.col("weight")},
    )
    uncapped_weight = F.greatest(F.lit(total_weight) - F.col("full_weight"), "weight")
    (level,) = capped_totals.agg(
        F.max((F.lit(budget) - F.col("full_words")) / uncapped_weight)
    ).first()
    target = F.least(F.col("limit").cast("double"), F.col("weight") * (level or 0.0))
    return sources.withColumn("target", target).selectExpr(
        "origin",
        "source_size",
        "target",
        "floor(target + 0.5D) DIV greatest(source_size, 1) AS epochs",
        "floor(target + 0.5D) % greatest(source_size, 1) AS remainder",
    )
