"""User-defined aggregations, written as column expressions and run in the JVM.

Duplicate values are counted first, so a value that occurs n times for a key costs about log n
merges. The distinct values of a hot key are salted and folded into partial states, which are then
merged. All other keys skip that step, because Spark sorts a task's rows every time it collects
lists for many keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.skew import SALT_COLUMN, SaltingPlan

FoldFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Aggregator:
    """Defines how values, including nulls, fold into a state of the Spark type ``state_type``.

    ``start`` is the initial state and must be the identity for ``merge``. ``extend`` adds a value
    to a state, and ``finish`` converts the final state to the result. The functions must not
    depend on value order.
    """

    state_type: str
    start: Column
    extend: FoldFunction
    merge: FoldFunction
    finish: Callable[[Column], Column] = lambda state: state

    def fold_runs(self, runs: Column) -> Column:
        """Fold a run-length encoded array of (``value``, ``times``) into one state."""

        def add_run(state: Column, run: Column) -> Column:
            extended = self._typed(self.extend(state, run["value"]))
            merged = self._typed(
                self.merge(state, self._repeated(run["value"], run["times"]))
            )
            return F.when(run["times"] == 1, extended).otherwise(merged)

        return self._fold(runs, add_run)

    def merge_states(self, states: Column) -> Column:
        """Merge an array of states into one."""
        return self._fold(states, self.merge)

    def _repeated(self, value: Column, count: Column) -> Column:
        """Build the state for ``count`` copies of ``value`` using binary double-and-add."""

        def double_or_add(state: Column, step: Column) -> Column:
            doubled = self._typed(self.merge(state, state))
            return F.when(step == "0", doubled).otherwise(
                self._typed(self.extend(state, value))
            )

        return self._fold(
            F.split(F.replace(F.bin(count), F.lit("1"), F.lit("01")), ""), double_or_add
        )

    def _fold(self, items: Column, step: FoldFunction) -> Column:
        return F.aggregate(
            items, self._typed(self.start), lambda acc, x: self._typed(step(acc, x))
        )

    def _typed(self, state: Column) -> Column:
        return state.cast(self.state_type)


def make_reducer(
    operation: FoldFunction, value_type: str, start: object = None
) -> Aggregator:
    """Build an aggregator that reduces non-null values by an associative, commutative ``operation``.

    Without a ``start`` value, empty input gives null. A start value is applied exactly once per
    group, so it need not be an identity element.
    """

    def combine(left: Column, right: Column) -> Column:
        right = right.cast(value_type)
        null_case = F.when(left.isNull() | right.isNull(), F.coalesce(left, right))
        return null_case.otherwise(operation(left, right).cast(value_type))

    initial = F.lit(start).cast(value_type)
    return Aggregator(
        value_type, F.lit(None), combine, combine, lambda state: combine(initial, state)
    )


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """Group by ``keys`` and aggregate ``value`` into one column per entry of ``aggregators``.

    Spark does the grouping, so null, NaN and nested values are all valid keys. Without keys the
    result has exactly one row, even for empty input.
    """
    key_cols = [f"key_{i}" for i in range(len(keys))]
    pairs = df.select(*keys, value).toDF(*key_cols, "value")
    salting = SaltingPlan.measure(pairs, key_cols)

    def count_values(condition: Column) -> DataFrame:
        return (
            pairs.filter(condition)
            .groupBy(*key_cols, "value")
            .agg(F.count("*").alias("times"))
        )

    def to_struct(states: Mapping[str, Column]) -> Column:
        return F.struct(*(state.alias(name) for name, state in states.items())).alias(
            "states"
        )

    runs = F.collect_list(F.when(F.isnotnull("times"), F.struct("value", "times")))
    states = {
        name: aggregator.fold_runs(runs) for name, aggregator in aggregators.items()
    }
    partials = count_values(~salting.is_hot)
    if salting.pieces_by_hash:
        salted_states = (
            salting.spread(count_values(salting.is_hot))
            .groupBy(*key_cols, SALT_COLUMN)
            .agg(to_struct(states))
        )
        # A group can have both runs and salted states: equal collated keys may hash differently.
        partials = partials.unionByName(salted_states, allowMissingColumns=True)
        states = {
            name: aggregator.merge_states(
                F.array_append(F.collect_list("states")[name], states[name])
            )
            for name, aggregator in aggregators.items()
        }
    groups = partials.groupBy(*key_cols).agg(to_struct(states))
    return groups.select(
        *(F.col(column).alias(name) for column, name in zip(key_cols, keys)),
        *(
            aggregator.finish(F.col("states")[name]).alias(name)
            for name, aggregator in aggregators.items()
        ),
    )
