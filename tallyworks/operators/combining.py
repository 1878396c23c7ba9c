"""Aggregation by key with user-defined Python functions.

This is the slow path, for states that can only be represented in Python. Prefer ``keyed`` when
built-in aggregates suffice, and ``folding`` when the logic can be written as column expressions.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, DataType, StructType

State = TypeVar("State")

_OUTPUT_BATCH_ROWS = 10_000


def aggregate_by_key(
    pairs: DataFrame,
    key: str,
    value: str,
    *,
    start: Callable[[], State],
    extend: Callable[[State, Any], State],
    **kwargs: Any,
) -> DataFrame:
    """Run ``combine_by_key`` with initial state ``start()``, which must be a merge identity."""
    return combine_by_key(
        pairs,
        key,
        value,
        create=lambda first: extend(start(), first),
        extend=extend,
        **kwargs,
    )


def combine_by_key(
    pairs: DataFrame,
    key: str,
    value: str,
    *,
    create: Callable[[Any], State],
    extend: Callable[[State, Any], State],
    merge: Callable[[State, State], State],
    result_type: str,
    finish: Callable[[State], Any] = lambda state: state,
    keys_in_memory: int = 200_000,
) -> DataFrame:
    """Aggregate to one row per key, with a ``result`` of the Spark type ``result_type``.

    Each map task calls ``create`` on a key's first value and ``extend`` on the rest, including
    nulls, and flushes its states whenever it holds ``keys_in_memory`` of them. Only states are
    shuffled, and ``merge`` combines them pairwise, so a key's values are never collected in
    memory. A state can be any picklable object. The functions must not depend on value order.
    """
    key_type = pairs.schema[key].dataType
    states_schema = StructType().add(key, key_type).add("state", BinaryType())
    result_schema = (
        StructType().add(key, key_type).add("result", DataType.fromDDL(result_type))
    )
    states_arrow = to_arrow_schema(states_schema)
    result_arrow = to_arrow_schema(result_schema)

    def normalize_key(raw_key: Any) -> Any:
        """Return a hashable form of the key that follows Spark's key equality semantics."""
        if isinstance(raw_key, (dict, list, tuple)):
            return tuple(
                map(
                    normalize_key,
                    raw_key.values() if isinstance(raw_key, dict) else raw_key,
                )
            )
        return raw_key if raw_key == raw_key else "NaN"

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys = batch[0].to_pylist()
            yield from zip(map(normalize_key, keys), keys, batch[1].to_pylist())

    def serialize_states(keys: list, states: dict) -> pa.RecordBatch:
        return pa.record_batch(
            [keys, [*map(pickle.dumps, states.values())]], schema=states_arrow
        )

    def build_partial_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys, states = [], {}
        for normalized_key, raw_key, element in iter_rows(batches):
            if normalized_key in states:
                states[normalized_key] = extend(states[normalized_key], element)
            else:
                keys.append(raw_key)
                states[normalized_key] = create(element)
            if len(states) >= keys_in_memory:
                yield serialize_states(keys, states)
                keys, states = [], {}
        yield serialize_states(keys, states)

    def merge_group(rows: Iterator[tuple]) -> tuple:
        _, raw_key, first_state = next(rows)
        other_states = (pickle.loads(state) for *_, state in rows)
        return raw_key, finish(reduce(merge, other_states, pickle.loads(first_state)))

    def merge_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            merge_group(rows) for _, rows in groupby(iter_rows(batches), itemgetter(0))
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=result_arrow
            )

    partial_states = pairs.select(key, value).mapInArrow(
        build_partial_states, states_schema
    )
    sorted_states = partial_states.repartition(key).sortWithinPartitions(key)
    return sorted_states.mapInArrow(merge_states, result_schema)
