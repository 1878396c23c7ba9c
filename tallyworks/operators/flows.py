"""Message passing between the items of narrow baskets, for iterative algorithms.

An item receives each of its baskets' total contribution minus its own, so pairs are never
enumerated. Baskets are distributed over *basket partitions* of bounded size, and items are hashed
into the same number of *item blocks*. Each is a single row of arrays that is not reshuffled
between iterations. The order of the items common to a partition and a block is fixed up front, so
only plain numeric arrays are shuffled between them afterwards. Even a hot item needs only one
value per basket partition.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import Join
from tallyworks.workspace import cached, checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASKET_PARTITION_SIZE = 1_000_000

# A basket partition or item block. It exchanges ``counts[i]`` values with sorted ``peers[i]``.
_PARTITION_SCHEMA = "part int, peers array<int>, counts array<bigint>, slots array<int>"
_MESSAGE_SCHEMA = "part int, sender int"
_VALUE_MESSAGE_SCHEMA = f"{_MESSAGE_SCHEMA}, values array<double>"


@contextmanager
def basket_flows(
    narrow: DataFrame, partition_size: int = BASKET_PARTITION_SIZE
) -> Iterator[Join]:
    """Yield a function that maps the ``share`` of every ``item`` with a neighbour to its inflow.

    An item's ``inflow`` sums the contributions of the other ``items`` in each of its baskets, and
    its ``weight`` counts them. Each basket partition holds about ``partition_size`` items in total.
    """
    multi_item_baskets = narrow.filter(F.size("items") > 1)
    num_partitions = (
        multi_item_baskets.agg(F.sum(F.size("items"))).first()[0] or 0
    ) // partition_size + 1
    item_type = narrow.schema["items"].dataType.elementType.simpleString()
    item_fields = f"items array<{item_type}>, weights array<bigint>"

    def get_block_id(item: Column) -> Column:
        return F.pmod(F.xxhash64(item.cast(item_type)), num_partitions).cast("int")

    def partition_by_id(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_partitions, "part")

    def apply_cogrouped(
        messages: DataFrame, receivers: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        return (
            receivers.groupBy("part")
            .cogroup(partition_by_id(messages).groupBy("part"))
            .applyInArrow(func, schema)
        )

    assigned_baskets = multi_item_baskets.repartition(num_partitions).withColumns(
        {"part": F.spark_partition_id(), "blocks": F.transform("items", get_block_id)}
    )
    partitions = checkpoint(
        assigned_baskets.mapInArrow(
            _build_basket_partition,
            f"{_PARTITION_SCHEMA}, sizes array<int>, {item_fields}",
        )
    )
    routing_messages = partition_by_id(
        partitions.mapInArrow(
            _build_routing_messages, f"{_MESSAGE_SCHEMA}, {item_fields}"
        )
    )
    blocks = checkpoint(
        routing_messages.groupBy("part").applyInArrow(
            _build_item_block, f"{_PARTITION_SCHEMA}, {item_fields}"
        )
    )

    with cached(
        partition_by_id(partitions.drop("items", "weights"))
    ) as partitions, cached(partition_by_id(blocks)) as blocks:

        def compute_inflows(contributions: DataFrame) -> DataFrame:
            contributions = contributions.select(
                get_block_id(F.col("item")).alias("part"), "item", "share"
            )
            messages = apply_cogrouped(
                contributions,
                blocks.drop("weights"),
                _send_contributions,
                _VALUE_MESSAGE_SCHEMA,
            )
            sums = apply_cogrouped(
                messages, partitions, _sum_basket_contributions, _VALUE_MESSAGE_SCHEMA
            )
            return apply_cogrouped(
                sums,
                blocks,
                _aggregate_inflows,
                f"item {item_type}, inflow double, weight bigint",
            )

        yield compute_inflows


def _build_basket_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build a row of distinct ``items`` sorted by block; ``slots`` indexes them in basket order."""
    if not (batches := list(batches)):
        return
    baskets = pa.Table.from_batches(batches)
    sizes = pc.list_value_length(baskets["items"]).to_numpy()
    items, first_indices, slots = np.unique(
        _flatten_column(baskets, "items"), return_index=True, return_inverse=True
    )
    weights = np.bincount(slots, np.repeat(sizes - 1, sizes)).astype(np.int64)
    block_ids = _flatten_column(baskets, "blocks")[first_indices]
    order = np.argsort(block_ids, kind="stable")
    peers, counts = np.unique(block_ids, return_counts=True)
    yield from _build_partition_row(
        baskets,
        peers=peers,
        counts=counts,
        slots=np.argsort(order).astype(np.int32)[slots],
        sizes=sizes,
        items=items[order],
        weights=weights[order],
    ).to_batches()


def _build_routing_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a message from each basket partition to each block, listing shared items in order."""
    for batch in batches:
        for i in range(len(batch)):
            partition = pa.table(batch.slice(i, 1))
            payload = {
                name: _flatten_column(partition, name) for name in ("items", "weights")
            }
            yield from _build_messages(partition, **payload).to_batches()


def _build_item_block(messages: pa.Table) -> pa.Table:
    """Build a block of distinct ``items``; ``slots`` indexes them in basket partition order."""
    messages = messages.sort_by("sender")
    items, slots = np.unique(_flatten_column(messages, "items"), return_inverse=True)
    return _build_partition_row(
        messages,
        peers=messages["sender"].to_numpy(),
        counts=pc.list_value_length(messages["items"]).to_numpy().astype(np.int64),
        slots=slots.astype(np.int32),
        items=items,
        weights=np.bincount(slots, _flatten_column(messages, "weights")).astype(
            np.int64
        ),
    )


def _send_contributions(block: pa.Table, contributions: pa.Table) -> pa.Table:
    aligned_values = contributions["share"].take(
        pc.index_in(pc.list_flatten(block["items"]), contributions["item"])
    )
    return _build_messages(
        block, values=aligned_values.to_numpy()[_flatten_column(block, "slots")]
    )


def _sum_basket_contributions(partition: pa.Table, messages: pa.Table) -> pa.Table:
    slots = _flatten_column(partition, "slots")
    sizes = _flatten_column(partition, "sizes")
    contributions = _concat_message_values(messages)[slots]
    sums = np.add.reduceat(contributions, np.cumsum(sizes) - sizes)
    return _build_messages(
        partition, values=np.bincount(slots, np.repeat(sums, sizes) - contributions)
    )


def _aggregate_inflows(block: pa.Table, messages: pa.Table) -> pa.Table:
    inflows = np.bincount(
        _flatten_column(block, "slots"), _concat_message_values(messages)
    )
    columns = [
        _flatten_column(block, "items"),
        inflows,
        _flatten_column(block, "weights"),
    ]
    return pa.table(columns, names=["item", "inflow", "weight"])


def _build_partition_row(table: pa.Table, **arrays: np.ndarray) -> pa.Table:
    """Build the single row of a basket partition or item block, taking its ID from ``table``."""
    list_columns = {
        name: _to_list_array(values, [len(values)]) for name, values in arrays.items()
    }
    return pa.table({"part": table["part"][:1], **list_columns})


def _build_messages(sender: pa.Table, **arrays: np.ndarray) -> pa.Table:
    """Build one row per peer of ``sender``, containing that peer's slice of the ``arrays``."""
    peers = _flatten_column(sender, "peers")
    counts = _flatten_column(sender, "counts")
    list_columns = {
        name: _to_list_array(values, counts) for name, values in arrays.items()
    }
    sender_ids = np.repeat(sender["part"].to_numpy(), len(peers))
    return pa.table({"part": peers, "sender": sender_ids, **list_columns})


def _concat_message_values(messages: pa.Table) -> np.ndarray:
    return _flatten_column(messages.sort_by("sender"), "values")


def _to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()
