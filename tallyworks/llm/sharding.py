"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes (points) on a hash ring. A row is assigned to the first point
clockwise of its key's hash whose shard has spare capacity. Rows are assigned in ring order, so the
row count between adjacent points is enough to map contiguous row ranges to shards. Each row then
looks up its range independently. Rows are processed only by built-in DataFrame functions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyworks.functions.literals import numeric_array_literal
from tallyworks.llm.corpus import row_as_struct
from tallyworks.llm.prefix_sums import with_prefix_sums
from tallyworks.operators.joins import lookup_join
from tallyworks.workspace import materialize


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of ``shards`` shards with ``virtual_nodes`` points each.

    ``slack`` is the fraction by which a shard may exceed the average load, which lets more rows
    stay on their preferred shard. With no slack, shard row counts differ by at most one.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and a slack of 0 or more"
            )

    @cached_property
    def points(self) -> list[tuple[int, int]]:
        """(position, shard) pairs in clockwise order. Adding a shard moves no existing points."""

        def hash_node(shard: int, node: int) -> int:
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            return int.from_bytes(digest, signed=True)

        nodes = range(self.virtual_nodes)
        return sorted(
            (hash_node(shard, n), shard) for shard in range(self.shards) for n in nodes
        )

    def capacities(self, total: int) -> list[int]:
        """Return each shard's row capacity, given the ``total`` row count."""
        if self.slack:
            return [math.ceil(total * (1 + self.slack) / self.shards)] * self.shards
        return [
            total // self.shards + (i < total % self.shards) for i in range(self.shards)
        ]

    def next_point(self, position: Column) -> Column:
        """Return the index of the first point clockwise of ``position``."""
        return _bisect_right([pos for pos, _ in self.points], position) % len(
            self.points
        )

    def stretches(
        self, point_counts: Sequence[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Assign (point, row count) in order; yield (row offset, shard, first slot) per range."""
        capacities = self.capacities(sum(count for _, count in point_counts))
        loads, offset = [0] * self.shards, 0
        for point, remaining in point_counts:
            while remaining:
                shard = self.points[point][1]
                if assigned := min(remaining, capacities[shard] - loads[shard]):
                    yield offset, shard, loads[shard]
                    loads[shard] += assigned
                    offset = offset + assigned
                    remaining = remaining - assigned
                point = (point + 1) % len(self.points)


def assign_shards(df: DataFrame, key: Column | str, ring: HashRing) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive zero-based index within the shard.

    Rows with duplicate keys are assigned first, so they stay co-located unless such rows alone fill
    the shard, in which case the rest overflow like any other row. Up to two counts per ring point
    are collected to the driver. The result is independent of input partitioning.

    Null is treated as a regular key. Duplicate rows get separate slots. Empty input gives no rows.
    Existing ``shard`` and ``slot`` columns are replaced; all others pass through unchanged.
    """
    hashed_df = materialize(
        df.select(row_as_struct(), F.xxhash64(key).alias("position"))
    )
    duplicate_keys_df = hashed_df.groupBy("position").count().filter("count > 1")
    positioned_df = lookup_join(
        hashed_df, duplicate_keys_df, ["position"], "left"
    ).select(
        "row",
        "position",
        F.isnull("count").alias("alone"),
        ring.next_point(F.col("position")).alias("point"),
    )
    point_counts = sorted(positioned_df.groupBy("alone", "point").count().collect())
    row_ranges = list(
        ring.stretches([(point, count) for _, point, count in point_counts])
    )
    range_starts, shards, first_slots = zip(*row_ranges or [(0, 0, 0)])

    sort_keys = ["alone", "point", "position", F.xxhash64(F.col("row").cast("string"))]
    indexed_df = with_prefix_sums(positioned_df, sort_keys, {"turn": F.lit(1)})
    indexed_df = indexed_df.withColumn(
        "stretch", _bisect_right(range_starts, F.col("turn")) - 1
    )
    offsets = _long_array_literal(
        slot - start for slot, start in zip(first_slots, range_starts)
    )
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return indexed_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        _long_array_literal(shards)[F.col("stretch")].cast("int").alias("shard"),
        (F.col("turn") + offsets[F.col("stretch")]).alias("slot"),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet partitioned by ``shard``.

    Multiple tasks can write to one shard; each file holds consecutive slots in order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _long_array_literal(values: Iterable[int]) -> Column:
    return numeric_array_literal(values, LongType())


def _bisect_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements less than or equal to ``value`` using binary search."""
    bounds = _long_array_literal(sorted_values)
    steps = F.array(
        *(F.lit(2**bit) for bit in reversed(range(len(sorted_values).bit_length())))
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)
