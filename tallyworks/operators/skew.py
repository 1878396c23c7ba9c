"""Salting for skewed joins: split hot keys into buckets and replicate the other side to each."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.session import get_hot_key_threshold, get_shuffle_partitions

# Any key outside the 1,000 most frequent has under 0.1% of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 1000

# Key frequencies are estimated from a sample sized so a hot key appears about this many times.
_SAMPLES_PER_HOT_KEY = 100

# Salt buckets are hash-partitioned, which is only balanced if they far outnumber the partitions.
_SALT_BUCKETS_PER_PARTITION = 16

SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt buckets per hot key. This affects partitioning, never the join result."""

    keys: StructType
    pieces_by_hash: Mapping[int, int]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> SaltingPlan:
        """Detect the hot keys in ``df`` and allocate salt buckets in proportion to their frequency.

        If ``keys`` is empty, all rows are treated as one hot key and no data is read.
        """
        spark = df.sparkSession
        num_buckets = get_shuffle_partitions(spark) * _SALT_BUCKETS_PER_PARTITION
        if not keys:
            return cls(StructType(), {0: num_buckets})
        min_samples = min(_SAMPLES_PER_HOT_KEY, get_hot_key_threshold(spark))
        sample = df.select(*keys).sample(
            min_samples / get_hot_key_threshold(spark), seed=0
        )
        hot_keys = (
            sample.groupBy(F.xxhash64(*keys))
            .count()
            .filter(F.col("count") >= min_samples)
        )
        key_counts = dict(hot_keys.orderBy(F.desc("count")).take(_MAX_SALTED_KEYS))
        bucket_size = sum(key_counts.values()) / num_buckets
        return cls(
            sample.schema,
            {
                key_hash: math.ceil(count / bucket_size)
                for key_hash, count in key_counts.items()
            },
        )

    @property
    def on(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return (
            [*self.keys.names, SALT_COLUMN] if self.pieces_by_hash else self.keys.names
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys."""
        return F.expr(self._among_hot_keys()) if self.pieces_by_hash else F.lit(False)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row on the skewed side to one of its key's salt buckets.

        The salt does not depend on row order, so it is deterministic across task retries.
        """
        if not self.pieces_by_hash:
            return df
        row_hash = F.xxhash64(F.spark_partition_id(), *df.columns)
        return df.withColumn(SALT_COLUMN, F.pmod(row_hash, self._pieces()).cast("int"))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per salt bucket of its key."""
        if not self.pieces_by_hash:
            return df
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._pieces() - 1))
        )

    def _pieces(self) -> Column:
        map_entries = ", ".join(
            f"{key_hash}L, {n}" for key_hash, n in self.pieces_by_hash.items()
        )
        # Check the IN list first: it uses a hash set, while a map literal is scanned linearly.
        return F.expr(
            f"if({self._among_hot_keys()}, map({map_entries})[{self._hash()}], 1)"
        )

    def _among_hot_keys(self) -> str:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces_by_hash)
        return f"{self._hash()} IN ({hashes})"

    def _hash(self) -> str:
        """Build the key hash SQL, casting both sides alike as int and bigint hash differently."""
        cast_keys = [
            f"try_cast(`{key.name}` AS {key.dataType.simpleString()})"
            for key in self.keys
        ]
        return f"xxhash64({', '.join(cast_keys)})" if cast_keys else "0L"
