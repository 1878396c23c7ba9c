"""Row filters and generators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.session import get_shuffle_partitions

_REPLICATION_BLOCK_SIZE = 100_000


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def replicate(rows: DataFrame, copies: int, name: str = "copy_no") -> DataFrame:
    """Repeat each row ``copies`` times. The copies are adjacent and numbered from 1."""
    if copies < 1:
        raise ValueError(f"copies must be at least 1, not {copies}")
    return rows.withColumn(name, F.explode(F.sequence(F.lit(1), F.lit(copies))))


def repeat(
    rows: DataFrame, times: str, name: str = "copy_no", spread: bool = False
) -> DataFrame:
    """Repeat each row by the count in its ``times`` column (at least 1), numbering copies from 1.

    Copies are generated in blocks, so one row can expand to billions. With ``spread``, the blocks
    are first repartitioned across the cluster; otherwise copies stay in the source row's partition.
    """
    block_start = F.col("_first")
    blocks = rows.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), times, F.lit(_REPLICATION_BLOCK_SIZE)))
    )
    if spread:
        blocks = blocks.repartition(
            get_shuffle_partitions(rows.sparkSession), *blocks.columns
        )
    copy_numbers = F.sequence(
        block_start, F.least(block_start + _REPLICATION_BLOCK_SIZE - 1, times)
    )
    return blocks.withColumn(name, F.explode(copy_numbers)).drop("_first")


def add_derived_rows(
    rows: DataFrame, condition: Column, overrides: Mapping[str, object]
) -> DataFrame:
    """After each row that matches ``condition``, insert a copy with ``overrides`` applied."""
    derived_flags = F.when(condition, F.lit([False, True])).otherwise(F.lit([False]))
    updated_cols = {}
    for name, value in overrides.items():
        typed_value = F.lit(value).cast(rows.schema[name].dataType)
        updated_cols[name] = F.when(F.col("_added"), typed_value).otherwise(F.col(name))
    return (
        rows.withColumn("_added", F.explode(derived_flags))
        .withColumns(updated_cols)
        .drop("_added")
    )
