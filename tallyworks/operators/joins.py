"""Skew-resistant joins for inputs where one side has hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyworks.operators.skew import SALT_COLUMN, SaltingPlan
from tallyworks.session import get_broadcast_threshold, get_shuffle_partitions
from tallyworks.workspace import cached, checkpoint

Join = Callable[[DataFrame], DataFrame]

# Estimated size of a row in a broadcast hash table, excluding variable-length values.
_BYTES_PER_ROW = 32
_BYTES_PER_COLUMN = 16


def filter_by_membership(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose ``column`` exactly matches a value in ``members``; null never matches.

    Spark broadcasts ``members`` if it is under the session's threshold, and shuffles otherwise.
    """
    return rows.join(members.select(column), column, "left_semi")


def with_membership_flag(
    rows: DataFrame, members: DataFrame, column: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``filter_by_membership`` would keep the row."""
    flagged_members = (
        members.select(column).distinct().withColumn(flag_col, F.lit(True))
    )
    return rows.join(flagged_members, column, "left").fillna({flag_col: False})


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided equi-join in which null keys match each other."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def fits_broadcast(
    spark: SparkSession, rows: int, columns: int, variable_bytes: int = 0
) -> bool:
    """Check whether a table of this shape, plus ``variable_bytes``, fits the broadcast threshold."""
    estimated_bytes = (
        rows * (_BYTES_PER_ROW + columns * _BYTES_PER_COLUMN) + variable_bytes
    )
    return estimated_bytes <= get_broadcast_threshold(spark)


class LookupTable:
    """A ``table`` with one row per key, checkpointed and sized for joins with skewed data.

    ``count`` is its row count, and ``small`` is true if it can be broadcast. Pass ``stored=True``
    to skip the checkpoint for a table that is already materialized and cheap to reread.
    """

    def __init__(self, table: DataFrame, stored: bool = False):
        self.table = table if stored else checkpoint(table)
        stats = self.table.selectExpr(
            "count(*)", f"sum({_variable_size_sql(table.schema)})"
        )
        self.count, variable_bytes = stats.first()
        self.small = fits_broadcast(
            table.sparkSession, self.count, len(table.columns), variable_bytes or 0
        )

    def join(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner", **aliases: str
    ) -> DataFrame:
        """Join ``rows`` to the lookup table, first renaming the table's columns by ``aliases``.

        A small table is broadcast. A large one is shuffled, with the hot keys of ``rows`` salted,
        which requires a scan of ``rows``. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
        """
        table = self.table.toDF(
            *(aliases.get(name, name) for name in self.table.columns)
        )
        if self.small:
            return rows.join(F.broadcast(table), list(on), how)
        salting = SaltingPlan.measure(rows, on)
        # Force a sort-merge join: Spark's estimate ignores the explode, so it would broadcast.
        replicated = salting.copy(table).hint("merge")
        return salting.spread(rows).join(replicated, salting.on, how).drop(SALT_COLUMN)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a ``table`` that has one row per key; see ``LookupTable.join``."""
    return LookupTable(table).join(rows, on, how)


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str], broadcast: bool = False
) -> Iterator[Join]:
    """Yield a reusable function that inner-joins ``rows`` to a table with one row per key.

    Intended for loops: each call shuffles or broadcasts only the lookup table. Set ``broadcast``
    only after checking that every table fits. Otherwise ``rows`` is salted, partitioned, sorted
    and cached once.
    """
    if broadcast:
        yield lambda table: rows.join(F.broadcast(table), list(on))
        return

    salting = SaltingPlan.measure(rows, on)
    partitioned = salting.spread(rows).repartition(
        get_shuffle_partitions(rows.sparkSession), *salting.on
    )
    with cached(partitioned.sortWithinPartitions(*salting.on)) as cached_rows:
        yield lambda table: cached_rows.join(
            salting.copy(table).hint("merge"), salting.on
        ).drop(SALT_COLUMN)


def _variable_size_sql(schema: StructType) -> str:
    """Build SQL that estimates the size in bytes of a row's variable-length values.

    Nested values take at most 8 bytes per byte of their string representation.
    """
    size_exprs = ["0L"]
    for field in schema:
        length_expr = f"zeroifnull(octet_length(string(`{field.name}`)))"
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(length_expr)
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"8L * {length_expr}")
    return " + ".join(size_exprs)
