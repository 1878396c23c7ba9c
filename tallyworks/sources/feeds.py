"""Read raw feeds as rows of ``line_id``, ``file_name`` and ``line_text``.

A feed is a set of plain or compressed text files, or a Parquet landing table with one row per
line of such files. Files must appear atomically and be immutable. Each is identified by its
``file_path``, which for a landed file is the name recorded in the landing table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.joins import lookup_join
from tallyworks.operators.ordering import with_running_totals
from tallyworks.session import get_large_file_threshold, get_shuffle_partitions
from tallyworks.sources.tables import LINE_SCHEMA, file_stream_reader, stream_parquet
from tallyworks.workspace import materialize

_TEXT_COLUMNS = ("_metadata.file_name", "value AS line_text")
_SPLIT_COLUMNS = ("_metadata.file_path", "_metadata.file_block_start")
_UNSPLITTABLE_FILE_PATTERN = r"\.(deflate|gz|lz4|snappy|zst)\z"


class MalformedLineError(ValueError):
    """Raised when a job in strict mode encounters a malformed line."""


@dataclass(frozen=True)
class TextFeed:
    """A feed of text files matching a path or glob."""

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """List each ``file_path`` and its sort key ``turn`` (see ``file_order``) without reading data."""
        paths = (
            self._listing()
            .select("_metadata.file_path", "_metadata.file_name")
            .distinct()
        )
        return paths.withColumns({"turn": file_order(), "last_turn": file_order()})

    def lines(self) -> DataFrame:
        """Read all lines, assigning ids that are unique within this read but unordered."""
        raw_lines = self.spark.read.text(self.path)
        lines = raw_lines.selectExpr(
            "monotonically_increasing_id() + 1 AS line_id", *_TEXT_COLUMNS
        )
        return self._spread(lines, None)

    def lines_in_order(
        self, paths: Sequence[str] | None = None, first_id: int = 1
    ) -> DataFrame:
        """Read lines numbered by ``assign_line_ids``, opening only the files in ``paths`` if given."""
        raw_lines = self.spark.read.text(self.path).selectExpr(
            *_TEXT_COLUMNS, *_SPLIT_COLUMNS
        )
        return self._spread(
            assign_line_ids(_filter_by_paths(raw_lines, "file_path", paths), first_id),
            paths,
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream lines from existing and new files. Use ``assign_line_ids`` on each micro-batch."""
        raw_lines = file_stream_reader(self.spark, files_per_batch).text(self.path)
        return raw_lines.selectExpr(*_TEXT_COLUMNS, *_SPLIT_COLUMNS)

    def _spread(self, lines: DataFrame, paths: Sequence[str] | None) -> DataFrame:
        """Repartition the lines if the input has a large unsplittable file. A single task must
        decompress such a file, but the far more expensive parsing can then run in parallel.
        """
        large_files = self._listing().filter(
            F.col("length") > get_large_file_threshold(self.spark)
        )
        large_files = _filter_by_paths(
            large_files.select("_metadata.file_path"), "file_path", paths
        )
        if large_files.filter(
            F.col("file_path").rlike(_UNSPLITTABLE_FILE_PATTERN)
        ).count():
            return lines.repartition(get_shuffle_partitions(self.spark), "line_id")
        return lines

    def _listing(self) -> DataFrame:
        return self.spark.read.format("binaryFile").load(self.path)


@dataclass(frozen=True)
class LandedFeed:
    """A Parquet landing table with one row per line, numbered in arrival order."""

    spark: SparkSession
    path: str

    def files(self) -> DataFrame:
        """List each ``file_path`` with its minimum (``turn``) and maximum (``last_turn``) line id."""
        lines_by_file = self.lines().groupBy(F.col("file_name").alias("file_path"))
        return lines_by_file.agg(
            F.min("line_id").alias("turn"), F.max("line_id").alias("last_turn")
        )

    def lines(self) -> DataFrame:
        """Read all lines from the landing table."""
        return self.spark.read.schema(LINE_SCHEMA).parquet(self.path)

    def lines_in_order(
        self, paths: Sequence[str] | None = None, first_id: int = 1
    ) -> DataFrame:
        """Read lines, optionally filtered to ``paths``. Stored ids are kept and define the order."""
        return _filter_by_paths(self.lines(), "file_name", paths)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and new lines from the landing table."""
        return stream_parquet(self.spark, self.path, LINE_SCHEMA, files_per_batch)


Feed = TextFeed | LandedFeed


def open_feed(spark: SparkSession, path: str) -> Feed:
    """Return a ``LandedFeed`` if ``path`` ends in ``.parquet``, otherwise a ``TextFeed``."""
    path = str(path).rstrip("/")
    if path.endswith(".parquet"):
        return LandedFeed(spark, path)
    return TextFeed(spark, expand_ranges(path))


def expand_ranges(pattern: str) -> str:
    """Expand shell brace ranges such as ``{0..23}`` or ``{01..31}``, unsupported in Spark globs."""

    def expand_match(match: re.Match) -> str:
        start, end = match.groups()
        width = len(start) if start.startswith("0") else 0
        return (
            "{"
            + ",".join(str(n).zfill(width) for n in range(int(start), int(end) + 1))
            + "}"
        )

    return re.sub(r"\{(\d+)\.\.(\d+)\}", expand_match, pattern)


def file_order() -> Column:
    """Return a natural sort key on ``file_name``, then ``file_path``, so hour 2 precedes hour 10."""

    def zero_pad_numbers(column: str) -> Column:
        padded = F.regexp_replace(column, "[0-9]+", "0" * 20 + "$0")
        return F.regexp_replace(padded, "0*([0-9]{20,})", "$1")

    return F.array(
        zero_pad_numbers("file_name"), zero_pad_numbers("file_path"), "file_path"
    )


def assign_line_ids(raw_lines: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign consecutive ids, increasing in ``file_order``, to lines read directly from files.

    Spark reads the largest splits first, so the lines are materialized once in read order and a
    running total of per-split row counts gives each split's id offset. The lines are never sorted.
    """
    materialized = materialize(
        raw_lines.withColumn("read_as", F.monotonically_increasing_id())
    )
    split_keys = ["file_name", "file_path", "file_block_start"]
    split_sizes = materialized.groupBy(*split_keys).agg(
        F.max("read_as").alias("last"), F.count("*").alias("lines")
    )
    split_ends = with_running_totals(
        split_sizes, [file_order(), "file_block_start"], {"end": F.col("lines")}
    )
    offsets = split_ends.select(
        *split_keys, (F.col("end") + (first_id - 1) - F.col("last")).alias("shift")
    )
    joined = lookup_join(materialized, offsets, split_keys)
    return joined.selectExpr("read_as + shift AS line_id", "file_name", "line_text")


def get_well_formed_rows(parsed: DataFrame) -> DataFrame:
    """Return a parsed feed's well-formed rows with their source ``line_id`` and ``file_name``."""
    return parsed.filter(F.col("reason").isNull()).drop("line_text", "reason")


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return a parsed feed's malformed lines with their raw text and rejection reason, for repair."""
    rejected = parsed.filter(F.col("reason").isNotNull())
    return rejected.select("line_id", "file_name", "line_text", "reason")


def union_malformed_lines(**feeds: DataFrame) -> DataFrame:
    """Union the malformed lines of several parsed feeds, labeling each with its ``feed`` name."""
    labeled_feeds = (
        get_malformed_lines(df).select(F.lit(name).alias("feed"), "*")
        for name, df in feeds.items()
    )
    return reduce(DataFrame.unionByName, labeled_feeds)


def drop_well_formed_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null on well-formed rows to make the parsed feed cheaper to cache."""
    return parsed.withColumn(
        "line_text", F.when(F.isnotnull("reason"), F.col("line_text"))
    )


def require_well_formed(parsed: DataFrame) -> None:
    """Raise ``MalformedLineError`` with an example if the parsed feed has any malformed lines."""
    line = get_malformed_lines(parsed).first()
    if line is not None:
        raise MalformedLineError(
            f"{line.file_name}: {line.reason} line {line.line_text!r}"
        )


def _filter_by_paths(
    df: DataFrame, column: str, paths: Sequence[str] | None
) -> DataFrame:
    return df if paths is None else df.filter(F.col(column).isin(list(paths)))
