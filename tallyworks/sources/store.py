"""Versioned Parquet tables in a job's output folder, with atomic multi-table commits.

Spark writes each change to a new folder, ``<table>/commit=<id>``. A small versioned manifest,
published last, lists the folders that make up each table. A job that fails mid-commit therefore
leaves the previous snapshot intact, and data is never overwritten. Assumes a single writer.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.ordering import first_per_group
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.filesystem import Location

Partitions = Collection[date | int | str | None]

# Merge a partition's folders into one once this many accumulate at the same merge level.
FOLDERS_PER_MERGE = 16

# Suffix appended to a commit folder's name once per merge, so its count is the merge level.
_MERGE_MARKER = "m"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table definition: its name and optional date or integer partition column.

    ``derived_from`` is a SQL expression that computes a partition column missing from the input.
    With a ``key``, reads return only the latest row per key; the key must determine the partition.
    Rows matching the SQL condition ``deleted`` are tombstones that hide their key's earlier rows.
    A ``sparse`` table has few rows per partition, so file count dominates its write cost.
    """

    name: str
    partition: str | None = None
    derived_from: str | None = None
    key: Sequence[str] = ()
    sparse: bool = False
    deleted: str | None = None

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column to ``df``, if this table has one."""
        if self.derived_from is None:
            return df
        return df.withColumn(self.partition, F.expr(self.derived_from))

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partition values of ``df`` to the driver."""
        partition_values = self.with_partition(df).select(self.partition).distinct()
        return [row[0] for row in partition_values.collect()]


# Every job that reads a raw feed writes its rejected lines to this table.
QUARANTINE = Table("quarantine")


@dataclass(frozen=True)
class Change:
    """Rows to write to a table and the partitions they replace (None for the whole table)."""

    table: Table
    rows: DataFrame
    supersedes: Partitions | None


def append(table: Table, df: DataFrame) -> Change:
    """Build a change that appends ``df``. Keyed tables upsert and require one row per key."""
    return Change(table, df, supersedes=())


def replace(
    table: Table, df: DataFrame, partitions: Partitions | None = None
) -> Change:
    """Build a change that replaces the whole table, or the given partitions, with ``df``."""
    return Change(table, df, supersedes=partitions)


class Store:
    """Reads and commits the tables under one output folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        self.path = self._root.path
        manifest_names = (self._root / "_manifests").names()
        self._version = (
            int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
        )

    def names(self) -> list[str]:
        """Return the names of all committed tables, including empty ones."""
        return list(self._manifest()["tables"])

    def has(self, table: Table) -> bool:
        """Return whether the table has been committed."""
        return table.name in self.names()

    def table(self, name: str) -> Table:
        """Look up a committed table's definition by name."""
        return Table(**self._entry(name)["table"])

    def last_batch(self) -> int:
        """Return the id of the last committed micro-batch, or -1 if there is none."""
        return self._manifest()["batch"]

    def days(self, table: Table) -> list[date]:
        """Return a date-partitioned table's non-null partitions, reading only the manifest."""
        values = set(
            map(_parse_partition_value, self._entry(table.name)["folders"])
        ) - {_NULL_PARTITION}
        return sorted(map(date.fromisoformat, values))

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        folders = _filter_by_partitions(self._entry(table.name)["folders"], partitions)
        df = self._read_folders(table, folders)
        return df.filter(f"NOT ({table.deleted})") if table.deleted else df

    def _read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table.name)["schema"])
        base_path = f"{self.path}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)

        # Only partitions written by multiple commits can hold multiple versions of a key.
        commit_counts = Counter(map(_parse_partition_value, folders))
        direct_paths, dedup_paths, dfs = [], [], []
        for folder in folders:
            needs_dedup = (
                table.key and commit_counts[_parse_partition_value(folder)] > 1
            )
            (dedup_paths if needs_dedup else direct_paths).append(
                f"{base_path}/{folder}"
            )
        if direct_paths:
            dfs.append(reader.parquet(*direct_paths))
        if dedup_paths:
            dfs.append(
                _get_latest_records(table, reader.parquet(*dedup_paths), "commit")
            )
        return reduce(DataFrame.union, (df.select(*schema.names) for df in dfs))

    def commit(self, *changes: Change, batch: int | None = None) -> None:
        """Write the changes, then publish them atomically."""
        manifest = self._manifest()
        version = self._version + 1
        if batch is not None:
            manifest["batch"] = batch
        for change in changes:
            table = change.table
            df = change.table.with_partition(change.rows)
            existing = manifest["tables"].get(table.name, {}).get("folders", [])
            superseded = _filter_by_partitions(existing, change.supersedes)
            retained = self._merge_folders(table, set(existing) - set(superseded))
            manifest["tables"][table.name] = {
                "table": asdict(table),
                "schema": df.schema.jsonValue(),
                "folders": sorted(retained) + self._write(table, df, version),
            }
        self._manifest_file(version).publish_text(json.dumps(manifest))

    def compact(self, table: Table, partitions: Partitions | None = None) -> None:
        """Compact the small files left by many commits in a table or the given partitions."""
        df = self.read(table, partitions)
        self.commit(
            replace(table, df if table.partition else df.hint("rebalance"), partitions)
        )

    def unused_folders(self) -> list[str]:
        """List the folders superseded by later commits or orphaned by an interrupted job.

        The library never deletes them. They are safe to delete while no job is running or reading.
        """
        unused = []
        for table in map(self.table, self.names()):
            base = self._root / table.name
            folders = base.names()
            if table.partition:
                folders = [
                    f"{commit}/{part}"
                    for commit in folders
                    for part in (base / commit).names()
                ]
            unreferenced = set(folders) - set(self._entry(table.name)["folders"])
            unused += [f"{base.path}/{folder}" for folder in sorted(unreferenced)]
        return unused

    def _merge_folders(self, table: Table, folders: Collection[str]) -> set[str]:
        """Apply tiered compaction by partition and merge level, and return the active folders.

        Folders per partition and write amplification grow only logarithmically with the number of
        commits. A merged folder inherits its newest input's version to preserve version order,
        and retains tombstones because older folders may still contain the deleted keys.
        """
        groups = defaultdict(list)
        to_merge = defaultdict(list)
        active = set(folders)
        for folder in folders:
            groups[_parse_merge_count(folder), _parse_partition_value(folder)].append(
                folder
            )
        for (merge_count, _), group in groups.items():
            if len(group) >= FOLDERS_PER_MERGE:
                to_merge[merge_count] += group
        for merge_count, group in to_merge.items():
            df = self._read_folders(table, group)
            df = df if table.partition else df.hint("rebalance")
            merged = self._write(
                table, df, max(map(_parse_version, group)), merge_count + 1
            )
            active = active.difference(group).union(merged)
        return active

    def _write(
        self, table: Table, df: DataFrame, version: int, merge_count: int = 0
    ) -> list[str]:
        """Write to a new folder. Rebalancing splits skewed partitions and coalesces small ones."""
        folder = f"commit={version:010d}-{uuid.uuid4().hex[:12]}{_MERGE_MARKER * merge_count}"
        target = self._root / f"{table.name}/{folder}"
        if table.partition is None:
            df.write.parquet(target.path)
            return [folder]
        if table.sparse:
            df = df.repartition(get_shuffle_partitions(self.spark), table.partition)
        else:
            df = df.hint("rebalance", table.partition)
        df.write.partitionBy(table.partition).parquet(target.path)
        return [f"{folder}/{name}" for name in target.names()]

    def _entry(self, name: str) -> dict:
        entry = self._manifest()["tables"].get(name)
        if entry is None:
            raise FileNotFoundError(f"{self.path} holds no table {name!r}")
        return entry

    def _manifest(self) -> dict:
        """Load the latest manifest, probing from the last known version to avoid a full listing."""
        while self._manifest_file(self._version + 1).exists():
            self._version += 1
        if self._version == 0:
            return {"batch": -1, "tables": {}}
        return json.loads(self._manifest_file(self._version).read_text())

    def _manifest_file(self, version: int) -> Location:
        return self._root / f"_manifests/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    """Extract the value from ``commit=<id>/<column>=<value>``; empty if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("commit=").partition("-")[0])


def _parse_merge_count(folder: str) -> int:
    return folder.partition("/")[0].removeprefix("commit=").count(_MERGE_MARKER)


def _filter_by_partitions(
    folders: Sequence[str], partitions: Partitions | None
) -> list[str]:
    """Return the folders for the given partitions, or all folders if ``partitions`` is None."""
    if partitions is None:
        return list(folders)
    partition_values = {
        _NULL_PARTITION if value is None else str(value) for value in partitions
    }
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]


def _get_latest_records(table: Table, df: DataFrame, version_col: str) -> DataFrame:
    """Return the latest row per key. Also grouping by partition allows partition pruning."""
    group_cols = [*table.key, table.partition] if table.partition else table.key
    return first_per_group(df, group_cols, [F.desc(version_col)]).drop(version_col)
