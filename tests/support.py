"""Shared test helpers."""

from __future__ import annotations

import gzip
import math
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from tallyworks.definitions import get_sql_definition
from tallyworks.sources.filesystem import Location
from tallyworks.sources.tables import SCHEMAS, table_path

# Multi-partition sorts, no broadcasts, salted hot keys, and a time zone with daylight saving time.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.tallyworks.broadcastBytes": "0",
    "spark.tallyworks.hotKeyRows": "8",
}


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at_commit(commit_number: int = 1, published: bool = False):
    """Inject a failure at the n-th commit and assert that the block raises.

    The failure occurs just after the commit takes effect if ``published``, otherwise just before.
    """
    original_publish = Location.publish_text
    calls = []

    def failing_publish(location, text):
        calls.append(location)
        if len(calls) < commit_number or published:
            original_publish(location, text)
        if len(calls) >= commit_number:
            raise InterruptedError("simulated stop")

    with mock.patch.object(Location, "publish_text", failing_publish):
        with pytest.raises(Exception, match="simulated stop"):
            yield


def table(spark, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def lines(spark, texts: list[str]) -> DataFrame:
    return table(
        spark, "purchase_lines", [(n, "file", text) for n, text in enumerate(texts)]
    )


def write_lines(path: Path, texts: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{text}\n" for text in texts).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last, using float values only to break ties."""

    def sort_key(row):
        key_parts = [
            (value is None, 0 if isinstance(value, float) else repr(value))
            for value in row
        ]
        return key_parts, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, with a float tolerance."""
    actual = sort_rows(df.collect())
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-13)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql_definition(df: DataFrame, name: str, data_dir: str) -> None:
    connection = connect_duckdb(data_dir)
    expected = connection.sql(get_sql_definition(name))
    assert df.columns == list(expected.columns)
    assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each physical plan node named ``operator``."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    metric_values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == operator:
            metric_values.append(node.metrics().apply(metric).value())
    return metric_values


@contextmanager
def recorded_plans():
    """Capture the physical plan of each DataFrame the block checkpoints, writes or evaluates."""
    plans = []

    def with_plan_capture(action):
        def wrapper(self, *args, **kwargs):
            plans.append(
                get_physical_plan(
                    self._df if isinstance(self, DataFrameWriter) else self
                )
            )
            return action(self, *args, **kwargs)

        return wrapper

    actions = {
        ClassicFrame: (
            "checkpoint",
            "collect",
            "count",
            "isEmpty",
            "toArrow",
            "toLocalIterator",
        ),
        DataFrameWriter: ("parquet", "save"),
    }
    with ExitStack() as patches:
        for cls, method_names in actions.items():
            for name in method_names:
                patches.enter_context(
                    mock.patch.object(cls, name, with_plan_capture(getattr(cls, name)))
                )
        yield plans


def partition_sizes(df: DataFrame) -> list[int]:
    counts_df = df.selectExpr("spark_partition_id() AS id").groupBy("id").count()
    return [size for _, size in sorted(counts_df.collect())]
