"""Schemas and readers for a data folder's Parquet tables and for in-memory lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

LINE_SCHEMA = "line_id bigint, file_name string, line_text string"
PAYLOAD_SCHEMA = """
    struct<ref string, action string,
           commits array<struct<sha string, author string, message string>>>"""

SCHEMAS = {
    "purchase_lines": LINE_SCHEMA,
    "product_lines": LINE_SCHEMA,
    "archive_lines": LINE_SCHEMA,
    "purchases": """
        txn_date date, txn_time string, customer_id bigint, item_id bigint, items_num int,
        total_price decimal(18,2), file_day date""",
    "products": "product_id bigint, product_name string, total_value decimal(18,2), items_num int",
    "repo_events": f"""
        event_id bigint, event_type string, actor struct<id bigint, login string>,
        repo struct<id bigint, name string>, payload {PAYLOAD_SCHEMA}, created_at timestamp_ntz""",
    "employee_logins": "login string",
    "word_list": "pos bigint, word string",
    "number_list": "pos bigint, num int",
    "int_pairs": "pair_key bigint, pair_value int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` as a stream of existing and newly arriving files."""
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or folder. Spark accepts a single file only as a glob pattern."""
    folder, slash, name = path.rstrip("/").rpartition("/")
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{folder}{slash}{{{name}}}")
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits the files per micro-batch (1,000 by default).

    ``maxFileAge`` is raised because by default Spark skips files over a week older than the newest.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch or 1000, maxFileAge="36500d"
    )


def to_list_dataframe(
    spark: SparkSession, values: DataFrame | Sequence, table_name: str
) -> DataFrame:
    """Convert values to the ``word_list`` or ``number_list`` schema; DataFrames pass through."""
    if isinstance(values, DataFrame):
        return values
    return spark.createDataFrame(list(enumerate(values, start=1)), SCHEMAS[table_name])
