"""Readers for the code-hosting site's hourly event archive and the company's employee list."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.json_fields import (
    get_json_integer,
    get_json_struct,
    get_json_string,
    with_parsed_json,
)
from tallyworks.functions.parsing import DATE_PATTERN, to_utc_time
from tallyworks.sources.feeds import expand_ranges
from tallyworks.sources.tables import PAYLOAD_SCHEMA

# An hourly file is named yyyy-MM-dd-H.json.gz, with the hour unpadded.
HOURLY_FILE_PATTERN = rf"\A({DATE_PATTERN})-(1?[0-9]|2[0-3])\.json\.gz\z"
EVENT_ID_PATTERN = r"\A[0-9]{1,18}\z"


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse JSON lines, adding the nested ``repo_events`` columns and a rejection ``reason``.

    The reason is null if the line is exactly one JSON object, otherwise 'blank' or 'bad_json'.
    A field that is missing or has the wrong type or format is null; other fields are unaffected.
    Each line is parsed once, and fields that a job does not select are never extracted.
    """
    document = F.col("document")

    def extract_entity(path: str, field_name: str) -> Column:
        fields = {field_name: get_json_string(document, f"{path}.{field_name}")}
        return get_json_struct(
            document, path, id=get_json_integer(document, f"{path}.id"), **fields
        )

    columns = {
        "event_id": F.regexp_extract(
            get_json_string(document, "id"), EVENT_ID_PATTERN, 0
        ).try_cast("bigint"),
        "event_type": get_json_string(document, "type"),
        "actor": extract_entity("actor", "login"),
        "repo": extract_entity("repo", "name"),
        "payload": get_json_string(document, "payload", PAYLOAD_SCHEMA),
        "created_at": to_utc_time(get_json_string(document, "created_at")),
        "reason": F.when(F.col("line_text") == "", "blank").when(
            document.isNull(), "bad_json"
        ),
    }
    return with_parsed_json(lines, "line_text").withColumns(columns).drop("document")


def read_json_events(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read event files with all fields for exploration; schema inference takes an extra pass."""
    return spark.read.json(expand_ranges(path), schema=schema)


def build_hourly_glob(folder: str, start: datetime, end: datetime) -> str:
    """Build a glob for hourly files from ``start`` to ``end`` inclusive; missing hours are skipped."""
    start, one_hour = start.replace(minute=0, second=0, microsecond=0), timedelta(
        hours=1
    )
    if end < start:
        raise ValueError(f"the range of hours ends ({end}) before it starts ({start})")
    hours = (
        start + offset * one_hour for offset in range((end - start) // one_hour + 1)
    )
    file_stems = ",".join(
        f"{hour_start:%Y-%m-%d}-{hour_start.hour}" for hour_start in hours
    )
    return f"{str(folder).rstrip('/')}/{{{file_stems}}}.json.gz"


def file_hour(file_name: Column) -> Column:
    """Parse the start of the UTC hour from an hourly file name; null if the name does not match."""
    day, hour = (
        F.regexp_extract(file_name, HOURLY_FILE_PATTERN, group) for group in (1, 2)
    )
    return to_utc_time(
        F.concat(day, F.lit("T"), F.lpad(hour, 2, "0"), F.lit(":00:00Z"))
    )


def read_employees(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct logins, without normalization, from a text file (one per line) or Parquet table."""
    path = str(path).rstrip("/")
    try:
        if path.endswith(".parquet"):
            return spark.read.parquet(path).select("login").distinct()
        return spark.read.text(path).select(F.col("value").alias("login")).distinct()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"the employee list {path} does not exist"
            ) from error
        raise
