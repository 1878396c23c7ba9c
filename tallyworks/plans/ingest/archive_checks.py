"""Data quality checks to run before using the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.json_fields import get_json_root, with_parsed_json
from tallyworks.functions.json_walk import get_json_type, flatten_json, mask_json_values
from tallyworks.operators.rows import repeat
from tallyworks.plans.activity.pushes import is_push
from tallyworks.sources.archive import file_hour, parse_events
from tallyworks.workspace import checkpoint


def hour_coverage(lines: DataFrame) -> DataFrame:
    """Count lines, malformed lines, pushes and late events per hour, from first file to last.

    Missing hours are filled with zeros. An event is late if it occurred before its file's hour.
    Files whose names do not encode an hour are ignored.
    """
    hour = F.col("file_hour")
    lines_with_hour = lines.withColumn("file_hour", file_hour(F.col("file_name")))
    counts = checkpoint(
        parse_events(lines_with_hour)
        .groupBy(hour)
        .agg(
            F.count("*").alias("line_count"),
            F.count("reason").alias("malformed"),
            F.count_if(is_push()).alias("pushes"),
            F.count_if(F.col("created_at") < hour).alias("late_events"),
        )
    )
    hour_spine = (
        counts.agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
        .selectExpr("first", "(last - first) div INTERVAL 1 HOUR + 1 AS hours")
        .transform(repeat, "hours", "nth", spread=True)
        .selectExpr("first + (nth - 1) * INTERVAL 1 HOUR AS file_hour")
    )
    return hour_spine.join(counts, "file_hour", "left").fillna(0)


def infer_fields(lines: DataFrame) -> DataFrame:
    """Count the well-formed lines containing each ``field_path`` and ``json_kind`` pair.

    Paths have the form ``payload.commits[].sha``. A path is ``conflicting`` if it has multiple
    non-null types, which Spark's schema inference would hide by widening them to string. Lines
    that differ only in their values are grouped first, so each structure is traversed once.
    """
    valid_lines = with_parsed_json(lines.select("line_text"), "line_text").filter(
        F.isnotnull("document")
    )
    shape_counts = valid_lines.groupBy(
        mask_json_values(F.col("line_text")).alias("shape")
    ).count()
    nodes = flatten_json(
        get_json_root(F.col("document")), F.col("shape"), numbered=False
    )

    def describe_field(node: Column) -> Column:
        return F.struct(
            node["path"].alias("field_path"),
            get_json_type(node["value"]).alias("json_kind"),
        )

    type_count = F.count_if(F.col("json_kind") != "null").over(
        Window.partitionBy("field_path")
    )
    return (
        with_parsed_json(shape_counts, "shape")
        .select("count", F.inline(F.array_distinct(F.transform(nodes, describe_field))))
        .groupBy("field_path", "json_kind")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("conflicting", type_count > 1)
    )
