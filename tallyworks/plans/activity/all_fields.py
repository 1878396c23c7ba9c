"""Read archived push events with all their fields, without a predefined schema."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.json_fields import (
    get_json_root,
    get_json_string,
    with_parsed_json,
)
from tallyworks.functions.json_walk import get_json_type, flatten_json
from tallyworks.functions.parsing import evaluate_once
from tallyworks.plans.activity.pushes import PUSH_EVENT_TYPE
from tallyworks.sources.feeds import open_feed

# Maps type names in an inferred variant schema to their table schema equivalents.
_TYPE_NAMES = {"OBJECT<": "STRUCT<", "VOID": "STRING"}


@dataclass(frozen=True)
class ArchivedPushes:
    """Nested and flattened views of the pushes among an archive's well-formed ``events``."""

    events: DataFrame

    def nested(self) -> DataFrame:
        """Return each push's ``line_id`` and ``event``, a struct of all fields found in any event.

        Schema inference takes one pass over the archive. A field whose type differs between lines
        remains a variant, so no value is coerced to a string or lost.
        """
        root = get_json_root(F.col("document"))
        (inferred_schema,) = self.events.agg(F.schema_of_variant_agg(root)).first()
        token_pattern = r"`[^`]*`|OBJECT<|\bVOID\b(?!:)"
        schema = re.sub(
            token_pattern,
            lambda match: _TYPE_NAMES.get(match[0], match[0]),
            inferred_schema,
        )
        return self._pushes().select("line_id", root.try_cast(schema).alias("event"))

    def preview(self, n: int = 10) -> DataFrame:
        """Return up to ``n`` pushes with all their fields."""
        return self.nested().limit(n)

    def values(self) -> DataFrame:
        """Flatten each push into one row per string, number or boolean, with its ``field_path``."""
        value, json_type = F.col("value"), F.col("kind")
        flattened = flatten_json(
            get_json_root(F.col("document")), F.col("line_text"), numbered=True
        )
        return (
            self._pushes()
            .select("line_id", F.inline(flattened))
            .select("*", evaluate_once(kind=get_json_type(value)))
            .filter(json_type.isin("string", "number", "boolean"))
            .select(
                "line_id",
                F.col("path").alias("field_path"),
                F.when(json_type == "string", value.cast("string")).alias("text_value"),
                F.when(json_type == "number", value.cast("double")).alias(
                    "number_value"
                ),
                F.when(json_type == "boolean", value.cast("boolean")).alias(
                    "boolean_value"
                ),
            )
        )

    def _pushes(self) -> DataFrame:
        return self.events.filter(
            get_json_string(F.col("document"), "type") == PUSH_EVENT_TYPE
        )


def read_pushes(spark: SparkSession, archive_path: str) -> ArchivedPushes:
    """Read the archive's pushes with all their fields, skipping malformed lines."""
    parsed = with_parsed_json(open_feed(spark, archive_path).lines(), "line_text")
    return ArchivedPushes(parsed.filter(F.isnotnull("document")))
