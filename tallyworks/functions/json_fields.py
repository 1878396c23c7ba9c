"""Strict JSON parsing and field extraction using Spark's variant type.

``from_json`` accepts trailing content and coerces numbers and objects to strings. Here a line
must be exactly one object, and a field of the wrong JSON type returns null.

Spark's parser rejects nesting of 1,000 levels, numbers of over 1,000 digits and keys of over 50,000
characters. Every job treats such a line as malformed, so it is quarantined rather than dropped.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.parsing import evaluate_once

# JSON path of the root object within the ``document`` column.
_ROOT_PATH = "$[0]"


def with_parsed_json(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` into a ``document`` column, null unless it is exactly one JSON object.

    Spark stops reading after the first value, so the text is parsed as ``[text, hash(text)]``.
    Finding the hash as the second element confirms there is no trailing content. Also configures
    the session to accept duplicate keys, which Spark rejects by default, keeping the last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    line = F.col(text_col)
    document = F.col("document")
    line_hash = F.xxhash64(line)
    wrapped = F.concat(
        F.lit("["), line, F.lit(","), line_hash.cast("string"), F.lit("]")
    )
    is_valid = line.rlike(r"\A\s*\{") & (
        F.try_variant_get(document, "$[1]", "bigint") == line_hash
    )
    parsed_df = df.withColumn("document", F.try_parse_json(wrapped))
    return parsed_df.select(
        *df.columns, evaluate_once(document=F.when(is_valid, document))
    )


def get_json_root(document: Column) -> Column:
    """Return the root JSON object as a variant."""
    return F.try_variant_get(document, _ROOT_PATH, "variant")


def get_json_string(document: Column, path: str, schema: str = "string") -> Column:
    """Extract the JSON string at ``path``, or structs and arrays of strings matching ``schema``.

    Other JSON types return null: any value casts to string, but only strings cast to binary.
    """
    binary_schema = re.sub(r"\bstring\b", "binary", schema)
    return F.try_variant_get(document, f"{_ROOT_PATH}.{path}", binary_schema).cast(
        schema
    )


def get_json_integer(document: Column, path: str) -> Column:
    """Extract the 64-bit JSON integer at ``path``, or null if there is none."""
    value = F.try_variant_get(document, f"{_ROOT_PATH}.{path}", "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def get_json_struct(document: Column, path: str, /, **fields: Column) -> Column:
    """Return a struct of ``fields`` if there is a JSON object at ``path``, otherwise null."""
    is_object = F.try_variant_get(
        document, f"{_ROOT_PATH}.{path}", "struct<>"
    ).isNotNull()
    return F.when(
        is_object, F.struct(*(field.alias(name) for name, field in fields.items()))
    )
