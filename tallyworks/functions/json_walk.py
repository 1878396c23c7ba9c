"""Traverse JSON of unknown schema to any depth, within one row and without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_NODE_ARRAY_TYPE = "array<struct<path string, value variant>>"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def flatten_json(root: Column, json_text: Column, numbered: bool) -> Column:
    """Return an array with the ``path`` and ``value`` of every node under the object ``root``.

    Keys are joined by dots. Array elements append ``[]``, including the index if ``numbered``.
    Traversal is breadth-first; the number of opening brackets in ``json_text`` bounds the depth.
    """

    def get_members(value: Column, prefix: Column) -> Column:
        entries = F.map_entries(value.try_cast(_OBJECT))
        return F.transform(
            entries, lambda e: F.struct(F.concat(prefix, e["key"]), e["value"])
        )

    def get_children(node: Column) -> Column:
        def build_element_node(value: Column, index: Column) -> Column:
            subscript = index.cast("string") if numbered else F.lit("")
            return F.struct(
                F.concat(node["path"], F.lit("["), subscript, F.lit("]")), value
            )

        members = get_members(node["value"], F.concat(node["path"], F.lit(".")))
        elements = F.transform(node["value"].try_cast(_ARRAY), build_element_node)
        return F.coalesce(
            *(nodes.cast(_NODE_ARRAY_TYPE) for nodes in (members, elements, F.array()))
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        frontier = F.element_at(levels, -1)
        extended_levels = F.array_append(
            levels, F.flatten(F.transform(frontier, get_children))
        )
        return F.when(F.size(frontier) == 0, levels).otherwise(extended_levels)

    initial_levels = F.array(get_members(root, F.lit(""))).cast(
        f"array<{_NODE_ARRAY_TYPE}>"
    )
    return F.flatten(
        F.aggregate(
            F.regexp_extract_all(json_text, F.lit(r"[\[{]"), 0),
            initial_levels,
            append_next_level,
        )
    )


def get_json_type(value: Column) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'.

    Strings are detected by casting to binary, which fails for every other type.
    """
    return (
        F.when(value.try_cast("binary").isNotNull(), "string")
        .when(value.isNull() | F.is_variant_null(value), "null")
        .when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast(_ARRAY).isNotNull(), "array")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def mask_json_values(json_text: Column) -> Column:
    """Mask valid JSON, replacing string values with empty strings and numbers with 0."""
    string_prefix = rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}\s*+:)*+)'
    number_prefix = rf'\G(?<kept>(?:[^"0-9-]++|{_JSON_STRING_PATTERN})*+)'
    strings_masked = F.regexp_replace(
        json_text, string_prefix + _JSON_STRING_PATTERN, '$1""'
    )
    return F.regexp_replace(
        strings_masked, number_prefix + r"[-0-9][-+.0-9eE]*+", "${kept}0"
    )
