"""The shop's ``#``-separated purchase and catalog lines.

There is no quoting. Trailing empty fields are dropped and surplus fields ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.money import MONEY_TYPE
from tallyworks.functions.parsing import (
    DATE_PATTERN,
    INTEGER_PATTERN,
    PLAIN_AMOUNT_PATTERN,
    evaluate_once,
    matches_pattern,
    to_amount,
    to_day,
    to_integer,
)

SEPARATOR = "#"


class FieldType(NamedTuple):
    """A kind of field: its type, its ``usual`` spelling, and the reader of any other spelling.

    With a ``reason``, an unreadable value makes the line malformed; without, it reads as null.
    """

    type: str
    usual: str
    read: Callable[[Column], Column]
    reason: str | None = None


TEXT = FieldType("string", f"[^{SEPARATOR}]*", lambda text: text)
ID = FieldType("bigint", "[0-9]{1,9}", to_integer, "bad_integer")
QUANTITY = FieldType("int", "-?[0-9]{1,9}", to_integer, "bad_integer")
PRICE = FieldType(MONEY_TYPE, PLAIN_AMOUNT_PATTERN, to_amount, "bad_amount")
OPTIONAL_DAY = FieldType("date", DATE_PATTERN, to_day)
OPTIONAL_AMOUNT = FieldType(MONEY_TYPE, PLAIN_AMOUNT_PATTERN, to_amount)
OPTIONAL_COUNT = FieldType("int", INTEGER_PATTERN, to_integer)


@dataclass(frozen=True)
class LineFormat:
    """The ``fields`` of a feed by name, in line order.

    One pattern recognises the lines whose fields all have their usual spelling. Those, nearly
    all lines, need no further check and are simply cast.
    """

    fields: Mapping[str, FieldType]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Keep every line, and add its typed fields and a ``reason``.

        The reason is null for a well-formed line, else 'blank', 'short' or that of the first
        unreadable field.
        """
        text = F.col("line_text")
        parts = F.col("_parts")
        size = len(self.fields)
        split = F.split(F.rtrim(text, F.lit(SEPARATOR)), SEPARATOR, size + 1)
        values, unreadable = {}, []
        for at, (name, field) in enumerate(self.fields.items()):
            part = F.get(parts, at)
            checked = field.read(part).cast(field.type)
            values[name] = F.when(F.col("_usual"), part.try_cast(field.type)).otherwise(
                checked
            )
            if field.reason:
                unreadable.append(F.when(F.isnull(name), field.reason))
        shape = F.when(text == "", "blank").when(F.size(parts) < size, "short")
        return (
            lines.withColumns({"_parts": split, "_usual": self._is_usual()})
            .select(*lines.columns, evaluate_once(**values, reason=shape))
            .withColumn("reason", F.coalesce("reason", *unreadable))
        )

    def parse_unusual(self, lines: DataFrame) -> DataFrame:
        """``parse`` only the lines that may be malformed, for callers who want no others."""
        return self.parse(lines.filter(~self._is_usual()))

    def _is_usual(self) -> Column:
        spelling = SEPARATOR.join(field.usual for field in self.fields.values())
        return matches_pattern(F.col("line_text"), spelling)


PURCHASE_LINES = LineFormat(
    {
        "txn_date": OPTIONAL_DAY,
        "txn_time": TEXT,
        "customer_id": ID,
        "item_id": ID,
        "items_num": QUANTITY,
        "total_price": PRICE,
    }
)
PRODUCT_LINES = LineFormat(
    {
        "product_id": ID,
        "product_name": TEXT,
        "total_value": OPTIONAL_AMOUNT,
        "items_num": OPTIONAL_COUNT,
    }
)
