"""Word counts and per-word aggregates over zipped word and number lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.products import exact_product
from tallyworks.operators.gathering import collect_runs, count_values, decode_runs
from tallyworks.operators.keyed import count_by_key
from tallyworks.operators.ordering import with_row_number
from tallyworks.operators.zipping import zip_lists
from tallyworks.sources.tables import to_list_dataframe


def count_words(words: DataFrame) -> DataFrame:
    """Count words by exact match, sorted and numbered in code point order with nulls last."""
    return with_row_number(
        count_by_key(words, "word", "occurrences"), [F.asc_nulls_last("word")]
    )


def summarize_words(
    spark: SparkSession,
    words: DataFrame | Sequence[str | None],
    numbers: DataFrame | Sequence[int | None],
) -> DataFrame:
    """Zip two lists by position and return each word's pair count, product and doubled values.

    Each input is a Python sequence or a DataFrame of (``pos``, ``word``) or (``pos``, ``num``).
    Unequal lengths raise ``UnequalLengthError``. Null numbers are included in the pair count but
    otherwise ignored. Rows are sorted by word while their values are still run-length encoded.
    """
    pairs = zip_lists(
        to_list_dataframe(spark, words, "word_list"),
        to_list_dataframe(spark, numbers, "number_list"),
    )
    summary = (
        count_values(pairs, "word", F.col("num").cast("bigint") * 2)
        .groupBy("word")
        .agg(
            F.sum("times").alias("pair_count"),
            exact_product(F.expr("value div 2"), F.col("times")).alias("product"),
            collect_runs(keep_nulls=False).alias("runs"),
        )
    )
    return with_row_number(summary, [F.asc_nulls_last("word")]).select(
        "word",
        "place",
        "pair_count",
        "product",
        decode_runs(F.col("runs")).alias("doubled_values"),
    )
