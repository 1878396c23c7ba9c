"""List and key-value queries over ``word_list``, ``number_list`` and ``int_pairs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import gathering, keyed, layout, rows, zipping
from tallyworks.plans.lists import numbers, placement, profiles, words
from tallyworks.sources.tables import read_table


def square_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each number with its square, computed as bigint to avoid overflow."""
    return numbers.with_squares(read_table(spark, data_dir, "number_list"))


def sum_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value count and the exact sum of squares, which may exceed 64 bits."""
    return numbers.square_sum(read_table(spark, data_dir, "number_list"))


def even_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the even numbers in the list, including zero and negative values."""
    return numbers.filter_even_numbers(read_table(spark, data_dir, "number_list"))


def replicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat each element of the number list three times consecutively."""
    copies = rows.replicate(read_table(spark, data_dir, "number_list"), 3)
    return copies.select("pos", "copy_no", "num")


def key_count_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts, sorted by word."""
    return words.count_words(read_table(spark, data_dir, "word_list"))


def positional_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip the word and number lists by position."""
    return zipping.zip_lists(
        read_table(spark, data_dir, "word_list"),
        read_table(spark, data_dir, "number_list"),
    )


def zipped_word_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, product and doubled values of the numbers paired with each word."""
    return words.summarize_words(
        spark,
        read_table(spark, data_dir, "word_list"),
        read_table(spark, data_dir, "number_list"),
    )


def product_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact product per key, with its sign and magnitude if it overflows."""
    return keyed.multiply_by_key(
        read_table(spark, data_dir, "int_pairs"), "pair_key", "pair_value"
    )


def fold_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each key's values into a sum starting from 0 and products starting from 0 and 1."""
    folds = {
        "sum_from_zero": ("sum", 0),
        "product_from_zero": ("product", 0),
        "product_from_one": ("product", 1),
    }
    pairs = read_table(spark, data_dir, "int_pairs")
    return keyed.fold_by_key(pairs, "pair_key", "pair_value", folds)


def combine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counts, sum, min, max and mean per key."""
    pairs = read_table(spark, data_dir, "int_pairs")
    return keyed.summarize_by_key(pairs, "pair_key", "pair_value")


def gather_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each key's values into an array, sorted ascending with nulls last."""
    pairs = read_table(spark, data_dir, "int_pairs")
    return gathering.collect_sorted_values(
        pairs, "pair_key", F.col("pair_value"), "value_list"
    )


def gather_doubled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double each key's non-null values and collect them into an array, sorted ascending."""
    pairs = read_table(spark, data_dir, "int_pairs")
    doubled = F.expr("2L * pair_value")
    return gathering.collect_sorted_values(
        pairs, "pair_key", doubled, "doubled_values", keep_nulls=False
    )


def gather_values_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each key's values in ascending chunks of 500, for groups too large for one row."""
    pairs = read_table(spark, data_dir, "int_pairs")
    return gathering.collect_sorted_chunks(
        pairs, "pair_key", F.col("pair_value"), "value_list", 500
    )


def custom_aggregate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's value count, even count and top 3 distinct values via a custom aggregator."""
    return profiles.profile_values(read_table(spark, data_dir, "int_pairs"))


def custom_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GCD and a checksum of the quantities, per customer-item pair and overall."""
    purchases = read_table(spark, data_dir, "purchases")
    detail, overall = (
        profiles.quantity_factors(purchases, keys).select(
            F.lit(scope).alias("scope"), "*"
        )
        for scope, keys in [("customer_item", ["customer_id", "item_id"]), ("all", [])]
    )
    return detail.unionByName(overall, allowMissingColumns=True)


def gathered_partition_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-key value lists in each of four partitions, including empty partitions."""
    key_layout = placement.lay_out_by_key(read_table(spark, data_dir, "int_pairs"))
    return key_layout.gathered_contents().select(
        "partition_id", "pair_key", "value_list"
    )


def partition_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics for four key-based partitions, before and after grouping pairs by key."""
    return placement.lay_out_by_key(read_table(spark, data_dir, "int_pairs")).report


def even_split_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics for twelve contiguous, evenly sized partitions of the number list."""
    return placement.lay_out_evenly(read_table(spark, data_dir, "number_list")).report


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hot keys (at least 1% of all pairs) and their share of their partition, one of four."""
    return layout.find_hot_keys(
        read_table(spark, data_dir, "int_pairs"), "pair_key", partitions=4
    )
