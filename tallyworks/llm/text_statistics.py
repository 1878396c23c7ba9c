"""Per-document text statistics, computed with built-in functions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import (
    WORD_PATTERN,
    WORD_CHAR_PATTERN,
    bind_once,
    null_to_empty,
)

# Maps each output column to the regex character class it counts.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_stops": r"[.!?]",
}

REPEAT_WINDOW = 3

# A window's sort key is its hash, with its start index packed into these low bits.
_START_INDEX_MASK = 2**31 - 1


def with_text_statistics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Select ``passthrough_cols``, followed by these statistics of each row's ``text``:

    - ``n_words``, ``n_distinct_words``, and ``word_chars`` (code points in words);
    - ``n_lines`` (lines containing a word) and ``n_dup_lines`` (those duplicating an earlier line);
    - ``n_repeat_words`` (words in any three-word window that occurs more than once);
    - one count for each of ``CHARACTER_CLASSES``.

    All counts are 0 for null or empty text. The cost is O(n log n) in the word count. The counts
    are emitted by a generator expression so that a downstream filter does not recompute them.
    """
    text = null_to_empty("text")
    words = F.col("words")
    chars = F.col("marks")
    passthrough_names = docs.select(*passthrough_cols).columns
    tokenized_df = docs.select(
        *passthrough_cols,
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, f"[^{''.join(CHARACTER_CLASSES.values())}]+", "").alias(
            "marks"
        ),
    )
    # Each of these columns is referenced several times below, so Spark does not inline it.
    prepared_df = tokenized_df.select(
        "*",
        _window_keys(words).alias("keys"),
        F.size(F.array_distinct(words)).alias("distinct_words"),
    )
    counts = _to_long_struct(
        n_words=F.size(words),
        n_distinct_words=F.col("distinct_words"),
        word_chars=F.length(F.concat_ws("", words)),
        n_repeat_words=F.zeroifnull(_count_repeated_words(words, F.col("keys"))),
        n_lines=F.size("lines"),
        n_dup_lines=F.size("lines") - F.size(F.array_distinct("lines")),
        **{
            name: F.regexp_count(chars, F.lit(c))
            for name, c in CHARACTER_CLASSES.items()
        },
    )
    return prepared_df.select(*passthrough_names, F.inline_outer(F.array(counts)))


def _to_long_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _get_window_words(words: Column, start: Column) -> list[Column]:
    return [F.get(words, start + i) for i in range(REPEAT_WINDOW)]


def _window_keys(words: Column) -> Column:
    """Return the sorted keys of all word windows, or null if there are fewer than two."""

    def build_key(start: Column) -> Column:
        return (
            F.xxhash64(*_get_window_words(words, start))
            .bitwiseAND(~_START_INDEX_MASK)
            .bitwiseOR(start)
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    return F.when(
        F.size(words) > REPEAT_WINDOW, F.sort_array(F.transform(starts, build_key))
    )


def _count_repeated_words(words: Column, keys: Column) -> Column:
    """Count the words covered by repeated windows.

    Integers sort much faster than strings, so text is built only for windows with duplicate hashes.
    """

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(_START_INDEX_MASK).cast("int")
        content = F.concat_ws(" ", *_get_window_words(words, start))
        return F.struct(content.alias("content"), start.alias("start"))

    def find_repeat_starts(windows: Column) -> Column:
        return F.sort_array(
            _filter_adjacent_duplicates(windows, lambda window: window["content"])[
                "start"
            ]
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, index - 1))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    candidates = F.transform(
        _filter_adjacent_duplicates(keys, lambda key: key.bitwiseOR(_START_INDEX_MASK)),
        decode_key,
    )
    return bind_once(
        bind_once(F.sort_array(candidates), find_repeat_starts), count_covered_words
    )


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that share a ``key`` with an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        previous = F.get(sorted_array, index - 1)
        following = F.get(sorted_array, index + 1)
        return (key(element) == key(previous)) | (key(element) == key(following))

    return F.filter(sorted_array, is_duplicate)
