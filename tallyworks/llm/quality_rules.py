"""An interpretable quality filter: two fixed base rules, then a learned decision list.

Statistics and rule results are computed with built-in expressions in a single scan. Only the
statistics of a bounded sample of labelled documents are collected to the driver, to fit thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import sample_labelled_documents, row_as_struct
from tallyworks.llm.decision_list import Rule, first_matching_rule, learn_rules
from tallyworks.llm.text_statistics import with_text_statistics
from tallyworks.session import get_shuffle_partitions

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to the rules, as (numerator, denominator) count columns.
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents labelled 0 in ``labels`` (``doc_id``, ``label``).

    Uses at most ``max_examples`` labelled documents; see ``sample_labelled_documents``. Documents
    that fail the base rules are excluded, since the decision list is never applied to them.
    """
    sample = sample_labelled_documents(docs, labels, max_examples)
    sample = sample.repartition(get_shuffle_partitions(docs.sparkSession))
    stats = with_text_statistics(sample, F.xxhash64("doc_id").alias("draw"), "label")
    rows = (
        stats.filter(~_fails_base_rules())
        .select("draw", "label", *_build_features().values())
        .collect()
    )
    _, label, *features = (
        np.array(sorted(rows), float).reshape(-1, len(RATIO_FEATURES) + 2).T
    )
    return learn_rules(dict(zip(RATIO_FEATURES, features)), label == 0)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, ``with_text_statistics`` counts and rule results.

    ``base_failed`` is true if the text has fewer than 50 words or more than half of them are in
    repeated windows, so null and empty texts fail. ``rule`` is the first of ``rules`` to reject a
    text that passed the base rules, and ``kept`` is true if no rule rejected it. Duplicate rows and
    null ids are evaluated normally. Other columns are ignored, and empty input returns no rows.
    """
    return _with_rule_results(docs, rules, "doc_id")


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` marks as kept, with all columns unchanged."""
    return (
        _with_rule_results(docs, rules, row_as_struct()).filter("kept").select("row.*")
    )


def _with_rule_results(
    docs: DataFrame, rules: Sequence[Rule], passthrough_col: Column | str
) -> DataFrame:
    rule = F.when(~_fails_base_rules(), first_matching_rule(rules, _build_features()))
    result_cols = {
        "base_failed": _fails_base_rules(),
        "kept": ~_fails_base_rules() & rule.isNull(),
        "rule": rule,
    }
    return with_text_statistics(docs, passthrough_col).withColumns(result_cols)


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _build_features() -> dict[str, Column]:
    return {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }
