"""Tests for text quality metrics against a reference implementation, and for rules learned from them."""

from collections import Counter

import numpy as np

from tallyworks.llm.decision_list import Condition, Rule, learn_rules
from tallyworks.llm.quality_rules import (
    apply_quality_rules,
    filter_by_rules,
    fit_quality_rules,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, get_physical_plan


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_metrics_match_reference(spark):
    unique_words = [f"w{n}" for n in range(60)]
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\nx\n \n \nx\r\nx",
        "<#&>|*",
    ]
    texts += [" ".join(unique_words[:size]) for size in (49, 50)]
    texts += [" ".join(unique_words[:size] + unique_words[:15]) for size in (44, 45)]
    texts += [random_text(n, 200, vocabulary=n) for n in range(1, 15)]
    rows = [*edge_case_rows(), *enumerate(texts, start=1_000)]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, rows)), []
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert_rows(
        result_df.select("doc_id", *metric_columns, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_recovers_known_conjunctions_despite_label_noise():
    def make_examples(seed: int) -> tuple[dict, np.ndarray]:
        a, b, c, noise = np.random.default_rng(seed).random((4, 4_000))
        return {"a": a, "b": b, "c": c, "noise": noise}, (a > 0.7) & (b <= 0.4) | (
            c > 0.9
        )

    features, is_low_quality = make_examples(0)
    rules = learn_rules(
        features, is_low_quality ^ (np.random.default_rng(1).random(4_000) < 0.03)
    )
    features, is_low_quality = make_examples(2)
    assert (
        np.any([rule.covers(features) for rule in rules], axis=0) == is_low_quality
    ).mean() > 0.99
    assert sum(len(rule.conditions) for rule in rules) <= 6


def test_learns_no_rules_without_informative_split():
    values = np.arange(30.0)
    assert learn_rules({"x": values}, values < 0) == []
    assert learn_rules({"x": values}, values >= 0) == []
    assert learn_rules({"x": values * 0}, values < 10) == []
    assert learn_rules({"x": values[:0]}, values[:0] < 0) == []


def test_first_matching_rule_is_reported_as_rejection_reason(spark):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    has_symbols = Condition("symbols_per_word", True, 0)
    text = random_text(0, 60)
    rows = [(1, text), (2, f"{text.upper()} #"), (3, f"{text} #"), (4, "SHORT #")]
    result_df = apply_quality_rules(
        make_documents(spark, rows), [Rule((mostly_uppercase,)), Rule((has_symbols,))]
    )
    reasons = [None, "capital_share > 0.5", "symbols_per_word > 0", None]
    expected = zip([1, 2, 3, 4], [True, False, False, False], reasons)
    assert_rows(result_df.select("doc_id", "kept", "rule"), expected)


def test_learned_rules_filter_unlabelled_documents_in_one_native_pass(spark):
    # Simulate low-quality data: uppercase every fifth text and insert symbols into every seventh.
    texts = [
        random_text(n, 80) if n % 5 else random_text(n, 80).upper() for n in range(200)
    ]
    texts = [
        text if n % 7 else text.replace(" ", " | ") for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(make_documents(spark, enumerate(texts)))
    labels = [(n, int(n % 5 > 0 and n % 7 > 0)) for n in range(120)]
    rules = fit_quality_rules(
        docs, spark.createDataFrame(labels, "doc_id long, label int")
    )
    filtered_df = filter_by_rules(docs, rules)
    filtered_rows = filtered_df.collect()
    assert sorted(row.doc_id for row in filtered_rows) == [
        n for n in range(200) if n % 5 and n % 7
    ]
    assert_input_columns_preserved(filtered_rows)
    assert get_physical_plan(filtered_df).count(
        "Generate"
    ) == 1 and "Python" not in get_physical_plan(filtered_df)
