"""Tests that source mixing meets exact budgets, using hand-computed or iteratively redistributed targets."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyworks.llm.mixing import (
    MixtureConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mixture,
)
from tallyworks.llm.prefix_sums import with_prefix_sums
from tests.llm.support import (
    assert_input_columns_preserved,
    make_documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows

MIXTURE = MixtureConfig(cyclic_weights([1, 2, 3]))
SOURCES = ["B", "a", "empty", "hot", "same", "tiny", "～", "😀", None]
ROWS = [
    *((doc_id, text, "B") for doc_id, text in edge_case_rows()),
    *((n, random_text(n, 30 + n % 50), "hot") for n in range(1_000, 1_150)),
    *(
        (n, random_text(n, 200 + n % 9), ["a", "～", "😀", None][n % 4])
        for n in range(200, 260)
    ),
    *[(300, random_text(300, 333), "same")] * 9,
    (301, "just three words", "tiny"),
    (302, None, "empty"),
]


def reference_targets(sizes: Counter) -> dict:
    weights, targets = {source: 1 + n % 3 for n, source in enumerate(SOURCES)}, {}
    while True:
        words_per_weight = (sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def totals(pairs) -> Counter:
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mixture(
        with_conflicting_columns(make_documents(spark, ROWS)), MIXTURE
    ).collect()


def test_each_source_contributes_exactly_its_rounded_target(plan):
    sizes = totals((source, len(split_words(text))) for _, text, source in ROWS)
    targets = reference_targets(sizes)
    expected = Counter(
        (n, len(split_words(text)), sizes[source]) for n, text, source in ROWS
    )
    assert Counter((row.doc_id, row.size, row.source_size) for row in plan) == expected
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    words_by_source = totals((row.source, row.taken) for row in plan)
    assert dict(words_by_source) == {
        source: int(target + 0.5) for source, target in targets.items()
    }
    assert all(row.epochs * row.size <= row.taken <= 3 * row.size for row in plan)
    assert (
        max(Counter(row.source for row in plan if 0 < row.beyond < row.size).values())
        == 1
    )


def test_mixed_documents_match_planned_word_counts(spark, plan, cluster_like):
    mixed_rows = mix_documents(
        with_conflicting_columns(make_documents(spark, ROWS, 3)), MIXTURE
    ).collect()
    word_counts = totals((row.doc_id, len(split_words(row.text))) for row in mixed_rows)
    assert word_counts == +totals((row.doc_id, row.taken) for row in plan)
    original_texts = {doc_id: text for doc_id, text, _ in ROWS}
    assert all(original_texts[row.doc_id].startswith(row.text) for row in mixed_rows)
    truncated_counts = Counter(
        row.source for row in mixed_rows if row.text != original_texts[row.doc_id]
    )
    assert truncated_counts == Counter(
        row.source for row in plan if 0 < row.beyond < row.size
    )
    assert_input_columns_preserved(mixed_rows)


@pytest.mark.parametrize(
    "budget, taken", [(0, [0, 0]), (8, [2, 6]), (20, [8, 12]), (1_000, [20, 12])]
)
def test_named_weights_allocate_budget_up_to_max_epochs(spark, budget, taken):
    docs = make_documents(
        spark, [(1, "w " * 10, "a"), (2, "w " * 6, None), (3, "w", "unnamed")]
    )
    config = MixtureConfig(
        named_weights({"a": 1, None: 3, "absent": 5}), budget, max_epochs=2
    )
    assert_rows(
        plan_mixture(docs, config).select("doc_id", "taken"),
        zip([1, 2, 3], [*taken, 0]),
    )


def test_prefix_sums_carry_across_partitions_of_skewed_group(spark, cluster_like):
    df = spark.range(500).selectExpr("id", "if(id % 50 = 0, id, NULL) AS kind")
    result_df = with_prefix_sums(df, ["id"], {"before": F.col("id")}, within=["kind"])
    hot_key_ids = [n for n in range(500) if n % 50]
    expected = [
        *zip(hot_key_ids, accumulate(hot_key_ids, initial=0)),
        *((n, 0) for n in range(0, 500, 50)),
    ]
    assert_rows(result_df.select("id", "before"), expected)
