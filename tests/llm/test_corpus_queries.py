"""Tests for the corpus queries on sample and empty tables."""

import html
import re
import zlib

import duckdb
import pytest

from tallyworks.definitions import get_sql_definition
from tallyworks.llm import queries
from tallyworks.llm.corpus import SCHEMAS, read_corpus_table
from tallyworks.sources.tables import table_path
from tests.support import assert_rows, recorded_plans

QUERIES = [
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.nearest_embeddings,
    queries.cross_entropy_scores,
    queries.word_piece_counts,
    queries.document_shards,
    queries.quality_rule_verdicts,
    queries.source_mixture,
    queries.packed_pieces,
    queries.page_main_texts,
]


def get_holdout_labels(spark, data_dir: str) -> dict[int, int]:
    labels = read_corpus_table(spark, data_dir, "labels").collect()
    return {
        row.doc_id: row.quality
        for row in labels
        if zlib.crc32(b"%d" % row.doc_id) % 5 == 0
    }


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.nearest_embeddings]
)
def test_results_match_sql_definitions(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{table_path(sample_dir, name)}'"
        )
    result = query(spark, sample_dir)
    expected = connection.sql(get_sql_definition(query.__name__))
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def test_classifier_is_accurate_on_holdout_set(spark, sample_dir):
    labels = get_holdout_labels(spark, sample_dir)
    rows = [
        row
        for row in queries.quality_scores(spark, sample_dir).collect()
        if row.held_out
    ]
    predictions = {row.doc_id: row.predicted for row in rows}
    assert sum(
        predictions[doc_id] == label for doc_id, label in labels.items()
    ) >= 0.97 * len(labels)


def test_quality_rules_are_accurate_on_holdout_set(spark, sample_dir):
    labels = get_holdout_labels(spark, sample_dir)
    rows = queries.quality_rule_verdicts(spark, sample_dir).collect()
    evaluated_rows = [
        row for row in rows if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in evaluated_rows) >= 0.97 * len(
        evaluated_rows
    )
    assert any(row.rule for row in evaluated_rows)


@pytest.mark.parametrize(
    "query",
    [queries.document_shards, queries.quality_rule_verdicts, queries.source_mixture],
)
def test_native_operator_plans_have_no_python_udfs(spark, sample_dir, query):
    with recorded_plans() as plans:
        assert len(query(spark, sample_dir).collect()) == 1_000
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


def test_extracted_text_matches_sample_page_articles(spark, sample_dir):
    def extract_article(page_html: str) -> str:
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    texts = queries.page_main_texts(spark, sample_dir).select("page_id", "text")
    assert_rows(texts, [(page.page_id, extract_article(page.html)) for page in pages])
