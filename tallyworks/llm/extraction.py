"""Main text extraction from web pages by site template inference (Arasu and Garcia-Molina, 2003).

Tokens that a template generates together occur equally often on every page of the site, so they
have the same occurrence vector. Each host's frequent tokens are grouped into equivalence classes by
a fingerprint of that vector. The fingerprint is a sum over pages, so hosts of any size are
partially aggregated before the shuffle. Each page is then joined only to the classes of its own
tokens, regardless of how many layouts its host has. Whatever those classes do not cover is content.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import null_to_empty
from tallyworks.llm.markup import ROOT_ROLE, Element, parse_page
from tallyworks.llm.tasks import map_batches
from tallyworks.llm.templates import Template, extract_page_text, find_prose_blocks
from tallyworks.llm.words import chunks, decode_utf8
from tallyworks.operators.joins import LookupTable, lookup_join
from tallyworks.workspace import materialize

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_CHUNK_BYTES = 4 * 2**20
_TEMPLATE_CACHE_SIZE = 4096
_MIN_PAGES = 4

_SUM_COLUMNS = ("position", "occurrences", "prose", "page_prose")
_TOKEN_COLUMNS = ("host", "page", "token", "parent", "slot", *_SUM_COLUMNS)


def infer_templates(pages: DataFrame, min_pages: int = _MIN_PAGES) -> DataFrame:
    """Return ``host`` and ``members`` for each equivalence class of frequent tokens with markup.

    A token is frequent if it appears on at least ``min_pages`` of its host's pages, regardless of
    the host's size.
    """
    return _build_equivalence_classes(_extract_page_tokens(pages), min_pages)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the main text from each (``page_id``, ``url``, ``html``) row.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. The text contains the article's blocks
    in page order, one per line, with HTML entities decoded and whitespace normalized.
    ``templates`` is the output of ``infer_templates`` and is inferred from ``pages`` by default.

    A page with no template, because its URL is null or its host has too few pages, falls back to
    its own markup. Null HTML and pages without an article produce empty text. Duplicate rows and
    rows with null ids are preserved, and duplicate articles are not mistaken for a template. Ties
    in slot weight go to the first slot. Other columns are ignored, and empty input returns no rows.
    """
    tokens = materialize(_extract_page_tokens(pages))
    if templates is None:
        templates = _build_equivalence_classes(tokens, _MIN_PAGES)
    page_layouts, layouts = _build_page_layouts(tokens, templates)
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        _host_hash(),
        _page_hash(),
        _html_as_binary(),
    )
    keyed_pages = LookupTable(page_layouts, stored=True).join(
        keyed_pages, ["host", "page"], "left"
    )
    joined = lookup_join(keyed_pages, layouts, ["layout"], "left")
    texts = map_batches(
        joined, _extract_text_batches, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _extract_page_tokens(pages: DataFrame) -> DataFrame:
    """Return one row per distinct token of each page, skipping pages without a host."""
    pages_with_host = pages.select(
        _host_hash(), _page_hash(), _html_as_binary()
    ).dropna()
    return map_batches(
        pages_with_host,
        _tokenize_page_batches,
        ", ".join(f"{name} long" for name in _TOKEN_COLUMNS),
    )


def _build_equivalence_classes(tokens: DataFrame, min_pages: int) -> DataFrame:
    """Group frequent tokens into equivalence classes by occurrence vector.

    Classes without markup are dropped because they are never part of a ``Template``.
    """
    hash_parts = F.shiftright("page", 40), F.col("page") % 2**23
    frequent_tokens = (
        tokens.groupBy("host", "token")
        .agg(
            F.count("*").alias("pages"),
            F.array(*(F.sum(part * F.col("occurrences")) for part in hash_parts)).alias(
                "vector"
            ),
            *(F.min(name).alias(name) for name in ("parent", "slot")),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        .filter(F.col("pages") >= min_pages)
    )
    # Tokens in a class share the same pages, so sorting by summed position gives their usual order.
    member = F.struct(
        *_SUM_COLUMNS, "token", "parent", "slot", F.isnull("slot").alias("is_element")
    )
    classes = frequent_tokens.groupBy("host", "pages", "occurrences", "vector").agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    return classes.filter(F.array_contains("members.is_element", True)).select(
        "host", "members"
    )


def _build_page_layouts(
    tokens: DataFrame, templates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``layout`` of each (``host``, ``page``) and each layout's ``classes`` as JSON.

    A layout is the set of classes whose tokens appear on a page. Each class is keyed by its first
    token (``opener``).
    """
    classes = materialize(
        templates.selectExpr("host", "members[0].token AS opener", "members")
    )
    members = classes.select(
        "host", F.explode("members.token").alias("token"), "opener"
    )
    matched_tokens = lookup_join(
        tokens.select("host", "page", "token"), members, ["host", "token"]
    )
    page_layouts = materialize(
        matched_tokens.groupBy("host", "page")
        .agg(F.sort_array(F.collect_set("opener")).alias("openers"))
        .withColumn("layout", F.xxhash64("host", "openers"))
    )
    class_keys = (
        page_layouts.drop("page")
        .distinct()
        .selectExpr("host", "layout", "explode(openers) AS opener")
    )
    layouts = lookup_join(class_keys, classes, ["host", "opener"]).groupBy("layout")
    classes_json = F.to_json(F.sort_array(F.collect_list("members")))
    return page_layouts.drop("openers"), layouts.agg(classes_json.alias("classes"))


def _host_hash() -> Column:
    """Return a hash of the URL's hostname, or null if it has none."""
    hostname = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    return F.when(hostname != "", F.xxhash64(hostname)).alias("host")


def _page_hash() -> Column:
    return F.xxhash64("html").alias("page")


def _html_as_binary() -> Column:
    return null_to_empty("html").cast("binary").alias("html")


def _tokenize_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, _CHUNK_BYTES, "html"):
        pages = zip(
            chunk["host"].to_pylist(),
            chunk["page"].to_pylist(),
            decode_utf8(chunk["html"]),
        )
        rows = [
            (host, page, *token)
            for host, page, html in pages
            for token in _tokenize_html(html)
        ]
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        yield pa.record_batch(columns, names=_TOKEN_COLUMNS)


def _tokenize_html(html: str) -> Iterator[tuple]:
    """Yield a token record for each distinct element and prose block in a page.

    An element's ``prose`` is the total length of the prose blocks that have it as their slot.
    """
    page = parse_page(html)
    slots = find_prose_blocks(page)
    prose_lengths = Counter()
    for block, slot in slots.items():
        prose_lengths[block.token] += len(block.text)
        prose_lengths[slot.token] += len(block.text)
    nodes = [node for node in page.tokens if isinstance(node, Element) or node in slots]
    pending_counts = Counter(node.token for node in nodes)
    page_prose = prose_lengths.total() // 2
    for position, node in enumerate(nodes):
        if occurrences := pending_counts.pop(node.token, 0):
            parent, slot = (
                element and element.token for element in (node.parent, slots.get(node))
            )
            yield node.token, parent, slot, position, occurrences, prose_lengths[
                node.token
            ], page_prose


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    @lru_cache(_TEMPLATE_CACHE_SIZE)
    def load_template(classes_json: str | None) -> Template:
        return Template(json.loads(classes_json or "[]"))

    for chunk in chunks(batches, _CHUNK_BYTES, "html"):
        pages = zip(decode_utf8(chunk["html"]), chunk["classes"].to_pylist())
        texts = [
            extract_page_text(parse_page(html), load_template(classes_json))
            for html, classes_json in pages
        ]
        yield pa.record_batch(
            {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
        )
