"""Tests for HTML parsing and main text extraction on synthetic sites with and without semantic markup."""

import time

import pytest

from tallyworks.llm.extraction import infer_templates, extract_main_text
from tallyworks.llm.markup import parse_page
from tallyworks.llm.templates import Template, extract_page_text
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_rows


def extract_without_template(html: str) -> str:
    return extract_page_text(parse_page(html), Template())


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just text < 3 & more", "just text < 3 & more"),
        ("<P>a <b>bo</b>ld\n\t word<p>next<br>line", "a bold word\nnext\nline"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy; &am</p>",
            "<p> &amp; é😀 © &am",
        ),
        ("<p>&#" + "9" * 5_000 + "; &#" + "0" * 5_000 + "65;", "� A"),
        (
            '<title>t</title><script>x="</p><p>no";</script><style>p{}</style><p>yes',
            "yes",
        ),
        (
            '<p title="a > b">one<!-- <p>no --> two<img src=x></p><p>cut <a hr',
            "one two\ncut",
        ),
        (
            "<p>a<span hidden>b</span><button>c</button><i style='display: none'>d</i>e",
            "ae",
        ),
        ("<nav>menu</nav><div class='ad top'>buy</div><footer>legal</footer>", ""),
        (
            "<header>site</header><article><header><h1>T</h1></header><p>body<ul><li>x<li>y</ul>"
            "<aside>tip</aside><form>mail</form><article>reply</article><table><tr><td>1<td>2"
            "</table><p><a>source</a><footer>tags</footer></article><p>far longer than the rest",
            "T\nbody\nx\ny\n1\n2\nsource",
        ),
        (
            "<div class='has-sidebar'><main><p>kept</main><div id=sidebar>no</div></div>",
            "kept",
        ),
        ("<ul><li><a>Home</a><li><a>About</a></ul><h1>T</h1><p>body", "T\nbody"),
    ],
)
def test_extracts_text_without_template(html, text):
    assert extract_without_template(html) == text


@pytest.mark.parametrize(
    "bit", ["<div>x", "<ul><li>x", "<b>x</i>", "<a b='", "<!--", "< ", "<p "]
)
def test_malformed_html_is_parsed_in_linear_time(bit):
    start_time = time.process_time()
    extract_without_template(bit * 30_000)
    assert time.process_time() - start_time < 10


def make_article(seed: int) -> list[str]:
    return [
        random_text(seed, 5),
        *(random_text(100 * seed + p, 25) for p in range(1 + seed % 4)),
    ]


def make_non_semantic_page(seed: int, blocks: list[str]) -> str:
    """Build a page with no semantic markup, where legal text and comments are longer than the article."""
    comments = (
        f"<div class=k><b>{c}</b><p>{random_text(7 * seed + c, 35)}</div>"
        for c in range(seed % 5)
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in blocks[1:])
    return f"""<body><div class=a><p>Welcome to our site</p><p>{random_text(-seed, 8)}</p></div>
        <div class=b><h1>{blocks[0]}</h1><div class=c>{body}<p>Tell your friends!</p></div></div>
        <div class=d><h3>Replies</h3>{"".join(comments)}</div>
        <div class=e><p>{random_text(1, 200)}</p><p>{random_text(2, 200)}</p></div>"""


def test_templates_remove_boilerplate_without_semantic_markup(spark, cluster_like):
    cases = [(n, f"https://News.example/{n}", make_article(n)) for n in range(10, 40)]
    cases += [
        (n, f"http://user@news.example:80/?{n}", make_article(10))
        for n in range(40, 55)
    ]
    cases += [
        (n, "//news.example", [*make_article(n), "A common line."])
        for n in range(55, 70)
    ]
    cases += [
        (70, "https://news.example/long", [random_text(70, 5), random_text(71, 30_000)])
    ]
    rows = [
        (n, url, make_non_semantic_page(n, blocks), "\n".join(blocks))
        for n, url, blocks in cases
    ]
    assert all(extract_without_template(html) != text for _, _, html, text in rows[:30])

    duplicate_html = (
        "<nav>menu</nav><article><h1>Title</h1><p>The only story here.</p></article>"
    )
    rows += [
        (80, "https://mirror.example/", duplicate_html, "Title\nThe only story here.")
    ] * 6
    rows += [
        (None, None, "<p>no address", "no address"),
        (81, "not a url", "<p>😀", "😀"),
    ]
    rows += [
        (82, "https://news.example/gone", None, ""),
        (83, "https://news.example/", "", ""),
    ]
    rows += [(84, "https://news.example/plain", "<p>Another layout", "Another layout")]
    pages = spark.createDataFrame(
        [row[:3] for row in rows], "page_id int, url string, html string"
    )
    expected = [(n, url, text, len(text)) for n, url, _, text in rows]
    assert_rows(
        extract_main_text(with_conflicting_columns(pages.coalesce(2))), expected
    )


@pytest.mark.parametrize("others", [0, 1_000], ids=["small host", "large host"])
def test_template_is_inferred_regardless_of_layout_frequency_within_host(spark, others):
    articles = {n: make_article(n) for n in range(10, 40)} | {
        70: [random_text(70, 5), random_text(71, 30_000)]
    }
    cases = [
        (n, make_non_semantic_page(n, blocks), "\n".join(blocks))
        for n, blocks in articles.items()
    ]
    cases += [
        (n, f"<main><p>{random_text(n, 20)}", random_text(n, 20))
        for n in range(100, 100 + others)
    ]
    rows = [(n, f"https://news.example/{n}", html) for n, html, _ in cases]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    for templates in (None, infer_templates(pages.filter("page_id >= 15"))):
        texts = extract_main_text(pages, templates).select("page_id", "text")
        assert_rows(texts, [(n, text) for n, _, text in cases])
