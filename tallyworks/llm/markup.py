"""Parse a web page into a token sequence of layout elements and text blocks.

A token is a hash that depends on position in the DOM. An element's *role* is its path from the
root. A block's token hashes its text with its parent element's role, so the same text gets
different tokens in a menu and in an article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

ROOT_ROLE = 0

# Tags grouped by their HTML semantics.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody
    tfoot thead tr ul""".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    """article aside center details dialog div fieldset footer form header legend main menu nav
    search section td th""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or ARIA role, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sharing sidebar social
    sponsor sponsored subscribe""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ))
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Eight digits already exceed any valid code point, so longer numbers can be safely truncated.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``first`` to ``end`` (exclusive)."""

    tag: str
    token: int
    parent: Element | None
    first: int
    end: int = 0
    marked_as_furniture: bool = False


@dataclass(eq=False)
class Block:
    """Text between block-level tags, with HTML entities decoded and whitespace normalized."""

    text: str
    token: int
    parent: Element
    only_links: bool


@dataclass
class Page:
    """A parsed page: its ``elements``, its ``blocks``, and both as ``tokens``, in document order."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    tokens: list[Element | Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse any string as HTML in linear time. Unclosed tags end with their parent or the page."""
    parser, pos = _PageParser(), 0
    while match := _MARKUP_PATTERN.search(source, pos):
        if match.start() > pos:
            parser.text(source[pos : match.start()])
        closing_slash, tag, attributes = match.groups()
        pos = match.end()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(source, pos).start()
        else:
            parser.start(tag, attributes)
    parser.text(source[pos:])
    return parser.finish()


class _PageParser:
    """Builds a ``Page``, tracking a stack of open tags and whether each hides its text.

    Unnamed ``div`` and ``td`` elements are identified by their position among such siblings.
    """

    def __init__(self):
        self.element = Element("", ROOT_ROLE, None, 0)
        self.page = Page([self.element], [], [self.element])
        self.open: list[tuple[str, bool]] = [("", False)]
        self.depths = Counter()
        self.unnamed = Counter()
        self.pieces: list[str] = []
        self.only_links = True

    def text(self, raw: str) -> None:
        if not self.open[-1][1]:
            text = (
                html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self.pieces.append(text)
            if self.only_links and not self.depths["a"]:
                self.only_links = not any(map(str.isalnum, text))

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID or tag in NON_PROSE_TAGS and attributes.endswith("/"):
            if tag in ("br", "hr") and not self.open[-1][1]:
                self._end_block()
            return
        if tag in ("html", "head", "body"):
            return
        name, keywords, is_hidden = _parse_attributes(attributes)
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(
            keywords
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            while self.element.tag == "p" or self.element.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close()
            if (
                tag == "header"
                or name == "header"
                or "site" in keywords
                and "header" in keywords
            ):
                is_boilerplate |= not (self.depths["article"] or self.depths["main"])
            if not name and tag in ("div", "td"):
                self.unnamed[self.element] += 1
                name = str(self.unnamed[self.element])
            role = _hash_token(f"<{tag} {name}>", self.element.token)
            self.element = Element(
                tag, role, self.element, len(self.page.blocks), 0, is_boilerplate
            )
            self.page.elements.append(self.element)
            self.page.tokens.append(self.element)
        else:
            is_hidden |= is_boilerplate or tag in NON_PROSE_TAGS
        self.open.append((tag, is_hidden or self.open[-1][1]))
        self.depths[tag] += 1

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self.element.tag in HEADING_TAGS:
            tag = self.element.tag
        if self.depths[tag]:
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def finish(self) -> Page:
        while len(self.open) > 1:
            self._close()
        self._end_block()
        self.element.end = len(self.page.blocks)
        return self.page

    def _close(self) -> str:
        tag, _ = self.open.pop()
        self.depths[tag] -= 1
        if tag in BLOCK_TAGS:
            self._end_block()
            self.element.end = len(self.page.blocks)
            self.element = self.element.parent
        return tag

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            block = Block(
                text,
                _hash_token(text, self.element.token),
                self.element,
                self.only_links,
            )
            self.page.blocks.append(block)
            self.page.tokens.append(block)
        self.pieces, self.only_links = [], True


def _hash_token(content: str, role: int) -> int:
    return xxhash.xxh3_64_intdigest(content.encode(), role) >> 1


def _parse_attributes(attributes: str) -> tuple[str, list[str], bool]:
    """Return the name (first class, id or role, digits removed), keywords and hidden flag."""
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return "", [], False
    values = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    keywords = [
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", " ".join(labels))
    ]
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", "").lower())
    )
    return re.sub("[0-9]+", "", labels[0]) if labels else "", keywords, is_hidden
