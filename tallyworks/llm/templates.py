"""Site templates and template-based extraction of a page's main text."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, cycle, islice

from tallyworks.llm.markup import ROOT_ROLE, TEXT_BLOCK_TAGS, Block, Element, Page

# Recurring text that makes up at least this fraction of its pages is a duplicated article.
_COPY_SHARE = 0.7


class Template:
    """A site's valid equivalence classes, nested top-down from the root class.

    Each class is a list of token records in their typical order. A class is valid if it contains
    markup and starts inside an element of a valid class; frequent text with no markup of its own is
    treated as recurring content. Each template element is a slot, weighted by the average amount of
    non-template text it contains.
    """

    def __init__(self, classes: Sequence[Sequence[Mapping]] = ()):
        by_parent = defaultdict(list)
        for members in classes:
            if any(token["is_element"] for token in members):
                by_parent[members[0].get("parent")].append(members)

        self.orders: list[list[int]] = []
        self.slot_weights: dict[int, float] = {}
        queue = list(by_parent[None])
        template_prose = Counter()
        elements = []
        for members in queue:
            markup = [token for token in members if token["is_element"]]
            texts = [token for token in members if not token["is_element"]]
            if (
                sum(token["prose"] for token in texts)
                < _COPY_SHARE * members[0]["page_prose"]
            ):
                self.orders.append([token["token"] for token in members])
                for token in texts:
                    template_prose[token["slot"]] += token["prose"]
            elements += markup
            queue += [
                child for token in markup for child in by_parent.pop(token["token"], [])
            ]
        for token in elements:
            variable_prose = token["prose"] - template_prose[token["token"]]
            self.slot_weights[token["token"]] = variable_prose / token["occurrences"]
        self.class_of = {
            token: i for i, order in enumerate(self.orders) for token in order
        }

    def matched_tokens(self, page: Page) -> set[int]:
        """Return the tokens of classes that appear on the page in order, one or more times.

        The last repetition may be incomplete, as on a truncated page.
        """
        tokens_by_class = defaultdict(list)
        for item in page.tokens:
            if (class_id := self.class_of.get(item.token)) is not None:
                tokens_by_class[class_id].append(item.token)
        return {
            token
            for class_id, tokens in tokens_by_class.items()
            if tokens == list(islice(cycle(self.orders[class_id]), len(tokens)))
            for token in tokens
        }


def find_prose_blocks(page: Page) -> dict[Block, Element]:
    """Map each block to its slot, excluding menus and blocks marked up as boilerplate.

    A menu is any role with multiple blocks that all contain only links.
    """
    depth_deltas = [0] * (len(page.blocks) + 1)
    for element in _find_boilerplate(page):
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    blocks = [
        block
        for block, depth in zip(page.blocks, accumulate(depth_deltas))
        if not depth
    ]
    link_block_counts = Counter(
        block.parent.token for block in blocks if block.only_links
    )
    prose_roles = {block.parent.token for block in blocks if not block.only_links}

    slots: dict[Element, Element] = {}
    for element in page.elements:
        slots[element] = (
            slots[element.parent] if element.tag in TEXT_BLOCK_TAGS else element
        )

    def find_slot(node: Element) -> Element:
        is_paragraph = node.parent is not None and node.end - node.first == 1
        return slots[
            (
                node.parent
                if is_paragraph and node.tag not in ("article", "main")
                else node
            )
        ]

    return {
        block: find_slot(block.parent)
        for block in blocks
        if block.parent.token in prose_roles
        or link_block_counts[block.parent.token] == 1
    }


def extract_page_text(page: Page, template: Template) -> str:
    """Extract the text of the highest-weighted slot and its article, excluding template text.

    A slot missing from the template is weighted by its text length on this page.
    """
    template_tokens = template.matched_tokens(page)
    slots = {
        block: slot
        for block, slot in find_prose_blocks(page).items()
        if block.token not in template_tokens
    }
    chars = Counter()
    for block in _find_semantic_content(page, slots) or slots:
        chars[slots[block]] += len(block.text)
    if not chars:
        return ""
    top_slot = max(
        chars, key=lambda s: (template.slot_weights.get(s.token, chars[s]), chars[s])
    )
    return "\n".join(
        block.text
        for block in _find_article_blocks(page, top_slot, slots)
        if block in slots
    )


def _find_semantic_content(page: Page, slots: Mapping[Block, Element]) -> list[Block]:
    """Return the prose blocks of the page's only ``article``, falling back to its only ``main``."""
    offsets = [0, *accumulate(block in slots for block in page.blocks)]
    for tag in ("article", "main"):
        matches = [
            e
            for e in page.elements
            if e.tag == tag and offsets[e.end] > offsets[e.first]
        ]
        if len(matches) == 1:
            return [
                b for b in page.blocks[matches[0].first : matches[0].end] if b in slots
            ]
    return []


def _find_boilerplate(page: Page) -> list[Element]:
    """Return boilerplate elements, excluding wrappers such as ``<div class="with-sidebar">``.

    A wrapper contains either the page's ``main``, or an ``h1`` and most of the text. Nested
    articles are treated as user comments, and therefore as boilerplate.
    """
    offsets = [0, *accumulate(len(block.text) for block in page.blocks)]
    containers_by_tag = {"main": set(), "h1": set()}
    in_article = set()
    for element in page.elements:
        if element.parent and (
            element.parent.tag == "article" or element.parent in in_article
        ):
            in_article.add(element)
        containers = containers_by_tag.get(element.tag)
        ancestor = element
        while containers is not None and ancestor and ancestor not in containers:
            containers.add(ancestor)
            ancestor = ancestor.parent

    def is_wrapper(node: Element) -> bool:
        has_majority = 2 * (offsets[node.end] - offsets[node.first]) > offsets[-1]
        return (
            node in containers_by_tag["main"]
            or node in containers_by_tag["h1"]
            and has_majority
        )

    return [
        element
        for element in page.elements
        if element.marked_as_furniture
        or element.tag == "article"
        and element in in_article
        if not is_wrapper(element)
    ]


def _find_article_blocks(
    page: Page, slot: Element, slots: Mapping[Block, Element]
) -> list[Block]:
    """Return the blocks of the slot's enclosing ``article``, or those spanning same-role sections.

    In the latter case, the nearest preceding ``h1`` is added if the sections have none, along with
    the blocks in between if the heading and the slot share a wrapper.
    """
    path = [slot]
    while path[-1].parent:
        path.append(path[-1].parent)
    if article := next((element for element in path if element.tag == "article"), None):
        return page.blocks[article.first : article.end]

    sections = [element for element in page.elements if element.token == slot.token]
    first, end = sections[0].first, sections[-1].end
    h1_indices = [i for i in range(end) if page.blocks[i].parent.tag == "h1"]
    h1_indices = [i for i in h1_indices if page.blocks[i] in slots]
    if not h1_indices or h1_indices[-1] >= first:
        return page.blocks[first:end]
    if any(
        ancestor.first <= h1_indices[-1] and ancestor.token != ROOT_ROLE
        for ancestor in path
    ):
        return page.blocks[h1_indices[-1] : end]
    return [page.blocks[h1_indices[-1]], *page.blocks[first:end]]
