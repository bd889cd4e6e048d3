"""Select the article content from the text blocks that a wrapper matches on a page.

Text that appears on most of a host's pages is treated as template, regardless of position. The
article is located in the slots with the most remaining non-link text, averaged over the wrapper's
pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from marketloom.llm.markup import (
    FLATTENED,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADINGS,
    strip_numeric_suffixes,
)
from marketloom.llm.wrappers import TEXT, Term, digest

_PARAGRAPH_TAGS = HEADINGS | {"p"}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "pre", "ul"}

# Below this page count, a repeated container may occur equally often on every page by chance.
_FEW_PAGES = 4
# Fraction of the text that must vary before constant text is treated as template.
_VARYING_SHARE = 0.05
# Link density above which a slot is classified as a menu.
_MENU_LINK_DENSITY = 0.8
# Fraction of the enclosing text that an element needs to count as substantial content.
_SUBSTANTIAL_SHARE = 0.2
# Score multiplier for a container with an opening: the first long enough text after a title.
_OPENING_BONUS = 8
_OPENING_CHARS = 100


@dataclass(slots=True)
class PageNode:
    """An element or text node of a page, with its block indices and average text length."""

    tag: str
    words: list[str]
    repeated: bool
    parts: list[PageNode]
    blocks: list[int]
    weight: float

    def holding(self, children: list[PageNode]) -> PageNode:
        """Return a copy of this node with the given children, dropping empty ones."""
        blocks = [index for child in children for index in child.blocks]
        non_empty = [child for child in children if child.blocks]
        return PageNode(
            self.tag,
            self.words,
            self.repeated,
            non_empty,
            blocks,
            _total_weight(non_empty),
        )

    def walk(self) -> Iterator[PageNode]:
        """Yield this node and all its descendants."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += node.parts

    def has(self, tags: frozenset[str] | set[str]) -> bool:
        """Return whether this node or any descendant has one of the given tags."""
        return any(node.tag in tags for node in self.walk())

    @property
    def is_prose(self) -> bool:
        """Whether this node is prose rather than a generic container."""
        is_data_table = self.tag == "table" and not self.has(_PARAGRAPH_TAGS | {"div"})
        return self.tag == TEXT or self.tag in _PROSE_TAGS or is_data_table


def extract_article_blocks(
    page: Term, blocks: Sequence[str], template_digests: frozenset[int] = frozenset()
) -> list[str]:
    """Return the article blocks of a page already merged with its wrapper, without template text."""

    def build_content_tree(excluded_indices: set[int]) -> PageNode:
        (tree,) = _build_nodes(page, blocks, excluded_indices)
        return _remove_boilerplate(tree, tree.weight, in_article=False)

    root = build_content_tree(set())
    template_indices = {
        index for index, block in enumerate(blocks) if digest(block) in template_digests
    }
    if not template_indices.isdisjoint(root.blocks):
        # If almost no text varies, the host's pages are duplicates of one article.
        filtered_root = build_content_tree(template_indices)
        root = (
            filtered_root
            if filtered_root.weight > _VARYING_SHARE * root.weight
            else root
        )
    return [
        blocks[index] for index in sorted(_with_title(root, _find_body_blocks(root)))
    ]


def _total_weight(nodes: Sequence[PageNode]) -> float:
    return sum(node.weight for node in nodes)


def _build_nodes(
    term: Term, blocks: Sequence[str], template_indices: set[int]
) -> list[PageNode]:
    """Build the nodes a term matches on this page, dropping template text and flattening groups."""
    tag, *words = term.label.partition(">")[0].split(".")
    if tag == TEXT:
        template_chars = sum(
            len(blocks[index]) for index in template_indices.intersection(term.blocks)
        )
        avg_chars = (term.chars - term.link_chars) / term.pages - template_chars
        words = ["menu"] if term.link_chars > _MENU_LINK_DENSITY * term.chars else []
        return [
            PageNode(
                tag,
                words,
                False,
                [],
                list(set(term.blocks) - template_indices),
                max(avg_chars, 1),
            )
        ]
    nodes = [
        node
        for child in term.children
        for node in _build_nodes(child, blocks, template_indices)
    ]
    if term.pages < _FEW_PAGES:
        for left, right in pairwise(nodes):
            if _node_signature(left) == _node_signature(right):
                left.repeated = right.repeated = True
    if term.is_group:
        return [replace(node, repeated=True) for node in nodes]
    return [PageNode(tag, words, term.repeated, [], [], 0).holding(nodes)]


def _node_signature(node: PageNode) -> tuple:
    return node.tag, node.words, [child.tag for child in node.parts[:1]]


def _remove_boilerplate(
    parent: PageNode, page_weight: float, in_article: bool
) -> PageNode:
    in_article |= parent.tag == "article"
    if parent.tag == TEXT or parent.tag in HEADINGS:
        return parent
    content_nodes = (
        node
        for node in parent.parts
        if not _is_boilerplate(node, page_weight, in_article)
    )
    return parent.holding(
        [_remove_boilerplate(node, page_weight, in_article) for node in content_nodes]
    )


def _is_boilerplate(node: PageNode, page_weight: float, in_article: bool) -> bool:
    names = strip_numeric_suffixes([node.tag, *node.words])
    if "header" in names and in_article:
        return False
    if node.tag in BOILERPLATE_TAGS:
        return True
    if names.isdisjoint(BOILERPLATE_WORDS):
        return False
    # A form, or an element with a name like "with-sidebar", may also enclose the whole article.
    return not (node.has({"h1", "main"}) and 2 * node.weight > page_weight)


def _find_body_blocks(root: PageNode) -> list[int]:
    """Return the block indices of the `article`, or else the container with the most direct prose."""
    titles = {node.blocks[0] for node in root.walk() if node.tag == "h1"}
    long_blocks = {
        min(node.blocks)
        for node in root.walk()
        if node.tag == TEXT and node.weight >= _OPENING_CHARS
    }
    openings = {
        next_index
        for index, next_index in pairwise(sorted(titles | long_blocks))
        if index in titles
    }

    def get_boost(container: PageNode) -> int:
        return 1 if openings.isdisjoint(container.blocks) else _OPENING_BONUS

    def score_direct_text(container: PageNode) -> float:
        # Repeated containers get half weight: they may be article sections, comments or teasers.
        return sum(
            node.weight * (1 if node.is_prose else node.repeated / 2)
            for node in container.parts
        )

    articles = [node for node in root.walk() if node.tag == "article"]
    body = max(articles, key=lambda node: node.weight * get_boost(node), default=None)
    if body and body.weight * get_boost(body) > _SUBSTANTIAL_SHARE * root.weight:
        core = [
            node
            for node in body.parts
            if node.has(_PROSE_TAGS) or node.weight > _SUBSTANTIAL_SHARE * body.weight
        ]
    else:
        body = max(
            _non_repeated_containers(root),
            key=lambda node: score_direct_text(node) * get_boost(node),
        )
        is_low_score = (
            score_direct_text(body) * get_boost(body) < _SUBSTANTIAL_SHARE * root.weight
        )
        if is_low_score or FLATTENED in body.words:
            # No container stands out by its direct text, so favor recall and keep every block.
            return root.blocks
        repeated_nodes = [
            node for node in body.parts if node.repeated and not node.is_prose
        ]
        is_mostly_repeated = 2 * _total_weight(repeated_nodes) > body.weight
        core = [
            node
            for node in repeated_nodes
            if is_mostly_repeated or node.tag == "section"
        ]
    core += [node for node in body.parts if node.is_prose]
    last_index = max((max(node.blocks) for node in core), default=0)
    embedded_nodes = [
        node
        for node in body.parts
        if node.has(_PROSE_TAGS) and min(node.blocks) < last_index
    ]
    return list({index for node in core + embedded_nodes for index in node.blocks})


def _non_repeated_containers(container: PageNode) -> Iterator[PageNode]:
    yield container
    for child in container.parts:
        if not (child.is_prose or child.repeated):
            yield from _non_repeated_containers(child)


def _with_title(root: PageNode, body_indices: list[int]) -> list[int]:
    """If the body has no title, add the nearest preceding one and its sibling prose up to the body."""
    title_parents = {
        child.blocks[0]: node
        for node in root.walk()
        for child in node.parts
        if child.tag == "h1"
    }
    body_start = min(body_indices, default=0)
    title_index = max(
        (index for index in title_parents if index <= max(body_indices, default=0)),
        default=body_start,
    )
    if title_index >= body_start:
        return body_indices
    lead_indices = (
        index
        for node in title_parents[title_index].parts
        if node.is_prose
        for index in node.blocks
    )
    return body_indices + [
        index for index in lead_indices if title_index <= index < body_start
    ]
