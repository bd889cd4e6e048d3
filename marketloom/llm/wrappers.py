"""Wrapper induction using union-free regular expressions over web page tokens.

A wrapper describes all pages that share a template. It is initialised from one page and aligned
with the others, as in Crescenzi et al., "RoadRunner" (2001): text mismatches become data fields,
and tag mismatches become repeated or optional groups. There is no alternation, so alignment needs
no backtracking.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field, replace
from enum import Enum, auto
from itertools import groupby

import xxhash

TEXT = "#text"

# Maximum number of sibling terms that can repeat as a unit, such as a heading and its paragraphs.
_MAX_GROUP_WIDTH = 4


class MergeMode(Enum):
    """Whether merged terms are repetitions on the same page or come from different pages."""

    TURNS_ON_A_PAGE = auto()
    OTHER_PAGES = auto()


@dataclass(slots=True)
class Term:
    """A wrapper node: a text node, a complete HTML element, or a group of terms.

    `constants` maps each text hash to the number of pages where it first appears in this term.
    `blocks` holds the indices of the text blocks that the term matches on the current page.
    """

    label: str
    children: list[Term] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    constants: dict[int, int] = field(default_factory=dict)
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    blocks: list[int] = field(default_factory=list)

    @property
    def is_group(self) -> bool:
        """Whether this is a group of siblings rather than a single element or text node."""
        return self.label[0] == "("

    def walk(self) -> Iterator[Term]:
        """Yield this term and all its descendants."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children

    def pattern(self) -> str:
        """Render the expression without its text content, such as `ul[li[#text]+]?`."""
        inner = (
            f"[{' '.join(child.pattern() for child in self.children)}]"
            if self.children
            else ""
        )
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"{'' if self.is_group else self.label}{inner}{quantifier}"

    def to_lists(self) -> list:
        """Serialize the term to JSON-compatible nested lists, omitting its text content."""
        children = [child.to_lists() for child in self.children]
        flags = self.optional, self.repeated
        return [self.label, children, *flags, self.pages, self.chars, self.link_chars]

    @classmethod
    def from_lists(cls, serialized: list) -> Term:
        """Deserialize a term from the output of `to_lists`."""
        label, children, optional, repeated, *counts = serialized
        children = [cls.from_lists(child) for child in children]
        return cls(label, children, optional, repeated, {}, *counts)

    def absorb(self, other: Term, mode: MergeMode = MergeMode.OTHER_PAGES) -> None:
        """Merge `other` into this term, generalising it to match both. Labels must be equal."""
        same_page = mode is MergeMode.TURNS_ON_A_PAGE
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.pages = (
            max(self.pages, other.pages) if same_page else self.pages + other.pages
        )
        if self.label == TEXT:
            for text_hash, page_count in other.constants.items():
                self.constants[text_hash] = (
                    self.constants.get(text_hash, 0) + page_count
                )
            self.chars += other.chars
            self.link_chars += other.link_chars
            self.blocks += other.blocks
        else:
            self.children = _align(self.children, other.children, mode)


def digest(text: str) -> int:
    """Return a 63-bit hash used to count and identify text. It fits in a `long`."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def collapse_repeats(
    terms: list[Term], min_repeats: Callable[[str], int]
) -> list[Term]:
    """Collapse consecutive repetitions among one page's sibling terms into repeated groups.

    A sequence must reach `min_repeats` for at least one of its labels. Shorter runs are left to
    the alignment step, which collapses them if their count differs between pages.
    """
    for width in range(1, _MAX_GROUP_WIDTH + 1):
        if len(terms) < 2 * width:
            break
        labels, collapsed, pos = _labels(terms), [], 0
        while pos < len(terms):
            pattern, end = labels[pos : pos + width], pos + width
            while labels[end : end + width] == pattern:
                end += width
            if end - pos < width * min(map(min_repeats, pattern)):
                collapsed.append(terms[pos])
                pos += 1
            else:
                collapsed.append(
                    _merge_repetitions(
                        [
                            _as_single_term(terms[i : i + width])
                            for i in range(pos, end, width)
                        ]
                    )
                )
                pos = end
        terms = collapsed
    return terms


def _align(left: list[Term], right: list[Term], mode: MergeMode) -> list[Term]:
    """Align two sequences. On a mismatch, skip the shorter gap and mark its terms optional."""
    l_labels, r_labels = _labels(left), _labels(right)
    if l_labels != r_labels:
        l_labels, r_labels = Counter(l_labels), Counter(r_labels)
        mismatched = {
            label for label in l_labels & r_labels if l_labels[label] != r_labels[label]
        }
        left = _collapse_label_runs(left, mismatched)
        right = _collapse_label_runs(right, mismatched)
        left, right = _group_matching_runs(left, right), _group_matching_runs(
            right, left
        )
        l_labels, r_labels = _labels(left), _labels(right)
    aligned, i, j = [], 0, 0
    while i < len(l_labels) and j < len(r_labels):
        if l_labels[i] == r_labels[j]:
            left[i].absorb(right[j], mode)
            aligned.append(left[i])
            i, j = i + 1, j + 1
            continue
        skip_left = _distance_to_label(l_labels, i, r_labels[j])
        skip_right = _distance_to_label(r_labels, j, l_labels[i])
        if not skip_right or 0 < skip_left <= skip_right:
            aligned += _mark_optional(left[i : i + (skip_left or 1)])
            i += skip_left or 1
        else:
            aligned += _mark_optional(right[j : j + skip_right])
            j += skip_right
    return aligned + _mark_optional(left[i:] + right[j:])


def _collapse_label_runs(terms: list[Term], labels: set[str]) -> list[Term]:
    """Collapse each run of a label in `labels` into a repeated term, without mutating `terms`."""
    collapsed = []
    for label, group in groupby(terms, lambda term: term.label):
        run = list(group)
        # Adjacent optional terms may never have appeared on the same page.
        is_repeated = label in labels and sum(not term.optional for term in run) > 1
        collapsed += [_merge_repetitions(deepcopy(run))] if is_repeated else run
    return collapsed


def _merge_repetitions(repetitions: list[Term]) -> Term:
    first, *rest = repetitions
    for term in rest:
        first.absorb(term, MergeMode.TURNS_ON_A_PAGE)
    first.repeated = True
    return first


def _group_matching_runs(terms: list[Term], others: list[Term]) -> list[Term]:
    """Group each run of terms that matches a single occurrence of a group in `others`."""
    for pattern in dict.fromkeys(
        tuple(_labels(term.children)) for term in others if term.is_group
    ):
        labels = tuple(_labels(terms))
        grouped = []
        pos = 0
        while pos < len(terms):
            width = len(pattern) if labels[pos : pos + len(pattern)] == pattern else 1
            grouped.append(_as_single_term(terms[pos : pos + width]))
            pos += width
        terms = grouped
    return terms


def _as_single_term(terms: list[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    return Term(f"({','.join(_labels(terms))})", terms, pages=terms[0].pages)


def _labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _mark_optional(terms: list[Term]) -> list[Term]:
    return [replace(term, optional=True) for term in terms]


def _distance_to_label(labels: list[str], start: int, target: str) -> int:
    """Return the offset from `start` to the next occurrence of `target`, or 0 if not found."""
    try:
        return labels.index(target, start) - start
    except ValueError:
        return 0
