"""Positions of regular-expression matches, and cutting them out, with built-in functions only.

A span is a struct with `start` and `end`, counted in code points from 0, the end being exclusive.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, evaluating `value` once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """0, and then what `combine` makes of each prefix of an array of integers.

    Arrays are copied when they grow, so this works in blocks to stay far below quadratic time.
    """

    def extend(done: Column, block: Column) -> Column:
        fresh = F.aggregate(
            block,
            F.slice(done, -1, 1),
            lambda some, value: F.concat(
                some, F.array(combine(F.element_at(some, -1), value))
            ),
        )
        return F.concat(done, F.slice(fresh, 2, F.size(block)))

    def in_blocks(items: Column) -> Column:
        width = F.sqrt(F.size(items)).cast("int") + 1
        firsts = F.sequence(F.lit(1), F.size(items) + 1, width)
        blocks = F.transform(firsts, lambda first: F.slice(items, first, width))
        return F.aggregate(blocks, F.array(F.lit(0)), extend)

    return let(values, in_blocks)


def find_spans(
    text: Column,
    pattern: str,
    keep: Callable[[Column], Column],
    group: int = 0,
    whole_matches: bool = False,
) -> Column:
    """The spans of the leftmost non-overlapping matches, for those whose text passes `keep`.

    With `group`, which must end where the match ends, a span and its text are that group's. With
    `whole_matches`, `keep` still judges the group, but the span is the whole match.
    """

    def value(match: Column) -> Column:
        return F.regexp_extract(match, pattern, group) if group else match

    def kept_length(match: Column) -> Column:
        return let(
            value(match),
            lambda found: F.when(
                keep(found), F.length(match if whole_matches else found)
            ),
        )

    def locate(matches: Column, lengths: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(prefix_scan(strides, operator.add), 2, F.size(matches))
        spans = F.zip_with(
            lengths,
            ends,
            lambda n, end: F.struct((end - n).alias("start"), end.alias("end")),
        )
        # Most texts keep no match, and need not be searched again for positions.
        any_kept = F.exists(lengths, lambda n: n.isNotNull())
        kept = F.filter(spans, lambda span: span["start"].isNotNull())
        return F.when(any_kept, kept).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.transform(matches, kept_length), lambda n: locate(matches, n)
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """The text with one `replacement` for each run of overlapping spans, sorted by start."""

    def rebuild(wide: Column, ends: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

        def up_to(span: Column, n: Column) -> Column:
            gap = between(ends[n], span["start"])
            return F.when(span["start"] >= ends[n], F.concat(gap, F.lit(replacement)))

        rest = between(F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

    furthest_ends = prefix_scan(spans["end"], F.greatest)
    # In UTF-32 a position is found at once; in UTF-8 each piece would be counted from the start.
    changed = let(
        F.encode(text, "UTF-32"),
        lambda wide: let(furthest_ends, lambda ends: rebuild(wide, ends)),
    )
    return F.when(F.size(spans) > 0, changed).otherwise(text)
