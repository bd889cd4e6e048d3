"""Extract the main text of web pages using wrappers inferred from all pages of each host.

Each task first pre-aggregates pages with the same host and shape (structural hash). The shapes of
a host are then aligned in a tree aggregation, which spreads a large host over many tasks and avoids
shuffling raw pages. Text frequencies are counted per host, independently of the alignment.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketloom.llm.corpus import batched_arrow_udf, map_batches, text_or_empty
from marketloom.llm.main_text import extract_article_blocks
from marketloom.llm.markup import parse_page
from marketloom.llm.wrappers import Term, digest
from marketloom.operators.keys import Lookup
from marketloom.session import materialize

# Maximum number of tasks used to merge a single shape, and then all shapes of a single host.
_MERGE_BRANCHES = 256
# Id of the final branch in a host's merge tree.
_ROOT_BRANCH = -1
_BATCH_ROWS = 1000
# Wrappers per branch that accept new shapes. The least recently used one is closed and emitted.
_MAX_OPEN_WRAPPERS = 4
# A wrapper may always grow to this multiple of its largest shape, so large pages are aligned too.
_WRAPPER_GROWTH_FACTOR = 1.5

# Minimum number and fraction of a host's pages that a text must appear on to count as template.
# The fraction is high because duplicates of one article can make up half of a host's pages.
_MIN_PAGES = 5
_TEMPLATE_SHARE = 0.8

_PARTIAL_WRAPPER_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shape": pa.int64(),
        "shapes": pa.list_(pa.int64()),
        "largest": pa.int64(),
        "closed": pa.bool_(),
        "wrapper": pa.string(),
    }
)
_TEXT_COUNTS_TYPE = pa.list_(pa.struct({"text": pa.int64(), "pages": pa.int64()}))
_COUNTED_WRAPPER_SCHEMA = pa.schema(
    [*_PARTIAL_WRAPPER_SCHEMA, ("pages", pa.int64()), ("texts", _TEXT_COUNTS_TYPE)]
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if absent."""
    host = F.regexp_extract(
        url, r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*)", 1
    )
    return F.coalesce(F.lower(host), F.lit(""))


def infer_wrappers(pages: DataFrame, max_terms: int = 2000) -> DataFrame:
    """Infer one or more JSON `wrapper` rows per `host` from the pages' `url` and `html`.

    Every page belongs to exactly one wrapper. A shape goes into an overflow wrapper if aligning it
    would grow a wrapper beyond both `max_terms` and 1.5 times its largest shape. Overflow wrappers
    list their `shapes`. The host's main wrapper applies to all pages, so its `shapes` is null. It
    also holds the digests of the host's `template` texts.

    The result does not depend on row order or partitioning.
    """
    host_pages = pages.select(
        extract_host(F.col("url")).alias("host"), text_or_empty("html").alias("html")
    )
    host_pages = host_pages.where("host != '' AND html != ''")
    counted_wrappers = materialize(
        map_batches(host_pages, _merge_equal_shapes, _to_ddl(_COUNTED_WRAPPER_SCHEMA))
    )
    partial_wrappers = counted_wrappers.select(_PARTIAL_WRAPPER_SCHEMA.names)
    # Merging equal shapes is order-independent, so only the first level may depend on partitioning.
    # Closed wrappers stay distributed; only a host's open wrappers are shuffled to a single task.
    merge_levels = [
        (F.col("shape"), F.spark_partition_id() % _MERGE_BRANCHES),
        (F.col("shape") % _MERGE_BRANCHES, F.lit(0)),
        (F.when(F.col("closed"), F.col("shape")).otherwise(_ROOT_BRANCH), F.lit(0)),
    ]
    for branch, salt in merge_levels:
        partial_wrappers = (
            partial_wrappers.withColumns({"branch": branch, "salt": salt})
            .repartition("host", "branch", "salt")
            .sortWithinPartitions(
                "host", "branch", F.col("shape") % _MERGE_BRANCHES, "shape"
            )
            .mapInArrow(
                lambda batches: _merge_branches(batches, max_terms),
                _to_ddl(_PARTIAL_WRAPPER_SCHEMA),
            )
        )
    template = F.when(F.isnull("shapes"), F.col("template")).alias("template")
    wrappers = Lookup(_template_texts(counted_wrappers)).join(
        materialize(partial_wrappers), ["host"], "left"
    )
    return wrappers.select("host", "shapes", "wrapper", template)


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each input row as a `page` struct, with the article `text` from its full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null or empty HTML yields empty text. A page with no host, or whose host has no
    wrapper, acts as its own wrapper. Duplicate rows are preserved; empty input yields empty output.
    """

    def extract_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        merge_cached = lru_cache(maxsize=256)(_merge_wrappers)
        for batch in batches:
            rows = (
                (value.as_py() for value in row) for row in zip(*batch, strict=True)
            )
            texts = (
                _extract_article(
                    html, merge_cached(main, own), frozenset(template or ())
                )
                for html, main, own, template in rows
            )
            yield pa.array([text.encode() for text in texts], pa.string())

    host_pages = pages.select(
        F.struct("*").alias("page"), extract_host(F.col("url")).alias("host")
    )
    html = text_or_empty("page.html")
    text = batched_arrow_udf(extract_batches, "string")(
        html, "wrapper", "own", "template"
    )
    return _with_wrappers(host_pages, wrappers).select("page", text.alias("text"))


def _with_wrappers(host_pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Join each `page` to its host's `template`, main `wrapper` and any overflow wrapper (`own`)."""
    main = wrappers.where("shapes IS NULL").select("host", "wrapper", "template")
    overflow = wrappers.where("shapes IS NOT NULL").withColumn(
        "number", F.array_min("shapes")
    )
    if overflow.isEmpty():
        host_pages = host_pages.withColumn("own", F.lit(None).cast("string"))
        return Lookup(main).join(host_pages, ["host"], "left")

    def hash_shapes(sources: pa.Array) -> pa.Array:
        shapes = (
            _shape_hash(parse_page(html.as_py())[0]) if html.is_valid else None
            for html in sources
        )
        return pa.array(shapes, pa.int64())

    # Computing the shape takes an extra parse, so only do it for hosts with multiple wrappers.
    overflow_hosts = overflow.select("host", F.lit(True).alias("divided")).distinct()
    html = F.when(F.col("divided"), text_or_empty("page.html"))
    host_pages = Lookup(main.join(overflow_hosts, "host", "left")).join(
        host_pages, ["host"], "left"
    )
    host_pages = host_pages.withColumn(
        "shape", batched_arrow_udf(hash_shapes, "long")(html)
    )
    id_lookup = Lookup(
        overflow.select("host", F.explode("shapes").alias("shape"), "number")
    )
    wrapper_lookup = Lookup(
        overflow.select("host", "number", F.col("wrapper").alias("own"))
    )
    return wrapper_lookup.join(
        id_lookup.join(host_pages, ["host", "shape"], "left"),
        ["host", "number"],
        "left",
    )


def _merge_wrappers(main: str | None, own: str | None) -> Term | None:
    """Merge the main and overflow wrappers, as the latter may have too few pages to compare."""
    wrapper = _deserialize_wrapper(main) if main else None
    if wrapper and own:
        wrapper.absorb(_deserialize_wrapper(own))
    return wrapper


def _extract_article(
    html: str, wrapper: Term | None, template_digests: frozenset[int]
) -> str:
    page, blocks = parse_page(html)
    if wrapper:
        page.absorb(wrapper)
    return "\n\n".join(extract_article_blocks(page, blocks, template_digests))


def _template_texts(counted_wrappers: DataFrame) -> DataFrame:
    """Collect the digests of texts that meet the frequency thresholds as `template`, per `host`."""
    host_counts = counted_wrappers.groupBy("host").agg(
        F.sum("pages").alias("host_pages")
    )
    return (
        counted_wrappers.select("host", F.inline("texts"))
        .groupBy("host", "text")
        .agg(F.sum("pages").alias("pages"))
        .where(F.col("pages") >= _MIN_PAGES)
        .transform(
            lambda text_counts: Lookup(host_counts).join(text_counts, ["host"], "inner")
        )
        .where(F.col("pages") >= _TEMPLATE_SHARE * F.col("host_pages"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("text")).alias("template"))
    )


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged: dict[tuple[str, int], Term] = {}
        for row in _rows([batch]):
            page, _ = parse_page(row["html"])
            if (
                existing := merged.setdefault((row["host"], _shape_hash(page)), page)
            ) is not page:
                existing.absorb(page)
        rows = (
            _Wrapper(term, size := _count_terms(term), [shape], size).row(host)
            | _wrapper_counts(term)
            for (host, shape), term in merged.items()
        )
        yield from _to_record_batches(rows, _COUNTED_WRAPPER_SCHEMA)


def _wrapper_counts(wrapper: Term) -> dict:
    text_counts = Counter()
    for term in wrapper.walk():
        if term.constants:
            text_counts.update(term.constants)
    return {"pages": wrapper.pages, "texts": list(text_counts.items())}


@dataclass(slots=True)
class _Wrapper:
    """A wrapper expression of `size` terms, its merged shapes, and the size of the largest shape."""

    term: Term
    size: int
    shapes: list[int]
    largest: int

    def take(self, other: "_Wrapper", max_terms: int) -> bool:
        """Merge in `other` if the aligned result fits the size limit, and return whether it did."""
        target, source, largest = (
            self.term,
            other.term,
            max(self.largest, other.largest),
        )
        size_limit = max(max_terms, _WRAPPER_GROWTH_FACTOR * largest)
        # Alignment mutates both sides, so work on copies unless the result is guaranteed to fit.
        # It only adds group terms, and there are fewer groups than group members.
        if 2 * (self.size + other.size) > size_limit:
            target, source = (
                Term.from_lists(term.to_lists()) for term in (target, source)
            )
        target.absorb(source)
        if (size := _count_terms(target)) > size_limit:
            return False
        self.term, self.size, self.largest = target, size, largest
        self.shapes += other.shapes
        return True

    def row(self, host: str, closed: bool = False, is_main: bool = False) -> dict:
        """Serialize the wrapper to a row that can be passed between tasks."""
        return {
            "host": host,
            "shape": self.shapes[0],
            "shapes": None if is_main else self.shapes,
            "largest": self.largest,
            "closed": closed,
            "wrapper": json.dumps(self.term.to_lists(), separators=",:"),
        }


def _merge_branches(
    batches: Iterator[pa.RecordBatch], max_terms: int
) -> Iterator[pa.RecordBatch]:
    """Merge each of a branch's sorted shapes into the first open wrapper with enough capacity."""

    def iter_merged_rows() -> Iterator[dict]:
        for (host, branch), rows in groupby(
            _rows(batches), itemgetter("host", "branch")
        ):
            open_wrappers: list[_Wrapper] = []
            for shape in _distinct_shapes(rows):
                target = next(
                    (
                        wrapper
                        for wrapper in open_wrappers
                        if wrapper.take(shape, max_terms)
                    ),
                    shape,
                )
                open_wrappers = [
                    target,
                    *(wrapper for wrapper in open_wrappers if wrapper is not target),
                ]
                if len(open_wrappers) > _MAX_OPEN_WRAPPERS:
                    yield open_wrappers.pop().row(host, closed=True)
            main = (
                max(open_wrappers, key=lambda wrapper: wrapper.term.pages)
                if branch == _ROOT_BRANCH
                else None
            )
            for wrapper in open_wrappers:
                yield wrapper.row(host, is_main=wrapper is main)

    return _to_record_batches(iter_merged_rows(), _PARTIAL_WRAPPER_SCHEMA)


def _distinct_shapes(rows: Iterator[dict]) -> Iterator[_Wrapper]:
    for _, shape_rows in groupby(rows, itemgetter("shape")):
        first_row = next(shape_rows)
        term = _deserialize_wrapper(first_row["wrapper"])
        for row in shape_rows:
            term.absorb(_deserialize_wrapper(row["wrapper"]))
        yield _Wrapper(
            term, _count_terms(term), first_row["shapes"], first_row["largest"]
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _to_ddl(schema: pa.Schema) -> str:
    return from_arrow_schema(schema).simpleString()


def _shape_hash(page: Term) -> int:
    return digest(page.pattern())


def _deserialize_wrapper(wrapper_json: str) -> Term:
    return Term.from_lists(json.loads(wrapper_json))


def _count_terms(term: Term) -> int:
    return sum(1 for _ in term.walk())
