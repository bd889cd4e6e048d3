"""Test wrapper induction and article extraction on synthetic HTML pages."""

import html
import json
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm.extraction import extract_main_text, infer_wrappers
from marketloom.llm.main_text import extract_article_blocks
from marketloom.llm.markup import parse_page
from marketloom.llm.wrappers import Term, digest
from tests.llm.corpora import generate_text, table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"

SEMANTIC_TEMPLATE = """<!DOCTYPE html><html><head><title>{title}</title><style>p {{margin: 0}}</style>
<script>var t = "</p>";</script></head><body><header><h1>Daily</h1></header>
<div class="cookie-notice">We use cookies.</div><nav><ul>{menu}</ul></nav><!-- <p>old</p> -->
<div class="page with-sidebar"><article><header><h1>{title}</h1></header>{body}
<div class="ad">{noise}</div><form><label>Mail<input name=a></label></form></article>
<aside>{noise}</aside><section id="comments">{comments}</section></div><footer>{noise}</footer>"""

# Tags and class names give no semantic hints, so boilerplate can only be found by comparing pages.
OPAQUE_CLASS_TEMPLATE = """<table><tr><td>{menu}<tr><td class=q><div class=x><h2>{title}</h2>
<div class=y>Printed from the archive of the society, where thousands of other stories await.</div>
{body}<div class=z>All rights reserved.</div></div><td class=r><div>Page {number}</div></table>"""
NUMBERED_CLASS_TEMPLATE = """<div class=c1><h1>Daily</h1></div><div class=c2><ul>{menu}</ul></div><div class=c3>
<h1>{title}</h1><div class=c4>{body}<div class=c5>{noise}</div></div></div>
<div class=c6><p>{noise}</div><div class=c7><h3>Readers say</h3>{comments}</div><p>{noise}"""
CLASSLESS_TEMPLATE = """<div><div>{noise}</div><div><h1>{title}</h1><p>Listen to this story.</p>{body}
<div>{comments}</div></div><div><p>About us.<p>{noise}</div></div>"""


def make_site(
    template: str, host: str, num_pages: int
) -> tuple[list[tuple], list[str]]:
    rng, pages, articles = random.Random(host), [], []
    for page_id in range(num_pages):
        title = generate_text(rng, 4)
        blocks = [
            generate_text(rng, rng.randint(20, 60)) + " <a> & b"
            for _ in range(rng.randint(1, 7))
        ]
        tags = [
            "p",
            *rng.choices(["p", "p", "p", "h3", "blockquote"], k=len(blocks) - 1),
        ]
        source = template.format(
            title=title,
            body="".join(
                f"<{tag}>{html.escape(text)}</{tag}>" for tag, text in zip(tags, blocks)
            ),
            menu="".join(
                f"<li><a href=/{n}>{generate_text(rng, 2)}</a>"
                for n in range(rng.randint(2, 6))
            ),
            noise=generate_text(rng, 12),
            comments=f"<div><p>{generate_text(rng, 200)}</div>" * rng.randint(0, 3),
            number=page_id,
        )
        pages.append((page_id, f"https://{host}/{page_id}?from=http://other", source))
        articles.append(
            "\n\n".join(" ".join(text.split()) for text in [title, *blocks])
        )
    return pages, articles


def extract_single_page(source: str) -> list[str]:
    return extract_article_blocks(*parse_page(source))


def extract_texts(pages, **options) -> list[str]:
    extracted_df = extract_main_text(pages, infer_wrappers(pages, **options))
    return [
        text
        for _, text in sorted(extracted_df.select("page.page_id", "text").collect())
    ]


def test_mismatches_generalize_to_slots_repetitions_and_optionals():
    wrapper, _ = parse_page("<h1>Shop</h1><p>Sale</p><dl><dt>a<dd>1</dl>")
    wrapper.absorb(
        parse_page("<h1>Shop</h1><dl><dt>b<dd>2<dt>c<dd>3</dl><ul><li>x<li>y</ul>")[0]
    )
    assert wrapper.pattern() == (
        "#page[h1[#text] p[#text]? dl[[dt[#text] dd[#text]]+] ul[li[#text]+]?]"
    )
    title, _, listing, _ = wrapper.children
    assert title.children[0].constants == {digest("Shop"): 2}
    assert {
        num_pages for term in listing.walk() for num_pages in term.constants.values()
    } == {1}


def test_infers_container_repetition_only_when_counts_differ():
    wrapper, same_page, longer_page = (
        parse_page("<div>a</div>" * count)[0] for count in (2, 2, 3)
    )
    wrapper.absorb(same_page)
    assert wrapper.pattern() == "#page[div>#text[#text] div>#text[#text]]"
    wrapper.absorb(longer_page)
    assert wrapper.pattern() == "#page[div>#text[#text]+]"


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a<b>b</b> c<br>d&nbsp;&amp;lt; &#x1F600;<p><i>e\n\tf ",
            ["ab c d &lt; 😀", "e f"],
        ),
        ("1 < 2 and 3 > 2", ["1 < 2 and 3 > 2"]),
        ("<P title='a > b'>x</P><script>1</p>2", ["x"]),
        ("<div>a<p>b</p>c<hr>d</div>", ["a", "b", "c", "d"]),
        (
            "<p>a<span hidden>b</span><svg><g>c</g></svg><svg/> d<button>e</p><p>f",
            ["a d", "f"],
        ),
        ("<div>" * 5000 + "deep<p>er", ["deep", "er"]),
        ("<p>cut <a href='x", ["cut"]),
        ("a<br>b<br> <br><br>c", ["a b", "c"]),
        ("<h1>a</h1><div><p>b</div><div><p>c</div>", ["a", "b", "c"]),
        ("a&#" + "9" * 5000 + ";b", ["a\ufffdb"]),
        (
            "".join(f"<div class={name}>{name}</div>" for name in "abcdef"),
            list("abcdef"),
        ),
        ("</div></p>", []),
    ],
    ids=range(12),
)
def test_parses_malformed_html_like_a_browser(source, blocks):
    assert extract_single_page(source) == blocks


@pytest.mark.parametrize("count", [30, 47, 60, 3000])
@pytest.mark.parametrize(
    "unclosed", ["<div>{}", "<div><p>{}</p>", "<article><p>{}</p>"]
)
def test_extracts_deeply_nested_article_without_boilerplate(unclosed, count):
    # The synthetic markup intentionally omits closing tags.
    paragraphs = [f"Paragraph {n} of the story." for n in range(count)]
    boilerplate = """<nav><ul><li>Home</ul></nav><aside><div>More</div></aside>
    <div id=comments><div><p>Well said.</div></div><div class=ad2>Buy</div><footer>End</footer>"""
    head = "".join(map(unclosed.format, paragraphs[:-1]))
    tail = unclosed.format(paragraphs[-1])
    assert extract_single_page(head + boilerplate + tail + boilerplate) == paragraphs


def test_deeply_nested_layout_container_is_not_treated_as_boilerplate():
    container = "<div class=with-sidebar><article><header><h1>Title</h1></header><p>Story</article>"
    source = "<div>" * 100 + container + "<div class=sidebar>Links" * 3000
    assert extract_single_page(source) == ["Title", "Story"]


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <ul> </ul> <h2> </h2> <td> <tr> <hr> <b> <svg> a b c".split()
TAG_SOUP = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=60).map("".join)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TAG_SOUP, min_size=2, max_size=4))
def test_alignment_matches_every_block_exactly_once(sources):
    wrapper, _ = parse_page(sources[0])
    for source in sources[1:-1]:
        wrapper.absorb(parse_page(source)[0])
    deserialized = wrapper.from_lists(wrapper.to_lists())
    page, blocks = parse_page(sources[-1])
    page.absorb(deserialized)
    assert sorted(n for term in page.walk() for n in term.blocks) == list(
        range(len(blocks))
    )
    assert deserialized.to_lists() == wrapper.to_lists()


def test_extracts_full_articles_without_boilerplate(spark):
    rows, articles = [], []
    for template, host, num_pages in [
        (SEMANTIC_TEMPLATE, "big.example", 150),
        (OPAQUE_CLASS_TEMPLATE, "plain.example", 30),
        (NUMBERED_CLASS_TEMPLATE, "numbered.example", 30),
        (CLASSLESS_TEMPLATE, "nameless.example", 30),
        (SEMANTIC_TEMPLATE, "single.example", 1),
    ]:
        pages, texts = make_site(template, host, num_pages)
        rows, articles = rows + pages, articles + texts
    long_text = [f"Line {n}." for n in range(30_000)]
    edge_cases = [
        (rows[0], articles[0]),
        ((None, None, rows[1][2]), articles[1]),
        ((7, "not a url", rows[2][2]), articles[2]),
        ((8, "https://big.example/null", None), ""),
        ((9, "https://big.example/empty", ""), ""),
        (
            (10, "https://BIG.example:80/long", "<p>".join(long_text)),
            "\n\n".join(long_text),
        ),
        *[((11, "https://copies.example/", rows[3][2]), articles[3])] * 4,
    ]
    rows, articles = rows + [row for row, _ in edge_cases], articles + [
        text for _, text in edge_cases
    ]
    pages = with_clashing_columns(table(spark, rows, PAGES_SCHEMA)).repartition(5)
    actual = (
        extract_main_text(pages, infer_wrappers(pages))
        .select("page.url", "text")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        zip((row[1] for row in rows), articles)
    )


def test_single_page_extraction_retains_template_text():
    pages, _ = make_site(OPAQUE_CLASS_TEMPLATE, "plain.example", 1)
    assert "All rights reserved." in extract_single_page(pages[0][2])


def test_wrappers_do_not_depend_on_partitioning(spark):
    pages = table(
        spark, make_site(SEMANTIC_TEMPLATE, "big.example", 80)[0], PAGES_SCHEMA
    )
    assert infer_wrappers(pages.coalesce(1)).collect() == (
        infer_wrappers(pages.repartition(6)).collect()
    )


def test_extracts_pages_that_exceed_wrapper_term_limit(spark):
    rows, articles = make_site(SEMANTIC_TEMPLATE, "big.example", 20)
    pages = table(spark, rows, PAGES_SCHEMA)
    actual = extract_main_text(pages, infer_wrappers(pages, max_terms=40)).collect()
    assert sorted(row.text for row in actual) == sorted(articles)


@pytest.mark.parametrize("max_terms", [10, 40])
def test_removes_template_text_with_low_term_limit(spark, max_terms):
    rows, articles = make_site(OPAQUE_CLASS_TEMPLATE, "plain.example", 60)
    assert (
        extract_texts(table(spark, rows, PAGES_SCHEMA), max_terms=max_terms) == articles
    )


def test_page_structures_over_term_limit_use_additional_wrappers(spark, no_broadcasts):
    rows, articles = make_site(
        OPAQUE_CLASS_TEMPLATE + "<nav class=n{number}>Back</nav>", "plain.example", 60
    )
    pages = table(spark, rows, PAGES_SCHEMA)
    max_terms = 40
    assert extract_texts(pages, max_terms=max_terms) == articles
    wrappers = infer_wrappers(pages.coalesce(1), max_terms).collect()
    assert len(wrappers) > 1
    assert sum(
        Term.from_lists(json.loads(row.wrapper)).pages for row in wrappers
    ) == len(rows)
    repartitioned_wrappers = infer_wrappers(pages.repartition(6), max_terms).collect()
    assert sorted(map(repr, repartitioned_wrappers)) == sorted(map(repr, wrappers))


@pytest.mark.parametrize("topics", [600, 1200])
def test_infers_large_template_from_all_pages(spark, topics):
    links = "".join(
        f"<div class=k{n}><a href=/{n}>Topic {n}</a></div>" for n in range(topics)
    )
    rows, articles = make_site(
        f"{OPAQUE_CLASS_TEMPLATE}<nav>{links}</nav>", "plain.example", 20
    )
    pages = table(spark, rows, PAGES_SCHEMA)
    (wrapper_row,) = infer_wrappers(pages).collect()
    assert Term.from_lists(json.loads(wrapper_row.wrapper)).pages == len(rows)
    assert extract_texts(pages) == articles


def test_counts_template_text_across_all_pages_of_a_host(spark):
    rng, rows, articles = random.Random(5), [], []
    for total, num_shared, is_template in [
        (30, 29, 1),
        (10, 8, 1),
        (10, 7, 0),
        (5, 5, 1),
        (4, 4, 0),
    ]:
        for index in range(total):
            story = generate_text(rng, 60)
            notice = (
                "All rights reserved."
                if index < num_shared
                else f"Rights sold to {index}."
            )
            # Each page is counted once, even though the notice appears twice.
            source = f"<div class=x><p>{notice}<p>{story}<p>{notice}</div>"
            rows.append(
                (len(rows), f"https://{num_shared}-of-{total}.example/{index}", source)
            )
            expected = (
                [story]
                if is_template and index < num_shared
                else [notice, story, notice]
            )
            articles.append("\n\n".join(" ".join(text.split()) for text in expected))
    assert extract_texts(table(spark, rows, PAGES_SCHEMA).repartition(3)) == articles


def test_empty_input_returns_empty_result(spark):
    pages = table(spark, [], PAGES_SCHEMA)
    assert extract_main_text(pages, infer_wrappers(pages)).collect() == []
