"""Parse HTML, including malformed markup, into well-nested block elements and text."""

import html
import re
import string
from collections import Counter
from collections.abc import Iterable

from marketloom.llm.wrappers import TEXT, Term, digest, collapse_repeats

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and words in class, id and role attributes, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer form header masthead menu nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe widget""".split()
)

# Elements that split text into blocks. All others are treated as inline.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
# Layout containers. A short run of them represents distinct fields rather than a list.
_CONTAINER_TAGS = frozenset("center div section table td tr".split())
_MIN_CONTAINER_REPEATS = 8
# Elements whose content is excluded from the extracted text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that a start tag implicitly closes, since their end tags may be omitted.
_PARAGRAPH_TAGS = HEADINGS | {"p"}
_IMPLICITLY_CLOSED_BY = {
    "li": _PARAGRAPH_TAGS | {"li"},
    "dt": _PARAGRAPH_TAGS | {"dt", "dd"},
    "dd": _PARAGRAPH_TAGS | {"dt", "dd"},
    "td": _BLOCK_TAGS - {"table", "tr"},
    "th": _BLOCK_TAGS - {"table", "tr"},
    "tr": _BLOCK_TAGS - {"table"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | [!?][^>]*+>?
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# No code point is this large, and Python raises an error on integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,}+;?")
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")

# Deeper elements still split blocks, but are flattened into their ancestor at this depth.
_MAX_DEPTH = 48
# Marker appended to the label of that ancestor.
FLATTENED = "#flattened"
# Landmarks distinguish boilerplate from the article, so they get a term at any depth. Beyond the
# nesting limit, additional landmarks become siblings.
_LANDMARKS = BOILERPLATE_TAGS | BOILERPLATE_WORDS | {"article", "h1", "main"}
_MAX_NESTED_LANDMARKS = 16


def strip_numeric_suffixes(words: Iterable[str]) -> set[str]:
    """Return the tag and words of a label with trailing digits removed."""
    return {word.rstrip(string.digits) for word in words}


def parse_page(source: str) -> tuple[Term, list[str]]:
    """Parse a page into the expression that matches it and its text blocks in document order."""
    parser = _PageParser()
    parts = _MARKUP.split(source)
    parser.text(parts[0])
    for slash, tag, attributes, text in zip(
        *(parts[n::5] for n in range(2, 6)), strict=True
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end("#page")
    return parser.root, parser.blocks


class _PageParser:
    """Tracks buffered text and the stack of open elements, each with its term (None if ignored)."""

    def __init__(self):
        self.root, self.blocks = Term("#page"), []
        self._open: list[tuple[str, Term | None]] = [("#page", self.root)]
        self._open_tags, self._open_terms = Counter(["#page"]), [self.root]
        self._pieces = []
        self._link_chars = 0
        self._line_start = None
        self._in_link, self._digests = False, set()

    def text(self, text: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(
                text := html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
            )
            self._link_chars += len(text) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._open[-1][1] is not None:
            self._end_block()
        while tag in _BLOCK_TAGS and self._open[-1][0] in _IMPLICITLY_CLOSED_BY.get(
            tag, _PARAGRAPH_TAGS
        ):
            self._close()
        parent = self._open[-1][1]
        if tag == "br" and parent is not None:
            self._break_line()
        elif tag in _VOID_TAGS or tag in _IGNORED_TAGS and attributes.endswith("/"):
            return
        elif parent is None or tag in _IGNORED_TAGS or _is_hidden(tag, attributes):
            self._push(tag, None)
        elif tag in _BLOCK_TAGS:
            self._push(
                tag,
                self._term_for(
                    _element_label(tag, attributes) if attributes else tag, parent
                ),
            )
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags.get(tag):
            while self._close() != tag:
                pass

    def _term_for(self, label: str, parent: Term) -> Term:
        if len(self._open) >= _MAX_DEPTH and not _is_landmark(label):
            if not parent.label.endswith(FLATTENED):
                parent.label += "." + FLATTENED
            return parent
        if len(self._open_terms) >= _MAX_DEPTH + _MAX_NESTED_LANDMARKS:
            parent = self._open_terms[_MAX_DEPTH + _MAX_NESTED_LANDMARKS - 1]
        parent.children.append(term := Term(label))
        self._open_terms.append(term)
        return term

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and a blank line as the end of the block."""
        if (
            self._line_start is not None
            and not "".join(self._pieces[self._line_start :]).strip()
        ):
            self._end_block()
        self._line_start = len(self._pieces)
        self._pieces.append(" ")

    def _push(self, tag: str, term: Term | None) -> None:
        self._open.append((tag, term))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag, term = self._open[-1]
        if term is not None:
            self._end_block()
            self._in_link = False
            if term is self.root or term is not self._open[-2][1]:
                self._open_terms.pop()
                # Drop elements without text, since they don't help locate the content.
                non_empty = [
                    child for child in term.children if child.children or child.blocks
                ]
                term.children = collapse_repeats(non_empty, _min_repeats)
                if non_empty and term.label in _CONTAINER_TAGS:
                    # Identify an anonymous container by the label of its first child.
                    term.label += ">" + non_empty[0].label
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and (block := " ".join("".join(self._pieces).split())):
            # Count each distinct text only once per page.
            constants = (
                {}
                if (block_digest := digest(block)) in self._digests
                else {block_digest: 1}
            )
            self._digests.add(block_digest)
            text_term = Term(TEXT, constants=constants, blocks=[len(self.blocks)])
            text_term.chars, text_term.link_chars = len(block), min(
                self._link_chars, len(block)
            )
            self._open[-1][1].children.append(text_term)
            self.blocks.append(block)
        self._pieces, self._link_chars, self._line_start = [], 0, None


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attributes)}


def _is_hidden(tag: str, raw_attributes: str) -> bool:
    # Some pages hide their entire body until a script runs, so treat html and body as visible.
    if (
        tag in ("html", "body")
        or "hidden" not in raw_attributes
        and "none" not in raw_attributes
    ):
        return False
    attributes = _parse_attributes(raw_attributes)
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _element_label(tag: str, raw_attributes: str) -> str:
    """Build a label from the tag and its class, role and id words, dropping page-specific numbers."""
    attributes = _parse_attributes(raw_attributes)
    names = [attributes.get(name, "") for name in ("class", "role")]
    names.append(re.sub("[0-9]+", "", attributes.get("id", "")))
    words = {
        word.lower()
        for word in _NAME_PART.findall(" ".join(names))
        if not word.isdigit()
    }
    return ".".join([tag, *sorted(words)])


def _is_landmark(label: str) -> bool:
    tag, *words = label.split(".")
    return not _LANDMARKS.isdisjoint({tag, *strip_numeric_suffixes(words)})


def _min_repeats(label: str) -> int:
    return (
        _MIN_CONTAINER_REPEATS
        if label.partition(">")[0].partition(".")[0] in _CONTAINER_TAGS
        else 2
    )
