"""Parse HTML into text blocks with the shallow features that distinguish main content from boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())

# Tokens that identify page sections in class, id and role attributes.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer footer gdpr legal masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe widget".split()
)
ARTICLE_NAMES = frozenset("article articlebody entry post story".split())
MAIN_NAMES = frozenset("content main".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" describe the layout around an element, not the element.
_LAYOUT_CLASS_PATTERN = re.compile(
    r"\S*(?<![a-z])(?:has|with|no|and|tag|category)[-_]\S+"
)

FURNITURE, OUTSIDE_ARTICLE, UNMARKED, ARTICLE = range(4)


class Block(NamedTuple):
    """A run of text between block-level tags.

    The page's core is its longest block of non-link text. ``beside_core`` flags blocks with the same parent container.
    ``region`` classifies a block by its markup, from ``FURNITURE`` (boilerplate) to ``ARTICLE`` (the core's section).
    """

    text: str
    words: int
    link_density: float
    previous_words: int
    previous_link_density: float
    next_words: int
    next_link_density: float
    heading: int
    beside_core: int
    region: int


FEATURES = Block._fields[1:]


class _Element(NamedTuple):
    """An open element and its inherited state. ``focus`` is 2 within an article and 1 within the page's main section.

    ``furniture`` holds the ids of the two outermost enclosing elements whose tag or name marks them as boilerplate.
    """

    tag: str = ""
    container: int = 0
    unseen: bool = False
    link: bool = False
    heading: bool = False
    header: bool = False
    furniture: tuple[int, ...] = ()
    focus: int = 0

    def open(
        self, tag: str, attributes: dict[str, str | None], element_id: int
    ) -> "_Element":
        names, hidden = {tag}, False
        if attributes and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            names.update(
                name.lower()
                for name in _NAME_TOKEN_PATTERN.findall(
                    _LAYOUT_CLASS_PATTERN.sub("", attribute_text)
                )
            )
            hidden = "hidden" in attributes or "display:none" in (
                attributes.get("style") or ""
            ).replace(" ", "")
        is_text_tag = (
            tag in INLINE_TAGS or tag in IMPLICITLY_CLOSED_TAGS or tag in HEADING_TAGS
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or not names.isdisjoint(
            BOILERPLATE_NAMES
        )
        return _Element(
            tag,
            (
                self.container
                if is_text_tag or tag in ("blockquote", "ol", "pre", "ul")
                else element_id
            ),
            self.unseen or hidden or tag in INVISIBLE_TAGS,
            self.link or tag == "a" and "href" in attributes,
            tag in HEADING_TAGS or self.heading and tag in INLINE_TAGS,
            self.header or "header" in names,
            (
                ()
                if tag == "main"
                else (
                    (*self.furniture, element_id)[:2]
                    if is_boilerplate
                    else self.furniture
                )
            ),
            max(
                self.focus,
                2 if names & ARTICLE_NAMES else 1 if names & MAIN_NAMES else 0,
            ),
        )

    def region(self, core: "_Element") -> int:
        """Classify the element's page region. Within a header, only the article's headline counts as article text."""
        if self.furniture:
            return FURNITURE
        if self.focus < core.focus or self.header and not (self.heading and self.focus):
            return OUTSIDE_ARTICLE
        return ARTICLE if core.focus else UNMARKED


@dataclass
class _TextRun:
    """A block being parsed. ``element`` is the enclosing element most likely to be main content."""

    element: _Element
    parts: list[str] = field(default_factory=list)
    linked_chars: int = 0
    after_break: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.runs: list[_TextRun] = []
        self._run: _TextRun | None = None
        self._open = [_Element()]
        self._open_tags = Counter()
        self._opened = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and self._run and not self._run.after_break:
            self._run.parts.append(" ")
            self._run.after_break = True
            return
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        self._end_run_at(tag)
        if tag not in VOID_TAGS:
            self._opened += 1
            self._open.append(self._open[-1].open(tag, dict(attrs), self._opened))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID_TAGS:
            self._end_run_at(tag)
        target_open_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_open_count >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        is_blank = not data.strip()
        if element.unseen or is_blank and not self._run:
            return
        if not self._run:
            self._run = _TextRun(element)
            self.runs.append(self._run)
        self._run.parts.append(data)
        if not is_blank:
            self._run.after_break = False
            self._run.linked_chars += len(data.strip()) if element.link else 0
            self._run.element = (
                element if self._run.element.furniture else self._run.element
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class can raise an error here."""
        return self.parse_bogus_comment(i, report)

    def _end_run_at(self, tag: str) -> None:
        if not (tag in INLINE_TAGS or tag in INVISIBLE_TAGS or self._open[-1].unseen):
            self._run = None


def _unmark_page_wrappers(elements: list[_Element]) -> list[_Element]:
    """Clear the boilerplate marker of an element, such as a form, that wraps the whole page including the article."""
    if len({element.furniture[:1] for element in elements}) == 1 and any(
        element.focus for element in elements
    ):
        return [
            element._replace(furniture=element.furniture[1:]) for element in elements
        ]
    return elements


def _find_core_element(
    elements: list[_Element], non_link_word_counts: list[float]
) -> _Element:
    """Return the longest block's element at the highest ``focus`` level with at least 20% of the non-link words."""
    for focus in (2, 1, 0):
        candidates = [
            (count, element)
            for count, element in zip(non_link_word_counts, elements)
            if element.focus >= focus
        ]
        if candidates and 5 * sum(count for count, _ in candidates) >= sum(
            non_link_word_counts
        ):
            return max(candidates)[1]


def text_blocks(html: str) -> list[Block]:
    """Return the page's visible blocks in order, with character references decoded and whitespace collapsed.

    One ``<br>`` counts as whitespace, and two in a row end a block. Markup need not be well formed.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    runs = parser.runs
    texts = [" ".join("".join(run.parts).split()) for run in runs]
    # Count at least one word per 12 characters to handle languages written without spaces.
    word_counts = [0, *(max(text.count(" ") + 1, len(text) // 12) for text in texts), 0]
    link_densities = [
        0.0,
        *(min(run.linked_chars / len(text), 1.0) for run, text in zip(runs, texts)),
        0.0,
    ]

    elements = _unmark_page_wrappers([run.element for run in runs])
    non_link_word_counts = [
        0 if element.furniture else word_counts[i] * (1 - link_densities[i])
        for i, element in enumerate(elements, 1)
    ]
    core = _find_core_element(elements, non_link_word_counts) if runs else None
    return [
        Block(
            text,
            *(
                word_counts[i],
                link_densities[i],
                word_counts[i - 1],
                link_densities[i - 1],
                word_counts[i + 1],
                link_densities[i + 1],
            ),
            *(
                int(element.heading),
                int(element.container == core.container),
                element.region(core),
            ),
        )
        for i, (text, element) in enumerate(zip(texts, elements), 1)
    ]
