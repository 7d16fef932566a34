"""Extract the text lines of an HTML page, excluding content that its markup identifies as boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import chain
from typing import NamedTuple

# Inline elements do not break a line, void elements have no content, and prose elements hold body text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark nobr picture "
    "q rp rt ruby s samp script select small source span strike strong style sub sup svg time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)

# Elements whose content is not rendered as page text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Elements, ARIA roles, and class or id keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright foot footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar signup social sponsor sponsored subscribe topbar widget".split()
)

# Maps a start tag to the open elements it implicitly closes (optional end tags). Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# The class or id of these elements describes the page or repeats a title, so it is not a boilerplate signal.
_KEYWORD_EXEMPT_TAGS = HEADING_TAGS | {"html", "body"}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKED_SECTION_PATTERN = re.compile(r"<!\[+")
_LONG_CHARREF_PATTERN = re.compile("&#0*([0-9]{8})[0-9]*")


class Line(NamedTuple):
    """One block of text. It is `protected` if the markup identifies it as article body text."""

    text: str
    protected: bool


def extract_text_lines(html: str) -> list[Line]:
    """Return candidate main text blocks in page order, with character references decoded and whitespace collapsed.

    Blocks come from the first non-empty scope among: the `article` containing the title, all articles, `main`, and
    the whole page. Outside an article, link-only blocks are treated as navigation and dropped.
    """
    page = _Page()
    # The parser raises on unknown marked sections and on numeric character references with thousands of digits.
    page.feed(
        _LONG_CHARREF_PATTERN.sub(r"&#\1", _MARKED_SECTION_PATTERN.sub("<!", html))
    )
    page.close()
    content_element = page.settle_suspects()
    blocks = page.blocks()

    article_blocks = [block for block in blocks if block.element.article]
    main_article_blocks = [
        block
        for block in article_blocks
        if content_element and block.element.article is content_element.article
    ]
    if selected := set(main_article_blocks or article_blocks):
        blocks = [
            block
            for block in blocks
            if block in selected or block.is_title and block.element.in_main
        ]
    else:
        blocks = [block for block in blocks if block.element.in_main] or blocks
        blocks = [block for block in blocks if block.is_title or not block.only_links]
    return [
        Line(block.text, block.element.is_marked and block.element.block in PROSE_TAGS)
        for block in blocks
    ]


@dataclass(eq=False)
class _Element:
    """An element and its inherited state. A `suspect` is treated as boilerplate unless it holds the main content."""

    tag: str
    parent: _Element | None
    block: str = ""
    excluded: bool = False
    suspect: bool = False
    article: _Element | None = None
    in_main: bool = False
    in_link: bool = False

    @property
    def is_marked(self) -> bool:
        return self.in_main or self.article is not None

    def child(self, tag: str, attributes: dict[str, str]) -> _Element:
        role = attributes.get("role", "").lower()
        is_hidden = (
            tag in NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        class_and_id = (
            ""
            if tag in _KEYWORD_EXEMPT_TAGS
            else f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(class_and_id)}
        is_article = "article" in (tag, role)
        is_page_header = (tag == "header" or "header" in words) and not self.is_marked
        is_reader_comment = is_article and self.article is not None
        child = _Element(
            tag,
            self,
            block=(
                self.block
                if tag in INLINE_TAGS and tag not in NON_CONTENT_TAGS
                else tag
            ),
            excluded=self.excluded
            or is_hidden
            or tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES,
            suspect=tag == "form"
            or is_page_header
            or is_reader_comment
            or not words.isdisjoint(BOILERPLATE_KEYWORDS),
            in_main=self.in_main or "main" in (tag, role),
            in_link=self.in_link or tag == "a" and "href" in attributes,
        )
        child.article = child if is_article else self.article
        return child


@dataclass(eq=False)
class _Block:
    text: str
    element: _Element
    only_links: bool

    @property
    def is_title(self) -> bool:
        return self.element.block == "h1"


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._elements = [_Element("", None)]
        self._current = self._elements[0]
        self._open: Counter[str] = Counter()
        self._blocks: list[list[tuple[str, _Element]]] = [[]]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            while self._current.block in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._current.block)
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._current = self._current.child(
                tag, {name: value or "" for name, value in attrs}
            )
            self._elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # A misnested formatting end tag must not close blocks that were opened after its start tag.
        while self._open[tag] and (
            tag not in INLINE_TAGS
            or self._current.tag in INLINE_TAGS
            or tag in NON_CONTENT_TAGS
            or tag == "a"
        ):
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break
        if tag not in INLINE_TAGS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._current.excluded:
            self._blocks[-1].append((data, self._current))

    def _end_block(self) -> None:
        if not self._current.excluded:
            self._blocks.append([])

    def settle_suspects(self) -> _Element | None:
        """Exclude suspected boilerplate and return the element that locates the main content, if any.

        That element and its ancestors, such as a `has-sidebar` wrapper, are kept even if they look like boilerplate.
        """
        visible_elements = [
            element for element in self._elements if not element.excluded
        ]
        titles = [element for element in visible_elements if element.tag == "h1"]
        ranked_candidates = chain(
            (title for title in titles if title.is_marked),
            (element for element in visible_elements if element.in_main),
            (title for title in reversed(titles) if not title.parent.suspect),
            (element for element in visible_elements if element.article),
            reversed(titles),
        )
        ancestor = content_element = next(ranked_candidates, None)
        while ancestor:
            ancestor.suspect, ancestor = False, ancestor.parent
        for element in self._elements[1:]:
            element.excluded |= element.parent.excluded or element.suspect
        return content_element

    def blocks(self) -> list[_Block]:
        text_blocks = []
        for parts in self._blocks:
            visible_parts = [
                (data, element) for data, element in parts if not element.excluded
            ]
            if text_elements := [
                element for data, element in visible_parts if data.strip()
            ]:
                text = " ".join("".join(data for data, _ in visible_parts).split())
                text_blocks.append(
                    _Block(
                        text,
                        text_elements[0],
                        all(element.in_link for element in text_elements),
                    )
                )
        return text_blocks
