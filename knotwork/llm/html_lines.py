"""Parse a page into a sequence of text lines using the standard library's event-based HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block tags that structure body text, as opposed to page layout containers.
PROSE_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCKS = (
    PROSE_BLOCKS
    | _BOILERPLATE_TAGS
    | frozenset("article body center div fieldset html main section td".split())
)
_BREAKS = frozenset(["br", "hr"])
_VOID_TAGS = _BREAKS | frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus foot footer gdpr login masthead menu menubar modal nav navbar navigation "
    "newsletter notice overlay pager pagination popup promo recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article entry post story".split())
# Classes such as "has-sidebar" or "tag-cookies" describe the page, not the element they are set on.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element spanning lines `first` to `end` (exclusive). `parent` is its enclosing block."""

    tag: str
    classes: str
    parent: Element | None
    first: int
    end: int = 0
    is_furniture: bool = False
    is_hidden: bool = False
    is_link: bool = False
    in_content: bool = False
    has_blocks: bool = False

    def outwards(self) -> Iterator[Element]:
        """Yield this element and its ancestor blocks, innermost first."""
        element = self
        while element is not None:
            yield element
            element = element.parent


@dataclass(slots=True)
class Line:
    """The text between two block boundaries. `n_tags` counts the tags seen since the previous line ended."""

    text: str
    n_tags: int
    link_chars: int
    block: Element


@lru_cache(maxsize=4096)
def _name_words(*attribute_values: str | None) -> frozenset[str]:
    names = " ".join(filter(None, attribute_values)).split()
    split_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    return frozenset(
        word
        for words in split_names
        if _MODIFIER_WORDS.isdisjoint(words)
        for word in words
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    is_hidden_by_style = (
        "style" in attributes
        and _HIDING_STYLE.search(attributes["style"] or "") is not None
    )
    return (
        is_hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class Page(HTMLParser):
    """A parsed page with its visible `lines` and its `blocks` in document order. Accepts any string as HTML."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self._block = Element("html", "", None, 0)
        self.lines: list[Line] = []
        self.blocks = [self._block]
        self.title = ""
        self.language: str | None = None
        self._open = [self._block]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._n_tags = self._link_chars = 0
        self.feed(html.removeprefix("\ufeff"))
        self.close()
        while self._open:
            self._close_last()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do; the base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        self._note_language(tag, attributes)
        if (tag in _BLOCKS or tag in _BREAKS) and not self._in_invisible():
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
                self._close_last()
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._open_element(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        while self._open_tags[tag] and self._close_last().tag != tag:
            pass

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if parent.tag == "title":
            self.title = self.title or " ".join(data.split())
        elif not parent.is_hidden:
            self._parts.append(data)
            if parent.is_link:
                self._link_chars += len(" ".join(data.split()))

    def _in_invisible(self) -> bool:
        return self._open[-1].is_hidden and not self._block.is_hidden

    def _note_language(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag == "html":
            self.language = (
                self.language or attributes.get("lang") or attributes.get("xml:lang")
            )
        elif (
            tag == "meta"
            and (attributes.get("http-equiv") or "").lower() == "content-language"
        ):
            self.language = self.language or attributes.get("content")

    def _is_furniture(
        self, tag: str, name_words: frozenset[str], in_content: bool
    ) -> bool:
        """Check for boilerplate. In-article headers hold the title and are kept; nested articles count as comments."""
        if tag in ("html", "body", "main"):
            return False
        is_site_header = (tag == "header" or "header" in name_words) and not in_content
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS and tag != "header"
        ) or not _BOILERPLATE_WORDS.isdisjoint(name_words)
        return (
            is_site_header
            or is_boilerplate
            or (tag == "article" and self._open_tags["article"] > 0)
        )

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        element = Element(
            tag, attributes.get("class") or "", self._block, len(self.lines)
        )
        name_words = _name_words(
            element.classes, attributes.get("id"), attributes.get("role")
        )
        element.in_content = (
            parent.in_content
            or tag in ("article", "main")
            or bool(_CONTENT_WORDS & name_words)
        )
        element.is_furniture = self._is_furniture(tag, name_words, element.in_content)
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        is_inline_boilerplate = element.is_furniture and tag not in _BLOCKS
        element.is_hidden = (
            parent.is_hidden
            or tag in _INVISIBLE_TAGS
            or is_inline_boilerplate
            or _is_hidden(attributes)
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCKS and not parent.is_hidden:
            self._block.has_blocks = True
            self._block = element
            self.blocks.append(element)

    def _close_last(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._block:
            self._end_line()
            element.end, self._block = len(self.lines), element.parent
        return element

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                Line(text, self._n_tags, min(self._link_chars, len(text)), self._block)
            )
            self._n_tags = 0
        self._parts, self._link_chars = [], 0
