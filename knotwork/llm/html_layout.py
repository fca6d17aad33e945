"""Page layout analysis: detect boilerplate lines, find the title and group lines by container."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from knotwork.llm.html_lines import HEADINGS, PROSE_BLOCKS, Element, Page

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'? )?comments?|responses|replies|leave a reply|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
# Lines up to this length that are not sentences are treated as labels, such as names or dates.
_LABEL_CHARS = 60


class Layout:
    """Per-line feature arrays for a non-empty page. The `usable` mask excludes boilerplate and menus."""

    def __init__(self, page: Page):
        self.page, self.lines = page, page.lines
        chars, link_chars = np.array(
            [(len(line.text), line.link_chars) for line in page.lines]
        ).T
        self.plain_chars = chars - link_chars
        self.is_link = link_chars > 0.8 * chars
        self.is_heading = np.array([line.block.tag in HEADINGS for line in page.lines])
        self.is_prose = np.array(
            [line.block.tag in PROSE_BLOCKS for line in page.lines]
        )
        is_sentence = np.array([line.text[-1] in ".!?" for line in page.lines])
        self._is_label = ~self.is_heading & (
            self.is_link | ((chars <= _LABEL_CHARS) & ~is_sentence)
        )
        self.usable = (
            ~self.within([*self._furniture(), *self._signed_posts()])
            & ~self._under_comment_headings()
        )
        self.usable &= ~self._menus()
        self.title = self._title()

    def within(self, elements: Iterable[Element]) -> np.ndarray:
        """Return a mask of the lines contained in any of the elements."""
        deltas = [0] * (len(self.lines) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return np.cumsum(deltas[:-1]) > 0

    def containers(self) -> list[Element]:
        """Return each line's nearest layout container, skipping prose blocks such as paragraphs, lists and tables."""
        containers = {}
        for block in self.page.blocks:
            is_paragraph = (
                not block.has_blocks
                and block.end - block.first == 1
                and block.tag != "article"
            )
            is_prose = block.parent is not None and (
                is_paragraph or block.tag in PROSE_BLOCKS
            )
            containers[block] = containers[block.parent] if is_prose else block
        return [containers[line.block] for line in self.lines]

    def titled_blocks(self) -> list[Element]:
        """Return a list with the smallest block containing both the title and body text, or an empty list."""
        if self.title is None:
            return []
        cum_body_lines = np.cumsum(
            [0, *(self.usable & ~self.is_heading & ~self._is_label)]
        )
        ancestors = self.lines[self.title].block.outwards()
        return [
            block
            for block in ancestors
            if cum_body_lines[block.end] > cum_body_lines[block.first]
        ][:1]

    def _furniture(self) -> Iterator[Element]:
        """Yield blocks flagged as boilerplate, except wrappers containing an `h1` and most of the text."""
        cum_chars = np.cumsum([0, *self.plain_chars])
        cum_titles = np.cumsum([0, *(line.block.tag == "h1" for line in self.lines)])
        for block in self.page.blocks:
            if block.is_furniture and not (
                block.tag in ("article", "div", "form", "section")
                and cum_titles[block.end] > cum_titles[block.first]
                and 2 * (cum_chars[block.end] - cum_chars[block.first]) > cum_chars[-1]
            ):
                yield block

    def _signed_posts(self) -> Iterator[Element]:
        """Find user comments: similar sibling blocks after a heading, each with a byline followed by text."""
        sibling_groups = defaultdict(list)
        heading_seen = np.logical_or.accumulate(self.is_heading)
        for block in self.page.blocks:
            if (
                block.tag in ("article", "div")
                and block.end > block.first
                and heading_seen[block.end - 1]
            ):
                sibling_groups[block.parent, block.tag, block.classes].append(block)

        def is_comment(block: Element) -> bool:
            span = slice(block.first, block.end)
            return (
                self._is_label[block.first]
                and not self._is_label[span].all()
                and not self.is_heading[span].any()
            )

        return (
            post
            for posts in sibling_groups.values()
            if len(posts) > 1 and all(map(is_comment, posts))
            for post in posts
        )

    def _under_comment_headings(self) -> np.ndarray:
        in_comments = np.zeros(len(self.lines), bool)
        for index in np.flatnonzero(self.is_heading):
            if (
                heading := self.lines[index]
            ).block.tag != "h1" and _COMMENTS_HEADING.fullmatch(heading.text):
                in_comments[index : heading.block.parent.end] = True
        return in_comments

    def _menus(self) -> np.ndarray:
        """Return a mask of navigation links: those outside prose blocks or in consecutive list entries."""
        is_entry = (
            self.is_link
            & self.usable
            & ~self.is_heading
            & [line.block.tag != "p" for line in self.lines]
        )
        return is_entry & (
            ~self.is_prose | (np.convolve(is_entry, [1, 0, 1])[1:-1] > 0)
        )

    def _title(self) -> int | None:
        """Return the line index of the longest heading found in the page title, falling back to the first `h1`."""
        headings = np.flatnonzero(self.is_heading & self.usable).tolist()
        title_matches = [
            index for index in headings if self.lines[index].text in self.page.title
        ]
        first_h1 = next(
            (index for index in headings if self.lines[index].block.tag == "h1"), None
        )
        return max(
            title_matches,
            key=lambda index: len(self.lines[index].text),
            default=first_h1,
        )
