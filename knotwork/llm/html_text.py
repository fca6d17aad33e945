"""Extract the main text of HTML pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (WWW 2010). Per-line text-to-tag ratios
are smoothed with a Gaussian kernel and split into two clusters by a threshold that selects the content lines.
The densest region is then expanded to its enclosing element to recover the article's headings and short
paragraphs. Text in links and in elements marked as boilerplate is treated as markup.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from knotwork.llm.html_layout import Layout
from knotwork.llm.html_lines import Element, Page
from knotwork.llm.tasks import map_blocks

SIGMA = 1.0
# Weights for text outside the article or main element, and outside the title's block, if the page has them.
_UNMARKED_WEIGHT, _UNTITLED_WEIGHT = 0.05, 0.15
# A sibling with no class needs at least this fraction of the densest container's content to continue the article.
_CONTINUATION_SHARE = 0.5


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalising the kernel at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(ratios, kernel) / np.convolve(np.ones(len(ratios)), kernel))[
        radius:-radius
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the two-way split that minimises within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    n_lower = np.arange(1, len(sorted_values))
    deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[1 + np.argmax(deviation**2 / (n_lower * n_lower[::-1]))]


def _weighted_text(layout: Layout) -> np.ndarray:
    """Return each line's weighted character count, excluding links and boilerplate."""
    chars = layout.plain_chars * layout.usable.astype(float)
    semantic_blocks = [
        block for block in layout.page.blocks if block.tag in ("article", "main")
    ]
    for blocks, weight in (
        (semantic_blocks, _UNMARKED_WEIGHT),
        (layout.titled_blocks(), _UNTITLED_WEIGHT),
    ):
        if chars[inside := layout.within(blocks)].any():
            chars[~inside] *= weight
    return chars


def _find_article_region(layout: Layout, content_chars: np.ndarray) -> np.ndarray:
    """Return a mask of the article's lines: the container with the most content and the siblings that continue it."""
    containers = layout.containers()
    weights = Counter()
    for container, chars in zip(containers, content_chars.tolist(), strict=True):
        weights[container] += chars
    best = max(weights, key=weights.get)
    if articles := [block for block in best.outwards() if block.tag == "article"]:
        return layout.usable & layout.within(articles[:1])

    def is_continuation(block: Element) -> bool:
        is_matching_sibling = (block.parent, block.tag, block.classes) == (
            best.parent,
            best.tag,
            best.classes,
        )
        has_semantic_hint = bool(block.classes) or block.tag == "section"
        return is_matching_sibling and (
            has_semantic_hint or weights[block] >= _CONTINUATION_SHARE * weights[best]
        )

    region = layout.usable & layout.within(filter(is_continuation, layout.page.blocks))
    if layout.title is not None:
        intro = slice(layout.title, np.argmax(region))
        region[intro] = (layout.usable & layout.is_prose)[intro]
    # If most of the content is in prose blocks, treat leading and trailing non-prose lines as notices and trim them.
    if (
        2 * content_chars[region & layout.is_prose & ~layout.is_heading].sum()
        > content_chars[region].sum()
    ):
        is_cell = [line.block.tag == "td" for line in layout.lines]
        first, last = np.flatnonzero(region & (layout.is_prose | is_cell))[[0, -1]]
        region[:first] = region[last + 1 :] = False
    return region


def main_text(page: Page, sigma: float = SIGMA) -> str:
    """Return the article's lines joined with newlines."""
    if not page.lines or not (chars := _weighted_text(layout := Layout(page))).any():
        return ""
    ratios = smooth(chars / [max(line.n_tags, 1) for line in page.lines], sigma)
    is_content = ratios >= cluster_threshold(ratios[chars > 0])
    return "\n".join(
        page.lines[index].text
        for index in np.flatnonzero(_find_article_region(layout, chars * is_content))
    )


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Return `page_id`, `url`, `text` and `declared_language` for every row of `pages`, without a shuffle.

    `text` contains the article's blocks in document order, one per line, with character references decoded and
    whitespace collapsed; `<br>` also ends a line. It is empty if `html` is null, empty or has no article.
    Malformed markup is parsed on a best-effort basis. Rows are processed independently, so null and duplicate ids
    pass through. Other columns are ignored, and empty input produces no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> Iterator[list]:
        parsed = (
            Page(html.decode(errors="replace")) for html in batch["html"].to_pylist()
        )
        texts, languages = zip(
            *((main_text(page, sigma), page.language) for page in parsed), strict=True
        )
        yield [batch["page_id"], batch["url"], list(texts), list(languages)]

    df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS html",
    )
    return map_blocks(
        df,
        extract_batch,
        "page_id long, url string, text string, declared_language string",
        "html",
    )
