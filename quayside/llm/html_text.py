"""Extract the main text of web pages using their line-block distribution. Map-only, with no shuffle.

Stripping the markup leaves one line per block, with blank lines where the layout changes. Text density is the sum
of text lengths over a sliding window of lines; links and boilerplate markers only lower a line's weight. The page
is split into regions wherever the density drops to zero. The highest-scoring region determines the article's location
and layout. The article spans the first through last matching regions, excluding embedded boilerplate and adverts.
"""

from __future__ import annotations

import math
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.blocks import block_udf, items, to_utf8_bytes, with_computed_column
from quayside.llm.html_lines import (
    HEADING_TAGS,
    ITEM_TAGS,
    PROSE_TAGS,
    ElementSpan,
    Line,
    LineReader,
)

WINDOW_LINES = 3
MIN_PEAK_RATIO = 0.4
MIN_MENU_ITEMS = 3
# Weight multipliers for text inside an article or main element, and for regions with a headline.
CONTENT_FACTOR = 3
HEADLINE_FACTORS = {"h1": 6, "h2": 2}
# A page has no article if its best region is suspected boilerplate with a total weight below this threshold.
MIN_SUSPECTED_WEIGHT = 30


class TextRegion(NamedTuple):
    """The nonzero-weight lines between two zero-density windows, their weights, and the peak density (`height`)."""

    lines: tuple[Line, ...]
    weights: tuple[float, ...]
    height: float

    def peak(self) -> Line:
        return self.lines[self.weights.index(max(self.weights))]

    def headline(self) -> Line | None:
        peak = self.peak()
        leading_lines = (
            line
            for line in self.lines
            if line.number < peak.number and not _is_boilerplate(line, peak)
        )
        return next(
            (line for line in leading_lines if line.element.block in HEADLINE_FACTORS),
            None,
        )

    def greatness(self) -> tuple[bool, float]:
        """Return the ranking key: an h1 headline marked up as content takes priority, then headline-boosted weight."""
        if (headline := self.headline()) is None:
            return False, sum(self.weights)
        has_content_h1 = (
            headline.element.block == "h1"
            and headline.element.is_content
            and not headline.element.furniture
        )
        return (
            has_content_h1,
            sum(self.weights) * HEADLINE_FACTORS[headline.element.block],
        )


def compute_line_weights(lines: list[Line]) -> list[float]:
    """Return each line's non-link length scaled by its element's weight factor. Menus, link bars and labels get zero."""

    def compute_weight(line: Line) -> float:
        is_link_bar = (
            3 * line.length <= len(line.text)
            and line.element.block not in PROSE_TAGS | ITEM_TAGS
        )
        is_label = line.stands_apart and line.text.isalnum() and line.text.isascii()
        weight_factor = line.element.trust * (
            CONTENT_FACTOR if line.element.is_content else 1
        )
        return 0.0 if is_link_bar or is_label else max(1, line.length) * weight_factor

    def may_be_menu_item(line: Line) -> bool:
        is_in_closed_article = (
            line.element.container.tag == "article"
            and line.element.container.end < math.inf
        )
        return (
            line.length <= 0
            and line.element.block not in PROSE_TAGS
            and not is_in_closed_article
        )

    weights = []
    for may_be_menu, run in groupby(lines, may_be_menu_item):
        run_weights = list(map(compute_weight, run))
        weights += (
            [0.0] * len(run_weights)
            if may_be_menu and len(run_weights) >= MIN_MENU_ITEMS
            else run_weights
        )
    return weights


def _is_contiguous(line: Line, next_line: Line) -> bool:
    """Return whether two lines have no layout gap: in one container, after a heading, or in matching wrappers."""
    container = line.box
    next_container = next_line.box
    next_block = next_line.element.block
    if container is next_container:
        return True
    if (
        next_block == "h1"
        or next_block in HEADING_TAGS
        and next_line.element.is_content
        and not line.element.is_content
    ):
        return False
    are_wrappers = (
        container.shape == next_container.shape
        and max(container.n_paragraphs, next_container.n_paragraphs) <= 1
    )
    return are_wrappers or line.element.block in HEADING_TAGS


def find_text_regions(lines: list[Line], window_lines: int) -> list[TextRegion]:
    """Return regions of nonzero text density in page order. Each layout gap is padded with a window of blank lines."""
    padding, padded_lines = [(None, 0.0)] * window_lines, []
    for previous, line, weight in zip(
        [None, *lines], lines, compute_line_weights(lines)
    ):
        padded_lines += (
            [(line, weight)]
            if previous and _is_contiguous(previous, line)
            else [*padding, (line, weight)]
        )
    weights = [weight for _, weight in padded_lines + padding]
    densities = list(
        map(sum, zip(*(weights[offset:] for offset in range(window_lines))))
    )
    boundaries = (index for index, density in enumerate(densities) if not density)
    spans = (
        slice(start, end) for start, end in pairwise(boundaries) if end > start + 1
    )
    return [
        TextRegion(
            *zip(*(entry for entry in padded_lines[span] if entry[1])),
            max(densities[span]),
        )
        for span in spans
    ]


def _is_boilerplate(line: Line, peak: Line) -> bool:
    """Return whether a line is boilerplate, exempting elements that contain the peak line or are its container's header."""
    if (boilerplate := line.element.furniture) is None or boilerplate.holds(peak):
        return False
    return (
        boilerplate.tag != "header"
        or boilerplate.parent is not peak.box
        or peak.box.is_whole_page()
    )


def _is_likely_advert(
    line: Line, previous: Line | None, peak: Line, article_span: ElementSpan
) -> bool:
    """Return whether a line looks like an advert: a standalone link, or a paragraph wrapped unlike the article body.

    Lead paragraphs after a heading and text marked up as content are exempt from the wrapper check.
    """
    block = line.element.block
    is_lead = previous is not None and previous.element.block in HEADING_TAGS
    if line.length <= 0 and line is not peak and (line.stands_apart or block == "div"):
        return True
    if (
        not line.stands_apart
        or peak.element.block != "p"
        or line.element.is_content
        or is_lead
    ):
        return False
    is_part_of_body = (
        line.box.shape == peak.box.shape
        and article_span.holds(line)
        and not article_span.is_whole_page()
    )
    return block == "div" or peak.box.n_paragraphs > 1 and not is_part_of_body


def _is_article_continuation(
    region: TextRegion, peak: Line, article_span: ElementSpan, min_density: float
) -> bool:
    """Return whether a region continues the article, either inside its container or as dense text with a similar layout."""

    def continues_article(line: Line) -> bool:
        container = line.box
        is_whole_page = article_span.is_whole_page()
        if container is peak.box or container is article_span:
            return True
        if container.shape != peak.box.shape:
            return (
                peak.box.holds(line)
                and not is_whole_page
                and container.tag != "article"
            )
        has_similar_layout = (container.n_paragraphs > 1) == (peak.box.n_paragraphs > 1)
        return (
            has_similar_layout
            and region.height >= min_density
            or article_span.holds(line)
            and not is_whole_page
        )

    return any(map(continues_article, region.lines))


def extract_main_text(
    html: str, window_lines: int = WINDOW_LINES, min_peak_ratio: float = MIN_PEAK_RATIO
) -> str:
    """Extract the article text from one page.

    A region outside the article's container must reach `min_peak_ratio` of the best region's peak density to extend it.
    """
    lines = LineReader(html).lines
    best_region = max(
        find_text_regions(lines, window_lines), key=TextRegion.greatness, default=None
    )
    if best_region is None:
        return ""
    peak = best_region.peak()
    headline = best_region.headline()
    is_suspected_boilerplate = peak.element.furniture and not (
        headline or peak.element.is_content
    )
    if is_suspected_boilerplate and sum(best_region.weights) < MIN_SUSPECTED_WEIGHT:
        return ""
    article_span = headline.box if headline and headline.box.holds(peak) else peak.box
    lines = [line for line in lines if not _is_boilerplate(line, peak)]
    lines = [
        line
        for previous, line in pairwise([None, *lines])
        if not _is_likely_advert(line, previous, peak, article_span)
    ]
    article_regions = [
        region
        for region in find_text_regions(lines, window_lines)
        if _is_article_continuation(
            region, peak, article_span, min_peak_ratio * best_region.height
        )
    ]
    first = (article_regions or [best_region])[0].lines[0]
    last = (article_regions or [best_region])[-1].lines[-1]
    return "\n".join(
        line.text for line in lines if first.number <= line.number <= last.number
    )


def extract_text(
    pages_df: DataFrame,
    html_col: str = "html",
    output_col: str = "text",
    window_lines: int = WINDOW_LINES,
    min_peak_ratio: float = MIN_PEAK_RATIO,
) -> DataFrame:
    """Add each page's main text as `output_col`, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
    in page order with a newline; `<br>` ends a block. Null, empty and boilerplate-only pages produce an empty
    string. Pages are parsed in full regardless of length or malformed markup. Ties between regions go to the
    first. Duplicate rows are preserved, and an empty input returns an empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(page.decode("utf-8-sig"), window_lines, min_peak_ratio)
            for page in items(batch)
        ]
        return pa.array(texts, pa.string())

    return with_computed_column(
        pages_df,
        output_col,
        block_udf(extract_batch, "string")(to_utf8_bytes(html_col)),
    )
