"""Parse HTML in linear time into text lines annotated with their position in the page layout."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
CONTAINER_TAGS = BOILERPLATE_TAGS.union(
    "article body center div form html main td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS.union("blockquote p pre".split())
ITEM_TAGS = frozenset("dd dt li td th tr".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    PROSE_TAGS,
    ITEM_TAGS,
    "address br caption details dl fieldset figcaption figure hr ol section summary table ul".split(),
)
# Words in a class, id or role that suggest boilerplate, except in qualified names such as "has-sidebar".
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar trending""".split()
)
# Names that suggest boilerplate only on a full match, since "post-header" or "left-side" may contain the article.
BOILERPLATE_NAME = re.compile(
    r"(?:site|global|top)?[-_]?(?:header|side|foot)", re.IGNORECASE
)
QUALIFIED_NAME = re.compile(r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_]")
NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Weight multipliers for text in elements that are likely or possible boilerplate.
LIKELY_FURNITURE = 1 / 32
POSSIBLE_FURNITURE = 1 / 4

# Comments, raw-text elements, tags and declarations. Each may match to the end of the page, which avoids backtracking.
MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
        | (?P<raw>script|style|textarea|title)(?=[\s/>])(?![^<>]*/>).*?(?:</(?P=raw)\s*>|\Z)
        | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
        | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
SELF_CLOSING = ("/", " /", '"/', "'/")
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Captures the significant digits of a decimal character reference, to shorten zero-padded or out-of-range values.
NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class ElementSpan:
    """An element's line range, from `start` to `end` (exclusive). Containers with the same tag path share a `shape`.

    `n_lines` counts a container's lines, excluding nested containers. `n_paragraphs` counts the paragraphs that
    have it as their `Line.box`.
    """

    tag: str = ""
    parent: ElementSpan | None = None
    shape: int = 0
    start: int = 0
    end: float = math.inf
    n_lines: int = 0
    n_paragraphs: int = 0

    def holds(self, line: Line) -> bool:
        return self.start <= line.number < self.end

    def is_whole_page(self) -> bool:
        return self.tag in ("", "html", "body")


class Element(NamedTuple):
    """An open element, with its innermost enclosing `block`, `container` and boilerplate element (`furniture`).

    Inside an article, only nested articles count as containers. `is_content` is true inside an article or main element.
    """

    own: ElementSpan
    block: str
    container: ElementSpan
    furniture: ElementSpan | None = None
    trust: float = 1.0
    is_content: bool = False
    linked: bool = False
    unseen: bool = False


class Line(NamedTuple):
    """The text of one block. `length` excludes link text."""

    number: int
    text: str
    length: int
    element: Element

    @property
    def box(self) -> ElementSpan:
        """The line's layout container. A div or td that directly wraps only this line resolves to its parent."""
        container = self.element.container
        is_block = (
            container.n_lines == 1
            and container.tag == self.element.block
            and container.tag in ("div", "td")
        )
        return container.parent if is_block else container

    @property
    def stands_apart(self) -> bool:
        """Whether the line is a paragraph alone in its own div."""
        container = self.element.container
        return (
            container.tag == "div"
            and container.n_lines == 1
            and self.element.block in ("p", "div")
        )


class LineReader:
    """Parse a page into `lines`. All visible text is kept; boilerplate only gets a lower weight factor (`trust`)."""

    def __init__(self, html: str):
        root = ElementSpan()
        self.lines: list[Line] = []
        self.open = [Element(root, "", root)]
        self.n_open = Counter()
        self.shapes = {}
        self.pieces, self.linked_length, self.line_element = [], 0, self.open[0]
        position = 0
        for markup in MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in BLOCK_TAGS:
                self._end_line()
            if markup["end"]:
                self._close(tag)
            elif (
                tag
                and tag not in VOID_TAGS
                and markup["attributes"][-2:] not in SELF_CLOSING
            ):
                self._open(tag, markup["attributes"])
        self._add_text(html[position:])
        self._end_line()
        for line in self.lines:
            line.box.n_paragraphs += line.element.block in ("p", "div")

    def _open(self, tag: str, raw_attributes: str) -> None:
        block = self.open[-1].block
        if (
            tag in BLOCK_TAGS
            and (block == "p" or block == tag and tag in ITEM_TAGS)
            and not self.open[-1].unseen
        ):
            self._close(block)
        (
            _,
            block,
            container,
            boilerplate,
            weight_factor,
            is_content,
            is_link,
            is_hidden,
        ) = self.open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE.findall(raw_attributes)
        }
        span = ElementSpan(tag, container, start=len(self.lines))
        if tag == "main" or attributes.get("role") == "main":
            boilerplate = None
            weight_factor = 1.0
            is_content = True
        elif (
            tag in BLOCK_TAGS
            and (block_factor := _content_weight_factor(tag, attributes, is_content))
            < 1
        ):
            boilerplate = span
            weight_factor = weight_factor * block_factor
        if tag in BLOCK_TAGS:
            block = tag
            is_content = is_content or tag == "article"
        if tag == "article" or tag in CONTAINER_TAGS and container.tag != "article":
            span.shape, container = (
                self.shapes.setdefault((container.shape, tag), len(self.shapes) + 1),
                span,
            )
        is_link |= tag == "a" and "href" in attributes
        is_hidden |= tag in NON_TEXT_TAGS or bool(attributes) and _is_hidden(attributes)
        self.open.append(
            Element(
                span,
                block,
                container,
                boilerplate,
                weight_factor,
                is_content,
                is_link,
                is_hidden,
            )
        )
        self.n_open[tag] += 1

    def _close(self, tag: str) -> None:
        closed = ElementSpan()
        while self.n_open[tag] and closed.tag != tag:
            closed = self.open.pop().own
            closed.end = len(self.lines) + bool(self.pieces)
            self.n_open[closed.tag] -= 1

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self.open[-1].unseen:
            self.line_element = self.open[-1]
            self.pieces.append(unescape(NUMERIC_CHAR_REFERENCE.sub(r"&#\1", raw_text)))
            self.linked_length += (
                len(" ".join(self.pieces[-1].split()))
                if self.line_element.linked
                else 0
            )

    def _end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.lines.append(
                Line(
                    len(self.lines),
                    text,
                    len(text) - self.linked_length,
                    self.line_element,
                )
            )
            self.line_element.container.n_lines += 1
        self.pieces, self.linked_length = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(HIDDEN_STYLE.search(attributes.get("style", "")))


def _content_weight_factor(
    tag: str, attributes: dict[str, str], is_content: bool
) -> float:
    """Return the weight multiplier for a block's text, which is below 1 for suspected boilerplate.

    The last word of a class, id or role identifies the element, as in "reader-comments". An earlier word, as in
    "comments-open", is a weak signal and is ignored on sections and prose, which are often named after their topic.
    """
    if tag in ("html", "body"):
        return 1.0
    if tag in BOILERPLATE_TAGS and not (tag == "header" and is_content):
        return LIKELY_FURNITURE
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    tokenized_names = [
        list(map(str.lower, NAME_WORD.findall(name)))
        for name in names
        if not QUALIFIED_NAME.search(name)
    ]
    if any(map(BOILERPLATE_NAME.fullmatch, names)) or any(
        BOILERPLATE_WORDS.intersection(words[-1:]) for words in tokenized_names
    ):
        return LIKELY_FURNITURE
    has_weak_signal = (
        tag != "section"
        and tag not in PROSE_TAGS
        and any(map(BOILERPLATE_WORDS.intersection, tokenized_names))
    )
    return POSSIBLE_FURNITURE if has_weak_signal or tag == "form" else 1.0
