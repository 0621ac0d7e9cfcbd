"""Parse a web page into visible text blocks, each linked to its element in the document tree."""

import html
import itertools
import math
import re
from collections import defaultdict
from dataclasses import dataclass
from enum import Enum


class Region(Enum):
    """The classification of a page section based on its markup."""

    UNMARKED = 0
    CONTENT = 1
    BOILERPLATE = 2


_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are missing.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Keywords in `class`, `id`, `role` and `itemprop` that identify a region.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|adsbygoogle|banner|breadcrumbs?|comments?|complementary"
    r"|consent|contentinfo|cookies?|disqus|footer|foot|masthead|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|pager|pagination|popup|promo\w*|related|repl(?:y|ies)|share|sharing|side|sidebar|social|sponsor\w*|subscribe"
    r"|toolbar|topbar|widget|(?<!entry-)(?<!post-)(?<!article-)header)(?![a-z])"
)
_CONTENT_NAME = re.compile(
    r"(?<![a-z])(?:article|articlebody|entry|main|post|story)(?![a-z])"
)
# Keywords that mark an inline element as an advert, which excludes it from the surrounding text.
_INLINE_ADVERT_NAME = re.compile(
    r"(?<![a-z0-9])(?:ads?|advert\w*|adsbygoogle|sponsored)(?![a-z0-9])", re.IGNORECASE
)
# Headings of sections that commonly follow an article.
_TRAILING_SECTION_HEADING = re.compile(
    r"(?:(?:\d+|no|one) )?(?:(?:readers?'?|user|latest|recent) )?comments?(?: ?\(\d+\))?"
    r"|(?:\d+|no|one) (?:comments?|responses?|repl(?:y|ies))(?: (?:on|to) .*)?"
    r"|(?:leave|add|post|write) a (?:comment|reply)|join the (?:discussion|conversation)"
    r"|(?:related|more|recommended|popular|similar) (?:articles|posts|stories|news)|most (?:read|popular)"
    r"|you (?:may|might) also like|share this(?: (?:article|post|story))?|sponsored (?:content|links)",
    re.IGNORECASE,
)
_PROSE_CHARS = 80
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A numeric character reference with far too many digits to be a code point.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{99,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element that contains blocks. `chars` is its total text length, including descendants."""

    tag: str
    parent: "Element | None"
    region: Region = Region.UNMARKED
    is_hidden: bool = False
    has_title: bool = False
    chars: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block-level tags or line breaks, with entities decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def page_blocks(page: str) -> list[Block]:
    """Return the page's blocks in document order. Tolerates unclosed, unmatched and truncated tags."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        start, end = match.span()
        if start > position:
            parser.add_text(page[position:start])
        position = end
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_block()
    _mark_trailing_boilerplate(parser.blocks, parser.elements)
    _propagate_regions(parser.elements)
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("html", None)]
        self._current = self.elements[0]
        self._open: dict[str, int] = {}
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0

    def add_text(self, text: str) -> None:
        if not self._current.is_hidden:
            self._parts.append(
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self._link_chars += self._in_link and len(text)

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, min(1.0, self._link_chars / len(text)), self._current)
                )
                self._current.chars += len(text)
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._current.is_hidden:
                self.end_block()
            return
        self._in_link |= tag == "a"
        region, is_hidden = _classify_tag(tag, attributes)
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._leave()
        elif attributes.endswith("/") or not (is_hidden or self._current.is_hidden):
            return
        self._current = Element(
            tag,
            self._current,
            region,
            is_hidden or self._current.is_hidden,
            tag in ("h1", "main"),
        )
        self.elements.append(self._current)
        self._open[tag] = self._open.get(tag, 0) + 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        target_depth = self._open.get(tag, 0) - 1
        while 0 <= target_depth < self._open[tag]:
            self._leave()

    def _leave(self) -> None:
        self._open[self._current.tag] -= 1
        self._current = self._current.parent


def _classify_tag(tag: str, attributes: str) -> tuple[Region, bool]:
    """Return the region indicated by a start tag and whether its content is hidden."""
    hints, is_hidden = "", tag in _NON_TEXT_TAGS
    if attributes and (tag in _BLOCK_TAGS or _may_be_hidden(attributes)):
        attr_values = {
            name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
        }
        hints = " ".join(
            attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        hints = (
            re.sub("(?<=[a-z])(?=[A-Z])", "-", hints).lower() if tag != "body" else ""
        )
        is_hidden |= "hidden" in attr_values or bool(
            _INVISIBLE_STYLE.search(attr_values.get("style", "").lower())
        )
        is_hidden |= tag in ("a", "ins", "small", "span") and bool(
            _INLINE_ADVERT_NAME.search(hints)
        )
    if (
        tag in _BOILERPLATE_TAGS
        or hints
        and tag != "main"
        and _BOILERPLATE_NAME.search(hints)
    ):
        return Region.BOILERPLATE, is_hidden
    is_content = tag in ("article", "main") or hints and _CONTENT_NAME.search(hints)
    return Region.CONTENT if is_content else Region.UNMARKED, is_hidden


def _may_be_hidden(attributes: str) -> bool:
    """Cheaply check whether an element could be hidden, so that most inline tags skip attribute parsing."""
    return (
        "hidden" in attributes
        or "none" in attributes
        or bool(_INLINE_ADVERT_NAME.search(attributes))
    )


def _mark_trailing_boilerplate(blocks: list[Block], elements: list[Element]) -> None:
    """Mark a container's trailing sections as boilerplate if their headings indicate comments or related content.

    Such a heading is ignored if a regular heading of the same or higher rank follows anywhere in the same container,
    since it is then before or inside the article. Titles (`h1`) and headings before any prose are also ignored.
    """
    body_blocks = itertools.dropwhile(
        lambda block: len(block.text) < _PROSE_CHARS, blocks
    )
    headings = {
        block.element: block.text.rstrip(":.…")
        for block in body_blocks
        if block.element.tag in HEADING_TAGS
    }
    candidates = {
        element
        for element, text in headings.items()
        if _TRAILING_SECTION_HEADING.fullmatch(text)
    }
    if not candidates:
        return
    section_starts = set()
    min_level = defaultdict(lambda: math.inf)
    for element in reversed(elements):
        level = int(element.tag[1]) if element in headings else min_level[element]
        if element in candidates and 1 < level < min_level[element.parent]:
            section_starts.add(element)
        else:
            min_level[element.parent] = min(level, min_level[element.parent])
    truncated_parents = set()
    for element in elements:
        if element in section_starts or element.parent in truncated_parents:
            truncated_parents.add(element.parent)
            element.region = Region.BOILERPLATE


def _propagate_regions(elements: list[Element]) -> None:
    """Propagate regions down the tree, with boilerplate overriding the region of every descendant.

    The boilerplate label is dropped in two cases: a form or layout container that wraps the title and most of the
    page, and an article's own header that contains its title.
    """
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_title |= element.has_title
    for element in elements[1:]:
        parent_region = element.parent.region
        if element.region is Region.BOILERPLATE and element.has_title:
            is_wrapper = (
                element.tag in ("article", "div", "form", "section")
                and 2 * element.chars > elements[0].chars
            )
            if (
                is_wrapper
                or element.tag == "header"
                and parent_region is Region.CONTENT
            ):
                element.region = (
                    Region.CONTENT if element.tag == "article" else Region.UNMARKED
                )
        if parent_region is Region.BOILERPLATE or element.region is Region.UNMARKED:
            element.region = parent_region
