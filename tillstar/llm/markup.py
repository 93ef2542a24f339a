"""Strip the HTML markup from a web page, producing one line per text block.

Boilerplate detected from tags, ARIA roles and class names leaves blank lines, as do the boundaries of layout
elements. This preserves the distances between blocks, which :mod:`tillstar.llm.extraction` uses to find the article.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise
from typing import NamedTuple

# HTML tags, grouped by how they affect the text they contain.
LAYOUT_TAGS = frozenset(
    "html body main article section div center td header footer nav aside form dialog".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    LAYOUT_TAGS
    | HEADING_TAGS
    | {
        *"p pre blockquote address hr hgroup figure figcaption details summary fieldset legend menu".split(),
        *"ul ol li dl dt dd table caption thead tbody tfoot tr th".split(),
    }
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = {
    *"title script style noscript template iframe object svg canvas audio video".split(),
    *"button select textarea label".split(),
}
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog form".split())
# Maps a start tag to the open elements it implicitly closes, unless a nested list or table lies between them.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}

# ARIA roles and common class name and id keywords that indicate boilerplate.
BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search menu menubar dialog alertdialog".split()
)
ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | {
    *"nav navbar navigation menu breadcrumb breadcrumbs pagination pager topbar toolbar masthead footer foot".split(),
    *"sidebar side aside widget related recommended share sharing social newsletter subscribe signup login".split(),
    *"cookie cookies consent gdpr notice banner popup modal disclaimer copyright".split(),
    *"comment comments reply replies respond".split(),
}
HEADER_NAMES = frozenset({"header", "head"})
# A block is treated as a menu if at least this fraction of its text is link text.
MENU_LINK_DENSITY = 0.7
# A container between two paragraphs is treated as an inset if it spans at most INSET_GAPS * gap lines.
INSET_GAPS = 3

# Matches a comment, tag or declaration. An unclosed one runs to the end of the input, which keeps parsing linear-time.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.I)
    for tag in ("script", "style", "title", "textarea")
}
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|category|tag)[-_]\S*")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*+(?:comments?|reply|replies)[\W\d]*+", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False)
class _Element:
    """A parsed HTML element.

    Text in a ``silent`` element is dropped during parsing. ``suspect`` marks likely boilerplate, and is cleared if
    the element turns out to wrap the whole article.
    """

    tag: str
    parent: "_Element | None" = None
    silent: bool = False
    suspect: bool = False
    header: bool = False
    block: "_Element | None" = None
    holds: set[str] = field(default_factory=set)
    chars: int = 0
    in_article: bool = False
    in_main: bool = False
    depth: int = 0
    in_thread: bool = False


class Line(NamedTuple):
    """A line of extracted text.

    ``joint`` is the number of layout ancestors shared with the previous text block, or -1 at a boundary between two
    declared content regions.
    """

    text: str = ""
    is_headline: bool = False
    joint: int = 0


def extract_text_lines(html: str, gap: int) -> list[Line]:
    """Return a page's text blocks in order, with ``gap`` blank lines around each layout element that contains blocks.

    No gap is inserted after a headline, or between the paragraphs surrounding an inset.
    """
    parser = _PageParser()
    parser.read(html)
    parser.settle()
    blocks = [
        (element, text)
        for element, text in parser.blocks
        if not text or _is_content(element)
    ]
    region_attr = _find_content_region([block for block in blocks if block[1]])
    lines, last_paragraph_end, shared_depth = [], {}, 0
    for element, text in blocks:
        if not text:
            is_boundary = (
                element.holds
                and not element.suspect
                and not (region_attr and getattr(element.parent, region_attr))
            )
            lines += (
                [Line()] * gap
                if is_boundary and not (lines and lines[-1].is_headline)
                else []
            )
            shared_depth = min(
                shared_depth, -1 if region_attr and is_boundary else element.depth - 1
            )
        elif not getattr(element, region_attr) if region_attr else element.in_thread:
            lines.append(Line())
        else:
            if element.tag == "p" and element.parent.tag not in ("html", "body"):
                inset = slice(last_paragraph_end.get(element.parent, len(lines)), None)
                if len(lines) - inset.start <= INSET_GAPS * gap:
                    lines[inset] = [line for line in lines[inset] if line.text]
                last_paragraph_end[element.parent] = len(lines) + 1
            lines.append(Line(text, element.tag == "h1", shared_depth))
            shared_depth = element.depth
    return lines


def _is_content(element: _Element) -> bool:
    """Return whether an element is content. Within a header, only headings in an article or main region qualify."""
    is_headline = element.tag in HEADING_TAGS and (
        element.in_article or element.in_main
    )
    return not element.suspect and (not element.header or is_headline)


def _find_content_region(blocks: list[tuple[_Element, str]]) -> str | None:
    """Return the ``_Element`` attribute that flags the declared content region, or None if absent or only a teaser."""
    total_chars = sum(len(text) for _, text in blocks)
    for region_attr in ("in_article", "in_main"):
        region = [
            (element, text) for element, text in blocks if getattr(element, region_attr)
        ]
        if (
            any(element.tag == "h1" for element, _ in region)
            or 5 * sum(len(text) for _, text in region) > total_chars
        ):
            return region_attr
    return None


class _PageParser:
    """Parses HTML into ``blocks`` of (element, text), with an empty block at both ends of each layout element."""

    def __init__(self):
        root = _Element("html")
        root.block = root
        self.elements, self.blocks = [root], []
        self._open, self._open_tags = [root], Counter()
        self._pieces = []
        self._link_chars = 0
        self._links = 0

    def read(self, html: str) -> None:
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._leave(tag)
            elif tag in NON_TEXT_TAGS and match[3].endswith("/"):
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            elif tag:
                self._enter(tag, match[3])
        self._add_text(html[pos:])

    def _enter(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            if not (self._open[-1].silent and self._open[-1].tag != "p"):
                self._leave("p")
            if self._open[-1].block.tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._leave(self._open[-1].block.tag)
            self._end_block()
        if tag in VOID_TAGS:
            self._add_text(" " if tag == "br" else "")
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        element = _build_element(tag, attributes, self._open[-1])
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._links += tag == "a"
        if tag in LAYOUT_TAGS:
            self.blocks.append((element, ""))

    def _leave(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.tag in BLOCK_TAGS:
                self._end_block()
            if element.tag in LAYOUT_TAGS:
                self.blocks.append((element, ""))
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                break

    def _add_text(self, data: str) -> None:
        if data and not self._open[-1].silent:
            data = (
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", data))
                if "&" in data
                else data
            )
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def settle(self) -> None:
        """Aggregate character counts and contained tags bottom-up, then propagate flags and depth top-down."""
        self._end_block()
        root = self.elements[0]
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            if element.chars:
                element.parent.holds |= element.holds | ({element.tag} & BLOCK_TAGS)
        self._mark_threads()
        for element in self.elements[1:]:
            parent = element.parent
            has_most_content = {
                "h1",
                "p",
            } <= element.holds and 2 * element.chars > root.chars
            wraps_article = (
                has_most_content or element.tag == "main" or "main" in element.holds
            )
            element.suspect = parent.suspect or (element.suspect and not wraps_article)
            element.header = parent.header or (element.header and not wraps_article)
            element.in_article = parent.in_article or element.tag == "article"
            element.in_main = parent.in_main or element.in_main
            element.in_thread = parent.in_thread or element.in_thread
            element.depth = parent.depth + (element.tag in LAYOUT_TAGS)

    def _mark_threads(self) -> None:
        """Flag comment threads: containers with nested layout elements and a leading heading such as "3 Comments"."""
        seen = set()
        for (container, container_text), (heading, text) in pairwise(self.blocks):
            starts_with_heading = (
                not container_text
                and container not in seen
                and heading.tag in HEADING_TAGS
            )
            if (
                starts_with_heading
                and _COMMENTS_HEADING_PATTERN.fullmatch(text)
                and container.holds & LAYOUT_TAGS
                and "h1" not in container.holds
            ):
                container.in_thread = True
            seen.add(container)

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        element = self._open[-1].block
        allows_single_link = element.tag in HEADING_TAGS or element.tag == "p"
        if text and (
            self._link_chars < MENU_LINK_DENSITY * len(text)
            or (allows_single_link and self._links <= 1)
        ):
            element.chars += len(text)
            self.blocks.append((element, text))
        self._pieces, self._link_chars, self._links = [], 0, 0


def _build_element(tag: str, attributes: dict[str, str], parent: _Element) -> _Element:
    element = _Element(
        tag,
        parent,
        parent.silent or tag in NON_TEXT_TAGS,
        tag in BOILERPLATE_TAGS,
        tag == "header",
    )
    element.block, element.in_main = (
        element if tag in BLOCK_TAGS else parent.block
    ), "main" in (tag, attributes.get("role"))
    if attributes.keys() <= {"href"} or tag in ("html", "body"):
        return element
    class_and_id = _STATE_CLASS_PATTERN.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(class_and_id)}
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        is_hidden
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        or (tag not in BLOCK_TAGS and words & ADVERT_NAMES)
    ):
        element.silent = True
    if tag not in HEADING_TAGS:
        element.suspect |= attributes.get("role") in BOILERPLATE_ROLES or bool(
            words & BOILERPLATE_NAMES
        )
        element.header |= bool(words & HEADER_NAMES)
    return element
