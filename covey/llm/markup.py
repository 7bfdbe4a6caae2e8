"""Parse an HTML page into text lines, skipping elements that its markup identifies as boilerplate."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from typing import NamedTuple

import xxhash

# Content zones, ordered by how strongly the markup indicates main content. FURNITURE is boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Standard HTML elements, grouped by how they affect text flow.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles and class name tokens that indicate boilerplate, and class names that indicate main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
_MAIN_CONTENT_NAMES = frozenset(
    "article content entry main main-content post story".split()
)

# A class such as "has-sidebar" or "tag-cookies" describes the content and does not indicate boilerplate.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")


class Line(NamedTuple):
    """The text of one block. ``place`` hashes its DOM path: the tags and classes of the enclosing blocks."""

    text: str
    place: int
    is_heading: bool


class _Element(NamedTuple):
    """An open element.

    ``block`` and ``box`` are the tag and id of its nearest block; ``outer_box`` is the id of that block's parent block.
    """

    name: str
    block: str
    place: int
    zone: int
    box: int = 0
    outer_box: int = 0


class _ParsedLine(NamedTuple):
    text: str
    owner: _Element
    number: int


def read_lines(page: str) -> tuple[list[Line], bool]:
    """Return the page's candidate content lines, and whether they are marked up as an article.

    If the page marks an article or a main content area, only its lines are returned. Outside an article, lines that
    are mostly link text are dropped as navigation. Unclosed and unmatched tags are tolerated, and ``<br>`` ends a line.
    """
    parser = _parse_html(page, _PageParser(trusts_wrappers=True))
    if not parser.has_article and not any(parser.lines.values()):
        # A wrapper with a name such as "sidebar-layout" may have caused marked content to be dropped as boilerplate.
        parser = _parse_html(page, _PageParser(trusts_wrappers=False))
        parser.lines[UNMARKED] = []
    zones = parser.lines
    lines = (
        zones[ARTICLE]
        if parser.has_article
        else parser.body_of(zones[MAIN] or zones[UNMARKED])
    )
    return [
        Line(text, element.place, element.block in _HEADINGS)
        for text, element, _ in lines
    ], parser.has_article


def _parse_html(page: str, parser: _PageParser) -> _PageParser:
    position = 0
    while token := _TOKEN.search(page, position):
        parser.add_text(page[position : token.start()])
        position = token.end()
        closing_slash, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT_ENDS and not attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(page, position).end()
        else:
            parser.open(tag, attributes)
    parser.add_text(page[position:])
    parser.end_line()
    return parser


class _PageParser:
    """Tracks the open elements, the parsed lines by zone, and the line count at the end of each block."""

    def __init__(self, trusts_wrappers: bool):
        self.trusts_wrappers = trusts_wrappers
        self.n_lines = 0
        self.box_ends = [math.inf]
        self.stack = [_Element("", "", 0, UNMARKED)]
        self.n_open = Counter()
        self.lines = {UNMARKED: [], MAIN: [], ARTICLE: []}
        self.has_article = False
        self.parts, self.owner, self.linked_chars = [], self.stack[0], 0

    def add_text(self, raw_text: str) -> None:
        element = self.stack[-1]
        if (
            not raw_text
            or element.zone == FURNITURE
            or not self.parts
            and raw_text.isspace()
        ):
            return
        if not self.parts:
            self.owner = element
        text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
        self.parts.append(text)
        if self.n_open["a"]:
            self.linked_chars += len(text.strip())

    def end_line(self) -> None:
        if not self.parts:
            return
        words = "".join(self.parts).split()
        element = self.owner
        is_heading = element.block in _HEADINGS
        may_be_menu = self.linked_chars and element.zone != ARTICLE and not is_heading
        if words and not (
            may_be_menu and self.linked_chars >= 0.7 * sum(map(len, words))
        ):
            self.lines[element.zone].append(
                _ParsedLine(" ".join(words), element, self.n_lines)
            )
            self.n_lines += 1
        self.parts, self.linked_chars = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCKS
        if is_block or tag == "br":
            self.end_line()
        while is_block and self.stack[-1].block in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close(self.stack[-1].block)
        if (
            tag in _VOID_TAGS
            or raw_attributes == "/"
            or raw_attributes.endswith((" /", '"/', "'/"))
        ):
            return
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attributes)
        }
        _, block_tag, path_hash, zone, block_id, parent_block_id = self.stack[-1]
        if is_block:
            block_tag = tag
            path_hash = xxhash.xxh32_intdigest(
                f"{tag}.{attributes.get('class', '')}".encode(), path_hash
            )
            block_id, parent_block_id = len(self.box_ends), block_id
            self.box_ends.append(math.inf)
        zone = _classify_zone(
            tag, attributes, zone, self.trusts_wrappers or zone != UNMARKED
        )
        self.has_article |= zone == ARTICLE
        self.stack.append(
            _Element(tag, block_tag, path_hash, zone, block_id, parent_block_id)
        )
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCKS or tag == "br":
            self.end_line()
        n_open = self.n_open[tag]
        while n_open and self.n_open[tag] == n_open:
            closed = self.stack.pop()
            self.n_open[closed.name] -= 1
            if closed.name in _BLOCKS:
                self.box_ends[closed.box] = self.n_lines

    def body_of(self, lines: list[_ParsedLine]) -> list[_ParsedLine]:
        """Return the lines from the title to the end of the blocks containing it, the next line, and the most text.

        Trailing comments and teasers vary between pages, so diffing pages cannot remove them.
        """
        title_indices = [
            i for i, (_, element, _) in enumerate(lines) if element.block == "h1"
        ]
        if not title_indices:
            return lines
        char_counts = Counter()
        for text, element, _ in lines[title_indices[-1] :]:
            char_counts[element.place, element.outer_box] += len(text)
        body_hash, _ = max(char_counts, key=char_counts.get)
        intro = lines[title_indices[-1] : title_indices[-1] + 2]
        end = max(
            self.box_ends[line.owner.outer_box]
            for line in lines
            if line in intro or line.owner.place == body_hash
        )
        return [line for line in lines[title_indices[0] :] if line.number < end]


def _classify_zone(
    tag: str, attributes: dict[str, str], parent_zone: int, use_name_hints: bool
) -> int:
    """Return an element's zone, given its tag, its attributes and its parent's zone."""
    role = attributes.get("role", "").lower()
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return FURNITURE
    if tag == "main" or role == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE or tag in ("html", "body"):
        return parent_zone
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or _HIDING_STYLE.search(attributes.get("style", ""))
    ):
        return FURNITURE

    # Ignore heading ids, which are usually generated from the heading text.
    names = f"{attributes.get('class', '')} {'' if tag in _HEADINGS else attributes.get('id', '')}".split()
    parts = {
        part.lower()
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for part in _NAME_PART.findall(name)
    }
    has_boilerplate_name = (
        not _BOILERPLATE_NAMES.isdisjoint(parts)
        or parent_zone != ARTICLE
        and "header" in parts
    )
    if (
        use_name_hints
        and has_boilerplate_name
        or parent_zone != ARTICLE
        and tag == "header"
    ):
        return FURNITURE
    if (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        return ARTICLE
    return (
        max(parent_zone, MAIN)
        if tag in _BLOCKS and not _MAIN_CONTENT_NAMES.isdisjoint(names)
        else parent_zone
    )
