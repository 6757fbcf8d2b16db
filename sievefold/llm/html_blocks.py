"""Lenient HTML parsing that splits a page into blocks of visible text, annotated with markup metadata."""

import json
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape

import xxhash

MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
         )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""\shidden\s*(?:=|$)|aria-hidden=["']?true|display:\s*none"""
)
# Truncates numeric character references: no code point needs more digits, and Python refuses to parse thousands.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# These tags are implicitly closed by the next start tag of the same name. Any block tag also closes an open <p>.
OPTIONAL_END_TAGS = frozenset("dd dt li p td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BLOCK_TAGS = OPTIONAL_END_TAGS | frozenset(
    """address article aside blockquote body caption center details dialog div dl fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html main menu nav ol pre section summary table ul""".split()
)
# Words in class names, ids and roles that indicate boilerplate, unless the name also contains one of LAYOUT_WORDS.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    share sidebar social sponsor sponsored subscribe widget""".split()
)
LAYOUT_WORDS = frozenset("category has no tag with without".split())


class Zone(IntEnum):
    """An element's role according to the markup, ordered from least to most likely to be main content."""

    FURNITURE = 0
    UNDECLARED = 1
    MAIN = 2
    ARTICLE = 3


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the block indices [`first`, `stop`); `path` is a hash of its tag path from the root."""

    tag: str
    parent: "Element | None"
    zone: Zone
    path: int
    first: int
    stop: int | None = None


@dataclass(slots=True)
class Block:
    """A block of text, with the tags since the previous block, its enclosing element and its link character count."""

    text: str
    markup: list[str]
    element: Element
    linked: int


class BlockParser:
    """Reusable parser that splits HTML pages into blocks, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        self.described: dict[tuple[str, str], tuple[str, Zone | None]] = {}

    def read(self, html: str) -> list[Block]:
        """Return the page's non-empty blocks in order, followed by an empty sentinel block with the trailing markup."""
        self.stack = [Element("", None, Zone.UNDECLARED, 0, 0)]
        self.open: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.pieces, self.markup, self.linked, self.in_link = [], [], 0, False
        parts = MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        for text, closing_slash, tag, attributes in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add(text)
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add(parts[-1])
        self._flush()
        return [
            *self.blocks,
            Block("", self.markup, Element("", None, Zone.UNDECLARED, -1, 0), 0),
        ]

    def _add(self, text: str) -> None:
        element = self.stack[-1]
        if element.zone or element.tag in BLOCK_TAGS:
            self.pieces.append(
                unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.linked += self.in_link * len(text.strip())
            self.holder = element

    def _flush(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.blocks.append(Block(text, self.markup, self.holder, self.linked))
            self.markup = []
        self.pieces, self.linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._flush()
            self.in_link = self.in_link and tag not in OPTIONAL_END_TAGS
            while (
                self.stack[-1].tag == "p"
                or self.stack[-1].tag == tag in OPTIONAL_END_TAGS
            ):
                self._pop()
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.in_link = True
        if tag in VOID_TAGS or attributes.endswith("/") and tag not in BLOCK_TAGS:
            return
        if (tag, attributes) not in self.described:
            self.described[tag, attributes] = _parse_start_tag(tag, attributes.lower())
        token, declared_zone = self.described[tag, attributes]
        if tag in BLOCK_TAGS or declared_zone is Zone.FURNITURE or self.open[tag]:
            parent = self.stack[-1]
            zone = _resolve_zone(tag, declared_zone, parent.zone)
            # Paths are compared across tasks, so the hash must be deterministic and fit in a signed long.
            path = xxhash.xxh64_intdigest(token.encode(), parent.path) >> 1
            self.stack.append(Element(tag, parent, zone, path, len(self.blocks)))
            self.open[tag] += 1
            self.markup.append(token)

    def _end(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a"
        if tag in BLOCK_TAGS or self.open[tag] and self.stack[-1].tag in BLOCK_TAGS:
            self._flush()
        target_depth = self.open[tag] - 1
        while self.open[tag] > target_depth >= 0:
            self._pop()

    def _pop(self) -> None:
        element = self.stack.pop()
        element.stop = len(self.blocks)
        self.open[element.tag] -= 1
        self.markup.append(f"</{element.tag}>")


def serialize_parts(blocks: list[Block]) -> list[bytes]:
    """Serialize blocks as a flat list that alternates each block's markup and text."""
    return [
        part.encode()
        for block in blocks
        for part in (" ".join(block.markup), block.text)
    ]


def serialize_layout(blocks: list[Block]) -> str:
    """Serialize as JSON what `serialize_parts` omits: the blocks' link lengths, elements and parent elements."""
    element_indices: dict[Element, int] = {}
    for block in blocks:
        for element in filter(None, (block.element.parent, block.element)):
            element_indices.setdefault(element, len(element_indices))
    element_records = [
        (
            elem.tag,
            element_indices.get(elem.parent),
            elem.zone,
            elem.path,
            elem.first,
            elem.stop,
        )
        for elem in element_indices
    ]
    return json.dumps(
        [
            element_records,
            [(element_indices[block.element], block.linked) for block in blocks],
        ],
        separators=(",", ":"),
    )


def deserialize_blocks(parts: list[bytes], layout: str) -> list[Block]:
    """Rebuild blocks from the output of `serialize_parts` and `serialize_layout`."""
    element_records, block_records = json.loads(layout)
    zones = list(Zone)
    elements = [
        Element(tag, None, zones[zone], path, first, stop)
        for tag, _, zone, path, first, stop in element_records
    ]
    for element, (_, parent_index, *_) in zip(elements, element_records, strict=True):
        element.parent = None if parent_index is None else elements[parent_index]
    return [
        Block(
            text.decode(), markup.decode().split(), elements[element_index], link_chars
        )
        for markup, text, (element_index, link_chars) in zip(
            parts[::2], parts[1::2], block_records, strict=True
        )
    ]


def _parse_start_tag(tag: str, attributes: str) -> tuple[str, Zone | None]:
    """Return a normalized token (the tag and its class, id, role and itemprop words, without digits) and any declared zone."""
    names = [
        re.findall("[a-z]+", name)
        for value in NAME_ATTRIBUTE_PATTERN.findall(attributes)
        for name in value.split()
    ]
    words = {word for name in names if LAYOUT_WORDS.isdisjoint(name) for word in name}
    token = f"<{'.'.join([tag, *map('-'.join, names)])}>"
    if tag in ("html", "body"):
        return token, None
    if (
        tag == "main"
        or ["main"] in names
        and BOILERPLATE_WORDS.isdisjoint(words)
        and tag not in BOILERPLATE_TAGS
    ):
        return token, Zone.MAIN
    if (
        tag in BOILERPLATE_TAGS
        or words & BOILERPLATE_WORDS
        or ["header"] in names
        or HIDDEN_ATTRIBUTE_PATTERN.search(attributes)
    ):
        return token, Zone.FURNITURE
    return token, Zone.ARTICLE if tag == "article" else None


def _resolve_zone(tag: str, declared_zone: Zone | None, parent_zone: Zone) -> Zone:
    """Resolve an element's zone. An article's header is content; an article nested in another or in boilerplate is not."""
    if declared_zone is None or tag == "header" and parent_zone >= Zone.MAIN:
        return parent_zone
    if declared_zone is Zone.MAIN:
        return (
            parent_zone
            if parent_zone is Zone.ARTICLE
            or parent_zone is Zone.FURNITURE
            and tag != "main"
            else declared_zone
        )
    return (
        Zone.FURNITURE
        if parent_zone in (Zone.FURNITURE, Zone.ARTICLE)
        else declared_zone
    )
