"""Parse an HTML page into visible text blocks and a hash of each element subtree.

Semantic markup hints are collected during parsing. They prevent common sentences inside an
article from being misclassified as site template, and provide a fallback for removing boilerplate
when a host has too few pages for template detection.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate

import xxhash

# HTML elements grouped by layout and closing behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg
    template textarea title video""".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id words that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)

# Classes with these prefixes describe the page or its topic, not the element.
_STATE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python's int() rejects very long digit strings; eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# A block outside the body is classified as a menu if its link density exceeds this threshold.
_LINK_DENSITY_THRESHOLD = 0.7


class Zone(IntEnum):
    """A subtree's location: outside the body, or in a body identified by text or by markup."""

    MARGIN = 0
    GUESSED_BODY = 1
    MARKED_BODY = 2


def outline_page(html: str, use_hints: bool) -> dict:
    """Parse a page into text `blocks`, boilerplate indices (`furniture`), `subtrees` and `content`.

    A subtree is `(hash, first block, last block, zone)`. Its hash covers tags and text but not
    attributes. `content` is a hash of the non-boilerplate text, so duplicate pages share it.
    """
    parser = _OutlineParser(use_hints)
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BOM}")))
    parser.close()
    blocks, elements = parser.blocks, parser.closed

    boilerplate_mask = bytearray(len(blocks))
    body_mask = bytearray(len(blocks))
    offsets = [0, *accumulate(map(len, blocks))]
    for element in elements:
        # A form or a class such as "sidebar-layout" may wrap the article rather than be boilerplate.
        has_most_text = (
            2 * (offsets[element.end] - offsets[element.first]) > offsets[-1]
        )
        is_wrapper = (
            element.holds_main
            or has_most_text
            and element.holds_title
            and element.tag != "header"
        )
        if element.kind == "furniture" and not is_wrapper:
            element.mark(boilerplate_mask)

    candidates = [element for element in elements if element.meets(boilerplate_mask, 0)]
    articles = [element for element in candidates if element.kind == "article"]
    marked_bodies = [element for element in articles if element.holds_title] or articles
    marked_bodies = marked_bodies or [
        element for element in candidates if element.kind == "main"
    ]
    for element in (
        marked_bodies or sorted(candidates, key=lambda element: element.prose)[-1:]
    ):
        element.mark(body_mask)
    for index, is_menu in enumerate(parser.menus):
        boilerplate_mask[index] |= not body_mask[index] and (
            bool(marked_bodies) or is_menu
        )

    zone = Zone.MARKED_BODY if marked_bodies else Zone.GUESSED_BODY
    content = b" ".join(
        block
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
        if not is_boilerplate
    )
    return {
        "blocks": blocks,
        "furniture": [
            index
            for index, is_boilerplate in enumerate(boilerplate_mask)
            if is_boilerplate
        ],
        "subtrees": [
            (
                _digest_to_int(element.digest),
                element.first,
                element.end - 1,
                zone * element.meets(body_mask, 1),
            )
            for element in elements
            if element.depth
        ],
        "content": _digest_to_int(xxhash.xxh64(content)),
    }


@dataclass
class _Element:
    """An HTML element spanning the text blocks in the range `[first, end)`."""

    tag: str
    kind: str | None
    depth: int
    first: int
    in_article: bool = False
    end: int = 0
    prose: int = 0
    is_leaf: bool = True
    holds_title: bool = False
    holds_main: bool = False
    digest: xxhash.xxh64 = field(default_factory=xxhash.xxh64)

    def mark(self, mask: bytearray) -> None:
        mask[self.first : self.end] = b"\1" * (self.end - self.first)

    def meets(self, mask: bytearray, value: int) -> bool:
        return mask.find(value, self.first, self.end) >= 0


class _OutlineParser(HTMLParser):
    """Collects text blocks and their enclosing elements, closing unclosed tags implicitly."""

    def __init__(self, use_hints: bool) -> None:
        super().__init__()
        self.blocks: list[bytes] = []
        self.menus: list[bool] = []
        self.closed: list[_Element] = []
        self._use_hints = use_hints
        self._elements = [_Element("body", None, 0, 0)]
        self._open: list[tuple[str, str]] = []
        self._places: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self._text: list[str] = []
        self._link_chars = self._hidden = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._hidden:
            while (
                open_tag := self._elements[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        attributes = {name: value or "" for name, value in attrs}
        parent, layout = self._elements[-1], "inline"
        if self._hidden or tag in _INVISIBLE_TAGS or _is_hidden(attributes):
            layout = "hidden"
            self._hidden += 1
        elif (
            kind := self._kind(tag, attributes, parent.in_article)
        ) or tag in _BLOCK_TAGS:
            layout = "block"
            self._end_block()
            in_article = parent.in_article or kind == "article"
            self._elements.append(
                _Element(tag, kind, parent.depth + 1, len(self.blocks), in_article)
            )
        self._places[tag].append((len(self._open), len(self._elements)))
        self._open.append((tag, layout))

    def handle_endtag(self, tag: str) -> None:
        if not self._places[tag]:
            if tag == "p":
                self.handle_data(" ")
            return
        stack_index, depth = self._places[tag][-1]
        if self._open[stack_index][1] == "inline" and depth < len(self._elements):
            self._open[self._places[tag].pop()[0]] = ("", "ended")
        else:
            self._close_from(stack_index)

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._places["a"] else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._close_from(0)
        self._end_block()
        self._elements[0].end = len(self.blocks)
        self.closed.append(self._elements[0])

    def _kind(
        self, tag: str, attributes: dict[str, str], in_article: bool
    ) -> str | None:
        if not self._use_hints:
            return None
        role = attributes.get("role", "").lower()
        if "main" in (tag, role):
            return "main"
        hints = {tag} & _BOILERPLATE_TAGS | {role} & _BOILERPLATE_ROLES
        if attributes and not self._places["pre"] and not self._places["code"]:
            hints |= _class_and_id_words(tag, attributes) & _BOILERPLATE_WORDS
        if hints - ({"header"} if in_article else set()):
            return "furniture"
        if "article" in (tag, role):
            # By HTML convention, user comments are marked up as nested articles.
            return "furniture" if in_article else "article"
        return None

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            tag, layout = self._open.pop()
            if layout != "ended":
                self._places[tag].pop()
            self._hidden -= layout == "hidden"
            if layout == "block":
                self._end_element()

    def _end_element(self) -> None:
        self._end_block()
        element = self._elements.pop()
        parent = self._elements[-1]
        element.end = len(self.blocks)
        if element.end == element.first:
            return
        element.digest.update(element.tag.encode())
        parent.digest.update(element.digest.digest())
        parent.is_leaf = False
        parent.holds_title |= element.holds_title or element.tag == "h1"
        parent.holds_main |= element.holds_main or element.kind == "main"
        if (
            element.is_leaf
            and element.kind is None
            and (parent.depth or element.tag != "div")
        ):
            parent.prose += element.prose
        self.closed.append(element)

    def _end_block(self) -> None:
        if self._text and (block := b" ".join("".join(self._text).encode().split())):
            self.blocks.append(block)
            self.menus.append(
                self._use_hints
                and self._link_chars > _LINK_DENSITY_THRESHOLD * len(block)
            )
            self._elements[-1].digest.update(block)
            self._elements[-1].prose += len(block) - self._link_chars
        self._text, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _class_and_id_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Tokenise an element's classes and id. Heading ids are skipped, as they repeat the text."""
    names = attributes.get("class", "").split()
    if not re.fullmatch("h[1-6]", tag):
        names.append(attributes.get("id", ""))
    relevant_names = " ".join(
        name for name in names if not name.startswith(_STATE_PREFIXES)
    )
    return {word.lower() for word in _NAME_WORD.findall(relevant_names)}


def _digest_to_int(hasher: xxhash.xxh64) -> int:
    return int.from_bytes(hasher.digest(), signed=True)
