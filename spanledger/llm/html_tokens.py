"""Tokenize possibly malformed HTML into block-level tags and the text between them.

A token's *role* is a hash of its path from the root and its own tag or text. A menu entry therefore has the same role
on every page of a site, while a sidebar paragraph and an article paragraph have different roles.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import takewhile
from typing import NamedTuple

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div main section td".split())

_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_FLOW_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure hgroup legend li ol p pre summary table
    th tr ul""".split()
)
_BLOCK_TAGS = HEADINGS | CONTAINER_TAGS | _BOILERPLATE_TAGS | _FLOW_TAGS

# Elements whose content is not page text. An unclosed raw tag extends to the end of the page.
_RAW_TAGS = ("script", "style", "textarea")
_SKIPPED_TAGS = tuple(
    "audio button canvas iframe noscript object select svg template title video".split()
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE)
    for tag in (*_RAW_TAGS, *_SKIPPED_TAGS)
}

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys((*HEADINGS, "p"), HEADINGS),
}

# Inline elements that can hold an advert or hidden text in the middle of a block.
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup".split())

# Keywords in a class, id or role attribute that identify adverts and other boilerplate.
_ADVERT_NAMES = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup related replies share sharing sidebar
    social subscribe toolbar widget""".split()
)

# Words that follow one of these, as in "has-sidebar" or "tag-cookies", do not identify the element itself.
_QUALIFIERS = frozenset("has no with without".split())
_TOPIC_PREFIXES = ("category-", "tag-")

# Every alternative also matches markup truncated by the end of the page, so nothing is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``start`` to ``end`` (exclusive).

    ``box`` is the nearest container element, which may be the element itself. ``is_marked`` is true if its tag or
    attributes flag it as boilerplate.
    """

    tag: str
    role: int
    parent: "Element | None"
    start: int
    end: int = 0
    box: "Element | None" = None
    is_marked: bool = False


class Block(NamedTuple):
    """Decoded, whitespace-collapsed text between block tags. ``prose`` counts its characters outside links."""

    text: str
    role: int
    element: Element
    prose: int


class Page:
    """A parsed page: token ``roles`` in document order, text ``blocks``, and ``elements`` (parents first)."""

    def __init__(self, html: str) -> None:
        root = Element("", 0, None, 0)
        root.box = self._current = root
        self.roles: list[int] = []
        self.blocks: list[Block] = []
        self.elements = [root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._read(html)
        self._end_block()
        while self._current is not root:
            self._close()
        root.end = len(self.blocks)

    def _read(self, html: str) -> None:
        position = int(html.startswith("\ufeff"))
        in_link = False
        unclosed_tags = set()
        suppressed_tags = []
        while position < len(html):
            markup = _MARKUP_PATTERN.search(html, position)
            if not suppressed_tags and (
                text := html[position : markup.start() if markup else None]
            ):
                self._pieces.append(text := _decode_entities(text))
                self._linked += len(text.strip()) + 1 if in_link else 0
            if not markup:
                break
            position, (is_end, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if suppressed_tags[-1:] == [tag] and is_end:
                suppressed_tags.pop()
            elif suppressed_tags[-1:] == [tag] or (
                attributes
                and not (suppressed_tags or is_end)
                and _is_hidden_or_ad_inline(tag, attributes)
            ):
                suppressed_tags.append(tag)
            if tag in _BLOCK_TAGS or tag == "hr":
                self._end_block()
                suppressed_tags.clear()
                if is_end:
                    in_link = False
                    self._end_element(tag)
                elif tag != "hr":
                    self._start_element(tag, attributes)
            elif tag == "a":
                in_link = not is_end and "href" in attributes.lower()
            elif tag == "br":
                self._pieces.append(" ")
            elif tag in _END_TAG_PATTERNS and not (
                is_end or tag in unclosed_tags or attributes.endswith("/")
            ):
                if end_match := _END_TAG_PATTERNS[tag].search(html, position):
                    position = end_match.end()
                elif tag in _RAW_TAGS:
                    break
                else:
                    unclosed_tags.add(tag)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.roles.append(_hash_role(text, self._current) + 2)
                self.blocks.append(
                    Block(
                        text,
                        self.roles[-1],
                        self._current,
                        max(len(text) - self._linked, 0),
                    )
                )
            self._pieces, self._linked = [], 0

    def _start_element(self, tag: str, attributes: str) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        name, is_marked = (
            _describe_element(tag, attributes, _BOILERPLATE_NAMES)
            if attributes
            else ("", False)
        )
        element = Element(
            tag,
            _hash_role(f"{tag} {name}", self._current),
            self._current,
            len(self.blocks),
        )
        element.box = element if tag in CONTAINER_TAGS else self._current.box
        element.is_marked = is_marked or tag in _BOILERPLATE_TAGS
        self.elements.append(element)
        self.roles.append(element.role)
        self._open_tags[tag] += 1
        self._current = element

    def _end_element(self, tag: str) -> None:
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._close()

    def _close(self) -> None:
        element = self._current
        element.end = len(self.blocks)
        self.roles.append(element.role + 1)
        self._open_tags[element.tag] -= 1
        self._current = element.parent


def is_text[Role](role: Role) -> Role:
    """Check whether a role, or a column of roles, denotes text. The two low bits encode start tag, end tag or text."""
    return role % 4 == 2


def _hash_role(name: str, parent: Element) -> int:
    return xxhash.xxh3_64_intdigest(name.encode(), parent.role) >> 3 << 2


def _decode_entities(text: str) -> str:
    # Truncate numeric entities: Python rejects integers with thousands of digits, and no code point has over seven.
    return (
        unescape(re.sub(r"&#0*+(\d{0,8})\d*(?<=\d)", r"&#0\1", text))
        if "&" in text
        else text
    )


def _is_hidden_or_ad_inline(tag: str, attributes: str) -> bool:
    """Check whether a start tag opens a hidden inline element or an inline advert."""
    return (
        tag in _INLINE_TAGS
        and not attributes.endswith("/")
        and _describe_element(tag, attributes, _ADVERT_NAMES)[1]
    )


def _extract_identifying_words(tag: str, name: str) -> Iterable[str]:
    """Return the words of a class or id that identify the element itself, rather than its contents or topic."""
    if tag == "article" and name.startswith(_TOPIC_PREFIXES):
        return ()
    return takewhile(
        lambda word: word not in _QUALIFIERS,
        map(str.lower, _NAME_WORD_PATTERN.findall(name)),
    )


def _describe_element(
    tag: str, attributes: str, keywords: frozenset[str]
) -> tuple[str, bool]:
    """Return an element's identifying name without page-specific digits, and whether it is hidden or matches a keyword."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = {word for name in names for word in _extract_identifying_words(tag, name)}
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return re.sub(r"(?<=[-_])\d+", "", names[0]) if names else "", bool(
        is_hidden or words & keywords
    )
