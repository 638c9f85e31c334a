"""Parse possibly malformed HTML into text blocks linked to their position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Void elements have no content; inline elements do not start a new text block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never contain article text: inline embedded content and boilerplate page regions.
_EMBEDDED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Keywords in class and id attributes that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())
# Maps a start tag to the elements it implicitly closes when their end tag is omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}
_STATE_CLASS = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element spanning the blocks from ``start`` to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None"
    start: int
    end: int = 0
    is_promising: bool = False


@dataclass
class Block:
    """The text between block-level tags, with whitespace collapsed."""

    text: str
    link_chars: int
    element: Element
    in_form: bool


class _OpenTag(NamedTuple):
    """A parser stack entry: a tag, its block-level element, a skip flag and a sequence number."""

    tag: str
    element: Element
    is_skipped: bool
    number: int


def read_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible, non-boilerplate blocks and all block-level elements, in document order.

    Layout wrappers can have a class or id that looks like boilerplate, such as "sidebar-left". If
    that excludes every landmark (the main region or an article's headline), the page is parsed
    again, ignoring the class and id of the first landmark and its ancestors.
    """
    reader = _read(html, frozenset())
    if reader.around_landmark and not reader.shows_landmark:
        fallback_reader = _read(html, reader.around_landmark)
        reader = fallback_reader if fallback_reader.shows_landmark else reader
    return reader.blocks, reader.elements


def _read(html: str, wrappers: frozenset[int]) -> "_BlockReader":
    reader = _BlockReader(wrappers)
    # Browsers treat "<![" as a comment, but the standard library parser may raise on it.
    reader.feed(html.replace("<![", "<!-["))
    reader.close()
    reader.close_elements(0)
    return reader


class _BlockReader(HTMLParser):
    def __init__(self, wrappers: frozenset[int]):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", None, 0)]
        self.shows_landmark = False
        self.around_landmark: frozenset[int] = frozenset()
        self._wrappers = wrappers
        self._tags_read = 0
        self._stack = [_OpenTag("", self.elements[0], False, 0)]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        is_block = tag not in _INLINE_TAGS and tag not in _EMBEDDED_TAGS
        if is_block:
            self._end_block()
            self._close_implied(tag)
        elif tag == "a":
            self.handle_endtag("a")
        self._tags_read += 1
        _, element, is_skipped, _ = self._stack[-1]
        is_excluded, has_content_hint = self._judge(tag, attrs)
        if is_block:
            element = Element(
                tag, element, len(self.blocks), is_promising=has_content_hint
            )
            self.elements.append(element)
        self._stack.append(
            _OpenTag(tag, element, is_skipped or is_excluded, self._tags_read)
        )
        self._open[tag] += 1
        if (
            tag == "main"
            or ("role", "main") in attrs
            or tag == "h1"
            and self._open["article"]
        ):
            self._note_landmark()

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag] or tag in ("body", "html"):
            return
        depth = len(self._stack) - 1
        while self._stack[depth].tag != tag:
            depth -= 1
        if (
            tag in _INLINE_TAGS
            and self._stack[depth].element is not self._stack[-1].element
        ):
            self._stack[depth] = self._stack[depth]._replace(tag="")
            self._open[tag] -= 1
        else:
            self.close_elements(depth)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_skipped:
            self._parts.append(data)
            if self._open["a"]:
                self._link_chars += len(data.strip())

    def close_elements(self, depth: int) -> None:
        """Close all open tags at the given depth or deeper."""
        while len(self._stack) > depth:
            tag, element, is_skipped, _ = self._stack[-1]
            if tag == element.tag:
                if not is_skipped:
                    self._end_block()
                element.end = len(self.blocks)
            self._stack.pop()
            self._open[tag] -= 1

    def _note_landmark(self) -> None:
        if not self._stack[-1].is_skipped:
            self.shows_landmark = True
        elif not self.around_landmark:
            self.around_landmark = frozenset(entry.number for entry in self._stack)

    def _close_implied(self, tag: str) -> None:
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        while (
            self._stack[-1].element.tag in tags_to_close
            and self._stack[-1].tag not in _EMBEDDED_TAGS
        ):
            self.handle_endtag(self._stack[-1].element.tag)

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                element = self._stack[-1].element
                self.blocks.append(
                    Block(text, link_chars, element, self._open["form"] > 0)
                )
            self._parts, self._link_chars = [], 0

    def _judge(self, tag: str, attrs: list) -> tuple[bool, bool]:
        """Return whether to exclude the element, and whether its markup suggests article content."""
        in_article = self._open["article"] or self._open["main"]
        is_excluded = (
            tag in _EMBEDDED_TAGS
            or tag in _BOILERPLATE_TAGS
            and not (tag == "header" and in_article)
        )
        has_content_hint = tag in ("article", "main")
        is_wrapper = (
            tag in ("html", "body", "main") or self._tags_read in self._wrappers
        )
        for name, value in attrs:
            value = value or ""
            if name in ("class", "id") and not is_wrapper:
                words = set(re.findall("[a-z]+", _STATE_CLASS.sub("", value.lower())))
                is_excluded |= (
                    bool(words & _BOILERPLATE_KEYWORDS)
                    or "header" in words
                    and not in_article
                )
                has_content_hint |= bool(words & _CONTENT_KEYWORDS)
            elif name == "role":
                is_excluded |= value in _BOILERPLATE_ROLES
                has_content_hint |= value in ("article", "main")
            elif name == "style":
                is_excluded |= tag != "body" and bool(_HIDING_STYLE.search(value))
            else:
                is_excluded |= name == "hidden" or (name, value) == (
                    "aria-hidden",
                    "true",
                )
        return bool(is_excluded), has_content_hint
