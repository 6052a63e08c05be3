"""Parse HTML into leaf blocks of visible text."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Tag categories, based on the HTML standard's rules for rendering and optional end tags.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
PAGE_TAGS = frozenset(("html", "head", "body"))
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as has-sidebar or tag-cookies do not describe the element's own role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
MAX_DEPTH = 256


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element.

    ``path`` holds the tags and dot-prefixed attribute tokens of the element and its ancestors.
    """

    tag: str
    parent: "Element | None" = None
    path: frozenset[str] = frozenset()
    depth: int = 0
    is_shown: bool = True
    is_open: bool = True

    def enclosing_block(self) -> "Element":
        element = self
        while element.parent and element.tag not in BLOCK_TAGS:
            element = element.parent
        return element


@dataclass(slots=True)
class TextBlock:
    """A text span without line breaks, and the innermost element that fully contains it."""

    text: str
    owner: Element
    link_share: float


def parse_blocks(html: str) -> list[TextBlock]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is accepted: missing end tags are inferred and unmatched ones are ignored.
    Elements nested deeper than ``MAX_DEPTH`` still break lines and keep their text, but are not
    added to the path.
    """
    parser = _BlockParser()
    parser.feed(OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[TextBlock] = []
        self._current = Element("body")
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._owner: Element | None = None
        self._link_characters = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            if self._current.is_shown:
                self.end_block()
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while (
                tag != "br"
                and (block := self._current.enclosing_block()).tag in tags_to_close
            ):
                self._close(block)
        parent = self._current
        is_shown = parent.is_shown and tag not in NON_CONTENT_TAGS
        path_tokens = [tag]
        for name, value in attrs:
            if name in NAMING_ATTRIBUTES and value:
                words = NAME_TOKEN_PATTERN.findall(
                    MODIFIER_CLASS_PATTERN.sub("", value)
                )
                path_tokens += [f".{word.lower()}" for word in words]
            elif (
                name == "hidden"
                or name == "style"
                and HIDDEN_STYLE_PATTERN.search(value or "")
            ):
                is_shown = False
        is_too_deep = parent.depth >= MAX_DEPTH and is_shown == parent.is_shown
        if not (tag in VOID_TAGS or tag in PAGE_TAGS or is_too_deep):
            path = parent.path.union(path_tokens)
            self._current = Element(tag, parent, path, parent.depth + 1, is_shown)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self._current.enclosing_block().is_shown:
            self.end_block()
        if self._open_tags[tag]:
            element = self._current
            while element.tag != tag:
                element = element.parent
            self._close(element)

    def handle_data(self, data: str) -> None:
        if not self._current.is_shown:
            return
        self._parts.append(data)
        if visible_text := data.strip():
            self._owner = self._owner or self._current
            while not self._owner.is_open:
                self._owner = self._owner.parent
            self._link_characters += len(visible_text) * ("a" in self._current.path)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. Some versions of the base class raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._owner:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                TextBlock(text, self._owner, min(self._link_characters / len(text), 1))
            )
        self._parts, self._owner, self._link_characters = [], None, 0

    def _close(self, element: Element) -> None:
        while element.is_open:
            self._current.is_open = False
            self._open_tags[self._current.tag] -= 1
            self._current = self._current.parent
