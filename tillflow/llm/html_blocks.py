"""Parse HTML into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field, replace
from html import unescape
from itertools import pairwise


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
HIDDEN_TAGS = _names(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video"
)
RAW_TEXT_TAGS = _names("script style textarea title")
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADING_TAGS | _names(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul"
)

# Open elements that each start tag implicitly closes. Every block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": _names("li"),
    **dict.fromkeys(("dd", "dt"), _names("dd dt")),
    **dict.fromkeys(("td", "th"), _names("td th")),
    "tr": _names("td th tr"),
    **dict.fromkeys(("tbody", "tfoot"), _names("td th tr thead tbody")),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Matches a comment, tag or declaration. Unterminated ones match to the end to avoid rescanning.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVALID_CHAR_REF = re.compile(r"&#\d{20,};?")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(frozen=True)
class TagPath:
    """A path of block elements, stored as its parent path ID and its last element.

    ``labels`` are the words in that element's class, id and role. ``has_headline`` distinguishes an
    unlabelled element that contains an ``<h1>`` from its siblings. Path 0 is the page root.
    """

    parent: int
    tag: str
    labels: frozenset[str] = frozenset()
    has_headline: bool = False


@dataclass
class TextBlock:
    path: int
    text: str
    linked_chars: int


@dataclass
class _OpenElement:
    tag: str
    path: int
    unseen: bool = False
    linked: bool = False
    block_depth: int = 0
    has_headline: bool = False


@dataclass
class Page:
    """A parsed page: paths (parents first), blocks in page order, and element counts per path."""

    paths: list[TagPath] = field(default_factory=lambda: [TagPath(0, "body")])
    blocks: list[TextBlock] = field(default_factory=list)
    elements: Counter[int] = field(default_factory=Counter)


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    pos = 0
    while markup := _MARKUP.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        (closing_slash, tag, attributes), pos = markup.groups(""), markup.end()
        tag = tag.lower()
        if closing_slash:
            parser.end_tag(tag)
        elif tag in RAW_TEXT_TAGS:
            pos = _RAW_TEXT_END[tag].search(html, pos).end()
        elif tag:
            parser.start_tag(tag, attributes)
            if attributes.endswith("/") and tag != "a":
                parser.end_tag(tag)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.page


class _BlockParser:
    def __init__(self):
        self.page = Page()
        self._numbers: dict[TagPath, int] = {}
        self._open = [_OpenElement("body", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0

    def start_tag(self, tag: str, attribute_text: str) -> None:
        if tag in VOID_TAGS:
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end_implied(IMPLIED_END_TAGS.get(tag, ()))
        parent = self._open[-1]
        attributes = _parse_attributes(attribute_text)
        element = _OpenElement(tag, parent.path, block_depth=parent.block_depth)
        element.unseen = parent.unseen or tag in HIDDEN_TAGS or _is_hidden(attributes)
        element.linked = parent.linked or tag == "a" and "href" in attributes
        if tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            element.block_depth = len(self._open)
        if tag in BLOCK_TAGS and not element.unseen:
            self.end_block()
            if tag == "h1":
                self._note_headline()
            element.path = self._number(
                TagPath(parent.path, tag, _extract_labels(attributes))
            )
            self.page.elements[element.path] += 1
        self._open.append(element)
        self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.add_text(" ")

    def add_text(self, data: str) -> None:
        if data and not self._open[-1].unseen:
            data = unescape(_INVALID_CHAR_REF.sub("\ufffd", data))
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._open[-1].linked else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            linked_chars = min(self._linked_chars, len(text))
            self.page.blocks.append(TextBlock(self._open[-1].path, text, linked_chars))
        self._pieces, self._linked_chars = [], 0

    def _end_implied(self, tags_to_close: frozenset[str]) -> None:
        while (
            tag := self._open[self._open[-1].block_depth].tag
        ) == "p" or tag in tags_to_close:
            self.end_tag(tag)

    def _note_headline(self) -> None:
        """Assign separate paths to a headline's unlabelled ``<div>`` and ``<td>`` ancestors."""
        start = len(self._open)
        while start > 1 and not self._open[start - 1].has_headline:
            start -= 1
        for parent, element in pairwise(self._open[start - 1 :]):
            old_path = self.page.paths[element.path]
            is_unlabelled_container = (
                element.tag in ("div", "td") and not old_path.labels
            )
            new_path = replace(
                old_path, parent=parent.path, has_headline=is_unlabelled_container
            )
            element.path = (
                self._number(new_path) if element.tag in BLOCK_TAGS else parent.path
            )
            element.has_headline = True

    def _pop(self) -> str:
        if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _number(self, path: TagPath) -> int:
        if path not in self._numbers:
            self._numbers[path] = len(self.page.paths)
            self.page.paths.append(path)
        return self._numbers[path]


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)
    }


def _is_hidden(attributes: dict) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(attributes.get("style", "")))
    )


def _extract_labels(attributes: dict) -> frozenset[str]:
    text = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return frozenset(word.lower() for word in _LABEL_WORD.findall(text))
