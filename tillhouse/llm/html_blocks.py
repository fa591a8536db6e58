"""Parse HTML into leaf blocks: the text segments between block-level tags, with their enclosing elements."""

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Standard HTML elements, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rb rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_EMPTY_TAGS = frozenset(
    "area base body col embed head hr html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "option": {"option"}}

# Semantic flags inferred from an element's tag or from keywords in its class, id and role attributes.
_TAGS_BY_FLAG = {
    "article": "article",
    "main": "main",
    "navigation": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form label fieldset",
    "list": "ul ol dl",
    "table": "table",
    "quote": "blockquote pre figure",
}
_NAMES_BY_FLAG = {
    "named_content": r"article\w*|content|main\w*|post|entry|story|text|prose|body",
    "navigation": r"\w*nav|navi\w*|navbar|\w*menu\w*|breadcrumbs?|pager|pagination|toolbar|skip|tags",
    "header": r"header|masthead|topbar|hdr",
    "footer": r"\w*footer|foot|ftr|copyright|legal|contentinfo|colophon|imprint|disclaimer",
    "aside": r"side|sidebar\w*|aside|rail|widgets?|related|recommend\w*|popular|trending|share|sharing|social"
    r"|complementary|teasers?|byline",
    "form": r"newsletter|subscri\w+|signup|login|search",
    "notice": r"cookies?\w*|consent|gdpr|notice|alert|popup|modal|dialog|overlay|banner|paywall",
    "advert": r"ads?|adv|advert\w*|adsense|adsbygoogle|ad(?:box|slot|unit)|sponsor\w*|promo\w*",
    "comments": r"comments?|commentlist|repl(?:y|ies)|respond|responses|discussion|disqus",
}
ELEMENT_FLAGS = {
    name: 1 << bit for bit, name in enumerate({**_TAGS_BY_FLAG, **_NAMES_BY_FLAG})
}
_FLAG_BY_TAG = {
    tag: ELEMENT_FLAGS[flag]
    for flag, tags in _TAGS_BY_FLAG.items()
    for tag in tags.split()
}
_NAME_PATTERNS = [
    (ELEMENT_FLAGS[flag], re.compile(rf"\b(?:{names})\b"))
    for flag, names in _NAMES_BY_FLAG.items()
]

# Every alternative can terminate at the end of input, so unclosed markup is never rescanned.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_HINT = re.compile("hidden|none", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element containing the blocks from index ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None"
    traits: int
    hidden: bool
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


class Page:
    """A parsed HTML page, with ``blocks`` in document order and ``elements`` listed parents first.

    Malformed HTML is accepted: missing end tags are inferred and unmatched ones are ignored. Scripts, styles,
    controls and hidden elements produce no text. Character references are decoded and whitespace is collapsed.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("body", None, 0, False, 0)]
        self._current = self.elements[0]
        self._open: dict[str, int] = {}
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

        position = int(html.startswith("\N{BYTE ORDER MARK}"))
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in _INLINE_TAGS:
                self._inline(tag, bool(closing_slash), attributes)
            elif tag == "br":
                self._pieces.append(" ")
            elif closing_slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        self._add_text(html[position:])
        self._end_block()
        while self._current:
            self._leave()

    def _add_text(self, text: str) -> None:
        if self._current.hidden:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def _inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Handle an inline tag, tracking it as an element only when it is hidden."""
        if is_end_tag and self._open.get(tag):
            self._end(tag)
        elif not is_end_tag and (
            self._open.get(tag)
            or (
                _HIDDEN_HINT.search(attributes)
                and _classify_element(tag, attributes)[1]
            )
        ):
            self._enter(tag, attributes)
        elif tag == "a":
            self._in_link = not is_end_tag

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in _NON_TEXT_TAGS and not self._current.hidden:
            self._end_block()
        while (
            self._current.tag == "p" and tag not in _NON_TEXT_TAGS
        ) or tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
            self._leave()
        self._enter(tag, attributes)

    def _enter(self, tag: str, attributes: str) -> None:
        if tag in _EMPTY_TAGS or attributes.endswith("/"):
            return
        flags, is_hidden = _classify_element(tag, attributes)
        self._current = Element(
            tag,
            self._current,
            flags,
            is_hidden or self._current.hidden,
            len(self.blocks),
        )
        self.elements.append(self._current)
        self._open[tag] = self._open.get(tag, 0) + 1

    def _end(self, tag: str) -> None:
        while True:
            if not self._current.hidden:
                self._end_block()
            if not self._open.get(tag) or self._leave() == tag:
                return

    def _leave(self) -> str:
        element, self._current = self._current, self._current.parent
        element.end, self._in_link = len(self.blocks), False
        self._open[element.tag] = self._open.get(element.tag, 1) - 1
        return element.tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._current)
                )
            self._pieces, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's own flag bitmask and whether it hides its content."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    keywords = " ".join(
        _NAME_WORD.findall(
            " ".join(values.get(name, "") for name in ("class", "id", "role"))
        )
    ).lower()
    flags = _FLAG_BY_TAG.get(tag, 0) | sum(
        flag for flag, pattern in _NAME_PATTERNS if pattern.search(keywords)
    )
    return flags, tag in _NON_TEXT_TAGS or "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
