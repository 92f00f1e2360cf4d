"""Tokenize HTML into a sequence of tags and text, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, compress

WORDS, LINK_WORDS = "words", "link words"
CLASS_FEATURE_PREFIX = "class "

# HTML element categories: block-level (starts a new block of text), inline, and void (has no end tag).
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
INLINE_TAGS = frozenset(
    "a abbr b br cite code em font i img mark q s small span strong sub sup time u".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that only group other elements, and elements that HTML defines as separate from the surrounding content.
_CONTAINER_TAGS = frozenset("article aside div footer header main nav section".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]{1,30}|[A-Z]{1,30}(?![a-z])")
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass
class Token:
    """A tag, or the text between two tags."""

    symbol: str
    text: str = ""
    n_words: int = 0
    breaks_block: bool = False


@dataclass
class Element:
    """An element spanning tokens ``[first, end)``. ``marks`` holds features from its tag name, class, role and id."""

    name: str
    marks: tuple[str, ...]
    is_hidden: bool
    first: int
    end: int = 0

    @property
    def is_aside(self) -> bool:
        return self.name in _BOILERPLATE_TAGS


class Page:
    """The parsed tokens and elements of a page. Text that a browser would not render is skipped."""

    def __init__(self, markup: str):
        self.tokens: list[Token] = []
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self._n_open: Counter[str] = Counter()
        offset = 0
        for match in _MARKUP_RE.finditer(markup):
            self._add_text(markup[offset : match.start()])
            offset = match.end()
            if match["slash"]:
                self._add_end_tag(match["name"].lower())
            elif match["name"]:
                self._add_start_tag(match["name"].lower(), match["attributes"])
        self._add_text(markup[offset:])
        for element in self._open:
            element.end = len(self.tokens)
        self._words_before = [0, *accumulate(token.n_words for token in self.tokens)]

    def contexts(self) -> list[str]:
        """Return the symbol trigram centred on each token. Whitespace-only tokens are skipped and get an empty string."""
        mask = [
            token.n_words > 0 or token.symbol not in (WORDS, LINK_WORDS)
            for token in self.tokens
        ]
        symbols = ["", *(token.symbol for token in compress(self.tokens, mask)), ""]
        trigrams = map(" ".join, zip(symbols, symbols[1:], symbols[2:]))
        return [next(trigrams) if has_context else "" for has_context in mask]

    def landmark(self) -> range:
        """Return the token range of the main content landmark, or an empty range if it is missing or ambiguous.

        This is the innermost ``article`` or ``main`` containing the last ``h1``, or else the page's only such element.
        """
        landmarks = [
            range(element.first, element.end)
            for element in self.elements
            if element.name in ("article", "main")
        ]
        title_index = next(
            (
                element.first
                for element in reversed(self.elements)
                if element.name == "h1"
            ),
            -1,
        )
        return next(
            (
                span
                for span in reversed(landmarks)
                if title_index in span or len(landmarks) == 1
            ),
            range(0),
        )

    def without(
        self, is_boilerplate: Callable[[Element], bool], span: range
    ) -> list[int]:
        """Return the token indices in ``span``, excluding boilerplate elements.

        An element containing most of the span's words is treated as a wrapper and kept, unless it is a ``nav``.
        """
        indices, cursor = [], span.start
        for element in self.elements:
            start = max(element.first, cursor)
            end = min(element.end, span.stop)
            if start < end and is_boilerplate(element):
                if element.name == "nav" or 2 * self._n_words(
                    start, end
                ) <= self._n_words(span.start, span.stop):
                    indices += range(cursor, start)
                    indices += (
                        [element.first]
                        if self.tokens[element.first].breaks_block
                        else []
                    )
                    cursor = end
        return [*indices, *range(cursor, span.stop)]

    def text_of(self, indices: list[int]) -> str:
        """Render the given tokens as text, with one line per block and a blank line between blocks."""
        blocks = [[]]
        for token in map(self.tokens.__getitem__, indices):
            if token.breaks_block:
                blocks.append([])
            blocks[-1].append(token.text)
        return "\n\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._in_hidden:
            text = (
                html.unescape(_truncate_numeric_char_refs(raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.tokens.append(
                Token(
                    LINK_WORDS if self._n_open["a"] else WORDS, text, len(text.split())
                )
            )

    def _add_start_tag(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._close("p")
        if name == "a" or (name == "li" and self._open and self._open[-1].name == name):
            self._close(name)
        if name not in _VOID_TAGS and not attributes.endswith("/"):
            features, is_hidden = _parse_attributes(name, attributes)
            element = Element(
                name, features, is_hidden or self._in_hidden, len(self.tokens)
            )
            self.elements.append(element)
            self._open.append(element)
            self._n_open[name] += 1
        self.tokens.append(_make_tag_token("<", name))

    def _add_end_tag(self, name: str) -> None:
        closed_element = self._close(name)
        self.tokens.append(_make_tag_token("</", name))
        if closed_element:
            closed_element.end = len(self.tokens)

    def _close(self, name: str) -> Element | None:
        """Close the innermost open element with this tag name, along with any unclosed descendants."""
        while self._n_open[name]:
            element = self._open.pop()
            element.end = len(self.tokens)
            self._n_open[element.name] -= 1
            if element.name == name:
                return element
        return None

    def _n_words(self, start: int, end: int) -> int:
        return self._words_before[end] - self._words_before[start]

    @property
    def _in_hidden(self) -> bool:
        return bool(self._open) and self._open[-1].is_hidden


def _make_tag_token(prefix: str, name: str) -> Token:
    normalized_name = (
        "div"
        if name in _CONTAINER_TAGS
        else name if name in BLOCK_TAGS or name in INLINE_TAGS else "other"
    )
    return Token(
        f"{prefix}{normalized_name}>",
        " " if name == "br" else "",
        breaks_block=name in BLOCK_TAGS,
    )


def _parse_attributes(name: str, attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's features and whether it is hidden."""
    features = (
        [f"element {name}"]
        if name in _BOILERPLATE_TAGS or (name in _CONTAINER_TAGS and name != "div")
        else []
    )
    values = {key.lower(): value for key, value in _ATTRIBUTE_RE.findall(attributes)}
    for key, prefix in (
        ("class", CLASS_FEATURE_PREFIX),
        ("role", CLASS_FEATURE_PREFIX),
        ("id", "id "),
    ):
        # Skip heading ids, which only repeat the heading text.
        if key in values and not (key == "id" and re.fullmatch("h[1-6]", name)):
            features += sorted(
                {prefix + word.lower() for word in _NAME_WORD_RE.findall(values[key])}
            )
    is_hidden = (
        name in ("svg", "template")
        or "hidden" in values
        or _DISPLAY_NONE_RE.search(values.get("style", ""))
    )
    return tuple(features), bool(is_hidden)


def _truncate_numeric_char_refs(text: str) -> str:
    """Truncate decimal character references to eight digits (still out of range) to avoid Python's int parsing limit."""
    return re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
