"""Tokenises an HTML page into block-level tags and the text between them.

A token's key is a hash of its *role*, the path of block elements leading to it, so the same tag or
text at two different paths in a layout produces different tokens.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh64_intdigest

TEXT_BLOCK, CLOSE, OPEN, OPEN_CONTAINER, OPEN_ARTICLE = range(5)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])
          (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
        | [!?/][^>]*>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_NAMING_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""\shidden(?=[\s=]|$)|aria-hidden=["']?true|display:\s*none""", re.I
)
# CSS classes that describe a state or topic, like "has-sidebar", rather than the element itself.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|no|is|tag|category)[-_][\w-]*")

_CONTAINERS = frozenset("article center div main section td".split())
_PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_OTHER_BLOCKS = frozenset(
    "address caption dd details dl dt fieldset figcaption figure li ol summary table tbody tfoot "
    "th thead tr ul".split()
)
_BLOCKS = _CONTAINERS | _PROSE | _BOILERPLATE_TAGS | _OTHER_BLOCKS
_BREAKS = frozenset("br hr".split())
_NON_STRUCTURAL_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Each start tag implicitly closes the listed elements if their end tags were omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in class, id and role attributes that identify the boilerplate around an article.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)


class Token(NamedTuple):
    """A tag or text block. ``weight`` counts non-link characters; boilerplate has no ``text``."""

    key: int
    kind: int
    weight: int = 0
    text: str = ""


class _Element(NamedTuple):
    tag: str
    role: int
    is_furniture: bool
    is_content: bool
    unnamed_children: list[str]


def _token_key(label: str, role: int) -> int:
    return xxh64_intdigest(label.encode(errors="replace"), role) >> 1


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role names without digits, and whether it is boilerplate."""
    raw_names = _MODIFIER.sub("", " ".join(_NAMING_ATTRIBUTES.findall(attributes)))
    names = [name.lower() for name in re.findall("[A-Z]?[a-z]+|[A-Z]+", raw_names)]
    is_hidden = _HIDDEN.search(attributes) is not None
    return " ".join(names), is_hidden or not _BOILERPLATE_NAMES.isdisjoint(names)


class _PageTokeniser:
    def __init__(self, trust_names: bool):
        self.tokens = [Token(0, OPEN_CONTAINER)]
        self.outside_content: list[int] = []
        self._trust_names = trust_names
        self._stack = [_Element("", 0, False, False, [])]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False

    def read(self, page: str) -> None:
        parts = [*_MARKUP.split(page), None, None, None, None]
        for text, _, slash, tag, attributes in zip(*[iter(parts)] * 5, strict=True):
            if text:
                self._pieces.append(html.unescape(text))
                self._linked += len(self._pieces[-1]) if self._in_link else 0
            if tag and (tag := tag.lower()) not in _NON_STRUCTURAL_TAGS:
                if tag in _BREAKS:
                    self._pieces.append(" ")
                elif slash:
                    self._end_tag(tag)
                else:
                    self._start_tag(tag, attributes)
        while self._stack:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        names, has_boilerplate_attrs = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        self._in_link |= tag == "a" and "href" in attributes
        if (
            tag not in _BLOCKS
            and not has_boilerplate_attrs
            and tag != self._stack[-1].tag
        ):
            return
        self._flush()
        if tag in _BLOCKS:
            while self._stack[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close()
        parent = self._stack[-1]
        if not names and tag in ("div", "td"):
            # Distinguish unnamed layout elements by their position among siblings.
            parent.unnamed_children.append(tag)
            names = str(len(parent.unnamed_children))
        maybe_boilerplate = has_boilerplate_attrs or tag == "form"
        is_boilerplate = (tag in _BOILERPLATE_TAGS and tag != "form") or (
            maybe_boilerplate and self._trust_names
        )
        is_boilerplate = (is_boilerplate or parent.is_furniture) and tag != "main"
        is_content = parent.is_content or tag in ("article", "main")
        role = _token_key(f"<{tag} {names}", parent.role)
        self._stack.append(_Element(tag, role, is_boilerplate, is_content, []))
        self._open[tag] += 1
        kind = (
            OPEN_ARTICLE
            if tag == "article"
            else OPEN_CONTAINER if tag in _CONTAINERS else OPEN
        )
        self.tokens.append(Token(role, kind))

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            while self._close() != tag:
                pass
        elif tag in _BLOCKS:
            self._flush()

    def _close(self) -> str:
        self._flush()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._in_link = False
        self.tokens.append(Token(element.role ^ 1, CLOSE))
        return element.tag

    def _flush(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._stack[-1]
        weight = max(0, len(text) - self._linked)
        self._pieces, self._linked = [], 0
        is_menu = 5 * weight < len(text) and element.tag not in _PROSE
        if element.is_furniture or is_menu:
            self.tokens.append(Token(_token_key(text, element.role), TEXT_BLOCK))
        elif text:
            if not element.is_content:
                self.outside_content.append(len(self.tokens))
            self.tokens.append(
                Token(_token_key(text, element.role), TEXT_BLOCK, weight, text)
            )


def tokenise_page(page: str) -> list[Token]:
    """Return a page's tokens with balanced open and close tags, even for malformed HTML.

    Menus, forms and other boilerplate produce tokens with no text. If the page marks its content
    with ``article`` or ``main``, text outside those elements is dropped. If the attribute and form
    heuristics would remove all text (e.g. a form wraps the page), it is reparsed without them.
    """
    for trust_names in (True, False):
        tokeniser = _PageTokeniser(trust_names)
        tokeniser.read(page)
        n_text_blocks = sum(1 for token in tokeniser.tokens if token.text)
        if n_text_blocks:
            break
    if n_text_blocks > len(tokeniser.outside_content):
        for index in tokeniser.outside_content:
            tokeniser.tokens[index] = Token(tokeniser.tokens[index].key, TEXT_BLOCK)
    elif not trust_names:
        return [token._replace(weight=0, text="") for token in tokeniser.tokens]
    return tokeniser.tokens
