"""Extract the features used to score each word and tag of an HTML page.

A feature is a region (inside or outside the article or, if the markup declares none, the element
with the most prose) and a kind (such as paragraph text, link text or a layout tag). An element
marked as a menu, advert or other boilerplate collapses to a single tag, regardless of its content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from palmares.llm.markup import BLOCK_TAGS, Tag, tokenize

ARTICLE = "article"
BESIDE_ARTICLE = "beside article"
CORE = "core"
BESIDE_CORE = "beside core"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p", "br", "blockquote", "pre"}
_LIST_AND_TABLE_TAGS = frozenset(
    "ul ol li dl dt dd table caption thead tbody tfoot tr th td".split()
)
_CONTAINER_TAGS = frozenset("html body div td main article center".split())
_CODE_TAGS = ("pre", "code")
# Maps each element with an optional end tag to the open elements its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "option": {"option"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Tags, roles, and class or id names that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAME = re.compile(
    r"ads?|adsbygoogle|advert\w*|aside|banner|breadcrumbs?|comments?|commentlist|consent|cookies?"
    r"|copyright|disqus|foot|footer|gdpr|login|menu|menubar|modal|nav|navbar|navigation|newsletter"
    r"|notices?|pager|pagination|popup|promo|promotion|recommended|related|repl(?:y|ies)|respond"
    r"|shar(?:e|ing)|side|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|topbar|widgets?"
)
_HEADER_NAMES = frozenset(("header", "masthead"))
# Names such as has-sidebar or tag-cookies describe the page, not the element.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HINT_ATTRIBUTE = re.compile(r"class|id|role|hidden|style|itemprop", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_LONG_TEXT_WORDS = 25


class Item(NamedTuple):
    """A token and its feature. ``count`` is 1 for a tag and the word count for a text run."""

    token: Tag | str
    feature: tuple[str, str]
    count: int


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    start: int
    parent: _Element | None = None
    block: str = ""
    box: _Element | None = None
    stop: int = 0
    has_end_tag: bool = False
    is_furniture: bool = False
    is_article: bool = False
    has_headline: bool = False
    has_main: bool = False
    all_words: int = 0
    # The next three counts exclude boilerplate descendants.
    prose_words: int = 0
    link_words: int = 0
    links: int = 0
    nearby_prose: float = 0.0


def extract_page_features(html: str, trust_markup: bool = True) -> list[Item]:
    """Return the page's items in order. ``trust_markup=False`` ignores semantic markup hints."""
    return list(_Page(html, trust_markup).items())


class _Page:
    """A page's tokens and their enclosing elements, parsed without recursion."""

    def __init__(self, html: str, trust_markup: bool):
        self.trust_markup = trust_markup
        self.tokens = list(tokenize(html))
        self.counts = [
            _count_words(t) if isinstance(t, str) else 1 for t in self.tokens
        ]
        self.n_words = sum(
            n for n, t in zip(self.counts, self.tokens) if isinstance(t, str)
        )
        self.kinds: list[str] = []
        self.root = self.current = _Element("html", -1)
        self.opened_at: dict[int, _Element] = {}
        self.holders: dict[int, _Element] = {}
        self.open: Counter[str] = Counter()
        for index, token in enumerate(self.tokens):
            if isinstance(token, str):
                self._add_text(index)
                continue
            self.kinds.append(_tag_kind(token.name))
            if not token.closing:
                self._start(token, index)
            elif self.open[token.name] and token.name not in ("html", "body"):
                while self.current.name != token.name:
                    self._end(index)
                self.current.has_end_tag = True
                self._end(index)
        while self.current is not self.root:
            self._end(len(self.tokens))
        self.root.stop = len(self.tokens)

    def items(self) -> Iterator[Item]:
        token_indices = list(self._outside_furniture())
        main_element, inside_label, outside_label = self._centre(token_indices)
        for index in token_indices:
            region = (
                inside_label
                if main_element.start < index < main_element.stop
                else outside_label
            )
            element = self.opened_at.get(index)
            kind = (
                "furniture tag"
                if element and element.is_furniture
                else self.kinds[index]
            )
            yield Item(self.tokens[index], (region, kind), self.counts[index])

    def _add_text(self, index: int) -> None:
        parent, n_words = self.current, self.counts[index]
        parent.all_words += n_words
        if self.open["a"] and parent.block not in _HEADING_TAGS:
            parent.link_words += n_words
            self.kinds.append("link text")
            return
        parent.prose_words += n_words
        self.holders[index] = parent
        if parent.block in _PARAGRAPH_TAGS:
            self.kinds.append("paragraph text")
        else:
            self.kinds.append(
                "long text" if n_words >= _LONG_TEXT_WORDS else "short text"
            )

    def _start(self, tag: Tag, index: int) -> None:
        name = tag.name
        if name in BLOCK_TAGS and name != "br":
            while (
                self.current.block == "p"
                or self.current.block in _IMPLIED_END_TAGS.get(name, ())
            ):
                self._end(index)
        elif name == "a" and self.current.name == "a":
            self._end(index)
        is_self_closing = (
            tag.attributes.endswith("/") and name not in BLOCK_TAGS and name != "a"
        )
        if name in _VOID_TAGS or tag.content is not None or is_self_closing:
            return
        parent = self.current
        container = parent if parent.name in _CONTAINER_TAGS else parent.box
        element = _Element(
            name, index, parent, name if name in BLOCK_TAGS else parent.block, container
        )
        element.has_headline, element.links = name == "h1", int(name == "a")
        if self.trust_markup:
            self._read_declarations(tag, element)
        self.current = self.opened_at[index] = element
        self.open[name] += 1

    def _read_declarations(self, tag: Tag, element: _Element) -> None:
        attrs = (
            tag.parsed_attributes() if _HINT_ATTRIBUTE.search(tag.attributes) else {}
        )
        element.is_article = (
            tag.name == "article" or attrs.get("itemprop") == "articleBody"
        )
        element.has_main = tag.name == "main" or attrs.get("role") == "main"
        is_boilerplate = tag.name in _BOILERPLATE_TAGS
        is_header = tag.name == "header"
        if (
            attrs
            and tag.name not in ("html", "body")
            and not any(map(self.open.get, _CODE_TAGS))
        ):
            # Ignore heading ids, which are usually generated from the heading text.
            class_and_id = (
                attrs.get("class", "")
                + " "
                + attrs.get("id", "") * (tag.name not in _HEADING_TAGS)
            )
            names = [
                part.lower()
                for part in _NAME_PART.findall(_MODIFIER_CLASS.sub("", class_and_id))
            ]
            is_header |= (
                not _HEADER_NAMES.isdisjoint(names) and tag.name not in _HEADING_TAGS
            )
            is_boilerplate |= bool(
                any(map(_BOILERPLATE_NAME.fullmatch, names))
                or attrs.get("role") in _BOILERPLATE_ROLES
                or "hidden" in attrs
                or attrs.get("aria-hidden") == "true"
                or _HIDDEN_STYLE.search(attrs.get("style", ""))
            )
        # Keep headers inside an article, since they contain its headline.
        in_article = self.open["article"] or self.open["main"]
        element.is_furniture = is_boilerplate or (is_header and not in_article)

    def _end(self, stop: int) -> None:
        element = self.current
        parent = self.current.parent
        element.stop, self.current = stop, parent
        self.open[element.name] -= 1
        parent.all_words += element.all_words
        parent.has_main |= element.has_main
        if element.links >= 3 and element.link_words >= 4 * element.prose_words:
            is_content = (
                element.block in _PARAGRAPH_TAGS
                or element.has_headline
                or element.is_article
            )
            element.is_furniture |= not is_content
        # An element that wraps the article, such as a page-wide form, is not boilerplate.
        if element.has_main or (
            element.has_headline and 2 * element.all_words > self.n_words
        ):
            element.is_furniture = False
        if not element.is_furniture:
            parent.has_headline |= element.has_headline
            parent.prose_words += element.prose_words
            parent.link_words += element.link_words
            parent.links += element.links

    def _outside_furniture(self) -> Iterator[int]:
        index = 0
        while index < len(self.tokens):
            yield index
            element = self.opened_at.get(index)
            index = (
                element.stop + element.has_end_tag
                if element and element.is_furniture
                else index + 1
            )

    def _centre(self, token_indices: list[int]) -> tuple[_Element, str, str]:
        """Return the main content element and the region labels for inside and outside it."""
        elements = [
            self.opened_at[index] for index in token_indices if index in self.opened_at
        ]
        articles = [
            element
            for element in elements
            if element.is_article
            and (
                element.has_headline or 4 * element.prose_words >= self.root.prose_words
            )
        ]
        if articles:
            best = max(
                articles,
                key=lambda element: (element.has_headline, element.prose_words),
            )
            return best, ARTICLE, BESIDE_ARTICLE
        for index in token_indices:
            if parent := self.holders.get(index):
                container = parent if parent.name in _CONTAINER_TAGS else parent.box
                prose_score = self.counts[index] * (
                    0.3 if self.kinds[index] == "short text" else 1
                )
                container.nearby_prose += prose_score
                if container.box:
                    # Bare text in a container is often just one paragraph of the outer container.
                    container.box.nearby_prose += prose_score * (
                        0.4 if parent.block in _PARAGRAPH_TAGS else 0.7
                    )
        candidates = [*elements, self.root]
        best = max(
            candidates,
            key=lambda element: element.nearby_prose * (1 + 2 * element.has_headline),
        )
        return best, CORE, BESIDE_CORE


def _tag_kind(name: str) -> str:
    if name in _PARAGRAPH_TAGS:
        return "paragraph tag"
    if name in _LIST_AND_TABLE_TAGS:
        return "list tag"
    return "layout tag" if name in BLOCK_TAGS else "inline tag"


def _count_words(text: str) -> int:
    """Count words, with at least one per 12 characters to handle scripts written without spaces."""
    words = text.split()
    return max(len(words), sum(map(len, words)) // 12)
