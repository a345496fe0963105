"""Lenient HTML parsing into an element tree, with boilerplate detection."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

# Block elements that hold body text and are therefore never article containers.
TEXT_BLOCKS = frozenset(
    """address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    legend li ol p pre summary table tbody tfoot th thead tr ul""".split()
)
BLOCKS = TEXT_BLOCKS | frozenset(
    """article aside body center dialog div fieldset footer form header main menu nav section
    td""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCKS),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer iframe menu nav noscript object script
    select style svg template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
# Keywords in class names and ids that indicate user comments or other boilerplate.
_COMMENT_NAMES = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    consent cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related share sharing sidebar social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """An HTML element with its text nodes and child elements in document order."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content: list[Element | str] = []
        self.children: list[Element] = []
        self.in_article = parent is not None and (
            parent.in_article or parent.is_article
        )
        self.in_link = (
            tag == "a" and "href" in attributes or parent is not None and parent.in_link
        )

    @property
    def is_article(self) -> bool:
        """Whether the tag or role marks this element as main content."""
        return self.tag in ("article", "main") or self.attributes.get("role") == "main"

    def is_furniture(self) -> bool:
        """Return whether the tag, role or visibility marks this element as boilerplate."""
        if (
            self.tag in _BOILERPLATE_TAGS
            or self.tag == "header"
            and not self.in_article
        ):
            return True
        return bool(self.attributes) and (
            "hidden" in self.attributes
            or self.attributes.get("aria-hidden") == "true"
            or self.attributes.get("role") in _BOILERPLATE_ROLES
            or _HIDDEN_STYLE_PATTERN.search(self.attributes.get("style") or "")
            is not None
        )

    def seems_furniture(self) -> bool:
        """Return whether this element is a form or its class or id suggests boilerplate.

        This heuristic can also match elements that wrap the whole page.
        """
        if self.tag == "form" or not self.attributes:
            return self.tag == "form"
        if self.tag not in BLOCKS and self.parent.tag not in BLOCKS - TEXT_BLOCKS:
            return False
        class_and_id = " ".join(
            self.attributes.get(name) or "" for name in ("class", "id")
        )
        words = {word.lower() for word in _NAME_WORD.findall(class_and_id)}
        if self.is_article:
            return not words.isdisjoint(_COMMENT_NAMES)
        return (
            not words.isdisjoint(_BOILERPLATE_NAMES)
            or "header" in words
            and not self.in_article
        )

    def walk(
        self, predicate: Callable[[Element], bool] = lambda _: True
    ) -> Iterator[Element]:
        """Yield this element and its descendants in document order.

        Descendants that fail ``predicate`` are skipped along with their subtrees.
        """
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            stack.extend(filter(predicate, reversed(element.children)))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.body = self._current = Element("body", {}, None)
        self._open = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCKS:
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attrs), self._current)
        self._current.content.append(element)
        self._current.children.append(element)
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        self._current.content.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _close_implied(self, tags: set[str], boundary_tags: set[str]) -> None:
        element = self._current if any(self._open[tag] for tag in tags) else None
        while element is not None and element.tag not in boundary_tags:
            if element.tag in tags:
                self.handle_endtag(element.tag)
                return
            element = element.parent


def parse_page(html: str) -> Element:
    """Parse HTML into a body element, decoding character references and inferring end tags."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.body
