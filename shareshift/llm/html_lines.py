"""Strip HTML markup and split a page into lines of text.

Most pages are served without their original line breaks, so lines are derived from the markup: one
per text block, with blank lines at the boundaries between layout containers. Elements identified
as boilerplate by their tag, role, class or id are removed along with the markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

ANYWHERE, IN_MAIN, IN_ARTICLE = range(3)

# HTML tag names, grouped by their function in a page.
RAW_TEXT_TAGS = "script style title textarea noscript template iframe noembed noframes"
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article center div main td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote body br caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hgroup hr legend li menu nav ol p pre section summary table tbody tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLICITLY_CLOSED_TAGS["tr"] = ("td", "th", "tr")

# ARIA roles, and words in class names and ids, that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar""".split()
)
# Class names that blogs and microformats use to mark a plain div as an article.
ARTICLE_NAMES = frozenset("h-entry hentry post".split())
# Class names with these prefixes describe a page's state or topic, as in "has-sidebar".
MODIFIER_WORDS = frozenset("category has is no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{RAW_TEXT_TAGS.replace(' ', '|')})(?![^\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\s*>|\Z))"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[!?/][^>]*>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncate to eight digits, which is already outside the Unicode range, because int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Line(NamedTuple):
    text: str
    link_chars: int
    box_edges: int  # container boundaries crossed since the previous line
    shared_boxes: int  # number of containers shared with the previous line
    zone: int
    is_headline: bool
    is_heading: bool  # true for any heading level
    depth: int  # number of enclosing layout containers


class _Element(NamedTuple):
    tag: str
    muted: bool
    zone: int
    depth: int  # layout container nesting depth, including this element


def extract_text_lines(page: str) -> list[Line]:
    """Return the page's text blocks, with character references decoded and whitespace collapsed.

    Unclosed and unmatched tags are handled as a browser would handle them. Runs in time linear in the page size.
    """
    parser = _parse_page(page, trust_articles=False)
    # Reparse if the only article with a headline was suppressed by a misleading wrapper name, like "content-sidebar".
    if parser.has_headed_article and not any(
        line.is_headline and line.zone == IN_ARTICLE for line in parser.lines
    ):
        parser = _parse_page(page, trust_articles=True)
    return parser.lines


def _parse_page(page: str, trust_articles: bool) -> _LineParser:
    parser, pos = _LineParser(trust_articles), 0
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[pos : markup.start()])
        pos = markup.end()
        if markup["closing"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[pos:])
    parser.end_line()
    return parser


class _LineParser:
    """Builds lines while tracking open block and boilerplate elements. Other inline tags only affect ``_in_link``."""

    def __init__(self, trust_articles: bool) -> None:
        self.lines: list[Line] = []
        self.has_headed_article = False
        self._article_has_body = False
        self._trust_articles = trust_articles
        self._stack = [_Element("", False, ANYWHERE, 0)]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._last_depth = self._lowest_depth = 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].muted:
            self._parts.append(
                text := html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
            )
            self._link_chars += len(text.strip()) if self._in_link else 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            # Treat text directly inside a container as a paragraph of the parent container.
            depth = (
                self._stack[-2].depth
                if element.tag in CONTAINER_TAGS
                else element.depth
            )
            shared_depth = min(self._lowest_depth, depth)
            boundaries = self._last_depth + depth - 2 * shared_depth
            is_headline = self._open["h1"] > 0
            is_heading = is_headline or element.tag in HEADING_TAGS
            self.lines.append(
                Line(
                    text,
                    self._link_chars,
                    boundaries,
                    shared_depth,
                    element.zone,
                    is_headline,
                    is_heading,
                    depth,
                )
            )
            self._article_has_body |= element.tag == "p" and not self._open["header"]
            self._last_depth = self._lowest_depth = depth
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            while tag != "br" and self._stack[-1].tag in (
                "p",
                *IMPLICITLY_CLOSED_TAGS.get(tag, ()),
            ):
                self._pop()
        if (
            tag in VOID_TAGS
            or raw_attributes.endswith("/")
            and tag not in BLOCK_TAGS
            and tag != "a"
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        self._in_link |= tag == "a" and "href" in attributes
        parent = self._stack[-1]
        zone = _classify_zone(tag, attributes)
        self.has_headed_article |= tag == "h1" and parent.zone == IN_ARTICLE
        is_boilerplate = _is_boilerplate(tag, attributes, parent.zone)
        if tag == "article":
            self._article_has_body &= self._open["article"] > 0
            # By HTML convention, nested articles listed after the outer article's body are user comments.
            is_boilerplate |= self._article_has_body and parent.tag in ("section", "li")
        if tag in BLOCK_TAGS or is_boilerplate or self._open[tag]:
            # A wrapper around the main element, or a form around an article, is a boilerplate false positive.
            overrides_parent = (
                zone == IN_MAIN
                or zone == IN_ARTICLE
                and (self._trust_articles or self._open["form"])
            )
            is_suppressed = is_boilerplate or parent.muted and not overrides_parent
            depth = parent.depth + (tag in CONTAINER_TAGS and parent.zone != IN_ARTICLE)
            self._stack.append(
                _Element(tag, is_suppressed, max(zone, parent.zone), depth)
            )
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in CONTAINER_TAGS
        if tag in BLOCK_TAGS:
            self.end_line()
        target_open_count = self._open[tag] - 1
        while 0 <= target_open_count < self._open[tag]:
            self._pop()

    def _pop(self) -> None:
        self._open[self._stack.pop().tag] -= 1
        self._lowest_depth = min(self._lowest_depth, self._stack[-1].depth)


def _classify_zone(tag: str, attributes: dict[str, str]) -> int:
    if (
        "article" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    ):
        return IN_ARTICLE
    if tag == "div" and not ARTICLE_NAMES.isdisjoint(
        attributes.get("class", "").split()
    ):
        return IN_ARTICLE
    return IN_MAIN if "main" in (tag, attributes.get("role")) else ANYWHERE


def _is_boilerplate(tag: str, attributes: dict[str, str], zone: int) -> bool:
    """Return whether an element's tag or attributes mark it as boilerplate. An article's own header is content."""
    if tag in NON_CONTENT_TAGS or tag == "header" and zone == ANYWHERE:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        return True
    # Heading and section ids are generated from their titles, so they can contain any word.
    names = attributes.get("class", "").split()
    if (
        len(_NAME_WORD.findall(element_id := attributes.get("id", ""))) == 1
        or tag in CONTAINER_TAGS
    ):
        names.append(element_id)
    for name in names:
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if MODIFIER_WORDS.isdisjoint(words[:1]):
            if (
                not BOILERPLATE_NAMES.isdisjoint(words)
                or words in (["header"], ["site", "header"])
                and zone == ANYWHERE
            ):
                return True
    return attributes.get("role") in BOILERPLATE_ROLES
