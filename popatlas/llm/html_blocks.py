"""Segment a web page into text blocks annotated with features from its markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import islice

BLOCK_SCHEMA = "struct<text string, link_chars int, kind string, region string, in_core boolean, parent int, hops int>"

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_KIND_BY_TAG = dict.fromkeys(_HEADING_TAGS, "heading") | dict.fromkeys(
    ("p", "blockquote", "pre"), "paragraph"
)
_BLOCK_KIND_BY_TAG |= dict.fromkeys(("li", "dt", "dd", "td", "th"), "item")
_NON_TEXT_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas audio video select textarea button".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "article main section div form fieldset legend ul ol dl table caption tr figure figcaption address details "
    "summary center".split()
)
_BLOCK_LEVEL_TAGS = _CONTAINER_TAGS | _BOILERPLATE_TAGS | frozenset(_BLOCK_KIND_BY_TAG)
_UNSTACKED_TAGS = frozenset(
    "html head body area base br col embed hr img input link meta source track wbr".split()
)
# Maps elements whose end tag may be omitted to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_LEVEL_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
) | dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS | {"p"})

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_TOKEN_RE = re.compile(
    r"[A-Z]?[a-z]+(?![0-9]+[a-z])|[A-Z]+(?![a-z])|[0-9][a-z0-9]*"
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# A character reference with this many digits is not a valid code point, and may exceed the digit limit of int().
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{32,};?")


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    box: "_Element | None" = None
    mark: str = ""
    depth: int = 0
    number: int = 0
    is_unseen: bool = False
    is_link: bool = False
    in_article: bool = False
    region: str = "unmarked"
    in_core: bool = False
    prose: int = 0
    link_chars: int = 0


def extract_blocks(html: str) -> list[tuple]:
    """Return the visible blocks of a page in document order, as tuples matching ``BLOCK_SCHEMA``.

    ``region`` is "furniture" for boilerplate such as navigation and comments, "article" within an article or main
    element, "outside" if the page's article is elsewhere, and otherwise "unmarked". ``in_core`` flags blocks in the
    main container, the one with the most non-link text. ``parent`` is the index of the block's container, and
    ``hops`` is its tree distance from the previous block.
    """
    parser = _PageParser()
    # Match browser behaviour: treat marked sections as comments, and drop an unterminated trailing tag or comment.
    parser.feed(
        _OVERLONG_CHARREF_RE.sub("\ufffd", html).replace("<![", "<! [") + "<br>"
    )
    parser.end_block()
    main_container = _find_main_container(parser, _propagate_regions(parser))
    for element in parser.elements:
        element.in_core = (
            element is main_container
            or bool(element.parent)
            and element.parent.box.in_core
        )
    rows, previous = [], parser.elements[0]
    for text, link_chars, box in parser.blocks:
        region = box.region
        if region == "unmarked" and main_container.region == "article":
            region = "outside"
        elif (
            region == "article"
            and main_container.tag == "article"
            and not box.in_core
            and box.tag != "h1"
        ):
            region = "outside"
        parent = (box.parent or box).box.number
        rows.append(
            (
                text,
                link_chars,
                _BLOCK_KIND_BY_TAG.get(box.tag, "other"),
                region,
                box.in_core,
                parent,
                _tree_distance(previous, box),
            )
        )
        previous = box
    return rows


class _PageParser(HTMLParser):
    """Builds the element tree. An element's ``box`` is its nearest block-level ancestor, including itself."""

    def __init__(self):
        super().__init__()
        self.current = _Element("", None)
        self.current.box = self.current
        self.elements = [self.current]
        self.blocks = []
        self.n_open = Counter()
        self.pending, self.link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in _UNSTACKED_TAGS:
            if tag in ("br", "hr") and not self.current.is_unseen:
                self.end_block()
            return
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self.current.box.tag, ())
            and self.current.is_unseen == self.current.box.is_unseen
        ):
            self.handle_endtag(self.current.box.tag)
        parent, attributes = self.current, dict(attrs)
        element = self.current = _Element(
            tag,
            parent,
            parent.box,
            _classify_element(tag, attributes, parent.in_article),
        )
        self.n_open[tag] += 1
        is_hidden = bool(attributes) and (
            "hidden" in attributes
            or bool(_HIDDEN_STYLE_RE.search(attributes.get("style") or ""))
        )
        element.is_unseen = parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS
        element.is_link = parent.is_link or tag == "a" and "href" in attributes
        element.in_article = parent.in_article or tag == "article"
        if (
            tag in _BLOCK_LEVEL_TAGS
            and not parent.is_unseen
            or element.mark
            and "-" in tag
        ):
            self.end_block(parent.box)
            element.box, element.depth, element.number = (
                element,
                parent.box.depth + 1,
                len(self.elements),
            )
            self.elements.append(element)
        elif element.mark == "hint" and parent.box.tag != "pre":
            element.is_unseen = True

    def handle_endtag(self, tag):
        while self.n_open.get(tag):
            closed = self.current
            if closed.box is closed:
                self.end_block()
            self.n_open[closed.tag] -= 1
            self.current = closed.parent
            if closed.tag == tag:
                return

    def handle_data(self, data):
        if not self.current.is_unseen:
            self.pending.append(data)
            if self.current.is_link:
                self.link_chars += len(data.strip())

    def end_block(self, box: _Element | None = None):
        if self.pending:
            if text := " ".join("".join(self.pending).split()):
                self.blocks.append(
                    (text, min(self.link_chars, len(text)), box or self.current.box)
                )
            self.pending, self.link_chars = [], 0


def _classify_element(tag: str, attributes: dict, in_article: bool) -> str:
    """Classify an element by tag and attributes. An article's header holds its headline, so it is not boilerplate."""
    if tag in _BOILERPLATE_TAGS:
        return "" if in_article and tag == "header" else "furniture"
    attr_text = (
        attributes
        and " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).strip()
    )
    tokens = (
        {token.lower() for token in _NAME_TOKEN_RE.findall(attr_text)}
        if attr_text
        else set()
    )
    if in_article or not tokens.isdisjoint(("article", "entry", "post", "story")):
        tokens.discard("header")
    if tag == "form" or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS):
        return "hint"
    return (
        "article"
        if tag in ("article", "main") or attributes.get("role") == "main"
        else ""
    )


def _propagate_regions(parser: _PageParser) -> _Element | None:
    """Propagate region labels from parents to children, and return the headline element, if any.

    A boilerplate hint is ignored on an element that contains a landmark (main, h1 or article) and most of the
    non-link text, such as a wrapper with the class "has-sidebar".
    """
    root, *elements = parser.elements
    for text, link_chars, box in parser.blocks:
        box.prose += len(text) - link_chars
        box.link_chars += link_chars
    for element in reversed(elements):
        element.parent.box.prose += element.prose
        element.parent.box.link_chars += element.link_chars

    for landmark_tags in (("main", "h1"), ("article",)):
        wrappers = {element for element in elements if element.tag in landmark_tags}
        for element in reversed(elements):
            if element in wrappers:
                wrappers.add(element.parent.box)
                if element.mark == "hint" and 2 * element.prose > root.prose:
                    element.mark = (
                        "article" if element.tag in ("article", "main") else ""
                    )
        for element in elements:
            inherited = element.parent.box.region
            is_boilerplate = inherited == "furniture" or element.mark in (
                "furniture",
                "hint",
            )
            element.region = (
                "furniture" if is_boilerplate else element.mark or inherited
            )
        if headlines := [
            element
            for element in elements
            if element.tag == "h1" and element.region != "furniture"
        ]:
            return headlines[-1]
    return None


def _find_main_container(parser: _PageParser, headline: _Element | None) -> _Element:
    """Return the container with the most non-link text, boosting article elements and those with the headline."""
    headline_ancestors = set(_iter_block_ancestors(headline))
    articles = [
        box
        for box in parser.elements
        if box.tag == "article" and box.region == "article" and box.prose
    ]
    scores = Counter({box: 4 * box.prose for box in articles})
    for text, link_chars, box in parser.blocks:
        if box.region != "furniture" and not box.in_article:
            for container, weight in zip(
                _iter_block_ancestors(box), (box.tag not in _BLOCK_KIND_BY_TAG, 1, 0.5)
            ):
                scores[container] += (
                    weight
                    * (len(text) - link_chars)
                    * (2 if box.region == "article" else 1)
                )
    boosted = {
        *islice(_iter_block_ancestors(headline), 2),
        *headline_ancestors.intersection(articles),
    } - {parser.elements[0]}
    best = max(
        scores,
        key=lambda box: scores[box] * (1.9 if box in boosted else 1),
        default=parser.elements[0],
    )
    # An article's body is often a sibling of its headline, so expand to their common ancestor if that adds few links.
    for ancestor in islice(
        _iter_block_ancestors(best), 3 if best.tag != "article" else 0
    ):
        if ancestor in headline_ancestors:
            return (
                ancestor
                if ancestor.parent
                and 10 * (ancestor.link_chars - best.link_chars) < best.prose
                else best
            )
    return best


def _iter_block_ancestors(box: _Element | None) -> Iterator[_Element]:
    while box:
        yield box
        box = box.parent and box.parent.box


def _tree_distance(a: _Element, b: _Element) -> int:
    hops = 0
    while a is not b:
        a, b = (a.parent.box, b) if a.depth > b.depth else (a, b.parent.box)
        hops += 1
    return hops
