"""Reading stored listing and review pages.

A page is parsed once into a light element tree with the standard library's
``html.parser``; script and style content is never parsed as markup.  The
helpers below answer the few selector questions the extractors ask.  They
run inside Spark tasks, one page at a time.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
RAW_TEXT = {"script", "style"}
_SPACE = re.compile(r"\s+")


class Element:
    # No link to the parent: without cycles a page's tree is freed as soon as the page is done.
    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.classes = set((attrs.get("class") or "").split())
        self.children: list = []

    def has(self, tag: str | None = None, cls: str | None = None) -> bool:
        return (tag is None or self.tag == tag) and (cls is None or cls in self.classes)

    def elements(self):
        """Descendant elements in document order."""
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if isinstance(child, Element):
                yield child
                waiting += child.children[::-1]

    def find_all(self, tag: str | None = None, cls: str | None = None) -> list["Element"]:
        return [e for e in self.elements() if e.has(tag, cls)]

    def find(self, tag: str | None = None, cls: str | None = None) -> "Element | None":
        return next((e for e in self.elements() if e.has(tag, cls)), None)

    def select(self, *steps: tuple[str | None, str | None]) -> list["Element"]:
        """Descendant-combinator selection: each step is (tag, class)."""
        found = [self]
        for tag, cls in steps:
            seen, nxt = set(), []
            for base in found:
                for e in base.find_all(tag, cls):
                    if id(e) not in seen:
                        seen.add(id(e))
                        nxt.append(e)
            found = nxt
        return found

    def select_one(self, *steps) -> "Element | None":
        hits = self.select(*steps)
        return hits[0] if hits else None

    def raw_text(self) -> str:
        parts, waiting = [], self.children[::-1]
        while waiting:
            child = waiting.pop()
            if not isinstance(child, Element):
                parts.append(child)
            elif child.tag not in RAW_TEXT:
                waiting += child.children[::-1]
        return "".join(parts)

    def text(self) -> str:
        """Visible text: entities decoded, white-space runs as one space, trimmed."""
        return _SPACE.sub(" ", self.raw_text()).strip()

    def mentions(self, word: str) -> bool:
        """Whether the word occurs in any descendant's attributes or text."""
        inside = [self, *self.elements()]
        return (any(word in (v or "") for e in inside[1:] for v in e.attrs.values())
                or any(word in c for e in inside for c in e.children if isinstance(c, str)))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, dict(attrs))
        self.stack[-1].children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _text(el: Element | None) -> str | None:
    return el.text() if el is not None else None


def _href(el: Element | None, base: str) -> str | None:
    if el is None or el.attrs.get("href") is None:
        return None
    try:
        return urljoin(base, el.attrs["href"])
    except ValueError:
        return None


# The subrating labels the listing cards use, and the fields they fill.
SUBRATINGS = {"Academic Progress": "academic_progress", "Test Scores": "test_scores",
              "Equity": "equity_scores"}


def school_card(card: Element, page_url: str) -> dict:
    """The fields of one ``li.school-card``; absent elements give None."""
    name = card.select_one(("a", "name"))
    address = _text(card.select_one((None, "address")))
    rating = _text(card.select_one((None, "gs-rating"), (None, "circle-rating--search-page")))
    subs = {}
    for sub in card.select((None, "subratings"), (None, "subrating")):
        label = sub.find(None, "name")
        if label is None:
            continue
        subs[label.text()] = _text(sub.find(None, "circle-rating--xx-small"))
    review = next((a for a in card.find_all("a") if "/reviews/" in (a.attrs.get("href") or "")), None)
    header_link = next((a for div in card.find_all("div", "header") for a in div.children
                        if isinstance(a, Element) and a.tag == "a"), None)
    links = {"review_link": review, "school_link": header_link}
    found = {field: _href(a, page_url) for field, a in links.items()}
    bad = [field for field, a in links.items() if a is not None and a.attrs.get("href") and found[field] is None]
    return {
        "school_name": _text(name),
        "address": address.split("•", 1)[0].strip() if address is not None else None,
        "gs_rating": rating.split("/", 1)[0] if rating is not None else None,
        **{field: subs.get(label) for label, field in SUBRATINGS.items()},
        "school_types": [c.text() for c in card.select((None, "filter-chips"), (None, "filter-chip"))],
        "star_rating": _text(card.select_one((None, "user-rating"), (None, "five-stars"),
                                             (None, "rating-value"))),
        **found,
        "error": "missing name" if name is None else f"malformed {bad[0]}" if bad else None,
    }


def listing_cards(html: str | None, page_url: str) -> list[dict]:
    return [school_card(card, page_url) for card in parse(html).find_all("li", "school-card")]


def listing_summary(html: str | None, page_url: str) -> dict:
    """Card count, cards without a name link, and the next-page address."""
    doc = parse(html)
    cards = doc.find_all("li", "school-card")
    nxt = doc.find("a", "next_page")
    return {"cards": len(cards),
            "unnamed_cards": sum(1 for c in cards if c.select_one(("a", "name")) is None),
            "has_next": nxt is not None,
            "next_url": _href(nxt, page_url)}


def review_texts(html: str | None) -> list[str]:
    """Texts of the review spans, in page order; empty texts are dropped."""
    out = []
    for comment in parse(html).select(("div", "review-list-column"), ("div", "five-star-review"),
                                      ("div", "comment")):
        for span in comment.children:
            if isinstance(span, Element) and span.tag == "span":
                text = span.text()
                if text:
                    out.append(text)
    return out


def review_next_url(html: str | None, page_url: str) -> str | None:
    """The last enabled pagination button, when it points right."""
    buttons = [a for a in parse(html).find_all("a", "anchor-button") if "disabled" not in a.classes]
    if not buttons or not buttons[-1].mentions("icon-chevron-right"):
        return None
    return _href(buttons[-1], page_url)
