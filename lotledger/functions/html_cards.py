"""Per-page helper: turn one stored result page into the fields the jobs need.

This is the only Python that touches rows. It goes through the tags of a page once
and returns its listing cards, the id text of each card photo, which photo is each
card's own, the alt text of the last pager image, and the advertised total.
Everything after that (pairing, typing, auditing, deduplication) runs as Spark
expressions.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa

# Elements that never have a closing tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Alt text of a listing photo, exactly as the site spells it.
LISTING_PHOTO_ALT = "챠량이미지"
# Alt text of the pager image that leads to a further page.
NEXT_PAGE_ALT = "다음"
# Class attribute of a listing card, compared as a whole string.
CARD_CLASS = "detailInfo srchTimedeal"

PHOTO_SRC = re.compile(r"^https://[\w.]+/\w+")

# Comments, scripts, styles and declarations hold no content; groups are the slash of a closing tag, the name and the attributes.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]++)))?""")

# Tags whose attributes matter.
READ_TAGS = frozenset(["div", "p", "ul", "span", "img", "h2"])


def photo_id_text(src: str) -> str | None:
    """Id text inside a listing photo URL, in either of the two URL layouts."""
    parts = src.split("/")
    try:
        if len(parts) == 10:
            return parts[7].split("_")[0]
        return parts[6].split("_")[1]
    except IndexError:
        return None


def attributes(text: str) -> dict[str, str]:
    out = {}
    if not text:
        return out
    for name, *values in ATTRIBUTE.findall(text):
        value = "".join(values)
        out[name.lower()] = unescape(value) if "&" in value else value
    return out


PARSED_FIELDS = ["has_result", "cards", "photo_ids", "own_ids", "pager_alt", "advertised_text"]
#: Pages taken from a batch at once: what a worker holds doesn't grow with the table.
PAGES_AT_ONCE = 32


def parse_page_batches(batches, schema: pa.Schema):
    """mapInArrow body: replaces the html column by the parsed page fields."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(start, PAGES_AT_ONCE)
            parsed = [parse_page(html.as_py()) for html in pages.column("html")]
            yield pa.RecordBatch.from_arrays([
                pa.array([p[field.name] for p in parsed], field.type) if field.name in PARSED_FIELDS else pages.column(field.name)
                for field in schema], names=schema.names)


class Card:
    """A listing card. Its texts are lists of pieces; None stands for a missing element."""

    __slots__ = ("name", "price", "offers", "details", "photo_id", "has_plans")

    def __init__(self, photo_id: str | None):
        self.name = self.price = self.details = None
        self.offers, self.has_plans, self.photo_id = [], False, photo_id

    def fields(self) -> dict:
        return {
            "name_text": None if self.name is None else "".join(self.name),
            "price_text": None if self.price is None else "".join(self.price),
            "offers": ["".join(t) for t in self.offers],
            "details": None if self.details is None else ["".join(t) for t in self.details],
        }


class Element:
    """An open element: texts that collect its content, and what it stands for."""

    __slots__ = ("tag", "texts", "role", "cards")

    def __init__(self, tag: str):
        self.tag, self.texts, self.role, self.cards = tag, [], None, []


class Page:
    """State of one pass over a page's tags. An element belongs to every card that is open around it."""

    def __init__(self):
        self.open: list[Element] = []
        self.texts: list[list[str]] = []
        self.cards, self.open_cards, self.photo_ids = [], [], []
        self.photo_id: str | None = None
        self.seen: set[str] = set()
        self.inside = {"result": 0, "paging": 0, "heading": 0}
        self.pager_alt, self.advertised = None, None

    def start(self, tag: str, attrs: dict[str, str]) -> Element:
        css = attrs.get("class", "")
        classes = css.split()
        element = Element(tag)
        if tag == "div":
            for role, name in (("result", "resultCnt"), ("paging", "paging")):
                if name in classes and role not in self.seen:
                    self.seen.add(role)
                    self.inside[role] += 1
                    element.role = role
            if css == CARD_CLASS and self.inside["result"]:
                element.role, element.cards = "card", [Card(self.photo_id)]
                self.photo_id = None
                self.cards += element.cards
            elif "carName" in classes:
                self._collect(element, [c for c in self.open_cards if c.name is None], "name")
        elif tag == "p":
            if "carExp" in classes:
                self._collect(element, [c for c in self.open_cards if c.price is None], "price")
            if "detailCarCon" in classes:
                element.role, element.cards = "details", [c for c in self.open_cards if c.details is None]
                for card in element.cards:
                    card.details = []
        elif tag == "ul" and "carPayMeth" in classes:
            element.role, element.cards = "plans", [c for c in self.open_cards if not c.has_plans]
            for card in element.cards:
                card.has_plans = True
        elif tag == "span":
            if "el-link--inner" in classes:
                for plans in [e for e in self.open if e.role == "plans"]:
                    self._append(element, [c.offers for c in plans.cards])
            if self.open and self.open[-1].role == "details":
                self._append(element, [c.details for c in self.open[-1].cards])
            if "textRed" in classes and self.inside["heading"] and self.advertised is None:
                self.advertised = []
                element.texts.append(self.advertised)
        elif tag == "h2" and "subTitle" in classes:
            element.role = "heading"
            self.inside["heading"] += 1
        elif tag == "img":
            if self.inside["result"] and attrs.get("alt") == LISTING_PHOTO_ALT and PHOTO_SRC.match(attrs.get("src", "")):
                self.photo_ids.append(photo_id_text(attrs["src"]))
                if not self.open_cards:  # a photo within a card stands neither before nor after it
                    self.photo_id = self.photo_ids[-1]
            if self.inside["paging"]:
                self.pager_alt = attrs.get("alt")
        return element

    @staticmethod
    def _collect(element: Element, cards: list[Card], field: str) -> None:
        for card in cards:
            text = []
            setattr(card, field, text)
            element.texts.append(text)

    @staticmethod
    def _append(element: Element, lists: list[list]) -> None:
        for texts in lists:
            texts.append([])
            element.texts.append(texts[-1])

    def enter(self, element: Element) -> None:
        self.open.append(element)
        self.texts += element.texts
        if element.role == "card":
            self.open_cards += element.cards

    def leave(self, tag: str) -> None:
        """Closes the innermost open ``tag`` and all that is still open within it."""
        if not self.open or self.open[-1].tag != tag and all(e.tag != tag for e in self.open):
            return
        while True:
            element = self.open.pop()
            if element.texts:
                self.texts = [t for t in self.texts if all(t is not own for own in element.texts)]
            if element.role == "card":
                self.open_cards.pop()
            elif element.role in self.inside:
                self.inside[element.role] -= 1
            if element.tag == tag:
                return


def parse_page(html: str) -> dict:
    """Cards, photo ids, each card's own photo, last pager alt and advertised count of one page."""
    page, end, html = Page(), 0, html or ""
    for found in TAG.finditer(html):
        if page.texts and found.start() > end:
            text = html[end:found.start()]
            text = unescape(text) if "&" in text else text
            for pieces in page.texts:
                pieces.append(text)
        end = found.end()
        closing, tag, rest = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            page.leave(tag)
            continue
        # Without attributes only a span can matter, by where it stands.
        element = page.start(tag, attributes(rest)) if tag in READ_TAGS and (rest or tag == "span") else Element(tag)
        if tag not in VOID_TAGS:
            page.enter(element)
            if rest.endswith("/"):
                page.leave(tag)
    return {
        "has_result": "result" in page.seen,
        "cards": [card.fields() for card in page.cards],
        "photo_ids": page.photo_ids,
        "own_ids": [card.photo_id for card in page.cards],
        "pager_alt": page.pager_alt,
        "advertised_text": None if page.advertised is None else "".join(page.advertised),
    }
