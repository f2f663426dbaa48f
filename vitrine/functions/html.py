"""One-pass HTML scanning for stored pages, run on executors page by page.

Stored pages are often malformed: unclosed ``p`` tags, markup inside scripts, missing ``</html>``.
Spark's XPath functions need well-formed XML, so each page is scanned once with the standard
library's tolerant tokenizer and an open-element stack:

* tag names are case-insensitive; void elements (``br``, ``img``, ...) never open;
* an end tag closes the nearest open element with that name and everything opened inside it;
  a stray end tag that matches nothing open is ignored;
* elements still open at the end of input close there;
* ``script`` and ``style`` content is text, never markup;
* character references are decoded (``&nbsp;`` gives U+00A0) and nothing is trimmed.

Two scans are exposed as UDFs. They are plain ones, not Arrow ones: Spark hands a plain UDF a hundred
rows at a time, an Arrow UDF ten thousand, which a worker would have to hold as whole pages with all their
span texts.

* :func:`span_texts_udf` -- texts of all ``span`` elements in document order (a nested span after
  its parent; an element's text is all its descendant text), plus the span texts inside the first
  element carrying each of a few ids. A missing container gives null, one without spans ``[]``.
* :func:`card_links_udf` -- ``href`` of each ``a`` element whose class list holds a token.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# HTML void elements: they have no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)

# The listing page's containers, in the order their span lists are returned.
LISTING_CONTAINER_IDS = ("description-title", "price-box-container", "location")

# Class token that marks a listing card's anchor on a result page.
CARD_LINK_CLASS = "adcard__link"

_CLASS_SPLIT = re.compile(r"[ \t\n\r\f]+")


class _SpanScanner(HTMLParser):
    """Collects span texts page-wide and inside the first element with each container id."""

    def __init__(self, container_ids: tuple[str, ...]):
        super().__init__(convert_charrefs=True)
        self._container_ids = container_ids
        self._chunks: list[str] = []
        # Open elements: [tag, span_slot or -1, container index or -1].
        self._stack: list[list] = []
        self._span_texts: list[str | None] = []
        self._span_starts: list[int] = []
        self._containers: list[list[int] | None] = [None] * len(container_ids)
        self._open_containers: list[int] = []

    # -- tokenizer callbacks -------------------------------------------------------------------

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        self._open(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        self._open(tag, attrs)
        self._close_top()

    def handle_endtag(self, tag):
        stack = self._stack
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] == tag:
                while len(stack) > depth:
                    self._close_top()
                return
        # A stray end tag closes nothing.

    def handle_data(self, data):
        if data:
            self._chunks.append(data)

    # -- element bookkeeping -------------------------------------------------------------------

    def _open(self, tag, attrs):
        slot = -1
        if tag == "span":
            slot = len(self._span_texts)
            self._span_texts.append(None)
            self._span_starts.append(len(self._chunks))
            for c in self._open_containers:
                self._containers[c].append(slot)
        container = -1
        if attrs:
            element_id = None
            for key, value in attrs:
                if key == "id":
                    element_id = value
            if element_id is not None:
                for c, wanted in enumerate(self._container_ids):
                    if element_id == wanted and self._containers[c] is None:
                        self._containers[c] = []
                        self._open_containers.append(c)
                        container = c
                        break
        self._stack.append([tag, slot, container])

    def _close_top(self):
        _tag, slot, container = self._stack.pop()
        if slot >= 0:
            self._span_texts[slot] = "".join(self._chunks[self._span_starts[slot]:])
        if container >= 0:
            self._open_containers.remove(container)

    def finish(self):
        self.close()
        while self._stack:
            self._close_top()
        spans = [t if t is not None else "" for t in self._span_texts]
        containers = [
            None if slots is None else [spans[s] for s in slots] for slots in self._containers
        ]
        return spans, containers


class _LinkScanner(HTMLParser):
    """Collects ``href`` of anchors whose class list holds one token, in document order."""

    def __init__(self, class_token: str):
        super().__init__(convert_charrefs=True)
        self._token = class_token
        self.links: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a" or not attrs:
            return
        values = {}
        for key, value in attrs:
            values[key] = value
        classes = values.get("class")
        if classes is None or "href" not in values:
            return
        if self._token in _CLASS_SPLIT.split(classes):
            href = values["href"]
            self.links.append("" if href is None else href)

    handle_startendtag = handle_starttag


def scan_spans(html: str | None, container_ids: tuple[str, ...] = LISTING_CONTAINER_IDS):
    """Span texts of one page and of its containers; ``([], [None, ...])`` for a null page."""
    if html is None:
        return [], [None] * len(container_ids)
    scanner = _SpanScanner(container_ids)
    scanner.feed(html)
    return scanner.finish()


def scan_card_links(html: str | None, class_token: str = CARD_LINK_CLASS) -> list[str]:
    """Card links of one result page, in order, repeats kept; ``[]`` for a null page."""
    if html is None:
        return []
    scanner = _LinkScanner(class_token)
    scanner.feed(html)
    scanner.close()
    return scanner.links


STRING_ARRAY = T.ArrayType(T.StringType())

SPAN_SCAN_TYPE = T.StructType(
    [
        T.StructField("spans", STRING_ARRAY),
        T.StructField("title_spans", STRING_ARRAY),
        T.StructField("price_spans", STRING_ARRAY),
        T.StructField("location_spans", STRING_ARRAY),
    ]
)


@F.udf(SPAN_SCAN_TYPE, useArrow=False)
def _scan_listing_spans(html):
    spans, containers = scan_spans(html)
    return spans, *containers


# The scans are pure functions, but they are marked nondeterministic so that Catalyst never copies
# them into a pushed-down filter or a collapsed projection: each page is scanned exactly once.
_SCAN_LISTING_SPANS = _scan_listing_spans.asNondeterministic()


def span_texts_udf(html: Column) -> Column:
    """Struct ``(spans, title_spans, price_spans, location_spans)`` for the listing containers."""
    return _SCAN_LISTING_SPANS(html)


def _make_link_udf(class_token: str):
    @F.udf(STRING_ARRAY, useArrow=False)
    def _scan(html):
        return scan_card_links(html, class_token)

    return _scan.asNondeterministic()


_DEFAULT_LINK_UDF = _make_link_udf(CARD_LINK_CLASS)


def card_links_udf(html: Column, class_token: str = CARD_LINK_CLASS) -> Column:
    """Array of card-link ``href`` values of a result page (``[]`` for a null page)."""
    udf = _DEFAULT_LINK_UDF if class_token == CARD_LINK_CLASS else _make_link_udf(class_token)
    return udf(html)


# The scans run on executors, which need not have this package installed: ship this module's
# functions with the job instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
