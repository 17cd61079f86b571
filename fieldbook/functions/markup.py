"""Anchor extraction from page markup: the one per-row Python helper.

Spark's built-in ``xpath`` fails the whole query on one malformed page and a
regular expression cannot follow nested containers, so each page's XHTML is
read with the standard-library expat parser inside an Arrow UDF, about a
megabyte of markup at a time.  Only the small parser runs in Python;
everything around it (splitting, normalizing, distinct, grouping, ranking)
stays in Spark.

Strict reading follows XML rules: at the first point where the text is not
well-formed (a bare '&', an undefined entity such as ``&nbsp;``, a mismatched
tag) reading stops and the hrefs seen before it are kept.  No external
definitions are loaded.

The container is an element whose tag name matches ``tag`` in any case and
whose attribute named exactly ``id`` matches ``container_id`` in any case
(``container_id=None`` accepts any such element).  Every anchor (any case)
at any depth inside a container contributes its ``href`` value.
"""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable
from html.parser import HTMLParser
from xml.parsers import expat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_TAG = "div"
DEFAULT_CONTAINER_ID = "bodyContent"

#: Markup held as Python text at once; a longer page is read on its own.
SLICE_BYTES = 1 << 20

STRICT_RESULT = T.StructType([
    T.StructField("hrefs", T.ArrayType(T.StringType(), False), False),
    T.StructField("well_formed", T.BooleanType(), False),
])

# Elements that never have an end tag in HTML, so lenient reading does not
# wait for one.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link",
    "meta", "param", "source", "track", "wbr",
})


class _ContainerTracker:
    """Counts open containers and collects anchors inside them."""

    def __init__(self, tag: str, container_id: str | None):
        self.tag = tag.lower()
        self.container_id = None if container_id is None else container_id.lower()
        self.open = []  # one flag per open element: is it a container
        self.depth = 0
        self.hrefs = []

    def is_container(self, name: str, attrs: dict) -> bool:
        if name.lower() != self.tag:
            return False
        if self.container_id is None:
            return True
        value = attrs.get("id")
        return value is not None and value.lower() == self.container_id

    def start(self, name: str, attrs: dict, closes_at_once: bool = False) -> None:
        if self.depth > 0 and name.lower() == "a":
            href = attrs.get("href")
            if href is not None:
                self.hrefs.append(href)
        if closes_at_once:
            return
        flag = self.is_container(name, attrs)
        self.open.append((name, flag))
        if flag:
            self.depth += 1

    def end(self) -> None:
        if self.open:
            _, flag = self.open.pop()
            if flag:
                self.depth -= 1


class _TextTracker(_ContainerTracker):
    """Collects the text inside containers too, with a line break wherever markup parts it."""

    def __init__(self, tag: str, container_id: str | None):
        super().__init__(tag, container_id)
        self.text = []

    def part(self, *_) -> None:
        if self.depth > 0:
            self.text.append("\n")

    def characters(self, data: str) -> None:
        if self.depth > 0:
            self.text.append(data)


STANDALONE = '<?xml version="1.0" standalone="yes"?>'
XML_DECLARATION = re.compile(r"\A<\?xml\s[^>]*\?>")


def strict_container_hrefs(html: str | None, tag: str = DEFAULT_TAG,
                           container_id: str | None = DEFAULT_CONTAINER_ID) -> tuple[list[str], bool]:
    """(hrefs inside containers in document order, whether the whole text is well-formed XML).

    Pages are read as standalone, so an entity that only an external document
    type could define ends the reading like any other undefined entity.
    """
    if html is None:
        return [], False
    tracker = _ContainerTracker(tag, container_id)
    parser = expat.ParserCreate()
    parser.StartElementHandler = tracker.start
    parser.EndElementHandler = lambda name: tracker.end()
    return tracker.hrefs, _parse(parser, html)


def _parse(parser: expat.XMLParserType, html: str) -> bool:
    """Read ``html`` as far as it is well-formed, and tell whether all of it is."""
    try:
        parser.Parse(STANDALONE + XML_DECLARATION.sub("", html, count=1), True)
        return True
    except expat.ExpatError:
        return False


def strict_container_text(html: str | None, tag: str = DEFAULT_TAG,
                          container_id: str | None = DEFAULT_CONTAINER_ID) -> tuple[list[str], str]:
    """(hrefs, text) inside containers, read as ``strict_container_hrefs`` does.

    Tags, comments and processing instructions part the text by a line break.
    """
    if html is None:
        return [], ""
    tracker = _TextTracker(tag, container_id)
    parser = expat.ParserCreate()

    def start(name: str, attrs: dict) -> None:
        tracker.part()
        tracker.start(name, attrs)

    def end(name: str) -> None:
        tracker.part()
        tracker.end()

    parser.StartElementHandler, parser.EndElementHandler = start, end
    parser.CommentHandler = parser.ProcessingInstructionHandler = tracker.part
    parser.CharacterDataHandler = tracker.characters
    _parse(parser, html)
    return tracker.hrefs, "".join(tracker.text)


class _LenientReader(HTMLParser):
    def __init__(self, tracker: _ContainerTracker):
        super().__init__(convert_charrefs=True)
        self.tracker = tracker

    def handle_starttag(self, tag, attrs):
        self.tracker.start(tag, dict(attrs), closes_at_once=tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self.tracker.start(tag, dict(attrs), closes_at_once=True)

    def handle_endtag(self, tag):
        # close up to the matching open element; ignore stray end tags
        names = [name for name, _ in self.tracker.open]
        if tag in names:
            while self.tracker.open:
                name, _ = self.tracker.open[-1]
                self.tracker.end()
                if name == tag:
                    break


def lenient_container_hrefs(html: str | None, tag: str = DEFAULT_TAG,
                            container_id: str | None = DEFAULT_CONTAINER_ID) -> list[str]:
    """Container hrefs read with forgiving HTML rules (tag and attribute names fold case)."""
    if html is None:
        return []
    tracker = _ContainerTracker(tag, container_id)
    reader = _LenientReader(tracker)
    reader.feed(html)
    reader.close()
    return tracker.hrefs


def _release_memory() -> None:
    """Give freed memory back to the system; Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def parse_pages(html: pa.Array, parse: Callable[[str | None], object], kind: pa.DataType) -> pa.Array:
    """``parse`` of each page as an Arrow array, with about ``SLICE_BYTES`` of markup decoded at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(html), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    parts, begin = [pa.array([], kind)], 0
    while begin < len(html):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        parts.append(pa.array([parse(page) for page in html[begin:end].to_pylist()], kind))
        begin = end
    parsed = pa.concat_arrays(parts)
    del parts
    _release_memory()
    return parsed


def strict_links_udf(tag: str = DEFAULT_TAG, container_id: str | None = DEFAULT_CONTAINER_ID):
    """An Arrow UDF: html string -> struct<hrefs array<string>, well_formed boolean>."""
    kind = pa.struct([("hrefs", pa.list_(pa.string())), ("well_formed", pa.bool_())])

    def parse(page: str | None) -> dict:
        return dict(zip(("hrefs", "well_formed"), strict_container_hrefs(page, tag, container_id)))

    @F.arrow_udf(STRICT_RESULT)
    def strict_links(html: pa.Array) -> pa.Array:
        return parse_pages(html, parse, kind)

    return strict_links.asNondeterministic()  # so that filters on the result do not parse again


def strict_text_udf(tag: str = DEFAULT_TAG, container_id: str | None = DEFAULT_CONTAINER_ID):
    """An Arrow UDF: html string -> struct<hrefs array<string>, text string>."""
    kind = pa.struct([("hrefs", pa.list_(pa.string())), ("text", pa.string())])

    def parse(page: str | None) -> dict:
        return dict(zip(("hrefs", "text"), strict_container_text(page, tag, container_id)))

    @F.arrow_udf("hrefs array<string>, text string")
    def strict_text(html: pa.Array) -> pa.Array:
        return parse_pages(html, parse, kind)

    return strict_text.asNondeterministic()


def lenient_links_udf(tag: str = DEFAULT_TAG, container_id: str | None = DEFAULT_CONTAINER_ID):
    """An Arrow UDF: html string -> array<string> of container hrefs, read leniently."""

    @F.arrow_udf(T.ArrayType(T.StringType(), False))
    def lenient_links(html: pa.Array) -> pa.Array:
        return parse_pages(html, lambda page: lenient_container_hrefs(page, tag, container_id), pa.list_(pa.string()))

    return lenient_links.asNondeterministic()
