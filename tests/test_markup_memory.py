"""Memory of reading page markup."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from fieldbook.functions import markup


def test_a_batch_of_pages_is_not_decoded_at_once():
    page = '<div id="bodyContent"><a href="./A.html">a</a>' + "text " * 50_000 + "</div>"
    pages = pa.array([page, None, *[page] * 60])
    tracemalloc.start()
    try:
        parsed = markup.strict_links_udf().func(pages)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert parsed.to_pylist() == [{"hrefs": [], "well_formed": False} if html is None else
                                  {"hrefs": ["./A.html"], "well_formed": True} for html in pages.to_pylist()]
    assert peak < pages.nbytes / 4
