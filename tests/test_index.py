"""The search index against a plain count of words, on the stored dump and on small made-up pages."""

from __future__ import annotations

from collections import Counter

import regex

from fieldbook.functions import markup
from fieldbook.operators import index
from fieldbook.plans import graph

PAGES = [  # made-up pages
    'A:<html>out<div id="bodyContent">Red <b>r</b>ed RED caf\u00e9&#233;<!-- no -->x2\u00bd'
    '<div id="bodycontent">inner</div><a href="B.html" title="no">\u0391\u0392</a></div>out</html>',
    'A:<div id="bodyContent">red blue & lost</div>',
    'B:<p>nothing inside</p>',
    'T~alk:<div id="bodyContent">red</div>',
    'C:<div id="bodyContent"><![CDATA[a<b]]>c</div>',
]


def test_words_of_containers(spark, scratch):
    lines = spark.createDataFrame([(p,) for p in PAGES], "line string")
    stored = graph.run_search_index_job(lines, f"{scratch}/index", iterations=1)
    found = {(r.word, r.page): r.n for r in stored.collect()}
    assert found == {("red", "A"): 3, ("r", "A"): 1, ("ed", "A"): 1, ("caf\u00e9\u00e9", "A"): 1, ("x2", "A"): 1, ("inner", "A"): 1,
                     ("\u03b1\u03b2", "A"): 1, ("blue", "A"): 1, ("a", "C"): 1, ("bc", "C"): 1}
    assert [(r.page, r.n) for r in index.pages_with(stored, "RED").collect()] == [("A", 3)]
    plan = index.pages_with(stored, "red")._jdf.queryExecution().toString()
    assert "EqualTo(word,red)" in plan


def test_stored_dump(spark, sf001):
    stored = graph.search_index_job(spark, sf001)
    expected = Counter()
    for record in graph.page_records(spark, sf001).collect():
        _, text = markup.strict_container_text(record.html)
        assert markup.strict_container_hrefs(record.html)[0] == _
        expected.update((w.lower(), record.page) for w in regex.findall(r"[\p{L}\p{Nd}]+", text))
    assert {(r.word, r.page): r.n for r in stored.collect()} == expected
    ranks = {r.page: r.rank for r in graph.pagerank(spark, sf001).collect()}
    assert all(abs(r.rank - ranks[r.page]) < 1e-12 for r in stored.select("page", "rank").distinct().collect())
