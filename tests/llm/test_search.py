"""Ranked search against scores of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from fieldbook.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def _expected(docs, items, k=10):
    terms = [(i, _terms(t)) for i, t, *_ in docs if i is not None]
    terms = [(i, own) for i, own in terms if own]
    n_all, total = len(terms), sum(own.total() for _, own in terms)
    df = Counter(t for _, own in terms for t in own)
    rows = []
    for item, text in items:
        scores, asked = [], _terms(text)
        for i, own in terms:
            m = 25 + 75 * own.total() * n_all // total
            score = sum(times * math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t, times in asked.items() if t in own)
            if score > 0:
                scores.append((-score, i))
        rows += [(item, place, i, -s) for place, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def _tables(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdefghijé" for b in "klmnop"] + ["The"] * 40
    say = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(words) for _ in range(n))
    docs = [(k, say(rng.choice([1, 3, 9, 9, 30, 200])), "x") for k in range(500)]
    docs += [(1000 + k, docs[7][1], "x") for k in range(40)]
    docs += [(2000, None, "x"), (2001, "", "x"), (2002, " .,", "x"), (None, say(9), "x"), (2003, say(30000), "x"), docs[3], docs[3]]
    items = [(k, say(rng.choice([1, 4, 20]))) for k in range(30)] + [(50, docs[7][1]), (51, "nowhere"), (52, None), (53, "THE the"), (53, "THE the"), (None, "ak")]
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string, m string").repartition(4), spark.createDataFrame(items, "item_id long, text string")


def test_results_equal_scores_of_all_documents(spark, monkeypatch):
    docs, items, documents, queries = _tables(spark)
    index = search.build_index(documents)
    assert index.strata.selectExpr("sum(size(ids))").first()[0] == sum(bool(_terms(t)) for i, t, _ in docs if i is not None)
    expected = _expected(docs, items)
    assert sorted(map(tuple, search.search(index, queries).collect()), key=repr) == expected
    monkeypatch.setattr(search, "BLOCK_QUERIES", 7)
    assert sorted(map(tuple, search.search(index, queries).collect()), key=repr) == expected


def test_scores_beyond_doubles_are_exact(spark):
    docs, _, documents, _ = _tables(spark)
    items = [("long", "ak bl " * 600_000)]
    queries = spark.createDataFrame(items, "item_id string, text string")
    assert sorted(map(tuple, search.search(search.build_index(documents), queries, 3).collect())) == _expected(docs, items, 3)


def test_nothing_to_find(spark):
    _, _, documents, queries = _tables(spark)
    assert search.search(search.build_index(documents.limit(0)), queries).count() == 0
    assert search.search(search.build_index(documents), queries.limit(0)).count() == 0
