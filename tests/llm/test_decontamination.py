"""Benchmark matches against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from fieldbook.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        size = min(window, len(own))
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1 if size else 0):
            if tuple(words[k:k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(item_id) if item_id is not None else "")
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("block_words", [1 << 17, 30])
def test_matches_equal_plain_search(spark, block_words):
    rng = random.Random(5)
    say = lambda n, of="abc": " ".join(rng.choice(of) for _ in range(n))
    items = [(k, say(rng.randint(1, 14) if k % 5 else 2, "abcdé")) for k in range(20)]
    items += [(20, None), (21, ""), (None, "x Y"), (22, items[3][1]), (3, items[4][1])]
    docs = [(k, say(rng.randint(0, 60), "abcdé").replace(" ", rng.choice([" ", ", ", "\n"]))) for k in range(60)]
    docs += [(100, None), (101, ""), (102, "!!"), (None, "X y"), (5, "q " * 30000 + items[0][1])]
    table = spark.createDataFrame([(*d, "z") for d in docs], "doc_id long, text string, items string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.with_benchmark_matches(table, tests, "m", window=4, block_words=block_words).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert (row.m.n_words, row.m.hit_words, row.m["items"]) == _expected(row.text, items, 4), row.text[:80]


def test_passages_are_cut_and_covered_documents_removed(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before. {item.upper()}! " + "after " * 20, 9), (2, item, 9), (3, "clean text", 9), (4, None, 9), (5, "", 9)]
    table = spark.createDataFrame(docs, "doc_id long, text string, n_chars int")
    tests = spark.createDataFrame([(1, item)], "item_id long, text string")
    out = {r.doc_id: r.text for r in decontamination.decontaminate(table, tests).collect()}
    assert out == {1: "Before. ! " + "after " * 20, 3: "clean text", 4: None, 5: ""}
    same = decontamination.decontaminate(table, tests.limit(0))
    assert same.columns == table.columns and same.count() == 5
    assert decontamination.decontaminate(table.limit(0), tests).count() == 0
