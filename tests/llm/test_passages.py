"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fieldbook.llm import passages, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(texts, window):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(window)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


@pytest.mark.parametrize(("window", "bits"), [(35, 20), (9, 20), (35, 9), (3, 12)])
def test_removed_words_equal_plain_count(spark, window, bits):
    rng = random.Random(window)
    vocabulary = [f"w{k}é" for k in range(300)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = [say(rng.randint(window, 2 * window)) for _ in range(6)]
    texts = [None, "", " \n", "one", "same " * 200, say(20000) + " " + shared[0], shared[1], shared[1] + " " + shared[1]]
    texts += [f"{say(rng.randint(0, 40))}\n{rng.choice(shared)}\t{say(rng.randint(0, 40))}" for _ in range(40)]
    texts += [say(window), say(window - 1)]
    rows = [(k % 50, t, "x") for k, t in enumerate(texts)] + [(None, texts[9], "x"), (3, "one", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, row_key string").repartition(5)
    out = passages.without_repeated_passages(table, window, bits)
    expected = [(r[0], *e) for r, e in zip(rows, _expected([r[1] for r in rows], window), strict=True)]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(expected, key=repr)


def test_no_documents(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_follow_chains(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, 7), (3, 5), (5, 900), (900, 1)]
    found = {r.node: r.component for r in repeats.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 141)}, 7: 7, 1: 1, 3: 1, 5: 1, 900: 1}
    assert repeats.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distinct", [False, True])
def test_shared_keys_across_batches(spark, distinct):
    rng = random.Random(1)
    rows = [(rng.randint(0, 60), rng.randint(0, 9)) for _ in range(90)] + [(5, k % 3) for k in range(50)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = repeats.rows_of_shared_keys(spark.createDataFrame(rows, "key long, member long"), distinct).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    own = sorted(set(rows)) if distinct else rows
    times = Counter(k for k, _ in own)
    least = {k: min(m for key, m in own if key == k) for k in times}
    assert sorted(map(tuple, found)) == sorted((k, m, least[k]) for k, m in own if times[k] > 1)
