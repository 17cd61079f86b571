"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fieldbook.llm import spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def _low(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(rows):
    n = Counter()
    for i, text in rows:
        for run in map(_low, RUN.findall(text or "")):
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            n[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n) if n else []


@pytest.mark.parametrize("part_words", [4096, 5])
def test_groups_equal_comparison_of_all_pairs(spark, part_words):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.choice([4, 5, 6, 9, 12]))) for _ in range(60)]
    rows = []
    for i in range(160):
        said = []
        for _ in range(60):
            word = stems[min(int(rng.expovariate(0.1)), 59)]
            for _ in range(rng.choice([0, 0, 0, 0, 1, 2])):
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", "É", "aa"]) + word[at + rng.choice([0, 1]):]
            said.append(word.title() if rng.random() < 0.1 else word)
        rows.append((i, rng.choice([" ", "-", "€", "1"]).join(said)))
    long = "ab" * 400
    rows += [(None, "hello " * 300), (500, None), (501, ""), (502, "×÷ÿÀĀ x"), (503, f"{long} " * 9), (504, f"{long}a " * 3),
             (505, "a" * 5000), rows[0], rows[0]]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int").repartition(5)
    found = [tuple(r) for r in spelling.spelling_groups(table, part_words).collect()]
    assert sorted(found) == _expected(rows)
    assert any(form for _, form, *_ in found) and any(root not in (w, form) for w, form, root, *_ in found)
    assert spelling.spelling_groups(table.limit(0)).count() == 0


def test_checksums_continue():
    data = np.frombuffer(b"one two" + b"x" * 100 + b"yz", np.uint8)
    starts, ends = np.array([0, 4, 7, 109]), np.array([3, 7, 107, 109])
    before = np.array([zlib.crc32(b"12:"), 0, 7, 5], np.uint32)
    expected = [zlib.crc32(data[a:b].tobytes(), int(c)) for a, b, c in zip(starts, ends, before, strict=True)]
    assert spelling.checksums(data, starts, ends, before).tolist() == expected
