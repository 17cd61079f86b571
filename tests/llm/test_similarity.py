"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from fieldbook.llm import similarity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _set(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets, group = [_set(t) for _, t, *_ in rows], list(range(len(rows)))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                group[top(a)] = top(b)
    members = {}
    for k in range(len(rows)):
        members.setdefault(top(k), []).append(rows[k][0])
    least = {k: min((i for i in ids if i is not None), default=None) for k, ids in members.items()}
    return [(rows[k][0], len(sets[k]), least[top(k)]) for k in range(len(rows))]


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyzé") + rng.choice("xyz")
    texts = [None, "", " \t", "one", "One", "one two", "ONE TWO", "a b c d", "a b c d e", "É b c d", "é b c d"]
    passage = [word() for _ in range(60)]
    for _ in range(40):
        words = [word() for _ in range(rng.choice([6, 9, 12, 30, 66, 90, 300]))]
        if rng.random() < 0.5:
            words = passage + words[:rng.randint(5, 30)]
        for _ in range(rng.choice([1, 1, 2, 5])):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                at = rng.randrange(len(words))
                words = words[:at] + [word()] + words[at + rng.choice([0, 1]):]
    rows = [(k if k != 20 else None, t, "x") for k, t in enumerate(texts)] + [(15, texts[15], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, node string").repartition(4)
    found = similarity.near_duplicate_groups(table).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(_expected(rows), key=repr)
    kept = similarity.without_near_duplicates(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {None, *(i for i, _, c in _expected(rows) if i == c and i is not None)}


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 5, 1 << similarity.COUNTER_BITS)
    for _ in range(3000):
        size = int(np.exp(rng.uniform(0, 7.5)))
        a = rng.integers(0, 1 << 63, size, np.uint64)
        shared = -(-size * 3 // 4)
        extra = rng.integers(0, (4 * shared - 3 * size) // 3 + 1) if rng.random() < 0.5 else 0
        b = np.concatenate([a[:shared if not extra else size], rng.integers(0, 1 << 63, size // 3 if extra else 0, np.uint64)])
        a, b = np.unique(a), np.unique(b)
        assert 4 * len(np.intersect1d(a, b)) >= 3 * len(np.union1d(a, b))
        shared = np.intersect1d(similarity.signatures_of(a, counts), similarity.signatures_of(b, counts))
        assert len(shared) >= min(similarity._all_signatures(a)[1], similarity._all_signatures(b)[1]) > 0


def test_sketches_differ_in_no_more_bits_than_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 300, 5000):
        a = rng.integers(0, 1 << 63, size, np.uint64)
        b = np.concatenate([a[:size * 2 // 3], rng.integers(0, 1 << 63, size // 4, np.uint64)])
        apart = np.bitwise_count((similarity.sketch_of(a) ^ similarity.sketch_of(b)).view(np.uint64)).sum()
        assert apart <= len(np.setxor1d(a, b)) and (apart > size / 7 or size in (0, 1, 5000))


def test_one_row_of_a_group_stays_where_ids_repeat(spark):
    one, two, three = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    rows = [(1, one), (2, f"{one} end"), (2, two), (3, three), (3, three), (3, f"{three} end"), (4, ""), (4, ""), (None, one)]
    kept = similarity.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    found = sorted(((r.doc_id, (r.text or "")[:2]) for r in kept), key=repr)
    assert found == sorted([(1, "a0"), (2, "b0"), (3, "c0"), (4, ""), (4, ""), (None, "a0")], key=repr)


def test_no_documents(spark):
    assert similarity.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
