"""Aligned lines and bounded shards on small made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from fieldbook.llm import lines, sharding

LINE = "{} and nine more words that fill a whole line"


@given(st.lists(st.integers(0, 12)), st.lists(st.integers(0, 12)))
def test_blocks_are_equal_and_in_order(a, b):
    last = (0, 0)
    for i, j, n in lines.common_blocks(a, b):
        assert i >= last[0] and j >= last[1] and a[i:i + n] == b[j:j + n] and n
        last = i + n, j + n


@given(st.permutations(range(8)), st.permutations(range(8)))
def test_distinct_lines_align_in_their_longest_common_order(a, b):
    length = [[0] * 9 for _ in range(9)]
    for i in range(8):
        for j in range(8):
            length[i + 1][j + 1] = length[i][j] + 1 if a[i] == b[j] else max(length[i][j + 1], length[i + 1][j])
    # Common ends are matched first, so the order found can be shorter, never longer.
    found = sum(n for _, _, n in lines.common_blocks(a, b))
    assert 1 <= found <= length[8][8]
    assert lines.common_blocks(a, a) == [(0, 0, 8)]


def test_later_documents_lose_aligned_blocks(spark):
    say = LINE.format
    rows = [
        (1, f"{say('a')}\n\n{say('b')}\nown 1"), (2, f"own 2\n{say('a')}\n{say('b')}"), (3, f"{say('b')}"),
        (4, "short\nlines\nof its own"), (5, "short\nbut else different"), (6, None), (7, ""), (None, say("a")),
        (8, say("a")), (8, say("a")), (9, f"{say('c')}\r\n" + say("c")), (10, f"x\n{say('c')}\r\ny\n"),
    ]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, row_key int, gone int").repartition(4)
    out = lines.with_repeated_lines_removed(table)
    assert out.columns == [*table.columns, "n_removed_lines"]
    found = sorted(((r.doc_id, r.text, r.n_removed_lines) for r in out.collect()), key=repr)
    changed = {2: ("own 2", 2), 3: ("", 1), 8: ("", 1), 10: ("x\ny\n", 1)}
    assert found == sorted(((i, *changed.get(i, (t, 0))) for i, t in rows), key=repr)
    kept = lines.without_repeated_lines(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted((i for i, _ in rows if i not in (3, 8)), key=repr)
    assert lines.with_repeated_lines_removed(table.limit(0)).count() == 0


def _kept(spark, texts):
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    return {r.doc_id: r.text for r in lines.with_repeated_lines_removed(table).collect()}


def test_a_block_goes_whatever_documents_hold_its_lines_first(spark):
    short = [f"{x} has four words" for x in "pqrs"]
    texts = {**dict(enumerate(short)), 10: "\n".join(short), 11: "\n".join(["own", *short])}
    assert _kept(spark, texts) == {**texts, 11: "own"}
    a, b = LINE.format("a"), LINE.format("b")
    assert _kept(spark, {1: f"{b}\n{a}", 2: f"{a}\n{b}", 3: f"{a}\n{b}"}) == {1: f"{b}\n{a}", 2: "", 3: ""}


def test_a_block_repeated_in_its_first_document_goes_from_later_ones(spark):
    a, b, c, p = map(LINE.format, "abcp")
    texts = {1: "\n".join([a, p, b, p, c]), 2: f"x\n{p}\ny", 3: f"{p}\nz\n{p}"}
    assert _kept(spark, texts) == {**texts, 2: "x\ny", 3: "z"}


def test_exactly_the_lines_in_blocks_of_earlier_documents_go(spark):
    rng = random.Random(9)
    own = {k: [rng.choice(["a", "b b", "c c c c", "d d d d d d d"]) for _ in range(rng.randint(0, 9))] for k in range(60)}
    blocks, expected = set(), {}
    for k, said in own.items():
        spans = [(i, j) for i in range(len(said)) for j in range(i + 1, len(said) + 1) if len(" ".join(said[i:j]).split()) >= lines.BLOCK_WORDS]
        gone = {n for i, j in spans if tuple(said[i:j]) in blocks for n in range(i, j)}
        expected[k] = "\n".join(x for n, x in enumerate(said) if n not in gone)
        blocks |= {tuple(said[i:j]) for i, j in spans}
    assert _kept(spark, {k: "\n".join(said) for k, said in own.items()}) == expected


def test_shards_fit_and_split_only_when_over_the_limit(spark):
    rng = random.Random(4)
    rows = [(k, "x" * rng.randint(0, 90), "z") for k in range(3000)]
    rows += [(None, None, "z"), (5000, "é" * 3000, "z"), (7, "same" * 100, "z"), (7, "same" * 100, "z"), (7, "same" * 100, "z")]
    table = spark.createDataFrame(rows, "doc_id long, text string, hash string")
    shards = defaultdict(list)
    for r in sharding.assign_shards(table, limit=1000).collect():
        shards[r.shard].append((r.doc_id, r.n_bytes))
    assert sorted((x for s in shards.values() for x in s), key=repr) == sorted(((i, len((t or "").encode())) for i, t, _ in rows), key=repr)
    size = {s: sum(n for _, n in own) for s, own in shards.items()}
    assert all(n <= 1000 or len(set(shards[s])) == 1 for s, n in size.items())
    for shard in shards:
        assert not any(other != shard and other.startswith(shard) for other in shards)
        if shard:
            assert sum(n for s, n in size.items() if s.startswith(shard[:-1])) > 1000
    assert {r.shard for r in sharding.assign_shards(table).collect()} == {""}
    assert sharding.assign_shards(table.limit(0)).count() == 0


def test_stored_shards_hold_all_documents(spark, scratch):
    rows = [(k, "x" * (k % 70), f"s{k % 3}", 7) for k in range(900)] + [(None, None, None, 7), (5, "é" * 900, "s", 7), (5, "é" * 900, "s", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int").repartition(3)
    for limit in (1500, 1 << 30):
        sharding.write_shards(table, f"{scratch}/{limit}", limit)
        found = sharding.read_shards(spark, f"{scratch}/{limit}")
        assert sorted(map(tuple, found.select("doc_id", "text", "source").collect()), key=repr) == sorted((r[:3] for r in rows), key=repr)
        assigned = sharding.assign_shards(table, limit).select("doc_id", "shard")
        assert sorted(map(tuple, found.select("doc_id", "shard").collect()), key=repr) == sorted(map(tuple, assigned.collect()), key=repr)
