"""Removal of benchmark passages from training text.

The words of all test items form one generalised suffix automaton.  Training
words are streamed through it; the length of the longest match that ends at
each word tells where at least ``WINDOW`` item words recur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldbook.llm.repeats import stored
from fieldbook.llm.words import ALPHANUMERIC, Words, text_slices, words_of

WINDOW = 10
#: Item words in one automaton.  A larger benchmark is matched block by block,
#: so what is sent to the executors has a fixed bound.
BLOCK_WORDS = 1 << 17
MATCH_TYPE = "struct<n_words: long, hit_words: array<int>, items: array<string>>"


class SuffixAutomaton:
    """All substrings of several word sequences; each state knows the items it stands for."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, str, int]] = []
        for name, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                while self.length[self.link[state]] >= at:
                    state = self.link[state]
                if at >= window or at == len(words):
                    ends.append((state, name, min(at, window)))
        #: Per state, item names by the length of the window that ends there.
        self.windows: list[dict[int, set[str]]] = [{} for _ in self.next]
        for state, name, size in ends:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            self.windows[state].setdefault(size, set()).add(name)
        #: The nearest state on the way to the root, itself included, where a window ends.
        self.nearest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if self.windows[state] else self.nearest[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        copy = self._state(self.length[at] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(last word, length, items) of every window that occurs in ``words``."""
        state = matched = 0
        following, link, length = self.next, self.link, self.length
        for at, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state].get(word, 0)
            matched = matched + 1 if state else 0
            found = self.nearest[state]
            while found:
                for size, names in self.windows[found].items():
                    if size <= matched:
                        yield at, size, names
                found = self.nearest[link[found]]


def _runs(known: np.ndarray, words: Words, least: int) -> Iterator[tuple[int, int, int]]:
    """(row, first, end) of the runs of known words inside a row that are at least ``least`` long."""
    edges = known.astype(np.int8)
    begins, ends = edges.copy(), edges.copy()
    begins[1:] &= 1 - edges[:-1]
    ends[:-1] &= 1 - edges[1:]
    cuts = words.first[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(known))]
    begins[cuts], ends[cuts - 1] = edges[cuts], edges[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = ends - begins >= least
    rows = np.searchsorted(words.first, begins, "right") - 1
    yield from zip(rows[long].tolist(), begins[long].tolist(), ends[long].tolist(), strict=True)


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Items as word hashes, in one or more blocks; each ends with the item that reaches ``limit`` words."""
    block, size, given = [], 0, False
    for item in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        hashes = words_of(pa.array([item.text], pa.string()), ALPHANUMERIC, fold=True).hashes
        if len(hashes):
            block.append((item.item_id or "", hashes))
            size += len(hashes)
        if size >= limit:
            yield block
            block, size, given = [], 0, True
    if block or not given:
        yield block


def _matcher(spark: SparkSession, items: list[tuple[str, np.ndarray]], window: int):
    """A column function from text to matches, and the broadcast that it reads."""
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *(words for _, words in items)]))
    automaton = SuffixAutomaton([(name, np.searchsorted(vocabulary, words).tolist()) for name, words in items], window)
    shared = spark.sparkContext.broadcast((vocabulary, automaton))
    least = min([window, *(len(words) for _, words in items)])

    def match(column: pa.Array) -> pa.Array:
        vocabulary, automaton = shared.value
        words = words_of(column, ALPHANUMERIC, fold=True)
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        hit, found = np.zeros(len(at), bool), [set() for _ in range(len(column))]
        for row, begin, end in _runs(vocabulary[at] == words.hashes, words, least):
            for last, size, names in automaton.matches(at[begin:end].tolist()):
                hit[begin + last + 1 - size:begin + last + 1] = True
                found[row] |= names
        where = np.flatnonzero(hit)
        bounds = np.searchsorted(where, words.first)
        inside = where - np.repeat(words.first[:-1], np.diff(bounds))
        return pa.StructArray.from_arrays(
            [pa.array(words.counts, pa.int64()),
             pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(inside, pa.int32())),
             pa.array([sorted(x) for x in found], pa.list_(pa.string()))], ["n_words", "hit_words", "items"])

    @F.arrow_udf(MATCH_TYPE)
    def matcher(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [match(part.column("text")) for part in text_slices(iter([batch]))]
            yield pa.concat_arrays(parts) if parts else match(column)

    return matcher.asNondeterministic(), shared


def with_benchmark_matches(documents: DataFrame, benchmark: DataFrame, name: str = "benchmark_match",
                           window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` with a column telling which of its words recur from ``benchmark`` (item_id, text).

    A word is hit when it lies in ``window`` words in a row that also stand in
    an item; an item of fewer words counts as a whole.  The column ``name``
    (replaced if there is one) holds the number of words, the places of hit
    words and the ids of the items as text.  Words are runs of digits, letters
    and non-ASCII characters, in any ASCII case.  Null and empty texts have no
    words; items without words are never found; a null item id is empty text.

    A benchmark of more than ``block_words`` words is matched block by block.  The hits
    of a block are stored before the next one is sent to the executors.
    """
    blocks, text, key = _blocks(benchmark, block_words), F.col("text").cast("string"), f"{name}_key"
    first, _ = _matcher(documents.sparkSession, next(blocks), window)
    found, more = documents.withColumn(name, first(text)), []
    for block in blocks:
        match, shared = _matcher(documents.sparkSession, block, window)
        hits = documents.select(F.xxhash64(text).alias(key), match(text).alias("more"))
        more.append(stored(hits.filter(F.size("more.hit_words") > 0).dropDuplicates([key]), "benchmark-hits"))
        shared.unpersist()
    if not more:
        return found
    merged = lambda part: F.array_sort(F.array_distinct(F.flatten(F.collect_list(f"more.{part}"))))
    others = reduce(DataFrame.union, more).groupBy(key).agg(merged("hit_words").alias(f"{name}_words"), merged("items").alias(f"{name}_items"))
    united = lambda part, other: F.coalesce(F.array_sort(F.array_union(F.col(name)[part], F.col(other))), F.col(name)[part]).alias(part)
    return (found.withColumn(key, F.xxhash64(text)).join(others, key, "left")
            .withColumn(name, F.struct(F.col(name)["n_words"].alias("n_words"), united("hit_words", f"{name}_words"), united("items", f"{name}_items")))
            .select(*found.columns))


@F.arrow_udf(StringType())
def without_words(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Texts without the words at the given places and what stands between those next to each other."""
    out = []
    for text, hits in zip(texts, places, strict=True):
        if hits.as_py():
            words = words_of(pa.array([text.as_py()]), ALPHANUMERIC)
            hits = np.array(hits.as_py())
            begins = np.append(True, np.diff(hits) > 1)
            ends = np.append(begins[1:], True)
            raw, parts, at = words.data.tobytes(), [], 0
            for a, b in zip(words.starts[hits[begins]].tolist(), words.ends[hits[ends]].tolist(), strict=True):
                parts.append(raw[at:a])
                at = b
            out.append(b"".join([*parts, raw[at:]]).decode())
        else:
            out.append(text.as_py())
    return pa.array(out, pa.string())


def decontaminate(documents: DataFrame, benchmark: DataFrame, max_coverage: float = 0.5) -> DataFrame:
    """``documents`` with benchmark passages cut out of their texts.

    A document of which more than ``max_coverage`` of the words recur from the
    benchmark is removed.  All columns are kept, and rows without benchmark
    passages come back unchanged, null and empty texts included.
    """
    name = "_" + "_".join(documents.columns)
    match = F.col(name)
    hits = F.size(match["hit_words"])
    found = with_benchmark_matches(documents, benchmark, name)
    return (found.filter(hits <= max_coverage * match["n_words"])
            .withColumn("text", F.when(hits > 0, without_words(F.col("text"), match["hit_words"])).otherwise(F.col("text")))
            .drop(name))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside recurring benchmark windows, and the items they come from.

    ``items_sha256`` digests the item ids, sorted as text and joined by commas.
    """
    found = with_benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                   spark.read.parquet(f"{data_dir}/benchmark.parquet"), "match")
    items, n_hit = F.col("match.items"), F.size("match.hit_words").cast("long")
    return found.select("doc_id", "match.n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
