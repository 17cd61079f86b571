"""Ranked search for whole texts in a corpus, with a stored index.

A document's length enters its scores only through one whole number, its
normaliser.  The index groups documents with equal normalisers into strata.
Within a stratum a term's postings are sorted by how often the term occurs, and
what an occurrence adds to a score is worked out once for each such number.  The
most frequent posting of every query term bounds the scores in a stratum, so a
search visits the most promising strata first and skips those that can no longer
reach the best results.

Every part of the corpus is indexed where it is read: the index is as large as its
texts' distinct words, and no postings list moves between machines.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.repeats import stored
from fieldbook.llm.words import ALPHANUMERIC, find_spans, release_memory, text_bytes, text_slices, words_of

#: Part of a document's normaliser that follows its length, in percent.
LENGTH_SHARE = 75
#: Results for each query.
RESULTS = 10
#: Strata whose bounds are worked out at once.
STRATA = 256
#: Queries searched for together: their number, and the words at which no more are added.
BLOCK_QUERIES = 256
BLOCK_WORDS = 1 << 14
#: Hits that a task holds before it drops those that were overtaken.
HELD_HITS = 1 << 16
INDEX_SCHEMA = "m long, ids array<long>, terms array<long>, tfs array<int>, sizes array<int>, docs array<int>"


@dataclass
class Index:
    """Strata of documents: one row for each part of the corpus and normaliser ``m`` in it.

    ``ids`` are its documents.  Each term and number of occurrences stands in
    ``terms`` and ``tfs``; the next ``sizes`` entries of ``docs`` are the places of
    its documents in ``ids``.
    """

    strata: DataFrame
    n_documents: int


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences add to a score for each unit of the term's weight."""
    return 10**9 * tf // (1000 * tf + 8 * m)


def _runs(values: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    changes = reduce(np.logical_or, [v[1:] != v[:-1] for v in (values, *more)])
    return np.flatnonzero(np.concatenate([[len(values) > 0], changes]))


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _strata(part: pa.RecordBatch, n_documents: int, n_terms: int) -> pa.RecordBatch:
    """The index rows of some documents."""
    words, ids = words_of(part["text"], ALPHANUMERIC, fold=True), part["doc_id"].to_numpy()
    m = 100 - LENGTH_SHARE + LENGTH_SHARE * words.counts * n_documents // max(n_terms, 1)
    order = np.lexsort((ids, m))
    order = order[words.counts[order] > 0]
    firsts = np.append(_runs(m[order]), len(order))
    place, stratum = np.zeros(len(ids), np.int64), np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    place[order] = np.arange(len(order))
    vocabulary, codes = np.unique(words.hashes, return_inverse=True)
    doc = np.repeat(place, words.counts)
    postings, tf = np.unique((stratum[doc] * len(vocabulary) + codes) * len(order) + doc, return_counts=True)
    term, doc = postings // max(len(order), 1), postings % max(len(order), 1)
    by_tf = np.lexsort((tf, term))
    term, tf, doc = term[by_tf], tf[by_tf], doc[by_tf]
    begins = _runs(term, tf)
    sizes, term, tf = np.diff(np.append(begins, len(term))), term[begins], tf[begins]
    groups = np.searchsorted(term, np.arange(len(firsts)) * len(vocabulary))
    return pa.RecordBatch.from_arrays(
        [pa.array(m[order[firsts[:-1]]]), _lists(ids[order], firsts, pa.int64()),
         _lists(vocabulary[term % max(len(vocabulary), 1)].view(np.int64), groups, pa.int64()), _lists(tf, groups, pa.int32()),
         _lists(sizes, groups, pa.int32()), _lists(doc - firsts[stratum[doc]], np.append(begins, len(doc))[groups], pa.int32())],
        ["m", "ids", "terms", "tfs", "sizes", "docs"])


def build_index(documents: DataFrame) -> Index:
    """Index all ``documents`` (doc_id, text) in the shared folder.

    Terms are runs of digits, letters and non-ASCII characters, in any ASCII case.
    Null and empty texts have none and are never found; neither are rows without an
    id, which count nowhere.  Repeated rows are documents of their own, and other
    columns are ignored.
    """
    texts = documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts = np.diff(find_spans(*text_bytes(part["text"]), ALPHANUMERIC)[2])
            yield pa.RecordBatch.from_pydict({"documents": [int((counts > 0).sum())], "terms": [int(counts.sum())]})

    sums = texts.select("text").mapInArrow(measure, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    n_documents, n_terms = sums[0] or 0, sums[1] or 0

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield _strata(part, n_documents, n_terms)

    return Index(stored(texts.mapInArrow(index, INDEX_SCHEMA), "search-index"), n_documents)


def _blocks(queries: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Item ids and term hashes of the queries that have terms, a bounded number at a time."""
    ids, terms = [], []
    for item in queries.select("item_id", F.col("text").cast("string")).toLocalIterator():
        words = words_of(pa.array([item.text], pa.string()), ALPHANUMERIC, fold=True)
        if len(words.hashes):
            ids.append(item.item_id)
            terms.append(words.hashes.view(np.int64))
        if len(ids) == BLOCK_QUERIES or sum(map(len, terms)) >= BLOCK_WORDS:
            yield ids, terms
            ids, terms = [], []
    if ids:
        yield ids, terms


def _term_weights(index: Index, vocabulary: np.ndarray) -> np.ndarray:
    """Weight of each term: the higher, the fewer documents have it."""
    shared = index.strata.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(shared.value), np.int64)
        for part in _few_strata(batches):
            at, known = _known(part["terms"].flatten().to_numpy(), shared.value)
            found += np.bincount(at[known], part["sizes"].flatten().to_numpy()[known], len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["term", "df"])

    df = np.zeros(len(vocabulary), np.int64)
    for term, n in index.strata.select("terms", "sizes").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        df[term] = n
    return np.array([math.floor(1000 * math.log((2 * index.n_documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)


def _few_strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_memory()
    for batch in batches:
        for begin in range(0, batch.num_rows, STRATA):
            yield batch.slice(begin, STRATA)


def _known(terms: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each term in the sorted vocabulary, and whether it is there."""
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    return at, vocabulary[at] == terms


class TopHits:
    """The best hits of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.scores = k, np.zeros((queries, k))
        self.hits: list[np.ndarray] = []
        self.held = 0

    @property
    def least(self) -> np.ndarray:
        """The score that a new hit of each query must reach."""
        return self.scores[:, 0]

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take a score for each of ``queries`` and each document of ``ids``."""
        merged = np.concatenate([self.scores[queries], scores], 1)
        self.scores[queries] = np.partition(merged, -self.k, 1)[:, -self.k:]
        query, doc = np.nonzero((scores > 0) & (scores >= self.least[queries, None]))
        self.hits.append(np.stack([queries[query], ids[doc], scores[query, doc].astype(np.int64)]))
        self.held += len(query)
        if self.held > HELD_HITS + 2 * self.k * len(self.scores):
            self.best()

    def best(self) -> np.ndarray:
        """Query, doc_id and score of the ``k`` highest scores, smaller ids first among equals."""
        query, ids, scores = np.concatenate([np.zeros((3, 0), np.int64), *self.hits], 1)
        order = np.lexsort((ids, -scores, query))
        begins = _runs(query[order])
        place = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
        self.hits = [np.stack([query, ids, scores])[:, order[place < self.k]]]
        self.held = self.hits[0].shape[1]
        return self.hits[0]


def _visit(strata: pa.RecordBatch, vocabulary: np.ndarray, weights: np.ndarray, times: np.ndarray, top: TopHits) -> None:
    """Add the hits in some strata; ``times`` tells how often each query has each term."""
    m, ids = strata["m"].to_numpy(), strata["ids"]
    bounds = strata["terms"].offsets.to_numpy()
    at, known = _known(strata["terms"].flatten().to_numpy(), vocabulary)
    row = np.repeat(np.arange(len(m)), np.diff(bounds))[known]
    tf, sizes = strata["tfs"].flatten().to_numpy()[known].astype(np.int64), strata["sizes"].flatten().to_numpy()
    begins, docs = (np.cumsum(sizes) - sizes)[known], strata["docs"].flatten().to_numpy()
    term, sizes = at[known], sizes[known]
    worth = weights[term] * impact(tf, m[row])
    highest = np.zeros((len(m), len(vocabulary)), times.dtype)
    last = np.append(_runs(row, term)[1:], len(row))[:len(row)] - 1
    highest[row[last], term[last]] = worth[last]
    most = times @ highest.T
    edges = np.searchsorted(row, np.arange(len(m) + 1))
    for r in np.argsort(-most.max(0), kind="stable").tolist():
        queries = np.flatnonzero((most[:, r] > 0) & (most[:, r] >= top.least))
        if not len(queries):
            continue
        own = slice(edges[r], edges[r + 1])
        new = _runs(term[own])
        column = np.repeat(np.arange(len(new)), np.diff(np.append(new, edges[r + 1] - edges[r])))
        ends = np.cumsum(sizes[own])
        doc = docs[np.repeat(begins[own] - (ends - sizes[own]), sizes[own]) + np.arange(ends[-1])]
        own_ids = ids[r].values.to_numpy()
        added = np.zeros((len(own_ids), len(new)), times.dtype)
        added[doc, np.repeat(column, sizes[own])] = np.repeat(worth[own], sizes[own])
        top.add(queries, own_ids, times[np.ix_(queries, term[own][new])] @ added.T)


def _search_block(index: Index, ids: list, terms: list[np.ndarray], id_type: str, k: int) -> DataFrame:
    vocabulary = np.unique(np.concatenate(terms))
    weights = _term_weights(index, vocabulary)
    shared = index.strata.sparkSession.sparkContext.broadcast((vocabulary, weights, terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, terms = shared.value
        times = np.stack([np.bincount(np.searchsorted(vocabulary, own), minlength=len(vocabulary)) for own in terms])
        # Products of doubles are fast, and exact as long as no score can pass 2 ** 53.
        if int((times @ weights).max()) * 10**6 < 1 << 53:
            times = times.astype(np.float64)
        top = TopHits(len(terms), k)
        for part in _few_strata(batches):
            _visit(part, vocabulary, weights, times, top)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in top.best()], ["query", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = index.strata.sparkSession.createDataFrame(list(enumerate(ids)), f"query long, item_id {id_type}")
    hits = index.strata.mapInArrow(search, "query long, doc_id long, score long").withColumn("rank", rank).filter(F.col("rank") <= k)
    return stored(hits.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "search-results")


def search(index: Index, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each of ``queries`` (item_id, text).

    A score adds up over the query's terms, repeats included.  Of equal scores the
    smaller doc_id comes first.  Queries without a term in the corpus have no rows,
    and a repeated query is answered each time.  A large set of queries is searched
    for in blocks, each with a broadcast of bounded size, or that of its longest query.
    """
    id_type = queries.schema["item_id"].dataType.simpleString()
    found = [_search_block(index, ids, terms, id_type, k) for ids, terms in _blocks(queries)]
    empty = queries.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found) if found else empty


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    index = build_index(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
