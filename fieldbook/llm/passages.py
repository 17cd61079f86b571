"""Removal of passages that occur more than once in a corpus.

Repeats are found length by length.  A passage of ``WINDOW`` words can only
recur if the pieces inside it do, so each window is first judged by one
short piece of it (the one with the smallest hash, the same in every copy of the
window).  Windows whose piece recurs are judged by a piece of twice the length,
and so on until the piece is the window itself; everything else has dropped
out by then, and only the windows left are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.repeats import hash_filter, in_filter
from fieldbook.llm.words import Words, text_slices, window_hashes, words_of

WINDOW = 35
#: Size of the bit maps that carry one length's repeats to the next: 16 MB.
#: Fuller maps let more windows through to the exact comparison, never fewer.
FILTER_BITS = 27
CLEANED_TYPE = "struct<n_words: long, n_removed: long, kept: string>"


def piece_lengths(window: int) -> list[int]:
    """Lengths from about a quarter of the window, doubling up to it."""
    lengths = [window]
    while lengths[0] > 8 and len(lengths) < 3:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def _smallest_pieces(words: Words, length: int, window: int) -> np.ndarray:
    """For each place a window could start, the smallest hash of its pieces."""
    return _sliding(window_hashes(words.hashes, length), window - length + 1, np.minimum)


def _open_windows(words: Words, window: int, lengths: list[int], filters: list[np.ndarray]) -> np.ndarray:
    """Places where a window starts whose pieces recur at every length judged so far."""
    open_ = np.flatnonzero(words.room() >= window)
    for length, found in zip(lengths, filters, strict=False):
        if len(open_):
            open_ = open_[in_filter(found, _smallest_pieces(words, length, window)[open_])]
    return open_


def _piece_counts(documents: DataFrame, window: int, lengths: list[int], filters: list[np.ndarray]) -> DataFrame:
    """Pieces of the next length that stand for open windows, with their number of places."""
    shared = documents.sparkSession.sparkContext.broadcast(filters)
    length = lengths[len(filters)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = words_of(part.column("text"))
            windows = _open_windows(words, window, lengths, shared.value)
            if len(windows):
                pieces = window_hashes(words.hashes, length)
                smallest = np.zeros(len(words.hashes), np.uint64)
                smallest[windows] = _smallest_pieces(words, length, window)[windows]
                span = window - length + 1
                largest = _sliding(np.concatenate([np.zeros(span - 1, np.uint64), smallest]), span, np.maximum)
                chosen, places = np.unique(pieces[pieces == largest[:len(pieces)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(chosen.view(np.int64)), pa.array(places, pa.int64())],
                                                 ["piece", "places"])

    return documents.select("text").mapInArrow(work, "piece long, places long")


def _third_and_later(keys: np.ndarray) -> np.ndarray:
    """Whether a key already stands at two earlier places of ``keys``."""
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[2:]] = keys[order[2:]] == keys[order[:-2]]
    return later


def repeated_windows(documents: DataFrame, window: int = WINDOW, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(member, place) of every window of ``documents`` (row_key, text) that occurs elsewhere too.

    Two places of a window in one slice of text prove that it recurs, so only they
    go to the task that compares the window.  Its other places there are dealt
    out by document, and a very common window never gathers all its places.
    """
    lengths, filters = piece_lengths(window), []
    for _ in lengths[:-1]:
        counted = _piece_counts(documents, window, lengths, filters).groupBy("piece").agg(F.sum("places").alias("places"))
        filters.append(hash_filter(counted.filter("places > 1").select("piece"), filter_bits))
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = words_of(part.column("text"))
            windows = _open_windows(words, window, lengths, shared.value)
            if len(windows):
                rows = np.searchsorted(words.first, windows, "right") - 1
                keys = window_hashes(words.hashes, window)[windows].view(np.int64)
                members, proven = part.column("row_key").to_numpy()[rows], _third_and_later(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(proven, members, keys)), pa.array(proven), pa.array(members),
                     pa.array(windows - words.first[rows], pa.int32())], ["key", "proven", "member", "place"])

    found = documents.select("row_key", "text").mapInArrow(work, "key long, proven boolean, member long, place int")
    alike = F.count(F.lit(1)).over(Window.partitionBy("key", "proven"))
    return found.withColumn("alike", alike).filter("proven OR alike > 1").select("member", "place")


def _clean(texts: pa.Array, places: pa.Array, window: int) -> pa.Array:
    words = words_of(texts)
    data, counts = words.data.tobytes(), words.counts
    removed, kept = np.zeros(len(counts), np.int64), []
    for row, found in enumerate(places):
        first, n = int(words.first[row]), int(counts[row])
        gone = np.zeros(n + 1, np.int64)
        if found.is_valid:
            starts = np.unique(found.values.to_numpy())
            gone[starts] += 1
            gone[starts + window] -= 1
        left = np.flatnonzero(np.cumsum(gone)[:n] == 0) + first
        removed[row] = n - len(left)
        kept.append(b" ".join([data[a:b] for a, b in zip(words.starts[left].tolist(), words.ends[left].tolist(), strict=True)]))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
        ["n_words", "n_removed", "kept"])


def without_repeated_passages(documents: DataFrame, window: int = WINDOW, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its words, how many were removed, and the text kept.

    A word is removed when it lies in ``window`` words in a row that also start
    at any other place of the corpus, the same document and all copies included.
    Kept words are joined by single spaces.  Null and empty texts have no words;
    repeated rows are copies of each other; other columns are ignored.
    """
    keyed = documents.select("doc_id", F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("row_key"))
    places = (repeated_windows(keyed, window, filter_bits).groupBy(F.col("member").alias("row_key"))
              .agg(F.collect_set("place").alias("places")))

    @F.arrow_udf(CLEANED_TYPE)
    def clean(texts: pa.Array, places: pa.Array) -> pa.Array:
        return _clean(texts, places, window)

    return (keyed.join(places, "row_key", "left").withColumn("cleaned", clean("text", "places"))
            .select("doc_id", "cleaned.*"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept text of every document."""
    cleaned = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
