"""Removal of lines that a document shares with an earlier one.

A block is a run of lines with enough words in all.  Every block is covered by
its shortest such runs, those from each of its lines on and those up to each of
its lines.  So the runs of all documents are hashed, the first holder of each is
found by a partial aggregate, and every later holder loses the run's lines.  No two
documents are compared, and the order and number of the blocks do not matter.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldbook.llm.repeats import stored
from fieldbook.llm.words import SPACED, find_spans, mix, span_hashes, text_bytes, text_slices

#: Shorter common blocks are left alone: so few words recur by chance.
BLOCK_WORDS = 10
RUNS_SCHEMA = "key long, doc_id long, row_key long, begin int, size int"

_NOT_LINE_FEED = np.ones(256, bool)
_NOT_LINE_FEED[10] = False


def _longest_rising(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence of distinct values."""
    tops, places, before = [], [], []
    for k, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(places[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            places.append(k)
        else:
            tops[pile], places[pile] = value, k
    out, at = [], places[-1] if places else -1
    while at >= 0:
        out.append(at)
        at = before[at]
    return out[::-1]


def common_blocks(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Aligned equal runs (start in a, start in b, length) by patience diff, in order."""
    matched, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        once = {x for x, n in Counter(a[a0:a1]).items() if n == 1} & {x for x, n in Counter(b[b0:b1]).items() if n == 1}
        if once:
            in_b = {x: k for k, x in enumerate(b[b0:b1], b0) if x in once}
            anchors = [(k, in_b[x]) for k, x in enumerate(a[a0:a1], a0) if x in once]
            anchors = [anchors[k] for k in _longest_rising([j for _, j in anchors])]
            last_a, last_b = a0, b0
            for i, j in anchors:
                open_.append((last_a, i, last_b, j))
                matched.append((i, j))
                last_a, last_b = i + 1, j + 1
            open_.append((last_a, a1, last_b, b1))
    blocks: list[tuple[int, int, int]] = []
    for i, j in sorted(matched):
        if blocks and blocks[-1][0] + blocks[-1][2] == i and blocks[-1][1] + blocks[-1][2] == j:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def shortest_runs(words: np.ndarray, first: np.ndarray, block_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of ``block_words`` words from and up to every line.

    ``words`` has the words of each line, at least one, and ``first[r]:first[r + 1]``
    are the lines of row r.  Runs stay within their row and are returned once.
    """
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    at, counts = np.arange(len(words)), np.diff(first)
    ends = np.searchsorted(total, total[:-1] + block_words)
    starts = np.searchsorted(total, total[1:] - block_words, "right") - 1
    onward, upward = ends <= np.repeat(first[1:], counts), starts >= np.repeat(first[:-1], counts)
    width = len(words) + 1
    runs = np.unique(np.concatenate([at[onward] * width + ends[onward], starts[upward] * width + at[upward] + 1]))
    return runs // width, runs % width


def _runs(documents: DataFrame, block_words: int) -> DataFrame:
    """Hash, first line and number of lines of the shortest runs in ``documents``; lines without words do not count."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, bounds = text_bytes(part.column("text"))
            starts, ends, _ = find_spans(data, bounds, _NOT_LINE_FEED)
            words = find_spans(data, bounds, SPACED)[0]
            sizes = np.searchsorted(words, ends) - np.searchsorted(words, starts)
            filled = sizes > 0
            starts, ends = starts[filled], ends[filled]
            first = np.searchsorted(starts, bounds)
            lines = span_hashes(data, starts, ends)
            begins, stops = shortest_runs(sizes[filled], first, block_words)
            keys = np.zeros(len(begins), np.uint64)
            for k in range(int((stops - begins).max(initial=0))):
                inside = begins + k < stops
                keys[inside] = mix(keys[inside] + lines[begins[inside] + k])
            row = np.searchsorted(first, begins, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), part.column("doc_id").take(pa.array(row)), part.column("row_key").take(pa.array(row)),
                 pa.array(begins - first[row], pa.int32()), pa.array(stops - begins, pa.int32())],
                ["key", "doc_id", "row_key", "begin", "size"])

    return documents.filter("doc_id IS NOT NULL").select("doc_id", "row_key", "text").mapInArrow(work, RUNS_SCHEMA)


def _repeated_lines(runs: DataFrame) -> DataFrame:
    """(row_key, gone): numbers of the lines of a row that lie in a run of an earlier document."""
    holders = runs.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).filter("leader < last")
    later = runs.join(holders.select("key", "leader"), "key").filter("leader < doc_id")
    numbers = F.sequence("begin", F.col("begin") + F.col("size") - 1)
    return later.groupBy("row_key").agg(F.array_distinct(F.flatten(F.collect_set(numbers))).alias("gone"))


def _without(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    out = []
    for text, gone in zip(texts.to_pylist(), numbers.to_pylist(), strict=True):
        if gone:
            gone, kept, at = set(gone), [], 0
            for line in text.split("\n"):
                filled = bool(line.strip(" \t\r\v\f"))
                if not (filled and at in gone):
                    kept.append(line)
                at += filled
            text = "\n".join(kept)
        out.append(text)
    return pa.array(out, pa.string())


def with_repeated_lines_removed(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` with shortened texts and a last column ``n_removed_lines`` (replaced if there is one).

    A line goes when it lies in a block of lines, ``block_words`` words long or
    longer, that also stands in an earlier document: one with a smaller doc_id.
    All comparisons are with the texts as given.  Lines without words stay.  Rows
    without an id, null and empty texts are unchanged; rows that repeat an id
    are not compared with each other.
    """
    columns = [c for c in documents.columns if c != "n_removed_lines"]
    key = "_" + "_".join(documents.columns)
    row_key = F.xxhash64("doc_id", "text")
    keyed = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), row_key.alias("row_key"))
    gone = _repeated_lines(stored(_runs(keyed, block_words), "line-runs"))
    without = F.arrow_udf(StringType())(_without)
    found = documents.withColumn(key, row_key).join(gone.select(F.col("row_key").alias(key), F.col("gone").alias(f"{key}_gone")), key, "left")
    numbers = F.col(f"{key}_gone")
    return found.select(
        *(F.when(F.col(f"{key}_gone").isNull(), F.col("text")).otherwise(without("text", numbers)).alias("text") if c == "text"
          else F.col(c) for c in columns), F.when(F.col(f"{key}_gone").isNull(), 0).otherwise(F.size(numbers)).cast("long").alias("n_removed_lines"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` after removal of repeated lines, without those that had nothing else."""
    cleaned = with_repeated_lines_removed(documents)
    emptied = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.filter(F.coalesce(~emptied, F.lit(True))).select(documents.columns)


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text kept of every document and the number of lines it shared with earlier ones."""
    cleaned = with_repeated_lines_removed(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_removed_lines", "text")
