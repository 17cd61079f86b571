"""Quality rules and a learned quality score for training documents.

The score is a logistic regression over hashed n-grams: single words, word
pairs and three-byte pieces.  Each kind contributes the mean weight of its
n-grams, so long texts are judged like short ones.  A second, one-dimensional
logistic fit on texts left out of training turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.labelled import labelled_sample
from fieldbook.llm.words import BYTE_VALUES, Words, find_spans, span_hashes, text_bytes, text_slices, window_hashes, words_of

TABLE_BITS = 16
KINDS = 3
#: A document is kept when it is of good quality with at least this probability.
LEAST_PROBABILITY = 0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT_TYPE = "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, probability: double>"

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_CHARACTER = np.ones(256, np.int64)
_CHARACTER[0x80:0xC0] = 0
_NOT_LINE_FEED = np.ones(256, bool)
_NOT_LINE_FEED[10] = False


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _repeated_in_row(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal key in the same row, and which have one earlier."""
    order = np.lexsort((keys, rows))
    same = (np.diff(keys[order]) == 0) & (np.diff(rows[order]) == 0)
    later = np.concatenate([[False], same])
    repeated, earlier = np.empty(len(keys), bool), np.empty(len(keys), bool)
    repeated[order], earlier[order] = later | np.concatenate([same, [False]]), later
    return repeated, earlier


def text_figures(words: Words, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines, and words in repeated triples."""
    counts = words.counts
    rows = np.repeat(np.arange(len(counts)), counts)
    characters = np.concatenate([[0], np.cumsum(_CHARACTER[words.data])])
    figures = {"n_words": counts, "n_symbols": _row_sums(_SYMBOL[words.data], bounds),
               "word_chars": _row_sums(characters[words.ends] - characters[words.starts], words.first)}

    triples = np.flatnonzero(words.room() >= REPEAT_WINDOW)
    repeated, _ = _repeated_in_row(window_hashes(words.hashes, REPEAT_WINDOW)[triples], rows[triples])
    inside = np.zeros(len(rows), bool)
    for offset in range(REPEAT_WINDOW):
        inside[triples[repeated] + offset] = True
    figures["n_repeat_words"] = _row_sums(inside, words.first)

    starts, ends, first = find_spans(words.data, bounds, _NOT_LINE_FEED)
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    lines = np.repeat(np.arange(len(counts)), np.diff(first))
    _, earlier = _repeated_in_row(span_hashes(words.data, starts[filled], ends[filled]), lines[filled])
    figures["n_dup_lines"] = np.bincount(lines[filled][earlier], minlength=len(counts))
    return figures


def n_grams(words: Words, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram: table cells, and each text's bounds in them."""
    shift = np.uint64(64 - TABLE_BITS)
    yield (words.hashes >> shift).astype(np.int32), words.first
    pairs = np.flatnonzero(words.room() >= 2)
    yield (window_hashes(words.hashes, 2)[pairs] >> shift).astype(np.int32), np.searchsorted(pairs, words.first)
    values = BYTE_VALUES[words.data]
    cells = (values[:-2] * np.uint64(3) + values[1:-1] * np.uint64(5) + values[2:] * np.uint64(7)) >> shift
    keep = np.ones(len(cells), bool)
    for back in (1, 2):
        crossing = bounds[1:-1] - back
        keep[crossing[(crossing >= 0) & (crossing < len(cells))]] = False
    at = np.concatenate([[0], np.cumsum(keep)])
    yield cells.astype(np.int32)[keep], at[np.minimum(bounds, len(cells))]


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def probabilities(self, words: Words, bounds: np.ndarray) -> np.ndarray:
        total = np.full(len(bounds) - 1, self.bias)
        for weights, (cells, first) in zip(self.weights, n_grams(words, bounds), strict=True):
            total += _row_sums(weights[cells], first) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(total * self.slope + self.shift, -30, 30)))


def _fit_line(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through scored labels, by Newton steps.

    Labels are drawn in slightly, so that scores which part the classes
    completely still give a finite slope.
    """
    centre, scale = scores.mean(), max(float(scores.std()), 1e-9)
    x, beta = np.stack([(scores - centre) / scale, np.ones(len(scores))], 1), np.zeros(2)
    good, bad = np.sum(labels == 1), np.sum(labels == 0)
    targets = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, x.T @ (weights * (targets - p)) - 0.01 * beta), -1, 1)
    return float(beta[0] / scale), float(beta[1] - beta[0] * centre / scale)


def train(texts: pa.Array, labels: np.ndarray, good_share: float, steps: int = 150) -> QualityModel:
    """Fit on four fifths of the texts and calibrate on the rest.

    ``good_share`` is the share of good rows among all labels; the sample may
    hold another share.
    """
    size, rows, columns, values = 1 << TABLE_BITS, [], [], []
    for k in range(len(texts)):
        words, bounds = _parsed(texts.slice(k, 1))
        for kind, (cells, _) in enumerate(n_grams(words, bounds)):
            cell, times = np.unique(cells, return_counts=True)
            rows.append(np.full(len(cell), k, np.int32))
            columns.append(cell + kind * size)
            values.append((times / max(len(cells), 1)).astype(np.float32))
    if not rows:
        return QualityModel(np.zeros((KINDS, size)))
    rows, columns, values = map(np.concatenate, (rows, columns, values))
    fitted = np.arange(len(labels)) % 5 != 0
    shares = np.array([1 - good_share, good_share]) / np.maximum(np.bincount(labels, minlength=2) / len(labels), 1e-9)
    importance = shares[labels]
    weights, bias = np.zeros(KINDS * size), 0.0
    # Adam with steps as large as mean weights need.
    mean, square = np.zeros(KINDS * size + 1), np.zeros(KINDS * size + 1)
    for step in range(1, steps + 1):
        scores = np.bincount(rows, weights[columns] * values, len(labels)) + bias
        error = np.where(fitted, importance * (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels), 0) / fitted.sum()
        gradient = np.append(np.bincount(columns, error[rows] * values, KINDS * size) + 1e-7 * weights, error.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        change = 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        weights -= change[:-1]
        bias -= float(change[-1])
    model = QualityModel(weights.reshape(KINDS, size), bias)
    left = ~fitted
    if len(set(labels[left].tolist())) == 2:
        scores = np.bincount(rows, weights[columns] * values, len(labels)) + bias
        model.slope, model.shift = _fit_line(scores[left], labels[left], importance[left])
    return model


def _parsed(column: pa.Array) -> tuple[Words, np.ndarray]:
    return words_of(column), text_bytes(column)[1]


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on a bounded sample of ``labels`` (doc_id, quality 0 or 1)."""
    good = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    sample = labelled_sample(documents, labels, "quality")
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), 0.5 if good is None else good)


def quality_verdict(spark: SparkSession, model: QualityModel):
    """A column function from text to its figures and its probability of being good."""
    shared = spark.sparkContext.broadcast(model)

    def judge(column: pa.Array) -> pa.Array:
        words, bounds = _parsed(column)
        figures = text_figures(words, bounds)
        return pa.StructArray.from_arrays(
            [*(pa.array(figures[name], pa.int64()) for name in FIGURES),
             pa.array(shared.value.probabilities(words, bounds), pa.float64())], [*FIGURES, "probability"])

    @F.arrow_udf(VERDICT_TYPE)
    def verdict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [judge(part.column("text")) for part in text_slices(iter([batch]))]
            yield pa.concat_arrays(parts) if parts else judge(column)

    return verdict.asNondeterministic()


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule figures, learned probability and verdict for every row of ``documents`` (doc_id, text).

    A document fails the base rules with fewer than ``LEAST_WORDS`` words or
    when over ``MOST_REPEATED_PERCENT`` percent of its words lie in repeated
    triples; else it is kept from ``LEAST_PROBABILITY`` on.  Null and empty
    texts have no words and fail.  Without labels, every text is as likely good
    as not.  Other columns are ignored.
    """
    verdict = quality_verdict(documents.sparkSession, fit_quality(documents, labels))
    judged = documents.select("doc_id", verdict(F.col("text").cast("string")).alias("verdict"))
    n_words, repeated = F.col("verdict.n_words"), F.col("verdict.n_repeat_words")
    failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
    return judged.select("doc_id", *(F.col(f"verdict.{name}") for name in FIGURES), failed.alias("base_failed"),
                         (~failed & (F.col("verdict.probability") >= LEAST_PROBABILITY)).alias("kept"),
                         "verdict.probability")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/labels.parquet"))
