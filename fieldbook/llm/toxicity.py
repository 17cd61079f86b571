"""A convolutional text classifier for toxic documents, trained with NumPy.

A word's embedding is the sum of the hashed embeddings of the word and of its
first four and six bytes, so unseen inflections of a known word are close to
it.  Filters over one, two and three words slide along the text; the largest
response of each decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.labelled import labelled_sample
from fieldbook.llm.repeats import stored
from fieldbook.llm.words import ALPHANUMERIC, FOLDED_VALUES, span_hashes, text_slices, words_of

TABLE_BITS = 16
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIXES = (4, 6)
#: Texts of the usual class shares that every word is taken to have had before training.
PRIOR_TEXTS = 5
#: Score from which a text counts as toxic when no language is considered.
THRESHOLD = 0.3
#: Language thresholds keep this share of the clean labelled texts.
KEPT_CLEAN = 0.995
#: Clean texts of all languages that count with each language's own.
SHARED_CLEAN = 200


def _slot(width: int, offset: int) -> slice:
    """Columns of the filter matrix for one word place of the filters of one width."""
    begin = (sum(w for w in WIDTHS if w < width) + offset) * FILTERS
    return slice(begin, begin + FILTERS)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, features: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Response of every filter at every word; places past the text's end count as zero."""
        parts = self.embeddings[features].sum(1) @ self.filters
        out = np.empty((len(features), FILTERS * len(WIDTHS)), np.float32)
        for k, width in enumerate(WIDTHS):
            own = parts[:, _slot(width, 0)].copy()
            for offset in range(1, width):
                own[:-offset] += np.where(room[:-offset, None] > offset, parts[offset:, _slot(width, offset)], 0)
            out[:, k * FILTERS:(k + 1) * FILTERS] = own
        return out

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; texts without words get the model's base value."""
        features, first, room = word_features(column)
        pooled = np.zeros((len(column), FILTERS * len(WIDTHS)), np.float32)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            pooled[filled] = np.maximum.reduceat(self.responses(features, room), first[filled])
            pooled[filled] = np.maximum(pooled[filled] + self.filter_bias, 0)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30).astype(np.float64)))


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows per word, each text's first word, and the words left from each word."""
    words = words_of(column, ALPHANUMERIC, fold=True)
    hashes = [words.hashes] + [
        span_hashes(words.data, words.starts, np.minimum(words.ends, words.starts + size), FOLDED_VALUES) + np.uint64(size << 48)
        for size in PREFIXES]
    shift = np.uint64(64 - TABLE_BITS)
    return np.stack([(h >> shift).astype(np.int32) for h in hashes], 1), words.first, words.room()


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 4, seed: int = 7) -> ToxicityModel:
    """Fit on texts of both classes; embeddings start from how often a word's texts are toxic."""
    rng = np.random.default_rng(seed)
    size, n_filters = 1 << TABLE_BITS, FILTERS * len(WIDTHS)
    parsed = []
    for k in range(len(texts)):
        features, _, room = word_features(texts.slice(k, 1))
        parsed.append((features, room))
    share = np.maximum(np.bincount(labels, minlength=2), 1)[:, None] / max(len(labels), 1)
    seen = np.repeat(PRIOR_TEXTS * share, size, 1)
    for (features, _), label in zip(parsed, labels, strict=True):
        seen[int(label), np.unique(features)] += 1
    totals = np.maximum(np.bincount(labels, minlength=2), 1)[:, None]
    odds = np.log(seen[1] / share[1]) - np.log(seen[0] / share[0])
    embeddings = rng.normal(0, 0.05, (size, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = np.clip(odds, -4, 4) / 3
    filters = rng.normal(0, 0.1, (DIMENSIONS, FILTERS * sum(WIDTHS))).astype(np.float32)
    for width in WIDTHS:
        filters[0, _slot(width, 0)] += 0.5
    model = ToxicityModel(embeddings, filters, np.full(n_filters, -0.5, np.float32),
                          np.full(n_filters, 0.2, np.float32), -2.0)
    slow = {name: np.full(np.shape(getattr(model, name)), 1e-2) for name in ("embeddings", "filters", "filter_bias", "weights", "bias")}

    def step(name: str, where, gradient: np.ndarray, rate: float) -> None:
        slow[name][where] += gradient ** 2
        change = rate * gradient / np.sqrt(slow[name][where])
        if name == "bias":
            model.bias -= float(change)
        else:
            getattr(model, name)[where] -= change.astype(np.float32)

    balance = len(labels) / (2 * totals[:, 0])
    for _ in range(epochs):
        for k in rng.permutation(len(parsed)):
            features, room = parsed[k]
            if not len(features):
                continue
            responses = model.responses(features, room)
            best = responses.argmax(0)
            pooled = np.maximum(responses[best, np.arange(n_filters)] + model.filter_bias, 0)
            p = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.bias, -30, 30)))
            error = (p - labels[k]) * min(balance[int(labels[k])], 3)
            if abs(error) < 0.02:
                continue
            back = np.where(pooled > 0, error * model.weights, 0)
            step("weights", ..., error * pooled, 0.05)
            step("bias", ..., np.float64(error), 0.05)
            step("filter_bias", ..., back, 0.02)
            for i, width in enumerate(WIDTHS):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                for offset in range(width):
                    inside = room[best[own]] > offset
                    rows = features[np.minimum(best[own] + offset, len(features) - 1)]
                    push = np.where(inside, back[own], 0)
                    gradient = model.embeddings[rows].sum(1).T * push
                    toward = np.zeros((len(rows), DIMENSIONS)) + (model.filters[:, _slot(width, offset)] * push).T
                    step("filters", (slice(None), _slot(width, offset)), gradient, 0.02)
                    flat, where = np.unique(rows, return_inverse=True)
                    summed = np.zeros((len(flat), DIMENSIONS))
                    np.add.at(summed, where.reshape(-1), np.repeat(toward, rows.shape[1], 0))
                    step("embeddings", flat, summed, 0.05)
    return model


def training_sample(documents: DataFrame, labels: DataFrame) -> pa.Table:
    """A bounded sample of ``labels`` (doc_id, toxic) with texts, leaving out the held-out quarter."""
    return labelled_sample(documents, labels, "toxic", ~held_out())


def fit_toxicity(sample: pa.Table) -> ToxicityModel:
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def held_out():
    """Rows never used for training: a quarter of all ids, by checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_score(spark: SparkSession, model: ToxicityModel):
    """A column function from text to score; null and empty texts get the base score."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [shared.value.scores(part.column("text")) for part in text_slices(iter([batch]))]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score.asNondeterministic()


def calibrating():
    """Labelled rows that thresholds are taken from, another quarter of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 3


def language_thresholds(scored: DataFrame, labels: DataFrame) -> tuple[float, dict[str, float]]:
    """The highest score that is still clean: in general, and for each language with clean labels.

    A language's own quantile of its clean labelled texts moves the general one the
    further, the more of them there are.  No threshold is below the general ``THRESHOLD``.
    """
    clean = labels.filter((F.col("toxic").cast("int") == 0) & calibrating()).select(F.col("doc_id").cast("long")).distinct()
    scores = scored.select(F.col("doc_id").cast("long"), "lang", "score").join(clean, "doc_id")
    most = F.percentile_approx("score", KEPT_CLEAN, 10_000).alias("most")
    general = scores.agg(most).first().most or 0.0
    found = scores.filter("lang IS NOT NULL").groupBy("lang").agg(most, F.count("*").alias("n")).collect()
    own = {r.lang: max(THRESHOLD, general + (r.most - general) * r.n / (r.n + SHARED_CLEAN)) for r in found}
    return max(THRESHOLD, general), own


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those scored above the threshold of their language.

    Every document is scored once and stored with its score, which both thresholds and
    verdicts are read from.  The classifier learns from half of the labels, thresholds
    come from a quarter, and the rest stays held out.  Languages without clean labels,
    and null, use the general threshold.  All columns are kept; null and empty texts
    stay, and repeated rows share their verdict.  Without labels of both classes nothing
    can be learned and everything stays.
    """
    sample = labelled_sample(documents, labels, "toxic", ~held_out() & ~calibrating())
    if len(sample["label"].unique()) < 2:
        return documents
    score = toxicity_score(documents.sparkSession, fit_toxicity(sample))
    name = "_" + "_".join(documents.columns)
    scored = stored(documents.withColumn(name, score(F.col("text").cast("string"))), "toxicity-scores")
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    general, own = language_thresholds(scored.select("doc_id", lang.alias("lang"), F.col(name).alias("score")), labels)
    limit = F.lit(general)
    for language, threshold in sorted(own.items()):
        limit = F.when(lang == language, threshold).otherwise(limit)
    return scored.filter((F.col(name) <= limit) | (F.coalesce(F.length("text"), F.lit(0)) == 0)).drop(name)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out from training.

    Null and empty texts get the model's base score, and repeated rows the same one; a
    null doc_id has a null ``held_out``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(training_sample(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
    scored = documents.withColumn("score", toxicity_score(spark, model)("text"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
