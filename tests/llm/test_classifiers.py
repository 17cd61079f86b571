"""Rule figures against a plain count, and classifiers on made-up labelled texts."""

from __future__ import annotations

import random
import re
import zlib

from pyspark.sql import functions as F

from fieldbook.llm import quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _figures(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    triples = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    inside = {k + j for k, t in enumerate(triples) if triples.count(t) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))


def _tables(spark):
    rng = random.Random(6)
    say = lambda n: " ".join(rng.choice("abcdefgh") + rng.choice("klmno") for _ in range(n))
    docs, labels = [], []
    for k in range(240):
        bad = k % 3 == 0
        docs.append((k, say(60) + (" vile##" * 5 + " " if bad else " fine ") + say(20), "en", 0.5))
        labels.append((k, int(not bad), int(bad)))
    odd = [None, "", "\n\n", "a b c a b c\na b c\n\na b c\n", "é🙂 #|\r\né🙂 #|", "w " * 20000]
    docs += [(1000 + k, t, None, 0.5) for k, t in enumerate(odd)] + [(None, "x", "en", 0.5), docs[0]]
    return (spark.createDataFrame(docs, "doc_id long, text string, lang string, probability double"),
            spark.createDataFrame([*labels, (None, 1, 1)], "doc_id long, quality int, toxic int"), docs)


def test_quality_figures_and_verdicts(spark):
    documents, labels, docs = _tables(spark)
    rows = quality.judge_documents(documents, labels).collect()
    texts = {i: t for i, t, *_ in docs}
    assert len(rows) == len(docs)
    for r in rows:
        if len(texts[r.doc_id] or "") < 1000:
            assert tuple(r[name] for name in quality.FIGURES) == _figures(texts[r.doc_id]), r
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    right = [r.kept == (r.doc_id % 3 != 0) for r in rows if r.doc_id is not None and r.doc_id < 1000]
    assert sum(right) >= 0.9 * len(right), sum(right) / len(right)
    assert quality.judge_documents(documents.limit(0), labels.limit(0)).count() == 0


def test_toxic_documents_go(spark):
    documents, labels, docs = _tables(spark)
    kept = toxicity.without_toxic(documents, labels)
    found = {r.doc_id for r in kept.collect()}
    assert kept.columns == documents.columns
    assert {i for i in range(240) if i % 3} <= found and not {i for i in range(240) if i % 3 == 0} & found
    assert {1000, 1001} <= found
    assert toxicity.without_toxic(documents, labels.limit(0)).count() == len(docs)


def test_thresholds_follow_the_clean_texts_of_a_language(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "toxicity_score", lambda spark, model: lambda text: text.substr(1, 3).cast("double"))
    docs = [(k, "0.1 common", "en") for k in range(600)] + [(k, "0.5 rare", "fo") for k in range(600, 700)]
    docs += [(k, "0.8 vile", "fo" if k % 2 else "en") for k in range(700, 800)] + [(800, "0.5 no labels", "is"), (801, "0.5 no language", None), (802, "0.6 vile", "is")]
    documents = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k >= 700)) for k in range(800)], "doc_id long, toxic int")
    assert {r.doc_id for r in toxicity.without_toxic(documents, labels).collect()} == {*range(700), 800, 801}


def test_held_out_labels_do_not_change_scores(spark, scratch):
    documents, labels, docs = _tables(spark)
    found = []
    for k, changed in enumerate((F.col("toxic"), F.when(toxicity.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))):
        documents.write.parquet(f"{scratch}/{k}/documents.parquet")
        labels.withColumn("toxic", changed).write.parquet(f"{scratch}/{k}/labels.parquet")
        found.append(sorted(map(tuple, toxicity.document_toxicity(spark, f"{scratch}/{k}").collect()), key=repr))
    assert found[0] == found[1] and len(found[0]) == len(docs)
    for doc_id, held_out, score, predicted in found[0]:
        assert held_out == (None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    right = [predicted == (doc_id % 3 == 0) for doc_id, held_out, _, predicted in found[0] if held_out and doc_id < 240]
    assert len(right) > 40 and sum(right) >= 0.9 * len(right)
