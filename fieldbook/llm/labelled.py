"""A bounded, repeatable sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows taken of each class, and the longest text among them in bytes.
ROWS_PER_CLASS = 3000
LONGEST_TEXT = 1 << 16


def labelled_sample(documents: DataFrame, labels: DataFrame, target: str, allowed: Column | None = None,
                    rows: int = ROWS_PER_CLASS, longest: int = LONGEST_TEXT) -> pa.Table:
    """Columns doc_id, text, lang and ``label`` (0 or 1) of sampled rows, ordered by doc_id.

    Of each class, the ``rows`` labels with the smallest hash of their doc_id
    are looked up in ``documents``; longer and null texts are left out.  So at
    most ``2 * rows * longest`` bytes reach the driver, whatever the input.
    """
    usable = labels.select(F.col("doc_id").cast("long"), F.col(target).cast("int").alias("label"))
    usable = usable.filter(F.col("doc_id").isNotNull() & (allowed if allowed is not None else F.lit(True)))
    chosen = reduce(DataFrame.union, [
        usable.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for value in (0, 1)])
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    texts = documents.filter(F.octet_length("text") <= longest).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), lang.alias("lang"))
    return texts.join(F.broadcast(chosen), "doc_id").toArrow().combine_chunks().sort_by([("doc_id", "ascending"), ("text", "ascending")])
