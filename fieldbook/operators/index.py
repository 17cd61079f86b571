"""A search index over the text of pages.

A word is a longest run of Unicode letters and decimal digits, in lower case.
Tags and comments end it, as any other character does.  Only text inside a
page's containers counts, as far as the page is well-formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions import markup
from fieldbook.functions.links import article_targets

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def parse_texts(records: DataFrame) -> DataFrame:
    """(page, links, text) per page record, from one reading of its markup."""
    return (records.select("page", markup.strict_text_udf()(F.col("html")).alias("read"))
            .select("page", article_targets(F.col("read.hrefs")).alias("links"), "read.text"))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, page, n): how often all records (page, text) of a page name use each word."""
    words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))
    return (texts.select("page", F.explode(words).alias("word")).groupBy(F.lower("word").alias("word"), "page")
            .agg(F.count(F.lit(1)).alias("n")))


def pages_with(index: DataFrame, word: str) -> DataFrame:
    """(page, n, rank) of the pages using ``word``, highest rank first.

    On a stored index sorted by word, the filter skips files and row groups without it.
    """
    return (index.filter(F.col("word") == F.lower(F.lit(word))).select("page", "n", "rank")
            .orderBy(F.desc("rank"), "page"))
