"""Column functions: decimal and date parsing, number layouts, link targets."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from fieldbook.functions.links import article_targets
from fieldbook.functions.parsing import date_or_null, decimal_or_null


@pytest.mark.parametrize("text, value", [
    ("35", 35.0), ("  35", 35.0), (" -12 ", -12.0), ("+5", 5.0), ("3.", 3.0), (".5", 0.5),
    ("0.25", 0.25), ("", None), ("T", None), ("12-", None), ("1e3", None), ("1 2", None),
    ("--1", None), (None, None), ("12\n", None), ("12\r", None),
])
def test_decimal_after_trimming(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(
        decimal_or_null("t", trim=True).alias("v")).first()
    assert row.v == value


@pytest.mark.parametrize("text, day", [
    ("18960229", datetime.date(1896, 2, 29)), ("18990229", None), ("18930631", None),
    ("00000000", None), ("1890131", None), ("1886-04-11", None), ("188601011", None),
    ("18991231", datetime.date(1899, 12, 31)), (None, None), ("18991231\n", None),
])
def test_dates_are_eight_digits_and_real(spark, text, day):
    row = spark.createDataFrame([(text,)], "t string").select(date_or_null("t").alias("d")).first()
    assert row.d == day


def test_article_targets_keep_first_seen_order(spark):
    hrefs = ["./B.html", "./A.html", "./B.html", "/wiki/C.html", "./C.html#x", "../x/A.html",
             "./Talk~D.html", "./E+F.html"]
    row = spark.createDataFrame([(hrefs,)], "h array<string>").select(
        article_targets(F.col("h")).alias("t")).first()
    assert row.t == ["B", "A", "E F"]
