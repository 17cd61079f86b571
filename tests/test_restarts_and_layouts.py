"""Results that must not depend on stops, file layouts or session settings."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fieldbook.functions.markup import strict_container_hrefs
from fieldbook.operators import quality
from fieldbook.plans import workspace


def test_unfinished_markers_do_not_count(spark, scratch):
    os.makedirs(f"{scratch}/_commits")
    open(f"{scratch}/_commits/0001", "w").close()
    path = f"file://{scratch}/_commits"
    assert not workspace.exists(spark, f"{path}/0001") and workspace.list_names(spark, path) == []
    assert workspace.write_marker(spark, f"{path}/0001", "first")
    assert workspace.write_marker(spark, f"{path}/0002", "second")
    assert not workspace.write_marker(spark, f"{path}/0002", "again")
    assert [workspace.read_marker(spark, f"{path}/{n}") for n in workspace.list_names(spark, path)] == ["first", "second"]
    assert workspace.write_marker(spark, f"file://{scratch}/new/folder/marker", "third")


def test_entities_of_an_external_document_type_end_strict_reading():
    # A made-up page: the document type names a file that could define nbsp.
    head = '<!DOCTYPE html PUBLIC "-//X//EN" "x.dtd"><html><div id="bodyContent"><a href="./A.html">a</a>'
    for broken in ('&nbsp;<a href="./B.html">b</a>', '<a href="./B&nbsp;.html">b</a>'):
        assert strict_container_hrefs(f"{head}{broken}</div></html>") == (["./A.html"], False)
        assert strict_container_hrefs(f'<?xml version="1.0"?>{head}{broken}</div></html>') == (["./A.html"], False)
    assert strict_container_hrefs(f"{head}&amp;</div></html>") == (["./A.html"], True)


def test_values_loaded_together_have_one_order(spark):
    rows = [("S1", "18800101", "TMIN", f"{v}", f, f"1880-01-0{d} 00:00:00") for f, d, vs in (("a", 1, (5, 2, 9)), ("b", 2, (7, 1)))
            for v in vs]
    names = "station_id string, obs_date string, element string, value string, source_file string, loaded_at string"
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, names).withColumn("loaded_at", F.to_timestamp("loaded_at")).coalesce(1)
        [row] = quality.resend_corrections(table).collect()
        assert (row.first_value, row.last_value, row.n_values) == (2.0, 7.0, 5)
