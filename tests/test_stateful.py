"""Jobs that keep state: incremental summaries, resumable ranking and streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldbook.plans import climate, graph, incremental, resume
from fieldbook.plans import workspace
from fieldbook.streaming import climate as streams
from tests.conftest import same_rows


def _means_with_counts(spark, data_dir):
    from fieldbook.operators.climate import station_means_with_counts, usable_readings
    return station_means_with_counts(usable_readings(spark.read.parquet(f"{data_dir}/observations.parquet")))


def test_incremental_means_survive_stops(spark, sf001, scratch):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    store = scratch + "/store"
    assert incremental.apply_new_files(obs, store, files_per_commit=7, max_commits=2) is not None
    # a half-written version without a marker is ignored on restart
    spark.range(3).write.parquet(store + "/summary/99999999-partial")
    done = incremental.apply_new_files(obs, store, files_per_commit=7).collect()
    same_rows(done, _means_with_counts(spark, sf001).collect())
    n_files = obs.select("source_file").distinct().count()
    applied = incremental.SummaryStore(spark, store).applied_files()
    assert applied.count() == applied.distinct().count() == n_files
    again = incremental.apply_new_files(obs, store, files_per_commit=7).collect()
    same_rows(again, done)


def test_files_are_listed_once_for_many_commits(spark, sf001, scratch, monkeypatch):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    list_files, listed = incremental.pending_files, []
    monkeypatch.setattr(incremental, "pending_files", lambda *a: listed.append(list_files(*a)) or listed[-1])
    incremental.apply_new_files(obs, f"{scratch}/store", files_per_commit=9)
    assert len(listed) == 2 and len(listed[0]) > 9 and not listed[1]


def test_resumable_pagerank(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/page_lines.parquet")
    work = scratch + "/rank"
    assert resume.run_resumable_pagerank(lines, work, stop_after_rounds=3) is None
    assert resume.run_resumable_pagerank(lines, work, stop_after_rounds=4) is None
    assert workspace.list_names(spark, work + "/_rounds")[-1] == "0007"
    final = resume.run_resumable_pagerank(lines, work).collect()
    same_rows(final, graph.pagerank(spark, sf001).collect(), places=12)
    assert workspace.list_names(spark, work + "/_rounds")[-1] == "0010"


def _split_by_file(spark, data_dir, scratch):
    """Lay the observations out as one Parquet file per delivered file, in load order."""
    obs = spark.read.parquet(f"{data_dir}/observations.parquet")
    files = [r.source_file for r in obs.groupBy("source_file").agg(F.min("loaded_at").alias("t"))
             .orderBy("t").collect()]
    paths = []
    for i, name in enumerate(files):
        path = f"{scratch}/landing/batch-{i:03d}"
        obs.where(F.col("source_file") == name).coalesce(1).write.parquet(path)
        paths.append(path)
    return obs, paths


def test_streaming_means_restart(spark, sf0001, scratch):
    obs, paths = _split_by_file(spark, sf0001, scratch)
    source = scratch + "/source"
    import os
    import shutil
    os.makedirs(source)
    half = len(paths) // 2
    for p in paths[:half]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(source, os.path.basename(p) + ".parquet"))
    out, ckpt = scratch + "/means", scratch + "/ckpt"
    streams.run_streaming_station_means(spark, source, out, ckpt, max_files_per_trigger=3,
                                        compact_after=2)
    assert workspace.list_names(spark, out + "/_snapshots")
    for p in paths[half:]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(source, os.path.basename(p) + ".parquet"))
    final = streams.run_streaming_station_means(spark, source, out, ckpt, max_files_per_trigger=3,
                                                compact_after=2)
    same_rows(final.collect(), _means_with_counts(spark, sf0001).collect())
    years = streams.run_streaming_station_year_means(spark, source, scratch + "/ym", scratch + "/ck2")
    same_rows(years.collect(), climate.station_year_means(spark, sf0001).collect())
