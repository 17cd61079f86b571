"""Physical-plan checks and algebraic laws of the operators."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldbook.operators import climate, forest
from fieldbook.operators import ranking as r
from fieldbook.plans import climate as climate_plans
from fieldbook.plans import graph as graph_plans
from tests.conftest import same_rows

OBS = "station_id string, obs_date string, element string, value string, m_flag string, " \
      "q_flag string, s_flag string, obs_time string, source_file string, loaded_at timestamp"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_means_aggregate_partially_without_python(spark, sf001):
    plan = _plan(climate_plans.station_means(spark, sf001))
    assert "partial_avg" in plan or "partial_sum" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_station_means_scan_reads_only_needed_columns(spark, sf001):
    df = climate_plans.station_means(spark, sf001)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<station_id:string,element:string,value:string>" in scan
    assert "In(element, [TMAX,TMIN])" in scan or "element" in scan.split("PushedFilters")[1]


def test_top_pages_has_no_global_sort(spark):
    state = spark.range(1000).select(F.col("id").cast("string").alias("page"),
                                     (F.col("id") % 17).cast("double").alias("rank"))
    plan = _plan(r.top_pages(state, 10))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_python_runs_only_in_link_parsing(spark, sf001):
    assert "ArrowEvalPython" in _plan(graph_plans.extract_links(spark, sf001))
    for df in (climate_plans.station_series(spark, sf001),
               graph_plans.page_records(spark, sf001),
               graph_plans.repeated_page_records(spark, sf001)):
        assert "Python" not in _plan(df)


def test_repartitioning_changes_no_means(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    a = climate.station_means(climate.usable_readings(obs)).collect()
    b = climate.station_means(climate.usable_readings(obs.repartition(13, "obs_date"))).collect()
    same_rows(a, b, places=9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3", ""]),
                               st.sampled_from(["TMIN", "TMAX", "PRCP", "tmax"]),
                               st.one_of(st.integers(-500, 500).map(str), st.just(" 12 "),
                                         st.just("T"), st.none()),
                               st.integers(0, 3)),
                     min_size=1, max_size=40))
def test_merging_any_split_of_partials_gives_the_means(spark, rows):
    data = [(s, "18900101", e, v, None, None, None, None, f"f{part}", None)
            for s, e, v, part in rows]
    obs = spark.createDataFrame(data, OBS)
    usable = climate.usable_readings(obs)
    direct = climate.station_means(usable).collect()
    by_file = climate.station_partials(usable, by=("source_file",))
    parts = [by_file.where(F.col("source_file") == f"f{i}") for i in range(4)]
    same_rows(climate.merge_partials(*parts).collect(), direct, places=9)


def test_keyed_split_is_disjoint_and_matches_bound(spark):
    points = spark.createDataFrame([(f"S{i}", float(i % 2)) for i in range(500)], "id string, label double")
    train, validation = forest.split_train_validation(points)
    a = {x.id for x in train.collect()}
    b = {x.id for x in validation.collect()}
    assert not a & b and len(a | b) == 500
    assert 0.7 < len(a) / 500 < 0.9
    expected = {x.id for x in points.where(forest.in_training(F.col("id"))).collect()}
    assert a == expected
    r_train, r_val = forest.split_train_validation(points, key=None)
    assert r_train.count() + r_val.count() == 500


def test_pagerank_ranks_sum_to_one_on_any_partition_count(spark, sf001):
    adjacency = graph_plans.page_adjacency(spark, sf001)
    one, _ = r.pagerank(r.build_link_graph(adjacency, partitions=3))
    other, _ = r.pagerank(r.build_link_graph(adjacency, partitions=11))
    a = {x.page: x.rank for x in one.collect()}
    b = {x.page: x.rank for x in other.collect()}
    assert sum(a.values()) == pytest.approx(1.0, abs=1e-9)
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-15 for k in a)


def _planned_exchanges(df) -> list[str]:
    """Exchanges the planner adds to ``df`` itself; cached inputs are leaves and not entered."""
    root = df._jdf.queryExecution().executedPlan()
    if root.nodeName() == "AdaptiveSparkPlan":
        root = root.executedPlan()
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        text = node.simpleString(25)
        if node.nodeName() == "Exchange" and "ENSURE_REQUIREMENTS" in text:
            found.append(text)
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return found


def test_rank_round_moves_neither_edges_nor_nodes(spark, sf001):
    adjacency = graph_plans.page_adjacency(spark, sf001)
    graph = r.build_link_graph(adjacency)
    state = r.initial_state(graph).checkpoint(eager=True)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        step = r.rank_step(graph, state, 0.15, 0.0)
        plan = _plan(step)
        planned = _planned_exchanges(step)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        graph.release()
    # only the senders' shares and the summed inflow are exchanged
    assert len(planned) == 2, planned
    assert any("src" in x for x in planned) and any("dst" in x for x in planned)
    assert "InMemoryTableScan" in plan
