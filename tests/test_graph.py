"""Link extraction, graph construction and ranking: known small cases and brute-force checks."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbook.functions.markup import lenient_container_hrefs, strict_container_hrefs
from fieldbook.operators import graph as g
from fieldbook.operators import ranking as r
from fieldbook.plans import graph as plans
from fieldbook.sources.pages import page_records

# Made-up dump lines: nested containers, upper-case tags, non-article links,
# a talk link, a page without container, a bare '&' that stops strict
# reading, a user page and a line without a colon.
DUMP = [
    'A:<html><a href="./Out.html"/><div id="bodyContent"><div><a href="./B.html"/></div>'
    '<a href="../x/C.html"/><a href="./B.html"/></div></html>',
    'B:<html><DIV id="BODYCONTENT"><A href="./C.html"/><a name="x"/><a href="./E.html"/>'
    '<a href="http://x.test/Y.html"/></DIV></html>',
    'C:<html><div id="bodyContent"><a href="./A.html"/><a href="./C.html"/>'
    '<a href="./Talk~C.html"/></div></html>',
    'D:<html><p><a href="./A.html"/></p></html>',
    'F:<html><div id="bodyContent"><a href="./A.html"/> & <a href="./B.html"/></div></html>',
    'User~G:<html><div id="bodyContent"><a href="./A.html"/></div></html>',
    'a line with no delimiter',
]

EXPECTED_ADJACENCY = {"A": ["B", "C"], "B": ["C", "E"], "C": ["A", "C"], "D": [], "F": ["A"]}

# Ranks after ten rounds, worked out with exact fractions.
EXPECTED_RANKS = {
    ("all", "redistribute", 0.15): {"A": 0.1861046834, "B": 0.1634031645, "C": 0.1899009750,
                                    "D": 0.1494453133, "F": 0.1494453133, "E": 0.1617005506},
    ("all", "drop", 0.15): {"A": 0.1764179121, "B": 0.1548980101, "C": 0.1800166063,
                            "D": 0.1416666667, "F": 0.1416666667, "E": 0.1532840174},
    ("crawled", "drop", 0.15): {"A": 0.2117014946, "B": 0.1858776121, "C": 0.2160199276,
                                "D": 0.1700000000, "F": 0.1700000000},
    ("all", "redistribute", 0.85): {"A": 0.2517435519, "B": 0.1548868255, "C": 0.3838473612,
                                    "D": 0.0478979444, "F": 0.0478979444, "E": 0.1137263727},
}


@pytest.fixture
def dump(spark):
    return spark.createDataFrame([("d1", line) for line in DUMP], "dump_file string, line string")


@pytest.fixture
def adjacency(dump):
    return g.page_adjacency(g.parse_records(page_records(dump)))


def test_page_records_skip_non_articles(dump):
    assert sorted(r.page for r in page_records(dump).collect()) == ["A", "B", "C", "D", "F"]


def test_strict_parser_keeps_hrefs_before_error():
    html = '<html><div id="bodyContent"><a href="./A.html"/> &nbsp; <a href="./B.html"/></div></html>'
    assert strict_container_hrefs(html) == (["./A.html"], False)
    assert strict_container_hrefs('<div ID="bodyContent"><a href="./A.html"/></div>') == ([], True)
    assert lenient_container_hrefs(
        '<div id="bodyContent"><a href="./A.html"> &nbsp; <br><a href="./B.html"></div>') \
        == ["./A.html", "./B.html"]


def test_adjacency_and_nodes(adjacency):
    got = {r.page: r.links for r in adjacency.collect()}
    assert got == EXPECTED_ADJACENCY
    nodes = {r.page: sorted(r.links) for r in g.graph_nodes(adjacency).collect()}
    assert nodes == {**{k: sorted(v) for k, v in EXPECTED_ADJACENCY.items()}, "E": []}


@pytest.mark.parametrize("href, target", [
    ("../a/m%C2%B3.html", "m³"), ("./a+b.html", "a b"), ("./100%_x.html", "100%_x"),
    ("../x~y/A.html", "A"), ("./AC%2FDC.html", "DC"), ("./Talk%7EA.html", None),
    ("./A.html#top", None), ("/wiki/A.html", None), ("./A.htm", None), ("./.html", None),
])
def test_link_normalization(spark, href, target):
    rows = spark.createDataFrame([("s", 0, href)], "src string, pos int, href string")
    got = [r.dst for r in g.link_edges(rows).collect()]
    assert got == ([] if target is None else [target])


def test_repeated_names_merge(spark):
    # made-up dump with one name on two lines, sharing one target
    lines = ['P:<div id="bodyContent"><a href="./X.html"/><a href="./Y.html"/></div>',
             'P:<div id="bodyContent"><a href="./X.html"/></div>',
             'P:<div id="bodyContent"><a href="./X.html"/></div>']
    dump = spark.createDataFrame([("d", x) for x in lines], "dump_file string, line string")
    records = page_records(dump)
    adj = g.page_adjacency(g.parse_records(records))
    merged = g.merged_adjacency(adj).collect()
    assert len(merged) == 1 and sorted(merged[0].links) == ["X", "X", "X", "Y"]
    rep = g.repeated_page_records(records).collect()
    assert [(x.page, x.n_records, x.n_distinct_html) for x in rep] == [("P", 3, 2)]
    graph = r.build_link_graph(adj)
    edges = {(e.src, e.dst): e.weight for e in graph.edges.collect()}
    assert edges == {("P", "X"): 3, ("P", "Y"): 1}


@pytest.mark.parametrize("nodes, dangling, damping", list(EXPECTED_RANKS))
def test_fixture_ranks(adjacency, nodes, dangling, damping):
    graph = r.build_link_graph(adjacency, include_targets=(nodes == "all"))
    state, stats = r.pagerank(graph, damping=damping, dangling=dangling)
    got = {x.page: x.rank for x in state.collect()}
    expected = EXPECTED_RANKS[(nodes, dangling, damping)]
    assert set(got) == set(expected)
    for page, rank in expected.items():
        assert got[page] == pytest.approx(rank, abs=1e-9)
    if dangling == "redistribute":
        assert all(s.total_rank == pytest.approx(1.0, abs=1e-12) for s in stats)
    else:
        totals = [s.total_rank for s in stats]
        assert all(b <= a + 1e-15 for a, b in zip(totals, totals[1:]))


def test_text_layouts_round_trip(spark, adjacency, scratch):
    nodes = g.graph_nodes(adjacency)
    assert plans.write_adjacency(nodes, scratch + "/adj") == 0
    back = {x.page: sorted(x.links) for x in plans.read_adjacency(spark, scratch + "/adj").collect()}
    assert back == {x.page: sorted(x.links) for x in nodes.collect()}
    state, _ = r.pagerank(r.build_link_graph(adjacency))
    full = state.select("page", "rank").join(nodes, "page")
    plans.write_rank_state(full, scratch + "/state")
    parsed = {x.page: (sorted(x.links), x.rank)
              for x in plans.read_rank_state(spark, scratch + "/state").collect()}
    for x in full.collect():
        links, rank = parsed[x.page]
        assert links == sorted(x.links)
        assert 0 <= rank - x.rank <= 1.0000001e-16


def test_unrepresentable_names_left_out(spark, scratch):
    nodes = spark.createDataFrame([("A", ["B, C"]), ("D", []), ("E[1]", ["A"])],
                                  "page string, links array<string>")
    assert plans.write_adjacency(nodes, scratch + "/adj") == 2
    assert [x.value for x in spark.read.text(scratch + "/adj").collect()] == ["D\t[]"]


# ---------------------------------------------------------------- stored tables

def test_extraction_matches_element_tree_on_well_formed_pages(spark, sf001):
    parsed = plans._parsed(spark, sf001).where("well_formed").collect()
    records = {x.page: x.html for x in plans.page_records(spark, sf001).collect()}
    assert parsed
    for row in parsed:
        root = ET.fromstring(records[row.page]) if len(
            [p for p in parsed if p.page == row.page]) == 1 else None
        if root is None:
            continue
        hrefs = []

        def walk(el, inside):
            here = inside or (el.tag.lower() == "div"
                              and (el.attrib.get("id") or "").lower() == "bodycontent")
            for child in el:
                if here and child.tag.lower() == "a" and "href" in child.attrib:
                    hrefs.append(child.attrib["href"])
                walk(child, here)
        if root.tag.lower() == "a":
            pass
        walk(root, False)
        assert row.hrefs == hrefs, row.page


def _brute_force_pagerank(nodes, damping, dangling, rounds):
    names = sorted(nodes)
    index = {n: i for i, n in enumerate(names)}
    n = len(names)
    rank = np.full(n, 1.0 / n)
    for _ in range(rounds):
        inflow = np.zeros(n)
        mass = 0.0
        for page, links in nodes.items():
            if links:
                share = rank[index[page]] / len(links)
                for t in links:
                    if t in index:
                        inflow[index[t]] += share
            else:
                mass += rank[index[page]]
        m = mass if dangling == "redistribute" else 0.0
        rank = (1 - damping) / n + damping * (m / n + inflow)
    return dict(zip(names, rank))


@pytest.mark.parametrize("name, damping, dangling, crawled", [
    ("pagerank", 0.15, "redistribute", False),
    ("pagerank_drop_dangling", 0.15, "drop", False),
    ("pagerank_conventional", 0.85, "redistribute", False),
    ("pagerank_crawled_only", 0.15, "drop", True),
])
def test_pagerank_against_brute_force(spark, sf001, name, damping, dangling, crawled):
    source = plans.merged_adjacency if crawled else plans.graph_nodes
    nodes = {x.page: list(x.links) for x in source(spark, sf001).collect()}
    expected = _brute_force_pagerank(nodes, damping, dangling, 10)
    got = {x.page: x.rank for x in getattr(plans, name)(spark, sf001).collect()}
    assert set(got) == set(expected)
    for page, rank in expected.items():
        assert got[page] == pytest.approx(rank, rel=1e-9)
    if dangling == "redistribute":
        assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_converged_is_stationary(spark, sf001):
    rows = plans.pagerank_converged(spark, sf001).collect()
    nodes = {x.page: list(x.links) for x in plans.graph_nodes(spark, sf001).collect()}
    ranks = {x.page: x.rank for x in rows}
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-9)
    once_more = _brute_force_pagerank(nodes, 0.15, "redistribute", 200)
    for page, rank in once_more.items():
        assert ranks[page] == pytest.approx(rank, rel=1e-9)
    assert len({x.rounds for x in rows}) == 1


def test_graph_reports_agree(spark, sf001):
    summary = plans.graph_summary(spark, sf001).first()
    nodes = plans.graph_nodes(spark, sf001).collect()
    assert summary.n_nodes == len(nodes) == plans.node_count(spark, sf001).first().n_nodes
    assert summary.n_dangling == sum(1 for x in nodes if not x.links)
    assert summary.n_links == sum(len(x.links) for x in nodes)
    missing = plans.missing_pages(spark, sf001).collect()
    assert summary.n_missing == len(missing)
    assert sum(x.n_links for x in missing) <= summary.n_links
    estimate = plans.approx_node_count(spark, sf001).first().estimate
    assert abs(estimate - summary.n_nodes) <= 0.05 * summary.n_nodes
    report = plans.page_parse_report(spark, sf001)
    assert report.count() == summary.n_records
    edges = plans.link_edges(spark, sf001)
    hrefs = plans.extract_links(spark, sf001)
    assert edges.count() <= hrefs.count()
    assert report.agg(F.sum("n_hrefs")).first()[0] == hrefs.count()


def test_inflow_and_mass_laws(spark, sf001):
    inflow = plans.rank_inflow(spark, sf001).agg(F.sum("inflow")).first()[0]
    start = plans.initial_ranks(spark, sf001).collect()
    mass = plans.dangling_mass(spark, sf001).first().mass
    assert inflow + mass == pytest.approx(sum(x.rank for x in start), abs=1e-12)
    step = plans.pagerank_step(spark, sf001).agg(F.sum("rank")).first()[0]
    assert step == pytest.approx(1.0, abs=1e-12)
    masses = {(x.variant, x.round): x.total_rank
              for x in plans.rank_mass_by_round(spark, sf001).collect()}
    assert len(masses) == 22
    assert all(abs(v - 1) < 1e-9 for (k, _), v in masses.items() if k == "redistribute")


def test_pagerank_job_writes_top_lines(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/page_lines.parquet")
    top = plans.run_pagerank_job(lines, scratch + "/top", adjacency_output=scratch + "/adj",
                                 rank_state_output=scratch + "/state")
    written = [x.value for x in spark.read.text(scratch + "/top").collect()]
    rows = top.orderBy("position").collect()
    assert len(written) == len(rows) == 100
    assert [w.split(" :  ")[0] for w in written] == [x.page for x in rows]
    assert spark.read.text(scratch + "/state").count() > 0


def test_ranking_continues_from_rank_state_text(spark, sf001, scratch):
    adjacency = plans.page_adjacency(spark, sf001)
    nodes = g.graph_nodes(adjacency)
    five, _ = r.pagerank(r.build_link_graph(adjacency), iterations=5)
    plans.write_rank_state(five.select("page", "rank").join(nodes, "page"), scratch + "/r5")
    ten = plans.run_ranking_from_text(spark, scratch + "/r5", scratch + "/r10", iterations=5)
    direct = {x.page: x.rank for x in plans.pagerank(spark, sf001).collect()}
    got = {x.page: x.rank for x in ten.collect()}
    assert got.keys() == direct.keys()
    assert all(abs(got[p] - direct[p]) < 1e-12 for p in got)
    lines = spark.read.text(scratch + "/r10").count()
    assert lines == len(direct)
    top = plans.run_ranking_from_text(spark, scratch + "/r10", scratch + "/r11", k=5)
    assert [x.position for x in top.collect()] == [1, 2, 3, 4, 5]


def test_hot_source_is_split_and_ranks_stay_exact(spark):
    # made-up graph: one page links to 1200 targets, 60 others link to a few each
    rows = [("HUB", [f"T{i}" for i in range(1200)])]
    rows += [(f"P{i}", [f"T{i}", f"P{(i + 1) % 60}", "HUB"]) for i in range(60)]
    adjacency = spark.createDataFrame(rows, "page string, links array<string>")
    graph = r.build_link_graph(adjacency, partitions=8)
    spread_over = (graph.edges.where("src = 'HUB'")
                   .select(F.spark_partition_id().alias("p")).distinct().count())
    assert graph.salted and graph.edges_per_task < 1200 and spread_over >= 4
    state, _ = r.pagerank(graph)
    got = {x.page: x.rank for x in state.collect()}
    nodes = {p: links for p, links in rows}
    for links in list(nodes.values()):
        for t in links:
            nodes.setdefault(t, [])
    expected = _brute_force_pagerank(nodes, 0.15, "redistribute", 10)
    assert got.keys() == expected.keys()
    assert all(got[p] == pytest.approx(expected[p], rel=1e-9) for p in got)
    graph.release()
