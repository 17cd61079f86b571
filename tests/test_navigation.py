"""Distances, related pages, repairs and hub shares against plain computations over small and stored graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from fieldbook.operators import navigation
from fieldbook.operators.ranking import build_link_graph
from fieldbook.plans import graph as plans


def _stored(df):
    return df.checkpoint(eager=True)


def _sources(adjacency):
    sources = defaultdict(set)
    for page, links in adjacency:
        for target in links:
            sources[target].add(page)
    return sources


def _distances(adjacency):
    links, sources = defaultdict(set), _sources(adjacency)
    for page, own in adjacency:
        links[page] |= set(own)
    clicks = dict.fromkeys([*links, *sources])
    linked = [p for p in links if links[p]]
    frontier = {min(linked, key=lambda p: (-len(sources[p]), p))} if linked else set()
    step = 0
    while frontier:
        clicks.update(dict.fromkeys(frontier, step))
        frontier, step = {t for p in frontier for t in links[p] if clicks[t] is None}, step + 1
    return clicks


def _related(adjacency, k=10):
    pages, sources = {p for p, _ in adjacency}, _sources(adjacency)
    own, rows = {p: s for p, s in sources.items() if p in pages}, []
    for page, mine in own.items():
        found = sorted((-len(mine & other) / len(mine | other), name, len(mine & other)) for name, other in own.items() if name != page and mine & other)
        rows += [(page, at, name, shared, -score) for at, (score, name, shared) in enumerate(found[:k], 1)]
    return sorted(rows)


def _web(seed, n, hubs):
    """Made-up pages: some listed by large index pages alone, some with equal sets of sources, one name twice."""
    rng = random.Random(seed)
    names = [f"p{k:03}" for k in range(n)]
    rows = [(p, rng.sample(names, min(n, int(rng.paretovariate(1)) - 1))) for p in names]
    rows += [(f"index{k}", rng.sample(names, n // 2) + ["gone", "gone"]) for k in range(hubs)]
    return rows + [("twin", rows[-1][1]), (names[0], [names[1], names[0], "twin"])]


CASES = {"web": _web(1, 90, 3), "hubs": _web(2, 60, 6), "sparse": _web(3, 150, 0), "no links": [("a", []), ("b", [])], "empty": [],
         "chain": [(f"{k:02}", [f"{k + 1:02}"]) for k in range(25)] + [("x", ["00"]), ("y", ["00"])]}


@pytest.fixture(params=list(CASES))
def web(request, spark):
    return CASES[request.param], spark.createDataFrame(CASES[request.param], "page string, links array<string>").repartition(3)


def test_distances_equal_a_plain_search(web):
    rows, adjacency = web
    graph = build_link_graph(adjacency)
    assert {r.page: r.clicks for r in navigation.click_distances(graph, _stored).collect()} == _distances(rows)


@pytest.mark.parametrize("k", [2, 10])
def test_related_pages_equal_all_pairs(web, k):
    rows, adjacency = web
    assert sorted(map(tuple, navigation.related_pages(adjacency, _stored, k).collect())) == _related(rows, k)


def test_related_pages_are_compared_by_number(spark):
    """Page names would make up most of what moves between tasks."""
    adjacency = spark.createDataFrame([("A", ["B", "C"]), ("B", ["C", "A"]), ("C", ["A", "B", "C"])], "page string, links array<string>")
    kept = []
    navigation.related_pages(adjacency, lambda rows: kept.append(rows) or _stored(rows))
    assert [name for rows in kept for name, kind in rows.dtypes if "string" in kind] == ["page"]


def test_repairs_fold_case_and_underscores(spark):
    rows = [("A_b", ["a b", "a  b", "A_B", "Éa_"]), ("A B", ["a b", "x"]), ("éa ", ["A_b"]), ("éa ", [])]
    found = navigation.link_repairs(spark.createDataFrame(rows, "page string, links array<string>")).collect()
    assert sorted(map(tuple, found)) == [("A_B", "A B", 1, 1), ("A_B", "A_b", 1, 1), ("a b", "A B", 2, 2), ("a b", "A_b", 2, 2), ("Éa_", "éa ", 1, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_results_over_the_stored_dump(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = [(r.page, r.links) for r in plans.page_adjacency(spark, data_dir).collect()]
    assert {r.page: r.clicks for r in plans.click_distances(spark, data_dir).collect()} == _distances(rows)
    assert sorted(map(tuple, plans.related_pages(spark, data_dir).collect())) == _related(rows)
    missing = {r.page: r for r in plans.missing_pages(spark, data_dir).collect()}
    fold = lambda name: name.lower().replace("_", " ")
    pages = {p for p, _ in rows}
    expected = sorted((m, p, r.n_sources, r.n_links) for m, r in missing.items() for p in pages if fold(m) == fold(p))
    assert sorted(map(tuple, plans.link_repairs(spark, data_dir).collect())) == expected


def test_hub_shares_follow_every_round(spark, sf001):
    rows = plans.rank_inflow_share(spark, sf001).collect()
    masses = [r.dangling_mass for r in plans.rank_mass_by_round(spark, sf001).filter("variant = 'redistribute'").orderBy("round").collect()]
    assert [r.round for r in rows] == list(range(1, 11))
    for row, mass in zip(rows, masses, strict=False):
        assert row.total_inflow == pytest.approx(1 - mass, abs=1e-9) and 0 < row.top_inflow < row.total_inflow
        assert row.share == pytest.approx(row.top_inflow / row.total_inflow)
    hubs = {r.page for r in navigation.most_linked(plans.page_adjacency(spark, sf001), 100).collect()}
    first = sum(r.inflow for r in plans.rank_inflow(spark, sf001).collect() if r.page in hubs)
    assert rows[0].top_inflow == pytest.approx(first, abs=1e-9)


def test_ranks_from_stored_text(spark, sf001, scratch):
    ranks = {r.page: r.rank for r in plans.pagerank(spark, sf001).collect()}
    again = {r.page: r.rank for r in plans.pagerank_from_adjacency_text(spark, sf001).collect()}
    assert again == pytest.approx(ranks, abs=1e-12)
    top = [tuple(r) for r in plans.top_pages_from_rank_text(spark, sf001).orderBy("position").collect()]
    assert [(p, page) for p, page, _ in top] == [(r.position, r.page) for r in plans.top_pages(spark, sf001).orderBy("position").collect()]
    spark.createDataFrame([("a\t[b]",), ("no brackets",)], "value string").coalesce(1).write.text(f"{scratch}/lines")
    with pytest.raises(Exception, match="not an adjacency line: no brackets"):
        plans.run_ranking_from_adjacency(spark, f"{scratch}/lines", f"{scratch}/out")
