"""Graph results against a plain-Python computation over the stored dump lines."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from urllib.parse import unquote_plus

import pytest

from fieldbook.functions.markup import strict_container_hrefs
from fieldbook.plans import graph as plans
from tests.conftest import duck, same_rows

BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")


def _target(href):
    decoded = href if BAD_ESCAPE.search(href) else unquote_plus(href, errors="replace")
    if not (decoded.startswith(".") and "/" in decoded and decoded.endswith(".html")):
        return None
    name = decoded.rsplit("/", 1)[1][:-len(".html")]
    return name if name and "~" not in name else None


def _records(spark, data_dir):
    lines = [r.line for r in spark.read.parquet(f"{data_dir}/page_lines.parquet").collect()]
    out = []
    for line in lines:
        if ":" not in line:
            continue
        page, html = line.split(":", 1)
        if page and "~" not in page:
            out.append((page, html))
    return out


def _expected(spark, data_dir):
    records = _records(spark, data_dir)
    per_record = []
    hrefs = []
    for page, html in records:
        found, well_formed = strict_container_hrefs(html)
        hrefs += [(page, i, h) for i, h in enumerate(found)]
        links = []
        for h in found:
            t = _target(h)
            if t is not None and t not in links:
                links.append(t)
        per_record.append((page, links, well_formed, len(found)))
    merged = defaultdict(list)
    for page, links, _, _ in per_record:
        merged[page] += links
    nodes = dict(merged)
    for links in list(merged.values()):
        for t in links:
            nodes.setdefault(t, [])
    return records, hrefs, per_record, merged, nodes


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    return data_dir, _expected(spark, data_dir)


def _multiset(rows):
    return Counter((k, tuple(sorted(v))) for k, v in rows)


def test_records_hrefs_and_edges(spark, case):
    data_dir, (records, hrefs, per_record, _, _) = case
    assert Counter(map(tuple, plans.page_records(spark, data_dir).collect())) == Counter(records)
    assert Counter(map(tuple, plans.extract_links(spark, data_dir).collect())) == Counter(hrefs)
    edges = [(src, _target(h), pos) for src, pos, h in hrefs if _target(h) is not None]
    assert Counter(map(tuple, plans.link_edges(spark, data_dir).collect())) == Counter(edges)
    got = Counter((r.page, tuple(r.links)) for r in plans.page_adjacency(spark, data_dir).collect())
    assert got == Counter((p, tuple(links)) for p, links, _, _ in per_record)


def test_merged_nodes_and_counts(spark, case):
    data_dir, (records, _, per_record, merged, nodes) = case
    assert _multiset(map(tuple, plans.merged_adjacency(spark, data_dir).collect())) == \
        _multiset(merged.items())
    assert _multiset(map(tuple, plans.graph_nodes(spark, data_dir).collect())) == \
        _multiset(nodes.items())
    assert plans.node_count(spark, data_dir).first().n_nodes == len(nodes)
    names = {p for p, _ in records}
    n_links = Counter()
    sources = defaultdict(set)
    for page, links in merged.items():
        for t in links:
            if t not in names:
                n_links[t] += 1
                sources[t].add(page)
    got = {r.page: (r.n_sources, r.n_links) for r in plans.missing_pages(spark, data_dir).collect()}
    assert got == {t: (len(sources[t]), n_links[t]) for t in n_links}


def test_reports(spark, case):
    data_dir, (records, hrefs, per_record, merged, nodes) = case
    by_name = defaultdict(list)
    for page, html in records:
        by_name[page].append(html)
    got = {r.page: (r.n_records, r.n_distinct_html)
           for r in plans.repeated_page_records(spark, data_dir).collect()}
    assert got == {p: (len(h), len(set(h))) for p, h in by_name.items() if len(h) > 1}
    report = Counter(tuple(r) for r in plans.page_parse_report(spark, data_dir).collect())
    assert report == Counter((p, wf, n, len(links)) for p, links, wf, n in per_record)
    pairs = {(p, t) for p, links in merged.items() for t in links}
    summary = plans.graph_summary(spark, data_dir).first().asDict()
    assert summary == {
        "n_records": len(records), "n_pages": len(by_name), "n_nodes": len(nodes),
        "n_links": sum(len(v) for v in merged.values()), "n_edges": len(pairs),
        "n_self_links": sum(1 for p, t in pairs if p == t),
        "n_dangling": sum(1 for v in nodes.values() if not v),
        "n_missing": sum(1 for k in nodes if k not in by_name),
    }


def test_link_hubs(spark, case):
    data_dir, (records, _, _, merged, _) = case
    names = {p for p, _ in records}
    n_links = Counter()
    sources = defaultdict(set)
    for page, links in merged.items():
        for t in links:
            n_links[t] += 1
            sources[t].add(page)
    total = sum(n_links.values())
    order = sorted(n_links, key=lambda t: (-n_links[t], t.encode("utf-8")))[:100]
    got = [tuple(r) for r in plans.link_hubs(spark, data_dir).orderBy("position").collect()]
    want = [(i + 1, t, len(sources[t]), n_links[t], n_links[t] / total, t in names)
            for i, t in enumerate(order)]
    assert [g[:4] + g[5:] for g in got] == [w[:4] + w[5:] for w in want]
    assert all(abs(g[4] - w[4]) < 1e-12 for g, w in zip(got, want))


@pytest.mark.parametrize("name", ["page_records", "repeated_page_records"])
def test_against_sql(spark, case, name):
    data_dir, _ = case
    same_rows(getattr(plans, name)(spark, data_dir).collect(),
              duck(data_dir, getattr(plans, name.upper() + "_SQL")))
