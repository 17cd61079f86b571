"""Page verdicts against plain rules and a plain walk over links; all hosts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from fieldbook.llm import hosts

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = re.split("[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOW), slash + path


def _rule(host, path):
    fits = [r for r in hosts.RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def _expected(pages):
    votes, links = defaultdict(list), set()
    for _, url, targets in pages:
        host, path = _parts(url)
        rule = _rule(host, path)
        votes[host].append(rule.verdict if rule else None)
        links |= {(host, t.translate(LOW)) for t in targets if host and t.translate(LOW) != host}
    ranks = {}
    for kind, ways in (("allow", links), ("block", {(b, a) for a, b in links})):
        now = {h: 1 - hosts.PASSED_ON for h, v in votes.items() if h and 2 * v.count(kind) > len(v)}
        total = defaultdict(float, now)
        for _ in range(hosts.STEPS):
            following = defaultdict(float)
            for host, rank in now.items():
                onward = [b for a, b in ways if a == host]
                for b in onward:
                    following[b] += hosts.PASSED_ON * rank / len(onward)
            now = following
            for host, rank in now.items():
                total[host] += rank
        ranks[kind] = total
    rows = []
    for page, url, _ in pages:
        host, path = _parts(url)
        rule = _rule(host, path)
        own = "block" if ranks["block"][host] > ranks["allow"][host] else "allow"
        rows.append((page, host, path, rule and rule.host + rule.path, rule.verdict if rule else own))
    return sorted(rows, key=repr)


def test_verdicts_equal_a_plain_walk(spark):
    rng = random.Random(4)
    names = [f"{a}.{b}" for a in ("a", "b", "www.c", "Example", "d.www.example", "example") for b in ("com", "net", "org", "Org")]
    pages = []
    for k in range(150):
        url = f"http{rng.choice(['', 's'])}://{rng.choice(names)}{rng.choice(['', '/', '/en/1', '/es/', '/fr/x?y=/en/', '#/en/', '?a=b://c/'])}"
        pages.append((k, url, rng.sample(names, rng.choice([0, 0, 1, 2]))))
    pages += [(200, None, ["a.com"]), (201, "no host", ["a.com"]), (202, "", []), (203, "x://", []), (204, "com/://b.ORG\n/é", []), pages[0],
              (None, "http://b.org/en/", ["a.com"]),
              (205, "http://farm.net/es/", []), (206, "http://friend.org/", ["farm.net"]), (207, "http://fan.org/", ["friend.org"])]
    html = lambda targets: "".join(rng.choice(['<a href="http://{}/x">', "<A HREF = '//{}?q'>", "<a href=https://{}>"]).format(t) for t in targets)
    rows = [(i, u, html(t) + '<a href="/en/">' if t else rng.choice([None, ""]), "x") for i, u, t in pages]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(3)
    found = sorted(map(tuple, hosts.judge_pages(table).collect()), key=repr)
    assert found == _expected(pages)
    unruled = [v for *_, rule, v in found if rule is None]
    assert "block" in unruled and "allow" in unruled
    assert hosts.judge_pages(table.limit(0)).count() == 0
