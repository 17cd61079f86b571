"""Allowing and blocking web pages by rules and by their hosts' place in the link graph.

Rules decide what they fit.  Hosts whose pages rules mostly allow are trusted, and
those whose pages they mostly block are not.  Trust follows links, because good
hosts seldom link to bad ones; distrust runs against them, because whoever links
to a bad host is suspect.  Both are personalised PageRanks over the links between
hosts.  A host with more distrust than its threshold allows is blocked, which
decides the pages that no rule fits.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.repeats import stored


class Rule(NamedTuple):
    """A verdict on the pages of a host and its subdomains whose path begins with ``path``."""

    host: str
    path: str
    verdict: str


ALLOW, BLOCK = "allow", "block"
RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)
#: Part of its rank that a host passes on over its links, and the most links in a row that count.
PASSED_ON = 0.85
STEPS = 10
#: A host is blocked when distrust makes up more than this part of its trust and distrust.
THRESHOLD = 0.5
#: Groups that the links and pages of one host are dealt to.
SPREAD = 16

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both are empty without ``://``."""
    return tuple(F.coalesce(part, F.lit("")) for part in (_lower(F.regexp_extract(url, URL, 1)), F.regexp_extract(url, URL, 2)))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                    F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r))]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule: string, verdict: string>")


def _every_part() -> Column:
    """A row for each of the groups that a host's links or pages are dealt to."""
    return F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)).cast("array<long>")).alias("part")


def _seeds(ruled: DataFrame) -> DataFrame:
    """(distrust, host, rank) of the hosts whose pages the rules mostly allow or mostly block."""
    counts = ruled.groupBy("host").agg(F.count("*").alias("n"), *(
        F.count_if(F.col("ruled.verdict") == verdict).alias(verdict) for verdict in (ALLOW, BLOCK)))
    decided = counts.filter(2 * F.greatest(ALLOW, BLOCK) > F.col("n"))
    return decided.select((F.col(BLOCK) > F.col(ALLOW)).alias("distrust"), "host", F.lit(1 - PASSED_ON).alias("rank"))


def _walks(pages: DataFrame) -> DataFrame:
    """(distrust, host, next): the links between hosts for trust, and against their direction for distrust."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), _lower))
    links = (pages.select(url_parts(F.col("url"))[0].alias("a"), F.explode(targets).alias("b"))
             .filter("a != '' AND a != b").distinct())
    ways = F.array(F.struct(F.lit(False).alias("distrust"), F.col("a").alias("host"), F.col("b").alias("next")),
                   F.struct(F.lit(True).alias("distrust"), F.col("b").alias("host"), F.col("a").alias("next")))
    return links.select(F.inline(ways))


def host_ranks(pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) of every host that a walk from a seed reaches.

    Each step moves only the rank that the step before brought, so it ends early where
    no link leads on.  Rank that reaches a host without links stays there.
    """
    walks = stored(_walks(pages).withColumn("part", F.pmod(F.xxhash64("next"), F.lit(SPREAD))), "host-links")
    degrees = stored(walks.groupBy("distrust", "host").agg(F.count("*").alias("n")), "host-degrees")
    reached = [stored(seeds, "host-ranks")]
    for _ in range(STEPS):
        sent = reached[-1].join(degrees, ["distrust", "host"]).select(
            "distrust", "host", (PASSED_ON * F.col("rank") / F.col("n")).alias("rank"), _every_part())
        moved = stored(walks.join(sent, ["distrust", "host", "part"]).groupBy("distrust", F.col("next").alias("host"))
                       .agg(F.sum("rank").alias("rank")), "host-ranks")
        if moved.isEmpty():
            break
        reached.append(moved)
    own = lambda distrust: F.coalesce(F.sum(F.when(F.col("distrust") == distrust, F.col("rank"))), F.lit(0.0))
    return reduce(DataFrame.union, reached).groupBy("host").agg(own(False).alias("trust"), own(True).alias("distrust"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    The longest fitting rule decides.  Without one, pages of blocked hosts are
    blocked and all others allowed, among them those of hosts that no link connects
    with a trusted or blocked one.  A null URL, or one without ``://``, has an empty
    host and path.  Null and empty html has no links, repeated rows are judged each
    time, and other columns are ignored.
    """
    host, path = url_parts(F.col("url").cast("string"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = placed.withColumn("ruled", fitting_rule(F.col("host"), F.col("path"), rules))
    ranks = host_ranks(pages.select(F.col("url").cast("string"), F.col("html").cast("string")), _seeds(ruled.filter("host != ''")))
    # A host may have very many pages, so they are dealt to several groups, and so is its verdict.
    blocked = ranks.filter(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))).select(
        "host", _every_part(), F.lit(BLOCK).alias("of_host"))
    part = F.pmod(F.xxhash64("page_id", "path"), F.lit(SPREAD))
    return (ruled.withColumn("part", part).join(blocked, ["host", "part"], "left")
            .select("page_id", "host", "path", F.col("ruled.rule").alias("rule"),
                    F.coalesce("ruled.verdict", "of_host", F.lit(ALLOW)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every stored page."""
    return judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
