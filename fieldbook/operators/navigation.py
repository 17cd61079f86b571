"""How readers get around the link graph: distances, related pages and repairs of broken links.

Adjacency rows are (page, links) per page record, as ``operators.graph`` makes them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators.graph import missing_pages
from fieldbook.operators.ranking import LinkGraph, salt_count

RELATED = 10
#: Rounds of a search after which the pages found so far are stored as one table.
ROUNDS_PER_TABLE = 16

Stored = Callable[[DataFrame], DataFrame]


def link_sources(adjacency: DataFrame) -> DataFrame:
    """(page, source): every target with each distinct page that links to it."""
    return adjacency.select(F.explode("links").alias("page"), F.col("page").alias("source")).distinct()


def most_linked(adjacency: DataFrame, k: int) -> DataFrame:
    """(page, n_sources) of the k targets listed by the most distinct pages; ties by name."""
    counts = link_sources(adjacency).groupBy("page").agg(F.count("*").alias("n_sources"))
    return counts.orderBy(F.desc("n_sources"), "page").limit(k)


# ------------------------------------------------------------ distances

def best_start(graph: LinkGraph) -> str | None:
    """Among nodes with links, the one that the most distinct pages link to; ties by name."""
    counts = graph.edges.groupBy(F.col("dst").alias("page")).agg(F.count("*").alias("n_sources"))
    first = (graph.nodes.filter("out_degree > 0").join(counts, "page", "left")
             .orderBy(F.desc(F.coalesce("n_sources", F.lit(0))), "page").select("page").first())
    return first.page if first else None


def _next_pages(graph: LinkGraph, pages: DataFrame) -> DataFrame:
    """Distinct targets of ``pages`` (page, out_degree); a hot source's links are read in parts."""
    sources, keys = pages.filter("out_degree > 0").withColumnRenamed("page", "src"), ["src"]
    if graph.salted:
        parts = F.sequence(F.lit(0), salt_count(F.col("out_degree"), graph.edges_per_task) - 1)
        sources, keys = sources.withColumn("salt", F.explode(parts)), ["src", "salt"]
    return graph.edges.join(sources.select(keys), keys).select(F.col("dst").alias("page")).distinct()


def click_distances(graph: LinkGraph, stored: Stored, start: str | None = None) -> DataFrame:
    """(page, clicks): the fewest links from ``start`` to every node, null where no path leads.

    A breadth-first search: each round follows only the links of the pages that the
    round before reached, until none is new.  ``stored`` writes a round's pages to
    shared storage, so neither plans nor lost work grow with the distance.
    """
    start = best_start(graph) if start is None else start
    frontier = stored(graph.nodes.filter(F.col("page") == start).select("page", "out_degree", F.lit(0).alias("clicks")))
    reached, clicks = [frontier], 0
    while not frontier.isEmpty():
        clicks += 1
        if len(reached) > ROUNDS_PER_TABLE:
            reached = [stored(reduce(DataFrame.union, reached))]
        known = reduce(DataFrame.union, reached).select("page")
        new = _next_pages(graph, frontier).join(known, "page", "left_anti")
        frontier = stored(graph.nodes.join(new, "page").select("page", "out_degree", F.lit(clicks).alias("clicks")))
        reached.append(frontier)
    found = reduce(DataFrame.union, reached).select("page", "clicks")
    return graph.nodes.select("page").join(found, "page", "left")


# ------------------------------------------------------------ related pages

def _classes(sources: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Pages with equal sets of sources are one class, named by its first page.

    Returns (page, class, size) per page and (class, size, pages) per class, where
    ``pages`` are the first k + 1 of its pages.  Sets are told apart by their size
    and two hashes that do not depend on the order, so no set is gathered.
    """
    marks = sources.groupBy("page").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("source")).alias("a"),
                                        F.bit_xor(F.xxhash64("source", F.lit(1))).alias("b"))
    first = marks.groupBy("size", "a", "b").agg(F.min("page").alias("class"))
    pages = marks.join(first, ["size", "a", "b"]).select("page", "class", "size")
    place = F.row_number().over(Window.partitionBy("class").orderBy("page"))
    shown = (pages.withColumn("place", place).filter(F.col("place") <= k + 1)
             .groupBy("class", "size").agg(F.sort_array(F.collect_list("page")).alias("pages")))
    return pages, shown


def _scored(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """(a, b, size_a, size_b, n_shared) for distinct pairs, by looking up the sources of the smaller set in the other."""
    less = F.col("size_a") <= F.col("size_b")
    sided = pairs.withColumn("class", F.when(less, F.col("a")).otherwise(F.col("b"))).withColumn(
        "other", F.when(less, F.col("b")).otherwise(F.col("a")))
    looked_up = sided.join(links.select("class", "source"), "class").join(
        links.select(F.col("class").alias("other"), "source"), ["other", "source"])
    return looked_up.groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("n_shared"))


def _jaccard(shared: Column, size_a: Column, size_b: Column) -> Column:
    return shared / (size_a + size_b - shared)


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.inline(F.array(
        F.struct("a", "b", "n_shared", "size_a", "size_b"),
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n_shared", F.col("size_b").alias("size_a"), F.col("size_a").alias("size_b")))))


def related_pages(adjacency: DataFrame, stored: Stored, k: int = RELATED) -> DataFrame:
    """(page, position, related, n_shared, score): the k pages linked from the most similar sets of pages.

    The score is the Jaccard similarity of the sets of linking pages; ties are in the
    order of names.  Only pages with a record of their own take part.

    A source with very many links does not give all pairs of its targets.  First,
    each target meets the k + 1 smallest sets of every source: of all sets that share
    this source alone with it, no others can be among its best.  The k-th score
    found so far then bounds what is still worth comparing: sets that share two
    sources or more, where enough of each set lies in sources with at least as many
    links as the one that brings them together.

    Pages are compared by numbers in the order of their names, since pairs move
    between tasks far more often than names are needed.
    """
    names = stored(adjacency.select("page").distinct().orderBy("page").select("page", F.monotonically_increasing_id().alias("number")))
    listed = adjacency.join(names, "page").select(F.col("number").alias("source"), F.explode("links").alias("page"))
    sources = stored(listed.join(names, "page").select(F.col("number").alias("page"), "source").distinct())
    pages, shown = (stored(x) for x in _classes(sources, k))
    links = stored(sources.join(shown.select(F.col("class").alias("page"), "size"), "page").withColumnRenamed("page", "class"))

    small = F.row_number().over(Window.partitionBy("source").orderBy("size", "class"))
    least = links.withColumn("place", small).filter(F.col("place") <= k + 1).select("source", F.col("class").alias("b"), F.col("size").alias("size_b"))
    ordered = [F.when(F.col("class") < F.col("b"), F.struct(F.col("class").alias("a"), "b", F.col("size").alias("size_a"), "size_b"))
               .otherwise(F.struct(F.col("b").alias("a"), F.col("class").alias("b"), F.col("size_b").alias("size_a"), F.col("size").alias("size_b"))).alias("pair")]
    near = links.join(least, "source").filter(F.col("class") != F.col("b")).select(*ordered).select("pair.*").distinct()
    found = stored(_scored(near, links))

    best = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    scored = _both_ways(found).withColumn("score", _jaccard(F.col("n_shared"), F.col("size_a"), F.col("size_b")))
    bounds = (scored.withColumn("place", F.row_number().over(best)).filter(F.col("place") == k)
              .select(F.col("a").alias("class"), F.col("score").alias("bound")))
    # Sources with about as many links share a level, and a set's rest are its sources on a level or above.
    levels = links.groupBy("source").agg(F.floor(F.log2(F.count("*"))).cast("int").alias("level"))
    levelled = stored(links.join(levels, "source"))
    above = Window.partitionBy("class").orderBy(F.desc("level"))
    rests = levelled.groupBy("class", "level").agg(F.count("*").alias("n")).withColumn("rest", F.sum("n").over(above)).filter("rest > 1")
    open_ = (levelled.join(rests.select("class", "level", "rest"), ["class", "level"]).join(bounds, "class", "left")
             .select("source", "class", "size", "rest", F.coalesce("bound", F.lit(0.0)).alias("bound")))
    a, b = open_.alias("x"), open_.alias("y")
    shared = F.least("x.rest", "y.rest")
    reach = _jaccard(shared, F.col("x.size"), F.col("y.size"))
    more = (a.filter(_jaccard(F.col("rest"), F.col("size"), F.col("rest")) >= F.col("bound"))
            .join(b, (F.col("x.source") == F.col("y.source")) & (F.col("x.class") != F.col("y.class")) & (reach >= F.col("x.bound")))
            .select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"),
                    F.when(F.col("x.class") < F.col("y.class"), F.col("x.size")).otherwise(F.col("y.size")).alias("size_a"),
                    F.when(F.col("x.class") < F.col("y.class"), F.col("y.size")).otherwise(F.col("x.size")).alias("size_b"))
            .distinct().join(found.select("a", "b"), ["a", "b"], "left_anti"))
    scored = _both_ways(found.unionByName(_scored(more, links))).withColumn(
        "score", _jaccard(F.col("n_shared"), F.col("size_a"), F.col("size_b")))

    chosen = scored.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k)
    entry = lambda score, shared: F.transform("pages", lambda page: F.struct((-score).alias("less"), page.alias("related"), shared.alias("n_shared")))
    others = chosen.join(shown.select(F.col("class").alias("b"), "pages"), "b").select(
        F.col("a").alias("class"), entry(F.col("score"), F.col("n_shared")).alias("entries"))
    twins = shown.select("class", entry(F.lit(1.0), F.col("size")).alias("entries"))
    lists = others.unionByName(twins).groupBy("class").agg(F.slice(F.array_sort(F.flatten(F.collect_list("entries"))), 1, k + 1).alias("entries"))
    named = pages.join(lists, "class").select("page", F.posexplode(F.slice(
        F.filter("entries", lambda e: e["related"] != F.col("page")), 1, k)).alias("position", "entry"))
    numbered = named.select(F.col("page").alias("number"), (F.col("position") + 1).alias("position"), F.col("entry.related").alias("other"),
                            "entry.n_shared", (-F.col("entry.less")).alias("score"))
    return (numbered.join(names, "number").join(names.select(F.col("page").alias("related"), F.col("number").alias("other")), "other")
            .select("page", "position", "related", "n_shared", "score"))


# ------------------------------------------------------------ repairs

def folded_name(page: Column) -> Column:
    """A page name in lower case, with spaces for underscores."""
    return F.lower(F.translate(page, "_", " "))


def link_repairs(adjacency: DataFrame) -> DataFrame:
    """(missing, page, n_sources, n_links): pages whose names equal a missing target's but for case and underscores."""
    pages = adjacency.select("page").distinct()
    missing = missing_pages(adjacency).withColumnRenamed("page", "missing")
    return (missing.withColumn("name", folded_name(F.col("missing")))
            .join(pages.withColumn("name", folded_name(F.col("page"))), "name")
            .select("missing", "page", "n_sources", "n_links"))
