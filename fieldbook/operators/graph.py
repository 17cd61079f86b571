"""Link graph construction from page records.

Each page record's markup is parsed once into its container hrefs (the only
Python step).  The hrefs stay an array on the record row, so normalization,
dropping non-article links and keeping each target once in first-seen order
are array expressions on that row: no record id and no shuffle.  Repeated
page names are merged afterwards by name.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions import markup
from fieldbook.functions.links import article_targets, link_target

# Executors import the parser by value, so the library does not need to be
# installed on worker nodes.
cloudpickle.register_pickle_by_value(markup)


def parse_records(records: DataFrame, tag: str = markup.DEFAULT_TAG,
                  container_id: str | None = markup.DEFAULT_CONTAINER_ID,
                  strict: bool = True) -> DataFrame:
    """(page, hrefs, well_formed, links) per page record.

    ``hrefs`` are the container anchors' hrefs in document order,
    ``well_formed`` whether the whole markup is well-formed XML (always
    NULL with ``strict=False``) and ``links`` the distinct article targets
    in order of first appearance.
    """
    if strict:
        parsed = markup.strict_links_udf(tag, container_id)(F.col("html"))
        rows = records.select("page", parsed["hrefs"].alias("hrefs"),
                              parsed["well_formed"].alias("well_formed"))
    else:
        rows = records.select("page", markup.lenient_links_udf(tag, container_id)(F.col("html"))
                              .alias("hrefs"), F.lit(None).cast("boolean").alias("well_formed"))
    return rows.withColumn("links", article_targets(F.col("hrefs")))


def href_rows(parsed: DataFrame) -> DataFrame:
    """(src, pos, href): one row per container href, pos counting from 0 per record."""
    return parsed.select(F.col("page").alias("src"), F.posexplode("hrefs").alias("pos", "href"))


def link_edges(hrefs: DataFrame) -> DataFrame:
    """(src, dst, pos) for the hrefs that name an article."""
    return (hrefs.select("src", link_target(F.col("href")).alias("dst"), "pos")
            .where(F.col("dst").isNotNull()))


def page_adjacency(parsed: DataFrame) -> DataFrame:
    """(page, links) per record: distinct targets in first-seen order, [] when none."""
    return parsed.select("page", "links")


def merged_adjacency(adjacency: DataFrame) -> DataFrame:
    """(page, links) per page name: the records' lists concatenated, repeats kept."""
    return adjacency.groupBy("page").agg(F.flatten(F.collect_list("links")).alias("links"))


def missing_targets(adjacency: DataFrame) -> DataFrame:
    """(page) for each distinct link target that has no page record of its own."""
    targets = adjacency.select(F.explode("links").alias("page")).distinct()
    return targets.join(adjacency.select("page"), "page", "left_anti")


def graph_nodes(adjacency: DataFrame) -> DataFrame:
    """The complete node table: merged pages plus link-only targets with no links."""
    empty = F.array().cast("array<string>")
    return merged_adjacency(adjacency).unionByName(
        missing_targets(adjacency).select("page", empty.alias("links")))


def missing_pages(adjacency: DataFrame) -> DataFrame:
    """(page, n_sources, n_links) per link target without a page record.

    Links are first counted per (target, source) pair, which spreads a
    heavily linked target over many tasks; the per-target figures are then
    plain sums and counts, combined map-side before their shuffle.
    """
    pairs = (adjacency.select("page", F.explode("links").alias("target"))
             .groupBy("target", "page").agg(F.count(F.lit(1)).alias("n")))
    missing = pairs.join(adjacency.select(F.col("page").alias("target")), "target", "left_anti")
    return missing.groupBy("target").agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.sum("n").cast("bigint").alias("n_links")).withColumnRenamed("target", "page")


def repeated_page_records(records: DataFrame) -> DataFrame:
    """(page, n_records, n_distinct_html) for names on two or more records.

    Markup is compared by its SHA-256 digest, so only 64 hex characters per
    record cross the shuffle instead of whole pages.  Records are counted per
    (page, digest) first, so a name repeated on very many lines is spread
    over tasks by its digests; the per-name figures are then sums and counts.
    """
    return (records.select("page", F.sha2("html", 256).alias("digest"))
            .groupBy("page", "digest").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("page")
            .agg(F.sum("n").cast("bigint").alias("n_records"),
                 F.count(F.lit(1)).alias("n_distinct_html"))
            .where(F.col("n_records") >= 2))


def page_parse_report(parsed: DataFrame) -> DataFrame:
    """(page, well_formed, n_hrefs, n_links) per record."""
    return parsed.select("page", "well_formed", F.size("hrefs").alias("n_hrefs"),
                         F.size("links").alias("n_links"))


def graph_summary(adjacency: DataFrame) -> DataFrame:
    """One row describing the graph's size and shape.

    Node figures come from one table with the records and links of every name, edge
    figures from the distinct links; no page's whole list of links is gathered.
    """
    edges = adjacency.select("page", F.explode("links").alias("target")).distinct()
    names = (adjacency.select("page", F.lit(1).alias("records"), F.size("links").alias("links"))
             .unionByName(adjacency.select(F.explode("links").alias("page"), F.lit(0).alias("records"), F.lit(0).alias("links"))))
    nodes = names.groupBy("page").agg(F.sum("records").alias("records"), F.sum("links").alias("links"))
    node_figures = nodes.agg(
        F.sum("records").alias("n_records"), F.count_if(F.col("records") > 0).alias("n_pages"),
        F.count(F.lit(1)).alias("n_nodes"), F.sum("links").alias("n_links"),
        F.count_if(F.col("links") == 0).alias("n_dangling"), F.count_if(F.col("records") == 0).alias("n_missing"))
    edge_figures = edges.agg(F.count(F.lit(1)).alias("n_edges"),
                             F.count_if(F.col("page") == F.col("target")).alias("n_self_links"))
    order = ["n_records", "n_pages", "n_nodes", "n_links", "n_edges", "n_self_links", "n_dangling", "n_missing"]
    # Two one-row tables, laid side by side by an aggregate.
    return (node_figures.unionByName(edge_figures, allowMissingColumns=True)
            .agg(*[F.coalesce(F.max(name), F.lit(0)).cast("bigint").alias(name) for name in order]))


def approx_node_count(adjacency: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of the number of distinct node names."""
    names = adjacency.select("page").unionByName(
        adjacency.select(F.explode("links").alias("page")))
    return names.agg(F.approx_count_distinct("page", relative_error).cast("double")
                     .alias("estimate"))


def link_hubs(adjacency: DataFrame, k: int = 100) -> DataFrame:
    """The k most-linked targets: (position, page, n_sources, n_links, share, has_page).

    n_sources counts distinct pages linking to the target, n_links its
    entries over all link lists, share its fraction of all entries.  Links
    are counted per (target, source) first, so hub targets are spread over
    tasks; the ranking is a per-partition top-k followed by one small merge.
    """
    pairs = (adjacency.select("page", F.explode("links").alias("target"))
             .groupBy("target", "page").agg(F.count(F.lit(1)).alias("n")))
    total = pairs.agg(F.sum("n").alias("t")).first().t or 0
    per_target = pairs.groupBy("target").agg(F.count(F.lit(1)).alias("n_sources"),
                                             F.sum("n").cast("bigint").alias("n_links"))
    order = [F.col("n_links").desc(), F.col("target").asc()]
    top = per_target.orderBy(*order).limit(k)
    pages = adjacency.select(F.col("page").alias("target")).distinct()
    ranked = top.join(pages.withColumn("has_page", F.lit(True)), "target", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.col("target").alias("page"), "n_sources", "n_links",
        (F.col("n_links") / F.lit(float(total) if total else None)).alias("share"),
        F.coalesce("has_page", F.lit(False)).alias("has_page"))
