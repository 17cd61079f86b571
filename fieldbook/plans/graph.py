"""Link-graph and ranking results from the ``page_lines`` table, and the ranking job.

Functions taking ``(spark, data_dir)`` build one named result from the
tables under ``data_dir``.  Intermediate graphs are checkpointed to the
session's shared folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import graph as g
from fieldbook.operators import index, navigation
from fieldbook.operators import ranking as r
from fieldbook.plans.workspace import checkpoint_root, new_run_dir
from fieldbook.sinks import text
from fieldbook.sources.pages import page_records as split_page_records
from fieldbook.sources.tables import PAGE_LINES, read_table

TOP_K = 100

log = logging.getLogger(__name__)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_page_records(read_table(spark, data_dir, PAGE_LINES))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.parse_records(_records(spark, data_dir))


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.page_adjacency(_parsed(spark, data_dir))


def _stored_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-record adjacency parsed once and checkpointed, for results that read it twice."""
    checkpoint_root(spark)
    return _adjacency(spark, data_dir).checkpoint(eager=True)


def _checkpointed(rows: DataFrame) -> DataFrame:
    return rows.checkpoint(eager=True)


def _graph(spark: SparkSession, data_dir: str, include_targets: bool = True) -> r.LinkGraph:
    checkpoint_root(spark)
    return r.build_link_graph(_adjacency(spark, data_dir), include_targets=include_targets)


def _ranks(state: DataFrame) -> DataFrame:
    return state.select("page", "rank")


def _ranked(spark: SparkSession, data_dir: str, include_targets: bool = True,
            **options) -> tuple[DataFrame, list[r.RoundStats]]:
    """Rank the stored dump; the final state is checkpointed, so the graph is released."""
    graph = _graph(spark, data_dir, include_targets)
    state, stats = r.pagerank(graph, **options)
    graph.release()
    return state, stats


# ------------------------------------------------------------ records and links

def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page, html) per article line of the dump."""
    return _records(spark, data_dir)


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, pos, href) for every anchor inside a page's bodyContent container, read as strict XML."""
    return g.href_rows(_parsed(spark, data_dir))


def extract_links_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, pos, href) read with forgiving HTML rules, for pages that are not well-formed XML."""
    return g.href_rows(g.parse_records(_records(spark, data_dir), strict=False))


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, pos) for hrefs that name an article."""
    return g.link_edges(extract_links(spark, data_dir))


def page_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page, links) per record: distinct targets in first-seen order."""
    return _adjacency(spark, data_dir)


def merged_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page, links) per page name, lists of repeated names concatenated."""
    return g.merged_adjacency(_adjacency(spark, data_dir))


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete node table (page, links)."""
    return g.graph_nodes(_stored_adjacency(spark, data_dir))


def node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: n_nodes of the complete graph."""
    return graph_nodes(spark, data_dir).agg(F.count(F.lit(1)).alias("n_nodes"))


def approx_node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: estimated number of nodes, without an exact distinct count."""
    return g.approx_node_count(_adjacency(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of graph size and shape figures."""
    return g.graph_summary(_stored_adjacency(spark, data_dir))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets without a page record, with how often they are linked."""
    return g.missing_pages(_adjacency(spark, data_dir))


def link_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-linked targets with their sources, links and share of all links."""
    return g.link_hubs(_stored_adjacency(spark, data_dir), TOP_K)


def click_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page, clicks): fewest links from the most-linked page to every node, null where none lead."""
    graph = _graph(spark, data_dir)
    distances = navigation.click_distances(graph, _checkpointed).checkpoint(eager=True)
    graph.release()
    return distances


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page, position, related, n_shared, score): the ten pages most often linked alongside each page."""
    return navigation.related_pages(_stored_adjacency(spark, data_dir), _checkpointed)


def link_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(missing, page, n_sources, n_links): existing pages that links to missing ones most likely mean."""
    return navigation.link_repairs(_stored_adjacency(spark, data_dir))


def repeated_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page names on two or more dump lines."""
    return g.repeated_page_records(_records(spark, data_dir))


def page_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: well-formedness, number of hrefs and of kept links."""
    return g.page_parse_report(_parsed(spark, data_dir))


def adjacency_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """'page<TAB>[a, b]' lines of the node table, written as text and read back."""
    out = output or new_run_dir(spark, "adjacency_text") + "/lines"
    nodes = graph_nodes(spark, data_dir)
    write_adjacency(nodes, out)
    return spark.read.text(out).withColumnRenamed("value", "line")


# ------------------------------------------------------------ ranking

def _from_start(spark: SparkSession, data_dir: str, figure: Callable[[r.LinkGraph], DataFrame]) -> DataFrame:
    """A result of the stored dump's graph, checkpointed so that the graph is released."""
    graph = _graph(spark, data_dir)
    result = _checkpointed(figure(graph))
    graph.release()
    return result


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page, rank = 1/N) per node."""
    return _from_start(spark, data_dir, lambda graph: _ranks(r.initial_state(graph)))


def rank_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page, inflow) received in one round from the starting ranks."""
    return _from_start(spark, data_dir, lambda graph: r.rank_inflow(graph, r.initial_state(graph)))


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: starting rank held by nodes without links."""
    return _from_start(spark, data_dir, lambda graph: r.dangling_mass(r.initial_state(graph)))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round from the starting ranks, d = 0.15, dangling rank shared evenly."""
    state, _ = _ranked(spark, data_dir, iterations=1)
    return _ranks(state)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds with d = 0.15 and dangling rank shared evenly."""
    state, _ = _ranked(spark, data_dir)
    return _ranks(state)


def pagerank_drop_dangling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds where the rank of nodes without links is lost."""
    state, _ = _ranked(spark, data_dir, dangling=r.DROP)
    return _ranks(state)


def pagerank_crawled_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds over crawled pages only; shares to other targets and dangling rank vanish."""
    state, _ = _ranked(spark, data_dir, include_targets=False, dangling=r.DROP)
    return _ranks(state)


def pagerank_conventional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds with the conventional link weight 0.85."""
    state, _ = _ranked(spark, data_dir, damping=0.85)
    return _ranks(state)


CONVERGENCE_TOLERANCE = 1e-12
MAX_ROUNDS = 200


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds repeated until the summed absolute change is below 1e-12 (at most 200)."""
    state, stats = _ranked(spark, data_dir, iterations=MAX_ROUNDS,
                           tolerance=CONVERGENCE_TOLERANCE)
    return _ranks(state).withColumn("rounds", F.lit(stats[-1].round).cast("int"))


def rank_mass_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and dangling rank after rounds 0-10, for shared and for lost dangling rank."""
    graph = _graph(spark, data_dir)
    rows = []
    for variant in (r.REDISTRIBUTE, r.DROP):
        _, stats = r.pagerank(graph, dangling=variant)
        rows += [(variant, s.round, s.total_rank, s.dangling_mass) for s in stats]
    graph.release()
    return spark.createDataFrame(
        rows, "variant string, round int, total_rank double, dangling_mass double")


def rank_inflow_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """(round, total_inflow, top_inflow, share): what the 100 most-linked pages receive in each round.

    A round's new ranks tell its inflow, so the hubs are followed by one small
    aggregate over each stored state and no links are read again.
    """
    adjacency = _stored_adjacency(spark, data_dir)
    hubs = [row.page for row in navigation.most_linked(adjacency, TOP_K).collect()]
    graph = _graph_from(adjacency)
    rows, mass = [], [r.dangling_mass(r.initial_state(graph)).first().mass]

    def follow(k: int, state: DataFrame, stats: r.RoundStats) -> None:
        base = (1 - r.DEFAULT_DAMPING + r.DEFAULT_DAMPING * mass[-1]) / graph.n_nodes
        inflow = (F.col("rank") - base) / r.DEFAULT_DAMPING
        sums = state.agg(F.sum(inflow).alias("total"), F.sum(F.when(F.col("page").isin(hubs), inflow)).alias("top")).first()
        linked = bool(hubs)
        rows.append((k, sums.total if linked else 0.0, (sums.top or 0.0) if linked else 0.0, sums.top / sums.total if linked else None))
        mass.append(stats.dangling_mass)

    r.pagerank(graph, on_round=follow)
    graph.release()
    return spark.createDataFrame(rows, "round int, total_inflow double, top_inflow double, share double")


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, page, rank) of the 100 highest ranks after ten default rounds."""
    return r.top_pages(pagerank(spark, data_dir), TOP_K)


def top_pages_colon_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, 'page :  rank') lines of the top pages."""
    return text.top_colon_lines(top_pages(spark, data_dir))


def top_pages_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, '(rank,page)') lines of the top pages."""
    return text.top_tuple_lines(top_pages(spark, data_dir))


def rank_state_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """'page<TAB>[a, b]: rank' lines after ten rounds, written as text and read back."""
    out = output or new_run_dir(spark, "rank_state_text") + "/lines"
    adjacency = _stored_adjacency(spark, data_dir)
    graph = _graph_from(adjacency)
    state, _ = r.pagerank(graph)
    graph.release()
    write_rank_state(state.select("page", "rank").join(g.graph_nodes(adjacency), "page"), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def _graph_from(adjacency: DataFrame, include_targets: bool = True) -> r.LinkGraph:
    checkpoint_root(adjacency.sparkSession)
    return r.build_link_graph(adjacency, include_targets=include_targets)


# ------------------------------------------------------------ text round trips

def _report_left_out(what: str, path: str, left_out: int) -> int:
    if left_out:
        log.warning("%s at %s: %d nodes left out, their page or a link cannot be "
                    "written in the bracketed layout", what, path, left_out)
    return left_out


def write_adjacency(nodes: DataFrame, path: str) -> int:
    """Write 'page<TAB>[a, b]' lines; returns (and logs) how many nodes could not be written."""
    left_out = int(text.left_out_count(nodes).first().n_left_out)
    text.write_lines(text.adjacency_lines(nodes), path)
    return _report_left_out("adjacency lines", path, left_out)


def write_rank_state(state: DataFrame, path: str) -> int:
    """Write 'page<TAB>[a, b]: rank' lines; returns (and logs) how many nodes could not be written."""
    left_out = int(text.left_out_count(state).first().n_left_out)
    text.write_lines(text.rank_state_lines(state), path)
    return _report_left_out("rank state lines", path, left_out)


def _bracket_list(inner: F.Column) -> F.Column:
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ", ", -1))


def read_adjacency(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(page, links) from 'page<TAB>[a, b]' lines; any other line fails the query."""
    lines = spark.read.text(paths)
    pattern = r"^([^\t]*)\t\[(.*)\]\z"
    inner = F.when(F.col("value").rlike(pattern), F.regexp_extract("value", pattern, 2)).otherwise(
        F.raise_error(F.concat(F.lit("not an adjacency line: "), F.substring("value", 1, 200))))
    return lines.select(F.substring_index("value", "\t", 1).alias("page"), _bracket_list(inner).alias("links"))


def read_rank_state(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(page, links, rank) from 'page<TAB>[a, b]: rank' lines, split at the last ']: '."""
    lines = spark.read.text(paths)
    page = F.substring_index("value", "\t", 1)
    rest = F.expr("substr(value, instr(value, '\t') + 1)")
    rank_text = F.substring_index(rest, "]: ", -1)
    head = F.expr("substr(rest, 1, length(rest) - length(rank_text) - 3)")
    parsed = lines.select(page.alias("page"), rest.alias("rest"), rank_text.alias("rank_text"))
    inner = F.regexp_extract(head, r"^\[(.*)$", 1)
    return parsed.select("page", _bracket_list(inner).alias("links"),
                         F.col("rank_text").try_cast("double").alias("rank"))


# ------------------------------------------------------------ jobs

def run_ranking_from_text(spark: SparkSession, state_paths: str | Sequence[str], output: str,
                          iterations: int = 1, damping: float = r.DEFAULT_DAMPING,
                          dangling: str = r.REDISTRIBUTE, k: int | None = None) -> DataFrame:
    """Continue ranking from 'page<TAB>[a, b]: rank' lines and write the new state as such lines.

    The lines carry every node with its links, so they are the whole graph:
    a chain of such jobs, each reading the previous one's output, ranks
    round after round.  With ``k`` the top-k pages are returned instead of
    the whole state.  Returns the new (page, rank) state.
    """
    checkpoint_root(spark)
    saved = read_rank_state(spark, state_paths).checkpoint(eager=True)
    graph = r.build_link_graph(saved.select("page", "links"), include_targets=False)
    start = graph.nodes.join(saved.select("page", "rank"), "page").checkpoint(eager=True)
    state, _ = r.pagerank(graph, iterations=iterations, damping=damping, dangling=dangling,
                          state=start)
    graph.release()
    write_rank_state(state.select("page", "rank").join(saved.select("page", "links"), "page"),
                     output)
    return r.top_pages(state, k) if k else state.select("page", "rank")


def run_ranking_from_adjacency(spark: SparkSession, adjacency_paths: str | Sequence[str], output: str,
                               **rank_options) -> DataFrame:
    """Rank the graph stored as 'page<TAB>[a, b]' lines and write its final state as rank-state lines.

    The lines hold no ranks, so every node starts alike.  Targets without a line
    of their own are nodes without links.  Returns (page, rank).
    """
    saved = _checkpointed(read_adjacency(spark, adjacency_paths))
    graph = _graph_from(saved)
    state, _ = r.pagerank(graph, **rank_options)
    graph.release()
    write_rank_state(_ranks(state).join(g.graph_nodes(saved), "page"), output)
    return _ranks(state)


def pagerank_from_adjacency_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten default rounds over the graph that adjacency lines of the stored dump describe."""
    run = new_run_dir(spark, "pagerank_from_adjacency_text")
    adjacency_text(spark, data_dir, run + "/adjacency")
    return run_ranking_from_adjacency(spark, run + "/adjacency", run + "/state")


def run_top_pages_from_text(spark: SparkSession, state_paths: str | Sequence[str], output: str, k: int = TOP_K) -> DataFrame:
    """The k highest ranks of stored rank-state lines, as printed there, written as 'page :  rank' lines."""
    top = _checkpointed(r.top_pages(read_rank_state(spark, state_paths), k))
    text.write_top_pages(top, output)
    return top


def top_pages_from_rank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, page, rank) of the highest ranks in the rank-state lines of the stored dump."""
    run = new_run_dir(spark, "top_pages_from_rank_text")
    rank_state_text(spark, data_dir, run + "/state")
    return run_top_pages_from_text(spark, run + "/state", run + "/top")


def run_pagerank_job(page_lines: DataFrame, output: str, k: int = TOP_K,
                     iterations: int = r.DEFAULT_ITERATIONS, damping: float = r.DEFAULT_DAMPING,
                     dangling: str = r.REDISTRIBUTE, nodes: str = "all", style: str = "colon",
                     adjacency_output: str | None = None,
                     rank_state_output: str | None = None) -> DataFrame:
    """Dump lines to the top-k pages, written as text lines under ``output``.

    Pages are split from their name at the first colon, non-article names
    skipped, links extracted and merged, the node table built and stored
    once, then ``iterations`` checkpointed rounds run.  ``nodes="crawled"``
    leaves link-only targets out of the graph.  The adjacency and the final
    rank state are written too when their paths are given.
    """
    adjacency = g.page_adjacency(g.parse_records(split_page_records(page_lines)))
    if adjacency_output or rank_state_output:
        checkpoint_root(page_lines.sparkSession)
        adjacency = adjacency.checkpoint(eager=True)
    graph = _graph_from(adjacency, include_targets=(nodes == "all"))
    state, _ = r.pagerank(graph, iterations=iterations, damping=damping, dangling=dangling)
    graph.release()
    top = r.top_pages(state, k)
    text.write_top_pages(top, output, style)
    if adjacency_output or rank_state_output:
        node_rows = g.graph_nodes(adjacency)
        if adjacency_output:
            write_adjacency(node_rows, adjacency_output)
        if rank_state_output:
            write_rank_state(state.select("page", "rank").join(node_rows, "page"),
                             rank_state_output)
    return top


def run_search_index_job(page_lines: DataFrame, index_path: str, **rank_options) -> DataFrame:
    """Dump lines to a search index of (word, page, n, rank), stored at ``index_path``.

    Each page's markup is read once, for its links and its words.  The index is
    sorted by word over all its files, so ``index.pages_with`` reads only the
    few that can hold a word; a very common word spreads over several files.
    """
    checkpoint_root(page_lines.sparkSession)
    parsed = _checkpointed(index.parse_texts(split_page_records(page_lines)))
    graph = _graph_from(parsed.select("page", "links"))
    state, _ = r.pagerank(graph, **rank_options)
    graph.release()
    rows = _checkpointed(index.word_counts(parsed).join(_ranks(state), "page").select("word", "page", "n", "rank"))
    (rows.repartitionByRange("word", "page").sortWithinPartitions("word", "page").write.parquet(index_path))
    return page_lines.sparkSession.read.parquet(index_path)


def search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index of the stored dump lines, written to a fresh run folder."""
    return run_search_index_job(read_table(spark, data_dir, PAGE_LINES), new_run_dir(spark, "search_index_job") + "/index")


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking job over the stored dump lines, writing to a fresh run folder."""
    run = new_run_dir(spark, "pagerank_job")
    return run_pagerank_job(read_table(spark, data_dir, PAGE_LINES), run + "/top")


# ------------------------------------------------------------ the same results in plain SQL

_PAGE_RECORDS_SQL = r"""
records AS (
  SELECT substr(line, 1, strpos(line, ':') - 1) AS page, substr(line, strpos(line, ':') + 1) AS html
  FROM page_lines
  WHERE strpos(line, ':') > 0
    AND substr(line, 1, strpos(line, ':') - 1) <> ''
    AND NOT contains(substr(line, 1, strpos(line, ':') - 1), '~'))"""

PAGE_RECORDS_SQL = "WITH " + _PAGE_RECORDS_SQL + "\nSELECT page, html FROM records\n"

REPEATED_PAGE_RECORDS_SQL = "WITH " + _PAGE_RECORDS_SQL + r"""
SELECT page, count(*) AS n_records, count(DISTINCT html) AS n_distinct_html
FROM records GROUP BY page HAVING count(*) >= 2
"""
