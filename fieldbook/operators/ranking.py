"""PageRank over the link graph, one checkpointed round at a time.

One round, with link weight ``d``, N nodes and dangling mass ``m`` (the rank
held by nodes without links in the round's input):

    rank'(v) = (1 - d) / N + d * (m / N + sum over u -> v of rank(u) / outdegree(u))

The default ``d = 0.15`` gives links weight 0.15 and the random jump 0.85;
``d = 0.85`` is the conventional choice.  ``dangling="drop"`` sets m = 0, so
the rank of nodes without links is lost each round.

Physical layout.  The graph is built once as

* ``nodes`` (page, out_degree), hash-partitioned by page, and
* ``edges`` (src, salt, dst, weight), hash-partitioned by (src, salt) with
  the same count, where ``weight`` counts how often ``dst`` appears in
  ``src``'s merged list and ``salt`` splits the links of a source with more
  links than an even share of one partition over several partitions.

Both are first checkpointed to the shared folder (cutting the lineage back
to markup parsing, so a lost executor never re-parses pages), then
repartitioned once and persisted, which keeps their partitioning visible to
the planner.  A round then moves only small data: the senders' shares
(one row per node with links) are shuffled to the edges' partitions, the
contributions are summed per target with a map-side partial aggregate (hub
pages that receive a large share of all links arrive as one partial sum per
partition), and the new ranks are the nodes joined with that inflow, which
is already partitioned by page.  The edges, the largest table, never move
after the build.  A source holding a large share of all links (say a name
repeated on very many lines) has its links salted over several partitions,
and its share is sent to each of them, so no task holds a hot source.  Every
round's state is checkpointed, which cuts the lineage and survives executor
loss; only scalars (N, m, totals) reach the driver, from one small
aggregate over the stored N-row state per round.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DAMPING = 0.15
DEFAULT_ITERATIONS = 10
REDISTRIBUTE = "redistribute"
DROP = "drop"


@dataclass
class LinkGraph:
    nodes: DataFrame      # page, out_degree
    edges: DataFrame      # src, salt, dst, weight
    n_nodes: int
    partitions: int
    edges_per_task: int   # a source with more links is split over several salts
    salted: bool = False  # whether any source is split at all

    def release(self) -> None:
        """Drop the persisted tables once no result depends on them lazily."""
        self.nodes.unpersist()
        self.edges.unpersist()


@dataclass
class RoundStats:
    round: int
    total_rank: float
    dangling_mass: float
    change: float | None = None


def build_link_graph(adjacency: DataFrame, include_targets: bool = True,
                     partitions: int | None = None) -> LinkGraph:
    """The ranking layout of per-record adjacency rows (page, links).

    With ``include_targets`` every link target is a node (targets without a
    page get no links); otherwise only pages are nodes and shares sent to
    other targets vanish.  The two tables are checkpointed once.
    """
    spark = adjacency.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = adjacency.select(F.col("page").alias("src"), F.explode("links").alias("dst"))
    # the only step that needs the parsed links: materialize it once
    edges = (pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
             .checkpoint(eager=True))
    degree = edges.groupBy("src").agg(F.sum("weight").alias("out_degree"))
    names = adjacency.select("page")  # page names only: the markup parser is pruned away
    if include_targets:
        names = names.unionByName(edges.select(F.col("dst").alias("page")))
    nodes = (names.distinct()
             .join(degree.withColumnRenamed("src", "page"), "page", "left")
             .select("page", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))
             .checkpoint(eager=True))
    # N, the number of links and the largest out-degree from one small
    # aggregate over the node table, never a pass over the edges to count them
    figures = nodes.agg(F.count(F.lit(1)).alias("n"), F.sum("out_degree").alias("links"),
                        F.max("out_degree").alias("widest")).first()
    per_task = max(1, -(-int(figures.links or 0) // parts))
    if int(figures.widest or 0) <= per_task:
        # no source holds more than an even share of a partition: no salting
        plain = edges.select("src", F.lit(0).alias("salt"), "dst", "weight")
        return stored_graph(nodes, plain, parts, per_task, int(figures.n), salted=False)
    salted = (edges.join(nodes.select(F.col("page").alias("src"), "out_degree"), "src")
              .select("src", salt_of_edge(F.col("dst"), F.col("out_degree"), per_task)
                      .alias("salt"), "dst", "weight"))
    return stored_graph(nodes, salted, parts, per_task, int(figures.n), salted=True)


def salt_count(out_degree: F.Column, edges_per_task: int) -> F.Column:
    """How many parts a source's links are split into: one per ``edges_per_task`` links."""
    return F.greatest(F.lit(1), F.ceil(out_degree / F.lit(edges_per_task))).cast("int")


def salt_of_edge(dst: F.Column, out_degree: F.Column, edges_per_task: int) -> F.Column:
    """The part of its source's links an edge belongs to, spread by the target's hash."""
    return F.pmod(F.xxhash64(dst), salt_count(out_degree, edges_per_task)).cast("int")


def stored_graph(nodes: DataFrame, edges: DataFrame, partitions: int,
                 edges_per_task: int, n_nodes: int | None = None,
                 salted: bool = True) -> LinkGraph:
    """Lay out stored node and edge tables for ranking: partitioned and persisted.

    Edges are partitioned by (src, salt): the links of a source with more
    than ``edges_per_task`` of them are spread over several partitions
    instead of landing in one task.  Both inputs must read from stored data
    (checkpoints or files), so a lost cached block is rebuilt from storage.
    Each cache is filled once here: the planner only sees the partitioning
    of a filled cache, and filling it is the layout work itself.
    """
    keys = ["src", "salt"] if salted else ["src"]
    nodes = nodes.repartition(partitions, "page").persist(StorageLevel.MEMORY_AND_DISK)
    edges = edges.repartition(partitions, *keys).persist(StorageLevel.MEMORY_AND_DISK)
    counted = nodes.count()
    edges.count()
    return LinkGraph(nodes, edges, n_nodes if n_nodes is not None else counted, partitions,
                     edges_per_task, salted)


def initial_state(graph: LinkGraph) -> DataFrame:
    """(page, out_degree, rank = 1/N); an empty graph gives no rows."""
    start = 1.0 / graph.n_nodes if graph.n_nodes else 0.0
    return graph.nodes.withColumn("rank", F.lit(start))


def rank_inflow(graph: LinkGraph, state: DataFrame) -> DataFrame:
    """(page, inflow): rank arriving over incoming links; nodes receiving none are absent."""
    share = (F.col("rank") / F.col("out_degree")).alias("share")
    if graph.salted:
        # a source split over several salts sends its share to each of its parts
        salts = F.sequence(F.lit(0), salt_count(F.col("out_degree"), graph.edges_per_task) - 1)
        senders = state.where(F.col("out_degree") > 0).select(
            F.col("page").alias("src"), F.explode(salts).alias("salt"), share)
        keys = ["src", "salt"]
    else:
        senders = state.where(F.col("out_degree") > 0).select(F.col("page").alias("src"), share)
        keys = ["src"]
    return (graph.edges.join(senders, keys)
            .groupBy("dst").agg(F.sum(F.col("share") * F.col("weight")).alias("inflow"))
            .withColumnRenamed("dst", "page"))


def dangling_mass(state: DataFrame) -> DataFrame:
    """One row (mass): the rank held by nodes without links, 0.0 when there are none."""
    return state.agg(F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))),
                                F.lit(0.0)).alias("mass"))


def state_figures(state: DataFrame) -> tuple[float, float]:
    """(total rank, rank held by nodes without links), one small aggregate."""
    row = state.agg(F.sum("rank").alias("total"),
                    F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))).alias("dangling")).first()
    return float(row.total or 0.0), float(row.dangling or 0.0)


def rank_step(graph: LinkGraph, state: DataFrame, damping: float = DEFAULT_DAMPING,
              dangling_mass: float = 0.0) -> DataFrame:
    """One round's new state (page, out_degree, rank), as a lazy plan."""
    n = graph.n_nodes
    jump = (1.0 - damping) / n
    spread = damping * dangling_mass / n
    inflow = rank_inflow(graph, state)
    return (graph.nodes.join(inflow, "page", "left")
            .select("page", "out_degree",
                    (F.lit(jump + spread) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                    .alias("rank")))


def pagerank(graph: LinkGraph, iterations: int = DEFAULT_ITERATIONS,
             damping: float = DEFAULT_DAMPING, dangling: str = REDISTRIBUTE,
             state: DataFrame | None = None, first_round: int = 1,
             on_round: Callable[[int, DataFrame, RoundStats], None] | None = None,
             tolerance: float | None = None,
             materialize: Callable[[int, DataFrame], DataFrame] | None = None,
             ) -> tuple[DataFrame, list[RoundStats]]:
    """Run rounds ``first_round`` .. ``iterations`` and return (final state, per-round figures).

    Each round's state is materialized before the next one starts: by
    default a reliable checkpoint; ``materialize(round, plan)`` may instead
    write it as a table and return the table.  With ``tolerance`` the loop
    also stops once the summed absolute change of all ranks in a round falls
    below it.  ``on_round`` is called after every round with the stored state.
    """
    if materialize is None:
        def materialize(_round: int, plan: DataFrame) -> DataFrame:
            return plan.checkpoint(eager=True)
    if dangling not in (REDISTRIBUTE, DROP):
        raise ValueError(f"dangling must be {REDISTRIBUTE!r} or {DROP!r}")
    current = state if state is not None else initial_state(graph)
    total, mass = state_figures(current)
    stats = [RoundStats(first_round - 1, total, mass)]
    if graph.n_nodes == 0:
        return current, stats
    for k in range(first_round, iterations + 1):
        m = mass if dangling == REDISTRIBUTE else 0.0
        nxt = materialize(k, rank_step(graph, current, damping, m))
        if tolerance is None:
            total, mass = state_figures(nxt)
            change = None
        else:
            row = (nxt.alias("n").join(current.alias("c"), "page")
                   .agg(F.sum("n.rank").alias("total"),
                        F.sum(F.when(F.col("n.out_degree") == 0, F.col("n.rank"))).alias("dangling"),
                        F.sum(F.abs(F.col("n.rank") - F.col("c.rank"))).alias("change")).first())
            total, mass, change = float(row.total), float(row.dangling or 0.0), float(row.change)
        current = nxt
        stats.append(RoundStats(k, total, mass, change))
        if on_round is not None:
            on_round(k, current, stats[-1])
        if tolerance is not None and change < tolerance:
            break
    return current, stats


def top_pages(state: DataFrame, k: int = 100) -> DataFrame:
    """(position, page, rank) of the k highest ranks; ties ordered by page (binary order).

    ``orderBy`` + ``limit`` is planned as a per-partition top-k followed by
    one merge of at most k rows per partition; the position is numbered over
    those k rows only.
    """
    order = [F.col("rank").desc(), F.col("page").asc()]
    top = state.select("page", "rank").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "page", "rank")
