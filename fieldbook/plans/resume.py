"""PageRank that survives stops: every round is saved with its number.

Under ``work_dir`` the job keeps the graph (saved once) and one folder per
completed round.  A round's state is written to a fresh folder and then
committed by creating the marker ``_rounds/<round>`` that names it; a round
interrupted before its marker is ignored.  A restart reads the highest
committed round and continues from the next one, so no round is applied
twice.  The final state is committed under ``_final``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators import graph as g
from fieldbook.operators import ranking as r
from fieldbook.plans import workspace
from fieldbook.sources.pages import page_records
from fieldbook.sources.tables import PAGE_LINES, read_table


class _Stopped(Exception):
    pass


def _load_or_build_graph(page_lines: DataFrame, work_dir: str) -> r.LinkGraph:
    spark = page_lines.sparkSession
    marker = f"{work_dir}/_graph"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if workspace.exists(spark, marker):
        saved = json.loads(workspace.read_marker(spark, marker))
        return r.stored_graph(spark.read.parquet(saved["nodes"]),
                              spark.read.parquet(saved["edges"]), parts,
                              int(saved["edges_per_task"]), int(saved["n_nodes"]),
                              bool(saved["salted"]))
    workspace.checkpoint_root(spark)
    graph = r.build_link_graph(g.page_adjacency(g.parse_records(page_records(page_lines))))
    tag = uuid.uuid4().hex[:12]
    nodes_path, edges_path = f"{work_dir}/graph/nodes-{tag}", f"{work_dir}/graph/edges-{tag}"
    graph.nodes.write.parquet(nodes_path)
    graph.edges.write.parquet(edges_path)
    workspace.write_marker(spark, marker, json.dumps(
        {"nodes": nodes_path, "edges": edges_path, "n_nodes": graph.n_nodes,
         "edges_per_task": graph.edges_per_task, "salted": graph.salted}))
    return graph


def run_resumable_pagerank(page_lines: DataFrame, work_dir: str,
                           iterations: int = r.DEFAULT_ITERATIONS,
                           damping: float = r.DEFAULT_DAMPING, dangling: str = r.REDISTRIBUTE,
                           stop_after_rounds: int | None = None) -> DataFrame | None:
    """Run (or continue) the rounds and return the final (page, rank) state.

    ``stop_after_rounds`` ends this call after that many new rounds, as a
    stop would, and returns None.
    """
    spark = page_lines.sparkSession
    work_dir = work_dir.rstrip("/")
    final = f"{work_dir}/_final"
    if workspace.exists(spark, final):
        return spark.read.parquet(workspace.read_marker(spark, final)).select("page", "rank")
    graph = _load_or_build_graph(page_lines, work_dir)
    done = [int(n) for n in workspace.list_names(spark, f"{work_dir}/_rounds")]
    last = max(done) if done else 0
    state = (spark.read.parquet(workspace.read_marker(spark, f"{work_dir}/_rounds/{last:04d}"))
             if last else None)
    ran = 0

    def save_round(k: int, plan: DataFrame) -> DataFrame:
        nonlocal ran
        if stop_after_rounds is not None and ran >= stop_after_rounds:
            raise _Stopped()
        path = f"{work_dir}/rounds/{k:04d}-{uuid.uuid4().hex[:12]}"
        plan.write.parquet(path)
        workspace.write_marker(spark, f"{work_dir}/_rounds/{k:04d}", path)
        ran += 1
        return spark.read.parquet(path)

    try:
        state, _ = r.pagerank(graph, iterations=iterations, damping=damping, dangling=dangling,
                              state=state, first_round=last + 1, materialize=save_round)
    except _Stopped:
        return None
    final_path = (workspace.read_marker(spark, f"{work_dir}/_rounds/{iterations:04d}")
                  if iterations > 0 else None)
    if final_path is None:
        final_path = f"{work_dir}/rounds/0000-{uuid.uuid4().hex[:12]}"
        state.write.parquet(final_path)
    workspace.write_marker(spark, final, final_path)
    return spark.read.parquet(final_path).select("page", "rank")


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten resumable rounds over the stored dump lines in a fresh work folder."""
    work = workspace.new_run_dir(spark, "pagerank_resume")
    return run_resumable_pagerank(read_table(spark, data_dir, PAGE_LINES), work)
