"""Command-line entry for ``spark-submit``: the five path-in, path-out jobs.

    spark-submit --py-files fieldbook.zip fieldbook/plans/cli.py JOB ARGS...

    station-means OUTPUT INPUT...
    station-series OUTPUT INPUT...
    pagerank OUTPUT INPUT... [--style tuple] [--nodes crawled]
    rank-from-text OUTPUT STATE... [--iterations N]
    train MODEL INPUT...
    predict MODEL OUTPUT INPUT...

Inputs are raw files, folders or globs on any Hadoop file system (bz2 and
gzip text decoded transparently).  The session's ``spark.checkpoint.dir``
must name shared storage when running on a cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fieldbook.plans import checklists, climate, graph
from fieldbook.sources.files import read_checklist_files, read_observation_files, read_page_dump


def main(argv: list[str] | None = None) -> SparkSession:
    """Run one job; returns the session, which the caller may stop."""
    parser = argparse.ArgumentParser(prog="fieldbook")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name in ("station-means", "station-series"):
        p = jobs.add_parser(name)
        p.add_argument("output")
        p.add_argument("inputs", nargs="+")
    p = jobs.add_parser("pagerank")
    p.add_argument("output")
    p.add_argument("inputs", nargs="+")
    p.add_argument("--k", type=int, default=graph.TOP_K)
    p.add_argument("--iterations", type=int, default=10)
    p.add_argument("--damping", type=float, default=0.15)
    p.add_argument("--dangling", choices=("redistribute", "drop"), default="redistribute")
    p.add_argument("--nodes", choices=("all", "crawled"), default="all")
    p.add_argument("--style", choices=("colon", "tuple"), default="colon")
    p.add_argument("--adjacency-output")
    p.add_argument("--rank-state-output")
    p = jobs.add_parser("rank-from-text")
    p.add_argument("output")
    p.add_argument("inputs", nargs="+")
    p.add_argument("--iterations", type=int, default=1)
    p.add_argument("--damping", type=float, default=0.15)
    p.add_argument("--dangling", choices=("redistribute", "drop"), default="redistribute")
    p = jobs.add_parser("train")
    p.add_argument("model")
    p.add_argument("inputs", nargs="+")
    p = jobs.add_parser("predict")
    p.add_argument("model")
    p.add_argument("output")
    p.add_argument("inputs", nargs="+")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"fieldbook-{args.job}").getOrCreate()
    if args.job == "station-means":
        climate.run_station_means_job(read_observation_files(spark, args.inputs), args.output)
    elif args.job == "station-series":
        climate.run_station_series_job(read_observation_files(spark, args.inputs), args.output)
    elif args.job == "pagerank":
        graph.run_pagerank_job(read_page_dump(spark, args.inputs), args.output, k=args.k,
                               iterations=args.iterations, damping=args.damping,
                               dangling=args.dangling, nodes=args.nodes, style=args.style,
                               adjacency_output=args.adjacency_output,
                               rank_state_output=args.rank_state_output)
    elif args.job == "rank-from-text":
        graph.run_ranking_from_text(spark, args.inputs, args.output, iterations=args.iterations,
                                    damping=args.damping, dangling=args.dangling)
    elif args.job == "train":
        report = checklists.run_train_job(read_checklist_files(spark, args.inputs), args.model)
        row = report.first()
        print(f"validation accuracy {row.accuracy} ({row.n_correct}/{row.n_validation}), "
              f"trained on {row.n_train}")
    elif args.job == "predict":
        checklists.run_predict_job(args.model, read_checklist_files(spark, args.inputs),
                                   args.output)
    return spark


if __name__ == "__main__":
    main().stop()
