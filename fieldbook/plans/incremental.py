"""Station means kept current by merging newly loaded files into a stored summary.

The store under ``store`` holds versions of a per-station, per-element
summary (station_id, element, total, n) and, for each version, the files it
applied.  One commit takes the next unapplied files in load order (at most
``files_per_commit``), adds their partial sums to the previous summary by
key (an upsert expressed as union + aggregate), writes the new summary and
the list of applied files to fresh folders, and only then creates the
version's commit marker.  A run stopped at any point leaves either a
complete version or an unmarked folder that is ignored, so a restart
continues from the first unapplied file and never applies a file twice.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.climate import station_partials, summary_means, usable_readings
from fieldbook.plans import workspace
from fieldbook.sources.tables import OBSERVATIONS, read_table

FILES_PER_COMMIT = 16
#: Names of unapplied files that are listed, and held by the driver, at a time.
FILES_LISTED = 10_000
SUMMARY_SCHEMA = "station_id string, element string, total double, n bigint"


class SummaryStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> list[str]:
        return workspace.list_names(self.spark, f"{self.path}/_commits")

    def _commit(self, name: str) -> dict:
        return json.loads(workspace.read_marker(self.spark, f"{self.path}/_commits/{name}"))

    def version(self) -> int:
        names = self._commits()
        return int(names[-1]) if names else 0

    def summary(self) -> DataFrame:
        names = self._commits()
        if not names:
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return self.spark.read.parquet(self._commit(names[-1])["summary"])

    def applied_files(self) -> DataFrame:
        paths = [self._commit(n)["applied"] for n in self._commits()]
        if not paths:
            return self.spark.createDataFrame([], "source_file string")
        return self.spark.read.parquet(*paths)

    def commit(self, summary: DataFrame, files: list[str]) -> int:
        version = self.version() + 1
        tag = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        summary_path = f"{self.path}/summary/{tag}"
        applied_path = f"{self.path}/applied/{tag}"
        summary.write.parquet(summary_path)
        self.spark.createDataFrame([(f,) for f in files], "source_file string") \
            .coalesce(1).write.parquet(applied_path)
        marker = json.dumps({"summary": summary_path, "applied": applied_path, "files": len(files)})
        if not workspace.write_marker(self.spark, f"{self.path}/_commits/{version:08d}", marker):
            raise RuntimeError(f"version {version} of {self.path} was committed by another run")
        return version


def pending_files(observations: DataFrame, store: SummaryStore, limit: int) -> list[str]:
    """The next ``limit`` unapplied files in load order (a bounded list of names)."""
    files = observations.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded_at"))
    pending = files.join(store.applied_files(), "source_file", "left_anti")
    return [r.source_file for r in
            pending.orderBy("first_loaded_at", "source_file").limit(limit).collect()]


def apply_new_files(observations: DataFrame, store_path: str,
                    files_per_commit: int = FILES_PER_COMMIT,
                    max_commits: int | None = None) -> DataFrame:
    """Apply every unapplied file to the stored summary; return means with counts.

    ``max_commits`` stops after that many commits in this call, as a stop
    between commits would.
    """
    spark = observations.sparkSession
    store = SummaryStore(spark, store_path)
    left = None if max_commits is None else max_commits * files_per_commit
    while left != 0 and (listed := pending_files(observations, store, min(left or FILES_LISTED, FILES_LISTED))):
        for begin in range(0, len(listed), files_per_commit):
            files = listed[begin:begin + files_per_commit]
            # names in a plain filter let the scan skip row groups without these files
            partials = station_partials(usable_readings(observations.where(F.col("source_file").isin(files))))
            summary = (store.summary().unionByName(partials)
                       .groupBy("station_id", "element")
                       .agg(F.sum("total").alias("total"), F.sum("n").cast("bigint").alias("n")))
            store.commit(summary, files)
        left = None if left is None else left - len(listed)
    return summary_means(store.summary())


def incremental_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means with counts, built file by file into a fresh summary store."""
    store = workspace.new_run_dir(spark, "incremental_station_means") + "/store"
    return apply_new_files(read_table(spark, data_dir, OBSERVATIONS), store)
