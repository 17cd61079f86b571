"""An exactly-once table of keyed updates written from ``foreachBatch``.

A streaming aggregation in update mode emits, per micro-batch, the keys whose
aggregate changed together with their new cumulative value.  Each batch is
written to its own uniquely named folder and then committed by creating a
marker named after the batch id.  A batch replayed after a restart finds its
marker and is skipped; a batch interrupted before its marker is simply
written again elsewhere.  The current table is the latest committed row of
each key.

So that reading the table does not grow with the age of the stream, the
latest rows are compacted into a snapshot once enough batches have
accumulated; the snapshot is committed the same way (data first, marker
last) and later reads take the newest snapshot plus the batches after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.plans import workspace

EPOCH = "_epoch"
COMPACT_AFTER_BATCHES = 32


class KeyedUpdates:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def _marker(self, epoch_id: int) -> str:
        return f"{self.path}/_commits/{epoch_id:012d}"

    def commit(self, batch: DataFrame, epoch_id: int) -> None:
        """foreachBatch callback: write the batch's changed rows once."""
        marker = self._marker(epoch_id)
        if workspace.exists(self.spark, marker):
            return
        data = f"{self.path}/batches/{epoch_id:012d}-{uuid.uuid4().hex[:12]}"
        batch.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")).write.parquet(data)
        workspace.write_marker(self.spark, marker, data)

    def _snapshot(self) -> tuple[int, str | None]:
        """(epoch covered, path) of the newest snapshot; (-1, None) without one."""
        names = workspace.list_names(self.spark, f"{self.path}/_snapshots")
        if not names:
            return -1, None
        return int(names[-1]), workspace.read_marker(self.spark,
                                                     f"{self.path}/_snapshots/{names[-1]}")

    def _batches_after(self, epoch: int) -> list[str]:
        folder = f"{self.path}/_commits"
        return [workspace.read_marker(self.spark, f"{folder}/{name}")
                for name in workspace.list_names(self.spark, folder) if int(name) > epoch]

    def _latest_rows(self) -> DataFrame | None:
        covered, snapshot = self._snapshot()
        paths = ([snapshot] if snapshot else []) + self._batches_after(covered)
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        values = [c for c in rows.columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(EPOCH)).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])

    def compact(self, after_batches: int = COMPACT_AFTER_BATCHES) -> bool:
        """Snapshot the latest rows once ``after_batches`` batches follow the last snapshot."""
        covered, _ = self._snapshot()
        pending = [n for n in workspace.list_names(self.spark, f"{self.path}/_commits")
                   if int(n) > covered]
        if len(pending) < after_batches:
            return False
        upto = int(pending[-1])
        rows = self._latest_rows().where(F.col(EPOCH) <= upto)
        data = f"{self.path}/snapshots/{upto:012d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(data)
        return workspace.write_marker(self.spark, f"{self.path}/_snapshots/{upto:012d}", data)

    def current(self, schema: str) -> DataFrame:
        """The latest committed row of every key (``schema`` for an empty table)."""
        latest = self._latest_rows()
        if latest is None:
            return self.spark.createDataFrame([], schema)
        return latest.drop(EPOCH)
