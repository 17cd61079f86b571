"""Finding keys that occur more than once, at any number of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.plans.workspace import new_run_dir

SEGMENTS = 64


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, which cuts their lineage."""
    path = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rows_of_shared_keys(rows: DataFrame, distinct: bool = False) -> DataFrame:
    """Rows (key long, member long, ...) whose key stands on another row too, with a ``leader``.

    The leader is the smallest member of the key.  With ``distinct``, rows of
    one key and member count once.  Rows are sorted by key and read in order, so
    a task holds one batch at a time however many rows a key has.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", leader long"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, leader = None, None, None
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
                held = None
            key, member = (batch[c].to_numpy() for c in ("key", "member"))
            if distinct:
                fresh = np.ones(len(key), bool)
                fresh[1:] = (key[1:] != key[:-1]) | (member[1:] != member[:-1])
                if last is not None and len(key):
                    fresh[0] = (key[0], member[0]) != last
                if not fresh.all():
                    batch, key, member = batch.filter(pa.array(fresh)), key[fresh], member[fresh]
            if not len(key):
                continue
            begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            sizes = np.diff(np.append(begins, len(key)))
            shared, leaders = sizes > 1, member[begins]
            if last is not None and last[0] == key[0]:
                shared[0], leaders[0] = True, leader
            if shared[-1]:
                last, leader = (key[-1], member[-1]), leaders[-1]
            else:
                held, last = batch.slice(len(key) - 1), None
            kept = np.repeat(shared, sizes)
            out = batch.filter(pa.array(kept))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(np.repeat(leaders, sizes)[kept], pa.int64())],
                                             [*out.schema.names, "leader"])

    return rows.repartition("key").sortWithinPartitions("key", "member").mapInArrow(work, schema)


def hash_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bit map of ``2 ** bits`` bits in which the bit of every hash (one long column) is set.

    Its size does not depend on the data.  Each segment is made by one task, and
    only the finished bit map reaches the driver.
    """
    name = hashes.columns[0]
    width = 1 << (bits - 6)

    def fill(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        segment = np.zeros(width, bool)
        segment[table["cell"].to_numpy()] = True
        return pa.table({"segment": [key[0].as_py()], "bits": [np.packbits(segment).tobytes()]})

    cells = hashes.select(F.shiftrightunsigned(name, 64 - bits).alias("cell")).distinct()
    parts = (cells.select(F.shiftright("cell", bits - 6).alias("segment"), (F.col("cell") % width).alias("cell"))
             .groupBy("segment").applyInArrow(fill, "segment long, bits binary").collect())
    out = np.zeros((SEGMENTS, width // 8), np.uint8)
    for segment, packed in parts:
        out[segment] = np.frombuffer(packed, np.uint8)
    return out.reshape(-1)


def in_filter(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    bits = len(found).bit_length() + 2
    cell = hashes.view(np.uint64) >> np.uint64(64 - bits)
    return (found[(cell >> np.uint64(3)).astype(np.int64)] >> (7 - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 1


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): the smallest node that links lead to.

    Every round takes the smallest label among a node's neighbours and then
    follows labels two steps, so long chains shrink quickly.  Labels are stored
    after each round; only the number of changes reaches the driver.
    """
    edges = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                    .select("node", F.least("node", "near").alias("component")), "components")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select("node", F.col("component").alias("before"),
                                                  F.least("component", "near").alias("component"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        for _ in range(2):
            closer = closer.join(above, "component").select("node", "before", F.col("above").alias("component"))
        moved = stored(closer, "components")
        labels = moved.select("node", "component")
        if moved.filter("component < before").isEmpty():
            return labels
