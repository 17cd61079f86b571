"""Shards of bounded size by extendible hashing.

All documents start in one bucket.  A directory indexed by the leading bits of
their hashes splits only buckets that are over the limit, on one more bit, until
each fits.  Sizes are summed per ``STEP`` bits first, so the directory is made
from sums and not from documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldbook.llm.repeats import stored
from fieldbook.plans.workspace import new_run_dir

SHARD_BYTES = 64 << 20
STEP = 16


def split_depths(sizes: np.ndarray, limit: int) -> np.ndarray:
    """For each of ``2 ** STEP`` cells, the fewest leading bits whose bucket fits; -1 if a cell does not."""
    depths = np.full(len(sizes), -1)
    for depth in range(STEP, -1, -1):
        buckets = sizes.reshape(1 << depth, -1).sum(1)
        depths[np.repeat(buckets <= limit, len(sizes) >> depth)] = depth
    return depths


def _cell(done: int) -> tuple[Column, Column]:
    """The first ``done`` bits of the column ``_hash`` and the ``STEP`` bits after them."""
    before = F.shiftrightunsigned("_hash", 64 - done) if done else F.lit(0).cast("long")
    return before.alias("_before"), F.shiftrightunsigned("_hash", 64 - STEP - done).bitwiseAND((1 << STEP) - 1).alias("_cell")


def _directories(rows: DataFrame, limit: int) -> list[DataFrame]:
    """(_before, _cell, _depth) for every ``STEP`` bits that some bucket needs, from rows (_hash, _bytes)."""
    directories = []

    def split(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sizes, cells = np.zeros(1 << STEP, np.int64), table["_cell"].to_numpy()
        sizes[cells] = table["_bytes"].to_numpy()
        depths = split_depths(sizes, limit)[cells]
        depths[(depths < 0) & table["one"].to_numpy()] = STEP
        return pa.table({"_before": table["_before"], "_cell": table["_cell"], "_depth": pa.array(depths, pa.int64())})

    for done in range(0, 64, STEP):
        rows = rows.select("_hash", "_bytes", *_cell(done))
        sums = rows.groupBy("_before", "_cell").agg(F.sum("_bytes").alias("_bytes"), (F.min("_hash") == F.max("_hash")).alias("one"))
        directories.append(stored(sums.groupBy("_before").applyInArrow(split, "_before long, _cell long, _depth long"), "shard-directory"))
        over = directories[-1].filter("_depth < 0")
        if over.isEmpty():
            break
        rows = rows.join(over, ["_before", "_cell"])
    return directories


def _sharded(documents: DataFrame, limit: int) -> DataFrame:
    """``documents`` with the columns ``_bytes`` and ``_shard``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("_bytes")
    row_hash = F.xxhash64("doc_id", "text").alias("_hash")
    placed, shard = documents.select("*", size, row_hash), F.lit(None).cast("string")
    bits = F.lpad(F.bin("_hash"), 64, "0")
    for k, directory in enumerate(_directories(stored(documents.select(row_hash, size), "shard-hashes"), limit)):
        before, cell = _cell(k * STEP)
        placed = (placed.select(*placed.columns, before, cell).join(directory, ["_before", "_cell"], "left")
                  .drop("_before", "_cell").withColumnRenamed("_depth", f"_depth_{k}"))
        depth = F.col(f"_depth_{k}")
        shard = F.coalesce(shard, F.when(depth >= 0, F.substring(bits, F.lit(1), (depth + k * STEP).cast("int"))))
    return placed.select(*documents.columns, "_bytes", shard.alias("_shard"))


def assign_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_bytes, shard) for every row of ``documents`` (doc_id, text).

    ``shard`` is the bucket's hash prefix as a string of bits; texts in it have
    at most ``limit`` bytes in all.  Only a single text over the limit, or rows
    that repeat both id and text, can exceed it, in a shard of their own.  Null
    texts have no bytes, null ids are hashed like any other, and other columns
    are ignored.
    """
    return _sharded(documents.select("doc_id", "text"), limit).select(
        "doc_id", F.col("_bytes").alias("n_bytes"), F.col("_shard").alias("shard"))


def write_shards(documents: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Store all columns of ``documents`` under ``path``, in a folder for each shard.

    Shards are those of ``assign_shards``.  A column ``shard`` is replaced.  Texts
    move once at most: where the directory is too large to send to every task, they are
    grouped by the hash bits that it is looked up by.
    """
    columns = [c for c in documents.columns if c != "shard"]
    _sharded(documents.select(columns), limit).select(*columns, F.col("_shard").alias("shard")).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents stored by ``write_shards``; a filter on ``shard`` reads only its files."""
    # Without a schema for them, Spark would read strings of bits as numbers.
    fields = [f for f in spark.read.parquet(path).schema if f.name != "shard"]
    rows = spark.read.schema(StructType([*fields, StructField("shard", StringType())])).parquet(path)
    return rows.withColumn("shard", F.coalesce("shard", F.lit("")))


def stored_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and size of every document, read back from the stored shards."""
    path = new_run_dir(spark, "shards")
    write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_shards(spark, path).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")
