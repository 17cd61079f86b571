"""Token ids as binary files of independent compressed frames.

A file is a sequence of zstandard frames, one per document, each holding the
document's ids as little-endian unsigned 32-bit integers.  Two skippable
frames follow, so any zstandard tool still decompresses the file to its ids:

* the documents: one little-endian signed 64-bit id per frame;
* the seek table: per frame its compressed size, its decompressed size and
  the CRC-32 of the decompressed bytes (unsigned 32-bit each), then a footer
  of the number of frames, a descriptor byte and a magic number.

A reader fetches the seek table from the end of the file and decompresses
only the frames it was asked for.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.tokenization import ENCODE_BYTES, encode_column, tokenizer_file
from fieldbook.llm.words import text_slices
from fieldbook.plans.workspace import new_run_dir

DOCUMENTS_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
#: Stands for a null document id in a file.
NO_ID = -(1 << 63)
_FOOTER = struct.Struct("<IBI")
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("crc", "<u4")])

FILE_SCHEMA = "path string, first_id long, n_documents long, n_ids long, n_bytes long"
IDS_SCHEMA = "doc_id long, start long, ids binary"


class TokenFileWriter:
    """Writes documents to one stream; ``close`` adds the index."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.ids, self.entries = stream, [], []
        self.compressor = zstandard.ZstdCompressor(level=level, write_content_size=True)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        raw = ids.astype("<u4", copy=False).tobytes()
        packed = self.compressor.compress(raw)
        self.stream.write(packed)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(packed), len(raw), zlib.crc32(raw)))

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        table = np.array(self.entries, _ENTRY).tobytes()
        self.stream.write(struct.pack("<II", DOCUMENTS_MAGIC, len(ids)) + ids)
        self.stream.write(struct.pack("<II", TABLE_MAGIC, len(table) + _FOOTER.size) + table)
        self.stream.write(_FOOTER.pack(len(self.entries), 0x80, FOOTER_MAGIC))
        self.stream.close()


def read_index(file) -> tuple[np.ndarray, np.ndarray]:
    """Document ids and seek-table entries of an open, seekable file."""
    size = file.size()
    file.seek(size - _FOOTER.size)
    count, _, magic = _FOOTER.unpack(file.read(_FOOTER.size))
    if magic != FOOTER_MAGIC:
        raise ValueError("not a token file: its seek table is missing")
    table = count * _ENTRY.itemsize
    begin = size - _FOOTER.size - table - 8 - count * 8
    file.seek(begin)
    ids = np.frombuffer(file.read(count * 8), "<i8")
    file.seek(begin + count * 8 + 8)
    return ids, np.frombuffer(file.read(table), _ENTRY)


def read_file(file, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(document id, ids in the file before it, its ids' bytes) of all or the wanted documents."""
    ids, entries = read_index(file)
    at = np.cumsum(entries["packed"].astype(np.int64)) - entries["packed"]
    before = (np.cumsum(entries["size"].astype(np.int64)) - entries["size"]) // 4
    unpack = zstandard.ZstdDecompressor()
    for k, doc_id in enumerate(ids.tolist()):
        if wanted is not None and doc_id not in wanted:
            continue
        file.seek(int(at[k]))
        raw = unpack.decompress(file.read(int(entries["packed"][k])), max_output_size=int(entries["size"][k]))
        if zlib.crc32(raw) != entries["crc"][k]:
            raise ValueError(f"checksum of document {doc_id} does not match")
        yield None if doc_id == NO_ID else doc_id, int(before[k]), raw


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``documents`` (doc_id, text) and write them in ascending doc_id order.

    Every document's ids are followed by ``end_id``; a null or empty text gives
    only that id.  Rows without an id come first, repeated ids follow each other
    in text order, and other columns are ignored.  Files hold consecutive ranges
    of ids.  Each attempt of a task writes a file of its own under ``folder``
    (shared storage); the returned list, stored beside them in ``files``, names
    the files that count.  An empty table gives no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, total, size, name = None, 0, 0, f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids"
        for part in text_slices(batches, limit=ENCODE_BYTES):
            if writer is None:
                store, base = pa.fs.FileSystem.from_uri(folder)
                store.create_dir(base, recursive=True)
                writer = TokenFileWriter(store.open_output_stream(f"{base}/{name}"))
            ids, bounds = encode_column(part.column("text"), tokenizer)
            for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                writer.add(doc_id, np.append(ids[bounds[k]:bounds[k + 1]], np.uint32(end_id)))
            total += len(ids) + part.num_rows
        if writer is not None:
            writer.close()
            size = sum(e[0] for e in writer.entries)
            first = None if writer.ids[0] == NO_ID else writer.ids[0]
            yield pa.RecordBatch.from_pydict({
                "path": [f"{folder}/{name}"], "first_id": pa.array([first], pa.int64()),
                "n_documents": [len(writer.ids)], "n_ids": [total], "n_bytes": [size]})

    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, FILE_SCHEMA).write.parquet(f"{folder}/files")
    return documents.sparkSession.read.schema(FILE_SCHEMA).parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, ids of all documents before it, its ids.

    The ids are little-endian unsigned 32-bit integers.  Only the list of files,
    one row each, is ordered in one place; the files are read in parallel.
    """
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("base", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist(), strict=True):
                store, name = pa.fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for doc_id, before, raw in read_file(file):
                        rows.append((doc_id, base + before, raw))
                        held += len(raw)
                        if held > ENCODE_BYTES:
                            yield _ids_batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _ids_batch(rows)

    spread = files.sparkSession.sparkContext.defaultParallelism * 4
    return placed.select("path", "base").repartition(spread, "path").mapInArrow(read, IDS_SCHEMA)


def _ids_batch(rows: list) -> pa.RecordBatch:
    doc_id, start, ids = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()),
                                       pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document.

    Ids end with 2; ``start`` counts the ids of all documents before it.
    """
    files = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              new_run_dir(spark, "token-files"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
