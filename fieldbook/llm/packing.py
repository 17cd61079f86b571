"""Training sequences filled with documents that lie near each other.

Each document becomes a hashed word-count vector, projected to three
coordinates.  Documents are sorted along a Hilbert curve through that space,
so neighbours on the curve use similar words, and are laid end to end into
sequences of a fixed length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.tokenization import ENCODE_BYTES, encode_column, tokenizer_file
from fieldbook.llm.words import mix, text_slices, words_of

SEQUENCE_TOKENS = 2048
VECTOR_SIZE = 256
CURVE_BITS = 10
PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of whole-number coordinates along the Hilbert curve.

    Consecutive positions are cells that differ by one in one coordinate.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(dims):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_positions(column: pa.Array) -> np.ndarray:
    """Hilbert keys of texts; texts without words share the key of the centre."""
    words = words_of(column, fold=True)
    rows = len(column)
    cell = np.repeat(np.arange(rows), words.counts) * VECTOR_SIZE + (words.hashes >> np.uint64(56)).astype(np.int64)
    counts = np.bincount(cell, minlength=rows * VECTOR_SIZE).reshape(rows, VECTOR_SIZE)
    lengths = np.maximum(np.sqrt((counts.astype(np.float64) ** 2).sum(1)), 1)
    spread = mix(np.arange(VECTOR_SIZE * 3, dtype=np.uint64)).astype(np.float64) / 2.0 ** 63 - 1
    place = (counts @ spread.reshape(VECTOR_SIZE, 3)) / lengths[:, None]
    cells = (1 << CURVE_BITS) / (1 + np.exp(-3 * place))
    return hilbert_keys(np.minimum(cells, (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS)


def with_curve_position(documents: DataFrame) -> DataFrame:
    @F.arrow_udf("long")
    def position(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [curve_positions(part.column("text")) for part in text_slices(iter([batch]))]
            yield pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return documents.withColumn("curve_position", position("text"))


class Packer:
    """Lays documents end to end and cuts sequences off as they fill."""

    def __init__(self, first_sequence: int, length: int):
        self.sequence, self.length = first_sequence, length
        self.open, self.filled = [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        at = 0
        while at < len(ids):
            size = min(len(ids) - at, self.length - self.filled)
            self.open.append((doc_id, at, ids[at:at + size], len(ids)))
            self.filled += size
            at += size
            if self.filled == self.length:
                yield from self._cut(self.length)

    def close(self) -> Iterator[tuple]:
        """Cut what is left into sequences of a power of two, which need no padding."""
        while self.filled:
            yield from self._cut(1 << (self.filled.bit_length() - 1))

    def _cut(self, length: int) -> Iterator[tuple]:
        offset, rest = 0, []
        for doc_id, start, ids, total in self.open:
            inside = min(len(ids), length - offset)
            if inside:
                yield doc_id, start, inside, ids[:inside].tobytes(), total, self.sequence, offset
                offset += inside
            if inside < len(ids):
                rest.append((doc_id, start + inside, ids[inside:], total))
        self.open, self.filled = rest, self.filled - length
        self.sequence += 1


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int,
                   length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``length`` tokens.

    One row per piece of a document: its first token's place in the document,
    its tokens (little-endian unsigned 32-bit), the document's tokens in all,
    and its sequence and place there.  Every document ends with ``end_id``, so
    null and empty texts take one token.  A document is cut where a sequence is
    full.  Sequences are full except for the last ones of each task, whose
    lengths are powers of two.  Documents at the same place on the curve are
    dealt out by id, so many equal texts do not meet in one task; rows may
    repeat, and other columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 40, length)
        for part in text_slices(batches, limit=ENCODE_BYTES):
            ids, bounds = encode_column(part.column("text"), tokenizer)
            rows = []
            for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                rows.extend(packer.add(doc_id, np.append(ids[bounds[k]:bounds[k + 1]], np.uint32(end_id))))
            yield _piece_batch(rows)
        yield _piece_batch(list(packer.close()))

    located = with_curve_position(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    return (located.repartitionByRange("curve_position", "doc_id")
            .sortWithinPartitions("curve_position", "doc_id", "text")
            .select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA))


def _piece_batch(rows: list) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 7
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_table(documents: DataFrame) -> DataFrame:
    """Pack with the byte-level tokenizer and end id 1; each piece's ids as a CRC-32."""
    pieces = pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_table(spark.read.parquet(f"{data_dir}/documents.parquet"))
