"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Their letter counts then have a squared distance of two at most, and their
lengths differ by one at most.  So words meet in blocks of one length and the
next, where NumPy products of letter-count matrices give all squared distances at
once, and only the pairs left are compared letter by letter.

One edit also leaves the first or the second half of a word as it is.  Blocks are
therefore cut further by half words, which keeps them small in a large vocabulary,
and a block that still has too many words is compared part by part.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.repeats import stored
from fieldbook.llm.words import FOLDED_VALUES, find_spans, span_hashes, text_bytes, text_slices

LEAST_LENGTH = 5
LEAST_COUNT = 3
#: One in this many occurrences loses a letter, as a slip of the pen would take it.
SLIP_EVERY = 97
#: A word is a variant of a near one that occurs at least this many times as often.
MORE_OFTEN = 2
#: Most words of a block that one task compares with each other.
PART_WORDS = 4096
#: Columns of the letter-count matrices; letters that share one can only look nearer.
LETTER_COLUMNS = 64
#: Candidates of a product that are checked at once.
STRIPE = 512

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), 0xC3]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CRC_STEPS = np.array([zlib.crc32(bytes([k ^ 255])) ^ 0xFF000000 for k in range(256)], np.uint32)
_SHORT = 64


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span's bytes, continued from the checksums ``before``."""
    sizes = ends - starts
    order = np.argsort(-np.minimum(sizes, _SHORT + 1).astype(np.int8), kind="stable")
    at, left, state = starts[order], sizes[order], ~before[order]
    for k in range(min(int(sizes.max(initial=0)), _SHORT)):
        n = np.count_nonzero(left > k)
        state[:n] = _CRC_STEPS[(state[:n] ^ data[at[:n] + k]) & 255] ^ (state[:n] >> 8)
    state = ~state
    for k in range(np.count_nonzero(left > _SHORT)):
        state[k] = zlib.crc32(data[at[k] + _SHORT:at[k] + left[k]].tobytes(), int(state[k]))
    out = np.empty_like(state)
    out[order] = state
    return out


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as a text column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)).cast(pa.string())


def _counted(texts: pa.Array, ids: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct words of some texts, some of them more than once, with their numbers of occurrences."""
    data, bounds = text_bytes(texts)
    inside = _LETTERS[data]
    inside[1:] |= data[:-1] == 0xC3
    starts, ends, first = find_spans(inside.view(np.uint8), bounds, np.array([False, True]))
    data = _LOWER[data]
    before = np.array([zlib.crc32(b"%d:" % i if i is not None else b":") for i in ids.to_pylist()], np.uint32)
    sums = checksums(data, starts, ends, np.repeat(before, np.diff(first)))
    slips = np.flatnonzero(sums % SLIP_EVERY == 0)
    changed: Counter[str] = Counter()
    for a, b, h in zip(starts[slips].tolist(), ends[slips].tolist(), sums[slips].tolist(), strict=True):
        word = data[a:b].tobytes().decode()
        changed[word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    whole = np.ones(len(starts), bool)
    whole[slips] = False
    starts, ends = starts[whole], ends[whole]
    _, chosen, times = np.unique(span_hashes(data, starts, ends, FOLDED_VALUES), return_index=True, return_counts=True)
    words = pa.concat_arrays([_cut_out(data, starts[chosen], ends[chosen]), pa.array(changed, pa.string())])
    return words, np.concatenate([times, np.fromiter(changed.values(), np.int64, len(changed))])


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n) of the words in ``documents`` (doc_id, text) with enough letters and occurrences.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are put in lower case.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, times = _counted(part.column("text"), part.column("doc_id"))
            yield pa.RecordBatch.from_arrays([words, pa.array(times, pa.int64())], ["word", "n"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (texts.mapInArrow(work, "word string, n long").filter(F.char_length("word") >= LEAST_LENGTH)
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT))


def _placed(words: DataFrame, part_words: int) -> DataFrame:
    """``words`` (word, n) once for each block they belong to: (block, shorter, word, n, part).

    A block holds words of ``shorter`` letters and of one more that share their
    first or last half.  One with more than ``part_words`` words is told apart
    into parts, and there is a block of its own for every two of them.
    """
    size = F.char_length("word")
    blocks = []
    for shorter in (size, size - 1):
        half = F.floor(shorter / 2).cast("int")
        blocks += [F.struct(shorter.alias("shorter"), F.concat(shorter, F.lit("<"), F.substring("word", F.lit(1), half)).alias("block")),
                   F.struct(shorter.alias("shorter"), F.concat(shorter, F.lit(">"), F.substring("word", half - shorter, shorter - half)).alias("block"))]
    rows = (words.select("word", "n", F.explode(F.array(*blocks)).alias("at")).select("at.block", "at.shorter", "word", "n")
            .filter(F.col("shorter") >= LEAST_LENGTH))
    large = rows.groupBy("block").count().filter(F.col("count") > part_words)
    large = stored(large.select("block", F.ceil(F.col("count") / part_words).cast("int").alias("parts")), "large-blocks")
    rows = rows.withColumn("part", F.lit(0))
    if large.isEmpty():
        return rows
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    split = (rows.join(large, "block").withColumn("part", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("block", F.concat_ws(" ", "block", F.least("part", "other"), F.greatest("part", "other"))))
    return rows.join(large, "block", "left_anti").unionByName(split.select(rows.columns))


def near_pairs(words: np.ndarray, shorter: int, first_half: bool, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of all near pairs (a, b) of a block, for words of ``shorter`` letters and one more."""
    codes = words.astype(f"U{shorter + 1}").view(np.uint32).reshape(len(words), shorter + 1)
    long, half = codes[:, -1] != 0, shorter // 2
    columns = np.arange(len(words))[:, None] * LETTER_COLUMNS + codes % LETTER_COLUMNS
    counts = np.bincount(columns[codes != 0], minlength=len(words) * LETTER_COLUMNS).reshape(len(words), -1).astype(np.float32)
    squares = (counts ** 2).sum(1)
    short, found = np.flatnonzero(~long), []
    split = parts.min() != parts.max()
    for k in range(0, len(short), STRIPE):
        rows = short[k:k + STRIPE]
        near = squares[rows, None] + squares - 2 * (counts[rows] @ counts.T) <= 2
        near &= long | (np.arange(len(words)) > rows[:, None])
        if split:
            near &= parts != parts[rows, None]
        a, b = np.nonzero(near)
        a = rows[a]
        same = codes[a, :shorter] == codes[b, :shorter]
        shifted = codes[a, :shorter] == codes[b, 1:]
        lead = np.where(same.all(1), shorter, same.argmin(1))
        trail = np.where(shifted.all(1), shorter, shifted[:, ::-1].argmin(1))
        right = np.where(long[b], lead + trail >= shorter, same.sum(1) == shorter - 1)
        if not first_half:
            right &= lead < half
        found.append((a[right], b[right]))
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*found, strict=True)) if found else (short, short)
    return np.concatenate([a, b]), np.concatenate([b, a])


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block with two words or more, from batches sorted by block."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            held.append(batch)
        if not held or (batch is not None and not batch.num_rows):
            continue
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        ends = pc.run_end_encode(rows["block"]).run_ends.to_pylist()
        if batch is not None:
            ends.pop()
        begin = 0
        for end in ends:
            if end - begin > 1:
                yield rows.slice(begin, end - begin)
            begin = end
        held = [rows.slice(begin)] if begin < rows.num_rows else []


def _best_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word with near ones in a block: how many, and the most frequent of them."""
    for rows in _whole_blocks(batches):
        shorter, first_half = rows["shorter"][0].as_py(), "<" in rows["block"][0].as_py()
        words, n = np.array(rows["word"].to_pylist(), f"U{shorter + 1}"), rows["n"].to_numpy()
        a, b = near_pairs(words, shorter, first_half, rows["part"].to_numpy())
        if len(a):
            order = np.lexsort((words[b], -n[b], a))
            a, b = a[order], b[order]
            begins = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]]))
            best = b[begins]
            yield pa.RecordBatch.from_arrays(
                [rows["word"].take(pa.array(a[begins])), pa.array(np.diff(np.append(begins, len(a))), pa.int64()),
                 pa.array(n[best]), rows["word"].take(pa.array(best))], ["word", "n_near", "form_n", "form"])


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): where the forms of forms end.

    Each round doubles the steps that are known.  A form is at least twice as
    frequent as its word, so a handful of rounds are enough for any corpus.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left"), "word-roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next IS NOT NULL").isEmpty():
            return roots


def spelling_groups(documents: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of ``documents`` (doc_id, text).

    ``n_near`` counts the words one edit away.  The most frequent of them (the
    first by code points among equals) is the word's ``form`` if it occurs at least
    ``MORE_OFTEN`` times as often, and ``root`` is where following the forms ends,
    the word itself if it has none.  One in ``SLIP_EVERY`` occurrences is read
    without one of its letters; which ones depends on the word and the doc_id.

    Null and empty texts have no words, a null doc_id counts as an empty one,
    repeated rows count each time, and other columns are ignored.
    """
    words = stored(word_counts(documents), "word-counts")
    placed = _placed(words, part_words).repartition("block").sortWithinPartitions("block")
    near = placed.mapInArrow(_best_near, "word string, n_near long, form_n long, form string")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                    F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    followed = F.when(-F.col("best.less") >= MORE_OFTEN * F.col("n"), F.col("best"))
    judged = stored(words.join(best, "word", "left").select(
        "word", followed["form"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-followed["less"]).alias("form_n")), "near-words")
    return (judged.join(_last_forms(judged.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word of the documents with the form it most likely varies."""
    return spelling_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
