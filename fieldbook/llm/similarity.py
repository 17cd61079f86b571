"""Groups of near-duplicate documents: a Jaccard join on word shingles.

Two sets that are similar enough differ in at most a third of the features of
either one.  So the feature domain is partitioned into more parts than can
differ, and a set signs itself with the hash of its features in a part: similar
sets share some signature.  How many parts there are depends on the band of set
sizes; sets near the lower edge of a band also sign for the band below.  Parts
left empty say nothing, and among the others a set needs only as many signatures
as features may differ, and some more, if all sets prefer them in one common
order: similar sets then share at least those more.  The order puts signatures
seen often last.  So passages that many documents share seldom give two of them
enough common signatures.

A sketch of each set bounds from below how many features two sets differ in.  It
drops most candidate pairs that are not similar while they are joined, and the
others are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.repeats import (
    SEGMENTS,
    connected_components,
    hash_filter,
    in_filter,
    rows_of_shared_keys,
    stored,
)
from fieldbook.llm.words import mix, text_slices, window_hashes, words_of

SHINGLE_WORDS = 5
#: Least similarity of linked sets, as a fraction.  The bounds below follow from
#: it: partners have at least 3/4 of each other's size and differ in at most 1/3.
SIMILAR = (75, 100)
#: Smaller sets give every feature a part of its own.
SMALL = 64
BAND_FACTOR = 4
PARTS_PER_FEATURE = 5
#: Counters of how often signatures occur, a fixed 2 MB in all.
COUNTER_BITS = 18
#: Sets that every set is compared with before all that are still apart.
PARTNERS = 3
#: Bit map of sets to compare, a fixed 2 MB.
NODE_FILTER_BITS = 24
#: Numbers of 64 bits in a set's sketch.
SKETCH_LONGS = 8
SET_SCHEMA = "doc_id long, n_shingles long, node long, least_shared int, sketch array<long>, segment long, counts binary"


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = words_of(column, fold=True)
    shingles, short = window_hashes(words.hashes, SHINGLE_WORDS), {}
    sets = []
    for begin, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        n = end - begin
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[begin:end - SHINGLE_WORDS + 1]))
        elif n:
            if n not in short:
                short[n] = window_hashes(words.hashes, n)
            sets.append(short[n][begin:begin + 1])
        else:
            sets.append(shingles[:0])
    return sets


def node_of(shingles: np.ndarray) -> int:
    """One number for all documents with the same set."""
    return int(mix(shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[()])


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of some bits.

    A shingle that only one of two sets has changes one bit, so their sketches
    differ in no more bits than the sets in shingles.
    """
    bits = 64 * SKETCH_LONGS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _bands(size: int) -> list[int]:
    """Lower size bounds of the bands a set signs for; 0 is the band of small sets."""
    if size < SMALL:
        return [0]
    low = SMALL
    while low * BAND_FACTOR <= size:
        low *= BAND_FACTOR
    below = low // BAND_FACTOR if low > SMALL else 0
    return [low, below] if -(-size * SIMILAR[0] // SIMILAR[1]) < low else [low]


def _part_signatures(shingles: np.ndarray, band: int) -> np.ndarray:
    """A hash of the features in each part that is not empty; all features alone for band 0."""
    salt = mix(np.array([band + 1], np.uint64))
    if not band:
        return mix(shingles ^ salt)
    parts = ((shingles >> np.uint64(32)) * np.uint64(int(band * PARTS_PER_FEATURE))) >> np.uint64(32)
    begins = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]]))
    return mix(np.add.reduceat(shingles, begins) ^ salt)


def _all_signatures(shingles: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Signatures for each band, and how many of the chosen ones any similar set shares.

    Should the features crowd into so few parts that all of these could differ,
    the set also signs with single features, as any such partner does.
    """
    if not len(shingles):
        return [], 0
    differing, more, bands = len(shingles) // 3, _more(len(shingles)), _bands(len(shingles))
    found = [_part_signatures(shingles, band) for band in bands]
    least = min(more, *(max(1, len(f) - differing) for f in found))
    if 0 not in bands and any(len(f) <= differing for f in found):
        found.append(_part_signatures(shingles, 0))
    return found, least


def _more(size: int) -> int:
    """Signatures a set chooses beyond the number of features that may differ."""
    return max(1, size // 10)


def _counter(signatures: np.ndarray) -> np.ndarray:
    return (signatures >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def signatures_of(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The signatures a set is found by: in each band the rarest, in the order all sets share."""
    chosen, needed = [shingles[:0]], len(shingles) // 3 + _more(len(shingles))
    for signatures in _all_signatures(shingles)[0]:
        if len(signatures) > needed:
            order = np.lexsort((signatures, counts[_counter(signatures)]))
            signatures = signatures[order[:needed]]
        chosen.append(signatures)
    return np.concatenate(chosen)


def _sets_and_counts(documents: DataFrame) -> DataFrame:
    """One row per document that describes its set, and rows of signature counts per task."""
    names = ["doc_id", "n_shingles", "node", "least_shared", "sketch", "segment", "counts"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(1 << COUNTER_BITS, np.int64), set()
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"))
            nodes = [node_of(s) if len(s) else None for s in sets]
            least = []
            for node, shingles in zip(nodes, sets, strict=True):
                signatures, shared = _all_signatures(shingles)
                least.append(shared)
                if node is not None and node not in seen:
                    seen.add(node)
                    for own in signatures:
                        np.add.at(counts, _counter(own), 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(least, pa.int32()), pa.array([sketch_of(s) for s in sets], pa.list_(pa.int64())),
                 pa.nulls(len(sets), pa.int64()), pa.nulls(len(sets), pa.binary())], names)
        none = pa.nulls(SEGMENTS, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none.cast(pa.int32()), pa.nulls(SEGMENTS, pa.list_(pa.int64())), pa.array(range(SEGMENTS), pa.int64()),
             pa.array([c.astype(np.uint32).tobytes() for c in np.split(counts, SEGMENTS)], pa.binary())], names)

    return stored(documents.mapInArrow(work, SET_SCHEMA), "shingle-sets")


def _summed_counts(parts: DataFrame) -> np.ndarray:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch["segment"].to_pylist(), batch["counts"], strict=True):
                own = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
                sums[segment] = sums.get(segment, 0) + own
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["segment", "counts"])

    counts = np.zeros((SEGMENTS, (1 << COUNTER_BITS) // SEGMENTS), np.int64)
    for segment, own in parts.repartition("segment").mapInArrow(add, "segment long, counts binary").collect():
        counts[segment] = np.frombuffer(own, np.int64)
    return counts.reshape(-1)


def _signed(documents: DataFrame, counts: np.ndarray) -> DataFrame:
    """(key, member): every signature of every different set of a task."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in text_slices(batches):
            keys, members = [np.zeros(0, np.uint64)], []
            for shingles in shingle_sets(part.column("text")):
                node = node_of(shingles)
                if node not in seen and len(shingles):
                    seen.add(node)
                    keys.append(signatures_of(shingles, shared.value))
                    members.append(node)
            times = [len(k) for k in keys[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)),
                                              pa.array(np.repeat(np.array(members, np.int64), times))], ["key", "member"])

    return documents.select("text").mapInArrow(work, "key long, member long")


def _sets_of(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, shingles) of the given nodes and a few others, made again from the texts, once per node."""
    shared = documents.sparkSession.sparkContext.broadcast(hash_filter(nodes, NODE_FILTER_BITS))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in text_slices(batches):
            sets = {node_of(s): s for s in shingle_sets(part.column("text")) if len(s)}
            found = in_filter(shared.value, np.fromiter(sets, np.int64, len(sets)))
            chosen = {node: s.tobytes() for (node, s), f in zip(sets.items(), found, strict=True) if f and node not in seen}
            seen.update(chosen)
            yield pa.RecordBatch.from_arrays([pa.array(chosen, pa.int64()), pa.array(chosen.values(), pa.binary())],
                                             ["node", "shingles"])

    made = documents.select("text").mapInArrow(work, "node long, shingles binary")
    return made.groupBy("node").agg(F.first("shingles").alias("shingles"))


def _linked(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose sets are similar, some of them more than once."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = np.zeros(batch.num_rows, bool)
            for k, (a, b) in enumerate(zip(batch["of_a"], batch["of_b"], strict=True)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                similar[k] = SIMILAR[1] * both >= SIMILAR[0] * (len(a) + len(b) - both)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    pairs = stored(pairs, "candidate-pairs")
    # Both joins read one exchange of the sets, so the texts are parsed once.
    sets = _sets_of(documents, pairs.select(F.explode(F.array("a", "b")).alias("node")))
    found = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(work, "a long, b long")
    return stored(found, "links")


def _candidates(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """(member, size, least_shared, sketch, shared_part) of sets that share enough signatures to have a partner.

    A partner has at least three quarters of the size, which bounds the least
    number of common signatures, unless some set's features are crowded.
    """
    sets = (rows.filter("node IS NOT NULL").groupBy(F.col("node").alias("member"))
            .agg(F.first("n_shingles").alias("size"), F.first("least_shared").alias("least_shared"), F.first("sketch").alias("sketch")))
    crowded = not rows.filter(F.col("least_shared") < F.greatest(F.lit(1), F.floor(F.col("n_shingles") / 10))).filter("n_shingles > 0").isEmpty()
    least = F.lit(1) if crowded else F.greatest(F.lit(1), F.floor(F.col("size") * SIMILAR[0] / SIMILAR[1] / 10))
    return (shared.groupBy("member").count().join(sets, "member").filter(F.col("count") >= least)
            .select("member", "size", "least_shared", "sketch", (F.col("count") / F.col("size")).alias("shared_part")))


def _placed(shared: DataFrame, nodes: DataFrame, components: DataFrame) -> DataFrame:
    """``shared`` (key, member) with what ``nodes`` tell of each member and the component it is known to be in."""
    placed = (nodes.join(components.withColumnRenamed("node", "member"), "member", "left")
              .withColumn("component", F.coalesce("component", "member")))
    return shared.select("key", "member").join(placed, "member")


def _fits(a: str, b: str) -> Column:
    """Whether the sizes and sketches of two sets, with these prefixes, allow them to be similar."""
    size_a, size_b = F.col(f"{a}size"), F.col(f"{b}size")
    apart = reduce(Column.__add__, [
        F.bit_count(F.get(f"{a}sketch", k).bitwiseXOR(F.get(f"{b}sketch", k))) for k in range(SKETCH_LONGS)])
    return ((size_a * SIMILAR[1] >= size_b * SIMILAR[0]) & (size_b * SIMILAR[1] >= size_a * SIMILAR[0])
            & (apart * sum(SIMILAR) <= (size_a + size_b) * (SIMILAR[1] - SIMILAR[0])))


def _partners(placed: DataFrame) -> DataFrame:
    """A few pairs (a, b) for each member b.

    Each signature names the member that shares most of its own signatures, as
    the least changed copy of a group does.  A member takes those who were named
    by most of its signatures.
    """
    drawn = placed.groupBy("key").agg(F.max_by(F.struct("member", "size", "sketch"), F.struct("shared_part", "member")).alias("other"))
    times = (placed.join(drawn, "key")
             .filter((F.col("member") != F.col("other.member")) & _fits("", "other."))
             .groupBy(F.col("member").alias("b"), F.col("other.member").alias("a"), "least_shared").count()
             .filter("2 * count >= least_shared"))
    best = F.slice(F.sort_array(F.collect_list(F.struct("count", "a")), asc=False), 1, PARTNERS)
    return times.groupBy("b").agg(best.alias("best")).select(F.explode("best.a").alias("a"), "b")


def _apart(placed: DataFrame) -> DataFrame:
    """All pairs (a, b) of different components that share as many signatures as similar sets must."""
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    rows = stored(placed.drop("shared_part").join(mixed.select("key"), "key"), "open-signatures")
    a, b = rows.alias("a"), rows.alias("b")
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & _fits("a.", "b."))
            .groupBy(F.col("a.member").alias("a"), F.col("b.member").alias("b"))
            .agg(F.count("*").alias("times"), F.first(F.least("a.least_shared", "b.least_shared")).alias("least"))
            .filter("times >= least").select("a", "b"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked when their sets of five-word shingles, in any ASCII
    case, are similar; ``component_id`` is the smallest doc_id that links lead
    to.  Equal sets are one node, so copies cost nothing further.  Every
    node is first compared with a few central ones, which joins most of a group
    without forming its pairs; then all nodes that share enough signatures and
    are still apart are compared.  Null and empty texts have empty sets
    and stay alone, null ids join groups but never name them, repeated rows are
    copies, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = _sets_and_counts(texts)
    counts = _summed_counts(rows.filter("segment IS NOT NULL").select("segment", "counts"))
    shared = stored(rows_of_shared_keys(_signed(texts, counts), distinct=True), "shared-signatures")
    nodes = stored(_candidates(rows, shared), "candidates")
    links = _linked(_partners(shared.select("key", "member").join(nodes, "member")), texts)
    apart = _apart(_placed(shared, nodes, connected_components(links)))
    components = connected_components(links.union(_linked(apart, texts)))

    placed = (rows.filter("segment IS NULL").select("doc_id", "n_shingles", "node").join(components, "node", "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with only one row of each group of near duplicates, one with the smallest doc_id.

    Rows are told apart by id and text, so an id that stands on different texts
    loses only those that are copies; of equal rows one stays.  Rows without an
    id or words stay.
    """
    key = "_" + "_".join(documents.columns)
    row_key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    groups = near_duplicate_groups(documents.select(row_key.alias("doc_id"), "text")).filter("n_shingles > 0")
    rows = documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), row_key.alias("row_key")).groupBy("row_key").agg(
        F.first("doc_id").alias("doc_id"), F.count("*").alias("times"))
    placed = stored(groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct().join(rows, "row_key"), "grouped-rows")
    stays = placed.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key"))["row_key"].alias("row_key"))
    copies = placed.join(stays, "row_key", "left_anti").select(F.col("row_key").alias(key))
    kept = documents.withColumn(key, row_key).join(copies, key, "left_anti")
    repeated = placed.join(stays, "row_key", "left_semi").filter("times > 1").select(F.col("row_key").alias(key))
    if not repeated.isEmpty():
        kept = kept.join(repeated, key, "left_anti").unionByName(kept.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.select(documents.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
