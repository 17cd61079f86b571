"""How often species are reported, by month, and which are reported together."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.parsing import split_csv_fields
from fieldbook.operators.forest import SEEN_NOT_COUNTED
from fieldbook.sources.checklists import checklist_records, is_header_line

MONTH_FIELD = 5
FIRST_SPECIES, LAST_SPECIES = 19, 954
#: Checklists whose counts are compared at once.
SLICE_ROWS = 1000


def _states(counts: pa.Array) -> np.ndarray:
    """For each count field 2 if the species is reported, 1 if it is not, and 0 if that is unknown."""
    coded = counts.dictionary_encode()

    def state(text: str | None) -> int:
        if text == SEEN_NOT_COUNTED:
            return 2
        return 0 if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) else 1 + (float(text) > 0)

    states = np.array([*map(state, coded.dictionary.to_pylist()), 0], np.int8)
    return states[coded.indices.fill_null(len(states) - 1).to_numpy(zero_copy_only=False)]


def _counts(fields: Column) -> Column:
    """The species fields of a record; those that it lacks are null, so unknown."""
    padded = F.concat(fields, F.array_repeat(F.lit(None).cast("string"), LAST_SPECIES + 1))
    return F.slice(padded, FIRST_SPECIES + 1, LAST_SPECIES - FIRST_SPECIES + 1)


def month_counts(records: DataFrame) -> DataFrame:
    """(month, known, reported): arrays with a number for each species field, a few rows per task and month.

    A task adds up its checklists with NumPy, so they are not taken apart into a row
    for each species.
    """
    n_species = LAST_SPECIES - FIRST_SPECIES + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int | None, np.ndarray] = {}
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(begin, SLICE_ROWS)
                states = _states(part["counts"].flatten()).reshape(part.num_rows, n_species)
                months = part["month"].to_pylist()
                for month in set(months):
                    own = states[[m == month for m in months]]
                    sums[month] = sums.get(month, 0) + np.stack([(own > 0).sum(0), (own > 1).sum(0)])
        if sums:
            yield pa.RecordBatch.from_pydict({"month": pa.array(sums, pa.int32()), "known": [s[0].tolist() for s in sums.values()],
                                              "reported": [s[1].tolist() for s in sums.values()]})

    month = F.get("fields", MONTH_FIELD)
    whole = F.when(month.rlike(r"^[+-]?[0-9]+\z"), month.try_cast("int"))
    return records.select(whole.alias("month"), _counts(F.col("fields")).alias("counts")).mapInArrow(add, "month int, known array<long>, reported array<long>")


def taxa(lines: DataFrame) -> DataFrame:
    """(field, taxon): the first name, in binary order, that header lines give each species field."""
    headers = lines.filter(is_header_line(F.col("line"))).select("line").distinct().select(split_csv_fields("line").alias("fields"))
    return (headers.select(F.posexplode("fields").alias("field", "taxon")).filter(F.col("field").between(FIRST_SPECIES, LAST_SPECIES))
            .groupBy("field").agg(F.min("taxon").alias("taxon")))


def species_frequency(lines: DataFrame) -> DataFrame:
    """(field, month, taxon, n_known, n_reported, frequency) for every species field and month of checklist lines.

    A count above 0 and 'X' report a species; any other number does not, and other
    text leaves it unknown.  The month is null where its field is no whole number.
    """
    partial = month_counts(checklist_records(lines))
    counts = (partial.select("month", F.posexplode(F.arrays_zip("known", "reported")).alias("at", "n"))
              .groupBy((F.col("at") + FIRST_SPECIES).alias("field"), "month")
              .agg(F.sum("n.known").alias("n_known"), F.sum("n.reported").alias("n_reported")))
    return (counts.join(taxa(lines), "field", "left")
            .select("field", "month", "taxon", "n_known", "n_reported", F.try_divide("n_reported", "n_known").cast("double").alias("frequency")))


PAIR_COUNTS = ("n_known", "n_a", "n_b", "n_both")


def pair_counts(records: DataFrame) -> DataFrame:
    """(field_a, field_b, n_known, n_a, n_b, n_both): a task's counts for each pair of species fields.

    Products of 0/1 matrices count all pairs of a slice of checklists at once, so
    a task gives at most one row per pair, however many checklists it reads.
    """
    n_species = LAST_SPECIES - FIRST_SPECIES + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, n_species, n_species), np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(begin, SLICE_ROWS)
                states = _states(part["counts"].flatten()).reshape(part.num_rows, n_species)
                known, reported = (states > 0).astype(np.float32), (states > 1).astype(np.float32)
                # Exact: a slice has far fewer rows than float32 has whole numbers.
                sums += np.stack([known.T @ known, reported.T @ known, reported.T @ reported]).astype(np.int64)
        known, one, both = sums
        a, b = np.nonzero(np.triu(known, 1))
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (
            (a + FIRST_SPECIES).astype(np.int32), (b + FIRST_SPECIES).astype(np.int32), known[a, b], one[a, b], one[b, a], both[a, b])],
            ["field_a", "field_b", *PAIR_COUNTS])

    schema = "field_a int, field_b int, " + ", ".join(f"{name} long" for name in PAIR_COUNTS)
    return records.select(_counts(F.col("fields")).alias("counts")).mapInArrow(add, schema)


def species_associations(lines: DataFrame) -> DataFrame:
    """(field_a, field_b, n_known, n_a, n_b, n_both, lift) for species that checklist lines report together.

    Only records where both counts are known are compared.  A lift of 1 is what
    independent species would have; rare pairs are kept.
    """
    sums = (pair_counts(checklist_records(lines)).groupBy("field_a", "field_b")
            .agg(*[F.sum(name).alias(name) for name in PAIR_COUNTS]).where("n_both > 0"))
    lift = F.col("n_both").cast("double") * F.col("n_known") / (F.col("n_a").cast("double") * F.col("n_b"))
    return sums.withColumn("lift", lift)
