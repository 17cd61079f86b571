"""How far two sets of checklists differ, feature by feature."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators.forest import CATEGORICAL_SLOTS, FEATURE_FIELDS, UNKNOWN, checked_features


def feature_values(records: DataFrame) -> DataFrame:
    """(slot, value, unknown) for every feature of every record (id, fields).

    The fields pass through a generator of their own: an expression that makes them
    would otherwise run again for every single feature.
    """
    records = records.select("id", F.explode(F.array("fields")).alias("fields"))
    unknown = F.array(*[F.get("fields", f) == UNKNOWN for f in FEATURE_FIELDS])
    cells = records.select(F.arrays_zip(checked_features(F.col("id"), F.col("fields")).alias("value"), unknown.alias("unknown")).alias("cells"))
    return cells.select(F.posexplode("cells").alias("slot", "cell")).select("slot", "cell.value", "cell.unknown")


def _running_shares(counts: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``counts`` (slot, value, train, score) with ``train_upto`` and ``score_upto``, summed over values up to this one.

    Values are sorted into ranges that tasks sum on their own; the sums of the ranges
    before are a row for each range and slot.  So a feature with very many different
    values is not sorted by one task.
    """
    ranged = stored(counts.repartitionByRange("slot", "value").withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy("slot").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("slot", "range").orderBy("value")
    sums = ranged.groupBy("slot", "range").agg(F.sum("train").alias("train"), F.sum("score").alias("score"))
    offsets = sums.select("slot", "range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("train", "score")))
    return ranged.join(offsets, ["slot", "range"]).select("slot", "value", "train", "score", *(
        (F.col(f"{c}_before") + F.sum(c).over(within)).alias(f"{c}_upto") for c in ("train", "score")))


def feature_drift(train: DataFrame, score: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per feature slot comparing the records (id, fields) of ``train`` and ``score``.

    The distance between the two distributions is the largest difference between their
    cumulative shares, or half the summed difference of shares for categories.  Equal
    values are counted before anything is sorted.  Without records on one side, its
    figures and all distances are null.
    """
    cells = feature_values(train).withColumn("of_train", F.lit(True)).unionByName(feature_values(score).withColumn("of_train", F.lit(False)))
    train_cell, unknown = F.col("of_train"), F.col("unknown")
    counts = cells.groupBy("slot", "value").agg(
        F.count_if(train_cell).alias("train"), F.count_if(~train_cell).alias("score"),
        F.count_if(train_cell & unknown).alias("unknown_train"), F.count_if(~train_cell & unknown).alias("unknown_score"))
    counts = stored(counts)

    def share(column: str, of: str):
        return F.try_divide(F.sum(column), F.sum(of)).cast("double")

    figures = counts.groupBy("slot").agg(
        F.sum("train").alias("n_train"), F.sum("score").alias("n_score"),
        share("unknown_train", "train").alias("unknown_train"), share("unknown_score", "score").alias("unknown_score"),
        F.try_divide(F.sum(F.col("value") * F.col("train")), F.sum("train")).alias("mean_train"),
        F.try_divide(F.sum(F.col("value") * F.col("score")), F.sum("score")).alias("mean_score"))
    running = _running_shares(counts.select("slot", "value", "train", "score"), stored).join(figures.select("slot", "n_train", "n_score"), "slot")

    def apart(train: str, score: str):
        return F.abs(F.try_divide(F.col(train), F.col("n_train")) - F.try_divide(F.col(score), F.col("n_score")))

    distances = running.groupBy("slot").agg(
        F.when(F.col("slot").isin(*CATEGORICAL_SLOTS), F.sum(apart("train", "score")) / 2)
        .otherwise(F.max(apart("train_upto", "score_upto"))).alias("distance"))
    slots = train.sparkSession.createDataFrame(list(enumerate(FEATURE_FIELDS)), "slot int, field int")
    return (slots.join(figures, "slot", "left").join(distances, "slot", "left")
            .select("slot", "field", "unknown_train", "unknown_score", "mean_train", "mean_score", "distance"))
