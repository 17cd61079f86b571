"""Presence labels, model features and a random forest for bird checklists.

* The label of a checklist is 1.0 when the target species' field is 'X'
  (seen, not counted) or a count above ``threshold`` (1.0 by default, so a
  single bird counts as absent), 0.0 for other numbers and NULL otherwise.
* The 65 features are fields 2-6, 12-13, 955-959 and 962-1014 (0-based,
  inclusive); an unknown value '?' becomes 0.0.  Slots 3, 15 and 16
  (fields 5, 965 and 966) are categorical with 13, 38 and 121 values.
* The split is keyed on the id, so it does not depend on partitioning.
* Predictions are a majority vote of the trees (a tie gives 0.0), or the
  mean of the trees' class-1 leaf shares (``soft_vote``).

Feature building and voting are JVM expressions; the forest is Spark ML's
distributed ``RandomForestClassifier``.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.parsing import DECIMAL_PATTERN
from fieldbook.operators.parallelism import LEAST_PARTITIONS, PARTITION_ROWS
from fieldbook.sources.checklists import is_header, line_field

LABEL_FIELD = 26
PRESENCE_THRESHOLD = 1.0
SEEN_NOT_COUNTED = "X"
UNKNOWN = "?"

# Feature fields, 0-based and inclusive ranges, in vector order.
FEATURE_FIELDS = (tuple(range(2, 7)) + (12, 13) + tuple(range(955, 960))
                  + tuple(range(962, 1015)))
MIN_FIELDS = 1015

# Categorical vector slots and their number of values.
CATEGORICAL_SLOTS = {3: 13, 15: 38, 16: 121}

# Forest parameters.
NUM_TREES = 40
MAX_DEPTH = 17
MAX_BINS = 125
SEED = 42

# Execution settings of the forest (not model parameters): memory for the
# per-node statistics of one pass, which every running task of an executor
# takes for itself, and node ids cached with the data instead of re-walking
# the trees.
MAX_MEMORY_MB = 128
CACHE_NODE_IDS = True

# Keyed split: first four hex digits of md5('<seed>:<id>') below this bound.
SPLIT_SEED = 42
SPLIT_BOUND = "cccd"


def presence_label(fields: Column, index: int = LABEL_FIELD,
                   threshold: float = PRESENCE_THRESHOLD) -> Column:
    """1.0 for 'X' or a count above ``threshold``, 0.0 for other numbers, NULL otherwise."""
    f = F.get(fields, index)
    return (F.when(f == SEEN_NOT_COUNTED, F.lit(1.0))
            .when(f.rlike(DECIMAL_PATTERN),
                  F.when(f.try_cast("double") > F.lit(threshold), 1.0).otherwise(0.0)))


def feature_values(fields: Column, indexes=FEATURE_FIELDS, validated: bool = False) -> Column:
    """array<double> of the feature fields; '?' is 0.0, other non-decimal text NULL.

    ``validated`` skips the decimal test for fields already checked by
    ``record_problem``.
    """
    def value(i):
        f = F.get(fields, i)
        number = f.try_cast("double")
        return F.when(f == UNKNOWN, F.lit(0.0)).otherwise(
            number if validated else F.when(f.rlike(DECIMAL_PATTERN), number))
    return F.array(*[value(i) for i in indexes])


def has_bad_feature(fields: Column, indexes=FEATURE_FIELDS) -> Column:
    """True when a present feature field is neither '?' nor a decimal number (never NULL)."""
    present = F.array(*[F.get(fields, i) for i in indexes])
    return F.coalesce(F.exists(present, lambda v: v.isNotNull() & (v != UNKNOWN)
                               & ~v.rlike(DECIMAL_PATTERN)), F.lit(False))


def record_problem(fields: Column, indexes=FEATURE_FIELDS) -> Column:
    """Why a record cannot be featurized ('short' or 'bad_feature'), or NULL."""
    return (F.when(F.size(fields) < MIN_FIELDS, F.lit("short"))
            .when(has_bad_feature(fields, indexes), F.lit("bad_feature")))


def checked_features(id_col: Column, fields: Column) -> Column:
    """feature_values, failing the query with the record's id for a short or malformed record.

    Header lines never fail it: the optimizer may look at features before it drops them.
    """
    problem = F.when(~is_header(fields), record_problem(fields))
    message = F.concat(F.lit("checklist "), F.coalesce(id_col, F.lit("<no id>")),
                       F.lit(": fewer than 1015 fields or a non-numeric feature (" ),
                       problem, F.lit(")"))
    return F.when(problem.isNotNull(), F.raise_error(message).cast("array<double>")) \
        .otherwise(feature_values(fields, validated=True))


def feature_metadata() -> dict:
    """ML attribute metadata marking the categorical slots of the feature vector."""
    numeric = [{"idx": i, "name": f"field_{f}"} for i, f in enumerate(FEATURE_FIELDS)
               if i not in CATEGORICAL_SLOTS]
    nominal = [{"idx": i, "name": f"field_{FEATURE_FIELDS[i]}", "num_vals": n}
               for i, n in sorted(CATEGORICAL_SLOTS.items())]
    return {"ml_attr": {"attrs": {"numeric": numeric, "nominal": nominal},
                        "num_attrs": len(FEATURE_FIELDS)}}


def feature_vector(features: Column) -> Column:
    """Dense vector of an array<double>, carrying the categorical-slot metadata."""
    return array_to_vector(features).alias("features", metadata=feature_metadata())


def checklist_features(records: DataFrame, strict: bool = True) -> DataFrame:
    """(id, features array<double>) per record, repeats included."""
    feats = checked_features(F.col("id"), F.col("fields")) if strict \
        else feature_values(F.col("fields"))
    return records.select("id", feats.alias("features"))


def labelled_points(records: DataFrame, threshold: float = PRESENCE_THRESHOLD) -> DataFrame:
    """(id, label, features vector) for records with a label.

    A short or malformed record fails the query even if it has no label: it
    may be the missing fields that held it.
    """
    label_text = F.array(line_field(F.col("line"), LABEL_FIELD))
    return (records.select("id", presence_label(label_text, index=0, threshold=threshold)
                           .alias("label"), "fields")
            .where(F.col("label").isNotNull() | record_problem(F.col("fields")).isNotNull())
            .select("id", "label",
                    feature_vector(checked_features(F.col("id"), F.col("fields")))))


def scoring_points(records: DataFrame) -> DataFrame:
    """(id, features vector) for records to score; the label field is ignored."""
    return records.select("id", feature_vector(checked_features(F.col("id"), F.col("fields"))))


def in_training(id_col: Column, seed: int = SPLIT_SEED, bound: str = SPLIT_BOUND) -> Column:
    """True for ids on the training side of the keyed, about 80/20 split."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col))
    return F.substring(digest, 1, 4) < F.lit(bound)


def split_train_validation(points: DataFrame, train_share: float = 0.8, seed: int = SPLIT_SEED,
                           key: str | None = "id") -> tuple[DataFrame, DataFrame]:
    """(training, validation): a disjoint, unstratified split of about ``train_share``.

    With ``key`` the side is a function of that column's hash, so it is
    reproducible whatever the partitioning; the default 0.8 share gives the
    ``in_training`` bound.  Without a key Spark's seeded ``randomSplit`` is
    used, which depends on the partitioning of ``points``.
    """
    if key is None:
        train, validation = points.randomSplit([train_share, 1.0 - train_share], seed=seed)
        return train, validation
    bound = (SPLIT_BOUND if train_share == 0.8 else "g" if train_share >= 1
             else format(int(train_share * 65536), "04x"))
    side = in_training(F.col(key), seed=seed, bound=bound)
    return points.where(side), points.where(~side)


def settings_signature() -> str:
    """A digest of everything but the input that decides which forest is trained."""
    settings = (LABEL_FIELD, PRESENCE_THRESHOLD, FEATURE_FIELDS, sorted(CATEGORICAL_SLOTS.items()), NUM_TREES,
                MAX_DEPTH, MAX_BINS, SEED, SPLIT_SEED, SPLIT_BOUND, PARTITION_ROWS, LEAST_PARTITIONS)
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:12]


def train_forest(train: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                 max_bins: int = MAX_BINS, seed: int = SEED,
                 max_memory_mb: int = MAX_MEMORY_MB) -> RandomForestClassificationModel:
    """Two-class random forest with Gini impurity and the default feature-subset rule.

    The returned copy of the model carries no training summary, which would
    otherwise travel with it into every scoring task.
    """
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        maxBins=max_bins, impurity="gini", featureSubsetStrategy="auto", seed=seed,
        maxMemoryInMB=max_memory_mb, cacheNodeIds=CACHE_NODE_IDS)
    return forest.fit(train).copy()


def save_model(model: RandomForestClassificationModel, path: str) -> None:
    """Save the forest to ``path`` (which must not exist) for a later scoring job."""
    model.save(path)


def load_model(path: str) -> RandomForestClassificationModel:
    """Load a forest saved by ``save_model``."""
    return RandomForestClassificationModel.load(path)


def predict(model: RandomForestClassificationModel, points: DataFrame, voting: str = "hard",
            keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Score ``points``: majority vote (``"hard"``) or averaged tree probabilities (``"soft"``)."""
    if voting == "hard":
        return hard_vote(model, points, keep)
    if voting == "soft":
        return soft_vote(model, points, keep)
    raise ValueError("voting must be 'hard' or 'soft'")


def hard_vote(model: RandomForestClassificationModel, points: DataFrame,
              keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """(…keep, prediction): majority vote of the trees, a tied vote giving 0.0.

    Each tree adds its predicted class as a column; the votes are summed in
    one projection, all inside the JVM.
    """
    df = points
    votes = []
    for i, tree in enumerate(model.trees):
        name = f"_vote_{i}"
        tree = tree.copy()
        tree.setFeaturesCol("features").setPredictionCol(name) \
            .setRawPredictionCol("").setProbabilityCol("")
        df = tree.transform(df)
        votes.append(F.col(name))
    ones = reduce(lambda a, b: a + b, votes)
    prediction = F.when(ones * 2 > F.lit(len(votes)), 1.0).otherwise(0.0)
    return df.select(*keep, prediction.alias("prediction"))


def soft_vote(model: RandomForestClassificationModel, points: DataFrame,
              keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """(…keep, prob, prediction): mean class-1 leaf share over the trees; 1.0 when above 0.5."""
    scored = model.transform(points)
    prob = vector_to_array("probability").getItem(1)
    return scored.select(*keep, prob.alias("prob"),
                         F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row (n, n_correct, accuracy); accuracy is NULL when n = 0."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")) \
        .withColumn("accuracy", F.try_divide(F.col("n_correct"), F.col("n")).cast("double"))


def label_balance(records: DataFrame, threshold: float = PRESENCE_THRESHOLD) -> DataFrame:
    """(label, n, share) per label value 0.0, 1.0 and NULL that occurs."""
    labels = records.select(presence_label(F.col("fields"), threshold=threshold).alias("label"))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # at most three rows, so the unpartitioned window is tiny
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).alias("share"))


def feature_unknown_rates(records: DataFrame) -> DataFrame:
    """(slot, field, n_unknown, share) per feature slot, from one aggregate pass."""
    counts = records.agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.get("fields", f) == UNKNOWN).alias(f"u{slot}")
        for slot, f in enumerate(FEATURE_FIELDS)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(slot).alias("slot"), F.lit(f).alias("field"),
                 F.col(f"u{slot}").alias("n_unknown"))
        for slot, f in enumerate(FEATURE_FIELDS)]))
    return (counts.select("n", stacked.alias("s"))
            .select("s.slot", "s.field", "s.n_unknown",
                    F.try_divide(F.col("s.n_unknown"), F.col("n")).cast("double").alias("share")))
