"""Checklist results from ``checklist_lines`` / ``checklist_score_lines``, and the two model jobs.

Functions taking ``(spark, data_dir)`` build one named result from the
tables under ``data_dir``.  Models and outputs go to fresh folders under the
session's shared folder.  The ``*_SQL`` constants state the SQL-expressible
results in plain SQL (DuckDB dialect, tables as views).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import drift, forest, importance, quality, species
from fieldbook.operators.numbering import with_row_numbers
from fieldbook.operators.parallelism import dealt_by_id, spread
from fieldbook.plans import workspace
from fieldbook.plans.workspace import checkpoint_root, new_run_dir
from fieldbook.sinks import text
from fieldbook.sources.checklists import checklist_records as split_records
from fieldbook.sources.tables import (CHECKLIST_LINES, CHECKLIST_SCORE_LINES, read_table,
                                     table_path)

TUNING_DEPTHS = (5, 10, 17)
TUNING_FOLDS = 3

log = logging.getLogger(__name__)


def _records(spark: SparkSession, data_dir: str, table: str = CHECKLIST_LINES) -> DataFrame:
    return split_records(read_table(spark, data_dir, table))


# ------------------------------------------------------------ records, labels, features

def checklist_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, fields) per non-header checklist line."""
    return _records(spark, data_dir).select("id", "fields")


def presence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label) with a single bird counted as absent."""
    return _records(spark, data_dir).select(
        "id", forest.presence_label(F.col("fields")).alias("label"))


def presence_labels_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label) where any positive count means present."""
    return _records(spark, data_dir).select(
        "id", forest.presence_label(F.col("fields"), threshold=0.0).alias("label"))


def checklist_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, features array<double>): the 65 model features, '?' as 0.0."""
    return forest.checklist_features(_records(spark, data_dir))


def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, features vector) with categorical-slot metadata."""
    return forest.labelled_points(_records(spark, data_dir))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, is_train) per labelled record, keyed on the id."""
    return labelled_points(spark, data_dir).select(
        "id", forest.in_training(F.col("id")).alias("is_train"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, n, share) of the target species' presence labels."""
    return forest.label_balance(_records(spark, data_dir))


def feature_unknown_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(slot, field, n_unknown, share) per model feature."""
    return forest.feature_unknown_rates(_records(spark, data_dir))


def checklist_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts per checklist file of both checklist tables."""
    labelled = quality.checklist_file_report(read_table(spark, data_dir, CHECKLIST_LINES),
                                             CHECKLIST_LINES)
    scored = quality.checklist_file_report(read_table(spark, data_dir, CHECKLIST_SCORE_LINES),
                                           CHECKLIST_SCORE_LINES, all_unlabelled=True)
    return labelled.unionByName(scored)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature, how far the checklists to be scored differ from the labelled ones."""
    checkpoint_root(spark)
    return drift.feature_drift(_records(spark, data_dir), _records(spark, data_dir, CHECKLIST_SCORE_LINES),
                               lambda rows: rows.checkpoint(eager=True))


def _all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = [read_table(spark, data_dir, table).select("line") for table in (CHECKLIST_LINES, CHECKLIST_SCORE_LINES)]
    return lines[0].unionByName(lines[1])


def species_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each species is reported in each month, over both checklist tables."""
    return species.species_frequency(_all_lines(spark, data_dir))


def species_association_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which species are reported together more or less often than by chance, over both checklist tables."""
    return species.species_associations(_all_lines(spark, data_dir))


def shared_checklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of labelled checklist records that differ only in id and observer."""
    return quality.shared_checklists(read_table(spark, data_dir, CHECKLIST_LINES))


# ------------------------------------------------------------ training

@dataclass
class TrainedForest:
    model: RandomForestClassificationModel
    model_path: str
    train: DataFrame        # id, label, features
    validation: DataFrame   # id, label, features
    n_train: int


def split_points(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, validation) labelled points of checklist lines, stored once.

    The labelled points are checkpointed, so the forest's passes and the
    validation scoring read materialized features instead of splitting
    thousand-field lines again; points that arrive in fewer partitions than
    the cluster has cores are spread first (see ``parallelism.spread``).
    """
    checkpoint_root(lines.sparkSession)
    points = (forest.labelled_points(split_records(lines))
              .withColumn("is_train", forest.in_training(F.col("id"))))
    points = dealt_by_id(points, lines.count()).checkpoint(eager=True)
    return (points.where("is_train").drop("is_train"),
            points.where("NOT is_train").drop("is_train"))


def fit_forest(lines: DataFrame, model_path: str) -> TrainedForest:
    """Labelled checklist lines to a forest saved at ``model_path``."""
    train, validation = split_points(lines)
    model = forest.train_forest(train)
    forest.save_model(model, model_path)
    return TrainedForest(model, model_path, train, validation, train.count())


# A trained forest is registered under the signature of its input files, so
# the scoring jobs load the model the training job saved for the same input
# instead of training again.  Registration is a marker created after the
# model is completely saved; a changed input gets a new signature.

def _registry_marker(spark: SparkSession, input_path: str) -> str:
    key = f"{workspace.input_signature(spark, input_path)}-{forest.settings_signature()}"
    return f"{checkpoint_root(spark)}/fieldbook/models/{key}/_model"


def register_model(spark: SparkSession, input_path: str, model_path: str) -> None:
    """Record ``model_path`` as the forest trained on the files under ``input_path``."""
    workspace.write_marker(spark, _registry_marker(spark, input_path), model_path)


def registered_model(spark: SparkSession, input_path: str) -> str | None:
    """The saved forest trained on exactly the files under ``input_path``, if any."""
    marker = _registry_marker(spark, input_path)
    return workspace.read_marker(spark, marker) if workspace.exists(spark, marker) else None


def run_train_job(lines: DataFrame, model_path: str) -> DataFrame:
    """Train, save and validate: one row (n_train, n_validation, n_correct, accuracy)."""
    fitted = fit_forest(lines, model_path)
    votes = forest.hard_vote(fitted.model, fitted.validation, keep=("id", "label"))
    return (forest.accuracy(votes)
            .select(F.lit(fitted.n_train).cast("bigint").alias("n_train"),
                    F.col("n").alias("n_validation"), "n_correct", "accuracy"))


def run_tuning_job(lines: DataFrame, model_path: str, report_path: str, depths: tuple[int, ...] = TUNING_DEPTHS) -> DataFrame:
    """Choose the forest's depth by cross-validation, then train and save the chosen forest.

    One row per depth: the training side's records, predicted by forests that saw none
    with their id, and how many were right.  The saved model is trained on the whole
    training side; its accuracy on the validation side is logged and written to
    ``report_path``.  All forests read the same stored features.
    """
    train, validation = split_points(lines)
    fold = F.conv(F.substring(F.md5(F.concat(F.lit("fold:"), "id")), 1, 1), 16, 10).cast("int") % TUNING_FOLDS
    folded = train.withColumn("fold", fold)
    rows = []
    for depth in depths:
        n = n_correct = 0
        for k in range(TUNING_FOLDS):
            model = forest.train_forest(folded.where(F.col("fold") != k), max_depth=depth)
            right = forest.accuracy(forest.hard_vote(model, folded.where(F.col("fold") == k), keep=("label",))).first()
            n, n_correct = n + right.n, n_correct + right.n_correct
        rows.append((depth, n, n_correct, n_correct / n if n else None))
    chosen = max(rows, key=lambda row: (row[2], -row[0]))[0]
    model = forest.train_forest(train, max_depth=chosen)
    forest.save_model(model, model_path)
    forest.accuracy(forest.hard_vote(model, validation, keep=("label",))).write.parquet(report_path)
    log.info("depth %d chosen, validation: %s", chosen, lines.sparkSession.read.parquet(report_path).first())
    return lines.sparkSession.createDataFrame([(*row, row[0] == chosen) for row in rows],
                                              "max_depth int, n long, n_correct long, accuracy double, chosen boolean")


def forest_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuning job over the stored labelled lines, saving model and report to a fresh run folder."""
    run = new_run_dir(spark, "forest_tuning_job")
    return run_tuning_job(spark.read.parquet(table_path(data_dir, CHECKLIST_LINES)), run + "/model", run + "/validation")


def _fitted(spark: SparkSession, data_dir: str) -> TrainedForest:
    """The forest for the stored labelled lines: the registered one, or a newly trained one."""
    source = table_path(data_dir, CHECKLIST_LINES)
    lines = spark.read.parquet(source)
    saved = registered_model(spark, source)
    if saved is not None:
        train, validation = split_points(lines)
        return TrainedForest(forest.load_model(saved), saved, train, validation, train.count())
    fitted = fit_forest(lines, new_run_dir(spark, "train_job") + "/model")
    register_model(spark, source, fitted.model_path)
    return fitted


def trained_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the forest for the stored labelled lines, training and registering one if needed."""
    source = table_path(data_dir, CHECKLIST_LINES)
    saved = registered_model(spark, source)
    if saved is not None:
        return saved
    return _fitted(spark, data_dir).model_path


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job over the stored labelled lines, saving and registering the model."""
    source = table_path(data_dir, CHECKLIST_LINES)
    model_path = new_run_dir(spark, "train_job") + "/model"
    report = run_train_job(spark.read.parquet(source), model_path)
    register_model(spark, source, model_path)
    return report


def forest_validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, prediction) for validation records, by majority vote."""
    fitted = _fitted(spark, data_dir)
    return forest.hard_vote(fitted.model, fitted.validation, keep=("id", "label"))


def forest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row (n, n_correct, accuracy) over the validation predictions."""
    return forest.accuracy(forest_validation_predictions(spark, data_dir))


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, the validation accuracy that the forest loses when its values are shuffled."""
    fitted = _fitted(spark, data_dir)
    return importance.feature_importance(fitted.model, fitted.validation)


def soft_vote_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, prob, prediction) from averaged tree probabilities."""
    fitted = _fitted(spark, data_dir)
    return forest.soft_vote(fitted.model, fitted.validation, keep=("id", "label"))


# ------------------------------------------------------------ scoring

def run_predict_job(model_path: str, lines: DataFrame, output: str) -> DataFrame:
    """Score checklist lines with a saved model; write the header tuple, then '(id,class)' lines.

    Returns (id, prediction) per record, repeats included.  The predictions
    are checkpointed once, so the file and the returned rows agree.
    """
    checkpoint_root(lines.sparkSession)
    model = forest.load_model(model_path)
    points = spread(forest.scoring_points(split_records(lines)))
    predictions = forest.hard_vote(model, points).checkpoint(eager=True)
    text.write_predictions(predictions, output)
    return predictions


def _predict(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "predict_job") + "/predictions"
    return run_predict_job(trained_model_path(spark, data_dir),
                           read_table(spark, data_dir, CHECKLIST_SCORE_LINES), out)


def predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the lines to be scored with the forest saved for the labelled lines."""
    return _predict(spark, data_dir)


def predictions_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_no, line) of the prediction file: header tuple as row 0, then one tuple per record."""
    lines = text.prediction_lines(_predict(spark, data_dir))
    header = spark.range(1).select(F.lit(0).cast("bigint").alias("row_no"),
                                   F.lit(text.PREDICTION_HEADER).alias("line"))
    return header.unionByName(with_row_numbers(lines).select("row_no", "line"))


# ------------------------------------------------------------ the same results in plain SQL

_RECORDS_SQL = r"""
records AS (
  SELECT string_split(line, ',') AS f, file_name FROM checklist_lines
  WHERE coalesce(string_split(line, ',')[3] <> 'LATITUDE', true)
)"""

CHECKLIST_RECORDS_SQL = "WITH " + _RECORDS_SQL + r"""
SELECT f[1] AS id, f AS fields FROM records
"""

_LABEL_SQL = r"""
CASE WHEN f[27] = 'X' THEN 1.0
     WHEN regexp_full_match(f[27], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN CASE WHEN CAST(f[27] AS DOUBLE) > {threshold} THEN 1.0 ELSE 0.0 END
END"""

PRESENCE_LABELS_SQL = "WITH " + _RECORDS_SQL + r"""
SELECT f[1] AS id, CAST(""" + _LABEL_SQL.format(threshold="1.0") + r""" AS DOUBLE) AS label FROM records
"""

PRESENCE_LABELS_TRUE_SQL = "WITH " + _RECORDS_SQL + r"""
SELECT f[1] AS id, CAST(""" + _LABEL_SQL.format(threshold="0.0") + r""" AS DOUBLE) AS label FROM records
"""

LABEL_BALANCE_SQL = "WITH " + _RECORDS_SQL + r""",
labels AS (SELECT CAST(""" + _LABEL_SQL.format(threshold="1.0") + r""" AS DOUBLE) AS label FROM records)
SELECT label, count(*) AS n, count(*) / (SELECT count(*) FROM records) AS share
FROM labels GROUP BY label
"""

_FEATURE_INDEX_SQL = r"""
slots AS (
  SELECT row_number() OVER (ORDER BY field) - 1 AS slot, field FROM (
    SELECT unnest(range(2, 7)) AS field UNION ALL SELECT unnest([12, 13])
    UNION ALL SELECT unnest(range(955, 960)) UNION ALL SELECT unnest(range(962, 1015))))"""

CHECKLIST_FEATURES_SQL = "WITH " + _RECORDS_SQL + r""",
numbered AS (SELECT row_number() OVER () AS rid, f FROM records)
SELECT f[1] AS id,
       list_transform(range(0, 65), lambda s:
         CASE WHEN f[(CASE WHEN s < 5 THEN s + 2 WHEN s < 7 THEN s + 7 WHEN s < 12 THEN s + 948
                         ELSE s + 950 END) + 1] = '?' THEN 0.0
              ELSE CAST(f[(CASE WHEN s < 5 THEN s + 2 WHEN s < 7 THEN s + 7 WHEN s < 12 THEN s + 948
                         ELSE s + 950 END) + 1] AS DOUBLE) END) AS features
FROM numbered
"""

FEATURE_UNKNOWN_RATES_SQL = "WITH " + _RECORDS_SQL + ", " + _FEATURE_INDEX_SQL + r""",
fields AS (SELECT list(field ORDER BY slot) AS idx FROM slots),
cells AS (
  SELECT unnest(range(0, 65)) AS slot, unnest(idx) AS field, f
  FROM records, fields)
SELECT CAST(slot AS INTEGER) AS slot, CAST(field AS INTEGER) AS field,
       count(*) FILTER (WHERE f[field + 1] = '?') AS n_unknown,
       count(*) FILTER (WHERE f[field + 1] = '?') / count(*) AS share
FROM cells GROUP BY slot, field
"""

TRAIN_VALIDATION_SPLIT_SQL = "WITH " + _RECORDS_SQL + r"""
SELECT f[1] AS id, substr(md5('42:' || f[1]), 1, 4) < 'cccd' AS is_train FROM records
WHERE (""" + _LABEL_SQL.format(threshold="1.0") + r""") IS NOT NULL
"""

FEATURE_DRIFT_SQL = r"""
WITH slots AS (
  SELECT CAST(row_number() OVER (ORDER BY field) - 1 AS INTEGER) AS slot, CAST(field AS INTEGER) AS field FROM (
    SELECT unnest(range(2, 7) || [12, 13] || range(955, 960) || range(962, 1015)) AS field)),
records AS (
  SELECT string_split(line, ',') AS f, true AS train FROM checklist_lines
  UNION ALL SELECT string_split(line, ','), false FROM checklist_score_lines),
cells AS (
  SELECT slot, field, train, f[field + 1] = '?' AS unknown, CASE WHEN f[field + 1] = '?' THEN 0.0 ELSE CAST(f[field + 1] AS DOUBLE) END AS value
  FROM records, slots WHERE coalesce(f[3] <> 'LATITUDE', true)),
shares AS (
  SELECT slot, value, count(*) FILTER (WHERE train) / sum(count(*) FILTER (WHERE train)) OVER (PARTITION BY slot)
         - count(*) FILTER (WHERE NOT train) / sum(count(*) FILTER (WHERE NOT train)) OVER (PARTITION BY slot) AS apart
  FROM cells GROUP BY slot, value),
running AS (SELECT slot, apart, sum(apart) OVER (PARTITION BY slot ORDER BY value) AS upto FROM shares),
distances AS (
  SELECT slot, CASE WHEN slot IN (3, 15, 16) THEN sum(abs(apart)) / 2 ELSE max(abs(upto)) END AS distance FROM running GROUP BY slot)
SELECT slot, field, avg(unknown::INTEGER) FILTER (WHERE train) AS unknown_train, avg(unknown::INTEGER) FILTER (WHERE NOT train) AS unknown_score,
       avg(value) FILTER (WHERE train) AS mean_train, avg(value) FILTER (WHERE NOT train) AS mean_score, any_value(distance) AS distance
FROM cells JOIN distances USING (slot) GROUP BY slot, field
"""

SPECIES_FREQUENCY_SQL = r"""
WITH lines AS (
  SELECT string_split(line, ',') AS f FROM checklist_lines UNION ALL SELECT string_split(line, ',') FROM checklist_score_lines),
cells AS (
  SELECT CAST(field AS INTEGER) AS field, f[3] = 'LATITUDE' AS header, TRY_CAST(CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN f[6] END AS INTEGER) AS month,
         f[field + 1] AS said
  FROM lines, (SELECT unnest(range(19, 955)) AS field)),
taxa AS (SELECT field, min(said) AS taxon FROM cells WHERE header GROUP BY field),
judged AS (
  SELECT field, month, CASE WHEN said = 'X' THEN true
         WHEN regexp_full_match(said, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(said AS DOUBLE) > 0 END AS reported
  FROM cells WHERE NOT coalesce(header, false))
SELECT field, month, any_value(taxon) AS taxon, count(reported) AS n_known, count(*) FILTER (WHERE reported) AS n_reported,
       count(*) FILTER (WHERE reported) / nullif(count(reported), 0) AS frequency
FROM judged LEFT JOIN taxa USING (field) GROUP BY field, month
"""

SPECIES_ASSOCIATION_SQL = r"""
WITH lines AS (
  SELECT line FROM checklist_lines UNION ALL SELECT line FROM checklist_score_lines),
records AS (
  SELECT row_number() OVER () AS record, string_split(line, ',') AS f FROM lines
  WHERE coalesce(string_split(line, ',')[3] <> 'LATITUDE', true)),
judged AS (
  SELECT record, CAST(field AS INTEGER) AS field,
         CASE WHEN f[field + 1] = 'X' THEN true
              WHEN regexp_full_match(f[field + 1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(f[field + 1] AS DOUBLE) > 0 END AS reported
  FROM records, (SELECT unnest(range(19, 955)) AS field)),
marks AS (
  SELECT field, string_agg(CASE WHEN reported IS NULL THEN '0' ELSE '1' END, '' ORDER BY record)::BIT AS known,
         string_agg(CASE WHEN reported THEN '1' ELSE '0' END, '' ORDER BY record)::BIT AS reported
  FROM judged GROUP BY field),
pairs AS (
  SELECT a.field AS field_a, b.field AS field_b, bit_count(a.known & b.known) AS n_known, bit_count(a.reported & b.known) AS n_a,
         bit_count(a.known & b.reported) AS n_b, bit_count(a.reported & b.reported) AS n_both
  FROM marks a JOIN marks b ON a.field < b.field)
SELECT *, n_both::DOUBLE * n_known / (n_a::DOUBLE * n_b) AS lift FROM pairs WHERE n_both > 0
"""

SHARED_CHECKLISTS_SQL = r"""
WITH records AS (
  SELECT sha256(array_to_string(list_transform(string_split(line, ','),
           lambda f, i: CASE WHEN i - 1 IN (0, 18) THEN '' ELSE f END), ',')) AS digest,
         string_split(line, ',')[1] AS id
  FROM checklist_lines
  WHERE coalesce(string_split(line, ',')[3] <> 'LATITUDE', true))
SELECT digest, count(*) AS n_records, count(DISTINCT id) AS n_ids, min(id) AS first_id, max(id) AS last_id
FROM records GROUP BY digest HAVING count(*) >= 2
"""

CHECKLIST_FILE_REPORT_SQL = r"""
WITH lines AS (
  SELECT 'checklist_lines' AS source, file_name, string_split(line, ',') AS f, false AS all_unlabelled
  FROM checklist_lines
  UNION ALL
  SELECT 'checklist_score_lines', file_name, string_split(line, ','), true FROM checklist_score_lines),
flags AS (
  SELECT source, file_name, coalesce(f[3] = 'LATITUDE', false) AS header, len(f) < 1015 AS short,
         len(list_filter(f[3:7] || f[13:14] || f[956:960] || f[963:1015],
             lambda x: x <> '?' AND NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) > 0
           AS bad,
         all_unlabelled OR (""" + _LABEL_SQL.format(threshold="1.0") + r""") IS NULL AS no_label
  FROM lines)
SELECT source, file_name, count(*) AS n_lines, count(*) FILTER (WHERE header) AS n_headers,
       count(*) FILTER (WHERE NOT header) AS n_records,
       count(*) FILTER (WHERE NOT header AND short) AS n_short,
       count(*) FILTER (WHERE NOT header AND bad) AS n_bad_feature,
       count(*) FILTER (WHERE NOT header AND no_label) AS n_no_label
FROM flags GROUP BY source, file_name
"""
