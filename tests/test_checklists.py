"""Checklist records, labels, features and the forest: small cases, SQL checks, model checks."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fieldbook.operators import forest
from fieldbook.plans import checklists as plans
from fieldbook.sources.checklists import checklist_records
from tests.conftest import duck, same_rows


def _line(ident: str, label: str, override: dict | None = None, width: int = 1016) -> str:
    """A made-up checklist line whose field i holds the number i."""
    fields = [str(i) for i in range(1016)]
    fields[0], fields[2], fields[26] = ident, "2", label
    fields[5], fields[965], fields[966] = "5", "7", "120"
    for k, v in (override or {}).items():
        fields[k] = v
    return ",".join(fields[:width])


HEADER = ",".join(["SAMPLING_EVENT_ID", "LOC_ID", "LATITUDE"] + ["F"] * 1013)


@pytest.fixture
def lines(spark):
    rows = [HEADER, _line("S1", "X"), _line("S2", "5"), _line("S3", "2"), HEADER,
            _line("S4", "1"), _line("S5", "0"), _line("S6", "?", {12: "?"}), _line("S6", "?", {12: "?"})]
    return spark.createDataFrame([("f.csv", x) for x in rows], "file_name string, line string")


def test_records_drop_headers_everywhere(lines):
    ids = [r.id for r in checklist_records(lines).collect()]
    assert ids == ["S1", "S2", "S3", "S4", "S5", "S6", "S6"]


def test_presence_labels(lines):
    records = checklist_records(lines)
    default = [r.label for r in records.select(forest.presence_label(F.col("fields")).alias("label")).collect()]
    assert default == [1.0, 1.0, 1.0, 0.0, 0.0, None, None]
    anyp = [r.label for r in records.select(
        forest.presence_label(F.col("fields"), threshold=0.0).alias("label")).collect()]
    assert anyp == [1.0, 1.0, 1.0, 1.0, 0.0, None, None]


def test_features_order_and_unknowns(lines):
    rows = forest.checklist_features(checklist_records(lines)).collect()
    first = rows[0].features
    assert len(first) == 65
    assert first[:7] == [2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 13.0]
    assert first[7:12] == [955.0, 956.0, 957.0, 958.0, 959.0]
    assert first[12:15] == [962.0, 963.0, 964.0] and first[-1] == 1014.0
    assert 16.0 not in first
    assert rows[-1].features[5] == 0.0


def test_short_or_bad_record_fails_with_its_id(spark):
    # made-up malformed lines
    for bad in (_line("S9", "X", width=900), _line("S9", "X", {13: "abc"}), _line("S9", "", width=20), _line("S9", "?", {13: "abc"})):
        df = spark.createDataFrame([("f.csv", bad)], "file_name string, line string")
        with pytest.raises(Exception, match="S9"):
            forest.checklist_features(checklist_records(df)).collect()


def test_vector_metadata_marks_categorical_slots(lines):
    points = forest.labelled_points(checklist_records(lines))
    attrs = points.schema["features"].metadata["ml_attr"]
    nominal = {a["idx"]: a["num_vals"] for a in attrs["attrs"]["nominal"]}
    assert nominal == {3: 13, 15: 38, 16: 121} and attrs["num_attrs"] == 65
    assert points.count() == 5


@pytest.mark.parametrize("name", [
    "checklist_records", "presence_labels", "presence_labels_true", "label_balance",
    "feature_unknown_rates", "train_validation_split", "checklist_features", "shared_checklists",
    "checklist_file_report",
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    rows = getattr(plans, name)(spark, data_dir).collect()
    same_rows(rows, duck(data_dir, getattr(plans, name.upper() + "_SQL")))


def test_file_report(spark, sf001):
    rows = plans.checklist_file_report(spark, sf001).collect()
    records = plans.checklist_records(spark, sf001).count()
    labelled = [r for r in rows if r.source == "checklist_lines"]
    assert sum(r.n_records for r in labelled) == records
    assert all(r.n_lines == r.n_headers + r.n_records for r in rows)
    scored = [r for r in rows if r.source == "checklist_score_lines"]
    assert all(r.n_no_label == r.n_records for r in scored)


def test_train_save_load_predict(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/checklist_lines.parquet")
    fitted = plans.fit_forest(lines, scratch + "/model")
    model = fitted.model
    assert model.getNumTrees == 40 and model.getMaxDepth() == 17 and model.getMaxBins() == 125
    assert model.getImpurity() == "gini" and model.getSeed() == 42
    assert " in {" in model.toDebugString  # categorical splits are used
    ids_train = {r.id for r in fitted.train.select("id").collect()}
    ids_val = {r.id for r in fitted.validation.select("id").collect()}
    assert not ids_train & ids_val
    before = {r.id: r.prediction for r in forest.hard_vote(model, fitted.validation).collect()}
    loaded = RandomForestClassificationModel.load(scratch + "/model")
    after = {r.id: r.prediction for r in forest.hard_vote(loaded, fitted.validation).collect()}
    assert before == after and set(before.values()) <= {0.0, 1.0}
    soft = forest.soft_vote(model, fitted.validation, keep=("id", "label", "features"))
    for r in soft.select("prob", vector_to_array("features").alias("f")).collect():
        assert 0.0 <= r.prob <= 1.0
    score_lines = spark.read.parquet(f"{sf001}/checklist_score_lines.parquet")
    preds = plans.run_predict_job(scratch + "/model", score_lines, scratch + "/pred")
    written = spark.read.text(scratch + "/pred").collect()
    first_file = sorted(spark.read.text(scratch + "/pred").inputFiles())[0]
    assert spark.read.text(first_file).first().value == "(SAMPLING_EVENT_ID,SAW_AGELAIUS_PHOENICEUS)"
    assert len(written) == preds.count() + 1
    assert preds.count() == checklist_records(score_lines).count()


def test_train_job_report(spark, sf001):
    row = plans.train_job(spark, sf001).first()
    labelled = plans.labelled_points(spark, sf001).count()
    assert row.n_train + row.n_validation == labelled
    assert row.accuracy == pytest.approx(row.n_correct / row.n_validation)


def test_hard_vote_tie_gives_absent(spark):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.linalg import Vectors
    # made-up two-point training set; with two trees a split vote is possible
    df = spark.createDataFrame([(str(i), float(i % 2), Vectors.dense([float(i % 2), float(i)]))
                                for i in range(40)], ["id", "label", "features"])
    model = RandomForestClassifier(numTrees=2, maxDepth=2, seed=1).fit(df)
    votes = forest.hard_vote(model, df, keep=("id", "features"))
    for r in votes.collect():
        ones = sum(t.predict(r.features) for t in model.trees)
        assert r.prediction == (1.0 if ones * 2 > 2 else 0.0)


def test_soft_vote_after_observed_metrics_in_the_session(spark, sf001, scratch):
    from pyspark.sql import Observation
    seen = Observation("warm")
    spark.range(10).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 10
    fitted = plans.fit_forest(spark.read.parquet(f"{sf001}/checklist_lines.parquet"), scratch + "/m")
    soft = forest.soft_vote(fitted.model, fitted.validation, keep=("id", "label")).collect()
    assert len(soft) == fitted.validation.count()


def test_node_statistics_of_four_tasks_fit_an_executor_beside_the_rows():
    assert 4 * forest.MAX_MEMORY_MB <= 512
