"""Anomalies, trends, drift, species reports and forest reports against SQL and small made-up tables."""

from __future__ import annotations

import random

import pytest

from fieldbook.operators import climate as readings
from fieldbook.operators import drift, forest, species
from fieldbook.plans import checklists, climate
from fieldbook.sources.checklists import checklist_records
from tests.conftest import duck, same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_equal_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    for build, sql in ((climate.temperature_anomaly_job, climate.TEMPERATURE_ANOMALY_SQL),
                       (climate.station_trend_job, climate.STATION_TREND_SQL),
                       (checklists.species_association_job, checklists.SPECIES_ASSOCIATION_SQL),
                       (checklists.feature_drift_report, checklists.FEATURE_DRIFT_SQL),
                       (checklists.species_frequency_job, checklists.SPECIES_FREQUENCY_SQL)):
        same_rows(build(spark, data_dir).collect(), duck(data_dir, sql), places=7)


def _lines(spark, *changes):
    """Made-up checklist lines of 1,016 zeros with some fields changed."""
    rows = [",".join(str(change.get(k, 0)) for k in range(change.get("width", 1016))) for change in changes]
    return spark.createDataFrame([(row,) for row in rows], "line string")


def test_unknown_counts_and_months(spark):
    lines = _lines(spark, {5: 3, 19: "X", 20: "?", 21: "-1"}, {5: 3, 19: "0.5", 20: "x", 954: ".0"}, {5: "May", 19: "1e3"}, {5: 3, "width": 21, 19: ""},
                   {2: "LATITUDE", 5: "MONTH", 19: "b"}, {2: "LATITUDE", 5: "MONTH", 19: "a"}, {"width": 1})
    rows = {(r.field, r.month): (r.taxon, r.n_known, r.n_reported, r.frequency) for r in species.species_frequency(lines).collect()}
    assert len(rows) == 2 * 936
    assert rows[19, 3] == ("a", 2, 2, 1.0) and rows[20, 3] == ("0", 1, 0, 0.0) and rows[21, 3] == ("0", 2, 0, 0.0)
    assert rows[19, None] == ("a", 0, 0, None) and rows[954, None] == ("0", 1, 0, 0.0)


def test_drift_splits_a_line_once(spark):
    """Splitting a line of a thousand fields for each of 65 features takes most of the time."""
    cells = drift.feature_values(checklist_records(_lines(spark, {2: 7, 12: "?"})))
    assert cells._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert {r.slot for r in cells.filter("unknown").collect()} == {5}


def test_drift_without_records_on_one_side(spark):
    records = checklist_records(_lines(spark, {2: 4}, {2: "?"}))
    stored = lambda rows: rows.checkpoint(eager=True)
    rows = {r.slot: r for r in drift.feature_drift(records, records.limit(0), stored).collect()}
    assert sorted(rows) == list(range(65)) and [rows[k].field for k in range(65)] == list(forest.FEATURE_FIELDS)
    assert tuple(rows[0])[2:] == (0.5, None, 2.0, None, None)
    apart = {r.slot: r.distance for r in drift.feature_drift(records, checklist_records(_lines(spark, {2: 9, 5: 3})), stored).collect()}
    assert apart[0] == 1.0 and apart[3] == 1.0 and apart[1] == 0.0
    assert [tuple(r)[2:] for r in drift.feature_drift(records.limit(0), records.limit(0), stored).collect()] == [(None,) * 5] * 65


def test_tuning_saves_the_chosen_forest(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/checklist_lines.parquet")
    rows = checklists.run_tuning_job(lines, f"{scratch}/model", f"{scratch}/report", depths=(2, 3)).collect()
    train, validation = checklists.split_points(lines)
    assert [r.max_depth for r in rows] == [2, 3] and {r.n for r in rows} == {train.count()}
    assert all(r.accuracy == r.n_correct / r.n for r in rows)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].n_correct == max(r.n_correct for r in rows)
    model = forest.load_model(f"{scratch}/model")
    assert model.getMaxDepth() == chosen[0].max_depth
    assert spark.read.parquet(f"{scratch}/report").first() == forest.accuracy(forest.hard_vote(model, validation, keep=("label",))).first()


def test_trend_ignores_seasons_gaps_and_odd_years(spark):
    # Made-up means: January rises by 2 a year but for one odd year, July by 2 from another level.
    january = [("s", "TMAX", y, 1, 2.0 * y + (500 if y == 2003 else 0)) for y in (2000, 2001, 2003, 2007, 2008)]
    july = [("s", "TMAX", y, 7, 2.0 * y + 300) for y in (1999, 2004)]
    alone = [("s", "TMIN", 2000, 1, 5.0), ("s", "TMIN", 2001, 2, 5.0)]
    monthly = spark.createDataFrame(january + july + alone, "station_id string, element string, year int, month int, mean double")
    assert [tuple(r) for r in readings.station_trends(monthly).collect()] == [("s", "TMAX", 1999, 2008, 11, 20.0)]
    assert readings.station_trends(monthly.limit(0)).count() == 0


def test_associations_leave_out_unknown_counts(spark):
    lines = _lines(spark, {19: "X", 954: 2}, {19: 1, 954: "?"}, {19: 0, 954: 1}, {19: 3}, {2: "LATITUDE", 19: 5, 954: 5}, {"width": 20, 19: 4})
    assert [tuple(r) for r in species.species_associations(lines).collect()] == [(19, 954, 3, 2, 2, 1, 0.75)]
    assert species.species_associations(lines.limit(0)).count() == 0
