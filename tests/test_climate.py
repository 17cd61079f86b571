"""Climate operators: small known cases and checks against plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldbook.operators import climate, quality
from fieldbook.plans import climate as plans
from tests.conftest import duck, same_rows

OBS_COLUMNS = "station_id string, obs_date string, element string, value string, m_flag string, " \
              "q_flag string, s_flag string, obs_time string, source_file string, loaded_at timestamp"

# Small made-up observations covering averaging, year order, missing sides,
# lower-case elements, padded and malformed values, and an empty station.
SMALL = [
    ("ST1", "18820101", "TMAX", "50", None, None, "6", None, "f2", None),
    ("ST1", "18800101", "TMAX", "10", None, None, "6", None, "f1", None),
    ("ST1", "18800102", "TMAX", "30", None, "I", "6", "1800", "f1", None),
    ("ST1", "18800101", "TMIN", "-20", None, None, "6", None, "f1", None),
    ("ST1", "18800102", "TMIN", " -5 ", None, None, "6", None, "f1", None),
    ("ST1", "18800103", "TMIN", "", None, None, "6", None, "f1", None),
    ("ST1", "18800103", "TMAX", None, None, None, "6", None, "f1", None),
    ("ST1", "18800104", "TMAX", "T", None, None, "6", None, "f1", None),
    ("ST1", "18800105", "tmax", "99", None, None, "6", None, "f1", None),
    ("ST2", "18810101", "TMIN", "0", None, None, "6", None, "f1", None),
    ("ST2", "18810231", "TMIN", "8", None, None, "6", None, "f2", None),
    ("ST3", "18810101", "PRCP", "7", None, None, "6", None, "f1", None),
    ("", "18810101", "TMAX", "99", None, None, "6", None, "f1", None),
]


@pytest.fixture
def small(spark):
    return spark.createDataFrame(SMALL, OBS_COLUMNS)


def test_station_means_small(small):
    rows = {r.station_id: (r.mean_tmin, r.mean_tmax)
            for r in climate.station_means(climate.usable_readings(small)).collect()}
    assert rows == {"ST1": (-12.5, 30.0), "ST2": (4.0, None)}


def test_station_mean_single_element(small):
    rows = climate.station_mean(climate.usable_readings(small), "TMAX").collect()
    assert [(r.station_id, r.mean) for r in rows] == [("ST1", 30.0)]


def test_partials_and_merge(small):
    usable = climate.usable_readings(small)
    parts = {(r.station_id, r.element): (r.total, r.n)
             for r in climate.station_partials(usable).collect()}
    assert parts == {("ST1", "TMAX"): (90.0, 3), ("ST1", "TMIN"): (-25.0, 2),
                     ("ST2", "TMIN"): (8.0, 2)}
    by_file = climate.station_partials(usable, by=("source_file",))
    merged = {r.station_id: (r.mean_tmin, r.mean_tmax)
              for r in climate.merge_partials(by_file.where("source_file = 'f1'"),
                                              by_file.where("source_file = 'f2'")).collect()}
    assert merged == {"ST1": (-12.5, 30.0), "ST2": (4.0, None)}


def test_rejects_and_report(small):
    rejects = {(r.station_id, r.obs_date, r.value, r.reason)
               for r in quality.observation_rejects(small).collect()}
    assert rejects == {("ST1", "18800103", "", "bad_value"), ("ST1", "18800103", None, "bad_value"),
                       ("ST1", "18800104", "T", "bad_value"), ("", "18810101", "99", "no_station"),
                       ("ST2", "18810231", "8", "bad_date")}
    report = {r.source_file: (r.n_rows, r.n_temperature, r.n_usable, r.n_dated)
              for r in quality.observation_file_report(small).collect()}
    assert report == {"f1": (11, 9, 5, 5), "f2": (2, 2, 2, 1)}


def test_partial_aggregation_before_shuffle(spark, sf001):
    plan = plans.station_means(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2 or "partial_avg" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plans.station_means(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "element" in plan


@pytest.mark.parametrize("name", [
    "station_means", "station_mean_tmax", "station_mean_tmin", "station_partials",
    "file_station_partials", "station_year_means", "temperature_readings",
    "observation_file_report", "station_element_coverage", "resend_corrections",
    "late_row_report", "station_means_text", "station_series_text",
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(plans, name)(spark, data_dir)
    same_rows(df.collect(), duck(data_dir, getattr(plans, name.upper() + "_SQL")))


def test_rejects_against_sql(spark, sf001):
    same_rows(plans.observation_rejects(spark, sf001).collect(),
              duck(sf001, plans.OBSERVATION_REJECTS_SQL))


def test_merge_equals_station_means(spark, sf001):
    same_rows(plans.merge_station_partials(spark, sf001).collect(),
              plans.station_means(spark, sf001).collect())


def test_series_is_year_ordered_and_matches_year_means(spark, sf001):
    series = plans.station_series(spark, sf001).collect()
    flat = []
    for r in series:
        years = [e.year for e in r.series]
        assert years == sorted(set(years))
        flat += [(r.station_id, e.year, e.mean_tmin, e.mean_tmax) for e in r.series]
    same_rows(flat, plans.station_year_means(spark, sf001).collect())


def test_jobs_write_text(spark, sf001, scratch):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    means = plans.run_station_means_job(obs, scratch + "/means")
    lines = spark.read.text(scratch + "/means").collect()
    assert len(lines) == means.count() > 0
    series = plans.run_station_series_job(obs, scratch + "/series")
    assert spark.read.text(scratch + "/series").count() == series.count()
    typed = plans.observations_typed(spark, sf001)
    assert typed.count() == obs.count()
    assert typed.where(F.col("value").isNull()).count() > 0
