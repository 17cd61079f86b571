"""Climate results from the ``observations`` table, and the two climate jobs.

Each public function taking ``(spark, data_dir)`` builds one named result
from the tables stored under ``data_dir``.  The ``*_SQL`` constants state the
same results in plain SQL (DuckDB dialect, tables as views), which the test
suite runs as an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldbook.operators import climate, quality
from fieldbook.plans.workspace import checkpoint_root, new_run_dir
from fieldbook.sinks import text
from fieldbook.sources.observations import typed_observations
from fieldbook.sources.tables import OBSERVATIONS, read_table


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATIONS)


# ------------------------------------------------------------ row views

def observations_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation row with typed columns; unparseable text becomes NULL."""
    return typed_observations(_observations(spark, data_dir))


def temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable, dated TMIN and TMAX readings with their year."""
    return climate.dated_readings(_observations(spark, data_dir))


def observation_rejects(spark: SparkSession, data_dir: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """Unusable temperature rows with a reason, written to a quarantine table and read back."""
    path = quarantine_path or new_run_dir(spark, "observation_rejects") + "/rejects"
    quality.observation_rejects(_observations(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def observation_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, temperature rows, usable rows, dated rows, first load time."""
    return quality.observation_file_report(_observations(spark, data_dir))


def station_element_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and element: rows, usable rows and the span of valid dates."""
    return quality.station_element_coverage(_observations(spark, data_dir))


def resend_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings delivered in several files, with earliest and latest values."""
    return quality.resend_corrections(_observations(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: its year and how many dated rows fall in other years."""
    return quality.late_row_report(_observations(spark, data_dir))


# ------------------------------------------------------------ means

def station_mean_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usable TMAX per station."""
    return climate.station_mean(climate.usable_readings(_observations(spark, data_dir)), "TMAX")


def station_mean_tmin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usable TMIN per station."""
    return climate.station_mean(climate.usable_readings(_observations(spark, data_dir)), "TMIN")


def station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station in one pass."""
    return climate.station_means(climate.usable_readings(_observations(spark, data_dir)))


def station_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and count of usable readings per station and element."""
    return climate.station_partials(climate.usable_readings(_observations(spark, data_dir)))


def file_station_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial sums per source file, station and element."""
    return climate.station_partials(climate.usable_readings(_observations(spark, data_dir)),
                                    by=("source_file",))


def merge_station_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means merged from the per-file partial sums."""
    return climate.merge_partials(file_station_partials(spark, data_dir))


def station_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar year."""
    return climate.station_year_means(climate.dated_readings(_observations(spark, data_dir)))


def station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means per station as a year-ordered list."""
    return climate.station_series(station_year_means(spark, data_dir))


def station_means_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-means job's text lines."""
    return text.station_means_lines(station_means(spark, data_dir))


def station_series_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series job's text lines."""
    return text.station_series_lines(station_series(spark, data_dir))


# ------------------------------------------------------------ jobs

def run_station_means_job(observations: DataFrame, output: str) -> DataFrame:
    """Observations to station means, written as 'station,min,max' lines under ``output``.

    The means (one row per station) are checkpointed to the shared folder
    once, so writing the text and returning the rows read the same result
    without scanning the observations twice.
    """
    checkpoint_root(observations.sparkSession)
    means = climate.station_means(climate.usable_readings(observations)).checkpoint(eager=True)
    text.write_lines(text.station_means_lines(means), output)
    return means


def run_station_series_job(observations: DataFrame, output: str) -> DataFrame:
    """Observations to one 'station, [(year, min, max), …]' line per station under ``output``."""
    checkpoint_root(observations.sparkSession)
    series = climate.station_series(
        climate.station_year_means(climate.dated_readings(observations))).checkpoint(eager=True)
    text.write_lines(text.station_series_lines(series), output)
    return series


def run_anomaly_job(observations: DataFrame, normals_path: str) -> DataFrame:
    """Observations to monthly departures from the stations' normals, which are written as a table.

    Only monthly means, far fewer than the readings, are stored and read twice.
    """
    checkpoint_root(observations.sparkSession)
    monthly = climate.monthly_means(climate.dated_readings(observations)).checkpoint(eager=True)
    climate.monthly_normals(monthly).write.parquet(normals_path)
    return climate.monthly_anomalies(monthly, observations.sparkSession.read.parquet(normals_path))


def temperature_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly job over the stored observations, writing the normals to a fresh run folder."""
    return run_anomaly_job(_observations(spark, data_dir), new_run_dir(spark, "temperature_anomaly_job") + "/normals")


def station_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each station's minimum and maximum temperatures rose or fell, per decade."""
    return climate.station_trends(climate.monthly_means(temperature_readings(spark, data_dir)))


def station_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station-means job over the stored observations, writing to a fresh run folder."""
    out = new_run_dir(spark, "station_means_job") + "/lines"
    return run_station_means_job(_observations(spark, data_dir), out)


def station_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly-series job over the stored observations, writing to a fresh run folder."""
    out = new_run_dir(spark, "station_series_job") + "/lines"
    return run_station_series_job(_observations(spark, data_dir), out)


def station_means_files_job(spark: SparkSession, inputs: Sequence[str], output: str) -> DataFrame:
    """The station-means job over raw observation CSV files."""
    from fieldbook.sources.files import read_observation_files
    return run_station_means_job(read_observation_files(spark, inputs), output)


def station_series_files_job(spark: SparkSession, inputs: Sequence[str], output: str) -> DataFrame:
    """The yearly-series job over raw observation CSV files."""
    from fieldbook.sources.files import read_observation_files
    return run_station_series_job(read_observation_files(spark, inputs), output)


# ------------------------------------------------------------ the same results in plain SQL

_USABLE_SQL = r"""
usable AS (
  SELECT station_id, obs_date, element, TRY_CAST(trim(value) AS DOUBLE) AS value, source_file
  FROM observations
  WHERE element IN ('TMIN', 'TMAX') AND station_id <> ''
    AND regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)"""

_DATED_SQL = _USABLE_SQL + r""",
dated AS (
  SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date,
         element, value
  FROM usable
  WHERE regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
)"""

STATION_MEANS_SQL = "WITH " + _USABLE_SQL + r"""
SELECT station_id,
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM usable GROUP BY station_id
"""

STATION_MEAN_TMAX_SQL = "WITH " + _USABLE_SQL + r"""
SELECT station_id, avg(value) AS mean FROM usable WHERE element = 'TMAX' GROUP BY station_id
"""

STATION_MEAN_TMIN_SQL = "WITH " + _USABLE_SQL + r"""
SELECT station_id, avg(value) AS mean FROM usable WHERE element = 'TMIN' GROUP BY station_id
"""

STATION_PARTIALS_SQL = "WITH " + _USABLE_SQL + r"""
SELECT station_id, element, sum(value) AS total, count(*) AS n
FROM usable GROUP BY station_id, element
"""

FILE_STATION_PARTIALS_SQL = "WITH " + _USABLE_SQL + r"""
SELECT source_file, station_id, element, sum(value) AS total, count(*) AS n
FROM usable GROUP BY source_file, station_id, element
"""

STATION_YEAR_MEANS_SQL = "WITH " + _DATED_SQL + r"""
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
FROM dated GROUP BY station_id, year(obs_date)
"""

TEMPERATURE_READINGS_SQL = "WITH " + _DATED_SQL + r"""
SELECT station_id, obs_date, CAST(year(obs_date) AS INTEGER) AS year, element, value FROM dated
"""

INCREMENTAL_STATION_MEANS_SQL = "WITH " + _USABLE_SQL + r"""
SELECT station_id,
       avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
       avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax,
       count(*) FILTER (WHERE element = 'TMIN') AS n_tmin,
       count(*) FILTER (WHERE element = 'TMAX') AS n_tmax
FROM usable GROUP BY station_id
"""

OBSERVATION_REJECTS_SQL = r"""
SELECT station_id, obs_date, element, value, source_file,
       CASE WHEN station_id = '' THEN 'no_station'
            WHEN NOT coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
              THEN 'bad_value'
            ELSE 'bad_date' END AS reason
FROM observations
WHERE element IN ('TMIN', 'TMAX')
  AND NOT (station_id <> ''
           AND coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
           AND regexp_full_match(obs_date, '[0-9]{8}')
           AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL)
"""

OBSERVATION_FILE_REPORT_SQL = r"""
WITH flags AS (
  SELECT source_file, loaded_at,
         element IN ('TMIN', 'TMAX') AS temp,
         element IN ('TMIN', 'TMAX') AND station_id <> ''
           AND coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS usable,
         regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL AS dated
  FROM observations)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE temp) AS n_temperature,
       count(*) FILTER (WHERE usable) AS n_usable, count(*) FILTER (WHERE usable AND dated) AS n_dated,
       min(loaded_at) AS first_loaded_at
FROM flags GROUP BY source_file
"""

STATION_ELEMENT_COVERAGE_SQL = r"""
SELECT station_id, element, count(*) AS n_rows,
       count(*) FILTER (WHERE coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false))
         AS n_valued,
       min(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END)
         AS first_date,
       max(CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END)
         AS last_date
FROM observations WHERE station_id <> '' GROUP BY station_id, element
"""

LATE_ROW_REPORT_SQL = r"""
WITH rows AS (
  SELECT source_file,
         CAST(nullif(regexp_extract(source_file, 'by_year/([0-9]{4})/', 1), '') AS INTEGER) AS file_year,
         CASE WHEN regexp_full_match(obs_date, '[0-9]{8}')
              THEN year(CAST(try_strptime(obs_date, '%Y%m%d') AS DATE)) END AS year
  FROM observations)
SELECT source_file, file_year, count(*) AS n_rows, count(year) AS n_dated,
       count(*) FILTER (WHERE year < file_year) AS n_late,
       count(*) FILTER (WHERE year > file_year) AS n_ahead
FROM rows GROUP BY source_file, file_year
"""

RESEND_CORRECTIONS_SQL = r"""
WITH vals AS (
  SELECT station_id, obs_date, element, source_file, loaded_at,
         CASE WHEN coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS v
  FROM observations WHERE element IN ('TMIN', 'TMAX') AND station_id <> ''),
keys AS (
  SELECT station_id, obs_date, element, count(DISTINCT source_file) AS n_files,
         count(DISTINCT v) AS n_values,
         (min({'at': loaded_at, 'v': v}) FILTER (WHERE v IS NOT NULL)).v AS first_value,
         (max({'at': loaded_at, 'v': v}) FILTER (WHERE v IS NOT NULL)).v AS last_value
  FROM vals GROUP BY station_id, obs_date, element)
SELECT * FROM keys WHERE n_files >= 2
"""

TEMPERATURE_ANOMALY_SQL = "WITH " + _DATED_SQL + r""",
monthly AS (
  SELECT station_id, element, year(obs_date) AS year, month(obs_date) AS month, avg(value) AS mean
  FROM dated GROUP BY ALL),
departures AS (
  SELECT element, year, month, mean - avg(mean) OVER same AS departure, count(*) OVER same AS n_years
  FROM monthly WINDOW same AS (PARTITION BY station_id, element, month))
SELECT element, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       count(*) AS n_stations, avg(departure) AS anomaly
FROM departures WHERE n_years > 1 GROUP BY element, year, month
"""

STATION_TREND_SQL = "WITH " + _DATED_SQL + r""",
monthly AS (
  SELECT station_id, element, year(obs_date) AS year, month(obs_date) AS month, avg(value) AS mean
  FROM dated GROUP BY ALL)
SELECT station_id, element, CAST(min(a.year) AS INTEGER) AS first_year, CAST(max(b.year) AS INTEGER) AS last_year,
       count(*) AS n_pairs, 10 * median((b.mean - a.mean) / (b.year - a.year)) AS trend
FROM monthly a JOIN monthly b USING (station_id, element, month) WHERE a.year < b.year
GROUP BY station_id, element
"""

# Double text as the JVM prints it, for magnitudes from 0.001 to 10**7 (the
# range of temperature means), where both engines print the shortest digits.
_JVM_DOUBLE_TEXT = "CAST({x} AS VARCHAR)"

STATION_MEANS_TEXT_SQL = "WITH " + _USABLE_SQL + r""",
means AS (
  SELECT station_id,
         avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
         avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
  FROM usable GROUP BY station_id)
SELECT station_id || ',' || coalesce(""" + _JVM_DOUBLE_TEXT.format(x="mean_tmin") + r""", '0') || ','
       || coalesce(""" + _JVM_DOUBLE_TEXT.format(x="mean_tmax") + r""", '0') AS line
FROM means
"""

STATION_SERIES_TEXT_SQL = "WITH " + _DATED_SQL + r""",
years AS (
  SELECT station_id, year(obs_date) AS year,
         avg(value) FILTER (WHERE element = 'TMIN') AS mean_tmin,
         avg(value) FILTER (WHERE element = 'TMAX') AS mean_tmax
  FROM dated GROUP BY station_id, year(obs_date))
SELECT station_id || ', [' || string_agg('(' || CAST(year AS VARCHAR) || ', '
         || coalesce(""" + _JVM_DOUBLE_TEXT.format(x="mean_tmin") + r""", '0.0') || ', '
         || coalesce(""" + _JVM_DOUBLE_TEXT.format(x="mean_tmax") + r""", '0.0') || ')', ', ' ORDER BY year)
       || ']' AS line
FROM years GROUP BY station_id
"""
