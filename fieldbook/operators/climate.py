"""Temperature means per station, per station and year, and as partial sums.

A reading is *usable* when its element is exactly TMIN or TMAX (case
matters), its station id is not empty and its value is a signed decimal
number after trimming spaces.  Dates are only checked by the yearly
operators.  Flags are ignored and repeated rows count every time.  Values
stay in tenths of a degree C.

All means are algebraic (sum and count), so Spark aggregates them with a
partial aggregate before the shuffle: a station holding a large share of
the rows, such as a dense gauge network reported under one code, is
reduced to one row per input partition before it reaches the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.sources.observations import typed_observations

TMIN = "TMIN"
TMAX = "TMAX"
TEMPERATURE_ELEMENTS = (TMIN, TMAX)

SERIES_TYPE = "array<struct<year:int,mean_tmin:double,mean_tmax:double>>"


def usable_readings(observations: DataFrame,
                    elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Typed rows that the climate jobs can use; obs_date may still be NULL."""
    typed = typed_observations(observations.where(F.col("element").isin(*elements)))
    return typed.where(F.col("station_id").isNotNull() & F.col("value").isNotNull())


def dated_readings(observations: DataFrame) -> DataFrame:
    """Usable readings with a valid date and its calendar year."""
    return (usable_readings(observations)
            .where(F.col("obs_date").isNotNull())
            .select("station_id", "obs_date", F.year("obs_date").alias("year"),
                    "element", "value"))


def _mean_of(element: str) -> Column:
    return F.avg(F.when(F.col("element") == element, F.col("value")))


def _count_of(element: str) -> Column:
    return F.count(F.when(F.col("element") == element, F.lit(1)))


def station_mean(readings: DataFrame, element: str = TMAX) -> DataFrame:
    """(station_id, mean) of one element; stations without it are absent."""
    return (readings.where(F.col("element") == element)
            .groupBy("station_id").agg(F.avg("value").alias("mean")))


def station_means(readings: DataFrame) -> DataFrame:
    """(station_id, mean_tmin, mean_tmax) in one pass; a missing element gives NULL."""
    return readings.groupBy("station_id").agg(
        _mean_of(TMIN).alias("mean_tmin"), _mean_of(TMAX).alias("mean_tmax"))


def station_means_with_counts(readings: DataFrame) -> DataFrame:
    """station_means plus n_tmin and n_tmax, the numbers of usable readings."""
    return readings.groupBy("station_id").agg(
        _mean_of(TMIN).alias("mean_tmin"), _mean_of(TMAX).alias("mean_tmax"),
        _count_of(TMIN).cast("bigint").alias("n_tmin"),
        _count_of(TMAX).cast("bigint").alias("n_tmax"))


def station_partials(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Storable partial sums (…by, station_id, element, total, n); no row has n = 0."""
    return (readings.groupBy(*by, "station_id", "element")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")))


def merge_partials(*partials: DataFrame) -> DataFrame:
    """Station means from any number of partial-sum tables.

    Sums are added by (station, element) over all inputs, so a station found
    in only some inputs keeps its sums from those; merging in any grouping
    or order gives the same means.
    """
    merged = reduce(lambda a, b: a.unionByName(b),
                    [p.select("station_id", "element", "total", "n") for p in partials])
    return merged.groupBy("station_id").agg(*[
        F.try_divide(F.sum(F.when(F.col("element") == e, F.col("total"))),
                     F.sum(F.when(F.col("element") == e, F.col("n")))).alias(name)
        for e, name in ((TMIN, "mean_tmin"), (TMAX, "mean_tmax"))
    ])


def summary_means(summary: DataFrame) -> DataFrame:
    """Means and counts from a stored (station_id, element, total, n) summary."""
    def total(e):
        return F.sum(F.when(F.col("element") == e, F.col("total")))

    def count(e):
        return F.coalesce(F.sum(F.when(F.col("element") == e, F.col("n"))), F.lit(0))

    return summary.groupBy("station_id").agg(
        F.try_divide(total(TMIN), count(TMIN)).alias("mean_tmin"),
        F.try_divide(total(TMAX), count(TMAX)).alias("mean_tmax"),
        count(TMIN).cast("bigint").alias("n_tmin"),
        count(TMAX).cast("bigint").alias("n_tmax"))


def station_year_means(dated: DataFrame) -> DataFrame:
    """(station_id, year, mean_tmin, mean_tmax) per station and calendar year with data."""
    return dated.groupBy("station_id", "year").agg(
        _mean_of(TMIN).alias("mean_tmin"), _mean_of(TMAX).alias("mean_tmax"))


def station_series(year_means: DataFrame) -> DataFrame:
    """One row per station with its yearly means as a list sorted by year.

    The list holds at most one entry per calendar year, so its size is
    bounded by the years covered, not by the number of readings.
    """
    entry = F.struct(F.col("year").cast("int").alias("year"), "mean_tmin", "mean_tmax")
    return (year_means.groupBy("station_id")
            .agg(F.sort_array(F.collect_list(entry)).alias("series"))
            .select("station_id", F.col("series").cast(SERIES_TYPE).alias("series")))


def monthly_means(dated: DataFrame) -> DataFrame:
    """(station_id, element, year, month, mean) per station, element and month with readings."""
    return (dated.groupBy("station_id", "element", "year", F.month("obs_date").alias("month"))
            .agg(F.avg("value").alias("mean")))


def monthly_normals(monthly: DataFrame) -> DataFrame:
    """(station_id, element, month, normal, n_years): the mean of a calendar month's means, each year counting once.

    A single year is no normal.
    """
    return (monthly.groupBy("station_id", "element", "month")
            .agg(F.avg("mean").alias("normal"), F.count(F.lit(1)).alias("n_years")).where("n_years > 1"))


def monthly_anomalies(monthly: DataFrame, normals: DataFrame) -> DataFrame:
    """(element, year, month, n_stations, anomaly): mean departure from the stations' own normals."""
    return (monthly.join(normals, ["station_id", "element", "month"])
            .groupBy("element", "year", "month")
            .agg(F.count(F.lit(1)).alias("n_stations"), F.avg(F.col("mean") - F.col("normal")).alias("anomaly")))


TREND_TYPE = "struct<first_year: int, last_year: int, n_pairs: bigint, trend: double>"


def _median_slope(months: np.ndarray, years: np.ndarray, means: np.ndarray) -> dict | None:
    """The median change per decade over all pairs of years of the same month, or None without a pair."""
    slopes, paired = [], []
    for month in np.unique(months):
        year, mean = years[months == month], means[months == month]
        if len(year) > 1:
            a, b = np.triu_indices(len(year), 1)
            slopes.append((mean[b] - mean[a]) / (year[b] - year[a]))
            paired.append(year)
    if not slopes:
        return None
    slopes, paired = np.concatenate(slopes), np.concatenate(paired)
    return {"first_year": int(paired.min()), "last_year": int(paired.max()), "n_pairs": len(slopes), "trend": 10 * float(np.median(slopes))}


def station_trends(monthly: DataFrame) -> DataFrame:
    """(station_id, element, first_year, last_year, n_pairs, trend) from monthly means.

    The trend is the median slope between any two years of the same calendar month,
    per decade, so seasons, gaps and single odd years do not bend it.  Stations
    without two years of one month have no row.  A task holds one station's
    monthly means, at most twelve a year, and its pairs never become rows.
    """
    @F.arrow_udf(TREND_TYPE)
    def trend(series: pa.Array) -> pa.Array:
        found = []
        for entry in series:
            parts = entry.values
            found.append(_median_slope(*(parts.field(name).to_numpy() for name in ("month", "year", "mean"))))
        return pa.array(found, pa.struct([("first_year", pa.int32()), ("last_year", pa.int32()),
                                          ("n_pairs", pa.int64()), ("trend", pa.float64())]))

    return (monthly.groupBy("station_id", "element").agg(F.collect_list(F.struct("month", "year", "mean")).alias("series"))
            .select("station_id", "element", trend("series").alias("found")).where("found IS NOT NULL")
            .select("station_id", "element", "found.*"))
