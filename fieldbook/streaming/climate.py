"""Station means and station-year means maintained over observations read as a stream.

No watermark is set: every usable reading counts whenever it arrives, and a
late reading (one delivered in a later year's file) updates the group of the
year of its own date.  The aggregation state holds only sums and counts per
group, checkpointed with the stream's progress, so a restart neither loses
nor double-counts rows.  Results go to a keyed-updates table (update mode)
whose current view is the latest row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators.climate import TMAX, TMIN, dated_readings, usable_readings
from fieldbook.plans.workspace import new_run_dir
from fieldbook.sources.tables import OBSERVATIONS, table_path
from fieldbook.streaming.files import parquet_stream
from fieldbook.streaming.sinks import COMPACT_AFTER_BATCHES, KeyedUpdates

MEANS_SCHEMA = ("station_id string, mean_tmin double, mean_tmax double, "
                "n_tmin bigint, n_tmax bigint")
YEAR_MEANS_SCHEMA = "station_id string, year int, mean_tmin double, mean_tmax double"


def _sums(readings: DataFrame, keys: list[str]) -> DataFrame:
    def of(e, what):
        v = F.when(F.col("element") == e, F.col("value"))
        return F.sum(v) if what == "sum" else F.count(v)
    return readings.groupBy(*keys).agg(
        of(TMIN, "sum").alias("sum_tmin"), of(TMIN, "count").alias("n_tmin"),
        of(TMAX, "sum").alias("sum_tmax"), of(TMAX, "count").alias("n_tmax"))


def _means(sums: DataFrame, keys: list[str], counts: bool) -> DataFrame:
    cols = [F.try_divide("sum_tmin", "n_tmin").alias("mean_tmin"),
            F.try_divide("sum_tmax", "n_tmax").alias("mean_tmax")]
    if counts:
        cols += [F.col("n_tmin").cast("bigint"), F.col("n_tmax").cast("bigint")]
    return sums.select(*keys, *cols)


def _run(stream: DataFrame, keys: list[str], output: str, checkpoint: str,
         compact_after: int = COMPACT_AFTER_BATCHES) -> KeyedUpdates:
    sink = KeyedUpdates(stream.sparkSession, output, keys)
    query = (stream.writeStream.outputMode("update")
             .foreachBatch(sink.commit)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    sink.compact(compact_after)
    return sink


def observation_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Observation rows of the Parquet file or folder ``source``, read as a stream."""
    return parquet_stream(spark, source, max_files_per_trigger)


def run_streaming_station_means(spark: SparkSession, source: str, output: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                compact_after: int = COMPACT_AFTER_BATCHES) -> DataFrame:
    """Process all available observation files under ``source``; return current station means."""
    stream = observation_stream(spark, source, max_files_per_trigger)
    keys = ["station_id"]
    sink = _run(_sums(usable_readings(stream), keys), keys, output, checkpoint, compact_after)
    current = sink.current("station_id string, sum_tmin double, n_tmin bigint, "
                           "sum_tmax double, n_tmax bigint")
    return _means(current, keys, counts=True)


def run_streaming_station_year_means(spark: SparkSession, source: str, output: str,
                                     checkpoint: str,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available observation files; return current station-year means."""
    stream = observation_stream(spark, source, max_files_per_trigger)
    keys = ["station_id", "year"]
    sink = _run(_sums(dated_readings(stream), keys), keys, output, checkpoint)
    current = sink.current("station_id string, year int, sum_tmin double, n_tmin bigint, "
                           "sum_tmax double, n_tmax bigint")
    return _means(current, keys, counts=False)


def streaming_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station means and counts over the stored observations read as a stream."""
    run = new_run_dir(spark, "streaming_station_means")
    return run_streaming_station_means(spark, table_path(data_dir, OBSERVATIONS),
                                       run + "/means", run + "/checkpoint")


def streaming_station_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-year means over the stored observations read as a stream."""
    run = new_run_dir(spark, "streaming_station_year_means")
    return run_streaming_station_year_means(spark, table_path(data_dir, OBSERVATIONS),
                                            run + "/year_means", run + "/checkpoint")
