"""Raw file readers: text, observation CSV, page dumps and checklist CSV.

Each reader returns the same columns as the stored tables, so every job
runs unchanged on raw files or on tables.  Paths may be files, folders or
globs on any Hadoop file system; bz2 and gzip text is decoded by Spark's
file source.  The file each row came from is taken from the ``_metadata``
column of the file source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight comma-separated fields of a daily observation line, all as text.
OBSERVATION_FIELDS = ("station_id", "obs_date", "element", "value",
                      "m_flag", "q_flag", "s_flag", "obs_time")


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str],
               partitions: int | None = None) -> DataFrame:
    """Lines of text files as (file, line)."""
    df = (spark.read.text(_paths(paths))
          .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")))
    return df.repartition(partitions) if partitions else df


def read_observation_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headerless observation CSV (no quoting) as the ``observations`` table's columns.

    Every field stays text; ``source_file`` is the file and ``loaded_at`` its
    modification time.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in OBSERVATION_FIELDS])
    df = (spark.read.schema(schema)
          .option("quote", "")
          .option("header", "false")
          .option("mode", "PERMISSIVE")
          .csv(_paths(paths)))
    return df.select(
        *[F.coalesce(F.col(n), F.lit("")).alias(n) if n in ("station_id", "obs_date", "element")
          else F.col(n) for n in OBSERVATION_FIELDS],
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def read_page_dump(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Page dump lines ``NAME:XHTML`` as the ``page_lines`` table's columns."""
    return read_lines(spark, paths).select(F.col("file").alias("dump_file"), "line")


def read_checklist_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Checklist CSV lines as the ``checklist_lines`` table's columns."""
    return read_lines(spark, paths).select(F.col("file").alias("file_name"), "line")
