"""Stored input tables: one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBSERVATIONS = "observations"
PAGE_LINES = "page_lines"
CHECKLIST_LINES = "checklist_lines"
CHECKLIST_SCORE_LINES = "checklist_score_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
