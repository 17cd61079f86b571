"""Typed observation rows.

The weather files hold every field as text.  ``typed_observations`` keeps
one row per input row: unparseable text becomes NULL instead of dropping or
failing the row, so later filters decide what is usable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.parsing import date_or_null, decimal_or_null, empty_to_null

TYPED_COLUMNS = ("station_id", "obs_date", "element", "value", "m_flag", "q_flag",
                 "s_flag", "obs_time", "source_file", "loaded_at")


def typed_observations(observations: DataFrame) -> DataFrame:
    """station_id (NULL when empty), obs_date as a date, value as a double, the rest copied.

    ``element`` keeps its exact text: 'tmax' and 'TMAX' are different elements.
    Values are numbers after trimming surrounding spaces; dates are exactly
    eight digits forming a real calendar day.
    """
    return observations.select(
        empty_to_null("station_id").alias("station_id"),
        date_or_null("obs_date").alias("obs_date"),
        F.col("element"),
        decimal_or_null("value", trim=True).alias("value"),
        "m_flag", "q_flag", "s_flag", "obs_time", "source_file", "loaded_at",
    )
