"""Checklist records from CSV lines.

Lines are split at every comma (no quoting, no trimming, empty fields kept).
A line whose field 2 is exactly 'LATITUDE' is a header, wherever it occurs
in a file, and is dropped.  Field 0 is the checklist id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.parsing import split_csv_fields

HEADER_FIELD = 2
HEADER_TEXT = "LATITUDE"

# Field 2 of the line is exactly the header text.  Tested on the raw line, so
# filters never split a thousand-field line just to look at one field.
HEADER_LINE_PATTERN = r"^[^,]*,[^,]*," + HEADER_TEXT + r"(,|\z)"


def is_header(fields: Column) -> Column:
    """True for a header line's fields (never NULL)."""
    return F.coalesce(F.get(fields, HEADER_FIELD) == HEADER_TEXT, F.lit(False))


def is_header_line(line: Column) -> Column:
    """True for a header line (never NULL)."""
    return F.coalesce(line.rlike(HEADER_LINE_PATTERN), F.lit(False))


def line_field(line: Column, index: int) -> Column:
    """Field ``index`` of a raw line, or '' when the line is shorter."""
    return F.regexp_extract(line, "^(?:[^,]*,){%d}([^,]*)" % index, 1)


def checklist_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, fields, line) per non-header line, repeats included; ``keep`` names extra columns."""
    return (lines.where(~is_header_line(F.col("line")))
            .select(split_csv_fields("line").alias("fields"), "line", *keep)
            .select(F.get("fields", 0).alias("id"), "fields", "line", *keep))
