"""Data-quality views of the raw inputs: rejects and per-file reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.parsing import DECIMAL_PATTERN, date_or_null, split_csv_fields
from fieldbook.operators.climate import TEMPERATURE_ELEMENTS
from fieldbook.operators.forest import MIN_FIELDS, has_bad_feature, presence_label
from fieldbook.sources.checklists import is_header, is_header_line


def _value_ok() -> Column:
    return F.coalesce(F.trim("value").rlike(DECIMAL_PATTERN), F.lit(False))


def _date_ok() -> Column:
    return date_or_null("obs_date").isNotNull()


def _station_ok() -> Column:
    return F.coalesce(F.col("station_id") != "", F.lit(False))


def observation_rejects(observations: DataFrame) -> DataFrame:
    """Temperature rows the climate jobs cannot use, raw texts copied, with the first reason.

    Reasons in order: 'no_station' (empty station id), 'bad_value' (missing or
    not a decimal after trimming), 'bad_date' (not eight digits forming a real
    day).  Other elements, including lower-case ones, are never rejects.
    """
    temps = observations.where(F.col("element").isin(*TEMPERATURE_ELEMENTS))
    reason = (F.when(~_station_ok(), "no_station")
              .when(~_value_ok(), "bad_value")
              .when(~_date_ok(), "bad_date"))
    return (temps.select("station_id", "obs_date", "element", "value", "source_file",
                         reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def observation_file_report(observations: DataFrame) -> DataFrame:
    """Per source file: rows, temperature rows, usable rows, dated usable rows, first load time."""
    temp = F.col("element").isin(*TEMPERATURE_ELEMENTS)
    usable = temp & _station_ok() & _value_ok()
    dated = usable & _date_ok()
    return observations.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(temp).alias("n_temperature"),
        F.count_if(usable).alias("n_usable"),
        F.count_if(dated).alias("n_dated"),
        F.min("loaded_at").alias("first_loaded_at"))


def checklist_file_report(lines: DataFrame, source: str, all_unlabelled: bool = False) -> DataFrame:
    """Per checklist file: lines, header lines, records, short, malformed and unlabelled records.

    ``all_unlabelled`` counts every record as unlabelled (files to be scored).
    """
    rows = lines.select("file_name", split_csv_fields("line").alias("fields"))
    fields = F.col("fields")
    record = ~is_header(fields)
    no_label = record if all_unlabelled else record & presence_label(fields).isNull()
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~record).alias("n_headers"),
        F.count_if(record).alias("n_records"),
        F.count_if(record & (F.size(fields) < MIN_FIELDS)).alias("n_short"),
        F.count_if(record & has_bad_feature(fields)).alias("n_bad_feature"),
        F.count_if(no_label).alias("n_no_label"),
    ).select(F.lit(source).alias("source"), "*")


# Year a delivered observation file covers: the folder after ``by_year``.
FILE_YEAR_PATTERN = r"by_year/([0-9]{4})/"


def station_element_coverage(observations: DataFrame) -> DataFrame:
    """Per station and element: rows, usable rows, first and last valid date.

    Shows which stations never report TMIN or TMAX and over which span each
    element is reported.  Elements keep their exact text.
    """
    typed = observations.select(
        F.col("station_id"), F.col("element"), date_or_null("obs_date").alias("day"),
        _value_ok().alias("value_ok"))
    return (typed.where(_station_ok())
            .groupBy("station_id", "element")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if("value_ok").alias("n_valued"),
                 F.min("day").alias("first_date"),
                 F.max("day").alias("last_date")))


def resend_corrections(observations: DataFrame) -> DataFrame:
    """Readings delivered in more than one file, with how their values differ.

    One row per (station_id, obs_date, element) found in two or more source
    files: n_files, n_values (distinct usable values), and the earliest and
    the latest loaded usable value (NULL when no copy is usable; of values loaded
    together the smallest is the earliest and the largest the latest).  Rows are
    first reduced per (key, file), so a station with many readings per day
    is spread over tasks and the per-key figures are plain counts and
    arg-min/arg-max aggregates.
    """
    temps = observations.where(F.col("element").isin(*TEMPERATURE_ELEMENTS) & _station_ok())
    values = temps.select("station_id", "obs_date", "element", "source_file", "loaded_at",
                          F.when(_value_ok(), F.trim("value").try_cast("double")).alias("v"))
    keys = ["station_id", "obs_date", "element"]
    usable = F.when(F.col("v").isNotNull(), F.struct("loaded_at", "v"))
    per_file = values.groupBy(*keys, "source_file").agg(
        F.min(usable).alias("first"), F.max(usable).alias("last"))
    distinct_values = (values.where(F.col("v").isNotNull())
                       .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("n"))
                       .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_values")))
    files = per_file.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("first")["v"].alias("first_value"), F.max("last")["v"].alias("last_value"))
    return (files.where(F.col("n_files") >= 2)
            .join(distinct_values, keys, "left")
            .select(*keys, "n_files", F.coalesce("n_values", F.lit(0)).cast("bigint")
                    .alias("n_values"), "first_value", "last_value"))


def late_row_report(observations: DataFrame) -> DataFrame:
    """Per delivered file: the year it covers and how many dated rows fall in other years.

    ``n_late`` counts rows dated before the file's year (delivered late),
    ``n_ahead`` rows dated after it.
    """
    file_year = F.regexp_extract("source_file", FILE_YEAR_PATTERN, 1)
    day = date_or_null("obs_date")
    rows = observations.select("source_file", F.when(file_year != "", file_year.cast("int"))
                               .alias("file_year"), F.year(day).alias("year"))
    return rows.groupBy("source_file", "file_year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("year").alias("n_dated"),
        F.count_if(F.col("year") < F.col("file_year")).alias("n_late"),
        F.count_if(F.col("year") > F.col("file_year")).alias("n_ahead"))


# Fields that differ between copies of a shared checklist: the id and the observer.
SHARED_CHECKLIST_FIELDS = (0, 18)


def shared_checklists(lines: DataFrame) -> DataFrame:
    """Groups of checklist records equal in every field but the id and the observer.

    One row per group of two or more records: a digest of the shared fields,
    the number of records and of distinct ids, and the smallest and largest
    id.  Only the digest crosses the shuffle, and a group is summarized by
    counts, never collected, however many copies it holds.
    """
    fields = split_csv_fields("line")
    shared = F.array_join(F.transform(fields, lambda f, i: F.when(
        ~i.isin(*SHARED_CHECKLIST_FIELDS), f).otherwise(F.lit(""))), ",")
    records = (lines.where(~is_header_line(F.col("line")))
               .select(F.sha2(shared, 256).alias("digest"), F.get(fields, 0).alias("id")))
    per_id = records.groupBy("digest", "id").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.groupBy("digest")
            .agg(F.sum("n").cast("bigint").alias("n_records"),
                 F.count(F.lit(1)).alias("n_ids"),
                 F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .where(F.col("n_records") >= 2))
