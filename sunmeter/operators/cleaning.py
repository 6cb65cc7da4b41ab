"""From decoded sheet rows to clean samples and long readings.

Each data row of a role sheet keeps its cells; the header layout (time column
position, header width) is joined on by (file_id, sheet_idx).  That layout has
a few rows per file, so adaptive execution broadcasts it at runtime while it
is small and falls back to a shuffled join when a fleet grows past the
threshold.  The unpivot is a generator over an index array, entirely inside
the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunmeter.functions.times import parse_sample_time
from sunmeter.functions.values import row_values
from sunmeter.operators.catalog import sheet_layout
from sunmeter.operators.joins import broadcast_if_small, spread

# The two days the dashboards and reports analyse by default.
DEFAULT_DAYS = ("2021-01-01", "2021-01-02")
# Sampling step of the exports, in minutes.
INTERVAL_MINUTES = 5
# Stored form of cleaned rows: one row per sample, its cells as numbers in header order.
SAMPLES_SCHEMA = ("file_id bigint, sheet_idx int, sheet string, row_idx int, raw_time string, raw_kind string, time_col int, "
                  "sample_time timestamp_ntz, readings array<double>, role string, sample_date date")


def as_dates(days: Iterable) -> list[dt.date]:
    return [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days]


def timed_rows(sheet_rows: DataFrame, catalog: DataFrame, with_names: bool = False) -> DataFrame:
    """Data rows of role sheets with a time column, with their parsed time.

    Columns: file_id, role, sheet_idx, sheet, row_idx, cells, kinds, time_col,
    n_cols, raw_time, raw_kind, sample_time.  No day filter.  Only ``with_names``
    adds column_names: the names of all sheets of a large fleet are too many to
    broadcast, and without a broadcast every cell text would be shuffled.
    """
    layout = sheet_layout(catalog)
    if with_names:
        layout = broadcast_if_small(layout, row_bytes=96, extra_bytes=F.aggregate("column_names", F.lit(0), lambda acc, n: acc + F.length(n) + 24))
    else:
        layout = broadcast_if_small(layout.drop("column_names"), row_bytes=96)
    rows = spread(sheet_rows.where(F.col("row_idx") >= 1).select(
        "file_id", "sheet_idx", "row_idx", "cells", "kinds"))
    raw_time = F.get("cells", F.col("time_col"))
    return (rows.join(layout, ["file_id", "sheet_idx"])
            .withColumn("raw_time", raw_time)
            .withColumn("raw_kind", F.coalesce(F.get("kinds", F.col("time_col")), F.lit("blank")))
            .withColumn("sample_time", parse_sample_time(F.col("raw_time"))))


def parse_sample_times(sheet_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parsed time of every data row of every timed role sheet.

    Columns: file_id, role, row_idx, raw_time, sample_time (NULL when
    unreadable).
    """
    return timed_rows(sheet_rows, catalog).select("file_id", "role", "row_idx", "raw_time", "sample_time")


def quarantine_bad_time_rows(sheet_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Data rows whose time cell cannot be read, set aside with their raw text.

    Columns: file_id, role, sheet, row_idx, raw_time, raw_kind.
    """
    return (timed_rows(sheet_rows, catalog).where(F.col("sample_time").isNull())
            .select("file_id", "role", "sheet", "row_idx", "raw_time", "raw_kind"))


def kept_rows(sheet_rows: DataFrame, catalog: DataFrame, days: Iterable | None = DEFAULT_DAYS,
              with_names: bool = False) -> DataFrame:
    """Rows with a readable time on the chosen days (all days when None).

    Adds sample_date.  Repeated times and rows are all kept.
    """
    rows = timed_rows(sheet_rows, catalog, with_names).where(F.col("sample_time").isNotNull())
    rows = rows.withColumn("sample_date", F.to_date("sample_time"))
    if days is not None:
        rows = rows.where(F.col("sample_date").isin(as_dates(days)))
    return rows


def kept_times(timed: DataFrame, days: Iterable | None = DEFAULT_DAYS) -> DataFrame:
    """Rows of a parsed-time table with a readable time on the chosen days."""
    rows = timed.where(F.col("sample_time").isNotNull())
    if days is not None:
        rows = rows.where(F.col("sample_date").isin(as_dates(days)))
    return rows


def number_samples(kept: DataFrame) -> DataFrame:
    """Number kept rows in time order within each file and role (from 0, ties
    by row_idx).  Columns: file_id, role, row_idx, sample_time, sample_date,
    seq."""
    w = Window.partitionBy("file_id", "role").orderBy("sample_time", "row_idx")
    return kept.select("file_id", "role", "row_idx", "sample_time", "sample_date",
                       (F.row_number().over(w) - 1).cast("long").alias("seq"))


def clean_samples(sheet_rows: DataFrame, catalog: DataFrame, days: Iterable | None = DEFAULT_DAYS) -> DataFrame:
    """Kept rows numbered in time order within each file and role.

    Columns: file_id, role, row_idx, sample_time, sample_date, seq (from 0,
    by sample_time then row_idx).  The window holds one sheet, whose size a
    single export bounds.
    """
    return number_samples(kept_rows(sheet_rows, catalog, days))


def wide_samples(sheet_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every data row of a timed role sheet with its time parsed and its cells as numbers.

    ``readings`` has one element per header position: the cell as ``cell_value``
    reads it, NULL at the time column.  Rows with an unreadable time are kept,
    with NULL sample_time and sample_date.  Columns as in SAMPLES_SCHEMA.
    """
    readings = row_values(*map(F.col, ("cells", "kinds", "n_cols", "time_col")))
    return (timed_rows(sheet_rows, catalog)
            .select("file_id", "sheet_idx", "sheet", "row_idx", "raw_time", "raw_kind", "time_col", "sample_time",
                    readings.alias("readings"), "role", F.to_date("sample_time").alias("sample_date")))


def unpivot_samples(samples: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Long readings of wide samples, as ``unpivot_rows`` gives them for sheet rows.

    With ``catalog`` each reading also carries its channel's column_name.
    """
    names = []
    if catalog is not None:
        # Most exports share their header with others, so each different header is sent once.
        layout = sheet_layout(catalog).select("file_id", "role", F.xxhash64("column_names").alias("header"), "column_names")
        headers = layout.groupBy("header").agg(F.first("column_names").alias("column_names"))
        width = F.aggregate("column_names", F.lit(0), lambda total, name: total + F.length(name) + 24)
        samples = (samples.join(broadcast_if_small(layout.drop("column_names"), row_bytes=64), ["file_id", "role"])
                   .join(broadcast_if_small(headers, row_bytes=96, extra_bytes=width), "header"))
        names = [F.get("column_names", F.col("col_idx")).alias("column_name")]
    return (samples.select("*", F.posexplode("readings").alias("col_idx", "value")).where("col_idx != time_col")
            .select("file_id", "role", "row_idx", "col_idx", "sample_time", "sample_date", "value", *names))


def unpivot_rows(rows: DataFrame, with_names: bool = False) -> DataFrame:
    """Long readings of kept rows: one row per non-time header position.

    Positions past the row end give NULL values, so a sheet with S samples and
    C channels gives S*C rows.  With ``with_names`` each reading also carries
    its channel's column_name, taken from the sheet layout without a join.
    """
    values = row_values(*map(F.col, ("cells", "kinds", "n_cols", "time_col")))
    names = [F.get("column_names", F.col("col_idx")).alias("column_name")] if with_names else []
    return (rows.select("file_id", "role", "row_idx", "sample_time", "sample_date", "time_col", *(["column_names"] if with_names else []),
                        F.posexplode(values).alias("col_idx", "value"))
            .where("col_idx != time_col")
            .select("file_id", "role", "row_idx", "col_idx", "sample_time", "sample_date", "value", *names))


def unpivot_readings(sheet_rows: DataFrame, catalog: DataFrame, days: Iterable | None = DEFAULT_DAYS,
                     with_names: bool = False) -> DataFrame:
    """Long table of time-stamped readings, blank readings kept.

    Columns: file_id, role, row_idx, col_idx, sample_time, sample_date, value
    (and column_name with ``with_names``).
    """
    return unpivot_rows(kept_rows(sheet_rows, catalog, days, with_names), with_names)
