"""Ingest jobs: decode landed workbooks, and clean decoded rows into stored readings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunmeter.operators import catalog as cat
from sunmeter.operators import cleaning
from sunmeter.operators.cleaning import DEFAULT_DAYS
from sunmeter.plans.telemetry import TELEMETRY_SQL_CTES, open_telemetry
from sunmeter.session import fresh_location
from sunmeter.sources import samples, store, workbooks

READINGS_COLUMNS = ["file_id", "role", "row_idx", "col_idx", "sample_time", "sample_date", "value"]


def ingest_workbooks(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Decode every landed workbook into sheet rows and store them as a table.

    Files that are not readable workbooks are recorded as error rows; the job
    goes on.  Returns the stored table.
    """
    location = location or fresh_location(spark, "decoded_workbooks")
    decoded = workbooks.decode_workbooks(open_telemetry(spark, folder).landing_files)
    return store.write_table(decoded, location)


def load_readings(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                  location: str | None = None) -> DataFrame:
    """Whole cleaning job: stored long readings for the chosen days, with the
    channel catalog and per-file, per-role status stored beside them.

    Writes ``<location>/readings`` (partitioned by role and sample_date),
    ``<location>/catalog`` and ``<location>/status``; returns the stored
    readings.  Running again at the same location adds a new version of each
    table, which ``store.read_table`` then returns.
    """
    location = location or fresh_location(spark, "load_readings")
    t = open_telemetry(spark, folder)
    catalog = store.write_table(t.catalog, f"{location}/catalog")
    store.write_table(cat.ingest_status(t.sheet_rows, t.role_aliases), f"{location}/status")
    readings = cleaning.unpivot_readings(t.sheet_rows, catalog, days)
    stored = store.write_readings(readings, f"{location}/readings")
    return stored.select(*READINGS_COLUMNS).withColumn("row_idx", F.col("row_idx").cast("int"))


def sample_store(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Add the exports that aren't stored yet to the sample store at ``location``, merge its small files and return its rows.

    One row per kept sample of any day; ``readings`` lists the sheet's cells as
    numbers in header order.  Later sessions read chosen days with ``sources.samples.read_samples``.
    """
    location = location or fresh_location(spark, "sample_store")
    t = open_telemetry(spark, folder)
    samples.add_exports(t.sheet_rows, t.role_aliases, location)
    samples.merge_files(spark, location)
    return samples.read_samples(spark, location).select("file_id", "role", "row_idx", "sample_time", "sample_date", "readings")


# Reference SQL (DuckDB) over the readings of all days.
SAMPLE_STORE_SQL = TELEMETRY_SQL_CTES + """
SELECT k.file_id, k.role, k.row_idx, k.sample_time, k.sample_date,
       list_transform(generate_series(1, l.n_cols), lambda i: CASE WHEN i - 1 <> k.time_col AND k.kinds[i] IN ('int', 'float')
         AND NOT isnan(TRY_CAST(k.cells[i] AS DOUBLE)) THEN TRY_CAST(k.cells[i] AS DOUBLE) END) AS readings
FROM kept_all k JOIN layout l ON l.file_id = k.file_id AND l.role = k.role
"""
