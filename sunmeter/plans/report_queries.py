"""Jobs of the cleaning step and the KPI reports (energy, audits, rankings, availability)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunmeter.operators import catalog as cat
from sunmeter.operators import cleaning, kpis
from sunmeter.operators import selection as sel
from sunmeter.operators.cleaning import DEFAULT_DAYS
from sunmeter.plans.telemetry import TELEMETRY_SQL_CTES, open_telemetry
from sunmeter.session import fresh_location
from sunmeter.sources import store


def parse_sample_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed time of every data row of every timed role sheet (no day filter)."""
    t = open_telemetry(spark, folder)
    return t.timed.select("file_id", "role", "row_idx", "raw_time", "sample_time")


def clean_samples(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS) -> DataFrame:
    """Rows with a readable time on the chosen days, numbered in time order."""
    return open_telemetry(spark, folder).samples(days)


def unpivot_readings(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS) -> DataFrame:
    """Long readings of the chosen days, blank readings kept."""
    return open_telemetry(spark, folder).readings(days)


def channel_energy(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                   interval_minutes: float = cleaning.INTERVAL_MINUTES) -> DataFrame:
    """Energy of every channel over the chosen days."""
    return open_telemetry(spark, folder).energy(days, interval_minutes)


def low_generation_inverters(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                             max_energy: float = kpis.MAX_LOW_ENERGY) -> DataFrame:
    """Inverter power channels with energy at most ``max_energy``."""
    return kpis.low_generation_inverters(open_telemetry(spark, folder).energy(days), max_energy)


def low_generation_strings(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                           max_energy: float = kpis.MAX_LOW_ENERGY) -> DataFrame:
    """MPPT string channels with energy at most ``max_energy`` (the dead-string audit)."""
    return kpis.low_generation_strings(open_telemetry(spark, folder).energy(days), max_energy)


def low_generation_count(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                         max_energy: float = kpis.MAX_LOW_ENERGY) -> DataFrame:
    """Number of low MPPT string channels per workbook, 0 included."""
    t = open_telemetry(spark, folder)
    return kpis.low_generation_count(kpis.low_generation_strings(t.energy(days), max_energy), t.catalog)


def low_generation_audit(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                         max_energy: float = kpis.MAX_LOW_ENERGY) -> DataFrame:
    """Whole dead-equipment audit of every workbook."""
    t = open_telemetry(spark, folder)
    return kpis.low_generation_audit(t.energy(days), t.catalog, max_energy)


def component_energy(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                     on_collision: str = "last") -> DataFrame:
    """Energy keyed by component for the summary's inverter and string channels."""
    t = open_telemetry(spark, folder)
    return kpis.component_energy(t.energy(days), sel.select_summary_channels(t.catalog), on_collision)


def rank_inverters(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS) -> DataFrame:
    """Inverters of each workbook ranked by energy."""
    return kpis.rank_inverters(component_energy(spark, folder, days))


def rank_strings(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS) -> DataFrame:
    """Strings of each workbook ranked by estimated energy."""
    return kpis.rank_strings(component_energy(spark, folder, days))


def threshold_availability(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                           threshold: float = 0.0) -> DataFrame:
    """Per inverter/string channel: percent of kept samples above ``threshold``."""
    t = open_telemetry(spark, folder)
    return kpis.threshold_availability(t.readings(days), sel.select_summary_channels(t.catalog),
                                       t.catalog, threshold)


def tracker_availability(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS) -> DataFrame:
    """Per tracker channel: percent of kept samples with any angle."""
    t = open_telemetry(spark, folder)
    return kpis.tracker_availability(t.readings(days), sel.select_summary_channels(t.catalog), t.catalog)


def mean_availability(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS) -> DataFrame:
    """Mean threshold availability per workbook and role."""
    return kpis.mean_availability(threshold_availability(spark, folder, days))


def row_counts(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS) -> DataFrame:
    """Kept samples per workbook and role, 0 included."""
    t = open_telemetry(spark, folder)
    return kpis.row_counts(cat.ingest_status(t.sheet_rows, t.role_aliases), t.samples(days))


def quarantine_bad_time_rows(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Data rows whose time cannot be read, stored as a table."""
    t = open_telemetry(spark, folder)
    rows = (t.timed.where(F.col("sample_time").isNull())
            .select("file_id", "role", "sheet", "row_idx", "raw_time", "raw_kind"))
    return store.write_table(rows, location or fresh_location(spark, "bad_time_rows"))


def plant_summary_report(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                         location: str | None = None) -> DataFrame:
    """Summary per workbook, stored as a table: rankings, availability and mean inverter availability."""
    t = open_telemetry(spark, folder)
    readings = t.readings(days)
    energy = kpis.channel_energy(readings, t.catalog)
    report = kpis.plant_summary_report(energy, readings, t.catalog, sel.select_summary_channels(t.catalog))
    return store.write_table(report, location or fresh_location(spark, "plant_summary"))


# Reference SQL (DuckDB) of the dead-string audit: MPPT channels at or below 0.1.
LOW_GENERATION_STRINGS_SQL = TELEMETRY_SQL_CTES + """
SELECT file_id, column_name, energy FROM energy
WHERE role = 'strings' AND contains(column_name, 'MPPT') AND contains(column_name, 'Normalized DC')
  AND energy <= 0.1
"""

PARSE_SAMPLE_TIMES_SQL = TELEMETRY_SQL_CTES + "SELECT file_id, role, row_idx, raw_time, sample_time FROM parsed"
QUARANTINE_BAD_TIME_ROWS_SQL = TELEMETRY_SQL_CTES + (
    "SELECT file_id, role, sheet, row_idx, raw_time, raw_kind FROM parsed WHERE sample_time IS NULL")
CLEAN_SAMPLES_SQL = TELEMETRY_SQL_CTES + "SELECT file_id, role, row_idx, sample_time, sample_date, seq FROM samples"
UNPIVOT_READINGS_SQL = TELEMETRY_SQL_CTES + (
    "SELECT file_id, role, row_idx, col_idx, sample_time, sample_date, value FROM readings")
CHANNEL_ENERGY_SQL = TELEMETRY_SQL_CTES + "SELECT file_id, role, col_idx, column_name, energy FROM energy"
LOW_GENERATION_INVERTERS_SQL = TELEMETRY_SQL_CTES + """
SELECT file_id, column_name, energy FROM energy
WHERE role = 'inverters' AND contains(column_name, 'PowerActive') AND energy <= 0.1
"""
LOW_GENERATION_COUNT_SQL = TELEMETRY_SQL_CTES + """
SELECT l.file_id, CAST(count(e.file_id) AS BIGINT) AS n_low
FROM (SELECT DISTINCT file_id FROM layout WHERE role = 'strings') l
LEFT JOIN energy e ON e.file_id = l.file_id AND e.role = 'strings' AND contains(e.column_name, 'MPPT')
     AND contains(e.column_name, 'Normalized DC') AND e.energy <= 0.1
GROUP BY l.file_id
"""
_SUMMARY_SEL = """
, sel AS (
  SELECT file_id, role, col_idx, column_name, split_part(column_name, ' -', 1) AS component FROM catalog
  WHERE (role = 'inverters' AND contains(column_name, 'INVC_') AND contains(column_name, 'Active Power'))
     OR (role = 'strings' AND contains(column_name, 'STR_'))
     OR (role = 'trackers' AND starts_with(column_name, 'TK_'))
), comp AS (
  SELECT s.file_id, s.role, s.component, arg_max(e.energy, s.col_idx) AS energy
  FROM sel s JOIN energy e ON e.file_id = s.file_id AND e.role = s.role AND e.col_idx = s.col_idx
  WHERE s.role IN ('inverters', 'strings')
  GROUP BY s.file_id, s.role, s.component
), avail AS (
  SELECT s.file_id, s.role, s.col_idx, s.component,
         100.0 * count(r.value) FILTER (WHERE r.value > 0) / nullif(count(r.file_id), 0) AS thr_pct,
         100.0 * count(r.value) / nullif(count(r.file_id), 0) AS any_pct
  FROM sel s JOIN chans c ON c.file_id = s.file_id AND c.role = s.role AND c.col_idx = s.col_idx
  LEFT JOIN readings r ON r.file_id = s.file_id AND r.role = s.role AND r.col_idx = s.col_idx
  GROUP BY s.file_id, s.role, s.col_idx, s.component
)
"""
COMPONENT_ENERGY_SQL = TELEMETRY_SQL_CTES + _SUMMARY_SEL + "SELECT file_id, role, component, energy FROM comp"
RANK_INVERTERS_SQL = TELEMETRY_SQL_CTES + _SUMMARY_SEL + """
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY round(energy, 9) DESC, component) AS INTEGER) AS position,
       component, energy FROM comp WHERE role = 'inverters'
"""
RANK_STRINGS_SQL = TELEMETRY_SQL_CTES + _SUMMARY_SEL + """
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY round(energy, 9) DESC, component) AS INTEGER) AS position,
       component, energy FROM comp WHERE role = 'strings'
"""
THRESHOLD_AVAILABILITY_SQL = TELEMETRY_SQL_CTES + _SUMMARY_SEL + (
    "SELECT file_id, role, col_idx, component, thr_pct AS availability_pct FROM avail "
    "WHERE role IN ('inverters', 'strings')")
TRACKER_AVAILABILITY_SQL = TELEMETRY_SQL_CTES + _SUMMARY_SEL + (
    "SELECT file_id, col_idx, component, any_pct AS availability_pct FROM avail WHERE role = 'trackers'")
MEAN_AVAILABILITY_SQL = TELEMETRY_SQL_CTES + _SUMMARY_SEL + (
    "SELECT file_id, role, avg(thr_pct) AS mean_pct FROM avail WHERE role IN ('inverters', 'strings') "
    "GROUP BY file_id, role")
ROW_COUNTS_SQL = TELEMETRY_SQL_CTES + """
SELECT f.file_id, rl.role, CAST(count(s.file_id) AS BIGINT) AS n_rows
FROM (SELECT DISTINCT file_id FROM sheet_rows) f CROSS JOIN (VALUES ('inverters'), ('strings'), ('trackers')) rl(role)
LEFT JOIN samples s ON s.file_id = f.file_id AND s.role = rl.role
GROUP BY f.file_id, rl.role
"""
_LOW_COUNT = """
, lowcount AS (
  SELECT l.file_id, CAST(count(e.file_id) AS BIGINT) AS n_low
  FROM (SELECT DISTINCT file_id FROM layout WHERE role = 'strings') l
  LEFT JOIN energy e ON e.file_id = l.file_id AND e.role = 'strings' AND contains(e.column_name, 'MPPT')
       AND contains(e.column_name, 'Normalized DC') AND e.energy <= 0.1
  GROUP BY l.file_id)
"""
LOW_GENERATION_AUDIT_SQL = TELEMETRY_SQL_CTES + _LOW_COUNT + """
SELECT e.file_id, e.role, e.column_name, e.energy, coalesce(c.n_low, 0) AS n_low_strings
FROM energy e LEFT JOIN lowcount c ON c.file_id = e.file_id
WHERE e.energy <= 0.1 AND ((e.role = 'inverters' AND contains(e.column_name, 'PowerActive'))
   OR (e.role = 'strings' AND contains(e.column_name, 'MPPT') AND contains(e.column_name, 'Normalized DC')))
"""
PLANT_SUMMARY_REPORT_SQL = TELEMETRY_SQL_CTES + _SUMMARY_SEL + """
SELECT file_id, CASE role WHEN 'inverters' THEN 'inverter_energy' ELSE 'string_energy' END AS section,
       CAST(row_number() OVER (PARTITION BY file_id, role ORDER BY round(energy, 9) DESC, component) AS INTEGER) AS position,
       component, energy AS value FROM comp
UNION ALL
SELECT file_id, CASE role WHEN 'inverters' THEN 'inverter_availability' WHEN 'strings' THEN 'string_availability'
                          ELSE 'tracker_availability' END,
       CAST(row_number() OVER (PARTITION BY file_id, role ORDER BY col_idx) AS INTEGER), component,
       CASE WHEN role = 'trackers' THEN any_pct ELSE thr_pct END FROM avail
UNION ALL
SELECT file_id, 'inverter_mean_availability', 1, NULL, avg(thr_pct) FROM avail WHERE role = 'inverters' GROUP BY file_id
"""
