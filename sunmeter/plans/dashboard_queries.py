"""Dashboard jobs: the series behind each chart, alignments and readiness."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sunmeter.functions.headers import DEFAULT_UNITS
from sunmeter.operators import catalog as cat
from sunmeter.operators import views
from sunmeter.operators.cleaning import DEFAULT_DAYS
from sunmeter.plans.telemetry import TELEMETRY_SQL_CTES, Telemetry, open_telemetry


def _readiness(t: Telemetry, days, units) -> DataFrame:
    return views.view_readiness(t.samples(days), cat.ingest_status(t.sheet_rows, t.role_aliases),
                                t.catalog, units)


def number_series(spark: SparkSession, folder: str, units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """Series number of each selected MPPT and tracker channel per unit."""
    return views.number_series(open_telemetry(spark, folder).catalog, units)


def view_readiness(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                   units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """Per workbook, view and unit: 'ok', 'no_data' or 'no_channels'."""
    return _readiness(open_telemetry(spark, folder), days, units)


def align_mppt_trackers(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                        units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """MPPT power readings paired with the unit's tracker angles at the same instant."""
    t = open_telemetry(spark, folder)
    return views.align_unit_trackers(t.readings(days), t.catalog, "mppt", units)


def align_current_trackers(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                           units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """String current readings paired with the unit's tracker angles at the same instant."""
    t = open_telemetry(spark, folder)
    return views.align_unit_trackers(t.readings(days), t.catalog, "current", units)


def mppt_tracker_series(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                        units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """Labelled series of the MPPT-and-tracker dashboard for every workbook and unit."""
    t = open_telemetry(spark, folder)
    return views.unit_tracker_series(t.readings(days), t.catalog, _readiness(t, days, units),
                                     "mppt_tracker", units)


def current_tracker_series(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                           units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """Labelled series of the string-current-and-tracker dashboard."""
    t = open_telemetry(spark, folder)
    return views.unit_tracker_series(t.readings(days), t.catalog, _readiness(t, days, units),
                                     "current_tracker", units)


def inverter_detail_series(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS) -> DataFrame:
    """Power, temperature and voltage series of all inverters."""
    t = open_telemetry(spark, folder)
    return views.inverter_detail_series(t.readings(days), t.catalog, _readiness(t, days, DEFAULT_UNITS))


def inverter_snapshot(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS) -> DataFrame:
    """Each inverter's power, temperature and voltage side by side per sample."""
    t = open_telemetry(spark, folder)
    return views.inverter_snapshot(t.readings(days), t.catalog)


def tracker_power_correlation(spark: SparkSession, folder: str, days: Iterable | None = DEFAULT_DAYS,
                              units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """How strongly each MPPT channel's power follows each tracker angle of its unit."""
    return views.tracker_power_correlation(align_mppt_trackers(spark, folder, days, units))


# Reference SQL (DuckDB) of the dashboard jobs, over the shared cleaning CTEs.
_UNITS_SQL = """
, units AS (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS unit FROM range(1, 10) r(i)),
  u_mppt AS (SELECT c.file_id, u.unit, c.col_idx, c.canonical_name FROM catalog c JOIN units u
             ON starts_with(c.canonical_name, 'INV' || u.unit || ' - MPPT')
             WHERE c.role = 'strings' AND contains(c.canonical_name, 'Normalized DC')),
  u_trk AS (SELECT c.file_id, u.unit, c.col_idx, c.canonical_name FROM catalog c JOIN units u
            ON starts_with(c.canonical_name, 'TK_' || u.unit) WHERE c.role = 'trackers'),
  u_cur AS (SELECT c.file_id, u.unit, c.col_idx, c.column_name,
                   CASE WHEN contains(c.column_name, '_STR_')
                        THEN split_part(substr(c.column_name, strpos(c.column_name, '_STR_') + 5), ' -', 1) END AS label
            FROM catalog c JOIN units u ON starts_with(c.column_name, 'INVC_' || u.unit || '_STR')
            WHERE c.role = 'strings'),
  metrics AS (SELECT file_id, col_idx, canonical_name, 'power' AS metric FROM catalog
              WHERE role = 'inverters' AND contains(canonical_name, 'PowerActive')
              UNION ALL SELECT file_id, col_idx, canonical_name, 'temperature' FROM catalog
              WHERE role = 'inverters' AND contains(canonical_name, 'Temperature')
              UNION ALL SELECT file_id, col_idx, canonical_name, 'voltage' FROM catalog
              WHERE role = 'inverters' AND contains(canonical_name, 'Voltage')),
  has AS (SELECT file_id, bool_or(role = 'inverters') AS inv, bool_or(role = 'strings') AS str,
                 bool_or(role = 'trackers') AS trk FROM samples GROUP BY file_id),
  files AS (SELECT DISTINCT file_id FROM sheet_rows),
  readiness AS (
    SELECT f.file_id, v.view, u.unit,
      CASE WHEN NOT (coalesce(h.str, false) AND coalesce(h.trk, false)) THEN 'no_data'
           WHEN NOT (EXISTS (SELECT 1 FROM u_trk t WHERE t.file_id = f.file_id AND t.unit = u.unit)
                     OR (v.view = 'mppt_tracker' AND EXISTS (SELECT 1 FROM u_mppt m WHERE m.file_id = f.file_id AND m.unit = u.unit))
                     OR (v.view = 'current_tracker' AND EXISTS (SELECT 1 FROM u_cur m WHERE m.file_id = f.file_id AND m.unit = u.unit)))
                THEN 'no_channels'
           ELSE 'ok' END AS status
    FROM files f CROSS JOIN (VALUES ('mppt_tracker'), ('current_tracker')) v(view) CROSS JOIN units u
    LEFT JOIN has h ON h.file_id = f.file_id
    UNION ALL
    SELECT f.file_id, 'inverter_detail', NULL,
      CASE WHEN NOT coalesce(h.inv, false) THEN 'no_data'
           WHEN NOT EXISTS (SELECT 1 FROM metrics m WHERE m.file_id = f.file_id AND m.metric IN ('power', 'temperature'))
                THEN 'no_channels' ELSE 'ok' END
    FROM files f LEFT JOIN has h ON h.file_id = f.file_id)
"""
NUMBER_SERIES_SQL = TELEMETRY_SQL_CTES + _UNITS_SQL + """
SELECT file_id, unit, panel, col_idx,
       CAST(row_number() OVER (PARTITION BY file_id, unit, panel ORDER BY col_idx) - 1 AS INTEGER) AS series_idx
FROM (SELECT file_id, unit, 'power' AS panel, col_idx FROM u_mppt
      UNION ALL SELECT file_id, unit, 'tracker', col_idx FROM u_trk)
"""
VIEW_READINESS_SQL = TELEMETRY_SQL_CTES + _UNITS_SQL + "SELECT file_id, view, unit, status FROM readiness"
INVERTER_SNAPSHOT_SQL = TELEMETRY_SQL_CTES + _UNITS_SQL + """
SELECT r.file_id, split_part(m.canonical_name, ' -', 1) AS component, r.row_idx, min(r.sample_time) AS sample_time,
       avg(r.value) FILTER (WHERE m.metric = 'power') AS power,
       avg(r.value) FILTER (WHERE m.metric = 'temperature') AS temperature,
       avg(r.value) FILTER (WHERE m.metric = 'voltage') AS voltage
FROM readings r JOIN metrics m ON m.file_id = r.file_id AND m.col_idx = r.col_idx
WHERE r.role = 'inverters'
GROUP BY r.file_id, split_part(m.canonical_name, ' -', 1), r.row_idx
"""
ALIGN_MPPT_TRACKERS_SQL = TELEMETRY_SQL_CTES + _UNITS_SQL + """
, p AS (SELECT r.file_id, m.unit, r.sample_time, string_split(m.canonical_name, ' - ')[2] AS mppt, r.value AS power
        FROM readings r JOIN u_mppt m ON m.file_id = r.file_id AND m.col_idx = r.col_idx WHERE r.role = 'strings'),
  t AS (SELECT r.file_id, k.unit, r.sample_time, split_part(k.canonical_name, ' -', 1) AS tracker, r.value AS angle
        FROM readings r JOIN u_trk k ON k.file_id = r.file_id AND k.col_idx = r.col_idx WHERE r.role = 'trackers')
SELECT coalesce(p.file_id, t.file_id) AS file_id, coalesce(p.unit, t.unit) AS unit,
       coalesce(p.sample_time, t.sample_time) AS sample_time, p.mppt, p.power, t.tracker, t.angle
FROM p FULL OUTER JOIN t ON p.file_id = t.file_id AND p.unit = t.unit AND p.sample_time = t.sample_time
"""
ALIGN_CURRENT_TRACKERS_SQL = TELEMETRY_SQL_CTES + _UNITS_SQL + """
, p AS (SELECT r.file_id, m.unit, r.sample_time, m.label AS string, r.value AS current
        FROM readings r JOIN u_cur m ON m.file_id = r.file_id AND m.col_idx = r.col_idx WHERE r.role = 'strings'),
  t AS (SELECT r.file_id, k.unit, r.sample_time, split_part(k.canonical_name, ' -', 1) AS tracker, r.value AS angle
        FROM readings r JOIN u_trk k ON k.file_id = r.file_id AND k.col_idx = r.col_idx WHERE r.role = 'trackers')
SELECT coalesce(p.file_id, t.file_id) AS file_id, coalesce(p.unit, t.unit) AS unit,
       coalesce(p.sample_time, t.sample_time) AS sample_time, p.string, p.current, t.tracker, t.angle
FROM p FULL OUTER JOIN t ON p.file_id = t.file_id AND p.unit = t.unit AND p.sample_time = t.sample_time
"""
MPPT_TRACKER_SERIES_SQL = TELEMETRY_SQL_CTES + _UNITS_SQL + """
, chosen AS (
  SELECT file_id, unit, 'power' AS panel, 'strings' AS role, col_idx,
         string_split(canonical_name, ' - ')[2] AS label FROM u_mppt
  UNION ALL SELECT file_id, unit, 'tracker', 'trackers', col_idx,
         'Rastreador ' || split_part(canonical_name, ' -', 1) FROM u_trk),
  ready AS (SELECT c.*, CAST(row_number() OVER (PARTITION BY c.file_id, c.unit, c.panel ORDER BY c.col_idx) - 1 AS INTEGER) AS series_idx
            FROM chosen c JOIN readiness z ON z.file_id = c.file_id AND z.unit = c.unit
            WHERE z.view = 'mppt_tracker' AND z.status = 'ok')
SELECT c.file_id, c.unit, c.panel, c.series_idx, c.label, r.sample_time, r.value
FROM ready c JOIN readings r ON r.file_id = c.file_id AND r.role = c.role AND r.col_idx = c.col_idx
"""
CURRENT_TRACKER_SERIES_SQL = TELEMETRY_SQL_CTES + _UNITS_SQL + """
, chosen AS (
  SELECT file_id, unit, 'current' AS panel, 'strings' AS role, col_idx, 'String ' || label AS label FROM u_cur
  UNION ALL SELECT file_id, unit, 'tracker', 'trackers', col_idx,
         'Tracker ' || split_part(canonical_name, ' -', 1) FROM u_trk),
  ready AS (SELECT c.*, CAST(row_number() OVER (PARTITION BY c.file_id, c.unit, c.panel ORDER BY c.col_idx) - 1 AS INTEGER) AS series_idx
            FROM chosen c JOIN readiness z ON z.file_id = c.file_id AND z.unit = c.unit
            WHERE z.view = 'current_tracker' AND z.status = 'ok')
SELECT c.file_id, c.unit, c.panel, c.series_idx, c.label, r.sample_time, r.value
FROM ready c JOIN readings r ON r.file_id = c.file_id AND r.role = c.role AND r.col_idx = c.col_idx
"""
INVERTER_DETAIL_SERIES_SQL = TELEMETRY_SQL_CTES + _UNITS_SQL + """
, ready AS (SELECT m.file_id, m.col_idx, m.metric AS panel, split_part(m.canonical_name, ' -', 1) AS label,
                   CAST(row_number() OVER (PARTITION BY m.file_id, m.metric ORDER BY m.col_idx) - 1 AS INTEGER) AS series_idx
            FROM metrics m JOIN readiness z ON z.file_id = m.file_id
            WHERE z.view = 'inverter_detail' AND z.status = 'ok')
SELECT c.file_id, c.panel, c.series_idx, c.label, r.sample_time, r.value
FROM ready c JOIN readings r ON r.file_id = c.file_id AND r.role = 'inverters' AND r.col_idx = c.col_idx
"""
