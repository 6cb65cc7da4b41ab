"""Jobs that find equipment to repair or replace, over merged plant readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunmeter.operators import equipment, fleet
from sunmeter.plans.fleet_queries import MERGED_READINGS_SQL
from sunmeter.plans.telemetry import open_telemetry


def plant_availability_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each plant's inverter readings in daylight with power, per day."""
    return equipment.plant_availability_daily(open_telemetry(spark, folder).merged)


def string_outage_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run at zero of each string and day while its inverter's others produce."""
    return equipment.string_outage_windows(open_telemetry(spark, folder).merged)


def inverter_clipping_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes that each inverter spends per day at its plateau power."""
    return equipment.inverter_clipping_minutes(open_telemetry(spark, folder).merged)


def tracker_tracking_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gap between each tracker's angle and its unit's other trackers."""
    return equipment.tracker_tracking_lag(open_telemetry(spark, folder).merged)


def redelivery_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that re-delivered exports filled, blanked or altered."""
    return equipment.delivery_changes(open_telemetry(spark, folder).deliveries)


def maintenance_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Dead channels and stuck trackers of each plant with their latest inspection."""
    t = open_telemetry(spark, folder)
    return equipment.maintenance_worklist(fleet.persistent_dead_channels(fleet.fleet_daily_energy(t.merged)),
                                          fleet.stuck_trackers(t.merged), t.inspections,
                                          fleet.channel_name_keys(t.catalog, t.workbooks))


def inverter_warning_signs(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature and voltage anomalies of each inverter beside its energy share that day and the next."""
    return equipment.inverter_warning_signs(open_telemetry(spark, folder).merged)


def inverter_energy_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Energy that each inverter lost per day by standing still or hides by missing readings."""
    return equipment.inverter_energy_losses(open_telemetry(spark, folder).merged)


def telemetry_gaps(spark: SparkSession, folder: str, first_day: str = "2020-12-29", last_day: str = "2021-01-06") -> DataFrame:
    """Windows without telemetry of each plant and role, to request the data again."""
    t = open_telemetry(spark, folder)
    return equipment.telemetry_gaps(t.merged, t.plants, t.workbooks, first_day, last_day)


# Reference SQL (DuckDB) over the merged readings.
_POWER = ("role = 'inverters' AND (contains(column_name, 'PowerActive') "
          "OR (contains(column_name, 'INVC_') AND contains(column_name, 'Active Power')))")
PLANT_AVAILABILITY_DAILY_SQL = MERGED_READINGS_SQL + f"""
SELECT plant_id, sample_date, count(*) AS n_samples, 100.0 * count(*) FILTER (value > 0) / count(*) AS availability_pct
FROM merged WHERE {_POWER} AND hour(sample_time) BETWEEN 7 AND 16 GROUP BY plant_id, sample_date
"""
STRING_OUTAGE_WINDOWS_SQL = MERGED_READINGS_SQL + """
, slots AS (
  SELECT plant_id, column_name, split_part(column_name, ' -', 1) AS inverter, sample_date,
         time_bucket(INTERVAL 5 MINUTE, sample_time) AS slot, max(value) AS peak
  FROM merged WHERE role = 'strings' AND contains(column_name, 'MPPT') AND contains(column_name, 'Normalized DC')
                AND hour(sample_time) BETWEEN 7 AND 16 GROUP BY ALL
), outs AS (
  SELECT a.*, a.slot - to_minutes(5 * row_number() OVER (PARTITION BY plant_id, column_name, sample_date ORDER BY slot)) AS run
  FROM slots a WHERE peak <= 0 AND EXISTS (
    SELECT 1 FROM slots b WHERE b.plant_id = a.plant_id AND b.inverter = a.inverter AND b.slot = a.slot
                            AND b.column_name <> a.column_name AND b.peak > 0)
), runs AS (
  SELECT plant_id, column_name, sample_date, count(*) AS n, min(slot) AS start FROM outs GROUP BY plant_id, column_name, sample_date, run
)
SELECT DISTINCT s.plant_id, s.column_name, s.sample_date, coalesce(r.n, 0) AS outage_slots, r.start AS outage_start
FROM slots s LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY plant_id, column_name, sample_date ORDER BY n DESC, start) AS place FROM runs) r
  ON r.plant_id = s.plant_id AND r.column_name = s.column_name AND r.sample_date = s.sample_date AND r.place = 1
"""
INVERTER_CLIPPING_MINUTES_SQL = MERGED_READINGS_SQL + f"""
, slots AS (
  SELECT plant_id, column_name, sample_date, time_bucket(INTERVAL 5 MINUTE, sample_time) AS slot, max(value) AS power
  FROM merged WHERE {_POWER} GROUP BY ALL
), plateaus AS (
  SELECT a.plant_id, a.column_name, max(least(a.power, b.power, c.power)) AS plateau
  FROM slots a JOIN slots b ON b.plant_id = a.plant_id AND b.column_name = a.column_name AND b.slot = a.slot + INTERVAL 5 MINUTE
  JOIN slots c ON c.plant_id = a.plant_id AND c.column_name = a.column_name AND c.slot = a.slot + INTERVAL 10 MINUTE
  WHERE a.power IS NOT NULL AND b.power IS NOT NULL AND c.power IS NOT NULL GROUP BY a.plant_id, a.column_name
)
SELECT s.plant_id, s.column_name, s.sample_date, any_value(p.plateau) AS plateau_power,
       5 * count(*) FILTER (s.power >= 0.99::DOUBLE * p.plateau) AS clipping_minutes
FROM slots s LEFT JOIN plateaus p ON p.plant_id = s.plant_id AND p.column_name = s.column_name AND p.plateau > 0
GROUP BY s.plant_id, s.column_name, s.sample_date
"""
TRACKER_TRACKING_LAG_SQL = MERGED_READINGS_SQL + r"""
, angles AS (
  SELECT *, substr(column_name, 4, 2) AS unit, split_part(column_name, ' -', 1) AS tracker
  FROM merged WHERE role = 'trackers' AND regexp_matches(column_name, '^TK_\d\d')
), peers AS (
  SELECT a.plant_id, a.column_name, a.sample_date, a.sample_time, any_value(a.value) - median(b.value) AS gap
  FROM angles a JOIN angles b ON b.plant_id = a.plant_id AND b.unit = a.unit AND b.sample_time = a.sample_time AND b.tracker <> a.tracker
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY a.plant_id, a.column_name, a.sample_date, a.sample_time
)
SELECT d.*, coalesce(p.n, 0) AS n_compared, p.gap AS mean_gap, p.size AS mean_abs_gap
FROM (SELECT DISTINCT plant_id, column_name, sample_date, unit FROM angles) d LEFT JOIN (
  SELECT plant_id, column_name, sample_date, count(*) AS n, avg(gap) AS gap, avg(abs(gap)) AS size FROM peers GROUP BY ALL) p
  ON p.plant_id = d.plant_id AND p.column_name = d.column_name AND p.sample_date = d.sample_date
"""
REDELIVERY_CORRECTIONS_SQL = MERGED_READINGS_SQL + """
, per_file AS (
  SELECT w.plant_id, n.role, n.cname AS column_name, n.sample_time, w.received_at, n.file_id, arg_max(struct_pack(v := n.value), n.row_idx).v AS value
  FROM kept_names n JOIN workbooks w ON w.file_id = n.file_id GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY plant_id, role, column_name, sample_time ORDER BY received_at, file_id) AS place,
         count(*) OVER (PARTITION BY plant_id, role, column_name, sample_time) AS n FROM per_file
), compared AS (
  SELECT a.plant_id, a.role, a.column_name, CAST(a.sample_time AS DATE) AS sample_date, a.value AS old, b.value AS new
  FROM ranked a JOIN ranked b ON b.plant_id = a.plant_id AND b.role = a.role AND b.column_name = a.column_name
    AND b.sample_time = a.sample_time AND a.place = 1 AND b.place = b.n AND a.n > 1
)
SELECT plant_id, role, column_name, sample_date, count(*) AS n_compared,
       count(*) FILTER (old IS NULL AND new IS NOT NULL) AS n_filled, count(*) FILTER (old IS NOT NULL AND new IS NULL) AS n_blanked,
       count(*) FILTER (old <> new) AS n_altered,
       coalesce(sum(old), 0) * (5.0 / 60.0) AS first_energy, coalesce(sum(new), 0) * (5.0 / 60.0) AS last_energy
FROM compared GROUP BY plant_id, role, column_name, sample_date
"""
INVERTER_WARNING_SIGNS_SQL = MERGED_READINGS_SQL + f"""
, rows AS (
  SELECT *, split_part(column_name, ' -', 1) AS component, {_POWER} AS power FROM merged
  WHERE {_POWER} OR (role = 'inverters' AND (contains(column_name, 'Temperature') OR contains(column_name, 'Voltage')))
), instants AS (
  SELECT plant_id, component, sample_date, sample_time, kind, avg(value) AS value
  FROM rows, (VALUES ('Temperature'), ('Voltage')) k(kind) WHERE contains(column_name, kind) AND value IS NOT NULL GROUP BY ALL
), gaps AS (
  SELECT a.plant_id, a.component, a.sample_date, a.kind, any_value(a.value) - median(b.value) AS gap
  FROM instants a JOIN instants b ON b.plant_id = a.plant_id AND b.sample_time = a.sample_time AND b.kind = a.kind AND b.component <> a.component
  GROUP BY a.plant_id, a.component, a.sample_date, a.sample_time, a.kind
), signs AS (
  SELECT plant_id, component, sample_date, max(gap) FILTER (kind = 'Temperature') AS temp_excess, max(abs(gap)) FILTER (kind = 'Voltage') AS voltage_gap
  FROM gaps GROUP BY ALL
), totals AS (
  SELECT plant_id, sample_date, sum(value) AS total FROM rows WHERE power GROUP BY ALL
), shares AS (
  SELECT r.plant_id, r.component, r.sample_date, coalesce(sum(r.value), 0) / any_value(t.total) AS share
  FROM rows r JOIN totals t ON t.plant_id = r.plant_id AND t.sample_date = r.sample_date AND t.total > 0 WHERE r.power GROUP BY ALL
)
SELECT d.*, s.temp_excess, s.voltage_gap, a.share AS energy_share, b.share AS next_energy_share
FROM (SELECT DISTINCT plant_id, component, sample_date FROM rows) d
LEFT JOIN signs s ON s.plant_id = d.plant_id AND s.component = d.component AND s.sample_date = d.sample_date
LEFT JOIN shares a ON a.plant_id = d.plant_id AND a.component = d.component AND a.sample_date = d.sample_date
LEFT JOIN shares b ON b.plant_id = d.plant_id AND b.component = d.component AND b.sample_date = d.sample_date + 1
"""
INVERTER_ENERGY_LOSSES_SQL = INVERTER_CLIPPING_MINUTES_SQL[:INVERTER_CLIPPING_MINUTES_SQL.rindex("SELECT s.plant_id")] + f"""
, sized AS (
  SELECT c.plant_id, c.column_name, any_value(p.plateau) AS plateau, coalesce(any_value(p.plateau), median(o.plateau)) AS size
  FROM (SELECT DISTINCT plant_id, column_name FROM slots) c
  LEFT JOIN plateaus p ON p.plant_id = c.plant_id AND p.column_name = c.column_name AND p.plateau > 0
  LEFT JOIN plateaus o ON o.plant_id = c.plant_id AND o.column_name <> c.column_name AND o.plateau > 0
  GROUP BY c.plant_id, c.column_name
), grid AS (
  SELECT d.*, d.sample_date + to_minutes(CAST(5 * i AS BIGINT)) AS slot
  FROM (SELECT DISTINCT plant_id, column_name, sample_date FROM slots) d, generate_series(0, 287) g(i)
), filled AS (
  SELECT g.*, s.power, z.size FROM grid g JOIN sized z ON z.plant_id = g.plant_id AND z.column_name = g.column_name
  LEFT JOIN slots s ON s.plant_id = g.plant_id AND s.column_name = g.column_name AND s.slot = g.slot
), estimated AS (
  SELECT f.plant_id, f.column_name, f.sample_date, f.slot, any_value(f.power) AS power,
         any_value(f.size) * median(p.power / z.plateau) FILTER (p.power > 0 AND p.column_name <> f.column_name) AS expected, count(p.power) AS seen
  FROM filled f LEFT JOIN slots p ON p.plant_id = f.plant_id AND p.slot = f.slot
  LEFT JOIN sized z ON z.plant_id = p.plant_id AND z.column_name = p.column_name GROUP BY f.plant_id, f.column_name, f.sample_date, f.slot
)
SELECT e.plant_id, e.column_name, e.sample_date, any_value(m.energy) AS energy,
       coalesce(sum(expected) FILTER (power <= 0), 0) * 5 / 60 AS stopped_energy,
       coalesce(sum(expected) FILTER (power IS NULL), 0) * 5 / 60 AS unrecorded_energy, count(*) FILTER (seen = 0) AS blind_slots
FROM estimated e JOIN (
  SELECT plant_id, column_name, sample_date, coalesce(sum(value), 0) * (5.0 / 60.0) AS energy FROM merged WHERE {_POWER} GROUP BY ALL) m
  ON m.plant_id = e.plant_id AND m.column_name = e.column_name AND m.sample_date = e.sample_date
GROUP BY e.plant_id, e.column_name, e.sample_date
"""
TELEMETRY_GAPS_SQL = MERGED_READINGS_SQL + """
, missing AS (
  SELECT p.plant_id, r.role, s.slot FROM (SELECT DISTINCT plant_id FROM plants WHERE plant_id IS NOT NULL) p,
    (VALUES ('inverters'), ('strings'), ('trackers')) r(role),
    generate_series(TIMESTAMP '2020-12-29', TIMESTAMP '2021-01-06 23:55:00', INTERVAL 5 MINUTE) s(slot)
  EXCEPT SELECT plant_id, role, time_bucket(INTERVAL 5 MINUTE, sample_time) FROM merged WHERE value IS NOT NULL
), runs AS (
  SELECT *, slot - to_minutes(5 * row_number() OVER (PARTITION BY plant_id, role ORDER BY slot)) AS run FROM missing
), gaps AS (
  SELECT plant_id, role, min(slot) AS gap_start, max(slot) + INTERVAL 5 MINUTE AS gap_end, count(*) AS missing_slots, max(slot) AS last_slot
  FROM runs GROUP BY plant_id, role, run
)
SELECT plant_id, role, gap_start, gap_end, missing_slots, (
  SELECT count(DISTINCT file_id) FROM workbooks w WHERE w.plant_id = g.plant_id AND w.period_start <= w.period_end
    AND w.period_start <= CAST(g.last_slot AS DATE) AND w.period_end >= CAST(g.gap_start AS DATE)) AS claimed_by
FROM gaps g
"""
