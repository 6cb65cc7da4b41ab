"""Fleet jobs over merged plant readings and workbook deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunmeter.operators import fleet
from sunmeter.operators import selection as sel
from sunmeter.plans.telemetry import TELEMETRY_SQL_CTES, Telemetry, open_telemetry
from sunmeter.session import checkpoint_root, fresh_location
from sunmeter.sources import store


def merge_candidates(t: Telemetry) -> DataFrame:
    return fleet.merge_candidates(t.readings(None, with_names=True), t.workbooks)


def merged_readings(t: Telemetry) -> DataFrame:
    return t.merged


def merge_plant_readings(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Upsert every export's readings into a stored plant readings table.

    One reading per plant, role, channel name and time; a later-received
    export replaces earlier values.  The table lives at ``location`` (a new
    folder under the shared checkpoint folder by default); exports already in
    it are not stored again.
    """
    t = open_telemetry(spark, folder)
    location = location or fresh_location(spark, "plant_readings")
    stored = store.add_exports(merge_candidates(t), t.workbooks.select("file_id"), location)
    return fleet.merge_plant_readings(stored).select(*fleet.MERGED_COLUMNS)


def fleet_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Daily energy of every plant channel, each reading counted once."""
    return fleet.fleet_daily_energy(merged_readings(open_telemetry(spark, folder)))


def plant_specific_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Daily inverter energy per installed kWp of each plant."""
    t = open_telemetry(spark, folder)
    return fleet.plant_specific_yield(fleet.fleet_daily_energy(merged_readings(t)), t.plants)


def persistent_dead_channels(spark: SparkSession, folder: str, max_energy: float = 0.1) -> DataFrame:
    """Inverter power and MPPT channels dead on every reported day."""
    return fleet.persistent_dead_channels(fleet_daily_energy(spark, folder), max_energy)


def inverter_daily_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Daily max and mean temperature per inverter."""
    return fleet.inverter_daily_temperature(merged_readings(open_telemetry(spark, folder)))


def hourly_power_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean active power per inverter and hour of day."""
    return fleet.hourly_power_profile(merged_readings(open_telemetry(spark, folder)))


def stuck_trackers(spark: SparkSession, folder: str) -> DataFrame:
    """Tracker channels that barely move around midday."""
    return fleet.stuck_trackers(merged_readings(open_telemetry(spark, folder)))


def sample_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Filled, missing, off-grid and repeated five-minute slots per file, role and day."""
    return fleet.sample_completeness(open_telemetry(spark, folder).samples(days=None))


def out_of_period_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dated outside each export's declared period."""
    t = open_telemetry(spark, folder)
    return fleet.out_of_period_rows(t.timed, t.workbooks)


def redelivered_days(spark: SparkSession, folder: str) -> DataFrame:
    """Plant days delivered by several files, with the prevailing one."""
    t = open_telemetry(spark, folder)
    return fleet.redelivered_days(t.samples(days=None), t.workbooks)


def delivery_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Files linked, directly or transitively, by common plant days."""
    checkpoint_root(spark)
    t = open_telemetry(spark, folder)
    return fleet.delivery_groups(t.samples(days=None), t.workbooks)


def header_style_census(spark: SparkSession, folder: str) -> DataFrame:
    """Files per plant by inverter header style."""
    t = open_telemetry(spark, folder)
    return fleet.header_style_census(t.catalog, t.workbooks)


def inspected_component_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Energy of each inspected component on the days before the inspection."""
    t = open_telemetry(spark, folder)
    daily = fleet.fleet_daily_energy(merged_readings(t))
    return fleet.inspected_component_energy(t.inspections, daily, fleet.channel_name_keys(t.catalog, t.workbooks))


def terminal_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Energy of A and B terminals of each duplicated string channel."""
    return fleet.terminal_imbalance(open_telemetry(spark, folder).energy())


def peer_underperforming_strings(spark: SparkSession, folder: str) -> DataFrame:
    """MPPT channels far below their inverter's median."""
    t = open_telemetry(spark, folder)
    return fleet.peer_underperforming_strings(t.energy(), sel.select_fleet_mppt(t.catalog))


def approx_power_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate power percentiles per plant inverter channel."""
    return fleet.approx_power_quantiles(merged_readings(open_telemetry(spark, folder)))


def approx_active_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of producing MPPT channels per plant day."""
    return fleet.approx_active_strings(merged_readings(open_telemetry(spark, folder)))


def approx_fleet_daily_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet inverter energy per day."""
    return fleet.approx_fleet_daily_energy(merged_readings(open_telemetry(spark, folder)))


# Reference SQL (DuckDB) for the fleet jobs, over the shared cleaning CTEs.
_MERGED_SQL = """
, kept_names AS (
  SELECT r.*, c.column_name AS cname FROM (
    SELECT k.file_id, k.role, k.row_idx, c.col_idx, k.sample_time,
           CASE WHEN k.kinds[c.col_idx + 1] IN ('int', 'float') AND NOT isnan(TRY_CAST(k.cells[c.col_idx + 1] AS DOUBLE))
                THEN TRY_CAST(k.cells[c.col_idx + 1] AS DOUBLE) END AS value
    FROM kept_all k JOIN chans c ON c.file_id = k.file_id AND c.sheet_idx = k.sheet_idx) r
  JOIN chans c ON c.file_id = r.file_id AND c.role = r.role AND c.col_idx = r.col_idx
), merged AS (
  SELECT plant_id, role, cname AS column_name, sample_time, value, file_id, row_idx,
         CAST(sample_time AS DATE) AS sample_date FROM (
    SELECT n.*, w.plant_id, row_number() OVER (
             PARTITION BY w.plant_id, n.role, n.cname, n.sample_time
             ORDER BY w.received_at DESC, n.file_id DESC, n.row_idx DESC) AS rn
    FROM kept_names n JOIN workbooks w ON w.file_id = n.file_id)
  WHERE rn = 1
), daily AS (
  SELECT plant_id, role, column_name, sample_date, coalesce(sum(value), 0) * (5.0 / 60.0) AS energy
  FROM merged GROUP BY plant_id, role, column_name, sample_date
)
"""
MERGED_READINGS_SQL = TELEMETRY_SQL_CTES + _MERGED_SQL
_INVERTER_POWER = ("role = 'inverters' AND (contains(column_name, 'PowerActive') "
                   "OR (contains(column_name, 'INVC_') AND contains(column_name, 'Active Power')))")
MERGE_PLANT_READINGS_SQL = TELEMETRY_SQL_CTES + _MERGED_SQL + (
    "SELECT plant_id, role, column_name, sample_time, value, file_id, row_idx FROM merged")
FLEET_DAILY_ENERGY_SQL = TELEMETRY_SQL_CTES + _MERGED_SQL + (
    "SELECT plant_id, role, column_name, sample_date, energy FROM daily")
PLANT_SPECIFIC_YIELD_SQL = TELEMETRY_SQL_CTES + _MERGED_SQL + f"""
SELECT d.plant_id, d.sample_date, sum(d.energy) AS energy_kwh, any_value(p.capacity_kwp) AS capacity_kwp,
       CASE WHEN any_value(p.capacity_kwp) > 0 THEN sum(d.energy) / any_value(p.capacity_kwp) END AS yield_kwh_per_kwp
FROM daily d LEFT JOIN plants p ON p.plant_id = d.plant_id
WHERE {_INVERTER_POWER}
GROUP BY d.plant_id, d.sample_date
"""
PERSISTENT_DEAD_CHANNELS_SQL = TELEMETRY_SQL_CTES + _MERGED_SQL + f"""
SELECT plant_id, role, column_name, count(*) AS n_days, min(sample_date) AS first_day, max(sample_date) AS last_day
FROM daily
WHERE ({_INVERTER_POWER})
   OR (role = 'strings' AND contains(column_name, 'MPPT') AND contains(column_name, 'Normalized DC'))
GROUP BY plant_id, role, column_name HAVING max(energy) <= 0.1
"""
INVERTER_DAILY_TEMPERATURE_SQL = TELEMETRY_SQL_CTES + _MERGED_SQL + """
SELECT plant_id, split_part(column_name, ' -', 1) AS component, sample_date,
       max(value) AS max_temp, avg(value) AS mean_temp, count(value) AS n_readings
FROM merged WHERE role = 'inverters' AND contains(column_name, 'Temperature')
GROUP BY plant_id, split_part(column_name, ' -', 1), sample_date
"""
HOURLY_POWER_PROFILE_SQL = TELEMETRY_SQL_CTES + _MERGED_SQL + f"""
SELECT plant_id, split_part(column_name, ' -', 1) AS component, CAST(hour(sample_time) AS INTEGER) AS hour,
       avg(value) AS mean_power, count(value) AS n_readings
FROM merged WHERE {_INVERTER_POWER} AND value IS NOT NULL
GROUP BY plant_id, split_part(column_name, ' -', 1), hour(sample_time)
"""
STUCK_TRACKERS_SQL = TELEMETRY_SQL_CTES + _MERGED_SQL + """
SELECT plant_id, column_name, sample_date, count(value) AS n_readings, min(value) AS angle_min, max(value) AS angle_max
FROM merged
WHERE role = 'trackers' AND starts_with(column_name, 'TK_') AND value IS NOT NULL
  AND CAST(sample_time AS TIME) BETWEEN TIME '09:00:00' AND TIME '15:00:00'
GROUP BY plant_id, column_name, sample_date
HAVING count(value) >= 12 AND max(value) - min(value) < 0.5
"""
SAMPLE_COMPLETENESS_SQL = TELEMETRY_SQL_CTES + """
SELECT file_id, role, sample_date, count(*) AS n_samples,
       count(DISTINCT sample_time) FILTER (WHERE minute(sample_time) % 5 = 0 AND second(sample_time) = 0
                                            AND microsecond(sample_time) = 0) AS n_slots,
       288 - count(DISTINCT sample_time) FILTER (WHERE minute(sample_time) % 5 = 0 AND second(sample_time) = 0
                                                  AND microsecond(sample_time) = 0) AS missing_slots,
       count(*) FILTER (WHERE NOT (minute(sample_time) % 5 = 0 AND second(sample_time) = 0
                                   AND microsecond(sample_time) = 0)) AS n_off_grid,
       count(*) - count(DISTINCT sample_time) AS n_repeated
FROM kept_all GROUP BY file_id, role, sample_date
"""
OUT_OF_PERIOD_ROWS_SQL = TELEMETRY_SQL_CTES + """
SELECT p.file_id, p.role, count(*) AS n_rows,
       count(*) FILTER (WHERE CAST(p.sample_time AS DATE) < w.period_start) AS n_before,
       count(*) FILTER (WHERE CAST(p.sample_time AS DATE) > w.period_end) AS n_after,
       min(p.sample_time) AS first_time, max(p.sample_time) AS last_time
FROM parsed p JOIN workbooks w ON w.file_id = p.file_id
WHERE p.sample_time IS NOT NULL AND w.period_start IS NOT NULL AND w.period_end IS NOT NULL
GROUP BY p.file_id, p.role
"""
REDELIVERED_DAYS_SQL = TELEMETRY_SQL_CTES + """
, cov AS (SELECT DISTINCT k.file_id, w.plant_id, k.sample_date, w.received_at
          FROM kept_all k JOIN workbooks w ON w.file_id = k.file_id)
SELECT plant_id, sample_date, count(*) AS n_files, list_sort(list(file_id)) AS file_ids,
       arg_max(file_id, (received_at, file_id)) AS latest_file_id
FROM cov GROUP BY plant_id, sample_date HAVING count(*) >= 2
"""
HEADER_STYLE_CENSUS_SQL = TELEMETRY_SQL_CTES + """
, flags AS (
  SELECT file_id, bool_or(contains(column_name, 'PowerActive')) AS a,
         bool_or(contains(column_name, 'INVC_') AND contains(column_name, 'Active Power')) AS b
  FROM catalog WHERE role = 'inverters' GROUP BY file_id)
SELECT w.plant_id, CASE WHEN coalesce(f.a, false) THEN 'A' WHEN coalesce(f.b, false) THEN 'B' ELSE 'none' END AS style,
       count(*) AS n_files
FROM workbooks w LEFT JOIN flags f ON f.file_id = w.file_id
GROUP BY 1, 2
"""
TERMINAL_IMBALANCE_SQL = TELEMETRY_SQL_CTES + """
SELECT a.file_id, a.column_name, a.energy AS energy_a, b.energy AS energy_b,
       CASE WHEN greatest(abs(a.energy), abs(b.energy)) > 0
            THEN abs(a.energy - b.energy) / greatest(abs(a.energy), abs(b.energy)) END AS imbalance
FROM energy a JOIN energy b ON b.file_id = a.file_id AND b.role = 'strings' AND b.column_name = a.column_name || '.1'
WHERE a.role = 'strings'
"""
STREAM_LOW_GENERATION_ALERTS_SQL = TELEMETRY_SQL_CTES + _MERGED_SQL + f"""
SELECT plant_id, role, column_name, sample_date, energy FROM daily
WHERE energy <= 0.1 AND (({_INVERTER_POWER})
   OR (role = 'strings' AND contains(column_name, 'MPPT') AND contains(column_name, 'Normalized DC')))
"""
PEER_UNDERPERFORMING_STRINGS_SQL = TELEMETRY_SQL_CTES + """
, m AS (SELECT file_id, column_name, split_part(column_name, ' -', 1) AS inverter, energy FROM energy
        WHERE role = 'strings' AND contains(column_name, 'MPPT') AND contains(column_name, 'Normalized DC')),
  peers AS (SELECT file_id, inverter, median(energy) AS peer_median FROM m GROUP BY file_id, inverter
            HAVING count(*) >= 3)
SELECT m.file_id, m.column_name, m.inverter, m.energy, p.peer_median,
       CASE WHEN p.peer_median > 0 THEN m.energy / p.peer_median END AS ratio,
       CASE WHEN p.peer_median > 0 THEN m.energy / p.peer_median < 0.5 END AS low
FROM m JOIN peers p ON p.file_id = m.file_id AND p.inverter = m.inverter
"""
INSPECTED_COMPONENT_ENERGY_SQL = TELEMETRY_SQL_CTES + _MERGED_SQL + f"""
, keys AS (
  SELECT DISTINCT w.plant_id, c.role, c.column_name, upper(CASE
      WHEN c.role = 'inverters' AND (contains(c.column_name, 'PowerActive')
           OR (contains(c.column_name, 'INVC_') AND contains(c.column_name, 'Active Power')))
        THEN split_part(c.canonical_name, ' -', 1)
      WHEN c.role = 'strings' AND contains(c.column_name, 'MPPT') AND contains(c.column_name, 'Normalized DC')
        THEN split_part(c.canonical_name, ' -', 1) || ' - ' || string_split(c.canonical_name, ' - ')[2]
      WHEN c.role = 'strings' AND starts_with(c.column_name, 'INVC_') AND contains(c.column_name, '_STR')
        THEN split_part(c.column_name, ' -', 1)
      WHEN c.role = 'trackers' AND starts_with(c.column_name, 'TK_') THEN split_part(c.canonical_name, ' -', 1)
    END) AS key
  FROM catalog c JOIN workbooks w ON w.file_id = c.file_id),
  matched AS (SELECT i.inspection_id, i.plant_id, i.inspected_at, k.role, k.column_name
              FROM inspections i JOIN keys k ON k.plant_id = i.plant_id AND k.key = upper(trim(i.component))),
  nch AS (SELECT inspection_id, count(DISTINCT (role, column_name)) AS n FROM matched GROUP BY inspection_id),
  before AS (SELECT m.inspection_id, count(DISTINCT d.sample_date) AS n_days, sum(d.energy) AS energy
             FROM matched m JOIN daily d ON d.plant_id = m.plant_id AND d.role = m.role AND d.column_name = m.column_name
             WHERE d.sample_date < CAST(m.inspected_at AS DATE) GROUP BY m.inspection_id)
SELECT i.inspection_id, i.plant_id, i.component, coalesce(n.n, 0) AS n_channels, coalesce(b.n_days, 0) AS n_days,
       CASE WHEN coalesce(b.n_days, 0) > 0 THEN b.energy END AS energy, i.fault
FROM inspections i LEFT JOIN nch n ON n.inspection_id = i.inspection_id
LEFT JOIN before b ON b.inspection_id = i.inspection_id
"""
