"""Jobs over workbook structure: sheets, roles, headers and the channel catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunmeter.functions.headers import DEFAULT_UNITS
from sunmeter.operators import catalog as cat
from sunmeter.operators import profiling as prof
from sunmeter.operators import selection as sel
from sunmeter.plans.telemetry import TELEMETRY_SQL_CTES, open_telemetry


def list_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every sheet of every decoded workbook, in workbook order."""
    return cat.list_sheets(open_telemetry(spark, folder).sheet_rows)


def resolve_sheet_roles(spark: SparkSession, folder: str) -> DataFrame:
    """The sheet chosen for each role of each workbook."""
    t = open_telemetry(spark, folder)
    return cat.resolve_sheet_roles(cat.list_sheets(t.sheet_rows), t.role_aliases)


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook and role: ok, unreadable, missing_sheet, empty or no_time_column."""
    t = open_telemetry(spark, folder)
    return cat.ingest_status(t.sheet_rows, t.role_aliases)


def number_duplicate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header positions with repeats numbered '.1', '.2', ..."""
    t = open_telemetry(spark, folder)
    return (cat.number_duplicate_headers(cat.header_cells(t.sheet_rows))
            .select("file_id", "sheet_idx", "col_idx", "header", "column_name"))


def label_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """A/B terminal letters of duplicated channels."""
    t = open_telemetry(spark, folder)
    return (cat.label_terminals(cat.number_duplicate_headers(cat.header_cells(t.sheet_rows)))
            .select("file_id", "sheet_idx", "col_idx", "column_name", "terminal"))


def canonical_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired name of every header position."""
    t = open_telemetry(spark, folder)
    labelled = cat.label_terminals(cat.number_duplicate_headers(cat.header_cells(t.sheet_rows)))
    return cat.canonical_headers(labelled).select("file_id", "sheet_idx", "col_idx", "column_name",
                                                  "canonical_name")


def channel_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every header position with role, numbered name, terminal, repaired name, component."""
    return open_telemetry(spark, folder).catalog


def component_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment identifier of every channel: its name before the first ' -'."""
    return sel.component_ids(open_telemetry(spark, folder).catalog)


def mppt_labels(spark: SparkSession, folder: str) -> DataFrame:
    """MPPT and string label, with terminal letter, of every repaired strings-sheet name."""
    return sel.mppt_labels(open_telemetry(spark, folder).catalog)


def string_labels(spark: SparkSession, folder: str) -> DataFrame:
    """String number of every current channel named '..._STR_<n> - ...'."""
    return sel.string_labels(open_telemetry(spark, folder).catalog)


def header_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Column names of each workbook's inverters sheet in column order, time column included."""
    return sel.header_listing(open_telemetry(spark, folder).catalog)


def search_channels(spark: SparkSession, folder: str, text: str = "mppt", role: str = "strings") -> DataFrame:
    """Channels of one role whose name contains a text, ignoring case."""
    return sel.search_channels(open_telemetry(spark, folder).catalog, text, role)


def select_fleet_mppt(spark: SparkSession, folder: str) -> DataFrame:
    """Every MPPT normalized-power channel of every strings sheet."""
    return sel.select_fleet_mppt(open_telemetry(spark, folder).catalog)


def select_inverter_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Inverter channels classed as power, temperature or voltage by name."""
    return sel.select_inverter_metrics(open_telemetry(spark, folder).catalog)


def select_summary_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channels the summary report uses: inverter active power, strings, trackers."""
    return sel.select_summary_channels(open_telemetry(spark, folder).catalog)


def select_unit_mppt(spark: SparkSession, folder: str, units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """MPPT normalized-power channels of each selected inverter unit."""
    return sel.select_unit_mppt(open_telemetry(spark, folder).catalog, units)


def select_unit_trackers(spark: SparkSession, folder: str, units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """Tracker channels of each selected unit (prefix 'TK_<unit>')."""
    return sel.select_unit_trackers(open_telemetry(spark, folder).catalog, units)


def select_unit_currents(spark: SparkSession, folder: str, units: Sequence[str] = DEFAULT_UNITS) -> DataFrame:
    """String current channels of each selected unit (prefix 'INVC_<unit>_STR')."""
    return sel.select_unit_currents(open_telemetry(spark, folder).catalog, units)


def duplicate_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicated headers of every sheet, by their numbered '.1'/'.2' names."""
    return prof.duplicate_header_audit(open_telemetry(spark, folder).sheet_rows)


def profile_types(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Inferred type of every column from the first rows of its sheet."""
    return prof.profile_types(open_telemetry(spark, folder).sheet_rows, n)


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """First raw data rows of every sheet."""
    return prof.preview_rows(open_telemetry(spark, folder).sheet_rows, n)


def preview_records(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """First data rows of every sheet as name-to-value records."""
    return prof.preview_records(open_telemetry(spark, folder).sheet_rows, n)


def workbook_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook sheet: status, numbered column names, types and first records."""
    return prof.workbook_profile(open_telemetry(spark, folder).sheet_rows)


# Reference SQL (DuckDB) over the shared cleaning CTEs, one per query above.
LIST_SHEETS_SQL = TELEMETRY_SQL_CTES + "SELECT file_id, sheet_idx, sheet FROM sheets"
RESOLVE_SHEET_ROLES_SQL = TELEMETRY_SQL_CTES + "SELECT file_id, role, sheet_idx, sheet FROM roles"
NUMBER_DUPLICATE_HEADERS_SQL = TELEMETRY_SQL_CTES + (
    "SELECT file_id, sheet_idx, col_idx, header, column_name FROM numbered")
LABEL_TERMINALS_SQL = TELEMETRY_SQL_CTES + "SELECT file_id, sheet_idx, col_idx, column_name, terminal FROM termed"
CANONICAL_HEADERS_SQL = TELEMETRY_SQL_CTES + (
    "SELECT file_id, sheet_idx, col_idx, column_name, canonical_name FROM canon")
CHANNEL_CATALOG_SQL = TELEMETRY_SQL_CTES + (
    "SELECT file_id, sheet_idx, sheet, role, col_idx, header, column_name, terminal, canonical_name, component "
    "FROM catalog")
COMPONENT_IDS_SQL = TELEMETRY_SQL_CTES + "SELECT file_id, sheet_idx, col_idx, column_name, component FROM catalog"
MPPT_LABELS_SQL = TELEMETRY_SQL_CTES + (
    "SELECT file_id, col_idx, canonical_name, string_split(canonical_name, ' - ')[2] AS label "
    "FROM catalog WHERE role = 'strings'")
STRING_LABELS_SQL = TELEMETRY_SQL_CTES + (
    "SELECT file_id, col_idx, column_name, "
    "split_part(substr(column_name, strpos(column_name, '_STR_') + 5), ' -', 1) AS label "
    "FROM catalog WHERE role = 'strings' AND contains(column_name, '_STR_')")
HEADER_LISTING_SQL = TELEMETRY_SQL_CTES + "SELECT file_id, col_idx, column_name FROM catalog WHERE role = 'inverters'"
SEARCH_CHANNELS_SQL = TELEMETRY_SQL_CTES + (
    "SELECT file_id, col_idx, column_name FROM catalog WHERE role = 'strings' AND contains(lower(column_name), 'mppt')")
SELECT_FLEET_MPPT_SQL = TELEMETRY_SQL_CTES + (
    "SELECT file_id, col_idx, column_name FROM catalog WHERE role = 'strings' "
    "AND contains(column_name, 'MPPT') AND contains(column_name, 'Normalized DC')")
SELECT_INVERTER_METRICS_SQL = TELEMETRY_SQL_CTES + """
SELECT file_id, col_idx, canonical_name, 'power' AS metric FROM catalog
WHERE role = 'inverters' AND contains(canonical_name, 'PowerActive')
UNION ALL SELECT file_id, col_idx, canonical_name, 'temperature' FROM catalog
WHERE role = 'inverters' AND contains(canonical_name, 'Temperature')
UNION ALL SELECT file_id, col_idx, canonical_name, 'voltage' FROM catalog
WHERE role = 'inverters' AND contains(canonical_name, 'Voltage')
"""
SELECT_SUMMARY_CHANNELS_SQL = TELEMETRY_SQL_CTES + """
SELECT file_id, role, col_idx, column_name FROM catalog
WHERE (role = 'inverters' AND contains(column_name, 'INVC_') AND contains(column_name, 'Active Power'))
   OR (role = 'strings' AND contains(column_name, 'STR_'))
   OR (role = 'trackers' AND starts_with(column_name, 'TK_'))
"""
SELECT_UNIT_MPPT_SQL = TELEMETRY_SQL_CTES + """
SELECT c.file_id, u.unit, c.col_idx, c.canonical_name
FROM catalog c, (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS unit FROM range(1, 10) r(i)) u
WHERE c.role = 'strings' AND starts_with(c.canonical_name, 'INV' || u.unit || ' - MPPT')
  AND contains(c.canonical_name, 'Normalized DC')
"""
SELECT_UNIT_TRACKERS_SQL = TELEMETRY_SQL_CTES + """
SELECT c.file_id, u.unit, c.col_idx, c.canonical_name
FROM catalog c, (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS unit FROM range(1, 10) r(i)) u
WHERE c.role = 'trackers' AND starts_with(c.canonical_name, 'TK_' || u.unit)
"""
DUPLICATE_HEADER_AUDIT_SQL = TELEMETRY_SQL_CTES + (
    "SELECT file_id, sheet, col_idx, column_name FROM numbered "
    "WHERE ends_with(column_name, '.1') OR ends_with(column_name, '.2')")
PREVIEW_ROWS_SQL = (
    "SELECT file_id, sheet, sheet_idx, row_idx, cells FROM sheet_rows WHERE row_idx BETWEEN 1 AND 5")
INGEST_STATUS_SQL = TELEMETRY_SQL_CTES + """
, files AS (SELECT DISTINCT file_id FROM sheet_rows),
  file_err AS (SELECT DISTINCT file_id FROM sheet_rows WHERE sheet_idx IS NULL AND error IS NOT NULL),
  sheet_err AS (SELECT DISTINCT file_id, sheet_idx FROM sheet_rows WHERE sheet_idx IS NOT NULL AND error IS NOT NULL),
  sheet_data AS (SELECT DISTINCT file_id, sheet_idx FROM sheet_rows WHERE row_idx >= 1),
  sheet_time AS (SELECT DISTINCT file_id, sheet_idx FROM hdr WHERE header = 'sample_time')
SELECT f.file_id, rl.role,
  CASE WHEN fe.file_id IS NOT NULL OR se.file_id IS NOT NULL THEN 'unreadable'
       WHEN r.sheet_idx IS NULL THEN 'missing_sheet'
       WHEN sd.file_id IS NULL THEN 'empty'
       WHEN st.file_id IS NULL THEN 'no_time_column'
       ELSE 'ok' END AS status
FROM files f CROSS JOIN (VALUES ('inverters'), ('strings'), ('trackers')) rl(role)
LEFT JOIN file_err fe ON fe.file_id = f.file_id
LEFT JOIN roles r ON r.file_id = f.file_id AND r.role = rl.role
LEFT JOIN sheet_err se ON se.file_id = f.file_id AND se.sheet_idx = r.sheet_idx
LEFT JOIN sheet_data sd ON sd.file_id = f.file_id AND sd.sheet_idx = r.sheet_idx
LEFT JOIN sheet_time st ON st.file_id = f.file_id AND st.sheet_idx = r.sheet_idx
"""
PROFILE_TYPES_SQL = TELEMETRY_SQL_CTES + """
, first_rows AS (SELECT file_id, sheet_idx, row_idx, kinds FROM sheet_rows WHERE row_idx BETWEEN 1 AND 5),
  k AS (SELECT n.file_id, n.sheet, n.sheet_idx, n.col_idx, n.column_name, f.row_idx,
               CASE WHEN f.row_idx IS NOT NULL THEN coalesce(f.kinds[n.col_idx + 1], 'blank') END AS kind
        FROM numbered n LEFT JOIN first_rows f ON f.file_id = n.file_id AND f.sheet_idx = n.sheet_idx)
SELECT file_id, sheet, col_idx, column_name,
  CASE WHEN count(row_idx) > 0 AND bool_and(kind = 'int') THEN 'int64'
       WHEN coalesce(bool_and(kind IN ('int', 'float', 'blank')), true)
            AND (count(row_idx) = 0 OR bool_or(kind IN ('float', 'blank'))) THEN 'float64'
       WHEN coalesce(bool_and(kind IN ('datetime', 'blank')), true) AND coalesce(bool_or(kind = 'datetime'), false)
            THEN 'datetime64[ns]'
       WHEN count(row_idx) > 0 AND bool_and(kind = 'bool') THEN 'bool'
       ELSE 'object' END AS dtype
FROM k GROUP BY file_id, sheet, sheet_idx, col_idx, column_name
"""
