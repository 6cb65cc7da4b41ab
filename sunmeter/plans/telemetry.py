"""Shared inputs of the jobs: the tables of one folder and what derives from them.

Cleaning is done once per input and shared by every report, as a data team
stages a cleaned table and runs many reports on it.  The first job that needs
them writes these tables under the shared checkpoint folder:

* ``catalog`` - every header position with role and names (small);
* ``samples`` - every data row of a timed role sheet with its parsed time and
  its cells as numbers, by role and day, so a report on some days or one role
  reads only those folders and makes long readings of nothing else.  Each row
  tells which exports of its plant prevail over it, which merges them;
* ``counted`` - for fleet reports, the channels for which the rows count (small).

The tables are keyed by a fingerprint of the input files: later sessions read
what an earlier one stored, and changed inputs are cleaned again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunmeter.operators import catalog as cat
from sunmeter.operators import cleaning, kpis, merging
from sunmeter.session import checkpoint_root
from sunmeter.sources import store, tables

# Tables whose content the stored results depend on.
SOURCE_TABLES = ("sheet_rows", "role_aliases", "workbooks")
# Part of the stored tables' location; raise it when cleaning changes what they hold.
LAYOUT = 3
RANKED_SCHEMA = f"{cleaning.SAMPLES_SCHEMA}, plant_id bigint, received_at timestamp_ntz, layout bigint, newer array<bigint>"
_OPEN: dict[tuple, "Telemetry"] = {}


def input_fingerprint(spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES) -> str:
    """Digest of the paths, sizes and modification times of the input files.

    Computed as an order-independent aggregate on the executors (file count,
    total size, latest time and a sum of per-file hashes), so only one row
    reaches the Spark driver however many files a table has.
    """
    paths = [f"{folder.rstrip('/')}/{n}.parquet" for n in names]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "modificationTime", "length"))
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"),
                    F.max("modificationTime").alias("latest"),
                    F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")).alias("h")).first()
    return hashlib.sha256(f"{row['n']}|{row['size']}|{row['latest']}|{row['h']}".encode()).hexdigest()


def open_telemetry(spark: SparkSession, folder: str) -> "Telemetry":
    """The telemetry of ``folder``, cleaned at most once per input."""
    folder, state = folder.rstrip("/"), input_fingerprint(spark, folder)
    key = (spark.sparkContext.applicationId, folder, state)
    found = _OPEN.get(key)
    if found is None:
        found = _OPEN[key] = Telemetry(spark, folder, f"{checkpoint_root(spark)}/sunmeter/telemetry/{LAYOUT}-{state}")
    return found


class Telemetry:
    """Telemetry tables stored as Parquet in ``folder`` and their cleaned forms."""

    def __init__(self, spark: SparkSession, folder: str, location: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.location = location

    def _stored(self, name: str, make: Callable[[], DataFrame], schema: str | None = None,
                partition_by: Sequence[str] = ()) -> DataFrame:
        """The stored table ``name``, made first if no session has stored it yet."""
        location = f"{self.location}/{name}"
        try:
            return store.read_table(self.spark, location, schema)
        except FileNotFoundError:
            return store.write_table(make(), location, partition_by)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return tables.sheet_rows(self.spark, self.folder)

    @cached_property
    def role_aliases(self) -> DataFrame:
        return tables.role_aliases(self.spark, self.folder)

    @cached_property
    def workbooks(self) -> DataFrame:
        return tables.workbooks(self.spark, self.folder)

    @property  # nothing stored derives from this table and the two below, so they are read anew
    def plants(self) -> DataFrame:
        return tables.plants(self.spark, self.folder)

    @property
    def inspections(self) -> DataFrame:
        return tables.inspections(self.spark, self.folder)

    @property
    def landing_files(self) -> DataFrame:
        return tables.landing_files(self.spark, self.folder)

    @cached_property
    def catalog(self) -> DataFrame:
        """The stored channel catalog."""
        return self._stored("catalog", lambda: cat.channel_catalog(self.sheet_rows, self.role_aliases))

    @cached_property
    def ranked(self) -> DataFrame:
        """Every data row of a timed role sheet with its readings and the exports that prevail over it."""
        def rank() -> DataFrame:
            samples = cleaning.wide_samples(self.sheet_rows, self.catalog)
            return merging.rank_deliveries(merging.plant_samples(samples, self.catalog, self.workbooks))
        return self._stored("samples", rank, RANKED_SCHEMA, ["role", "sample_date"])

    @property
    def timed(self) -> DataFrame:
        """Every data row of a timed role sheet with raw and parsed time and its readings."""
        return self.ranked.drop("plant_id", "received_at", "layout", "newer")

    def samples(self, days: Iterable | None = cleaning.DEFAULT_DAYS) -> DataFrame:
        return cleaning.number_samples(cleaning.kept_times(self.timed, days))

    def readings(self, days: Iterable | None = cleaning.DEFAULT_DAYS, with_names: bool = False) -> DataFrame:
        return cleaning.unpivot_samples(cleaning.kept_times(self.timed, days), self.catalog if with_names else None)

    def energy(self, days: Iterable | None = cleaning.DEFAULT_DAYS,
               interval_minutes: float = cleaning.INTERVAL_MINUTES) -> DataFrame:
        return kpis.channel_energy(self.readings(days), self.catalog, interval_minutes)

    @property
    def deliveries(self) -> DataFrame:
        """First and last delivery of every reading of a plant."""
        return merging.deliveries(self.ranked, merging.different_layouts(self.catalog))

    @cached_property
    def merged(self) -> DataFrame:
        """One reading per plant, role, channel and time across exports."""
        counted = self._stored("counted", lambda: merging.counted_channels(self.ranked, merging.different_layouts(self.catalog)))
        return merging.merged_readings(self.ranked, counted)


# Reference SQL (DuckDB dialect) over the tables registered as views under their
# own names.  It restates the cleaning pipeline independently of the DataFrame
# code: channels are joined to rows instead of generated from an index array.
# Each query's reference SQL appends its final SELECT to these CTEs.
TELEMETRY_SQL_CTES = r"""
WITH
sheets AS (
  SELECT file_id, sheet_idx, min(sheet) AS sheet
  FROM sheet_rows WHERE sheet_idx IS NOT NULL GROUP BY file_id, sheet_idx
),
roles AS (
  SELECT file_id, role, sheet_idx, sheet FROM (
    SELECT s.file_id, a.role, s.sheet_idx, s.sheet,
           row_number() OVER (PARTITION BY s.file_id, a.role ORDER BY a.priority, s.sheet_idx DESC) AS rn
    FROM sheets s JOIN role_aliases a ON lower(s.sheet) = a.alias)
  WHERE rn = 1
),
hdr AS (
  SELECT h.file_id, h.sheet_idx, s.sheet, CAST(h.i - 1 AS INTEGER) AS col_idx, h.cells[h.i] AS header
  FROM (SELECT file_id, sheet_idx, cells, unnest(generate_series(1, len(cells))) AS i
        FROM sheet_rows WHERE row_idx = 0) h
  JOIN sheets s ON s.file_id = h.file_id AND s.sheet_idx = h.sheet_idx
),
named AS (
  SELECT *, coalesce(header, 'Unnamed: ' || CAST(col_idx AS VARCHAR)) AS nm FROM hdr
),
numbered AS (
  SELECT file_id, sheet_idx, sheet, col_idx, header,
         CASE WHEN rn = 1 THEN nm ELSE nm || '.' || CAST(rn - 1 AS VARCHAR) END AS column_name
  FROM (SELECT *, row_number() OVER (PARTITION BY file_id, sheet_idx, nm ORDER BY col_idx) AS rn FROM named)
),
termed AS (
  SELECT n.*,
         CASE WHEN EXISTS (SELECT 1 FROM numbered m WHERE m.file_id = n.file_id AND m.sheet_idx = n.sheet_idx
                                                   AND m.column_name = n.column_name || '.1') THEN 'A'
              WHEN ends_with(n.column_name, '.1') THEN 'B' END AS terminal
  FROM numbered n
),
based AS (
  SELECT *, CASE WHEN terminal = 'B' THEN left(column_name, length(column_name) - 2) ELSE column_name END AS base
  FROM termed
),
parted AS (
  SELECT *, string_split(base, ' - ') AS parts FROM based
),
canon AS (
  SELECT file_id, sheet_idx, sheet, col_idx, header, column_name, terminal,
    CASE WHEN len(parts) >= 2 AND contains(parts[2], 'MPPT') THEN
      array_to_string(list_concat(parts[1:1],
        [regexp_replace(regexp_replace(parts[2], 'MPPT(\d+)_ST[RG|](\d+)', 'MPPT0\1_STG0\2', 'g'),
                        'MPPT0*(\d\d+)_STG0*(\d\d+)', 'MPPT \1 STG \2', 'g')
         || coalesce(' ' || terminal, '')],
        parts[3:]), ' - ')
    ELSE base || coalesce(' ' || terminal, '') END AS canonical_name
  FROM parted
),
catalog AS (
  SELECT c.file_id, c.sheet_idx, c.sheet, r.role, c.col_idx, c.header, c.column_name, c.terminal,
         c.canonical_name, split_part(c.column_name, ' -', 1) AS component
  FROM canon c LEFT JOIN roles r ON r.file_id = c.file_id AND r.sheet_idx = c.sheet_idx
),
layout AS (
  SELECT * FROM (
    SELECT file_id, role, sheet_idx, min(sheet) AS sheet,
           min(col_idx) FILTER (WHERE header = 'sample_time') AS time_col, count(*) AS n_cols
    FROM catalog WHERE role IS NOT NULL GROUP BY file_id, role, sheet_idx)
  WHERE time_col IS NOT NULL
),
chans AS (
  SELECT c.*, l.time_col FROM catalog c JOIN layout l ON l.file_id = c.file_id AND l.sheet_idx = c.sheet_idx
  WHERE c.col_idx <> l.time_col
),
timed AS (
  SELECT s.file_id, l.role, s.sheet_idx, l.sheet, s.row_idx, s.cells, s.kinds, l.time_col,
         s.cells[l.time_col + 1] AS raw_time, coalesce(s.kinds[l.time_col + 1], 'blank') AS raw_kind
  FROM sheet_rows s JOIN layout l ON l.file_id = s.file_id AND l.sheet_idx = s.sheet_idx
  WHERE s.row_idx >= 1
),
parsed AS (
  SELECT *, CASE
      WHEN regexp_full_match(raw_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(raw_time, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(raw_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
        THEN try_strptime(raw_time, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(raw_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
        THEN try_strptime(raw_time, '%d/%m/%Y %H:%M')
    END AS sample_time
  FROM timed
),
kept_all AS (
  SELECT *, CAST(sample_time AS DATE) AS sample_date FROM parsed WHERE sample_time IS NOT NULL
),
kept AS (
  SELECT * FROM kept_all WHERE sample_date IN (DATE '2021-01-01', DATE '2021-01-02')
),
samples AS (
  SELECT file_id, role, row_idx, sample_time, sample_date,
         row_number() OVER (PARTITION BY file_id, role ORDER BY sample_time, row_idx) - 1 AS seq
  FROM kept
),
readings AS (
  SELECT k.file_id, k.role, k.row_idx, c.col_idx, k.sample_time, k.sample_date,
         CASE WHEN k.kinds[c.col_idx + 1] IN ('int', 'float') AND NOT isnan(TRY_CAST(k.cells[c.col_idx + 1] AS DOUBLE))
              THEN TRY_CAST(k.cells[c.col_idx + 1] AS DOUBLE) END AS value
  FROM kept k JOIN chans c ON c.file_id = k.file_id AND c.sheet_idx = k.sheet_idx
),
energy AS (
  SELECT c.file_id, c.role, c.col_idx, c.column_name, coalesce(sum(r.value), 0) * (5.0 / 60.0) AS energy
  FROM chans c LEFT JOIN readings r ON r.file_id = c.file_id AND r.role = c.role AND r.col_idx = c.col_idx
  GROUP BY c.file_id, c.role, c.col_idx, c.column_name
)
"""
