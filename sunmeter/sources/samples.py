"""Store of the cleaned samples of all exports, by role and day, for any later report.

Every run that adds exports writes a folder of its own in three tables under
the store's location: ``catalog`` (header positions), ``samples`` (one row per
kept sample) and ``exports``.  The last one completes the run, so nothing that
an interrupted run left is ever read, and the next run makes up for it.  A run
named ``<last>-<first>`` holds what the runs from ``first`` to ``last`` added.
Merging small files writes such a run; the files it replaces stay until the
store's owner deletes them.  One job at a time may write to a store.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunmeter.operators import catalog as cat
from sunmeter.operators import cleaning
from sunmeter.operators.joins import broadcast_if_small
from sunmeter.sources import store

EXPORTS_SCHEMA = "file_id bigint"


def _runs(spark: SparkSession, location: str) -> list[tuple[int, int]]:
    """The complete runs that hold the store's rows, newest first, as (last, first)."""
    names = [name for name in store.children(spark, f"{location}/exports")
             if store.exists(spark, f"{location}/exports/{name}/_SUCCESS")]
    live, covered = [], None
    for last, first in sorted((tuple(int(n) for n in name.split("-")) for name in names), key=lambda r: (-r[0], r[1])):
        if covered is None or last < covered:
            live.append((last, first))
            covered = first
    return live


def _read(spark: SparkSession, location: str, table: str, schema: str, runs: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(f"{location}/{table}/{last}-{first}")
             for last, first in (_runs(spark, location) if runs is None else runs)]
    found = parts[0] if parts else spark.createDataFrame([], schema)
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def _write_samples(samples: DataFrame, location: str, run: str) -> None:
    store.by_role_and_day(samples).write.partitionBy("role", "sample_date").parquet(f"{location}/samples/{run}")


def _next_run(spark: SparkSession, location: str) -> int:
    """A number that no run has, whether complete or interrupted."""
    used = [name for table in ("catalog", "samples", "exports") for name in store.children(spark, f"{location}/{table}")]
    return max((int(name.split("-")[0]) for name in used), default=0) + 1


def rows_of_exports(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """The sheet rows of the listed files, found without shuffling any cell text."""
    return sheet_rows.join(broadcast_if_small(files, row_bytes=16), "file_id", "left_semi")


def add_exports(sheet_rows: DataFrame, role_aliases: DataFrame, location: str) -> None:
    """Clean and store the exports of ``sheet_rows`` that the store doesn't hold yet.

    Unreadable files and sheets, and roles without a sheet, add no samples but
    count as stored.  Without new exports nothing is written.
    """
    spark = sheet_rows.sparkSession
    files = sheet_rows.where("file_id IS NOT NULL").select("file_id").distinct()
    files = files.join(_read(spark, location, "exports", EXPORTS_SCHEMA), "file_id", "left_anti")
    if files.isEmpty():
        return
    number = _next_run(spark, location)
    run = f"{number}-{number}"
    rows = rows_of_exports(sheet_rows, files)
    cat.channel_catalog(rows, role_aliases).write.parquet(f"{location}/catalog/{run}")
    catalog = spark.read.parquet(f"{location}/catalog/{run}")
    _write_samples(cleaning.wide_samples(rows, catalog).where("sample_time IS NOT NULL"), location, run)
    files.write.parquet(f"{location}/exports/{run}")


def merge_files(spark: SparkSession, location: str, least_runs: int = 8) -> None:
    """Write the samples of the newest runs together once there are ``least_runs``.

    Runs merged before are left alone, so each sample is rewritten once.
    """
    small = []
    for last, first in _runs(spark, location):
        if last != first:
            break
        small.append((last, first))
    if len(small) < max(least_runs, 2):
        return
    run = f"{small[0][0]}-{small[-1][1]}"
    if any(run in store.children(spark, f"{location}/{table}") for table in ("catalog", "samples", "exports")):
        return  # an interrupted merge left this run; the next export starts another one
    catalog_schema = spark.read.parquet(f"{location}/catalog/{small[0][0]}-{small[0][1]}").schema
    _read(spark, location, "catalog", catalog_schema, small).write.parquet(f"{location}/catalog/{run}")
    _write_samples(_read(spark, location, "samples", cleaning.SAMPLES_SCHEMA, small), location, run)
    _read(spark, location, "exports", EXPORTS_SCHEMA, small).coalesce(1).write.parquet(f"{location}/exports/{run}")


def read_samples(spark: SparkSession, location: str, days: Iterable | None = None) -> DataFrame:
    """Stored samples of the chosen days (all when None); other days' files aren't read.

    Columns as in ``cleaning.SAMPLES_SCHEMA``; ``cleaning.unpivot_samples`` turns them into readings.
    """
    return cleaning.kept_times(_read(spark, location, "samples", cleaning.SAMPLES_SCHEMA), days)
