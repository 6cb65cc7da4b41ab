"""Stored tables: cleaned readings, the channel catalog, status, plant readings.

Tables are Parquet folders in a location the caller names (normally under
the cluster's ``spark.checkpoint.dir``).  Nothing stored is ever overwritten or
deleted: a table that is written again gets a new version beside the older
ones, and plant readings are only added to and merged when they are read.  A
job that stops half-way therefore leaves the last complete state readable.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunmeter.operators.joins import broadcast_if_small


def _folder(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    files, path = _folder(spark, location)
    return files.exists(path)


def read_if_exists(spark: SparkSession, location: str) -> DataFrame | None:
    """The table at ``location``, or None if there is no such folder.  One that
    can't be read raises, so that it is never taken for an empty table."""
    return spark.read.parquet(location) if exists(spark, location) else None


def children(spark: SparkSession, location: str) -> list[str]:
    """Names in the folder ``location``; none if there is no such folder."""
    files, path = _folder(spark, location)
    return [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []


def _versions(spark: SparkSession, location: str) -> list[tuple[int, str]]:
    """Number and folder name of every version, complete or not, oldest first."""
    named = [(re.fullmatch(r"v(\d+)(-\w+)?", name), name) for name in children(spark, location)]
    return sorted((int(match[1]), name) for match, name in named if match)


def write_table(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the newest version of the table; returns it read back.

    Versions have unique names, so two sessions that write at the same time
    don't disturb each other.
    """
    spark = df.sparkSession
    newest = max((number for number, _ in _versions(spark, location)), default=0)
    version = f"{location}/v{newest + 1}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(version)
    return spark.read.schema(df.schema).parquet(version).select(*df.columns)


def read_table(spark: SparkSession, location: str, schema: str | None = None) -> DataFrame:
    """The newest complete version of a table that ``write_table`` wrote.

    ``schema`` is needed for a partitioned table that may be empty.
    """
    complete = [name for _, name in _versions(spark, location) if exists(spark, f"{location}/{name}/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no complete table at {location}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{location}/{complete[-1]}")


def by_role_and_day(samples: DataFrame) -> DataFrame:
    """Rows brought together by role and day before a partitioned write.

    Without it every task would write a small file for each role and day that it
    holds.  Adaptive execution splits a role and day that is too large for one task.
    """
    return samples.hint("rebalance", F.col("role"), F.col("sample_date"))


def write_readings(readings: DataFrame, location: str) -> DataFrame:
    """Write long readings partitioned by role and sample_date, as a new version.

    There is no shuffle before the write: each task writes its own files into
    the folders of the days it holds, so one busy day is spread over as many
    tasks as hold it instead of landing in a single task.
    """
    return write_table(readings, location, ["role", "sample_date"])


def add_exports(candidates: DataFrame, exports: DataFrame, location: str) -> DataFrame:
    """Store the readings of exports that aren't stored yet; returns all stored ones, not merged.

    ``exports`` has one row per export with its file_id.  Their rows are listed
    under ``<location>/exports`` after their readings are written, so an
    interrupted run is made up for by the next one (readings written twice merge
    into one), and a run without new exports writes nothing.
    """
    spark, readings = exports.sparkSession, candidates.withColumn("sample_date", F.to_date("sample_time"))
    known = read_if_exists(spark, f"{location}/exports")
    if known is not None:
        exports = exports.join(known.select("file_id"), "file_id", "left_anti")
    if not exports.isEmpty():
        (readings.join(broadcast_if_small(exports.select("file_id"), row_bytes=16), "file_id", "left_semi")
         .write.mode("append").partitionBy("sample_date").parquet(f"{location}/readings"))
        exports.write.mode("append").parquet(f"{location}/exports")
    if not exists(spark, f"{location}/readings"):
        return readings.where(F.lit(False))
    return spark.read.schema(readings.schema).parquet(f"{location}/readings")  # there may be no file to take it from
