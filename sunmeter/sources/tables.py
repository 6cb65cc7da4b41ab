"""Loading the telemetry tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TELEMETRY_TABLES = ("plants", "workbooks", "sheet_rows", "landing_files", "role_aliases", "inspections")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def role_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "role_aliases")


def workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbooks")


def plants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "plants")


def inspections(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "inspections")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_files")
