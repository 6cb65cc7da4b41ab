"""Stored tables: missing and unreadable ones, and reruns for other days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sunmeter.operators.fleet import connected_components
from sunmeter.session import checkpoint_root
from sunmeter.sources import store


def test_only_a_missing_folder_counts_as_no_table(spark, tmp_path):
    assert store.read_if_exists(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    with pytest.raises(AnalysisException):
        store.read_if_exists(spark, str(tmp_path / "broken"))


def test_rewritten_readings_keep_no_older_days(spark, tmp_path):
    row = spark.createDataFrame([("strings", dt.date(2021, 1, 1), 1.0)], "role string, sample_date date, value double")
    store.write_readings(row, str(tmp_path / "readings"))
    later = row.withColumn("sample_date", F.lit(dt.date(2021, 1, 3)))
    days = store.write_readings(later, str(tmp_path / "readings")).select("sample_date").collect()
    assert [r.sample_date for r in days] == [dt.date(2021, 1, 3)]


def test_an_incomplete_version_leaves_the_last_one_readable(spark, tmp_path):
    location = str(tmp_path / "table")
    store.write_table(spark.range(3), location)
    (tmp_path / "table" / "v2").mkdir()  # what a job leaves that stopped before its first file
    assert store.read_table(spark, location).count() == 3
    store.write_table(spark.range(5), location)
    assert store.read_table(spark, location).count() == 5


def test_a_long_chain_is_one_component(spark):
    checkpoint_root(spark)
    edges = spark.range(200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(edges).collect()
    assert len(found) == 201 and {r.component for r in found} == {0}
