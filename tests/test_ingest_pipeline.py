"""Decoded workbooks feed the cleaning pipeline; stored readings are stable on re-runs."""

from __future__ import annotations

from pyspark.sql import functions as F
from sunmeter.operators import cleaning
from sunmeter.plans import ingest_queries as iq


def _checksum(df):
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def test_load_readings_rerun_gives_the_same_table(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    location = str(tmp_path / "load")
    first = _checksum(iq.load_readings(spark, folder, location=location))
    second = _checksum(iq.load_readings(spark, folder, location=location))
    assert first == second and first[0] > 0
