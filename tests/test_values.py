"""Cell values of whole rows (cells invented for the test)."""

from __future__ import annotations

from pyspark.sql import functions as F

from sunmeter.functions.values import row_values


def test_rows_shorter_or_longer_than_their_header(spark):
    rows = spark.createDataFrame([(["1", "2", "NaN", "x"], ["int", "int", "float", "int"]), (["1", "2", "3"], ["int", "text"]), (None, None)],
                                 "cells array<string>, kinds array<string>")
    values = rows.select(row_values(F.col("cells"), F.col("kinds"), F.lit(4), F.lit(0)).alias("v")).collect()
    assert [r.v for r in values] == [[None, 2.0, None, None], [None] * 4, [None] * 4]
