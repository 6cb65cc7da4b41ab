"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunmeter.session import fresh_location

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaced_words(text: Column) -> Column:
    """The text's words (runs without ASCII white space) joined by single spaces."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def spaced_tokens(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters,
    joined by single spaces.  Only A-Z are lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER, ASCII_LOWER)
    return F.trim(F.regexp_replace(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def split_spaced(spaced: Column) -> Column:
    """The array of words of a string built by one of the functions above."""
    return F.array_remove(F.split(spaced, " "), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps then neither recompute it nor depend on the executor that
    computed it.
    """
    spark = df.sparkSession
    location = fresh_location(spark, name)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
