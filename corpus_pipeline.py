"""From raw documents to token files: filter, deduplicate, decontaminate, mix, tokenize.

Every stage takes ``(spark, docs, folder)``; its result is written as Parquet
and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunmeter.llm.columns import stored
from sunmeter.llm.decontamination import decontaminate
from sunmeter.llm.near_duplicates import drop_near_duplicates
from sunmeter.llm.quality_rules import keep_good
from sunmeter.llm.queries import tokenize
from sunmeter.llm.source_mixing import mix_sources
from sunmeter.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no more than a trace of the benchmark."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' places in the token files written for them."""
    return tokenize(spark, docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_free),
    ("source mixing", mixture),
    ("token files", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
