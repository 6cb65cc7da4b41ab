"""The text operators applied to whole tables of a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunmeter.llm import (decontamination, language_id, license_scan, near_duplicates, personal_data, quality_rules,
                           repeated_passages, sequence_model, similar_lines, source_mixing, token_alignment, token_files)
from sunmeter.session import fresh_location
from sunmeter.sources.tables import read_table

TOKENIZER, END_ID = "word_bpe_49k.json", 2
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality_rules.ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc.doc_id", *quality_rules.MEASUREMENTS, (~quality_rules.passes("base")).alias("base_failed"),
                       quality_rules.passes("v1").alias("kept"), "failed")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, named by its smallest id."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    rows = decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                       decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, and its source's target."""
    sizes = source_mixing.sized(read_table(spark, folder, "documents"))
    drawn = source_mixing.count_copies(sizes, source_mixing.mixing_plan(sizes))
    return drawn.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def tokenized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in token files written for it."""
    return tokenize(spark, read_table(spark, folder, "documents"))


def tokenize(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write documents as token files, with the tokenizer that TOKENIZER_DIR
    holds, and list them as read back."""
    location = fresh_location(spark, "tokens")
    token_files.write_token_files(docs, location, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return token_files.read_token_files(spark, location)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.  A quarter of the documents, by
    checksum of their id, is held out from training to measure accuracy on."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents")
    net = language_id.learn(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return language_id.predict_languages(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers and secrets in every document."""
    return personal_data.scan_personal_data(read_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages that an earlier one has."""
    return repeated_passages.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of every document's lines, alike up to two edits, and its text
    without the lines that repeat an earlier one."""
    return similar_lines.repeated_lines(read_table(spark, folder, "documents"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers in TOKENIZER_DIR line up in every document."""
    from sentencepiece import SentencePieceProcessor
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"), first, second)
    return token_alignment.rate_links(aligned, SentencePieceProcessor(model_file=second).vocab_size())


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of the others.  A
    seventh of the documents, by checksum of their id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, folder, "documents")
    return sequence_model.score_texts(docs, sequence_model.learn(docs.where(~held_out))).withColumn("held_out", held_out)
