"""Continuous decoding of landed workbook files, each exactly once.

The file stream source records which input files it has handed out in the
query checkpoint, so a restarted query resumes after the last committed
micro-batch.  Each run of a micro-batch writes its decoded rows to a folder of
its own and then lists its files; rows count only once their files are listed,
so a run that stopped half-way leaves nothing visible.  A file whose path and
content are already listed is skipped, so repeated batches and re-landed copies
add nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunmeter.session import checkpoint_root
from sunmeter.sources.store import read_if_exists
from sunmeter.sources.workbooks import decode_workbooks

DECODED_COLUMNS = ["path", "sheet", "sheet_idx", "row_idx", "cells", "kinds", "error"]


def landed_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Raw workbook files arriving under ``landing_dir`` (any depth)."""
    return (spark.readStream.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", "36500d")  # late files must still be picked up
            .load(landing_dir)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


def _decode_batch(table: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select("path", "content", F.sha2("content", 256).alias("digest")).dropDuplicates(["path", "digest"])
        done = read_if_exists(spark, f"{table}/files")
        if done is not None:
            files = files.join(done, ["path", "digest"], "left_anti")
        files = files.checkpoint()
        run_id = f"run-{uuid.uuid4().hex}"
        decode_workbooks(files).write.parquet(f"{table}/rows/run_id={run_id}")
        # One short file, so that the batch's files are listed all together or not at all.
        (files.select("path", "digest", F.lit(run_id).alias("run_id")).coalesce(1)
         .write.mode("append").parquet(f"{table}/files"))
    return run


def start_incremental_ingest(files: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start decoding a stream of (path, content) rows into ``table``.

    ``table`` holds ``rows`` (decoded sheet rows, one folder per run) and
    ``files`` (path, content digest and run of decoded files).
    """
    checkpoint_root(files.sparkSession)
    writer = (files.writeStream.foreachBatch(_decode_batch(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def decoded_table(spark: SparkSession, table: str) -> DataFrame:
    """The decoded rows written so far, each once, without batch bookkeeping."""
    runs = spark.read.parquet(f"{table}/files").select("run_id").distinct()
    return spark.read.parquet(f"{table}/rows").join(runs, "run_id", "left_semi").select(*DECODED_COLUMNS)
