"""Token ids in flat binary files that training jobs can memory-map.

A written corpus is a folder with, for every shard ``00000``, ``00001``, ...:

* ``<shard>.tokens``: the ids of its documents one after another, as
  little-endian unsigned integers (16 bits if every id fits, else 32);
* ``<shard>.offsets``: little-endian unsigned 64-bit integers, the position in
  the shard where each document starts, and finally the shard's length;
* ``<shard>.documents``: the documents' ids as little-endian signed 64-bit
  integers (the smallest value stands for null);

and a Parquet table ``shards`` with each shard's length and ``base``, the
number of ids in all shards before it.  ``base`` plus offset is a document's
position in the corpus.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NO_ID = -(1 << 63)
CACHED_WORDS = 1_000_000  # words whose ids a task remembers at a time


class WordEncoder(dict):
    """Token ids of texts; remembers those of the words it has met.

    Valid for tokenizers that lower-case, drop white space, split letters from
    other characters and never join text across white space: the ids of a text
    are then those of its words in turn.  Words map to their ids as bytes.
    """

    LETTERS = re.compile(r"([^\W\d_]+)([.,!?;:]*)")

    def __init__(self, tokenizer_file: str, dtype: str):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = dtype

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        parts = self.LETTERS.fullmatch(word)
        if parts and parts[2] and self._stays_letters(parts[1]):
            ids = self[parts[1]] + self[parts[2]]
        elif parts and word != word.lower() and word.isascii():
            ids = self[word.lower()]
        elif parts and word.isascii():
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(word)], self.dtype).tobytes()
        else:
            ids = self._plain(word)
        self[word] = ids
        return ids

    def _stays_letters(self, word: str) -> bool:
        """Whether normalising leaves only letters; some become a letter and a
        mark, which goes together with punctuation after it."""
        normalizer = self.tokenizer.normalizer
        return word.isascii() or normalizer is None or normalizer.normalize_str(word).isalpha()

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str) -> bytes:
        # str.split() also splits at these four, which tokenizers keep.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._plain(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str, dtype: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(tokenizer_file, dtype)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder else fs.FileSystem.from_uri(
        "file://" + os.path.abspath(folder.removeprefix("file:")))


def _write(folder: str, name: str, pieces: list) -> None:
    """Write a file under another name first, so that a task that is lost or
    run twice never leaves half a file."""
    store, root = _open(folder)
    draft = f"{root}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for piece in pieces:
            out.write(piece)
    store.move(draft, f"{root}/{name}")


def _read(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file's numbers, memory-mapped where the folder is a mounted one."""
    store, root = _open(folder)
    path = f"{root}/{name}"
    if store.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read(), dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null text counts as empty and null
    ids come first.  Rows with the same ``doc_id`` are ordered by text.  One
    task writes one shard, streaming through its documents; ``tokenizer_file``
    must be readable on every executor.
    """
    from tokenizers import Tokenizer
    spark = docs.sparkSession
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    n_ids = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    dtype = "<u2" if n_ids <= 1 << 16 else "<u4"
    order = ["doc_id", F.xxhash64("text"), "text"]
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(*order[:2]).sortWithinPartitions(*order))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file, dtype)
        end = np.array([end_id], dtype).tobytes()
        tokens, lengths, ids = [], [0], []
        for batch in batches:
            for text in batch.column(1).to_pylist():
                tokens.append(encoder.encode(text) + end)
                lengths.append(len(tokens[-1]) // len(end))
            ids.append(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
        if len(lengths) > 1:
            shard = TaskContext.get().partitionId()
            offsets = np.cumsum(lengths, dtype="<u8")
            _write(folder, f"{shard:05d}.tokens", tokens)
            _write(folder, f"{shard:05d}.offsets", [offsets.tobytes()])
            _write(folder, f"{shard:05d}.documents", ids)
            yield pa.RecordBatch.from_pydict(
                {"shard": [shard], "n_documents": [len(offsets) - 1], "n_tokens": [int(offsets[-1])], "dtype": [dtype]})

    shards = ordered.mapInArrow(encode_shard, "shard long, n_documents long, n_tokens long, dtype string")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    lengths_file = f"{folder}/lengths"
    shards.write.parquet(lengths_file)
    (spark.read.parquet(lengths_file).withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
     .write.parquet(f"{folder}/shards"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a written corpus, read back from its files.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with
    the end id), ids_crc32 (checksum of its ids as little-endian unsigned
    32-bit integers).
    """
    shards = spark.read.parquet(f"{folder}/shards")

    def read_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{row['shard']:05d}"
                tokens = _read(folder, f"{name}.tokens", row["dtype"])
                offsets = _read(folder, f"{name}.offsets", "<u8").astype(np.int64)
                ids = _read(folder, f"{name}.documents", "<i8")
                crc = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(offsets[:-1] + row["base"]),
                     pa.array(np.diff(offsets)), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    n_tasks = max(1, min(shards.count(), 10 * spark.sparkContext.defaultParallelism))
    return (shards.repartition(n_tasks, "shard")
            .mapInArrow(read_shard, "doc_id long, start long, n_tokens long, ids_crc32 long"))
