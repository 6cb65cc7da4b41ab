"""Removing passages that already stand in an earlier document.

Every byte covered by a run of ``SPAN`` bytes that also starts in a document
with a smaller id is removed.  Equal runs are found by sorting the suffixes of
many pieces of text together, column by column: each round puts the next symbols
in front of every suffix, and a stable sort by them gives the new order.  Only
suffixes that begin with a whole run are sorted, and only as deep as a run.

To spread the work, each run is assigned to its smallest hash among its
``GRAM``-byte substrings, so equal runs share that key wherever they stand.
Only keys seen in several documents are followed up.  Equal pieces are merged
before they move, so a passage that many documents have is sorted once, and each
key's different pieces are sorted together.  What is found is joined back to the
documents by piece; hot pieces are spread over ``SALTS`` tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunmeter.llm.columns import stored

SPAN = 50
GRAM = 20
PIECE_RUNS = 64  # runs in a piece at most
SORT_BYTES = 4 << 20  # text sorted at a time, unless one key has more
HOT = 10000  # documents' pieces from which an equal piece or key is spread
SALTS = 64
MIX = np.uint64(0x9E3779B97F4A7C15)


def run_keys(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a text's runs into pieces: first run, last run and key of each."""
    if len(text) < SPAN:
        none = np.empty(0, np.int64)
        return none, none, none
    one = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    two = one[:-1] * MIX + one[1:]
    four = (two[:-2] ^ (two[:-2] >> np.uint64(31))) * MIX + two[2:]
    eight = (four[:-4] ^ (four[:-4] >> np.uint64(31))) * MIX + four[4:]
    sixteen = (eight[:-8] ^ (eight[:-8] >> np.uint64(31))) * MIX + eight[8:]
    low = (sixteen[:len(one) - GRAM + 1] ^ (sixteen[:len(one) - GRAM + 1] >> np.uint64(31))) * MIX + four[16:]
    low = (low ^ (low >> np.uint64(29))) * MIX
    width = 1
    while width < SPAN - GRAM + 1:
        step = min(width, SPAN - GRAM + 1 - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    ends = np.append(starts[1:], len(low)) - 1
    if (ends - starts).max() >= PIECE_RUNS:
        parts = (ends - starts) // PIECE_RUNS + 1
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + within * PIECE_RUNS
        ends = np.minimum(starts + PIECE_RUNS - 1, np.repeat(ends, parts))
    return starts, ends, low[starts].view(np.int64)


def sort_suffixes(texts: np.ndarray, begins: np.ndarray, lengths: np.ndarray, least: int = 0,
                  depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The pieces' suffixes of at least ``least`` symbols in order of their first
    ``depth`` symbols (all if None), as (piece, length of the suffix).

    ``texts`` holds the pieces, which are UTF-8, back to back.  Each round puts the
    next two symbols in front of what is sorted so far and sorts stably by them.
    An end comes before every symbol.
    """
    n, depth = len(begins), int(lengths.max(initial=0)) if depth is None else depth
    of = np.repeat(np.arange(n, dtype=np.int32), lengths)
    spaced = np.zeros(len(texts) + n + depth + 2, np.uint8)
    spaced[np.arange(len(texts)) + of] = texts + np.uint8(1)  # UTF-8 has no byte 255
    pairs = spaced[:-1].astype(np.uint16) << np.uint16(8) | spaced[1:]
    counts = np.maximum(lengths - least + 1, 0)
    of = np.repeat(np.arange(n, dtype=np.int32), counts)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = (begins[of] + of + offset).astype(np.int32)
    for k in range((depth - 1) // 2 * 2, -1, -2):
        start = start[np.argsort(pairs[k:][start], kind="stable")]
    piece = np.repeat(np.arange(n, dtype=np.int32), lengths + 1)[start]
    return piece, begins[piece] + lengths[piece] + piece - start


def earliest_owners(pieces: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every run of every piece (piece, offset), the smallest owner of an
    equal run."""
    texts = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    begins = np.cumsum(lengths) - lengths
    piece, size = sort_suffixes(texts, begins, lengths, SPAN, SPAN)
    at = begins[piece] + lengths[piece] - size
    new = np.zeros(len(at), bool)
    new[:1] = True
    for k in range(SPAN):
        symbols = texts[k:][at]
        new[1:] |= symbols[1:] != symbols[:-1]
    first = np.minimum.reduceat(owners[piece], np.flatnonzero(new)) if len(at) else owners[:0]
    return piece, at - begins[piece], first[np.cumsum(new) - 1]


def _shared_keys(texts: DataFrame) -> DataFrame:
    """Per document (``row``), the keys it shares with other documents."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(run_keys(text)[2]) for text in batch.column("text").to_pylist()]
            n = np.fromiter(map(len, found), np.int64, len(found))
            take = pa.array(np.repeat(np.arange(len(found)), n))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(take), batch.column("doc_id").take(take),
                 pa.array(np.concatenate([np.empty(0, np.int64), *found]))], ["row", "doc_id", "key"])

    found = stored(texts.mapInArrow(keys, "row long, doc_id long, key long"), "run-keys")
    shared = (found.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n"))
              .where("low != high").select("key", "n"))
    return (_join_spread(found.select("row", "key"), stored(shared, "keys-in-several"), ["key"])
            .groupBy("row").agg(F.collect_set("key").alias("keys")))


def _join_spread(many: DataFrame, one: DataFrame, on: list[str]) -> DataFrame:
    """Join rows to those of ``one``, whose ``n`` says how many rows of ``many``
    each meets.  Hot ones are few and are dealt out by a salt."""
    hot = one.where(F.col("n") >= HOT)
    salts = F.broadcast(hot.select(*on).distinct().withColumn("hot", F.lit(True)))
    salt = F.when(F.col("hot"), F.pmod(F.hash("row"), F.lit(SALTS))).otherwise(0)
    dealt = many.join(salts, on, "left").withColumn("salt", salt)
    copied = one.withColumn("salt", F.explode(F.sequence(F.lit(0), F.when(F.col("n") >= HOT, SALTS - 1).otherwise(0))))
    return dealt.drop("hot").join(copied.drop("n"), [*on, "salt"]).drop("salt")


def _pieces(texts: DataFrame) -> DataFrame:
    """The pieces of text that belong to each document's shared keys."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text, shared in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "text", "keys"))):
                starts, ends, keys = run_keys(text)
                used = np.isin(keys, np.array(shared, np.int64))
                starts, ends, keys = starts[used], ends[used], keys[used]
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([row] * len(keys), pa.int64()), "doc_id": pa.array([doc_id] * len(keys), pa.int64()),
                    "key": keys, "start": starts,
                    "piece": pa.array([text[a:b + SPAN] for a, b in zip(starts, ends)], pa.binary())})

    return texts.mapInArrow(cut, "row long, doc_id long, key long, start long, piece binary")


def _different_pieces(pieces: DataFrame) -> DataFrame:
    """Every piece once, with its smallest and largest document and their number."""
    return (pieces.groupBy("key", "piece").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"),
                                               F.count(F.lit(1)).alias("n"))
            .withColumn("piece_id", F.xxhash64("piece")))


def _repeats(pieces: DataFrame) -> DataFrame:
    """Runs that also start in an earlier document: row, and the first and last
    start of each stretch of them."""
    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        owner, latest = (table.column(c).to_numpy() for c in ("owner", "latest"))
        piece, offset, earliest = earliest_owners(table.column("piece").to_pylist(), owner)
        order = np.lexsort((offset, piece))
        piece, offset, earliest = piece[order], offset[order], earliest[order]
        new = np.ones(len(piece), bool)
        new[1:] = (piece[1:] != piece[:-1]) | (earliest[1:] != earliest[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(piece))[:len(begin)] - 1
        used = earliest[begin] < latest[piece[begin]]  # some document has it again
        begin, end = begin[used], end[used]
        of = pa.array(piece[begin])
        return pa.RecordBatch.from_arrays(
            [*(table.column(c).combine_chunks().take(of) for c in ("key", "piece_id", "n")),
             pa.array(offset[begin]), pa.array(offset[end]), pa.array(earliest[begin])],
            ["key", "piece_id", "n", "low", "high", "earliest"])

    def by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:  # in order of key
            keys = batch.column("key").to_numpy()
            if held and size > SORT_BYTES:
                last = held[-1].column("key")[-1].as_py()
                rest = int(np.searchsorted(keys, last, "right"))
                held.append(batch.slice(0, rest))
                if rest == len(keys):
                    continue
                yield search(held)
                held, size, batch = [], 0, batch.slice(rest)
            held.append(batch)
            size += batch.nbytes
        if held:
            yield search(held)

    found = stored(_different_pieces(pieces).repartition("key").sortWithinPartitions("key").mapInArrow(
        by_key, "key long, piece_id long, n long, low long, high long, earliest long"), "piece-owners")
    places = pieces.select("row", "doc_id", "key", "start", F.xxhash64("piece").alias("piece_id"))
    return (_join_spread(places, found, ["key", "piece_id"]).where("earliest < doc_id")
            .groupBy("row").agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("first"),
                                                       (F.col("start") + F.col("high")).alias("last"))).alias("starts")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the passages that an earlier one has.

    Columns: doc_id, n_bytes (of the whole text), n_removed, n_spans (removed
    stretches), kept_sha256 and kept (the bytes that stay).  Null texts count
    as empty.  Documents with equal ids don't affect each other; those without
    an id neither lose passages nor make others lose them.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    named = texts.where("doc_id IS NOT NULL")
    shared = stored(_shared_keys(named), "shared-keys")
    repeats = stored(_repeats(_pieces(stored(named.join(shared, "row"), "texts-to-search"))), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
                edges = np.zeros(len(text) + 1, np.int64)
                if starts:
                    np.add.at(edges, [s["first"] for s in starts], 1)
                    np.add.at(edges, [s["last"] + SPAN for s in starts], -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if starts is not None else text
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.join(repeats, "row", "left").select("doc_id", "text", "starts").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
