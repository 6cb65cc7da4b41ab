"""How the tokens of two tokenizers line up over the same text.

The ends of both tokenizers' tokens cut a text into groups wherever they fall
on the same byte.  A long text is worked on in chunks of a fixed range.  What a
chunk knows of the groups is a ``Fragment``: tokens of a group that began
before it, groups closed inside it, and tokens of a group that goes on after
it.  Putting two neighbouring fragments together closes the group between them;
the order in which neighbours are joined doesn't matter, so the fragments of a
long text are composed in a tree, each level spread over Spark tasks.

To see a chunk's tokens as they are in the whole text, it is encoded from the
last safe place before it to the first one after it.  Neither tokenizer joins
characters over a space between two other characters.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunmeter.llm.columns import stored

CHUNK = 1 << 15  # characters of a text that one fragment covers
FAN_IN = 16  # fragments that one step of the tree composes
FREQUENT = 1 << 17  # at most so many id pairs are shared with every task
# How byte-level tokenizers of this kind cut a text before they merge bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_SPACE = re.compile(r" (?=\S)(?<=\S )")

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = ("doc_id long, part long, at long, intact boolean, n_a long, n_b long, n_groups long, n_links long, "
           "groups struct<closed: boolean, first_a: string, first_b: string, middle: string, last_a: string, last_b: string>, "
           "groups_sha256 string, links array<struct<pair: long, uses: long>>")


class Fragment(NamedTuple):
    """What a stretch of text knows of its groups, ids as text.

    Without a common end (``closed`` is false) all tokens are in ``first_a``
    and ``first_b``.  Otherwise these hold the tokens up to the first common
    end, ``last_a`` and ``last_b`` those after the last one, and ``middle`` the
    groups in between.
    """

    closed: bool = False
    first_a: str = ""
    first_b: str = ""
    middle: str = ""
    last_a: str = ""
    last_b: str = ""

    def then(self, after: "Fragment") -> "Fragment":
        """This stretch and the one right after it as one."""
        if not self.closed:
            return after._replace(first_a=_joined(",", self.first_a, after.first_a),
                                  first_b=_joined(",", self.first_b, after.first_b))
        last_a, last_b = _joined(",", self.last_a, after.first_a), _joined(",", self.last_b, after.first_b)
        if not after.closed:
            return self._replace(last_a=last_a, last_b=last_b)
        return after._replace(first_a=self.first_a, first_b=self.first_b,
                              middle=_joined(";", self.middle, f"{last_a}|{last_b}", after.middle))

    def text(self) -> str:
        """All groups of a whole text."""
        return _joined(";", f"{self.first_a}|{self.first_b}", self.middle) if self.closed else ""


def _joined(mark: str, *parts: str) -> str:
    return mark.join(filter(None, parts))


class TokenizerPair:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, byte_level_file: str, piece_file: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        with open(byte_level_file, encoding="utf-8") as source:
            model = json.load(source)["model"]
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{byte_level_file}: ids must follow the order of merges")
        # Byte-level vocabularies write bytes without a visible character of their own as U+0100 onwards.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(x): x for x in visible}
        byte_of |= {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in visible)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items()}
        self.a = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.sizes_a, self.sizes_b = np.zeros(max(ranks.values()) + 1, int), np.array([len(t) for t in self.bytes_b])
        self.sizes_a[list(ranks.values())] = [len(t) for t in ranks]
        # Each id as text with the mark that follows it: within its side of a group, or at the end of that side.
        self.marked_a, self.marked_b = (np.array([[f"{i}{mark}" for i in range(len(sizes))] for mark in marks], object)
                                        for sizes, marks in ((self.sizes_a, ",|"), (self.sizes_b, ",;")))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Token ids of a text that begins with a space; None if the second
        tokenizer's tokens don't restore it, as the first one's always do."""
        ids = self.b.encode(text[1:])  # it puts the first space there itself
        if b"".join(map(self.bytes_b.__getitem__, ids)) != text.encode():
            return None
        return np.array(self.a.encode_ordinary(text)), np.array(ids)

    def align(self, ids: tuple[np.ndarray, np.ndarray] | None, low: int, high: int) -> dict:
        """What the tokens ending in bytes (low, high] of a text say of groups and links."""
        if ids is None:
            return {"intact": False, **dict.fromkeys(COUNTS, 0), "groups": Fragment(), "pairs": [np.empty(0, np.int64)] * 2}
        a, b = ids
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        # Two tokens overlap in one stretch, which ends where either of them does.
        ends = np.sort(np.concatenate([ends_a, ends_b[~_among(ends_b, ends_a)]]), kind="stable")
        if low or high < ends[-1]:
            ends = ends[(ends > low) & (ends <= high)]
        links = a[np.searchsorted(ends_a, ends)].astype(np.int64) * len(self.bytes_b) + b[np.searchsorted(ends_b, ends)]
        in_a, in_b = (slice(*np.searchsorted(side, [low, high], "right")) for side in (ends_a, ends_b))
        a, b, ends_a, ends_b = a[in_a], b[in_b], ends_a[in_a], ends_b[in_b]
        closes_a, closes_b = _among(ends_a, ends_b), _among(ends_b, ends_a)
        return {"intact": True, "n_a": len(a), "n_b": len(b), "n_groups": int(closes_a.sum()), "n_links": len(ends),
                "groups": self._groups(a, b, closes_a, closes_b), "pairs": np.unique(links, return_counts=True)}

    def _groups(self, a: np.ndarray, b: np.ndarray, closes_a: np.ndarray, closes_b: np.ndarray) -> Fragment:
        """The fragment of tokens of which some close a group."""
        if not closes_a.any():
            return Fragment(False, ",".join(map(str, a)), ",".join(map(str, b)))
        first_a, first_b = closes_a.argmax() + 1, closes_b.argmax() + 1
        last_a, last_b = len(a) - closes_a[::-1].argmax(), len(b) - closes_b[::-1].argmax()
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        # A group's tokens of the first tokenizer come before those of the second.
        ordered = np.empty(len(a) + len(b), object)
        ordered[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = self.marked_a[closes_a.astype(np.int8), a]
        ordered[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = self.marked_b[closes_b.astype(np.int8), b]
        return Fragment(True, ",".join(map(str, a[:first_a])), ",".join(map(str, b[:first_b])),
                        "".join(ordered[first_a + first_b:last_a + last_b])[:-1],
                        ",".join(map(str, a[last_a:])), ",".join(map(str, b[last_b:])))


def _among(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which numbers of one ascending array are in another."""
    if not len(others):
        return np.zeros(len(some), bool)
    return others[np.minimum(np.searchsorted(others, some), len(others) - 1)] == some


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level_file: str, piece_file: str) -> TokenizerPair:
    """The tokenizers of this Python worker, kept from task to task."""
    return TokenizerPair(byte_level_file, piece_file)


def chunks(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """A text's chunks, each with the text to encode for it and the byte range
    in that text where the chunk's own tokens end.

    A stretch without a safe place isn't divided, however long it is.
    """
    text = " " + text
    safe = [0, *(m.start() for m in SAFE_SPACE.finditer(text)), len(text)]
    cuts = [(0, 0, 0)]  # (safe place before, cut, safe place after)
    for cut in range(size, len(text), size):
        k = int(np.searchsorted(safe, cut))
        if safe[k - 1] >= cuts[-1][1]:
            cuts.append((safe[k - 1], cut, safe[k]))
    cuts.append((len(text),) * 3)
    for (start, low, _), (_, high, end) in zip(cuts, cuts[1:]):
        yield text[start:end], len(text[start:low].encode()), len(text[start:high].encode())


def _splitter(size: int):
    """Makes chunks of long texts; ``part`` names the text they belong to."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = list(chunks(text, size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id] * len(found), pa.int64()), pa.array([part] * len(found)),
                     pa.array(range(len(found)), pa.int64()), *(pa.array(column) for column in zip(*found))],
                    ["doc_id", "part", "at", "text", "low", "high"])
                part += 1
    return split


def _batch(doc_ids, parts, places, found: list[dict], whole: bool) -> pa.RecordBatch:
    """Aligned texts as an Arrow batch; a whole text keeps its groups' checksum only."""
    pairs = [f["pairs"] for f in found]
    offsets = np.cumsum([0] + [len(p[0]) for p in pairs], dtype=np.int32)
    links = pa.StructArray.from_arrays([pa.array(np.concatenate([p[k] for p in pairs]).astype(np.int64)) for k in (0, 1)],
                                       ["pair", "uses"])
    groups = pa.array([None if whole else f["groups"]._asdict() for f in found], pa.struct(
        [("closed", pa.bool_()), *((name, pa.string()) for name in Fragment._fields[1:])]))
    digests = [_digest(f["groups"]) if whole and f["intact"] else "" for f in found]
    return pa.RecordBatch.from_arrays(
        [doc_ids, parts, places, pa.array([f["intact"] for f in found]), *(pa.array([f[c] for f in found], pa.int64()) for c in COUNTS),
         groups, pa.array(digests), pa.ListArray.from_arrays(offsets, links)],
        ["doc_id", "part", "at", "intact", *COUNTS, "groups", "groups_sha256", "links"])


def _digest(groups: Fragment) -> str:
    return hashlib.sha256(groups.text().encode()).hexdigest()


def _compose(table: pa.Table) -> pa.Table:
    """Neighbouring fragments of one text as one."""
    rows = sorted(table.select(["at", "groups"]).to_pylist(), key=lambda r: r["at"])
    groups = reduce(Fragment.then, (Fragment(**r["groups"]) for r in rows))
    intact = all(table["intact"].to_pylist())
    links = table["links"].combine_chunks().flatten()
    pairs = [np.asarray(links.field(k)) for k in (0, 1)]
    counts = {c: sum(table[c].to_pylist()) for c in COUNTS}
    at = pa.array([rows[0]["at"] // FAN_IN])
    batch = _batch(table["doc_id"].combine_chunks()[:1], table["part"].combine_chunks()[:1], at,
                   [{"intact": intact, **counts, "groups": groups, "pairs": pairs}], whole=False)
    digest = _digest(groups) if intact else ""
    return pa.Table.from_batches([batch]).set_column(batch.schema.get_field_index("groups_sha256"), "groups_sha256", [[digest]])


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, chunk: int = CHUNK) -> DataFrame:
    """Groups and links of both tokenizers' tokens in every text.

    ``byte_level_file`` is a byte-level vocabulary of the tokenizers library,
    which encodes a space and the text; ``piece_file`` a sentencepiece model,
    which adds that space itself.  Both must be readable on every executor.
    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of
    overlapping tokens), groups_sha256 (of ``a1,a2|b1;a3|b2``), links (pair, as
    first id times the second vocabulary's size plus second id, and uses).
    Texts that are null, empty or not restored by both tokenizers have zeros,
    an empty checksum and no links.  Repeated rows are kept.
    """
    def align(whole: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            both = tokenizer_pair(byte_level_file, piece_file)
            for batch in batches:
                doc_ids, parts, places, texts, lows, highs = batch.columns
                found = [both.align(both.encode(text), low, high) for text, low, high
                         in zip(texts.to_pylist(), lows.to_pylist(), highs.to_pylist())]
                yield _batch(doc_ids, parts, places, found, whole)
        return run

    size = F.coalesce(F.length("text"), F.lit(0))
    zero = F.lit(0).cast("long")
    short = (docs.where((size > 0) & (size <= chunk))
             .select("doc_id", zero.alias("part"), zero.alias("at"), F.concat(F.lit(" "), "text").alias("text"), zero.alias("low"),
                     (4 * size + 1).cast("long").alias("high")).mapInArrow(align(True), ALIGNED))
    pieces = stored(docs.where(size > chunk).select("doc_id", "text").mapInArrow(
        _splitter(chunk), "doc_id long, part long, at long, text string, low long, high long"), "text-chunks")
    long = pieces.repartition("part", "at").mapInArrow(align(False), ALIGNED)
    last, steps = pieces.agg(F.max("at")).first()[0] or 0, 0
    while last or not steps:
        long = long.groupBy("part", F.expr(f"at div {FAN_IN}")).applyInArrow(_compose, ALIGNED)
        last, steps = last // FAN_IN, steps + 1
    intact = F.col("intact")
    found = short.unionByName(long).select(
        "doc_id", *(F.when(intact, F.col(c)).otherwise(0).alias(c) for c in COUNTS),
        F.when(intact, F.col("groups_sha256")).otherwise("").alias("groups_sha256"),
        F.when(intact, F.col("links")).otherwise(F.array().cast("array<struct<pair: long, uses: long>>")).alias("links"))
    none = docs.where(size == 0).select("doc_id", *(zero.alias(c) for c in COUNTS), F.lit("").alias("groups_sha256"),
                                        F.array().cast("array<struct<pair: long, uses: long>>").alias("links"))
    return found.unionByName(none)


def rate_links(aligned: DataFrame, n_second: int) -> DataFrame:
    """Adds to aligned texts how usual their links are in the whole corpus.

    A pair's count is the number of links that join its two ids.  Adds n_best
    (links whose count is the highest of their second id's, ties included) and
    count_sum (the sum of the links' counts).  ``n_second`` is the second
    vocabulary's size.

    The most frequent pairs, whose number their least count bounds, are sent to
    every task; only links of rarer pairs are moved to be joined.
    """
    texts = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = texts.select("row", F.inline("links"))
    counts = links.groupBy("pair").agg(F.sum("uses").alias("n"))
    second = F.col("pair") % n_second
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy(second.alias("second")).agg(F.max("n").alias("highest"))
    rated = stored(counts.join(highest, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best")),
                   "rated-pairs")
    least = 1 + (rated.agg(F.sum("n")).first()[0] or 0) // FREQUENT
    frequent = F.broadcast(rated.where(F.col("n") >= least))
    rest = links.join(frequent, "pair", "left_anti").join(rated.where(F.col("n") < least), "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("uses")).otherwise(0)).alias("n_best"), F.sum(F.col("uses") * F.col("n")).alias("count_sum")]
    per_text = (links.join(frequent, "pair").groupBy("row").agg(*sums).unionByName(rest.groupBy("row").agg(*sums))
                .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (texts.drop("links").join(per_text, "row", "left").drop("row")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "count_sum")}))
