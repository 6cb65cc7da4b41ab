"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

A text is a weighted set of shingles of five words: each weighs its count in
the text times the mean inverse document frequency of its words.  Improved
consistent weighted sampling draws ``BANDS * ROWS`` samples of the set, such
that two texts draw the same sample with a probability equal to their weighted
Jaccard similarity.  Texts that agree on a whole band of samples are compared
exactly, and those at least ``THRESHOLD`` similar are linked; classes are the
connected texts.

Equal texts are one node of that graph from the start, so groups of copies
cost no comparisons.  In every band's bucket the texts are first compared with
its smallest one only; texts of one bucket are compared with each other only
if they still belong to different classes after that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunmeter.llm.columns import stored
from sunmeter.operators.fleet import connected_components
from sunmeter.session import checkpoint_root

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 12, 4  # a pair at the threshold is missed once in 500 times, at 0.9 once in 300,000
SAMPLES = BANDS * ROWS
WORD_SLOTS = 1 << 16  # document frequencies are kept for hashed words
NO_ID = -(1 << 63)

WORD = re.compile(r"[^\W_]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= 100_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def _word_hashes(text: str) -> np.ndarray:
    words = WORD.findall(text.lower())
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def weighted_shingles(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (ascending) and weights of a text's shingles.  A text of fewer
    than five words is one shingle; one without words has none."""
    words = _word_hashes(text)
    if not len(words):
        return words, np.empty(0, np.float32)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    width = min(SHINGLE_WORDS, len(words))
    rarity = idf[(words % np.uint64(WORD_SLOTS)).astype(np.int64)]
    hashes, weights = np.zeros(n, np.uint64), np.zeros(n, np.float32)
    for j in range(width):
        hashes = hashes * MIX + words[j:j + n]
        weights += rarity[j:j + n]
    found, first, counts = np.unique(_mixed(hashes), return_index=True, return_counts=True)
    return found, weights[first] * counts / np.float32(width)


def weighted_jaccard(a: tuple, b: tuple) -> float:
    """Sum of the smaller over sum of the larger weights of two shingle sets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum())
    total = float(a[1].sum()) + float(b[1].sum()) - float(np.minimum(a[1][i], b[1][j]).sum())
    return shared / total if total else 0.0


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    For shingle s and sample k, r and c follow Gamma(2, 1) and b is uniform;
    with t = floor(ln w / r + b), the shingle with the smallest
    ln c - r (t - b + 1) is drawn, and (s, t) is the sample.  The random
    numbers come from tables indexed by parts of the shingle's hash.
    """

    ROWS = 4096

    def __init__(self, samples: int = SAMPLES, seed: int = 7):
        rng = np.random.default_rng(seed)
        shape = (self.ROWS, samples)
        r = rng.gamma(2.0, 1.0, shape).astype(np.float32).clip(1e-3)
        self.r, self.b = r, rng.random(shape, np.float32)
        self.inverse, self.shift = 1 / r, r * self.b - r
        self.log_c = np.log(rng.gamma(2.0, 1.0, shape)).astype(np.float32)

    def draw(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit value per sample, equal when the same sample is drawn."""
        best = chosen = None
        columns = np.arange(self.r.shape[1])
        for at in range(0, len(hashes), 2048):
            h = hashes[at:at + 2048]
            i = (h % np.uint64(self.ROWS)).astype(np.int64)
            j = (h >> np.uint64(52)).astype(np.int64)
            t = np.floor(np.log(weights[at:at + 2048])[:, None] * self.inverse[i] + self.b[i])
            a = self.log_c[j] + self.shift[i] - self.r[i] * t
            low = a.argmin(0)
            value, drawn = a[low, columns], _mixed(h[low] + t[low, columns].astype(np.int64).astype(np.uint64) * MIX)
            if best is None:
                best, chosen = value, drawn
            else:
                better = value < best
                best, chosen = np.where(better, value, best), np.where(better, drawn, chosen)
        return chosen


def word_rarity(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every word slot, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, n = np.zeros(WORD_SLOTS, np.int64), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                slots[np.unique(_word_hashes(text) % np.uint64(WORD_SLOTS)).astype(np.int64)] += 1
                n += 1
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_pydict({"slot": np.append(used, -1), "n": np.append(slots[used], n)})

    counts = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # at most one row per slot
    slot, n = table.column("slot").to_numpy(), table.column("n").to_numpy()
    frequency = np.zeros(WORD_SLOTS)
    frequency[slot[slot >= 0]] = n[slot >= 0]
    return (1 + np.log((1 + n[slot < 0].sum()) / (1 + frequency))).astype(np.float32)


def _sketches(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Per document: its id, its text's node, total weight, one byte of each
    sample, and a key for each band."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        salts = np.arange(1, BANDS + 1, dtype=np.uint64) * MIX
        for batch in batches:
            weight, signature, bands = [], [], []
            for text in batch.column("text").to_pylist():
                hashes, weights = weighted_shingles(text, idf)
                weight.append(float(weights.sum()))
                if len(hashes):
                    drawn = sampler.draw(hashes, weights)
                    keys = salts.copy()
                    for row in drawn.reshape(BANDS, ROWS).T:
                        keys = _mixed(keys * MIX + row)
                    signature.append((drawn & np.uint64(255)).astype(np.uint8).tobytes())
                    bands.append(keys.view(np.int64))
                else:
                    signature.append(b"")
                    bands.append([])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("node"), pa.array(weight, pa.float64()),
                 pa.array(signature, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "node", "weight", "signature", "bands"])

    return texts.mapInArrow(sketch, "doc_id long, node long, weight double, signature binary, bands array<long>")


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs whose samples agree often enough to be worth an exact look.

    Of 48 samples a pair at the threshold shares 38 on average; fewer than 26
    happen about once in 30,000 pairs.
    """
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SAMPLES)
                    for c in ("signature_a", "signature_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(1) >= 26))

    side = {c: nodes.select(F.col("node").alias(c), F.col("signature").alias(f"signature_{c}"),
                            F.col("weight").alias(f"weight_{c}")) for c in "ab"}
    ratio = F.least("weight_a", "weight_b") >= (THRESHOLD - 0.001) * F.greatest("weight_a", "weight_b")
    return pairs.join(side["a"], "a").join(side["b"], "b").where(ratio).mapInArrow(agree, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """The pairs of nodes whose texts reach the threshold, as (src, dst)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, of_last = None, None
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                if b != last:  # rows come ordered by b, the bucket's first text
                    last, of_last = b, weighted_shingles(b, idf)
                keep.append(weighted_jaccard(weighted_shingles(a, idf), of_last) >= THRESHOLD)
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    a, b = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return (pairs.join(a, "a").join(b, "b").select(F.col("a").alias("src"), F.col("b").alias("dst"), "text_a", "text_b")
            .mapInArrow(compare, "src long, dst long"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of every document: ``doc_id, node, class_id, class_node``.

    ``class_id`` is the smallest ``doc_id`` of the class, ``node`` a hash of the
    text and ``class_node`` that of the document with the smallest id.  Equal
    texts are always one class; null counts as the empty text; null ids are
    passed over when picking the smallest.  One row per input row.
    """
    checkpoint_root(docs.sparkSession)
    texts = with_node(docs)
    idf = word_rarity(texts)
    sketches = stored(_sketches(texts, idf), "sketches")
    nodes = sketches.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"),
                                         F.first("weight").alias("weight"))
    entries = sketches.select("node", F.explode("bands").alias("band")).distinct()
    leaders = (entries.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
               .where("leader != last").drop("last"))
    shared = stored(entries.join(leaders, "band"), "shared-buckets")
    nodes = stored(nodes.join(shared.select("node").distinct(), "node"), "compared-nodes")
    key = [F.col("node"), F.coalesce("doc_id", F.lit(NO_ID)).alias("first_id")]
    compared = stored(
        texts.select(*key, "text").join(nodes.select("node", F.coalesce("first_id", F.lit(NO_ID)).alias("first_id")),
                                        ["node", "first_id"]).dropDuplicates(["node", "first_id"]).drop("first_id"),
        "compared-texts")

    to_leader = shared.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = stored(_verified(_likely(to_leader, nodes), compared, idf), "links")
    members = (shared.join(connected_components(links), "node", "left")
               .select("band", "node", "leader", F.coalesce("component", "node").alias("component")))
    mixed = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("band"))
    left = stored(members.where("node != leader").join(mixed, "band").select("band", "node", "component"), "unsettled")
    across = (left.select("band", F.col("node").alias("a"), F.col("component").alias("of_a"))
              .join(left.select("band", F.col("node").alias("b"), F.col("component").alias("of_b")), "band")
              .where("a < b AND of_a != of_b").select("a", "b").distinct())
    links = links.unionByName(stored(_verified(_likely(across, nodes), compared, idf), "more-links"))

    component = connected_components(links)
    members = (sketches.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(component, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    classes = members.groupBy("component").agg(
        F.min("first_id").alias("class_id"),
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "node")).getField("node").alias("class_node"))
    of_node = members.join(classes, "component").select("node", "class_id", "class_node")
    return sketches.select("doc_id", "node").join(of_node, "node")


def with_node(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and ``node``, the text's hash."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("node"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every class, the one with the smallest id, with the
    input's columns.  Of rows equal in id and text one is kept."""
    kept = (near_duplicate_classes(docs)
            .where("node = class_node AND doc_id IS NOT DISTINCT FROM class_id")
            .select("node", F.coalesce("doc_id", F.lit(NO_ID)).alias("id")).distinct())
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"),
                       F.coalesce("doc_id", F.lit(NO_ID)).alias("id"))
    first = F.row_number().over(Window.partitionBy("node", "id").orderBy(F.lit(0)))
    return rows.join(kept, ["node", "id"]).withColumn("first", first).where("first = 1").select("doc.*")
