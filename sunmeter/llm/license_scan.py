"""License notices in documents, found by an exact set-similarity join.

A template is the set of a notice's words.  A block of text matches when it
holds at least ``THRESHOLD`` of them.  Blocks are runs of words a little longer
than the notice, wherever its lines break.  Words are ordered by how many documents
use them: a matching block must then hold one of the template's few rarest
words (prefix filter), be long enough (length filter), and have enough of the
template's words left after that word in the common order (positional filter).
Only what passes is counted in full, so no match is lost.

Only blocks around a template's rarest words are looked at.  Short license
names must in addition stand word by word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunmeter.llm.license_texts import LICENSE_NOTICES, LICENSE_TEXTS

THRESHOLD = 0.8

# License names that must stand word by word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


# (words, label) of every text that a block may match.
NOTICES = [(" ".join(_words(text)), label) for label, text in (*LICENSE_TEXTS.items(), *LICENSE_NOTICES)]


class Template:
    """A word set prepared for the filters; words come rarest first."""

    def __init__(self, text: str, label: str, rank: dict[str, int], threshold: float):
        self.sequence, self.label = text.split(), label
        self.words = sorted(set(self.sequence), key=rank.__getitem__)
        self.needed = math.ceil(threshold * len(self.words) - 1e-9)
        self.prefix = self.words[:len(self.words) - self.needed + 1]
        self.known = frozenset(self.words)
        self.width = int(len(self.sequence) / threshold + 1e-9)  # words in a block

    def overlap(self, block: list[str], rank: dict[str, int]) -> float:
        """Share of the template that a block holds; 0 if below the threshold.
        ``block`` has the block's template words in the common order."""
        if len(block) < self.needed:
            return 0.0
        for i, word in enumerate(self.prefix):
            if word in block:
                after = min(len(self.words) - i, len(block) - block.index(word))
                if after < self.needed:  # words before this one aren't in the block
                    return 0.0
                share = len(self.known.intersection(block))
                return share / len(self.words) if share >= self.needed else 0.0
        return 0.0

    def best_overlap(self, words: list[str], places: list[int], rank: dict[str, int]) -> float:
        """Largest overlap of any block of a text's words; ``places`` has the
        positions of the template's prefix words, one of which a match holds."""
        best, begin = 0.0, 0
        for place in places:
            begin = max(begin, place - self.width + 1)
            if len(self.known.intersection(words[begin:place + self.width])) < self.needed:
                continue
            for begin in range(begin, place + 1):
                if words[begin] in self.known:  # other blocks hold no more than the next one
                    block = self.known.intersection(words[begin:begin + self.width])
                    best = max(best, self.overlap(sorted(block, key=rank.__getitem__), rank))
            begin += 1
            if best == 1.0:
                break
        return best


def word_ranks(docs: DataFrame) -> dict[str, int]:
    """Template words ordered by the number of documents that use them."""
    vocabulary = sorted({word for text in (*PHRASES, *(text for text, _ in NOTICES)) for word in text.split()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, used = frozenset(vocabulary), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                used.update(known.intersection(_words(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(used.keys(), pa.string()),
                                          "n": pa.array(used.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = {row.word: row.n for row in counts.collect()}  # at most one row per template word
    return {word: i for i, word in enumerate(sorted(vocabulary, key=lambda w: (found.get(w, 0), w)))}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License names and notices of every document.

    Columns: doc_id, n_words, n_base (places where a license name stands),
    first_word, last_word (smallest and largest word position, from 0, of
    those), base_labels (of names), labels (of names and notices), score
    (largest share of a template found).  Null texts count as empty: no words,
    places or labels.  Null and repeated ids are kept, other columns ignored.
    """
    rank = word_ranks(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [Template(text, label, rank, 1.0) for text, label in PHRASES.items()]
        notices = [Template(text, label, rank, THRESHOLD) for text, label in NOTICES]
        rare = frozenset(word for t in (*names, *notices) for word in t.prefix)

        def in_order(words: list[str]) -> list[str]:
            return sorted(rank.keys() & set(words), key=rank.__getitem__)

        def look(text: str | None) -> tuple:
            words = _words(text)
            if rare.isdisjoint(words):
                return len(words), 0, None, None, "", "", 0.0
            block, places, base = in_order(words), [], set()
            for t in names:
                if t.overlap(block, rank):
                    n, first = len(t.sequence), t.sequence[0]
                    found = [i for i, word in enumerate(words) if word == first and words[i:i + n] == t.sequence]
                    places += found
                    base |= {t.label} if found else set()
            labels, score = set(base), 1.0 if base else 0.0
            places_of = {}
            for i, word in enumerate(words):
                if word in rare:
                    places_of.setdefault(word, []).append(i)
            for t in notices:
                if len(t.known.intersection(block)) >= t.needed:
                    near = sorted(i for word in t.prefix for i in places_of.get(word, ()))
                    if share := t.best_overlap(words, near, rank):
                        labels.add(t.label)
                        score = max(score, share)
            return (len(words), len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted(base)), ",".join(sorted(labels)), score)

        for batch in batches:
            rows = [look(text) for text in batch.column("text").to_pylist()]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], [
                "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
