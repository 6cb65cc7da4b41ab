"""Spelling variants: words one edit apart, grouped under their most used form.

Near words are found through an index of grams of variable length.  A gram
starts at every position of a word (with a mark before and after it) and is
``SHORTEST`` characters long; while it is one of the gram dictionary's frequent
grams it grows, up to ``LONGEST``.  Common beginnings and endings thus get long,
selective grams, and rare ones stay short.

A gram depends on its own characters only, so one edit changes just the grams
that cover it.  If at most ``k`` grams of a word cover any one position, a near
word has one of any ``k + 1`` grams of it, at the same place or moved by the
difference in length.  Every word therefore looks up its ``k + 1`` rarest grams,
and the words found are verified by edit distance inside the join, so that only
true pairs leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunmeter.llm.columns import ASCII_LOWER, ASCII_UPPER, stored
from sunmeter.operators.joins import spread

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Words of 6 characters keep a whole gram of up to 5 on one side of any edit.
LEAST_LENGTH, LEAST_COUNT = 6, 5
SHORTEST, LONGEST = 3, 5
DICTIONARY = 1 << 17  # most frequent grams of each length, shared with every task
FORM_RATIO = 5  # a form is used at least so many times as often as its variant


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts, A-Z lower-cased: doc_id, word.

    Repeated runs are repeated rows; null and letterless texts have none.
    """
    runs = F.regexp_extract_all(F.translate("text", ASCII_UPPER, ASCII_LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def grams(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The word's grams as (place, gram), one for every place."""
    marked = f"^{word}$"
    found = []
    for start in range(len(marked) - SHORTEST + 1):
        end = start + SHORTEST
        while end < min(len(marked), start + LONGEST) and marked[start:end] in frequent:
            end += 1
        found.append((start, marked[start:end]))
    return found


def most_affected(found: list[tuple[int, str]]) -> int:
    """The largest number of the word's grams that one edit can change."""
    change = [0] * (found[-1][0] + len(found[-1][1]) + 1)
    for start, gram in found:
        change[start] += 1
        change[start + len(gram)] -= 1
    return max(accumulate(change))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The gram dictionary: grams so frequent in the distinct words that they grow.

    At most ``DICTIONARY`` grams of a length can reach the least count, so the
    result is bounded however many words there are.
    """
    marked = F.concat(F.lit("^"), "word", F.lit("$"))

    def of_size(size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length("word") + 3 - size), lambda at: F.substr(marked, at, F.lit(size)))

    total = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counts = words.select(F.explode(F.concat(*map(of_size, range(SHORTEST, LONGEST + 1)))).alias("gram")).groupBy("gram").count()
    return {r["gram"]: r["count"] for r in counts.where(F.col("count") > 1 + total // DICTIONARY).collect()}


def _gram_keys(words: DataFrame) -> DataFrame:
    """Keys that each word is indexed under and looks up: word, key, probe."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, probes = [], []
            for word in batch.column(0).to_pylist():
                n, found = len(word), grams(word, frequent.value)
                index.append([f"{n}:{start}:{gram}" for start, gram in found])
                rarest = sorted(found, key=lambda g: (frequent.value.get(g[1], 0), -len(g[1])))
                # Words of equal length have the gram at the same place, shorter ones there or one before.
                probes.append([f"{m}:{at}:{gram}" for start, gram in rarest[:most_affected(found) + 1]
                               for m, at in ((n, start), (n - 1, start), (n - 1, start - 1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(index, pa.list_(pa.string())),
                                              pa.array(probes, pa.list_(pa.string()))], ["word", "index", "probes"])

    return spread(words.select("word")).mapInArrow(keys, "word string, index array<string>, probes array<string>")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct words exactly one edit apart, each pair once.

    ``words`` has distinct words of at least ``LEAST_LENGTH`` characters.
    """
    keyed = stored(_gram_keys(words), "word-grams")
    index = keyed.select(F.col("word").alias("b"), F.explode("index").alias("gram")).select("b", F.xxhash64("gram").alias("key"))
    probe = keyed.select(F.col("word").alias("a"), F.explode("probes").alias("gram")).select("a", F.xxhash64("gram").alias("key"))
    once = (F.length("a") > F.length("b")) | (F.col("a") > F.col("b"))
    return (probe.join(index, (probe["key"] == index["key"]) & once & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "b").distinct())


def _last_forms(forms: DataFrame) -> DataFrame:
    """The end of every word's chain of forms: word, root.  Chains halve each time."""
    ahead = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not ahead.where("moved").isEmpty():
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(ahead.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "word-roots")
    return ahead.drop("moved")


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Each frequent word with the form it is probably a variant of.

    ``occurrences`` has a row with ``word`` for every use of a word; nulls and
    other columns are ignored.  Words under ``LEAST_LENGTH`` characters or
    ``LEAST_COUNT`` uses are left out.  Columns: word; form (the most used word
    one edit away, the first in code-point order on ties, if used at least
    ``FORM_RATIO`` times as often; else null); root (the last form reached from
    the word, itself without a form); n (uses); n_near (words one edit away);
    form_n (uses of the form).
    """
    words = stored(occurrences.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= LEAST_COUNT), "word-counts")
    pairs = stored(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (both.join(words.select(F.col("word").alias("b"), "n"), "b").groupBy(F.col("a").alias("word"))
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("top")))
    is_form = -F.col("top.less") >= FORM_RATIO * F.col("n")
    found = stored(words.join(best, "word", "left")
                   .select("word", F.when(is_form, F.col("top.b")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(is_form, -F.col("top.less")).alias("form_n")), "word-forms")
    roots = _last_forms(found.where("form IS NOT NULL"))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
