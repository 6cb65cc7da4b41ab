"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Each of its documents is then
expected to be copied ``target / source size`` times: the expected copies are
summed up in a fixed order, one offset is added, and a document is emitted once
for every whole number its own share of the sum crosses.  A document is thus
copied the rounded-down or rounded-up expected number of times, and the source
as a whole comes out at its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunmeter.llm.columns import spaced_words, stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5  # words of the mix per word of the input
MAX_COPIES = 2  # most times a source's words, and so a document, may be repeated
STRANDS = 256  # parts of a source's size class that are numbered separately, so no task holds a whole source


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null and for texts of white space only."""
    spaced = spaced_words(text)
    return F.when(spaced == "", F.lit(0)).otherwise(
        F.length(spaced) - F.length(F.translate(spaced, " ", "")) + 1).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """Target words per source from a table with ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and
    share ``total_share`` of all words.  No target exceeds ``max_copies``
    times its source's words; what a capped source leaves is shared again by
    weight.  Sources are taken by rising ``size / weight``, the order in which
    they hit the cap, so running sums settle all rounds at once.  Columns:
    source, source_size, target (double).  The windows run over one row per
    source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_copies))))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    rate = ((F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    capped = per_source.withColumn("rate", rate).withColumn("capped", F.col("most") <= F.col("weight") * F.col("rate"))
    # The first source under its cap has the final rate; it only falls from there on.
    final_rate = F.max(F.when(~F.col("capped"), F.col("rate"))).over(everything)
    return capped.select("source", "source_size",
                         F.when(F.col("capped"), F.col("most")).otherwise(F.col("weight") * final_rate).alias("target"))


def _strand(seed: int) -> list[Column]:
    """Keys of the part of a source that a document is numbered in."""
    return [F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
            F.floor(F.log2(F.col("size") + 1) * 4).alias("size_class"),
            F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(STRANDS)).alias("strand")]


STRAND = ["source_key", "size_class", "strand"]


def mixing_plan(sizes: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """Targets, and where each strand starts in its source's running sum.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words).  The result has
    at most a few thousand rows per source, however many documents it holds.
    """
    before = Window.partitionBy("source_key").orderBy("size_class", "strand").rowsBetween(
        Window.unboundedPreceding, -1)
    targets = source_targets(sizes, **shares).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "source_size", "target")
    return (sizes.groupBy(*_strand(seed)).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
            .join(targets, "source_key"))


def count_copies(rows: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``doc_id``,
    ``source`` and ``size``.

    Documents of a source are numbered by size class, strand (a hash of
    ``doc_id``) and size.  Neighbours then have like sizes, which keeps the
    words taken close to the target, and no task sorts more than one strand.
    Reruns give the same copies; rows alike in ``doc_id``, ``source`` and
    ``size`` are interchangeable.
    """
    in_strand = Window.partitionBy(*STRAND).orderBy("size", "doc_id")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A multiple of 1/1024, so that whole expected copies add up exactly.
    offset = (F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1023)) + 1) / 1024.0
    numbered = (rows.select("*", *_strand(seed)).join(plan, STRAND)
                .withColumn("position", F.col("n_before") + F.row_number().over(in_strand))
                .withColumn("expected", expected))
    crossed = (F.floor(offset + F.col("position") * F.col("expected"))
               - F.floor(offset + (F.col("position") - 1) * F.col("expected")))
    return (numbered.withColumn("copies", F.least(crossed, F.ceil("expected")).cast("long"))
            .drop(*STRAND, "n_before", "position", "expected"))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of every document, stored."""
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixed corpus: the documents, each repeated as often as it was drawn.

    Keeps the input's columns.  Null sources form one source; documents
    without words are drawn like any other of their source.
    """
    plan = stored(mixing_plan(sized(docs)), "mixing-plan")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    drawn = count_copies(rows, plan).where(F.col("copies") > 0)
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
