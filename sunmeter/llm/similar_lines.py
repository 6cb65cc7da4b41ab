"""Lines that repeat earlier ones, exactly or within a few edits.

Two lines within ``EDITS`` edits of each other share at least one of ``EDITS +
1`` equal segments, shifted by no more than the edits before and after it
allow.  Every distinct line is indexed under its own segments and looks up the
matching substrings for its own and the slightly shorter lengths.  Pairs that
also agree in their letter counts are verified by edit distance.

In a line under ``LONG`` characters two edits change too much, so a pair with
such a line may differ by one.  Lines one edit apart are equal once at most one
character is left out of each, so short lines meet under all those forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunmeter.llm.columns import stored
from sunmeter.operators.fleet import connected_components
from sunmeter.operators.joins import broadcast_if_small
from sunmeter.session import checkpoint_root

EDITS = 2
LONG = 24  # characters; a pair with a shorter line may differ by one edit
CHARS_PER_EDIT = 12  # a line may replace another with so many characters for each edit
LETTERS = "etaoinshrd"  # letters counted, each modulo 8 in three bits

# SQL for a text without its repeated lines: flags for all lines up to the last
# one listed, blank ones included, are laid beside the text's lines.
KEPT = r"""array_join(zip_with(split(text, '\n'), flatten(transform(lines, (x, i) -> array_append(
    array_repeat(false, x.at - coalesce(get(lines, i - 1).at, -1) - 1), x.repeated))),
    (line, gone) -> if(gone, null, line)), '\n')"""


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a visible character: row, doc_id, at (from 0), line."""
    text = F.split(F.coalesce("text", F.lit("")), "\n")
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.posexplode_outer(text).alias("at", "line"))
            .withColumn("line", F.btrim("line", F.lit(" \t\x0b\f\r"))).where("line != ''"))


def _letter_counts() -> str:
    """SQL for the line's letter counts, packed into one long."""
    return " | ".join(f"shiftleft((length(line) - length(replace(line, '{c}', ''))) & 7L, {3 * k})"
                      for k, c in enumerate(LETTERS))


def _segments() -> str:
    """SQL for the keys a line is indexed under."""
    n = EDITS + 1
    return "array(" + ", ".join(
        f"xxhash64(n, {i}, substring(line, n * {i} div {n} + 1, n * {i + 1} div {n} - n * {i} div {n}))"
        for i in range(n)) + ")"


def _probes() -> str:
    """SQL for the keys a line looks up: for each length it may match and each
    segment, the substrings at every shift the remaining edits allow."""
    n, keys = EDITS + 1, []
    for less in range(EDITS + 1):
        size = f"(n - {less})"
        for i in range(n):
            low, high = max(-i, less - (EDITS - i)), min(i, less + (EDITS - i))
            keys += [f"xxhash64({size}, {i}, substring(line, {size} * {i} div {n} + 1 + {shift}, "
                     f"{size} * {i + 1} div {n} - {size} * {i} div {n}))" for shift in range(low, high + 1)]
    return f"array({', '.join(keys)})"


def _shortened() -> str:
    """SQL for the keys of a line as it is and without each one of its characters."""
    return ("array_distinct(array_append(transform(sequence(1, n), i -> "
            "xxhash64(concat(left(line, i - 1), substring(line, i + 1)))), xxhash64(line)))")


def similar_line_links(lines: DataFrame) -> DataFrame:
    """Pairs (src, dst) of different lines within ``EDITS`` edits, or one edit
    if either is under ``LONG`` characters; src is the smaller id."""
    return _judged_links(lines).drop("same")


def _judged_links(lines: DataFrame) -> DataFrame:
    """The links of ``similar_line_links`` and whether one line can stand for the
    other (``same``).

    It can if both are equal but for punctuation at their end, or have the same
    digits and at most one edit in ``CHARS_PER_EDIT`` characters.

    ``lines`` has ``id`` (the same for equal lines only) and ``line``.  Repeated
    lines are dropped after their keys are made, which moves less than the text.
    """
    # A line of just LONG characters also looks up those one character shorter.
    segments = f"if(n < {LONG}, {_shortened()}, {_segments()})"
    probes = f"case when n < {LONG} then {_shortened()} when n = {LONG} then concat({_probes()}, {_shortened()}) else {_probes()} end"
    keyed = stored(lines.withColumn("n", F.length("line"))
                   .select("id", F.expr(_letter_counts()).alias("letters"), F.expr(segments).alias("segments"),
                           F.expr(probes).alias("probes")).dropDuplicates(["id"]), "line-keys")
    index = keyed.select(F.col("id").alias("a"), F.col("letters").alias("of_a"), F.explode("segments").alias("key"))
    probe = keyed.select(F.col("id").alias("b"), F.col("letters").alias("of_b"), F.explode("probes").alias("key"))
    ones = sum(1 << 3 * k for k in range(len(LETTERS)))
    apart = "(of_a ^ of_b)"
    # An edit changes the counts of two letters at most.
    alike = f"bit_count(({apart} | shiftright({apart}, 1) | shiftright({apart}, 2)) & {ones}L) <= {2 * EDITS}"
    pairs = stored(index.join(probe, "key").where("a != b").where(alike)
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    used = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = stored(lines.join(used, "id").select("id", "line").dropDuplicates(["id"]), "compared-lines")
    shorter, edits = F.least(F.length("line_a"), F.length("line_b")), F.levenshtein("line_a", "line_b", EDITS)

    def without(pattern: str, of: str) -> Column:
        return F.regexp_replace(of, pattern, "")

    ending, no_digit = r"\p{P}+$", r"[^\p{N}]"
    same = (((without(ending, "line_a") == without(ending, "line_b")) & (without(ending, "line_a") != ""))
            | ((without(no_digit, "line_a") == without(no_digit, "line_b")) & (edits * CHARS_PER_EDIT <= shorter)))
    allowed = F.when(shorter < LONG, 1).otherwise(EDITS)
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b")
            .where(edits.between(0, allowed)).select(F.col("a").alias("src"), F.col("b").alias("dst"), same.alias("same")))


def _line_classes(places: DataFrame, links: DataFrame) -> DataFrame:
    """Every line that occurs again or has links: id, class_id (smallest id of
    its class), n_links and ``first``, the place of what stands for it: the class's
    first line if that can, else its own first occurrence."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "same"))
    linked = (connected_components(links).withColumnRenamed("node", "id")
              .join(both.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n_links")), "id"))
    place = F.struct("doc_id", "row", "at")
    lines = (places.groupBy("id").agg(F.min(place).alias("low"), F.max(place).alias("high"))
             .join(linked, "id", "left").where("component IS NOT NULL OR low != high")
             .select("id", "low", F.coalesce("component", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    lines = stored(lines, "lines-found-again")
    heads = lines.groupBy("class_id").agg(F.min(F.struct("low", "id")).alias("head"))
    replaced = both.where("same").select(F.col("src").alias("id"), F.col("dst").alias("by"))
    lines = lines.join(heads, "class_id").withColumn("by", F.col("head.id"))
    return (lines.join(replaced.withColumn("stands", F.lit(True)), ["id", "by"], "left")
            .select("id", "class_id", "n_links", F.when(F.col("stands"), F.col("head.low")).otherwise(F.col("low")).alias("first")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document's lines with their classes, and its text without repeats.

    Lines linked by at most ``EDITS`` edits (one for short lines), directly or
    through others, are one class.  A line is repeated if an equal one comes
    earlier, by document id and place, or if the first line of its class is
    linked to it and can stand for it: lines with other digits, or short ones
    with another letter, stay.  Columns: doc_id, n_lines, n_repeated, lines and
    kept (the text without repeated lines).  ``lines`` has at (from 0),
    class_id, n_links (different lines linked to this one) and repeated.  Blank
    lines are kept and not counted.  Null texts have no lines and stay null; null ids
    come first.
    """
    checkpoint_root(docs.sparkSession)
    places = stored(_lines(docs).select("row", "doc_id", "at", F.xxhash64("line").alias("id")), "line-places")
    links = stored(_judged_links(_lines(docs).select(F.xxhash64("line").alias("id"), "line")), "line-links")
    again = F.coalesce(F.struct("doc_id", "row", "at") != F.col("first"), F.lit(False))
    line = F.struct("at", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    again.alias("repeated"))
    # A set, as rows with equal id and text have the same places.
    per_row = (places.join(_line_classes(places, links), "id", "left").groupBy("row")
               .agg(F.sort_array(F.collect_set(line)).alias("lines")))
    none = F.array().cast(per_row.schema["lines"].dataType)
    return (docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).join(per_row, "row", "left")
            .withColumn("lines", F.coalesce("lines", none))
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.size(F.filter("lines", lambda x: x["repeated"])).cast("long").alias("n_repeated"),
                    "lines", F.expr(KEPT).alias("kept")))
