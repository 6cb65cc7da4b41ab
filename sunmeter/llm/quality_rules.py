"""Rule-based quality filtering kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the
measurements and one bit per failed rule; a policy is a set of rules, so
trying another policy, or asking what each rule of a policy costs, needs
only bitwise operations on the ledger and never reads the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunmeter.llm.columns import spaced_words, split_spaced

SYMBOLS = "#*$%&|<>"
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """One check: ``fails`` is an SQL condition over the measurements."""
    name: str
    fails: str


# A rule's position is its bit in the ledger: append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > 3 * n_words"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 25 * n_words"),
    Rule("duplicate_lines", "n_dup_lines > 3 AND 10 * n_dup_lines > 3 * n_lines"),
    Rule("shouting", "10 * n_upper > 6 * word_chars"),
)

# Versioned policies: the rules whose failure rejects a document.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "many_symbols", "odd_word_length", "duplicate_lines", "shouting"),
}


def policy_mask(policy: str) -> int:
    """The policy's rules as a bit mask over the ledger's ``failed`` column."""
    names = [rule.name for rule in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def ledger(docs: DataFrame) -> DataFrame:
    """Measure every document and record which rules it fails.

    Returns one row per input row: ``doc`` (the input row as a struct, so its
    column names never clash), the measurements (long) and ``failed`` (bit k
    set when ``RULES[k]`` failed).  A null or empty text measures 0
    throughout; repeated rows are measured one by one.

    ``n_repeat_words`` counts the words inside windows of eight words that
    occur at least twice in the text.  A window's hash is built from those of
    its halves.  Windows are sorted by (hash, position),
    which makes equal ones neighbours; repeated positions in ascending order
    then add ``least(8, gap to the next)`` words each.
    """
    text = F.coalesce("text", F.lit(""))
    words = (docs.select(F.struct("*").alias("doc"), text.alias("text"))
             .withColumn("spaced", spaced_words(F.col("text")))
             .withColumn("words", split_spaced(F.col("spaced")))
             .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
             .withColumn("pairs", _joined("words", 1)).withColumn("fours", _joined("pairs", 2))
             # A text without repeated runs of four words has none of eight.
             .withColumn("windows", F.when(F.size(F.array_distinct("fours")) < F.size("fours"), _joined("fours", 4))
                         .otherwise(F.array().cast("array<bigint>"))))
    repeats = (words
               .withColumn("sorted", F.expr("""if(size(array_distinct(windows)) = size(windows), array(),
                   sort_array(transform(windows, (h, i) -> struct(h as h, i as i))))"""))
               .withColumn("starts", F.expr("""sort_array(array_distinct(flatten(zip_with(
                   slice(sorted, 1, greatest(size(sorted) - 1, 0)), slice(sorted, 2, greatest(size(sorted) - 1, 0)),
                   (a, b) -> if(a.h = b.h, array(a.i, b.i), array())))))""")))
    n_words = F.size("words")
    measured = repeats.select(
        "doc",
        n_words.cast("long").alias("n_words"),
        (F.length("spaced") - F.greatest(n_words - 1, F.lit(0))).cast("long").alias("word_chars"),
        _count_of(SYMBOLS).alias("n_symbols"),
        _count_of("A-Z").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""if(size(starts) = 0, 0L, aggregate(zip_with(
            slice(starts, 1, greatest(size(starts) - 1, 0)), slice(starts, 2, greatest(size(starts) - 1, 0)),
            (a, b) -> least(8, b - a)), 8L, (n, x) -> n + x))""").alias("n_repeat_words"))
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(0).cast("long"))
    # The row number never changes the bits.  It keeps Spark from moving a filter on them
    # below the measurements, where it would compute each of these many times.
    never = F.when(F.monotonically_increasing_id() < 0, 1).otherwise(0).cast("long")
    return measured.withColumn("failed", failed.bitwiseOR(never))


def _joined(hashes: str, step: int) -> Column:
    """Hashes of runs twice as long: each joined with the one ``step`` places on."""
    left = f"greatest(size({hashes}) - {step}, 0)"
    return F.expr(f"""zip_with(slice({hashes}, 1, {left}), slice({hashes}, {step + 1}, {left}),
        (a, b) -> xxhash64(a, b))""")


def _count_of(characters: str) -> Column:
    """Characters of the text that belong to the character class."""
    return (F.length("text") - F.length(F.regexp_replace("text", f"[{characters}]+", ""))).cast("long")


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def keep_good(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass the policy, with their own columns unchanged."""
    return ledger(docs).where(passes(policy)).select("doc.*")


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does to a ledger.

    Columns: rule, n_failed (documents failing it), n_only (documents that
    would be kept if this rule alone were dropped).  The ledger is first
    counted by its failure bits, at most one row per combination of rules.
    """
    mask = policy_mask(policy)
    combos = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, r in enumerate(RULES) if r.name in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (combos.select("bits", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only")))
