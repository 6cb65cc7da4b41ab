"""Finding benchmark passages in documents by a prefix-filtered set join.

Every run of 13 words of a benchmark item is a window (a shorter item is one
window).  A document contains a window only if it contains all its shingles of
three words, so looking for the window's rarest shingle, counted over all
documents, finds every candidate.  A candidate must fit into the document at
the place the shingle's position implies, and is then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunmeter.llm.columns import spaced_tokens, split_spaced, stored
from sunmeter.operators.joins import broadcast_if_small

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
BLOCK_ROWS = 100_000  # windows sent to every executor at a time, some 30 MB


def _words(text: str = "text") -> Column:
    return split_spaced(spaced_tokens(F.col(text)))


def _shingles(words: str, width: int) -> str:
    """SQL for the hashes of all runs of ``width`` words, in order."""
    if width == 1:
        return f"transform({words}, w -> xxhash64(w))"
    n = f"greatest(size({words}) - {width - 1}, 0)"
    shorter = f"slice({words}, 1, {n})" if width == 2 else _shingles(words, width - 1)
    if width > 2:
        shorter = f"slice({shorter}, 1, {n})"
    return f"zip_with({shorter}, slice({words}, {width}, {n}), (a, b) -> xxhash64(a, b))"


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct (``item_id``, ``window``) of a table with ``item_id`` and ``text``."""
    return (benchmark.select("item_id", _words().alias("words")).where("size(words) > 0")
            .select("item_id", F.explode(F.expr(f"""transform(
                sequence(1, greatest(1, size(words) - {WINDOW_WORDS - 1})),
                s -> slice(words, s, {WINDOW_WORDS}))""")).alias("window")).distinct())


def _marked_documents(docs: DataFrame, shingles: DataFrame, width: int) -> DataFrame:
    """Where the benchmark's shingles stand in documents, from one scan.

    One row per document and place: ``row`` (a hash of id and text),
    ``doc_id``, ``n_words``, ``at`` (from 0) and ``shingle``; and one row per
    document whose ``shingle`` is null.  All letters are lower-cased here, not
    just A-Z, which is faster and only adds candidates.  The words themselves
    stay behind: each of these many rows would carry a copy of them.
    """
    # A capital sigma becomes another letter at a word's end, which depends on what surrounds the word.
    text = F.replace(F.lower(F.coalesce("text", F.lit(""))), F.lit("ς"), F.lit("σ"))
    words = F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    places = (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), words.alias("words"))
              .withColumn("n_words", F.size("words"))
              .withColumn("shingles", F.expr(f"concat({_shingles('words', width)}, array(cast(null as bigint)))"))
              # The outer form, since Spark would compute the plain form's array twice to skip empty ones.
              .select("doc_id", "row", "n_words", F.posexplode_outer("shingles").alias("at", "shingle")))
    known = shingles.select(F.col("shingle").alias("known")).distinct()
    parts = [places.join(F.broadcast(block), F.col("shingle") == F.col("known"), "left")
             .where("known IS NOT NULL" if k else "known IS NOT NULL OR shingle IS NULL").drop("known")
             for k, block in enumerate(_blocks(known, "known"))]
    return _union(parts)


def _blocks(rows: DataFrame, key: str) -> list[DataFrame]:
    """Split rows into blocks small enough to broadcast."""
    n = max(1, -(-rows.count() // BLOCK_ROWS))
    return [rows] if n == 1 else [rows.where(F.pmod(F.xxhash64(key), F.lit(n)) == k) for k in range(n)]


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _candidates(marks: DataFrame, placed: DataFrame) -> DataFrame:
    """Places of the windows' rarest shingles: row, start (from 1), window.

    ``placed`` lists every shingle of every window with its offset.
    """
    counts = marks.where("shingle IS NOT NULL").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = (placed.join(counts, "shingle").groupBy("window")
              .agg(F.min(F.struct("n", "offset", "shingle")).alias("rarest"), F.count(F.lit(1)).alias("n_found"))
              # A window with a shingle that no document has stands nowhere.
              .join(placed.groupBy("window").agg(F.count(F.lit(1)).alias("n_shingles")), "window")
              .where("n_found = n_shingles").select("window", "rarest.shingle", "rarest.offset"))
    start = F.col("at") - F.col("offset") + 1
    fits = (start >= 1) & (start + F.size("window") <= F.col("n_words") + 1)
    return marks.join(broadcast_if_small(rarest, row_bytes=300), "shingle").where(fits).select(
        "row", start.alias("start"), "window")


def mark_benchmark(docs: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scan the documents for the windows' shingles.

    Returns the documents (row, doc_id, n_words) and the candidate places of
    windows in them (row, start, window), both stored.
    """
    sized = windows.withColumn("width", F.least(F.size("window"), F.lit(SHINGLE_WORDS)))
    widths = sorted({SHINGLE_WORDS} | {r.width for r in sized.select("width").distinct().collect()})
    candidates = []
    for width in reversed(widths):
        lowered = sized.where(F.col("width") == width).select("window", F.expr("transform(window, w -> replace(lower(w), 'ς', 'σ')) as low"))
        placed = stored(lowered.select("window", F.posexplode_outer(F.expr(_shingles("low", width)))
                                       .alias("offset", "shingle")), "window-shingles")
        marks = stored(_marked_documents(docs, placed, width), "benchmark-marks")
        if width == SHINGLE_WORDS:
            documents = marks.where("shingle IS NULL").select("row", "doc_id", F.col("n_words").cast("long"))
        candidates.append(_candidates(marks, placed))
    return documents, stored(_union(candidates).distinct(), "window-candidates")


def _standing(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidates whose words all agree: row, start, window."""
    places = stored(candidates.groupBy(F.col("row").alias("_row"))
                    .agg(F.collect_list(F.struct("start", "window")).alias("places")), "candidates-by-document")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").join(
        broadcast_if_small(places, row_bytes=64, extra_bytes=F.size("places") * 200),
        F.col("row") == F.col("_row"))
    same = "filter(places, p -> slice(words, p.start, size(p.window)) = p.window)"
    return (texts.select("row", "places", _words().alias("words")).select("row", F.explode_outer(F.expr(same)).alias("p"))
            .where("p IS NOT NULL").select("row", "p.start", "p.window").distinct())


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in every document.

    One row per input row: row (hash of id and text), doc_id, n_words, n_hit
    (words inside any found window) and item_ids (sorted as strings).  Items
    or documents without words, such as null ones, match nothing; items with a
    null id count as hits but are not listed.
    """
    items = stored(item_windows(benchmark), "item-windows")
    documents, candidates = mark_benchmark(docs, items.select("window").distinct())
    found = stored(_standing(docs, candidates).select(
        "row", "start", F.size("window").alias("n"), F.xxhash64("window").alias("window_id")), "found-windows")
    # Spans in order of their start: each adds what reaches beyond the ones before.
    covered = F.expr("""aggregate(sort_array(collect_set(struct(start, start + n as end))), struct(0 as n, 0 as end),
        (s, x) -> struct(s.n + greatest(0, x.end - greatest(x.start, s.end)) as n, greatest(s.end, x.end) as end)).n""")
    hit = found.groupBy("row").agg(covered.cast("long").alias("n_hit"))
    owners = items.select(F.xxhash64("window").alias("window_id"), F.col("item_id").cast("string").alias("item_id"))
    listed = (found.select("row", "window_id").distinct().join(owners, "window_id").groupBy("row")
              .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return documents.join(hit.join(listed, "row"), "row", "left").select(
        "row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty comes from benchmark items."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    bad = (contamination(docs, benchmark).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
           .select(F.col("row").alias("_row")).distinct())
    bad = broadcast_if_small(stored(bad, "contaminated"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))
    return rows.join(bad, F.col("row") == F.col("_row"), "left_anti").select("doc.*")
