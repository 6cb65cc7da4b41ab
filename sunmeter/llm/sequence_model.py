"""A hidden Markov language model that scores whole texts.

Each token is written by one of ``STATES`` latent states.  A state writes a
*symbol*: one of the ``OWN`` most frequent words, the end of the text, or a
class of all other words with the same ending.  The word itself then follows
from its class by its count in the training texts.  Emission tables thus keep
their size while the counted vocabulary grows with the corpus.

Training is Baum-Welch.  Every round, each Spark task runs the forward and
backward recursions over its texts and returns expected counts of symbols and
transitions, which Spark adds up.  Scoring runs the scaled forward recursion
over whole texts, which gives their exact likelihood under the model.

Word counts are a table.  The ``LEXICON`` most frequent words go to every task;
only the other words of a text are moved to be joined with their counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunmeter.llm.columns import stored

STATES, ROUNDS = 8, 5
LEXICON, OWN, CLASSES = 1 << 17, 1 << 13, 256
LONGEST_WORD = 64  # bytes of a word in the lexicon
BLOCK = 512  # tokens; longer texts are trained on as several sequences
TOKENS_AT_A_TIME = 1 << 18  # bounds a task's memory in training
SMOOTHING = 10.0  # weight of the symbols' overall frequencies in each state
END = OWN + CLASSES  # symbol that ends every text
SYMBOLS = END + 1


def _coded(docs: DataFrame, *columns: str) -> DataFrame:
    """The texts in UTF-8, null ones empty, after other columns."""
    return docs.select(*columns, F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _words(text: bytes) -> list[bytes]:
    """The words between ASCII white space, A-Z lower-cased."""
    return text.lower().split()


def word_class(word: bytes) -> int:
    """The class of a word outside the most frequent ones: its last two bytes, hashed."""
    return OWN + zlib.crc32(word[-2:]) % CLASSES


@dataclass
class Lexicon:
    """Word counts of the training texts and what every task needs of them."""

    counts: DataFrame  # word, n, common (whether in the lexicon)
    n_texts: int
    n_tokens: int  # with the ends of texts
    n_words: int  # distinct ones, with the end
    index: dict[bytes, int]  # the lexicon's words by falling count
    uses: np.ndarray  # their counts
    symbols: np.ndarray  # their symbols
    class_size: np.ndarray  # per symbol: what a class's smoothed word counts add up to, 1 for other symbols
    frequency: np.ndarray  # smoothed share of each symbol in the training tokens


def count_words(docs: DataFrame) -> Lexicon:
    """Count the words of all texts; null texts are empty ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0).to_pylist():
                found.update(_words(text))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = stored(_coded(docs).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    # The least count of the lexicon follows from a histogram with eight bars per doubling.
    bar = F.floor(F.log2("n") * 8).cast("int")
    room, least = LEXICON, None
    for row in counts.groupBy(bar.alias("bar")).count().orderBy(F.desc("bar")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["bar"]
    common = (bar >= least) & (F.length("word") <= LONGEST_WORD) if least is not None else F.lit(False)
    counts = counts.withColumn("common", common)
    top = sorted(((-r["n"], bytes(r["word"])) for r in counts.where("common").collect()))
    index = {word: i for i, (_, word) in enumerate(top)}
    uses = np.array([-n for n, _ in top], np.int64)
    symbols = np.array([i if i < OWN else word_class(word) for i, (_, word) in enumerate(top)], np.uint16)
    last_two = F.when(F.length("word") > 2, F.substring("word", -2, 2)).otherwise(F.col("word"))
    ending = (F.crc32(last_two) % CLASSES + OWN).cast("int")
    # Every class has one more for all words never seen.
    class_size = np.ones(SYMBOLS)
    for row in counts.groupBy(ending.alias("symbol")).agg(F.sum(F.col("n") + 1).alias("size")).collect():
        class_size[row["symbol"]] += row["size"]
    for word in list(index)[:OWN]:
        class_size[word_class(word)] -= uses[index[word]] + 1
    n_texts = docs.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequency = class_size.copy()
    frequency[:OWN] = 0
    frequency[:min(OWN, len(uses))] = uses[:OWN]
    frequency[END] = n_texts + 1
    return Lexicon(counts, n_texts, total[0] + n_texts, total[1] + 1, index, uses, symbols, class_size,
                   frequency / frequency.sum())


@dataclass
class Model:
    """Start, transition and emission probabilities over a lexicon."""

    lexicon: Lexicon
    start: np.ndarray  # states
    moves: np.ndarray  # states x states
    emits: np.ndarray  # states x symbols


def in_steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order in which sequences laid end to end are walked side by side.

    Returns the sequences from the longest on, the positions of all first
    tokens, then all second ones and so on, and where each step begins.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    lengths = lengths[longest_first]
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.argsort(step, kind="stable")
    steps = np.concatenate([[0], np.cumsum(np.bincount(step))]) if len(step) else np.zeros(1, int)
    return longest_first, (np.repeat(starts, lengths) + step)[order], steps


def log_likelihood(symbols: np.ndarray, lengths: np.ndarray, start: np.ndarray, moves: np.ndarray,
                   emits: np.ndarray) -> np.ndarray:
    """Log10 likelihood of sequences laid end to end, by the scaled forward recursion."""
    sequences, order, steps = in_steps(lengths)
    symbols, total = symbols[order], np.zeros(len(lengths))
    state = np.repeat(start[:, None], len(lengths), 1)
    for k, (low, high) in enumerate(zip(steps.tolist(), steps[1:].tolist())):
        state = state[:, :high - low]
        state = (moves.T @ state if k else state) * emits[:, symbols[low:high]]
        scale = state.sum(0)
        state /= scale
        total[:high - low] += np.log10(scale)
    out = np.empty(len(lengths))
    out[sequences] = total
    return out


def expected_counts(symbols: np.ndarray, lengths: np.ndarray, start: np.ndarray, moves: np.ndarray,
                    emits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, transitions and emissions of sequences laid end to end
    (forward-backward recursion)."""
    _, order, steps = in_steps(lengths)
    symbols, steps = symbols[order], steps.tolist()
    emitted = emits[:, symbols]
    ahead, state = np.empty_like(emitted), np.repeat(start[:, None], len(lengths), 1)
    for k, (low, high) in enumerate(zip(steps, steps[1:])):
        state = state[:, :high - low]
        state = (moves.T @ state if k else state) * emitted[:, low:high]
        scale = state.sum(0)
        state /= scale
        ahead[:, low:high] = state
        emitted[:, low:high] /= scale
    # What a state sees behind it: its next token's share, moved back one step.
    behind = np.ones_like(emitted)
    moved = np.zeros_like(moves)
    for k in range(len(steps) - 3, -1, -1):
        low, high = steps[k + 1], steps[k + 2]
        here = slice(steps[k], steps[k] + high - low)
        seen = emitted[:, low:high] * behind[:, low:high]
        behind[:, here] = moves @ seen
        moved += ahead[:, here] @ seen.T
    belief = ahead * behind
    written = np.stack([np.bincount(symbols, weights, SYMBOLS) for weights in belief])
    return belief[:, :steps[1]].sum(1), moves * moved, written


def _symbols(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Every text's symbols as unsigned 16-bit integers, stored."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(lexicon.index, lexicon.symbols.tolist())))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol_of = shared.value.get
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                words = _words(text)
                symbols = np.fromiter(map(symbol_of, words, repeat(-1)), np.int32, len(words))
                unlisted = np.flatnonzero(symbols < 0)
                symbols[unlisted] = [word_class(words[i]) for i in unlisted.tolist()]
                found.append(np.append(symbols, END).astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["symbols"])

    return stored(_coded(docs).mapInArrow(encode, "symbols binary"), "text-symbols")


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The batch's texts as sequences of at most ``BLOCK`` tokens, some at a time."""
    some, size = [], 0
    for text in batch.column(0).to_pylist() + [None]:
        if some and (text is None or size > TOKENS_AT_A_TIME):
            lengths = np.concatenate([np.full(-(-len(t) // 2 // BLOCK), BLOCK) for t in some])
            lengths[np.cumsum([-(-len(t) // 2 // BLOCK) for t in some]) - 1] = [(len(t) // 2 - 1) % BLOCK + 1 for t in some]
            yield np.frombuffer(b"".join(some), "<u2"), lengths
            some, size = [], 0
        if text is not None:
            some.append(text)
            size += len(text) // 2


def learn(docs: DataFrame, rounds: int = ROUNDS, seed: int = 7) -> Model:
    """Count the words of all texts and train the latent states on all of them."""
    lexicon = count_words(docs)
    texts = _symbols(docs, lexicon)
    rng = np.random.default_rng(seed)
    emits = lexicon.frequency * rng.uniform(0.5, 1.5, (STATES, SYMBOLS))
    model = Model(lexicon, np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES),
                  emits / emits.sum(1, keepdims=True))
    columns = [f"s{k}" for k in range(STATES)]
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(
            [table.astype(np.float32) for table in (model.start, model.moves, model.emits)])

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            # Rows: emissions by symbol, then transitions by state, then starts.
            total = np.zeros((SYMBOLS + STATES + 1, STATES))
            for batch in batches:
                for symbols, lengths in _blocks(batch):
                    started, moved, written = expected_counts(symbols, lengths, *shared.value)
                    total += np.concatenate([written.T, moved, started[None]])
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(STATES))], ["of", *columns])

        sums = (texts.mapInArrow(expect, "of long, " + ", ".join(f"{c} double" for c in columns))
                .groupBy("of").agg(*(F.sum(c).alias(c) for c in columns)))
        total = np.zeros((SYMBOLS + STATES + 1, STATES))
        for row in sums.collect():
            total[row["of"]] = row[1:]
        written, moved, started = total[:SYMBOLS], total[SYMBOLS:-1] + 1 / STATES, total[-1] + 1 / STATES
        written = written.T + SMOOTHING * lexicon.frequency
        model = Model(lexicon, started / started.sum(), moved / moved.sum(1, keepdims=True), written / written.sum(1, keepdims=True))
    return model


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text under the model and under plain word counts.

    Null texts are empty ones, which consist of their end only.  Adds to doc_id:
    n_tokens (words and the end), n_known (tokens that the training texts have),
    train_tokens, base_score (log10 probability by smoothed word counts alone)
    and score (log10 probability by the model).  Repeated rows are kept, other
    columns ignored.
    """
    lexicon = model.lexicon
    shared = docs.sparkSession.sparkContext.broadcast(
        (lexicon.index, np.log10(lexicon.uses + 1.0), lexicon.symbols, np.log10(lexicon.class_size), model.start, model.moves, model.emits))
    end = (np.log10(lexicon.n_texts + 1.0), int(lexicon.n_texts > 0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, counts, symbol_of, class_size, *states = shared.value
        for batch in batches:
            symbols, rows = [], []
            for text in batch.column(1).to_pylist():
                words = _words(text)
                places = np.fromiter(map(index.get, words, repeat(-1)), np.int32, len(words))
                found = places[places >= 0]
                of = np.full(len(words) + 1, END, np.uint16)
                of[:-1][places >= 0] = symbol_of[found]
                rare = [words[i] for i in np.flatnonzero(places < 0).tolist()]
                of[:-1][places < 0] = [word_class(w) for w in rare]
                in_class = counts[found[found >= OWN]].sum() - class_size[of].sum()
                symbols.append(of)
                rows.append((len(of), len(found) + end[1], counts[found].sum() + end[0], in_class, list(Counter(rare).items())))
            lengths = np.array([len(s) for s in symbols], np.int64)
            likely = log_likelihood(np.concatenate(symbols), lengths, *states) if symbols else np.empty(0)
            n_tokens, n_known, base, in_class, rare = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(likely + np.array(in_class, float)),
                 pa.array([[{"word": w, "uses": n} for w, n in r] for r in rare], pa.list_(pa.struct([("word", pa.binary()), ("uses", pa.int64())])))],
                ["doc_id", "n_tokens", "n_known", "base", "likely", "rare"])

    scored = _coded(docs, "doc_id").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base double, likely double, rare array<struct<word: binary, uses: long>>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    # Words that the training texts lack add log10(0 + 1), nothing.
    rare = (scored.select("row", F.inline("rare")).join(lexicon.counts.where("NOT common").select("word", "n"), "word")
            .groupBy("row").agg(F.sum("uses").alias("known"), F.sum(F.col("uses") * F.log10(F.col("n") + 1)).alias("counts")))
    known, counts = F.coalesce("known", F.lit(0)), F.coalesce("counts", F.lit(0.0))
    per_token = float(np.log10(lexicon.n_tokens + lexicon.n_words + 1))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + counts - F.col("n_tokens") * per_token).alias("base_score"), (F.col("likely") + counts).alias("score")))
