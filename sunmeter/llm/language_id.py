"""Language identification with a bidirectional gated recurrent network.

The network reads a text's UTF-8 bytes in both directions and gives every
position a probability for each language; a document's probabilities are the
mean of its positions'.  Texts are cut into runs of ``RUN`` bytes, which are
read side by side.  Training is plain numpy: backpropagation through time with
Adam, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunmeter.llm.columns import stored

RUN = 48  # bytes read in one go
UNITS = 8  # hidden units in each direction
SAMPLE_TEXTS = 128  # most texts per language to learn from
SAMPLE_CHARS, SAMPLE_PLACES = 2000, 8  # most characters of each of them, and the places they come from
STEPS, BATCH, RATE = 350, 256, 0.02
UNKNOWN = "und"


@dataclass
class Network:
    """``inputs`` (2, 256, 3 * UNITS) holds what each byte adds to the update
    gate, the reset gate and the candidate; ``hidden`` and ``bias`` what the
    state adds; ``out`` and ``out_bias`` map both states to languages.  Gates are
    (1 + tanh) / 2."""
    languages: list[str]
    inputs: np.ndarray
    hidden: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 3) -> Network:
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        return cls(languages, make(2, 256, 3 * UNITS), make(2, UNITS, 3 * UNITS), np.zeros((2, 3 * UNITS), np.float32),
                   make(2 * UNITS, len(languages)), np.zeros(len(languages), np.float32))

    def _step(self, way: int, codes: np.ndarray, state: np.ndarray) -> tuple:
        from_input = self.inputs[way][codes]
        from_state = state @ self.hidden[way] + self.bias[way]
        gates = np.tanh(from_input[:, :2 * UNITS] + from_state[:, :2 * UNITS]) * np.float32(0.5) + np.float32(0.5)
        update, reset = gates[:, :UNITS], gates[:, UNITS:]
        candidate = np.tanh(from_input[:, 2 * UNITS:] + reset * from_state[:, 2 * UNITS:])
        return candidate + update * (state - candidate), update, reset, candidate, from_state[:, 2 * UNITS:]

    def read(self, runs: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Language probabilities of every position; padding leaves states as they are."""
        n, length = runs.shape
        logits = np.zeros((length, n, len(self.languages)), np.float32)
        for way, order in enumerate((range(length), range(length - 1, -1, -1))):
            state, out = np.zeros((n, UNITS), np.float32), self.out[way * UNITS:(way + 1) * UNITS]
            for t in order:
                new = self._step(way, runs[:, t], state)[0]
                state = new if real[:, t].all() else np.where(real[:, t, None], new, state)
                logits[t] += state @ out
        logits += self.out_bias
        np.exp(logits - logits.max(2, keepdims=True), out=logits)
        return logits / logits.sum(2, keepdims=True)

    def gradients(self, runs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions of full runs."""
        n, length = runs.shape
        trace = []
        logits = np.zeros((length, n, len(self.languages)), np.float32) + self.out_bias
        orders = (range(length), range(length - 1, -1, -1))
        for way, order in enumerate(orders):
            state = np.zeros((n, UNITS), np.float32)
            steps = {}
            for t in order:
                steps[t] = (state, *self._step(way, runs[:, t], state))
                state = steps[t][1]
                logits[t] += state @ self.out[way * UNITS:(way + 1) * UNITS]
            trace.append(steps)
        wrong = np.exp(logits - logits.max(2, keepdims=True))
        wrong /= wrong.sum(2, keepdims=True)
        wrong[:, np.arange(n), labels] -= 1
        wrong /= n * length
        d_in, d_hidden, d_bias, d_out = map(np.zeros_like, (self.inputs, self.hidden, self.bias, self.out))
        for way, order in enumerate(orders):
            rows = slice(way * UNITS, (way + 1) * UNITS)
            carried = np.zeros((n, UNITS), np.float32)
            for t in reversed(order):
                before, after, update, reset, candidate, recurrent = trace[way][t]
                d_out[rows] += after.T @ wrong[t]
                d_state = carried + wrong[t] @ self.out[rows].T
                d_candidate = d_state * (1 - update) * (1 - candidate ** 2)
                d_update = d_state * (before - candidate) * 2 * update * (1 - update)
                d_reset = d_candidate * recurrent * 2 * reset * (1 - reset)
                to_input = np.concatenate([d_update, d_reset, d_candidate], 1)
                to_state = np.concatenate([d_update, d_reset, d_candidate * reset], 1)
                np.add.at(d_in[way], runs[:, t], to_input)
                d_hidden[way] += before.T @ to_state
                d_bias[way] += to_state.sum(0)
                carried = d_state * update + to_state @ self.hidden[way].T
        return [d_in, d_hidden, d_bias, d_out, wrong.sum((0, 1))]


def train(texts: list[str], labels: list[str], seed: int = 3) -> Network:
    """Fit a network; every language fills the same share of each batch."""
    rng = np.random.default_rng(seed)
    net = Network.fresh(sorted(set(labels)), seed)
    pools = [np.frombuffer(b" ".join(t.encode() for t, l in zip(texts, labels) if l == lang).ljust(RUN + 1), np.uint8)
             for lang in net.languages]
    weights = [net.inputs, net.hidden, net.bias, net.out, net.out_bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        goal = np.arange(step * BATCH, (step + 1) * BATCH) % len(pools)
        runs = np.stack([pools[k][i:i + RUN] for k in goal for i in [rng.integers(len(pools[k]) - RUN)]])
        rate = RATE * (1 - step / (STEPS + 1))
        for w, g, m, s in zip(weights, net.gradients(runs, goal), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def classify(net: Network, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Language and its probability for each text, from all of its bytes."""
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    coded = [(i, t.encode()) for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
    if not coded:
        return names, scores
    n_runs = [-(-len(c) // RUN) for _, c in coded]
    runs = np.frombuffer(b"".join(c.ljust(n * RUN, b"\0") for (_, c), n in zip(coded, n_runs)), np.uint8).reshape(-1, RUN)
    left = np.concatenate([np.minimum(RUN, len(c) - RUN * np.arange(n)) for (_, c), n in zip(coded, n_runs)])
    real = np.arange(RUN) < left[:, None]
    sums = np.concatenate([(net.read(runs[a:a + 4096], real[a:a + 4096]) * real[a:a + 4096].T[:, :, None]).sum(0)
                           for a in range(0, len(runs), 4096)])
    starts = np.concatenate([[0], np.cumsum(n_runs)[:-1]])
    pooled = np.add.reduceat(sums.astype(np.float64), starts)
    pooled /= pooled.sum(1, keepdims=True)
    for (i, _), p in zip(coded, pooled):
        names[i], scores[i] = net.languages[p.argmax()], float(p.max())
    return names, scores


def _excerpt() -> Column:
    """The text, or pieces from its beginning to its end if it is long."""
    size = SAMPLE_CHARS // SAMPLE_PLACES
    pieces = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PLACES - 1)), lambda k: F.substr(
        "text", 1 + F.floor(k * (F.length("text") - size) / (SAMPLE_PLACES - 1)).cast("int"), F.lit(size)))
    return F.when(F.length("text") <= SAMPLE_CHARS, F.col("text")).otherwise(F.array_join(pieces, " "))


def learn(docs: DataFrame) -> Network | None:
    """Train on rows with ``text`` and a non-null ``lang``.

    At most ``SAMPLE_TEXTS`` texts per language are taken, those with the
    smallest hash in each of as many hash slots.  None without such rows.
    """
    digest = F.xxhash64("text")
    rows = (docs.where("lang IS NOT NULL AND length(text) > 0")
            .select("lang", F.pmod(digest, F.lit(SAMPLE_TEXTS)).alias("slot"), digest.alias("digest"), "text"))
    chosen = stored(rows.groupBy("lang", "slot").agg(F.min("digest").alias("digest")), "language-sample")
    sample = (rows.join(F.broadcast(chosen), ["lang", "slot", "digest"])
              .select("lang", "digest", _excerpt().alias("text"))
              .distinct().orderBy("lang", "digest", "text").collect())
    return train([r.text for r in sample], [r.lang for r in sample]) if sample else None


def predict_languages(docs: DataFrame, net: Network | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document.

    Null texts and texts without a letter get ``und`` and 0, and so does
    everything if there is no network.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column("text").to_pylist() if net else [None] * part.num_rows
                names, scores = classify(net, texts)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), pa.array(scores)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
