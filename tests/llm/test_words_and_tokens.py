"""Word and token operators against brute-force versions (all texts are made up for the tests)."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from sunmeter.llm import (decontamination, language_id, sequence_model, similar_lines, spelling_variants, token_alignment,
                          token_files)

SCHEMA = "doc_id long, text string, n long, row string"
MIXED = ["Grüße aus Köln — naïve café!", "  two  spaces\n\n\tand tabs \n", "", None, "日本語のテキスト。 混ざった text", "a▁b", "don't 'll <s> </s> <|endoftext|>",
         "x" * 900, "नमस्ते दुनिया", " odd　spaces  ", " ", "İstanbul ΟΔΟΣ.ΑΘΗΝΑ"]


def test_aligned_tokens_match_a_walk_over_both(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    pair = token_alignment.TokenizerPair(*files)
    rng = random.Random(5)
    texts = MIXED + [" ".join(rng.choice([t for t in MIXED if t]) for _ in range(n)) for n in (3, 12, 60)]
    expected, links = [], []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        coded = f" {text}".encode()
        if b"".join(pair.bytes_b[i] for i in ids[1]) != coded:
            ids = [[], []]
        ends = [np.cumsum(sizes[i]).tolist() if i else [] for sizes, i in zip((pair.sizes_a, pair.sizes_b), ids)]
        groups, low = [], 0
        for high in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(t) for t, e in zip(i, end) if low < e <= high) for i, end in zip(ids, ends)))
            low = high
        starts = [[0, *end] for end in ends]
        links.append([(x, y) for x, s, e in zip(ids[0], starts[0], ends[0]) for y, t, f in zip(ids[1], starts[1], ends[1]) if s < f and t < e])
        expected.append([len(ids[0]), len(ids[1]), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""])
    counts = Counter(itertools.chain(*links))
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(n, highest[y])
    for row, found in zip(expected, links):
        row += [sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found)]
    docs = spark.createDataFrame([(i, t, i, "r") for i, t in enumerate(texts)], SCHEMA)
    # Chunks this small cut texts in the middle of words and groups.
    aligned = token_alignment.align_tokens(docs, *files, chunk=40)
    rows = token_alignment.rate_links(aligned, b.vocab_size()).orderBy("doc_id").collect()
    assert [list(r)[1:] for r in rows] == expected
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0


def test_recursions_match_all_state_paths():
    rng = np.random.default_rng(1)
    start, moves = rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3)
    emits = rng.dirichlet(np.ones(sequence_model.SYMBOLS), 3)
    lengths = np.array([4, 1, 5, 2])
    symbols = rng.integers(0, sequence_model.SYMBOLS, lengths.sum())
    started, moved, written = np.zeros(3), np.zeros((3, 3)), np.zeros_like(emits)
    likely = []
    for text in np.split(symbols, np.cumsum(lengths)[:-1]):
        chances = {}
        for path in itertools.product(range(3), repeat=len(text)):
            steps = [moves[p, q] for p, q in itertools.pairwise(path)]
            chances[path] = start[path[0]] * math.prod(steps) * math.prod(emits[s, x] for s, x in zip(path, text))
        total = sum(chances.values())
        likely.append(math.log10(total))
        for path, chance in chances.items():
            started[path[0]] += chance / total
            for p, q in itertools.pairwise(path):
                moved[p, q] += chance / total
            for s, x in zip(path, text):
                written[s, x] += chance / total
    assert np.allclose(sequence_model.log_likelihood(symbols, lengths, start, moves, emits), likely)
    for found, expected in zip(sequence_model.expected_counts(symbols, lengths, start, moves, emits), (started, moved, written)):
        assert np.allclose(found, expected)


def test_texts_score_better_than_by_word_counts(spark, monkeypatch):
    monkeypatch.setattr(sequence_model, "LEXICON", 30)  # so that some words are joined with their counts
    rng = random.Random(2)
    tongues = [[f"{c}{k}" for k in range(40)] for c in "ab"]
    texts = [" ".join(rng.choices(tongues[i % 2], k=60)) for i in range(60)] + ["", None, "A1\tnever-seen  a1"]
    docs = spark.createDataFrame([(i, t, i, "r") for i, t in enumerate(texts)], SCHEMA)
    train = docs.where("doc_id % 5 != 0")
    found = {r.doc_id: r for r in sequence_model.score_texts(docs, sequence_model.learn(train)).collect()}
    words = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for i, text in enumerate(words) if i % 5 for w in text)
    n = sum(counts.values())
    for i, text in enumerate(words):
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(text), sum(w in counts for w in text), n)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in text))
    unseen = range(0, 60, 5)
    assert sum(found[i].score for i in unseen) > sum(found[i].base_score for i in unseen) + 10 * len(unseen)
    nothing = sequence_model.score_texts(docs, sequence_model.learn(docs.limit(0), rounds=1)).collect()
    assert len(nothing) == len(texts) and all(r.n_known == 0 and r.score <= 0 for r in nothing)


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice(["an", "er", "tion", "é", "x"]) for _ in range(rng.randint(3, 6))) for _ in range(60)}
    for word in sorted(words):
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + "z" + word[at:], word[:at] + "y" + word[at + 1:]}
    uses = {w: rng.choice([4, 5, 6, 30, 200]) for w in sorted(words)}
    table = spark.createDataFrame([(w,) for w, n in uses.items() for _ in range(n)] + [(None,)], "word string")
    kept = {w: n for w, n in uses.items() if len(w) >= 6 and n >= 5}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    others = {w: [v for v in kept if near(w, v)] for w in kept}
    form = {w: min(o, key=lambda v: (-kept[v], v)) for w, o in others.items() if o and 5 * kept[w] <= max(kept[v] for v in o)}
    expected = {}
    for word in kept:
        root = word
        while root in form:
            root = form[root]
        expected[word] = (form.get(word), root, kept[word], len(others[word]), kept[form[word]] if word in form else None)
    assert {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(table).collect()} == expected and form


def test_lines_with_other_content_stay(spark):
    pairs = [("price: 100 EUR", "price: 900 EUR"), ("x = 10", "x = 20"), ("Yes\nYen", "Ben"), ("Step\n1\nopen the file\n{", "Step\n2\nclose the door\n}")]
    rows = [(2 * k + i, text) for k, pair in enumerate(pairs) for i, text in enumerate(pair)]
    kept = {r.doc_id: r.kept for r in similar_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == dict(rows) | {7: "2\nclose the door\n}"}


def test_letters_of_many_scripts(spark):
    net = language_id.Network.fresh(["en", "pt"], 1)
    assert [n == "und" for n in language_id.classify(net, ["½ ②", "Ⅷ", "ab", "語"])[0]] == [True, True, False, False]
    assert set(language_id.train([f"text {k}" * 9 for k in range(300)], [str(k) for k in range(300)]).languages) == set(map(str, range(300)))
    texts = ["ΟΔΟΣ x", "ΟΔΟΣ'Α x", "ΟΔΟΣ.ΑΘΗΝΑ x", "other"]
    found = decontamination.contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                          spark.createDataFrame([("i", "ΟΔΟΣ")], "item_id string, text string"))
    assert [r.n_hit for r in found.orderBy("doc_id").collect()] == [1, 1, 1, 0]
    encoder = token_files.word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "<u2")
    letters = [c for c in map(chr, range(0xC0, 0x3000)) if c.isalpha()] + list("יִשׁ")
    assert [c for c in letters if encoder.encode(f"{c}.") != encoder._plain(f"{c}.")] == []
