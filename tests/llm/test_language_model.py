"""The language model against plain counting in Python; texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm import language_model as lm


def tokens(text):
    fold = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", fold), None]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counting(spark, monkeypatch, small):
    if small:  # many segments in many blocks
        monkeypatch.setattr(lm, "SEGMENT_TEXT", 2000)
        monkeypatch.setattr(lm, "BLOCK_BYTES", 4000)
    rng = random.Random(8)
    text = lambda: " ".join(rng.choice("the The a of é x1 y2".split()) + rng.choice(["", "", str(rng.randrange(50))]) for _ in range(rng.randrange(80)))
    train, new = [None, "", *(text() for _ in range(150))], [None, " ", "unseen words", *(text() for _ in range(30))]
    words, pairs = Counter(), Counter()
    for t in map(tokens, train):
        words.update(t)
        pairs.update(zip([""] + t, t))
    n, v = sum(words.values()), len(words)
    p = lambda w: (words[w] + 0.5) / (n + 0.5 * (v + 1))
    before = lambda h: len(train) if h == "" else words[h]
    rounded = lambda c: 2 ** (c.bit_length() - 1) if c else 0
    frame = lambda texts: spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    blocks, totals = lm.train(frame(train))
    assert totals == {"distinct": v, "tokens": n, "texts": len(train)}
    assert (len(blocks) > 3) == small
    got = {r.doc_id: r for r in lm.score_texts(frame(new).union(frame(new)), blocks).collect()}
    wrong = 0
    for i, t in enumerate(map(tokens, new)):
        assert (got[i].n_tokens, got[i].n_known) == (len(t), sum(words[w] > 0 for w in t))
        assert got[i].base_score == pytest.approx(sum(math.log10(p(w)) for w in t))
        want = sum(math.log10((rounded(pairs[h, w]) + lm.MU * p(w)) / (before(h) + lm.MU)) for h, w in zip([""] + t, t))
        assert got[i].score >= want - 1e-6
        wrong += got[i].score != pytest.approx(want)
    assert wrong <= 3  # the filter may take a new pair for a known one


def test_counts_are_passed_on_in_small_parts():
    text = " ".join(f"w{i}" for i in range(200_000))
    batch = pa.record_batch({"text": pa.array([text, text, None])})
    parts = list(lm._gather(4)(iter([batch])))
    assert [p.column("segment").to_pylist() for p in parts] == [[i] for i in range(16)]
    assert max(p.nbytes for p in parts) < sum(p.nbytes for p in parts) / 10
    counts = np.concatenate([np.frombuffer(p.column("word_counts")[0].as_py(), np.uint32) for p in parts])
    assert (len(counts), counts.sum()) == (200_001, 400_003)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    blocks, totals = lm.train(empty)
    assert totals["tokens"] == 0
    assert lm.score_texts(empty, blocks).count() == 0
    assert lm.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), blocks).first().n_known == 0
