"""Targets against step-by-step sharing, and the words taken against the targets; data are made up for the test."""

import random
from collections import defaultdict

import pytest

from hirelens.llm.source_mix import WEIGHTS, assign, mix_sources, source_targets


def shared_step_by_step(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        for s in full or open_:
            target[s] = 3.0 * sizes[s] if full else level * weight[s]
            left -= target[s]
        open_ -= full or open_
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_taken_words(spark, seed):
    rng = random.Random(seed)
    names = ["a", "B", "é", "z", "", None, "tiny"]
    rows = [(i, rng.choice(names[:-1]), rng.randrange(0, 40)) for i in range(3000)] + [(5000, "tiny", 2), (None, "a", 5), (None, "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes = defaultdict(int)
    for _, source, size in rows:
        sizes[source] += size
    want = shared_step_by_step(sizes)
    assert {r.source: r.target for r in source_targets(docs).collect()} == pytest.approx(want)
    got = assign(docs, source_targets(docs), 7).collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
        assert r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) and len(r.positions) * r["size"] == r.taken
        assert all(0 <= p <= 1 for p in r.positions)
    assert all(abs(taken[s] - want[s]) <= 40 for s in want)


def test_mix_keeps_columns_and_order(spark):
    rows = [(i, "w " * (i % 7), f"s{i % 3}", 0.0, i) for i in range(600)] + [(None, None, None, 0.0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position double, size long")
    got = mix_sources(docs).collect()
    assert [r.position for r in got] == sorted(r.position for r in got)
    assert all(r["size"] == r.doc_id for r in got)
    early = [r.source for r in got if r.position < 0.2].count("s2"), [r.source for r in got if r.position > 0.8].count("s2")
    assert early[0] > early[1]  # the third source fades out
    assert mix_sources(docs.limit(0)).count() == 0
