"""Near copies against a brute-force comparison of all pairs; all texts are made up for the test."""

import random
import re

import numpy as np

from hirelens.llm.near_copies import jaccard_groups, signatures


def shingles(text, width):
    fold = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", fold)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute(rows, width, percent):
    sets = [(i, shingles(t, width)) for i, t in rows]
    group, links = {i: i for i, _ in sets}, {i: 0 for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if i != j and a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i], links[i]) for i, s in sets}


def varied_texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(3))
    texts = [None, "", "  \n", "Solo", "solo", "two words", "TWO  words", "Éa b c", "éa b c"]
    for length in (4, 12, 20, 60, 150):
        base = [word() for _ in range(length)]
        texts += [" ".join(base)] * 2
        for _ in range(25):
            edited = base[:]
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(length)] = word()
            texts.append("\n".join(edited))
    rng.shuffle(texts)
    return [(3 * i, t) for i, t in enumerate(texts)]


def found(spark, rows, **args):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, links int, name string")
    return {r.doc_id: (r.n_shingles, r.component_id, r.links) for r in jaccard_groups(docs, **args).collect()}


def test_equals_brute_force(spark, monkeypatch):
    rows = varied_texts(1)
    assert found(spark, rows, width=3, percent=90) == brute(rows, 3, 90)
    monkeypatch.setattr("hirelens.llm.near_copies.BLOCK_SETS", 10)
    assert found(spark, rows, width=2, percent=70) == brute(rows, 2, 70)


def test_linked_sets_share_more_signatures_than_they_can_spare():
    rng = np.random.default_rng(5)
    for _ in range(4000):
        n = int(rng.integers(1, 70))
        a = rng.integers(0, 2**64, n, np.uint64)
        cut = int(rng.integers(0, n // 9 + 1))
        b = np.concatenate((a[cut:], rng.integers(0, 2**64, int(rng.integers(0, n // 9 + 2)), np.uint64)))
        a, b = np.unique(a), np.unique(b)
        both = len(np.intersect1d(a, b))
        if both and 10 * both >= 9 * (len(a) + len(b) - both):
            pairs = [(set(x.tolist()) & set(y.tolist()), i, j) for x, i in signatures(a, 90) for y, j in signatures(b, 90)]
            assert any(len(shared) > max(i, j) for shared, i, j in pairs)


def test_a_passage_that_all_quote_links_only_near_copies(spark):
    rng = random.Random(8)
    words = lambda n: [str(rng.randrange(10**6)) for _ in range(n)]
    passage, rows = words(60), []
    for family in range(40):
        base = words(300)
        for copy in range(1 + family % 3):
            own = base[:]
            own[rng.randrange(300)] = "new"
            rows.append((len(rows), " ".join(own[:150] + passage + own[150:])))
    assert found(spark, rows, width=5, percent=80) == brute(rows, 5, 80)


def test_empty_table_and_missing_ids(spark):
    assert found(spark, []) == {}
    docs = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert [tuple(r) for r in jaccard_groups(docs).collect()] == [(2, 2, 2, 1)] * 2
