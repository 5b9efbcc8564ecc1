"""Spelling variants against a comparison of all pairs. All words are made up for the test."""

import random
import re
import zlib
from collections import Counter

from hirelens.llm import spelling_variants


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def _plain(words):
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(near[w]), words[form[w]] if form[w] else None) for w in words}


def test_random_words_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(6, 9))): 5 ** draw.randint(1, 6) for _ in range(700)}
    words |= {"a" * n: n for n in range(6, 12)}
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {tuple(r) for r in spelling_variants.spelling_variants(rows).collect()}
    assert got == _plain(words)
    assert spelling_variants.spelling_variants(rows.limit(0)).count() == 0


def test_the_vocabulary_counts_whole_texts_and_plants_errors(spark, sf1):
    docs = spark.read.parquet(f"{sf1}/documents.parquet").where("doc_id < 2000")
    odd = [(-1, "ÉCOLES École école " * 9, "x"), (-2, None, "x"), (-3, "", "x"), (-4, "verylong" * 9000 + " Zebras" * 9000, "x"), (-4, "zebras", "x")]
    docs = docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(odd, "doc_id long, text string, lang string"))
    counts = Counter()
    for r in docs.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{r.doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in spelling_variants.vocabulary(docs, typos=199).collect()} == want
