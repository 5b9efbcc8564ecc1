"""License scans against a word-by-word search; all texts are made up for the test."""

import random
import re

from hirelens.llm.license_scan import PHRASES, STRIDE, TEMPLATES, scan_licenses


def plain(text):
    fold = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        want = phrase.split()
        hits = [i for i in range(len(words)) if words[i : i + len(want)] == want]
        places += hits
        labels |= {label} if hits else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_equals_plain_search(spark):
    rng = random.Random(6)
    parts = ["under the", "MIT License.", "mit\nlicense", "Apache License, Version 2.0", "cc-by-nc", "CC by", "nc", "word é", "the", "--", "lon gish filler text " * 5]
    texts = [None, "", "...", "CC BY NC", "C\u212a BY NC", " " + "x " * 63 + "under the mit license"]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "cc by nc", "x"), (0, None, "x")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id] if r.doc_id is not None else "cc by nc"
        assert (r.n_words, r.n_places, r.first_word, r.last_word, r.phrase_labels) == plain(text), text
        assert set(filter(None, r.phrase_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score >= 0.8) == bool(r.labels)


def test_longer_templates_match_with_missing_words(spark):
    texts = ["This work is licensed under GNU General Public License, version 3 or later.", "Permission is granted, free of charge, to any person obtaining a copy of the software", "a general public version"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(docs).collect()} == {0: "gpl-3", 1: "mit", 2: ""}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_templates_match_wherever_they_start(spark):
    known = {t: (set(t.split()), label) for t, label in (PHRASES | TEMPLATES).items()}
    longest = max(len(t.split()) for t in known)

    def sliding(words):
        windows = [set(words[i : i + longest]) for i in range(max(1, len(words) - longest + 1))]
        shares = [(max(len(w & want) for w in windows) / len(want), label) for want, label in known.values()]
        return ",".join(sorted({label for share, label in shares if share >= 0.8})), max(share for share, _ in shares)

    texts = []
    for template in TEMPLATES:
        words = template.split()
        for quoted in (words, words[:4] + words[5:]):
            texts += [["filler"] * at + quoted + ["filler"] * 70 for at in range(STRIDE)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in scan_licenses(docs).collect()}
    assert got == {i: sliding(t) for i, t in enumerate(texts)}


def test_a_phrases_words_count_only_in_a_row(spark):
    # made-up: a German text near a notice of another license
    text = "wir arbeiten mit dem code under the apache license version 2 0 you may not use this file except in compliance"
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.phrase_labels, row.labels) == ("apache-2", "apache-2")
