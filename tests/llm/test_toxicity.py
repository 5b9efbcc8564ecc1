"""Toxicity: the automaton against edit distance, and accuracy on held-out documents."""

import random

from hirelens.llm.toxicity import ToxicityModel, FuzzyLexicon, fit, run_toxicity, score_toxicity, without_toxic


def distance_to_beginning(term, word):
    """The fewest edits that turn ``term`` into some beginning of ``word``."""
    row = list(range(len(word) + 1))
    for i, a in enumerate(term, 1):
        nxt = [i]
        for j, b in enumerate(word, 1):
            nxt.append(min(row[j] + 1, nxt[-1] + 1, row[j - 1] + (a != b)))
        row = nxt
    return min(row)


def test_automaton_equals_edit_distance():
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abc") for _ in range(n))
    terms = sorted({word(rng.randrange(4, 9)) for _ in range(12)})
    lexicon = FuzzyLexicon(terms)
    for _ in range(4000):
        w = word(rng.randrange(1, 11))
        want = max(2 if w.startswith(t) else int(len(t) >= 6 and distance_to_beginning(t, w) == 1) for t in terms)
        assert lexicon.match(w) == want, w


def test_context_tells_quotation_from_abuse():
    lexicon = FuzzyLexicon(["grumble"])
    assert lexicon.strength("you grumble, you grumbler") > lexicon.strength('they wrote "grumble" there')
    assert lexicon.strength("a grunble") == (0.0, 1.0)
    assert lexicon.strength("") == (0.0, 0.0)


def test_held_out_accuracy(spark, sf1):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf1}/labels.parquet").collect()}
    rows = [r for r in run_toxicity(spark, sf1).collect() if r.held_out and labels.get(r.doc_id) is not None]
    toxic = [r for r in rows if labels[r.doc_id]]
    caught = sum(r.predicted for r in toxic)
    assert caught >= 0.85 * len(toxic)
    assert sum(r.predicted for r in rows) - caught <= 0.01 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "word", 0.5), (2, "", 0.5)], "doc_id long, text string, score double")
    model = fit(docs, spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, toxic int"))
    assert score_toxicity(docs, model).count() == 4
    strict = ToxicityModel(["word"], {0: (10, 0), 8: (10, 10)})
    kept = without_toxic(docs, strict)
    assert kept.schema == docs.schema and kept.count() == 3
