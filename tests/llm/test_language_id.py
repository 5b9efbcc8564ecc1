"""Language identification on held-out documents and odd texts."""

from hirelens.llm.language_id import fit, identify_languages, run_language_id


def test_held_out_accuracy(spark, sf01):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in run_language_id(spark, sf01).collect() if r.held_out and known[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == known[r.doc_id] for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    texts = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 + 3 — ?", None), (5, "", "de"), (6, "and the dog", None), (7, "漢字", None)]
    docs = spark.createDataFrame([(*t, 9.0) for t in texts], "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in identify_languages(docs, fit(docs)).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5, 6)] == ["en", "de", "und", "und", "und", "en"]
    assert got[6].accepted and not got[7].accepted and got[7].lang_pred in ("en", "de")
    assert {r.lang_pred for r in identify_languages(docs, fit(docs.limit(0))).collect()} == {"und"}
