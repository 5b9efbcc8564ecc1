"""The stages on the sample tables."""

import corpus_pipeline


def test_stages_keep_columns_and_only_drop(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.pin(stage(spark, docs, sf01))
        assert after.columns == docs.columns, name
        left = [r.doc_id for r in after.select("doc_id").collect()]
        assert len(set(left)) == len(left) and set(left) <= ids, name
        ids, docs = set(left), after
    assert len(ids) > 600
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= ids


def test_near_copies_leave_no_remnants(spark, sf01):
    # made-up texts: three near copies of 240 words, and two other texts that share a passage
    line = lambda i, start="": f"{start}line {chr(97 + i)} tells how the {chr(98 + i)}{chr(97 + i)} river ran past the {chr(99 + i)} mill"
    near = ["\n".join(line(i, "old " if i == changed else "") for i in range(20)) for changed in (30, 3, 17)]
    own = lambda w: "\n".join(f"{w} {chr(97 + i)} {w}{chr(97 + i)} went {chr(98 + i)}{w} and never {chr(97 + i)}{w} returned" for i in range(20))
    passage = "a passage of very many words that two unrelated documents share goes on and on until nobody reads it any more"
    texts = [*near, f"{own('ox')}\n{passage}", f"{own('elk')}\n{passage}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    after = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.pin(corpus_pipeline.drop_recurring_lines(spark, docs, sf01)), sf01)
    got = {r.doc_id: r.text for r in after.collect()}
    assert len(got) == 3 and got[3] == texts[3] and got[4] == own("elk")
    assert [t for i, t in got.items() if i < 3][0] in near
