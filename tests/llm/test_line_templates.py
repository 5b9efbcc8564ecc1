"""Recurring lines in documents made up for the test."""

from hirelens.llm.line_templates import drop_recurring_lines


def test_recurring_templates_are_dropped_after_the_first(spark):
    own = lambda i: f"only text {chr(97 + i)}{chr(98 + i)} says this {chr(99 + i)}"
    texts = [f"{own(i)}\nshare this page with friends\nUser {i}7 logged in at 10:{i}\nto be a guest named {chr(97 + i) * 3} is a joy" for i in range(8)]
    texts += ["rare line of two texts"] * 2 + [None, "", "share this page with friends", texts[0]]
    rows = [(i, t, "x", len(t or "")) for i, t in enumerate(texts)] + [(None, texts[3], "x", len(texts[3]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, template string, n_chars long")
    out = drop_recurring_lines(docs)
    assert out.schema == docs.schema
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(rows)
    assert got[0].text == texts[0] and got[13].text == texts[0]  # the first text and its copy
    for i in range(1, 8):
        assert got[i].text == own(i)
    assert got[None].text == own(3)
    assert [got[i].text for i in (8, 9, 10, 11, 12)] == ["rare line of two texts"] * 2 + [None, "", ""]
    assert all(r.n_chars == len(r.text or "") for r in got.values())
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_short_lines_with_different_endings_stay(spark):
    texts = [f"we all like {word}\nthey went home {word} again" for word in ("apples", "pears", "plums", "figs", "dates", "limes", "kiwis")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in drop_recurring_lines(docs).orderBy("doc_id").collect()] == texts


def test_templates_that_share_a_leaf_are_all_found(spark):
    name = lambda i, k: chr(97 + i) * 3 + chr(97 + k)
    own = lambda i: "\n".join(f"to be a {' '.join(name(i, 5 * k + j) for j in range(5))} {name(i, 24)}" for k in range(3))
    shared = lambda i: f"to be a guest named {name(i, 0)} is a joy\nto be a member since {name(i, 1)} costs nothing more"
    texts = [f"{own(i)}\n{shared(i)}" for i in range(7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in drop_recurring_lines(docs).orderBy("doc_id").collect()]
    assert got == [texts[0]] + [own(i) for i in range(1, 7)]


def test_longer_lines_need_fewer_texts(spark):
    line = lambda n: " ".join(f"{chr(97 + n % 26)}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))
    needed = {1: 6, 3: 6, 4: 5, 8: 4, 12: 3, 16: 2, 60: 2}
    texts = {}
    for n, least in needed.items():
        for copies, mark in ((least, ""), (least - 1, "z")):
            for i in range(copies):
                texts[len(texts)] = (f"own {chr(97 + i)}{mark} {line(n)[:2]}", mark + line(n), i > 0 and not mark)
    for i in range(8):
        texts[len(texts)] = (f"list {chr(97 + i)}", "42\n}\n\n---", False)
    docs = spark.createDataFrame([(i, f"{own}\n{shared}") for i, (own, shared, _) in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {i: own if dropped else f"{own}\n{shared}" for i, (own, shared, dropped) in texts.items()}
