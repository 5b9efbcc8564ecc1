"""Benchmark passages planted in made-up documents."""

import random
from itertools import combinations

import pyarrow as pa

from hirelens.llm.benchmark_overlap import SeedIndex, find_overlaps, without_overlaps


def test_passages_are_found_and_clean_documents_kept(spark, monkeypatch):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    prose = lambda n: [word() for _ in range(n)]
    items = [prose(n) for n in (15, 40, 9, 60, 4)]
    changed = items[1][:]
    changed[7] = changed[25] = "other"
    docs = [
        (0, prose(50) + items[0] + prose(30), [0]),
        (1, changed, [1]),
        (2, prose(5) + items[2] + items[3][20:50], [2, 3]),
        (3, prose(400), []),
        (4, items[1][:7] + prose(20) + items[1][30:37], []),
        (5, prose(9) + items[4] + prose(9), []),
        (6, [w.upper() + "," for w in items[0]], [0]),
    ]
    rows = [(i, " ".join(t), i, "x") for i, t, _ in docs] + [(7, None, 1, "x"), (8, "", 1, "x"), (None, " ".join(items[0]), 1, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, words long, item_id string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None), (10, "")], "item_id long, text string")
    want = {(i, item) for i, _, hit in docs for item in hit} | {(None, 0)}
    for block in (1 << 20, 300):
        monkeypatch.setattr("hirelens.llm.benchmark_overlap.BLOCK_BYTES", block)
        assert {(r.doc_id, r.item_id) for r in find_overlaps(frame, bench).collect()} == want
        kept = without_overlaps(frame, bench)
        assert kept.schema == frame.schema
        assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 7, 8]
    first = {(r.doc_id, r.item_id): r.first_word for r in find_overlaps(frame, bench).collect()}
    assert first[0, 0] == 50
    assert without_overlaps(frame, bench.limit(0)).count() == len(rows)
    assert find_overlaps(frame.limit(0), bench).count() == 0


def test_every_allowed_placement_of_replaced_words_is_found():
    for length in range(8, 21):
        item = [f"w{i}" for i in range(length)]
        index = SeedIndex(pa.table({"item_id": [1], "text": [" ".join(item)]}))
        replaced = list(combinations(range(length), length // 5))
        texts = [" ".join("other" if i in places else w for i, w in enumerate(item)) for places in replaced]
        assert [hit[0] for hit in index.hits(pa.array(texts))] == list(range(len(texts))), length


def test_halves_of_an_item_in_neighbouring_texts_are_both_found():
    item = [f"w{i}" for i in range(40)]
    index = SeedIndex(pa.table({"item_id": [1], "text": [" ".join(item)]}))
    assert [hit[0] for hit in index.hits(pa.array([" ".join(item[:20]), " ".join(item[20:])]))] == [0, 1]
