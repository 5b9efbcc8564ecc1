"""Vector search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from hirelens.llm import vector_search as vs


def brute(rows, k):
    out = set()
    for q, a in rows:
        if q % 5 == 0:
            near = sorted((-float((a * b).sum()), v) for v, b in rows if v != q)[:k]
            out |= {(q, i + 1, v) for i, (_, v) in enumerate(near)}
    return out


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vs, "LEAF", 8)
    monkeypatch.setattr(vs, "SHARD", 100)
    monkeypatch.setattr(vs, "QUERIES", 30)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 6)) * rng.uniform(0.5, 2, (400, 1))
    vectors[50:90] = vectors[7]
    rows = [(int(i), v) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1005, []), (1010, [0.0] * 6), (1015, [1.0] * 5 + [None]), (1020, [float("nan")] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame([*((i, v.tolist()) for i, v in rows), *odd], "vec_id long, embedding array<double>").repartition(3)
    got = vs.nearest(frame.withColumn("score", F.lit("x")), F.col("vec_id") % 5 == 0, k=9).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == brute(rows, 9)
    assert vs.nearest(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    few = vs.nearest(frame.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2


def test_recall_of_the_relaxed_search(spark, sf1):
    rows = spark.read.parquet(f"{sf1}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = {(r.query_id, r.vec_id) for r in vs.run_vector_search(spark, sf1).collect()}
    asked = ids % 20 == 0
    scores = vectors[asked] @ vectors.T
    scores[ids[asked][:, None] == ids] = -np.inf
    want = {(q, v) for q, row in zip(ids[asked].tolist(), scores) for v in ids[np.argsort(-row)[:20]].tolist()}
    assert len(got) == len(want)
    assert len(got & want) >= 0.95 * len(want)
