"""Connected components and skill rank on small graphs made up for the test."""

import random

from hirelens.functions.graph import connected_components
from hirelens.operators.pairs import skill_graph_components, skill_rank


def brute_components(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_random_graphs_chains_and_stars(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    edges += [(1000 + i, 1001 + i) for i in range(150)] + [(5000, 2000 + i) for i in range(60)]
    got = connected_components(spark.createDataFrame([*edges, (7, None), (8, 8)], "u long, v long"))
    want = brute_components([e for e in edges if e[0] != e[1]])
    assert {r.node: r.component for r in got.collect()} == want


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def chain(spark, n):
    rows = [(job, f"skill{job + side:03d}") for job in range(n) for side in (0, 1)]
    return spark.createDataFrame(rows, "job_id long, skill string")


def test_chain_of_skills_is_one_component(spark):
    rows = skill_graph_components(chain(spark, 120), min_weight=1).collect()
    assert len(rows) == 121
    assert {(r.component, r.size) for r in rows} == {("skill000", 121)}


def test_skill_rank_matches_plain_iteration(spark):
    n = 12
    got = {r.skill: r.score for r in skill_rank(chain(spark, n)).collect()}
    score = [1 / (n + 1)] * (n + 1)
    for _ in range(400):
        nxt = [0.15 / (n + 1)] * (n + 1)
        for i in range(n + 1):
            near = [j for j in (i - 1, i + 1) if 0 <= j <= n]
            for j in near:
                nxt[j] += 0.85 * score[i] / len(near)
        score = nxt
    assert all(abs(got[f"skill{i:03d}"] - score[i]) < 1e-6 for i in range(n + 1))
