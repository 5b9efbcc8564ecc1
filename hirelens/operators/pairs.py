"""Skill co-occurrence: pair counts, the weighted skill graph and its analyses.

Pairs are formed inside each posting from its sorted distinct skills
(``posexplode`` plus ``slice``), never by a self-join of mentions, and are
counted with partial aggregation, so popular skills do not create a hot
reducer.  A posting with ``k`` distinct skills yields ``k(k-1)/2`` pairs.

Graph analyses (connected components, weighted PageRank) iterate joins of
small DataFrames; lineage is cut with ``checkpoint()`` into the cluster's
checkpoint folder so long iterations neither re-compute nor grow plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.graph import connected_components
from hirelens.functions.ranking import top_k
from hirelens.sources.tables import Tables, pin


def skill_sets(skills: DataFrame) -> DataFrame:
    """Per posting id, its sorted distinct skills (bounded by what one posting lists)."""
    return (
        skills.where(F.col("skill").isNotNull())
        .groupBy("job_id")
        .agg(F.array_sort(F.collect_set("skill")).alias("_s"))
    )


def pair_rows(sets: DataFrame) -> DataFrame:
    """One row per (posting, skill1 < skill2) from per-posting sorted skill arrays."""
    exploded = sets.select("_s", F.posexplode("_s").alias("_i", "skill1"))
    return exploded.select(
        "skill1",
        F.explode(F.slice("_s", F.col("_i") + 2, F.size("_s") - F.col("_i") - 1)).alias("skill2"),
    )


def pair_counts(skills: DataFrame) -> DataFrame:
    """Every co-occurring skill pair with the number of postings having both."""
    return pair_rows(skill_sets(skills)).groupBy("skill1", "skill2").agg(F.count(F.lit(1)).alias("weight"))


def skill_support(skills: DataFrame) -> DataFrame:
    """Postings per skill.

    Mention rows are unique per (job_id, skill), so a plain count is the
    number of postings; unlike a distinct count it is pre-aggregated in
    every task, and a skill held by a large share of postings sends one row
    per task to its reducer instead of all its posting ids.
    """
    return skills.where(F.col("skill").isNotNull()).groupBy("skill").agg(F.count(F.lit(1)).alias("support"))


def skill_pair_graph(skills: DataFrame) -> DataFrame:
    """The full weighted co-occurrence graph with each end's support."""
    sup = skill_support(skills)
    s1 = sup.select(F.col("skill").alias("skill1"), F.col("support").alias("support1"))
    s2 = sup.select(F.col("skill").alias("skill2"), F.col("support").alias("support2"))
    return pair_counts(skills).join(s1, "skill1").join(s2, "skill2").select(
        "skill1", "skill2", "weight", "support1", "support2"
    )


def skill_pairs(skills: DataFrame, min_count: int = 3, limit: int = 25, label: bool = True) -> DataFrame:
    """The strongest pairs seen in at least ``min_count`` postings."""
    counts = pair_counts(skills).where(F.col("weight") >= min_count).withColumnRenamed("weight", "co_occurrences")
    ranked = top_k(
        counts, [F.col("co_occurrences").desc(), F.col("skill1").asc(), F.col("skill2").asc()], limit
    )
    cols = ["rank", "skill1", "skill2", "co_occurrences"]
    if label:
        ranked = ranked.withColumn("label", F.concat_ws(" + ", "skill1", "skill2"))
        cols.append("label")
    return ranked.select(*cols)


def skill_pair_lift(skills: DataFrame, min_count: int = 5, limit: int = 25) -> DataFrame:
    """Skill pairs that go together more often than their popularity predicts.

    ``lift = co_occurrences * postings / (support1 * support2)``, where
    ``postings`` counts the distinct posting ids with mentions; a lift above
    1 means the pair is bundled on purpose rather than two common skills
    meeting by chance.  Pairs need ``min_count`` postings; ranked by lift
    descending, then skill1, skill2.
    """
    postings = skills.where(F.col("skill").isNotNull()).select("job_id").distinct().select(F.count(F.lit(1))).scalar()
    graph = skill_pair_graph(skills).where(F.col("weight") >= min_count).withColumn("_n", postings)
    lift = (F.col("weight") * F.col("_n")).cast("double") / (F.col("support1") * F.col("support2")).cast("double")
    scored = graph.select(
        "skill1", "skill2", F.col("weight").alias("co_occurrences"), lift.alias("lift")
    )
    ranked = top_k(scored, [F.col("lift").desc(), F.col("skill1").asc(), F.col("skill2").asc()], limit)
    return ranked.select("rank", "skill1", "skill2", "co_occurrences", "lift")


def approx_skill_pairs(skills: DataFrame, limit: int = 25, probe_skills: int = 64) -> DataFrame:
    """The strongest pairs without counting every pair.

    A pair can only be among the strongest if both skills have at least the
    strength of the ``limit``-th pair.  Pairs among the most supported
    skills give a lower bound ``L`` on that strength (they are real pairs);
    only skills with support ``>= L`` are then paired and counted.  The
    counts of the pairs returned are exact.
    """
    sup = skill_support(skills)
    probe = sup.orderBy(F.col("support").desc(), F.col("skill").asc()).limit(probe_skills).select("skill")
    probe_counts = pair_counts(skills.join(F.broadcast(probe), "skill"))
    row = (
        probe_counts.orderBy(F.col("weight").desc()).limit(limit).agg(
            F.count(F.lit(1)).alias("n"), F.min("weight").alias("w")
        ).first()
    )
    floor = int(row["w"]) if row is not None and row["n"] >= limit else 1
    candidates = sup.where(F.col("support") >= floor).select("skill")
    counts = pair_counts(skills.join(candidates, "skill")).where(F.col("weight") >= floor)
    ranked = top_k(
        counts.withColumnRenamed("weight", "co_occurrences"),
        [F.col("co_occurrences").desc(), F.col("skill1").asc(), F.col("skill2").asc()],
        limit,
    )
    return ranked.select("rank", "skill1", "skill2", "co_occurrences")


def _undirected(edges: DataFrame) -> DataFrame:
    a = edges.select(F.col("skill1").alias("src"), F.col("skill2").alias("dst"), "weight")
    b = edges.select(F.col("skill2").alias("src"), F.col("skill1").alias("dst"), "weight")
    return a.unionByName(b)


def skill_graph_components(skills: DataFrame, min_weight: int = 5) -> DataFrame:
    """Connected components of the graph of pairs with weight ``>= min_weight``, named by their first skill."""
    edges = pair_counts(skills).where(F.col("weight") >= min_weight)
    labels = connected_components(edges.select(F.col("skill1").alias("u"), F.col("skill2").alias("v")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("skill"), "component", "size")


def skill_rank(
    skills: DataFrame, damping: float = 0.85, tol: float = 1e-8, every: int = 10
) -> DataFrame:
    """Weighted PageRank of the skill graph by power iteration.

    ``score(v) = (1 - d) / N + d * sum_u score(u) * w(u, v) / W(u)``.  Every
    node has an edge, so each round is one join of the scores with the
    transition weights and one sum per target.  Rounds run in blocks of
    ``every``; after each block the scores are checkpointed and iteration
    stops once no score moved by more than the share ``tol`` of itself.  Each
    round shrinks the distance to the result by ``damping``, so that comes.
    """
    und = _undirected(pair_counts(skills))
    out_w = und.groupBy("src").agg(F.sum("weight").alias("_W"))
    trans = pin(
        und.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_W")).alias("p"))
    )
    nodes = trans.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("skill"), F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n
    scores = pin(nodes.withColumn("score", F.lit(1.0 / n)))
    while True:
        prev = scores
        cur = scores
        for _ in range(every):
            cur = (
                cur.join(trans, cur["node"] == trans["src"])
                .groupBy("dst")
                .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("score") * F.col("p"))).alias("score"))
                .withColumnRenamed("dst", "node")
            )
        scores = pin(cur)
        delta = (
            scores.join(prev.withColumnRenamed("score", "_prev"), "node")
            .agg(F.max(F.abs(F.col("score") - F.col("_prev")) / F.col("score")).alias("d"))
            .first()["d"]
        )
        if delta < tol:
            break
    return scores.select(F.col("node").alias("skill"), "score")


def run_skill_pairs(spark, root, min_count=3, limit=25):
    return skill_pairs(Tables(spark, root).job_skills, min_count, limit)


def run_skill_pairs_ranked(spark, root):
    return skill_pairs(Tables(spark, root).job_skills, 5, 30, label=False)


def run_skill_pair_graph(spark, root):
    return skill_pair_graph(Tables(spark, root).job_skills)


def run_skill_pair_lift(spark, root):
    return skill_pair_lift(Tables(spark, root).job_skills)


def run_approx_skill_pairs(spark, root):
    return approx_skill_pairs(Tables(spark, root).job_skills)


def run_skill_graph_components(spark, root, min_weight=5):
    return skill_graph_components(Tables(spark, root).job_skills, min_weight)


def run_skill_rank(spark, root):
    return skill_rank(Tables(spark, root).job_skills)


_PAIRS = """
WITH d AS (SELECT DISTINCT job_id, skill FROM job_skills WHERE skill IS NOT NULL),
p AS (SELECT a.skill AS skill1, b.skill AS skill2, count(*) AS w
      FROM d a JOIN d b ON a.job_id = b.job_id AND a.skill < b.skill GROUP BY 1, 2)
"""

SKILL_PAIRS_SQL = _PAIRS + """
SELECT CAST(row_number() OVER (ORDER BY w DESC, skill1, skill2) AS INTEGER) AS rank, skill1, skill2,
       w AS co_occurrences, skill1 || ' + ' || skill2 AS label
FROM p WHERE w >= 3 ORDER BY rank LIMIT 25
"""

SKILL_PAIRS_RANKED_SQL = _PAIRS + """
SELECT CAST(row_number() OVER (ORDER BY w DESC, skill1, skill2) AS INTEGER) AS rank, skill1, skill2,
       w AS co_occurrences
FROM p WHERE w >= 5 ORDER BY rank LIMIT 30
"""

APPROX_SKILL_PAIRS_SQL = _PAIRS + """
SELECT CAST(row_number() OVER (ORDER BY w DESC, skill1, skill2) AS INTEGER) AS rank, skill1, skill2,
       w AS co_occurrences
FROM p ORDER BY rank LIMIT 25
"""

SKILL_PAIR_GRAPH_SQL = _PAIRS + """,
s AS (SELECT skill, count(*) AS support FROM d GROUP BY skill)
SELECT skill1, skill2, w AS weight, s1.support AS support1, s2.support AS support2
FROM p JOIN s s1 ON s1.skill = skill1 JOIN s s2 ON s2.skill = skill2
"""

SKILL_GRAPH_COMPONENTS_SQL = _PAIRS.replace("WITH d", "WITH RECURSIVE d", 1) + """,
e AS (SELECT skill1 AS a, skill2 AS b FROM p WHERE w >= 5 UNION ALL SELECT skill2, skill1 FROM p WHERE w >= 5),
r AS (
  SELECT a AS node, a AS label FROM e
  UNION
  SELECT e.b, r.label FROM r JOIN e ON e.a = r.node),
c AS (SELECT node, min(label) AS component FROM r GROUP BY node)
SELECT node AS skill, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""

SKILL_PAIR_LIFT_SQL = _PAIRS + """,
s AS (SELECT skill, count(*) AS support FROM d GROUP BY skill),
n AS (SELECT count(DISTINCT job_id) AS postings FROM d)
SELECT CAST(row_number() OVER (ORDER BY lift DESC, skill1, skill2) AS INTEGER) AS rank, skill1, skill2,
       co_occurrences, lift
FROM (SELECT skill1, skill2, w AS co_occurrences,
             CAST(w * n.postings AS DOUBLE) / CAST(s1.support * s2.support AS DOUBLE) AS lift
      FROM p JOIN s s1 ON s1.skill = skill1 JOIN s s2 ON s2.skill = skill2, n WHERE w >= 5)
ORDER BY rank LIMIT 25
"""
