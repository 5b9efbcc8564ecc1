"""Related postings: for each posting, the others with the most similar skills.

Postings with equal skills are one skill set, so a common set is searched for once.  The
index lists, under every set's skills and under those skills with one or two left out, the
smallest sets that hold them all.  Only a few are needed there: of two sets that share the
same skills with a third, the smaller one is at least as similar to it.  So a common key
costs no more than a rare one, and no posting is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.ranking import top_k_per_group
from hirelens.sources.tables import Tables, pin

#: Sets of more skills than this leave out one skill at most, and sets beyond its square none, which keeps their keys few.
MANY = 24


def skills_by_posting(posts: DataFrame, skills: DataFrame, *columns: str) -> DataFrame:
    """Stored postings that have skills, each with its distinct ones in ascending order."""
    listed = skills.groupBy("job_id").agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    return posts.select("job_id", *columns).join(listed, "job_id").where(F.size("skills") > 0)


def _keys(sets: DataFrame) -> DataFrame:
    """Each set's index keys: its skills with none, one or two of them left out."""
    none = F.col("size")  # a place after the last skill leaves out nothing
    first = F.when(F.col("size") <= MANY * MANY, F.sequence(F.lit(0), none)).otherwise(F.array(none))
    second = F.when(F.col("size") <= MANY, F.sequence(F.col("a"), none)).otherwise(F.array(none))
    left = F.filter("skills", lambda s, at: (at != F.col("a")) & (at != F.col("b")))
    return (
        sets.withColumn("a", F.explode(first)).withColumn("b", F.explode(second))
        .where((F.col("a") < F.col("b")) | (F.col("a") == none))
        .select("set", "size", F.xxhash64(left).alias("key"), F.size(left).alias("shared"))
        .where("shared > 0")
    )


def similar_postings(posts: DataFrame, skills: DataFrame, limit: int = 10) -> DataFrame:
    """For each posting, up to ``limit`` others by shared skills over all skills of the two, most similar first.

    Similarities are exact.  Neighbours may be missed where more than two skills of either posting
    aren't shared; postings without skills have no rows.
    """
    tagged = pin(skills_by_posting(posts, skills))
    members = top_k_per_group(tagged, ["skills"], [F.col("job_id").asc()], limit + 1, "_nth")
    sets = pin(
        members.groupBy("skills").agg(F.min("job_id").alias("set"), F.collect_list("job_id").alias("members"))
        .withColumn("size", F.size("skills"))
    )
    keys = _keys(sets)
    smallest = top_k_per_group(keys, ["key"], [F.col("size").asc(), F.col("set").asc()], limit + 1, "_nth")
    pairs = keys.join(smallest.select("key", F.col("set").alias("other"), F.col("size").alias("other_size")), "key")
    at_least = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    near = pairs.where("set != other").groupBy("set", "other").agg(F.max(at_least).alias("at_least"))
    near = top_k_per_group(near, ["set"], [F.col("at_least").desc(), F.col("other").asc()], limit, "_nth")
    other = sets.select(F.col("set").alias("other"), F.col("skills").alias("other_skills"), F.col("members").alias("found"))
    exact = F.size(F.array_intersect("skills", "other_skills")) / F.size(F.array_union("skills", "other_skills"))
    found = near.join(other, "other").join(sets.select("set", "skills"), "set").select("skills", exact.alias("similarity"), "found")
    found = found.unionByName(sets.select("skills", F.lit(1.0).alias("similarity"), F.col("members").alias("found")))
    best = found.groupBy("skills").agg(
        F.flatten(
            F.collect_list(
                F.transform("found", lambda job: F.struct((-F.col("similarity")).alias("less"), job.alias("similar_job_id")))
            )
        ).alias("found")
    )
    best = best.select("skills", F.slice(F.array_sort("found"), 1, limit + 1).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["similar_job_id"] != F.col("job_id")), 1, limit)
    rows = tagged.join(best, "skills").select("job_id", F.posexplode(others).alias("at", "x"))
    return rows.select(
        "job_id", (F.col("at") + 1).alias("rank"), F.col("x.similar_job_id"), (-F.col("x.less")).alias("similarity")
    )


def run_similar_postings(spark, root, limit=10):
    t = Tables(spark, root)
    return similar_postings(t.job_posts, t.job_skills, limit)
