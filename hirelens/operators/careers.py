"""What skills are worth, which ones a change of role asks for, and in which order to learn them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.exact import HALF_UP, mid_hundredths2, percent
from hirelens.functions.ranking import top_k_per_group
from hirelens.functions.roles import classify_columns, profile_entries
from hirelens.operators.related import skills_by_posting
from hirelens.sources.tables import Tables, collect_catalog, pin


def with_profile(posts: DataFrame, role_profiles: DataFrame) -> DataFrame:
    """``posts`` with ``profile``, the role profile that their title belongs to."""
    return posts.withColumn("profile", classify_columns("title", profile_entries(role_profiles))[0])


def skill_pay_premium(posts: DataFrame, skills: DataFrame, role_profiles: DataFrame, min_postings: int = 3) -> DataFrame:
    """Pay of postings that ask for a skill against peers that don't: same role, same experience.

    Peers are never looked up: their pay is the group's total less that of the postings with the
    skill.  Groups in which all or none ask for it say nothing about a skill and are left out.
    """
    group = ["profile", "experience"]
    paid = with_profile(posts, role_profiles).withColumn("h2", mid_hundredths2()).where("h2 is not null")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("h2").alias("pay")]
    with_skill = skills_by_posting(paid, skills, *group, "h2").withColumn("skill", F.explode("skills"))
    per_skill = with_skill.groupBy(*group, "skill").agg(*sums)
    # a row without a skill carries the group's totals; a window compares null experience as equal
    totals = paid.groupBy(*group).agg(*sums).withColumn("skill", F.lit(None).cast("string"))
    whole = Window.partitionBy(*group)
    rows = (
        per_skill.unionByName(totals)
        .withColumn("peers", F.max(F.when(F.col("skill").isNull(), F.col("n"))).over(whole) - F.col("n"))
        .withColumn("peer_pay", F.max(F.when(F.col("skill").isNull(), F.col("pay"))).over(whole) - F.col("pay"))
        .where("skill is not null and peers > 0")
    )
    out = rows.groupBy("skill").agg(
        F.sum("n").alias("matched"),
        (F.sum("pay") / F.sum("n") / 200).alias("avg_with"),
        (F.sum(F.col("n") * F.col("peer_pay") / F.col("peers")) / F.sum("n") / 200).alias("avg_peers"),
    )
    ratio = F.when(F.col("avg_peers") != 0, F.col("avg_with") / F.col("avg_peers"))
    return out.where(F.col("matched") >= min_postings).withColumn("pay_ratio", ratio)


def career_moves(posts: DataFrame, skills: DataFrame, role_profiles: DataFrame, limit: int = 10) -> DataFrame:
    """For every ordered pair of roles, the skills that the new one asks for more often than the old one.

    Shares of two roles are compared as fractions over their common denominator, so rounding decides
    no rank.  Postings are counted per role and skill first; only those counts meet other roles.
    """
    placed = with_profile(posts, role_profiles)
    sizes = placed.groupBy("profile").agg(F.count(F.lit(1)).cast("decimal(18,0)").alias("of"))
    sizes = sizes.where("profile is not null").agg(F.map_from_entries(F.collect_list(F.struct("profile", "of")))).scalar()
    asked = skills_by_posting(placed, skills, "profile").withColumn("skill", F.explode("skills"))
    asked = asked.groupBy("profile", "skill").agg(F.count(F.lit(1)).cast("decimal(18,0)").alias("n"))
    # one row a skill holds its counts in all roles, so that each role can be compared with each
    by_skill = asked.where("profile is not null").groupBy("skill").agg(
        F.map_from_entries(F.collect_list(F.struct("profile", "n"))).alias("asked")
    )
    pairs = (
        by_skill.withColumn("sizes", sizes)
        .select("skill", "asked", "sizes", F.explode("asked").alias("to_role", "to_n"))
        .select("*", F.explode("sizes").alias("from_role", "from_of"))
        .where("from_role != to_role")
        .withColumn("from_n", F.coalesce(F.try_element_at("asked", F.col("from_role")), F.lit(0).cast("decimal(18,0)")))
        .withColumn("to_of", F.try_element_at("sizes", F.col("to_role")))
        .withColumn("more", F.col("to_n") * F.col("from_of") - F.col("from_n") * F.col("to_of"))
        .where("more > 0")
    )
    ranked = top_k_per_group(pairs, ["from_role", "to_role"], [F.col("more").desc(), F.col("skill").asc()], limit)
    return ranked.select(
        "from_role", "to_role", "rank", "skill",
        percent("from_n", "from_of", 1, HALF_UP).alias("from_pct"), percent("to_n", "to_of", 1, HALF_UP).alias("to_pct"),
    )


def learning_path(posts: DataFrame, skills: DataFrame, role_profiles: DataFrame, steps: int = 10, min_share: float = 0.5) -> DataFrame:
    """For each role, the skills to learn after its core skills, each the one that brings most further postings within reach.

    A posting is within reach of who knows at least ``min_share`` of its skills.  Postings of a role with the
    same skills are counted once and together.  Each step is one aggregation over those counts for all roles;
    only the skill chosen for each role comes back, so the path has at most ``steps`` rows a role.
    """
    spark = posts.sparkSession
    known: dict[str, list[str]] = {}
    for r in collect_catalog(role_profiles.select("profile", "core")):
        known.setdefault(r["profile"], []).extend(s for s in r["core"] if s is not None)
    placed = skills_by_posting(with_profile(posts, role_profiles), skills, "profile").where("profile is not null")
    needed = F.ceil(F.lit(Decimal(str(min_share))) * F.size("skills")).cast("int")
    sets = pin(placed.groupBy("profile", "skills").agg(F.count(F.lit(1)).alias("n")).withColumn("needed", needed))

    def lacking() -> DataFrame:
        """Skill sets with those that the learner of their role doesn't know yet, and how many of these are ``missing`` for reach."""
        learners = spark.createDataFrame(list(known.items()), "profile string, known array<string>")
        unknown = sets.join(F.broadcast(learners), "profile").withColumn("unknown", F.array_except("skills", "known"))
        return unknown.withColumn("missing", F.col("needed") - F.size("skills") + F.size("unknown"))

    reached = F.coalesce(F.sum(F.when(F.col("missing") <= 0, F.col("n"))), F.lit(0))
    start = lacking().groupBy("profile").agg(reached.alias("reached"), F.sum("n").alias("postings")).collect()
    within, postings = {r.profile: r.reached for r in start}, {r.profile: r.postings for r in start}
    path = []
    for step in range(1, steps + 1):
        gains = lacking().where("missing = 1").select("profile", "n", F.explode("unknown").alias("skill"))
        gains = gains.groupBy("profile", "skill").agg(F.sum("n").alias("gained"))
        chosen = gains.groupBy("profile").agg(F.min(F.struct((-F.col("gained")).alias("less"), "skill")).alias("best")).collect()
        if not chosen:
            break
        for role, (less, skill) in chosen:
            known[role].append(skill)
            within[role] -= less
            path.append((role, step, skill, -less, within[role], postings[role]))
    return spark.createDataFrame(path, "role string, step int, skill string, gained long, within_reach long, postings long")


def run_skill_pay_premium(spark, root, min_postings=3):
    t = Tables(spark, root)
    return skill_pay_premium(t.job_posts, t.job_skills, t.role_profiles, min_postings)


def run_career_moves(spark, root, limit=10):
    t = Tables(spark, root)
    return career_moves(t.job_posts, t.job_skills, t.role_profiles, limit)


def run_learning_path(spark, root, steps=10, min_share=0.5):
    t = Tables(spark, root)
    return learning_path(t.job_posts, t.job_skills, t.role_profiles, steps, min_share)
