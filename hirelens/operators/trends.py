"""Weekly series, skill velocity and the three weekly rollups.

Weeks are Monday-based ``YYYY-Www`` labels (``W00`` before a year's first
Monday).  The rollups are keyed by (skill, week), (company, week) and
(city, week); they are computed in one grouped plan each, never per week or
per group, and are the rollup tables the store publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.calendar import STORE_AS_OF, on_or_after, since, week_label
from hirelens.functions.exact import (
    HALF_EVEN,
    HALF_UP,
    SQL_H2,
    mean_mid,
    percent,
    round_ratio,
    sql_mean_mid,
    sql_round_ratio,
)
from hirelens.functions.ranking import ordered_names, top_k, top_k_per_group
from hirelens.operators.market import mentions, priced
from hirelens.sources.tables import Tables


def dated(posts: DataFrame, *cols: str) -> DataFrame:
    """Postings with a posting date, carrying ``week`` and ``h2`` plus ``cols``."""
    return (
        priced(posts)
        .where(F.col("posted_date").isNotNull())
        .select("job_id", "posted_date", "h2", week_label("posted_date").alias("week"), *cols)
    )


def _rollup_salary(s: str, n: str):
    """Mean midpoint, half to even, 0 dp; NULL when no midpoint exists or the mean is exactly 0."""
    return F.when((F.col(n) > 0) & (F.col(s) != 0), mean_mid(s, n, 0, HALF_EVEN))


# ------------------------------------------------------------- short series


def weekly_postings(posts: DataFrame, weeks: int = 12, as_of=STORE_AS_OF) -> DataFrame:
    """Postings per week over the last ``7 * weeks`` days (future dates kept), oldest first."""
    recent = posts.where(on_or_after("posted_date", since(as_of, 7 * weeks)))
    agg = recent.groupBy(week_label("posted_date").alias("week")).agg(F.count(F.lit(1)).alias("jobs"))
    return top_k(agg, [F.col("week").asc()], None).select("week", "jobs", "rank")


def compare_skills(
    posts: DataFrame, skills: DataFrame, names="Python,SQL,Java", weeks: int = 12, as_of=STORE_AS_OF
) -> DataFrame:
    """Weekly mention counts of several exactly named skills over the last ``weeks`` weeks."""
    wanted = sorted({s.strip() for s in (names or "").split(",") if s.strip()})
    recent = posts.where(on_or_after("posted_date", since(as_of, 7 * weeks))).select(
        "job_id", week_label("posted_date").alias("week")
    )
    m = skills.where(F.col("skill").isin(wanted)).join(recent, "job_id")
    return m.groupBy("skill", "week").agg(F.count(F.lit(1)).alias("mentions"))


def skill_trend(posts: DataFrame, skills: DataFrame, skill="Python", weeks: int = 12, as_of=STORE_AS_OF):
    """Weekly mention counts of one exactly named skill."""
    recent = posts.where(on_or_after("posted_date", since(as_of, 7 * weeks))).select(
        "job_id", week_label("posted_date").alias("week")
    )
    named = skills.where(F.col("skill") == F.lit(skill)).join(recent, "job_id")
    return named.groupBy("week").agg(F.count(F.lit(1)).alias("mentions"))


def skill_velocity(posts: DataFrame, skills: DataFrame, top_n: int = 20, as_of=STORE_AS_OF) -> DataFrame:
    """Mentions of the last 28 days against the 28 before, as a rounded percent change.

    One 56-day scan: the date bound is a literal, so the Parquet reader skips
    older row groups, and both windows are conditional counts of one aggregate.
    """
    cut = since(as_of, 28)
    recent = posts.where(on_or_after("posted_date", since(as_of, 56))).select("job_id", "posted_date")
    agg = mentions(recent, skills, "posted_date").groupBy("skill").agg(
        F.count_if(F.col("posted_date") >= F.lit(cut)).alias("current_count"),
        F.count_if(F.col("posted_date") < F.lit(cut)).alias("previous_count"),
    )
    change = (F.col("current_count") - F.col("previous_count")) * F.lit(100)
    vel = F.when(F.col("previous_count") == 0, F.lit(100.0)).otherwise(
        round_ratio(change, "previous_count", 1, HALF_EVEN)
    )
    out = agg.withColumn("velocity_pct", vel).withColumn(
        "trend",
        F.when(F.col("velocity_pct") > 10, "rising")
        .when(F.col("velocity_pct") < -10, "falling")
        .otherwise("stable"),
    )
    ranked = top_k(out, [F.col("velocity_pct").desc(), F.col("skill").asc()], top_n)
    return ranked.select("rank", "skill", "current_count", "previous_count", "velocity_pct", "trend")


def city_skill_velocity(posts: DataFrame, skills: DataFrame, top_n: int = 10, as_of=STORE_AS_OF) -> DataFrame:
    """Per named city: skill mentions of the last 28 days against the 28 before, top ``top_n`` by change.

    Same windows, percent change and trend labels as ``skill_velocity``; the
    per-city cut is a ``row_number`` limit applied on both sides of the shuffle.
    """
    cut = since(as_of, 28)
    recent = posts.where(
        on_or_after("posted_date", since(as_of, 56)) & F.col("city").isNotNull() & (F.col("city") != "")
    ).select("job_id", "posted_date", "city")
    agg = mentions(recent, skills, "posted_date", "city").groupBy("city", "skill").agg(
        F.count_if(F.col("posted_date") >= F.lit(cut)).alias("current_count"),
        F.count_if(F.col("posted_date") < F.lit(cut)).alias("previous_count"),
    )
    change = (F.col("current_count") - F.col("previous_count")) * F.lit(100)
    vel = F.when(F.col("previous_count") == 0, F.lit(100.0)).otherwise(
        round_ratio(change, "previous_count", 1, HALF_EVEN)
    )
    out = agg.withColumn("velocity_pct", vel).withColumn(
        "trend",
        F.when(F.col("velocity_pct") > 10, "rising").when(F.col("velocity_pct") < -10, "falling").otherwise("stable"),
    )
    ranked = top_k_per_group(out, ["city"], [F.col("velocity_pct").desc(), F.col("skill").asc()], top_n)
    return ranked.select("city", "rank", "skill", "current_count", "previous_count", "velocity_pct", "trend")


def weekly_source_mix(posts: DataFrame) -> DataFrame:
    """Per week and job board: postings and share of the week's postings."""
    wk = posts.where(F.col("posted_date").isNotNull()).select(
        week_label("posted_date").alias("week"), "source"
    )
    agg = wk.groupBy("week", "source").agg(F.count(F.lit(1)).alias("postings"))
    totals = agg.groupBy("week").agg(F.sum("postings").alias("_wt"))
    return agg.join(totals, "week").select(
        "week", "source", "postings", percent("postings", "_wt", 1, HALF_UP).alias("share")
    )


# ------------------------------------------------------------------ rollups


def weekly_skill_trends(posts: DataFrame, skills: DataFrame) -> DataFrame:
    """Per (skill, week): mentions, share of the week's postings and mean pay of those postings."""
    wk = dated(posts)
    totals = wk.groupBy("week").agg(F.count(F.lit(1)).alias("_wt"))
    agg = mentions(wk, skills, "week", "h2").groupBy("skill", "week").agg(
        F.count(F.lit(1)).alias("count"), F.sum("h2").alias("_s"), F.count("h2").alias("_n")
    )
    return agg.join(totals, "week").select(
        "skill",
        "week",
        "count",
        percent("count", "_wt", 1, HALF_EVEN).alias("pct_of_jobs"),
        _rollup_salary("_s", "_n").alias("avg_salary"),
    )


def weekly_company_stats(posts: DataFrame, skills: DataFrame, k: int = 5) -> DataFrame:
    """Per (company, week): postings, mean pay and the most mentioned skills."""
    wk = dated(posts.where(F.col("company").isNotNull() & (F.col("company") != "")), "company")
    agg = wk.groupBy("company", "week").agg(
        F.count(F.lit(1)).alias("job_count"), F.sum("h2").alias("_s"), F.count("h2").alias("_n")
    )
    per_skill = mentions(wk, skills, "company", "week").groupBy("company", "week", "skill").agg(
        F.count(F.lit(1)).alias("_m")
    )
    tops = ordered_names(
        per_skill, ["company", "week"], [F.col("_m").desc(), F.col("skill").asc()], k, "skill", "top_skills"
    )
    return agg.join(tops, ["company", "week"], "left").select(
        "company",
        "week",
        "job_count",
        _rollup_salary("_s", "_n").alias("avg_salary"),
        F.coalesce("top_skills", F.array().cast("array<string>")).alias("top_skills"),
    )


def weekly_city_stats(posts: DataFrame, k: int = 5) -> DataFrame:
    """Per (city, week): postings, mean pay and the most frequent titles."""
    wk = dated(posts.where(F.col("city").isNotNull() & (F.col("city") != "")), "city", "title")
    agg = wk.groupBy("city", "week").agg(
        F.count(F.lit(1)).alias("job_count"), F.sum("h2").alias("_s"), F.count("h2").alias("_n")
    )
    per_title = wk.groupBy("city", "week", "title").agg(F.count(F.lit(1)).alias("_m"))
    tops = ordered_names(
        per_title, ["city", "week"], [F.col("_m").desc(), F.col("title").asc()], k, "title", "top_roles"
    )
    return agg.join(tops, ["city", "week"], "left").select(
        "city",
        "week",
        "job_count",
        _rollup_salary("_s", "_n").alias("avg_salary"),
        F.coalesce("top_roles", F.array().cast("array<string>")).alias("top_roles"),
    )


def upsert_by_key(stored: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``fresh`` replace stored rows with the same key; other stored rows stay."""
    both = stored.withColumn("_new", F.lit(False)).unionByName(fresh.select(*stored.columns).withColumn("_new", F.lit(True)))
    return both.groupBy(*keys).agg(F.max_by(F.struct(*stored.columns), "_new").alias("_row")).select("_row.*")


def upsert_skill_trends(stored: DataFrame, posts: DataFrame, skills: DataFrame) -> DataFrame:
    """The stored skill rollup merged with a fresh computation over the postings."""
    return upsert_by_key(stored, weekly_skill_trends(posts, skills), ["skill", "week"])


# ------------------------------------------------------------------ runners


def run_weekly_postings(spark, root, weeks=12, as_of=STORE_AS_OF):
    return weekly_postings(Tables(spark, root).job_posts, weeks, as_of)


def run_skill_trend(spark, root, skill="Python", weeks=12, as_of=STORE_AS_OF):
    t = Tables(spark, root)
    return skill_trend(t.job_posts, t.job_skills, skill, weeks, as_of)


def run_compare_skills(spark, root, skills="Python,SQL,Java", weeks=12, as_of=STORE_AS_OF):
    t = Tables(spark, root)
    return compare_skills(t.job_posts, t.job_skills, skills, weeks, as_of)


def run_skill_velocity(spark, root, top_n=20, as_of=STORE_AS_OF):
    t = Tables(spark, root)
    return skill_velocity(t.job_posts, t.job_skills, top_n, as_of)


def run_city_skill_velocity(spark, root, top_n=10, as_of=STORE_AS_OF):
    t = Tables(spark, root)
    return city_skill_velocity(t.job_posts, t.job_skills, top_n, as_of)


def run_weekly_source_mix(spark, root):
    return weekly_source_mix(Tables(spark, root).job_posts)


def run_weekly_skill_trends(spark, root):
    t = Tables(spark, root)
    return weekly_skill_trends(t.job_posts, t.job_skills)


def run_weekly_company_stats(spark, root):
    t = Tables(spark, root)
    return weekly_company_stats(t.job_posts, t.job_skills)


def run_weekly_city_stats(spark, root):
    return weekly_city_stats(Tables(spark, root).job_posts)


# ---------------------------------------------------------- reference SQL

_WEEK = "strftime(posted_date, '%Y-W%W')"

WEEKLY_POSTINGS_SQL = f"""
SELECT week, jobs, CAST(row_number() OVER (ORDER BY week) AS INTEGER) AS rank FROM (
  SELECT {_WEEK} AS week, count(*) AS jobs FROM job_posts
  WHERE posted_date >= DATE '2026-06-30' - INTERVAL 84 DAY GROUP BY 1)
"""

SKILL_TREND_SQL = f"""
SELECT {_WEEK} AS week, count(*) AS mentions FROM job_skills JOIN job_posts USING (job_id)
WHERE skill = 'Python' AND posted_date >= DATE '2026-06-30' - INTERVAL 84 DAY GROUP BY 1
"""

COMPARE_SKILLS_SQL = f"""
SELECT skill, {_WEEK} AS week, count(*) AS mentions FROM job_skills JOIN job_posts USING (job_id)
WHERE skill IN ('Python', 'SQL', 'Java') AND posted_date >= DATE '2026-06-30' - INTERVAL 84 DAY
GROUP BY 1, 2
"""

SKILL_VELOCITY_SQL = f"""
WITH c AS (SELECT skill,
             count(*) FILTER (WHERE posted_date >= DATE '2026-06-02') AS current_count,
             count(*) FILTER (WHERE posted_date < DATE '2026-06-02') AS previous_count
           FROM job_skills JOIN job_posts USING (job_id)
           WHERE posted_date >= DATE '2026-05-05' GROUP BY skill),
v AS (SELECT *, CASE WHEN previous_count = 0 THEN 100.0
                ELSE {sql_round_ratio('(current_count - previous_count) * 100', 'previous_count', 1, HALF_EVEN)}
                END AS velocity_pct FROM c)
SELECT CAST(row_number() OVER (ORDER BY velocity_pct DESC, skill) AS INTEGER) AS rank, skill,
       current_count, previous_count, velocity_pct,
       CASE WHEN velocity_pct > 10 THEN 'rising' WHEN velocity_pct < -10 THEN 'falling' ELSE 'stable' END AS trend
FROM v ORDER BY rank LIMIT 20
"""

CITY_SKILL_VELOCITY_SQL = f"""
WITH c AS (SELECT city, skill,
             count(*) FILTER (WHERE posted_date >= DATE '2026-06-02') AS current_count,
             count(*) FILTER (WHERE posted_date < DATE '2026-06-02') AS previous_count
           FROM job_skills JOIN job_posts USING (job_id)
           WHERE posted_date >= DATE '2026-05-05' AND city IS NOT NULL AND city <> '' GROUP BY city, skill),
v AS (SELECT *, CASE WHEN previous_count = 0 THEN 100.0
                ELSE {sql_round_ratio('(current_count - previous_count) * 100', 'previous_count', 1, HALF_EVEN)}
                END AS velocity_pct FROM c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY velocity_pct DESC, skill) AS INTEGER) AS rank FROM v)
SELECT city, rank, skill, current_count, previous_count, velocity_pct,
       CASE WHEN velocity_pct > 10 THEN 'rising' WHEN velocity_pct < -10 THEN 'falling' ELSE 'stable' END AS trend
FROM r WHERE rank <= 10
"""

WEEKLY_SOURCE_MIX_SQL = f"""
WITH a AS (SELECT {_WEEK} AS week, source, count(*) AS postings FROM job_posts
           WHERE posted_date IS NOT NULL GROUP BY 1, 2)
SELECT week, source, postings,
       {sql_round_ratio('postings * 100', 'sum(postings) OVER (PARTITION BY week)', 1)} AS share
FROM a
"""

_ROLLUP_AVG = (
    f"CASE WHEN nh > 0 AND sh <> 0 THEN {sql_mean_mid('sh', 'nh', 0, HALF_EVEN)} END"
)

WEEKLY_SKILL_TRENDS_SQL = f"""
WITH p AS (SELECT job_id, {_WEEK} AS week, {SQL_H2} AS h2 FROM job_posts WHERE posted_date IS NOT NULL),
t AS (SELECT week, count(*) AS wt FROM p GROUP BY week),
a AS (SELECT skill, week, count(*) AS count, sum(h2) AS sh, count(h2) AS nh
      FROM job_skills JOIN p USING (job_id) GROUP BY skill, week)
SELECT skill, week, count, {sql_round_ratio('count * 100', 'wt', 1, HALF_EVEN)} AS pct_of_jobs,
       {_ROLLUP_AVG} AS avg_salary
FROM a JOIN t USING (week)
"""

WEEKLY_COMPANY_STATS_SQL = f"""
WITH p AS (SELECT job_id, company, {_WEEK} AS week, {SQL_H2} AS h2 FROM job_posts
           WHERE posted_date IS NOT NULL AND company IS NOT NULL AND company <> ''),
a AS (SELECT company, week, count(*) AS job_count, sum(h2) AS sh, count(h2) AS nh FROM p GROUP BY 1, 2),
m AS (SELECT company, week, skill, count(*) AS n FROM job_skills JOIN p USING (job_id) GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY company, week ORDER BY n DESC, skill) AS rk FROM m),
t AS (SELECT company, week, list(skill ORDER BY rk) AS top_skills FROM r WHERE rk <= 5 GROUP BY 1, 2)
SELECT company, week, job_count, {_ROLLUP_AVG} AS avg_salary, coalesce(top_skills, []) AS top_skills
FROM a LEFT JOIN t USING (company, week)
"""

WEEKLY_CITY_STATS_SQL = f"""
WITH p AS (SELECT job_id, city, title, {_WEEK} AS week, {SQL_H2} AS h2 FROM job_posts
           WHERE posted_date IS NOT NULL AND city IS NOT NULL AND city <> ''),
a AS (SELECT city, week, count(*) AS job_count, sum(h2) AS sh, count(h2) AS nh FROM p GROUP BY 1, 2),
m AS (SELECT city, week, title, count(*) AS n FROM p GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY city, week ORDER BY n DESC, title) AS rk FROM m),
t AS (SELECT city, week, list(title ORDER BY rk) AS top_roles FROM r WHERE rk <= 5 GROUP BY 1, 2)
SELECT city, week, job_count, {_ROLLUP_AVG} AS avg_salary, coalesce(top_roles, []) AS top_roles
FROM a LEFT JOIN t USING (city, week)
"""

UPSERT_SKILL_TRENDS_SQL = f"""
WITH fresh AS ({WEEKLY_SKILL_TRENDS_SQL})
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM skill_trends s WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.skill = s.skill AND f.week = s.week)
"""
