"""Market questions over the posting store: demand, pay, employers and places.

Inputs are the postings table (``job_posts``) and the skill mentions table
(``job_skills``).  Every pay figure is derived from exact integer sums of
salaries in hundredths (see ``hirelens.functions.exact``).  Mentions are
joined to postings on ``job_id`` and aggregated by skill with partial
(map-side) aggregation, so a skill held by a large share of postings costs
one pre-aggregated row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.calendar import STORE_AS_OF, on_or_after, since
from hirelens.functions.exact import (
    HALF_EVEN,
    HALF_UP,
    SQL_H2,
    mean_mid,
    mid_decimal,
    mid_hundredths2,
    percent,
    round_decimal,
    round_ratio,
    sql_mean_mid,
    sql_round_ratio,
)
from hirelens.functions.ranking import ordered_names, rank_all, top_k, top_k_per_group
from hirelens.functions.roles import classify_columns, profile_entries
from hirelens.functions.salary import bracket_position, salary_bracket
from hirelens.functions.text import with_city_norm
from hirelens.operators.filters import filter_role
from hirelens.sources.tables import Tables


def priced(posts: DataFrame) -> DataFrame:
    """Postings with ``h2``: twice the midpoint in hundredths, NULL unless both ends are set."""
    return posts.withColumn("h2", mid_hundredths2())


def mentions(posts: DataFrame, skills: DataFrame, *cols: str) -> DataFrame:
    """Skill mentions of stored postings, carrying the requested posting columns."""
    return skills.join(posts.select("job_id", *cols), "job_id")


def row_count(df: DataFrame):
    """Number of rows of ``df`` as a scalar subquery (computed once, used as a value)."""
    return df.select(F.count(F.lit(1))).scalar()


def distinct_count(df: DataFrame, col: str):
    """Exact distinct non-NULL values as a scalar subquery: a two-step aggregate, no row expansion."""
    return row_count(df.select(col).where(F.col(col).isNotNull()).distinct())


# --------------------------------------------------------------------- health


def dataset_counts(posts: DataFrame, skills: DataFrame, as_of=STORE_AS_OF) -> DataFrame:
    """One row: postings, mention rows (orphans included) and postings of the last 7 days."""
    p = posts.agg(
        F.count(F.lit(1)).alias("jobs_in_db"),
        F.count_if(on_or_after("posted_date", since(as_of, 7))).alias("posted_this_week"),
    )
    return p.select("jobs_in_db", row_count(skills).alias("skills_in_db"), "posted_this_week")


def market_summary(posts: DataFrame, skills: DataFrame, as_of=STORE_AS_OF) -> DataFrame:
    """Headline figures: postings, companies ('' counted), cities ('' not), skills, pay, last 7 days."""
    pp = priced(posts)
    head = pp.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.sum("h2").alias("_s"),
        F.count("h2").alias("_n"),
        F.count_if(on_or_after("posted_date", since(as_of, 7))).alias("posted_this_week"),
    )
    return head.select(
        "total_jobs",
        distinct_count(posts, "company").alias("companies_hiring"),
        distinct_count(posts.where(F.col("city") != ""), "city").alias("cities"),
        distinct_count(skills, "skill").alias("unique_skills"),
        mean_mid("_s", "_n", 1, HALF_UP).alias("avg_salary_lpa"),
        "posted_this_week",
    )


# ------------------------------------------------------------------- skills


def top_skills(
    posts: DataFrame,
    skills: DataFrame,
    limit: int = 20,
    category: str | None = None,
    role_title: str | None = None,
) -> DataFrame:
    """Skills by postings mentioning them, with share of (selected) postings and mean pay.

    ``category`` restricts the mentions counted, never the denominator;
    ``role_title`` restricts the postings, denominator included.
    """
    sel = filter_role(posts, role_title)
    total = row_count(sel)
    m = mentions(priced(sel), skills, "h2")
    if category:
        m = m.where(F.col("category") == F.lit(category))
    agg = m.groupBy("skill").agg(
        F.count(F.lit(1)).alias("job_count"), F.sum("h2").alias("_s"), F.count("h2").alias("_n")
    )
    out = agg.withColumn("_total", total).select(
        "skill",
        "job_count",
        percent("job_count", "_total", 1, HALF_UP).alias("pct"),
        mean_mid("_s", "_n", 0, HALF_UP).alias("avg_salary"),
    )
    ranked = top_k(out, [F.col("job_count").desc(), F.col("skill").asc()], limit)
    return ranked.select("rank", "skill", "job_count", "pct", "avg_salary")


def skills_by_salary(
    posts: DataFrame,
    skills: DataFrame,
    limit: int = 15,
    role_title: str | None = None,
    min_jobs: int = 3,
) -> DataFrame:
    """Best-paid skills over postings with a minimum salary; min/avg/max of midpoints, 0 dp."""
    sel = priced(filter_role(posts, role_title)).where(F.col("salary_min").isNotNull())
    m = mentions(sel, skills, "h2")
    agg = m.groupBy("skill").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.min("h2").alias("_lo"),
        F.sum("h2").alias("_s"),
        F.count("h2").alias("_n"),
        F.max("h2").alias("_hi"),
    )
    out = agg.where(F.col("jobs") >= min_jobs).select(
        "skill",
        "jobs",
        round_ratio("_lo", F.lit(200), 0, HALF_UP).alias("min"),
        mean_mid("_s", "_n", 0, HALF_UP).alias("avg"),
        round_ratio("_hi", F.lit(200), 0, HALF_UP).alias("max"),
    )
    ranked = top_k(out, [F.col("avg").desc_nulls_last(), F.col("skill").asc()], limit)
    return ranked.select("rank", "skill", "jobs", "min", "avg", "max")


def job_titles(posts: DataFrame, limit: int = 40) -> DataFrame:
    """'All' at position 0, then the most frequent titles."""
    counts = posts.groupBy("title").agg(F.count(F.lit(1)).alias("postings"))
    ranked = top_k(counts, [F.col("postings").desc(), F.col("title").asc()], limit, "position")
    head = posts.sparkSession.createDataFrame([(0, "All", None)], "position int, title string, postings bigint")
    return head.unionByName(ranked.select("position", "title", "postings"))


def skill_categories(skills: DataFrame) -> DataFrame:
    """Per category (NULL its own row): distinct skills and mention rows."""
    agg = skills.groupBy("category").agg(
        F.countDistinct("skill").alias("unique_skills"), F.count(F.lit(1)).alias("total_mentions")
    )
    ranked = top_k(agg, [F.col("total_mentions").desc(), F.col("category").asc_nulls_last()], None)
    return ranked.select("rank", "category", "unique_skills", "total_mentions")


# -------------------------------------------------------------- places, firms


def city_demand(posts: DataFrame, limit: int = 15) -> DataFrame:
    """Cities by postings, with mean pay and share of all postings (blank cities in the denominator)."""
    total = row_count(posts)
    agg = (
        priced(posts)
        .where(F.col("city").isNotNull() & (F.col("city") != ""))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("h2").alias("_s"), F.count("h2").alias("_n"))
    )
    out = agg.withColumn("_total", total).select(
        "city",
        "jobs",
        mean_mid("_s", "_n", 1, HALF_UP).alias("avg_salary"),
        percent("jobs", "_total", 1, HALF_UP).alias("pct"),
    )
    ranked = top_k(out, [F.col("jobs").desc(), F.col("city").asc()], limit)
    return ranked.select("rank", "city", "jobs", "avg_salary", "pct")


def city_top_skills(posts: DataFrame, skills: DataFrame, city: str = "Bangalore", limit: int = 10):
    """Most mentioned skills of postings in one city, matched exactly."""
    sel = posts.where(F.col("city") == F.lit(city))
    agg = mentions(sel, skills).groupBy("skill").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k(agg, [F.col("count").desc(), F.col("skill").asc()], limit)
    return ranked.select("rank", "skill", "count")


def city_top_skills_all(posts: DataFrame, skills: DataFrame, limit: int = 10) -> DataFrame:
    """The top skills of every non-blank city at once."""
    sel = posts.where(F.col("city").isNotNull() & (F.col("city") != ""))
    agg = mentions(sel, skills, "city").groupBy("city", "skill").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(agg, ["city"], [F.col("count").desc(), F.col("skill").asc()], limit)
    return ranked.select("city", "rank", "skill", "count")


def company_hiring(posts: DataFrame, limit: int = 20) -> DataFrame:
    """Employers by postings, with mean pay and latest posting date."""
    agg = (
        priced(posts)
        .where(F.col("company").isNotNull() & (F.col("company") != ""))
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("open_roles"),
            F.sum("h2").alias("_s"),
            F.count("h2").alias("_n"),
            F.max("posted_date").alias("latest"),
        )
    )
    out = agg.select(
        "company", "open_roles", mean_mid("_s", "_n", 1, HALF_UP).alias("avg_salary"), "latest"
    )
    ranked = top_k(out, [F.col("open_roles").desc(), F.col("company").asc()], limit)
    return ranked.select("rank", "company", "open_roles", "avg_salary", "latest")


def company_top_skills(posts: DataFrame, skills: DataFrame, k: int = 5) -> DataFrame:
    """Per company: all-time postings, distinct skills and its most mentioned skills."""
    named = posts.where(F.col("company").isNotNull() & (F.col("company") != ""))
    counts = named.groupBy("company").agg(F.count(F.lit(1)).alias("postings"))
    per_skill = mentions(named, skills, "company").groupBy("company", "skill").agg(
        F.count(F.lit(1)).alias("_m")
    )
    n_skills = per_skill.groupBy("company").agg(F.count(F.lit(1)).alias("skill_count"))
    tops = ordered_names(
        per_skill, ["company"], [F.col("_m").desc(), F.col("skill").asc()], k, "skill", "top_skills"
    )
    return (
        counts.join(n_skills, "company", "left")
        .join(tops, "company", "left")
        .select(
            "company",
            "postings",
            F.coalesce("skill_count", F.lit(0)).cast("long").alias("skill_count"),
            F.coalesce("top_skills", F.array().cast("array<string>")).alias("top_skills"),
        )
    )


def normalized_city_demand(posts: DataFrame, city_aliases: DataFrame) -> DataFrame:
    """City demand after canonicalising city names; every canonical city ranked."""
    total = row_count(posts)
    norm = with_city_norm(priced(posts), city_aliases)
    agg = (
        norm.where(F.col("city_norm") != "")
        .groupBy("city_norm")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.sum("h2").alias("_s"),
            F.count("h2").alias("_n"),
            F.countDistinct("city").alias("raw_names"),
        )
    )
    out = agg.withColumn("_total", total).select(
        "city_norm",
        "jobs",
        mean_mid("_s", "_n", 1, HALF_UP).alias("avg_salary"),
        percent("jobs", "_total", 1, HALF_UP).alias("pct"),
        "raw_names",
    )
    ranked = rank_all(out, [F.col("jobs").desc(), F.col("city_norm").asc()])
    return ranked.select(F.col("rank").cast("int"), "city_norm", "jobs", "avg_salary", "pct", "raw_names")


def role_category_demand(
    posts: DataFrame, skills: DataFrame, role_profiles: DataFrame, k: int = 5
) -> DataFrame:
    """Per role category (from each title's profile): postings, mean pay and top skills."""
    entries = profile_entries(role_profiles)
    _, category, _ = classify_columns("title", entries)
    tagged = priced(posts).withColumn("role_category", category)
    agg = tagged.groupBy("role_category").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("h2").alias("_s"), F.count("h2").alias("_n")
    )
    per_skill = mentions(tagged, skills, "role_category").groupBy("role_category", "skill").agg(
        F.count(F.lit(1)).alias("_m")
    )
    tops = ordered_names(
        per_skill, ["role_category"], [F.col("_m").desc(), F.col("skill").asc()], k, "skill", "top_skills"
    )
    return agg.join(tops, "role_category", "left").select(
        "role_category",
        "postings",
        mean_mid("_s", "_n", 1, HALF_UP).alias("avg_salary"),
        F.coalesce("top_skills", F.array().cast("array<string>")).alias("top_skills"),
    )


# ---------------------------------------------------------------------- pay


def salary_distribution(posts: DataFrame) -> DataFrame:
    """Salaried postings per pay bracket of the exact midpoint; empty brackets absent."""
    b = (
        posts.where(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull())
        .select(salary_bracket(mid_decimal()).alias("bracket"))
        .groupBy("bracket")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return b.select(bracket_position("bracket").alias("position"), "bracket", "count")


def salary_bracket_by_experience(posts: DataFrame) -> DataFrame:
    """Pay bracket counts per stored experience text, with the share of that experience."""
    b = (
        posts.where(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull())
        .select("experience", salary_bracket(mid_decimal()).alias("bracket"))
        .groupBy("experience", "bracket")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("experience")
    return b.select(
        "experience",
        "bracket",
        "count",
        percent("count", F.sum("count").over(w), 1, HALF_UP).alias("share"),
    )


_PERCENTILES = (25, 50, 75, 90)


def positional_percentiles(mids: DataFrame, group: list[str]) -> DataFrame:
    """Percentiles by the positional rule over ``mid``, per ``group``.

    Values are first counted per distinct midpoint, so the ordered window
    runs over distinct salary values (bounded by the salary grid), never
    over individual postings.  The value at 0-based position ``i`` is the
    smallest midpoint whose running count exceeds ``i``.
    """
    counted = mids.groupBy(*group, "mid").agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*group).orderBy("mid").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*group)
    run = counted.withColumn("_cum", F.sum("_c").over(w_run)).withColumn("_n", F.sum("_c").over(w_all))
    aggs = []
    for p in _PERCENTILES:
        idx = F.least(F.call_function("div", F.col("_n") * p, F.lit(100)), F.col("_n") - 1)
        aggs.append(F.min(F.when(F.col("_cum") > idx, F.col("mid"))).alias(f"_p{p}"))
    aggs += [F.min("mid").alias("_min"), F.max("mid").alias("_max"), F.max("_n").alias("_cnt")]
    out = run.groupBy(*group).agg(*aggs) if group else run.agg(*aggs)
    return out.select(
        *group,
        *[round_decimal(f"_p{p}", 1, HALF_EVEN).alias(f"p{p}") for p in _PERCENTILES],
        round_decimal("_min", 1, HALF_EVEN).alias("min"),
        round_decimal("_max", 1, HALF_EVEN).alias("max"),
        F.coalesce(F.col("_cnt"), F.lit(0)).cast("long").alias("count"),
    )


def salaried_mids(posts: DataFrame, *cols: str) -> DataFrame:
    return posts.where(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()).select(
        *cols, mid_decimal().alias("mid")
    )


def salary_percentiles(posts: DataFrame, role_title: str | None = None) -> DataFrame:
    """p25, p50, p75, p90, min, max and count of salaried midpoints (one row, also when empty)."""
    return positional_percentiles(salaried_mids(filter_role(posts, role_title)), [])


def salary_percentiles_per_title(posts: DataFrame) -> DataFrame:
    """The positional percentiles of every exact title with salaried postings."""
    return positional_percentiles(salaried_mids(posts, "title"), ["title"])


def salary_percentiles_per_company(posts: DataFrame) -> DataFrame:
    """The positional percentiles of every named employer (not NULL or '') with salaried postings."""
    named = posts.where(F.col("company").isNotNull() & (F.col("company") != ""))
    return positional_percentiles(salaried_mids(named, "company"), ["company"])


def salary_by_title(
    posts: DataFrame, role_title: str | None = None, min_jobs: int = 3, limit: int = 15
) -> DataFrame:
    """Best-paid titles: postings with a minimum salary, mean midpoint, lowest min, highest max."""
    sel = priced(filter_role(posts, role_title)).where(F.col("salary_min").isNotNull())
    agg = sel.groupBy("title").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("h2").alias("_s"),
        F.count("h2").alias("_n"),
        F.min("salary_min").alias("_lo"),
        F.max("salary_max").alias("_hi"),
    )
    out = agg.where(F.col("jobs") >= min_jobs).select(
        "title",
        "jobs",
        mean_mid("_s", "_n", 1, HALF_UP).alias("avg"),
        round_decimal("_lo", 1, HALF_UP).alias("min"),
        round_decimal("_hi", 1, HALF_UP).alias("max"),
    )
    ranked = top_k(out, [F.col("avg").desc_nulls_last(), F.col("title").asc()], limit)
    return ranked.select("rank", "title", "jobs", "avg", "min", "max")


# ------------------------------------------------------------------ runners


def run_dataset_counts(spark, root, as_of=STORE_AS_OF):
    t = Tables(spark, root)
    return dataset_counts(t.job_posts, t.job_skills, as_of)


def run_market_summary(spark, root, as_of=STORE_AS_OF):
    t = Tables(spark, root)
    return market_summary(t.job_posts, t.job_skills, as_of)


def run_top_skills(spark, root, limit=20):
    t = Tables(spark, root)
    return top_skills(t.job_posts, t.job_skills, limit)


def run_top_skills_by_category(spark, root, category="tool", limit=20):
    t = Tables(spark, root)
    return top_skills(t.job_posts, t.job_skills, limit, category=category)


def run_top_skills_by_role(spark, root, role_title="data analyst", limit=20):
    t = Tables(spark, root)
    return top_skills(t.job_posts, t.job_skills, limit, role_title=role_title)


def run_skills_by_salary(spark, root, limit=15):
    t = Tables(spark, root)
    return skills_by_salary(t.job_posts, t.job_skills, limit)


def run_skills_by_salary_by_role(spark, root, role_title="data analyst", limit=15):
    t = Tables(spark, root)
    return skills_by_salary(t.job_posts, t.job_skills, limit, role_title=role_title, min_jobs=2)


def run_job_titles(spark, root):
    return job_titles(Tables(spark, root).job_posts)


def run_skill_categories(spark, root):
    return skill_categories(Tables(spark, root).job_skills)


def run_city_demand(spark, root, limit=15):
    return city_demand(Tables(spark, root).job_posts, limit)


def run_city_top_skills(spark, root, city="Bangalore", limit=10):
    t = Tables(spark, root)
    return city_top_skills(t.job_posts, t.job_skills, city, limit)


def run_city_top_skills_all(spark, root, limit=10):
    t = Tables(spark, root)
    return city_top_skills_all(t.job_posts, t.job_skills, limit)


def run_company_hiring(spark, root, limit=20):
    return company_hiring(Tables(spark, root).job_posts, limit)


def run_company_top_skills(spark, root):
    t = Tables(spark, root)
    return company_top_skills(t.job_posts, t.job_skills)


def run_normalized_city_demand(spark, root):
    t = Tables(spark, root)
    return normalized_city_demand(t.job_posts, t.city_aliases)


def run_role_category_demand(spark, root):
    t = Tables(spark, root)
    return role_category_demand(t.job_posts, t.job_skills, t.role_profiles)


def run_salary_distribution(spark, root):
    return salary_distribution(Tables(spark, root).job_posts)


def run_salary_bracket_by_experience(spark, root):
    return salary_bracket_by_experience(Tables(spark, root).job_posts)


def run_salary_percentiles(spark, root):
    return salary_percentiles(Tables(spark, root).job_posts)


def run_salary_percentiles_by_role(spark, root, role_title="data analyst"):
    return salary_percentiles(Tables(spark, root).job_posts, role_title)


def run_salary_percentiles_per_title(spark, root):
    return salary_percentiles_per_title(Tables(spark, root).job_posts)


def run_salary_percentiles_per_company(spark, root):
    return salary_percentiles_per_company(Tables(spark, root).job_posts)


def run_salary_by_title(spark, root):
    return salary_by_title(Tables(spark, root).job_posts)


def run_salary_by_title_for_role(spark, root, role_title="data analyst"):
    return salary_by_title(Tables(spark, root).job_posts, role_title, min_jobs=1)


# ---------------------------------------------------------- reference SQL

_ASCII = "translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _top_skills_sql(where_posts: str = "TRUE", where_mentions: str = "TRUE") -> str:
    return f"""
WITH p AS (SELECT job_id, {SQL_H2} AS h2 FROM job_posts WHERE {where_posts}),
t AS (SELECT count(*) AS total FROM p),
a AS (SELECT s.skill, count(*) AS job_count, sum(p.h2) AS sh, count(p.h2) AS nh
      FROM job_skills s JOIN p USING (job_id) WHERE {where_mentions} GROUP BY s.skill)
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, skill) AS INTEGER) AS rank, skill,
       job_count, {sql_round_ratio('job_count * 100', 'total', 1)} AS pct,
       {sql_mean_mid('sh', 'nh', 0)} AS avg_salary
FROM a, t ORDER BY job_count DESC, skill LIMIT 20
"""


TOP_SKILLS_SQL = _top_skills_sql()
TOP_SKILLS_BY_CATEGORY_SQL = _top_skills_sql(where_mentions="s.category = 'tool'")
TOP_SKILLS_BY_ROLE_SQL = _top_skills_sql(where_posts=f"{_ASCII} LIKE '%data analyst%'")

DATASET_COUNTS_SQL = """
SELECT (SELECT count(*) FROM job_posts) AS jobs_in_db,
       (SELECT count(*) FROM job_skills) AS skills_in_db,
       (SELECT count(*) FROM job_posts WHERE posted_date >= DATE '2026-06-23') AS posted_this_week
"""

MARKET_SUMMARY_SQL = f"""
SELECT count(*) AS total_jobs,
       count(DISTINCT company) AS companies_hiring,
       count(DISTINCT CASE WHEN city <> '' THEN city END) AS cities,
       (SELECT count(DISTINCT skill) FROM job_skills) AS unique_skills,
       {sql_mean_mid(f'sum({SQL_H2})', f'count({SQL_H2})', 1)} AS avg_salary_lpa,
       count(*) FILTER (WHERE posted_date >= DATE '2026-06-23') AS posted_this_week
FROM job_posts
"""


def _skills_by_salary_sql(where_posts: str, min_jobs: int) -> str:
    return f"""
WITH p AS (SELECT job_id, {SQL_H2} AS h2 FROM job_posts WHERE salary_min IS NOT NULL AND {where_posts}),
a AS (SELECT skill, count(*) AS jobs, min(h2) AS lo, sum(h2) AS sh, count(h2) AS nh, max(h2) AS hi
      FROM job_skills JOIN p USING (job_id) GROUP BY skill HAVING count(*) >= {min_jobs}),
r AS (SELECT skill, jobs, {sql_round_ratio('lo', '200', 0)} AS "min", {sql_mean_mid('sh', 'nh', 0)} AS "avg",
             {sql_round_ratio('hi', '200', 0)} AS "max" FROM a)
SELECT CAST(row_number() OVER (ORDER BY "avg" DESC NULLS LAST, skill) AS INTEGER) AS rank, skill, jobs,
       "min", "avg", "max"
FROM r ORDER BY rank LIMIT 15
"""


SKILLS_BY_SALARY_SQL = _skills_by_salary_sql("TRUE", 3)
SKILLS_BY_SALARY_BY_ROLE_SQL = _skills_by_salary_sql(f"{_ASCII} LIKE '%data analyst%'", 2)

JOB_TITLES_SQL = """
SELECT 0 AS position, 'All' AS title, CAST(NULL AS BIGINT) AS postings
UNION ALL
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, title) AS INTEGER), title, count(*)
  FROM job_posts GROUP BY title ORDER BY count(*) DESC, title LIMIT 40)
"""

SKILL_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category NULLS LAST) AS INTEGER) AS rank,
       category, count(DISTINCT skill) AS unique_skills, count(*) AS total_mentions
FROM job_skills GROUP BY category
"""

CITY_DEMAND_SQL = f"""
WITH t AS (SELECT count(*) AS total FROM job_posts),
a AS (SELECT city, count(*) AS jobs, sum({SQL_H2}) AS sh, count({SQL_H2}) AS nh
      FROM job_posts WHERE city IS NOT NULL AND city <> '' GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY jobs DESC, city) AS INTEGER) AS rank, city, jobs,
       {sql_mean_mid('sh', 'nh', 1)} AS avg_salary, {sql_round_ratio('jobs * 100', 'total', 1)} AS pct
FROM a, t ORDER BY jobs DESC, city LIMIT 15
"""

CITY_TOP_SKILLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, skill) AS INTEGER) AS rank, skill, count(*) AS count
FROM job_skills JOIN job_posts USING (job_id) WHERE city = 'Bangalore'
GROUP BY skill ORDER BY count(*) DESC, skill LIMIT 10
"""

CITY_TOP_SKILLS_ALL_SQL = """
SELECT city, rank, skill, count FROM (
  SELECT city, skill, count(*) AS count,
         CAST(row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, skill) AS INTEGER) AS rank
  FROM job_skills JOIN job_posts USING (job_id) WHERE city IS NOT NULL AND city <> ''
  GROUP BY city, skill) WHERE rank <= 10
"""

COMPANY_HIRING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, company) AS INTEGER) AS rank, company,
       count(*) AS open_roles, {sql_mean_mid(f'sum({SQL_H2})', f'count({SQL_H2})', 1)} AS avg_salary,
       max(posted_date) AS latest
FROM job_posts WHERE company IS NOT NULL AND company <> ''
GROUP BY company ORDER BY count(*) DESC, company LIMIT 20
"""

COMPANY_TOP_SKILLS_SQL = """
WITH c AS (SELECT company, count(*) AS postings FROM job_posts
           WHERE company IS NOT NULL AND company <> '' GROUP BY company),
m AS (SELECT company, skill, count(*) AS n FROM job_skills JOIN job_posts USING (job_id)
      WHERE company IS NOT NULL AND company <> '' GROUP BY company, skill),
r AS (SELECT company, skill, row_number() OVER (PARTITION BY company ORDER BY n DESC, skill) AS rk FROM m),
k AS (SELECT company, count(*) AS skill_count FROM m GROUP BY company),
t AS (SELECT company, list(skill ORDER BY rk) AS top_skills FROM r WHERE rk <= 5 GROUP BY company)
SELECT c.company, c.postings, coalesce(k.skill_count, 0) AS skill_count,
       coalesce(t.top_skills, []) AS top_skills
FROM c LEFT JOIN k USING (company) LEFT JOIN t USING (company)
"""

SALARY_DISTRIBUTION_SQL = """
WITH b AS (SELECT CASE WHEN m < 6 THEN '0-6 LPA' WHEN m < 10 THEN '6-10 LPA' WHEN m < 15 THEN '10-15 LPA'
                       WHEN m < 20 THEN '15-20 LPA' ELSE '20+ LPA' END AS bracket
           FROM (SELECT (salary_min + salary_max) / 2 AS m FROM job_posts
                 WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL))
SELECT CAST(CASE bracket WHEN '0-6 LPA' THEN 1 WHEN '6-10 LPA' THEN 2 WHEN '10-15 LPA' THEN 3
            WHEN '15-20 LPA' THEN 4 ELSE 5 END AS INTEGER) AS position, bracket, count(*) AS count
FROM b GROUP BY bracket
"""

SALARY_BRACKET_BY_EXPERIENCE_SQL = f"""
WITH b AS (SELECT experience, CASE WHEN m < 6 THEN '0-6 LPA' WHEN m < 10 THEN '6-10 LPA'
                       WHEN m < 15 THEN '10-15 LPA' WHEN m < 20 THEN '15-20 LPA' ELSE '20+ LPA' END AS bracket
           FROM (SELECT experience, (salary_min + salary_max) / 2 AS m FROM job_posts
                 WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL)),
c AS (SELECT experience, bracket, count(*) AS count FROM b GROUP BY experience, bracket)
SELECT experience, bracket, count,
       {sql_round_ratio('count * 100', 'sum(count) OVER (PARTITION BY experience)', 1)} AS share
FROM c
"""


def _percentiles_sql(where: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    picks = ", ".join(
        f"CAST(round_even(min(mid) FILTER (WHERE rn > least(n * {p} // 100, n - 1)), 1) AS DOUBLE) AS p{p}"
        for p in _PERCENTILES
    )
    return f"""
WITH v AS (SELECT {g}CAST((salary_min + salary_max) / 2 AS DECIMAL(12,3)) AS mid FROM job_posts
           WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND {where}),
r AS (SELECT {g}mid, row_number() OVER ({part} ORDER BY mid) AS rn, count(*) OVER ({part}) AS n FROM v)
SELECT {g}{picks}, CAST(round_even(min(mid), 1) AS DOUBLE) AS "min",
       CAST(round_even(max(mid), 1) AS DOUBLE) AS "max", count(*) AS count
FROM r {'GROUP BY ' + group if group else ''}
"""


SALARY_PERCENTILES_SQL = _percentiles_sql("TRUE", None)
SALARY_PERCENTILES_BY_ROLE_SQL = _percentiles_sql(f"{_ASCII} LIKE '%data analyst%'", None)
SALARY_PERCENTILES_PER_TITLE_SQL = _percentiles_sql("TRUE", "title")
SALARY_PERCENTILES_PER_COMPANY_SQL = _percentiles_sql("company IS NOT NULL AND company <> ''", "company")


def _salary_by_title_sql(where: str, min_jobs: int) -> str:
    return f"""
WITH a AS (SELECT title, count(*) AS jobs, sum({SQL_H2}) AS sh, count({SQL_H2}) AS nh,
                  min(salary_min) AS lo, max(salary_max) AS hi
           FROM job_posts WHERE salary_min IS NOT NULL AND {where} GROUP BY title HAVING count(*) >= {min_jobs}),
r AS (SELECT title, jobs, {sql_mean_mid('sh', 'nh', 1)} AS "avg", CAST(round(lo, 1) AS DOUBLE) AS "min",
             CAST(round(hi, 1) AS DOUBLE) AS "max" FROM a)
SELECT CAST(row_number() OVER (ORDER BY "avg" DESC NULLS LAST, title) AS INTEGER) AS rank, title, jobs,
       "avg", "min", "max"
FROM r ORDER BY rank LIMIT 15
"""


SALARY_BY_TITLE_SQL = _salary_by_title_sql("TRUE", 3)
SALARY_BY_TITLE_FOR_ROLE_SQL = _salary_by_title_sql(f"{_ASCII} LIKE '%data analyst%'", 1)

