"""Posting filters and the paged search.

Each filter is a ``where`` on the postings table with a literal bound where
possible, so it reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.calendar import STORE_AS_OF, on_or_after, since
from hirelens.functions.text import contains_like, is_unset
from hirelens.sources.tables import Tables


def role_filter_is_open(role_title) -> bool:
    return is_unset(role_title) or role_title == "All"


def filter_role(posts: DataFrame, role_title=None) -> DataFrame:
    """Postings whose title contains ``role_title``, ASCII case ignored.

    ``%`` and ``_`` in the role text are wildcards; NULL, '' and 'All' keep all.
    """
    if role_filter_is_open(role_title):
        return posts
    return posts.where(contains_like("title", role_title))


def filter_recent(posts: DataFrame, days: int = 7, as_of=STORE_AS_OF) -> DataFrame:
    """Postings dated on or after ``as_of - days`` (future dates kept, NULL dates dropped)."""
    return posts.where(on_or_after("posted_date", since(as_of, days)))


def experience_anchor(experience) -> int | None:
    """Years parsed from an experience argument like '2-4' or '5+'; None means no filter."""
    if experience is None:
        return None
    head = experience.replace("+", "").strip().split("-")[0].strip()
    if not re.fullmatch(r"[+-]?[0-9]+", head):
        return None
    return int(head)


def experience_level(col="experience"):
    """First character of the experience text read as a digit; 0 when it is not one."""
    first = F.substring(F.col(col), 1, 1)
    return F.when(first.rlike("^[0-9]$"), first.cast("int")).otherwise(F.lit(0))


def filter_experience(posts: DataFrame, experience="2-4") -> DataFrame:
    """Postings whose experience level lies in ``[max(0, n - 1), n + 5]``."""
    n = experience_anchor(experience)
    if n is None:
        return posts
    level = experience_level()
    return posts.where(
        F.col("experience").isNotNull() & level.between(max(0, n - 1), n + 5)
    )


SEARCH_COLUMNS = [
    "job_id",
    "title",
    "company",
    "city",
    "salary_text",
    "experience",
    "job_type",
    "source",
    "posted_date",
    "url",
    "salary_min",
    "salary_max",
]


def search_jobs(
    posts: DataFrame,
    skills: DataFrame,
    q="engineer",
    city="bangalore",
    company=None,
    skill="Python",
    experience="2-4",
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """Search postings, newest first, returning ranks ``offset + 1 .. offset + limit``.

    Text filters match as in ``filter_role``; ``skill`` needs a mention with
    exactly that name (a semi join, so each posting appears once).
    """
    df = posts
    if not is_unset(q):
        df = df.where(
            contains_like("title", q) | contains_like("company", q) | contains_like("description", q)
        )
    if not is_unset(city):
        df = df.where(contains_like("city", city))
    if not is_unset(company):
        df = df.where(contains_like("company", company))
    if not is_unset(experience):
        df = filter_experience(df, experience)
    if not is_unset(skill):
        tagged = skills.where(F.col("skill") == F.lit(skill)).select("job_id")
        df = df.join(tagged, "job_id", "left_semi")
    order = [F.col("posted_date").desc_nulls_last(), F.col("job_id").asc()]
    page = df.select(*SEARCH_COLUMNS).orderBy(*order).offset(int(offset)).limit(int(limit))
    from pyspark.sql import Window

    ranked = page.withColumn(
        "rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(int(offset))).cast("long")
    )
    return ranked.select("rank", *SEARCH_COLUMNS)


def run_filter_role(spark, root, role_title="data analyst"):
    return filter_role(Tables(spark, root).job_posts, role_title).select("job_id", "title")


def run_filter_recent(spark, root, days=7, as_of=STORE_AS_OF):
    return filter_recent(Tables(spark, root).job_posts, days, as_of).select("job_id", "posted_date")


def run_filter_experience(spark, root, experience="2-4"):
    return filter_experience(Tables(spark, root).job_posts, experience).select("job_id", "experience")


def run_search_jobs(spark, root, **params):
    t = Tables(spark, root)
    return search_jobs(t.job_posts, t.job_skills, **params)


def _sql_like(col: str, needle: str) -> str:
    pat = "%" + needle.lower().replace("'", "''") + "%"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate({col}, '{upper}', '{upper.lower()}') LIKE '{pat}'"


FILTER_ROLE_SQL = f"SELECT job_id, title FROM job_posts WHERE {_sql_like('title', 'data analyst')}"

FILTER_RECENT_SQL = (
    "SELECT job_id, posted_date FROM job_posts WHERE posted_date >= DATE '2026-06-30' - INTERVAL 7 DAY"
)

FILTER_EXPERIENCE_SQL = """
SELECT job_id, experience FROM job_posts
WHERE experience IS NOT NULL
  AND (CASE WHEN regexp_matches(substr(experience, 1, 1), '^[0-9]$')
            THEN CAST(substr(experience, 1, 1) AS INTEGER) ELSE 0 END) BETWEEN 1 AND 7
"""

SEARCH_JOBS_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY posted_date DESC NULLS LAST, job_id) AS rank,
         job_id, title, company, city, salary_text, experience, job_type, source, posted_date, url,
         salary_min, salary_max
  FROM job_posts p
  WHERE ({_sql_like('title', 'engineer')} OR {_sql_like('company', 'engineer')}
         OR {_sql_like('description', 'engineer')})
    AND {_sql_like('city', 'bangalore')}
    AND experience IS NOT NULL
    AND (CASE WHEN regexp_matches(substr(experience, 1, 1), '^[0-9]$')
              THEN CAST(substr(experience, 1, 1) AS INTEGER) ELSE 0 END) BETWEEN 1 AND 7
    AND EXISTS (SELECT 1 FROM job_skills s WHERE s.job_id = p.job_id AND s.skill = 'Python')
) WHERE rank <= 100
"""
