"""Data quality checks of the posting store, and the repairs they feed.

Each check returns the rows to look at; the matching repair in
``hirelens.plans.store`` writes the corrected table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.salary import parse_salary
from hirelens.functions.skills import with_category, with_named_skills
from hirelens.functions.text import is_blank, strip_ws
from hirelens.operators.enrich import extract_skills
from hirelens.sources.tables import Tables

KEY = ["title", "company", "posted_date"]


def orphan_skill_rows(skills: DataFrame, posts: DataFrame) -> DataFrame:
    """Mentions whose posting is not in the store."""
    return skills.join(posts.select("job_id"), "job_id", "left_anti").select("job_id", "skill", "category")


def natural_key_collisions(posts: DataFrame) -> DataFrame:
    """Natural keys (title, company, posted_date) held by two or more postings."""
    keyed = posts.where(
        F.col("title").isNotNull() & F.col("company").isNotNull() & F.col("posted_date").isNotNull()
    )
    return (
        keyed.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("postings"), F.array_sort(F.collect_list("job_id")).alias("job_ids"))
        .where(F.col("postings") >= 2)
    )


def column_null_profile(posts: DataFrame) -> DataFrame:
    """Per column: NULLs, blank texts and distinct non-NULL values.

    One scan turns every row into (column, value) cells, values as exact
    text (decimals, dates and timestamps keep their full value; long texts
    are told apart by their SHA-256 digest and not shuffled), counts the
    cells per distinct (column, value) with map-side partial aggregation,
    then folds those counts per column: two shuffles for all columns.
    """
    cells = []
    for field in posts.schema.fields:
        c = F.col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        value = c.cast("string")
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                (F.when(F.length(c) >= 64, F.sha2(c, 256)).otherwise(value) if is_text else value).alias("v"),
                (is_blank(c) if is_text else F.lit(False)).alias("blank"),
            )
        )
    exploded = posts.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")
    per_value = exploded.groupBy("column_name", "v", "blank").agg(F.count(F.lit(1)).alias("_n"))
    out = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("_n")).otherwise(0)).alias("blanks"),
        F.count(F.col("v")).alias("distinct_values"),
    )
    names = posts.sparkSession.createDataFrame([(f.name,) for f in posts.schema.fields], "column_name string")
    return names.join(out, "column_name", "left").select(
        "column_name",
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("blanks", F.lit(0)).cast("long").alias("blanks"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )


def unknown_skills(skills: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mentioned skill names missing from the catalog, with volume and a likely catalog match."""
    known = catalog.groupBy(F.lower(strip_ws("skill")).alias("_name")).agg(F.min_by("skill", "ordinal").alias("close_match"))
    # Mention rows are unique per (job_id, skill): postings equal mention rows,
    # counted with map-side partial aggregation even for a very common name.
    unknown = skills.where("skill is not null").join(catalog.select("skill"), "skill", "left_anti").groupBy("skill").agg(
        F.count(F.lit(1)).alias("mentions"), F.count(F.col("job_id")).alias("postings")
    )
    named = unknown.withColumn("_name", F.lower(strip_ws("skill")))
    return named.join(known, "_name", "left").select("skill", "mentions", "postings", "close_match")


def category_backfill(skills: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mentions whose stored category differs from the catalog's (NULL counts as different)."""
    stored = skills.select("job_id", "skill", F.col("category").alias("stored"))
    return (
        with_category(stored, catalog).select("job_id", "skill", "stored", F.col("category").alias("expected"))
        .where(~F.col("stored").eqNullSafe(F.col("expected")))
    )


def skill_extraction_gaps(posts: DataFrame, skills: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per posting: catalog skills found in its text against its stored catalog skills."""
    stored = (
        skills.join(catalog.select("skill"), "skill", "left_semi")
        .groupBy("job_id")
        .agg(F.collect_set("skill").alias("_stored"))
    )
    found = with_named_skills(posts.select("job_id", "description"), "job_id", catalog).select(
        "job_id", F.col("named").alias("_found")
    )
    empty = F.array().cast("array<string>")
    both = found.join(stored, "job_id", "left").select(
        "job_id", F.col("_found"), F.coalesce("_stored", empty).alias("_stored")
    )
    return both.select(
        "job_id",
        F.size("_found").alias("found_count"),
        F.size("_stored").alias("stored_count"),
        F.size(F.array_intersect("_found", "_stored")).alias("matched"),
        F.array_sort(F.array_except("_stored", "_found")).alias("missing"),
        F.array_sort(F.array_except("_found", "_stored")).alias("extra"),
    )


def _one_decimal(c):
    return F.bround(c.try_cast("decimal(30,6)"), 1)


def salary_text_mismatch(posts: DataFrame) -> DataFrame:
    """Postings whose parsed salary text disagrees with the stored numbers (1 dp, half to even)."""
    lo, hi = parse_salary("salary_text")
    parsed = posts.select(
        "job_id", "salary_text", "salary_min", "salary_max", lo.alias("parsed_lo"), hi.alias("parsed_hi")
    )
    differs = (_one_decimal(F.col("parsed_lo")) != _one_decimal(F.col("salary_min"))) | ~(
        _one_decimal(F.col("parsed_hi")).eqNullSafe(_one_decimal(F.col("salary_max")))
    ) | F.col("salary_max").isNull()
    return parsed.where(
        F.col("salary_min").isNotNull() & F.col("parsed_lo").isNotNull() & differs
    )


def salary_backfill(posts: DataFrame) -> DataFrame:
    """Salary numbers for postings without ``salary_min``, parsed from their salary text."""
    lo, hi = parse_salary("salary_text")

    def money(c):
        return F.bround(c.try_cast("decimal(30,6)"), 2).try_cast("decimal(10,2)")

    parsed = posts.where(F.col("salary_min").isNull()).select("job_id", lo.alias("_lo"), hi.alias("_hi"))
    return parsed.where(F.col("_lo").isNotNull()).select(
        "job_id", money(F.col("_lo")).alias("salary_min"), money(F.col("_hi")).alias("salary_max")
    )


def skills_backfill(posts: DataFrame, skills: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mentions found in the description of postings that have none stored."""
    untagged = posts.join(skills.select("job_id"), "job_id", "left_anti")
    return extract_skills(untagged, catalog).select("job_id", "skill", "category")


def run_orphan_skill_rows(spark, root):
    t = Tables(spark, root)
    return orphan_skill_rows(t.job_skills, t.job_posts)


def run_natural_key_collisions(spark, root):
    return natural_key_collisions(Tables(spark, root).job_posts)


def run_column_null_profile(spark, root):
    return column_null_profile(Tables(spark, root).job_posts)


def run_unknown_skills(spark, root):
    t = Tables(spark, root)
    return unknown_skills(t.job_skills, t.skill_catalog)


def run_skill_extraction_gaps(spark, root):
    t = Tables(spark, root)
    return skill_extraction_gaps(t.job_posts, t.job_skills, t.skill_catalog)


def run_salary_text_mismatch(spark, root):
    return salary_text_mismatch(Tables(spark, root).job_posts)


ORPHAN_SKILL_ROWS_SQL = """
SELECT job_id, skill, category FROM job_skills s
WHERE NOT EXISTS (SELECT 1 FROM job_posts p WHERE p.job_id = s.job_id)
"""

NATURAL_KEY_COLLISIONS_SQL = """
SELECT title, company, posted_date, count(*) AS postings, list(job_id ORDER BY job_id) AS job_ids
FROM job_posts WHERE title IS NOT NULL AND company IS NOT NULL AND posted_date IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

UNKNOWN_SKILLS_SQL = """
WITH u AS (SELECT skill, count(*) AS mentions, count(DISTINCT job_id) AS postings FROM job_skills
           WHERE skill NOT IN (SELECT skill FROM skill_catalog) GROUP BY skill),
c AS (SELECT lower(trim(skill)) AS k, arg_min(skill, ordinal) AS skill FROM skill_catalog GROUP BY 1)
SELECT u.skill, u.mentions, u.postings, c.skill AS close_match
FROM u LEFT JOIN c ON lower(trim(u.skill)) = c.k
"""

CATEGORY_BACKFILL_SQL = """
WITH e AS (SELECT s.job_id, s.skill, s.category AS stored, coalesce(c.category, 'technical') AS expected
           FROM job_skills s LEFT JOIN skill_catalog c ON s.skill = c.skill)
SELECT * FROM e WHERE stored IS DISTINCT FROM expected
"""
