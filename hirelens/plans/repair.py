"""Clean a whole posting store in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.salary import parse_salary
from hirelens.functions.skills import with_category
from hirelens.functions.text import strip_ws
from hirelens.operators import quality
from hirelens.plans.store import PostingStore, compact_plan, job, rollup_changes
from hirelens.sources.tables import Tables, new_work_path, pin


def catalog_spelling(skills: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mentions under the catalog's name wherever only case or surrounding white space differ from it."""
    name = F.lower(strip_ws("skill"))
    exact = catalog.select("skill", F.lit(True).alias("_exact")).distinct()
    spelled = catalog.groupBy(name.alias("_name")).agg(F.min_by("skill", "ordinal").alias("_spelled"))
    rows = skills.join(exact, "skill", "left").withColumn("_name", name).join(spelled, "_name", "left")
    return rows.select("job_id", F.when(F.col("_exact"), F.col("skill")).otherwise(F.coalesce("_spelled", "skill")).alias("skill"))


def fill_salaries(posts: DataFrame) -> DataFrame:
    """Postings without a salary take the one that their text states, if both of its ends fit the columns."""
    lo, hi = parse_salary("salary_text")
    rows = posts.withColumn("_parsed", F.when(F.col("salary_min").isNull(), F.struct(lo.alias("lo"), hi.alias("hi"))))

    def money(end: str):
        return F.bround(F.col(f"_parsed.{end}").try_cast("decimal(30,6)"), 2).try_cast("decimal(10,2)")

    fits = money("lo").isNotNull() & (F.col("_parsed.hi").isNull() | money("hi").isNotNull())
    return rows.withColumns(
        {
            "salary_min": F.when(fits, money("lo")).otherwise(F.col("salary_min")),
            "salary_max": F.when(fits, money("hi")).otherwise(F.col("salary_max")),
        }
    ).drop("_parsed")


@job
def repair_store(store: PostingStore, catalog: DataFrame) -> DataFrame:
    """Repair postings, mentions and rollups, and publish all of it as one change.

    Each repair works on what the one before left: mentions without a posting go; misspelled skills take
    their catalog name; postings that share a natural key merge; missing salaries and skills are read
    from the text; categories follow the catalog.  The rollups are then computed from scratch.  A second
    run finds nothing to repair.  Returns each remaining posting with its salary, the number of postings
    merged into it and its skills.
    """
    posts = store.read("job_posts")
    moved = pin(compact_plan(posts))
    mentions = catalog_spelling(store.read("job_skills").join(posts.select("job_id"), "job_id", "left_semi"), catalog)
    mentions = pin(
        mentions.join(moved, "job_id", "left").select(F.coalesce("kept_job_id", "job_id").alias("job_id"), "skill").distinct()
    )
    posts = pin(fill_salaries(posts.join(moved, "job_id", "left_anti")))
    added = quality.skills_backfill(posts, mentions, catalog).select("job_id", "skill")
    mentions = pin(with_category(mentions.unionByName(added), catalog))
    changes = {"job_posts": (posts, "replace"), "job_skills": (mentions, "replace")}
    every_post, every_mention = posts, mentions
    if store.state()["tables"].get("archived_posts"):
        every_post, every_mention = posts.unionByName(store.read("archived_posts")), mentions.unionByName(store.read("archived_skills"))
    store.commit(changes | rollup_changes(store, every_post, every_mention, merge=False))
    merged = moved.groupBy(F.col("kept_job_id").alias("job_id")).agg(F.count(F.lit(1)).alias("merged"))
    skills = mentions.groupBy("job_id").agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    return posts.join(merged, "job_id", "left").join(skills, "job_id", "left").select(
        "job_id", "salary_min", "salary_max",
        F.coalesce("merged", F.lit(0)).alias("merged"), F.coalesce("skills", F.array().cast("array<string>")).alias("skills"),
    )


def run_repair_store(spark, root):
    store = PostingStore.open_over(spark, new_work_path(spark, "repair"), root)
    return repair_store(store, Tables(spark, root).skill_catalog)
