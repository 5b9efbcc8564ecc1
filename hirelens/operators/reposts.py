"""Postings that come again: reposts under other spellings, their versions, and the vacancies behind them.

A repost is recognised by its folded title and employer: lower case, with every run of
characters other than letters, digits, ``+`` and ``#`` as one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.calendar import STORE_AS_OF, since
from hirelens.functions.text import with_city_norm
from hirelens.plans.ingest import validated
from hirelens.sources.tables import Tables

#: What a new version of a posting can change.
DETAILS = (
    "location", "city", "salary_min", "salary_max", "salary_text", "experience", "job_type", "source", "url", "description",
)


def folded(text) -> Column:
    """``text`` for comparing spellings; null if nothing is left of it."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{Nd}+#]+", " "))
    return F.when(words != "", words)


def match_reposts(raw: DataFrame, posts: DataFrame) -> DataFrame:
    """Incoming postings that repeat a stored one, or else an earlier incoming one, of the same date.

    Of several, one with exactly the same title and employer goes first, then the smallest id or the
    earliest arrival.  Each spelling and each folded key is reduced to its first posting before the
    incoming rows are joined, so a title that very many postings share costs no more than others.
    """
    def keyed(df, day):
        rows = df.withColumn("day", day).withColumn("title_key", folded("title")).withColumn("company_key", folded("company"))
        return rows.where("day is not null and title_key is not null and company_key is not null")

    arrival = F.struct("batch_id", "ingest_seq")
    new = keyed(validated(raw).where("valid"), F.col("posted_on")).select(
        "ingest_seq", "day", "title_key", "company_key", "title", "company", arrival.alias("arrival")
    )
    old = keyed(posts, F.col("posted_date")).select("job_id", "day", "title_key", "company_key", "title", "company")
    key = ["day", "title_key", "company_key"]
    none = F.lit(None)
    both = old.withColumn("arrival", none.cast(new.schema["arrival"].dataType)).unionByName(
        new.select(*key, "title", "company", "arrival", none.cast("long").alias("job_id"))
    )
    same = both.groupBy(*key, "title", "company").agg(F.min("job_id").alias("same_job"), F.min("arrival").alias("same_first"))
    like = same.groupBy(*key).agg(F.min("same_job").alias("like_job"), F.min("same_first").alias("like_first"))
    found = new.join(same, [*key, "title", "company"]).join(like, key)
    earlier = lambda first: F.when(F.col(first) < F.col("arrival"), F.col(first)["ingest_seq"])
    job_id = F.coalesce("same_job", "like_job")
    first_seq = F.when(job_id.isNull(), F.coalesce(earlier("same_first"), earlier("like_first")))
    same_spelling = F.when(job_id.isNotNull(), F.col("same_job").isNotNull()).otherwise(earlier("same_first").isNotNull())
    return found.select(
        "ingest_seq", job_id.alias("job_id"), first_seq.alias("first_seq"), same_spelling.alias("same_spelling")
    ).where("job_id is not null or first_seq is not null")


def posting_versions(posts: DataFrame, raw: DataFrame) -> DataFrame:
    """The change history of every posting that title, employer and date identify.

    Stored postings come first, then incoming ones as they arrived.  Each posting that differs from the
    one before it starts a version; one that doesn't counts as a repeat of the current version.
    Descriptions are compared by their SHA-256 digest, so that their text isn't shuffled.
    """
    none = F.lit(None).cast("long")
    details = [F.sha2("description", 256).alias(c) if c == "description" else F.col(c) for c in DETAILS]
    stored = posts.select("title", "company", "posted_date", "job_id", none.alias("batch_id"), none.alias("ingest_seq"), *details)
    arrived = validated(raw).where("valid").drop("posted_date").withColumnRenamed("posted_on", "posted_date").select(
        "title", "company", "posted_date", none.alias("job_id"), "batch_id", "ingest_seq", *details
    )
    key = ["title", "company", "posted_date"]
    rows = stored.unionByName(arrived).where(" and ".join(f"{c} is not null" for c in key))
    # stored postings have no batch, and nulls sort first
    in_order = Window.partitionBy(*key).orderBy("batch_id", "job_id", "ingest_seq")
    names = sorted(DETAILS)
    before = F.lag(F.struct(*names)).over(in_order)
    differs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in names])
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(differs))
    rows = rows.withColumn("_before", before).withColumn("changed", changed)
    starts = F.col("_before").isNull() | (F.size("changed") > 0)
    rows = rows.withColumn("version", F.sum(starts.cast("int")).over(in_order).cast("int"))
    rows = rows.select(*key, "version", "batch_id", "job_id", "ingest_seq", "changed")
    first = F.min_by(F.struct("job_id", "ingest_seq", "changed"), F.struct("batch_id", "job_id", "ingest_seq"))
    versions = rows.groupBy(*key, "version").agg(first.alias("_first"), F.count(F.lit(1)).alias("postings"))
    latest = F.max("version").over(Window.partitionBy(*key))
    return versions.withColumn("is_current", F.col("version") == latest).select(
        *key, "version", "_first.job_id", "_first.ingest_seq", "_first.changed", "postings", "is_current"
    )


def vacancies(posts: DataFrame, city_aliases: DataFrame, max_gap: int = 30, as_of=STORE_AS_OF) -> DataFrame:
    """Advertisements of one job (title, employer and city) joined into vacancies.

    A vacancy ends where no advertisement follows within ``max_gap`` days; it is open if its last one is
    no older than that at ``as_of``.  Each job's advertisements are first counted per day, so the ordered
    pass sees at most one row a day for it, however often a job is advertised.
    """
    job = ["title_key", "company_key", "city_norm"]
    dated = posts.where("posted_date is not null").select("job_id", "title", "company", "city", "posted_date")
    rows = with_city_norm(dated, city_aliases).select(
        folded("title").alias("title_key"), folded("company").alias("company_key"), "city_norm",
        "posted_date", F.struct("job_id", "title", "company").alias("ad"),
    )
    days = rows.where("title_key is not null and company_key is not null").groupBy(*job, "posted_date").agg(
        F.count(F.lit(1)).alias("postings"), F.min("ad").alias("ad")
    )
    in_order = Window.partitionBy(*job).orderBy("posted_date")
    gap = F.date_diff("posted_date", F.lag("posted_date").over(in_order))
    days = days.withColumn("_starts", (F.coalesce(gap, F.lit(0)) > max_gap).cast("int"))
    spells = days.withColumn("_nth", F.sum("_starts").over(in_order)).groupBy(*job, "_nth").agg(
        F.min("ad").alias("ad"), F.sum("postings").alias("postings"),
        F.min("posted_date").alias("first_date"), F.max("posted_date").alias("last_date"),
    )
    return spells.select(
        "ad.job_id", "ad.title", "ad.company", "city_norm", "postings", "first_date", "last_date",
        F.date_diff("last_date", "first_date").alias("days_open"),
        (F.col("last_date") >= F.lit(since(as_of, max_gap))).alias("is_open"),
    )


def run_match_reposts(spark, root):
    t = Tables(spark, root)
    return match_reposts(t.raw_postings, t.job_posts)


def run_vacancies(spark, root, max_gap=30, as_of=STORE_AS_OF):
    t = Tables(spark, root)
    return vacancies(t.job_posts, t.city_aliases, max_gap, as_of)
