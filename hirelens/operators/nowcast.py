"""Estimates for recent weeks whose postings have not all been loaded yet."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.sources.tables import Tables, pin

FIRST_CUTOFF, LAST_CUTOFF = _dt.date(2026, 2, 2), _dt.date(2026, 6, 29)


def weekly_posting_nowcast(
    posts: DataFrame, first_cutoff: _dt.date = FIRST_CUTOFF, last_cutoff: _dt.date = LAST_CUTOFF, weeks: int = 4
) -> DataFrame:
    """For each Monday from first to last cutoff, the postings of the ``weeks`` weeks before it: seen, and expected in the end.

    Postings of a week are loaded over the weeks that follow.  From all earlier weeks that a cutoff can
    see, it learns how much the count still grows from one age to the next, and carries the newest weeks
    through the growth ahead of them (the chain-ladder method).  Later postings can't change an estimate.
    Postings are counted once by their week and the week of their loading; all else works on those counts.
    """
    monday = lambda day: F.date_sub(day, F.weekday(day))
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    counts = pin(
        posts.where("posted_date is not null").select(monday(F.col("posted_date")).alias("week_start"), monday(loaded).alias("loaded"))
        .groupBy("week_start", "loaded").agg(F.count(F.lit(1)).alias("n"))
    )
    cutoffs = F.explode(F.sequence(F.lit(first_cutoff), F.lit(last_cutoff), F.expr("interval 7 days"))).alias("cutoff")
    seen = counts.select(cutoffs, "week_start", "loaded", "n").where("week_start < cutoff and loaded < cutoff")
    # age 0: loaded in the posting's own week or before
    age = F.greatest(F.lit(0), F.date_diff("loaded", "week_start") / 7).cast("int")
    per_age = seen.groupBy("cutoff", "week_start", age.alias("age")).agg(F.sum("n").alias("n"))
    visible = (F.date_diff("cutoff", "week_start") / 7).cast("int")  # ages that the cutoff can see of this week
    week = per_age.groupBy("cutoff", "week_start").agg(F.map_from_entries(F.collect_list(F.struct("age", "n"))).alias("by_age"))
    ladder = week.select("cutoff", "week_start", F.explode(F.sequence(F.lit(0), visible - 1)).alias("age"), "by_age").select(
        "cutoff", "week_start", "age", F.coalesce(F.try_element_at("by_age", F.col("age")), F.lit(0)).alias("n")
    )
    before = Window.partitionBy("cutoff", "week_start").orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    growth = ladder.withColumn("before", F.sum("n").over(before)).where("age > 0").groupBy("cutoff", "age").agg(
        (1 + F.coalesce(F.try_divide(F.sum("n"), F.sum("before")), F.lit(0.0))).alias("factor")
    )
    ahead = Window.partitionBy("cutoff").orderBy(F.col("age").desc())
    growth = growth.select("cutoff", "age", F.exp(F.sum(F.log("factor")).over(ahead)).alias("ahead"))
    mondays = posts.sparkSession.range(1).select(cutoffs).select("cutoff", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("age"))
    mondays = mondays.withColumn("week_start", F.expr("date_sub(cutoff, 7 * age)"))
    so_far = seen.groupBy("cutoff", "week_start").agg(F.sum("n").alias("seen"))
    out = mondays.join(so_far, ["cutoff", "week_start"], "left").join(growth, ["cutoff", "age"], "left")
    return out.select(
        "cutoff", "week_start", F.coalesce("seen", F.lit(0)).alias("seen"),
        F.coalesce(F.col("seen") * F.coalesce("ahead", F.lit(1.0)), F.lit(0.0)).alias("estimate"),
    )


def run_weekly_posting_nowcast(spark, root):
    return weekly_posting_nowcast(Tables(spark, root).job_posts)
