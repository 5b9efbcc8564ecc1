"""Where pay and demand are heading: a pay index for the same work, and next month's demand for each skill."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.exact import mid_hundredths2
from hirelens.operators.careers import with_profile
from hirelens.sources.tables import Tables

FIRST_CUTOFF, LAST_CUTOFF = _dt.date(2026, 2, 2), _dt.date(2026, 6, 1)


def pay_index(posts: DataFrame, role_profiles: DataFrame) -> DataFrame:
    """Per calendar month: salaried postings, their mean pay, and an index of pay for the same role and experience.

    A month is compared with the one before it only over groups (role, experience) that both have, each
    weighted by its postings in the two months, so a changing mix of jobs doesn't move the index.  It starts
    at 100, and again where two months share no group.  Postings are summed by month and group first.
    """
    group = ["profile", "experience"]
    paid = with_profile(posts, role_profiles).withColumn("h2", mid_hundredths2()).where("h2 is not null and posted_date is not null")
    groups = paid.groupBy(F.trunc("posted_date", "month").alias("month"), *group).agg(F.count(F.lit(1)).alias("n"), F.sum("h2").alias("pay"))
    by_month = Window.orderBy("month")  # months are few
    months = groups.groupBy("month").agg(F.sum("n").alias("postings"), (F.sum("pay") / F.sum("n") / 200).alias("avg_salary"))
    months = months.withColumn("month_before", F.lag("month").over(by_month))
    earlier = Window.partitionBy(*group).orderBy("month")
    last = F.lag(F.struct("month", "n", "pay")).over(earlier)
    both = groups.withColumn("last", last).join(months.select("month", "month_before"), "month").where("last.month = month_before")
    weight = F.col("n") + F.col("last.n")
    changes = both.groupBy("month").agg(
        F.sum("n").alias("matched"),
        F.sum(weight * F.col("pay") / F.col("n")).alias("now"),
        F.sum(weight * F.col("last.pay") / F.col("last.n")).alias("before"),
    )
    rows = months.join(changes, "month", "left").withColumn("change", F.when(F.col("before") != 0, F.col("now") / F.col("before")))
    rows = rows.withColumn("start", F.count(F.when(F.col("change").isNull(), 1)).over(by_month))
    index = 100 * F.product(F.coalesce("change", F.lit(1.0))).over(Window.partitionBy("start").orderBy("month"))
    return rows.select("month", "postings", "avg_salary", F.coalesce("matched", F.lit(0)).alias("matched"), index.alias("pay_index"))


def skill_forecast(posts: DataFrame, skills: DataFrame, first_cutoff: _dt.date = FIRST_CUTOFF, last_cutoff: _dt.date = LAST_CUTOFF) -> DataFrame:
    """For each Monday from first to last cutoff and each skill known by then: mentions in the last four weeks, and expected in the next four.

    All mentions together are forecast first.  The last four weeks are completed by what the four weeks
    before them have gained since they were as recent, and their growth over those weeks goes on.  A skill then
    gets its share of all mentions so far.  Only postings loaded before a cutoff count for it.  Mentions are
    counted once by skill, week and week of loading; cutoffs meet only these counts.
    """
    monday = lambda day: F.date_sub(day, F.weekday(day))
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    dated = posts.select("job_id", monday(F.col("posted_date")).alias("week"), monday(loaded).alias("loaded"))
    counts = skills.join(dated, "job_id").groupBy("skill", "week", "loaded").agg(F.count(F.lit(1)).alias("n"))
    cutoffs = F.explode(F.sequence(F.lit(first_cutoff), F.lit(last_cutoff), F.expr("interval 7 days"))).alias("cutoff")
    seen = counts.select(cutoffs, "*").where("loaded < cutoff")
    total = lambda condition: F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))
    per_skill = seen.groupBy("cutoff", "skill").agg(
        total("week >= cutoff - 28 and week < cutoff").alias("recent"),
        total("week >= cutoff - 56 and week < cutoff - 28").alias("earlier"),
        total("week >= cutoff - 56 and week < cutoff - 28 and loaded < cutoff - 28").alias("earlier_then"),
        F.sum("n").alias("ever"),
    )
    names = ["recent", "earlier", "earlier_then", "ever"]
    totals = per_skill.groupBy("cutoff").agg(*[F.sum(name).alias(f"all_{name}") for name in names])
    gained = F.coalesce(F.try_divide("all_earlier", "all_earlier_then"), F.lit(1.0))
    ahead = F.greatest(F.lit(0.0), 2 * F.col("all_recent") * gained - F.col("all_earlier"))
    return per_skill.join(totals, "cutoff").select("cutoff", "skill", "recent", (ahead * F.col("ever") / F.col("all_ever")).alias("forecast"))


def run_pay_index(spark, root):
    t = Tables(spark, root)
    return pay_index(t.job_posts, t.role_profiles)


def run_skill_forecast(spark, root):
    t = Tables(spark, root)
    return skill_forecast(t.job_posts, t.job_skills)
