"""Demand and pay for every combination of role category, city, experience and week."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.calendar import week_label
from hirelens.functions.exact import HALF_EVEN, HALF_UP, mean_mid, mid_hundredths2, round_ratio
from hirelens.functions.roles import classify_columns, profile_entries
from hirelens.functions.text import with_city_norm
from hirelens.sources.tables import Tables, pin

DIMENSIONS = ["role_category", "city_norm", "experience", "week"]


def market_cube(posts: DataFrame, role_profiles: DataFrame, city_aliases: DataFrame) -> DataFrame:
    """Postings, employers, mean and median pay for each combination; null in a dimension means all its values.

    The postings are read once and counted per combination, employer and salary; all 16 groupings
    work on those counts.  Medians come from running counts over the distinct salaries of a group,
    so no task holds a group's postings.  Undated postings count only where the week is null.
    """
    _, category, _ = classify_columns("title", profile_entries(role_profiles))
    cells = pin(
        with_city_norm(posts, city_aliases).select(
            category.alias("role_category"),
            "city_norm",
            F.coalesce("experience", F.lit("")).alias("experience"),
            week_label("posted_date").alias("week"),
            "company",
            mid_hundredths2().alias("h2"),
        )
        .groupBy(*DIMENSIONS, "company", "h2").agg(F.count(F.lit(1)).alias("n"))
    )
    in_a_week = "week is not null or level % 2 = 1"  # the last bit of a level tells that it covers all weeks
    demand = cells.cube(*DIMENSIONS).agg(
        F.grouping_id().alias("level"), F.sum("n").alias("postings"), F.count_distinct("company").alias("companies")
    ).where(in_a_week)
    levels = [[*dims, "h2"] for size in range(len(DIMENSIONS) + 1) for dims in combinations(DIMENSIONS, size)]
    paid = cells.where("h2 is not null").groupingSets(levels, *DIMENSIONS, "h2").agg(
        F.shiftright(F.grouping_id(), 1).alias("level"), F.sum("n").alias("n")
    ).where(in_a_week)
    group = Window.partitionBy("level", *DIMENSIONS)
    counted = paid.withColumn("upto", F.sum("n").over(group.orderBy("h2"))).withColumn("all", F.sum("n").over(group))
    middle = F.min(F.when(F.col("upto") > F.floor(F.col("all") / 2), F.col("h2")))
    pay = counted.groupBy("level", *DIMENSIONS).agg(
        mean_mid(F.sum(F.col("h2") * F.col("n")), F.sum("n"), 1, HALF_UP).alias("avg_salary"),
        round_ratio(middle, F.lit(200), 1, HALF_EVEN).alias("median_salary"),
    )
    both = demand.unionByName(pay, allowMissingColumns=True).groupBy("level", *DIMENSIONS)
    return both.agg(*[F.max(c).alias(c) for c in ("postings", "companies", "avg_salary", "median_salary")]).drop("level")


def run_market_cube(spark, root):
    t = Tables(spark, root)
    return market_cube(t.job_posts, t.role_profiles, t.city_aliases)
