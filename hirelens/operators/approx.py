"""Approximate market figures for very large stores.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, 2^16 slots,
about 0.4% relative standard error) in a single aggregate, so no distinct
values are shuffled, only one fixed-size sketch per task.  Percentiles use
Spark's quantile sketch (``percentile_approx``) with the sketch asked for
the exact position the positional rule names, so only the sketch's rank
error remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.calendar import STORE_AS_OF, on_or_after, since
from hirelens.functions.exact import HALF_EVEN, HALF_UP, mean_mid, mid_decimal, mid_hundredths2, round_decimal
from hirelens.sources.tables import Tables

# log2 of the sketch slots; 2% is about five standard errors at 2^16.
SKETCH_LG_K = 16
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _sketch(c):
    """Estimated distinct non-NULL values of a column."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K))


def approx_market_summary(posts: DataFrame, skills: DataFrame, as_of=STORE_AS_OF) -> DataFrame:
    """Market summary with sketched distinct counts; totals, pay and recency stay exact."""
    head = posts.withColumn("h2", mid_hundredths2()).agg(
        F.count(F.lit(1)).alias("total_jobs"),
        _sketch("company").alias("companies_hiring"),
        _sketch(F.when(F.col("city") != "", F.col("city"))).alias("cities"),
        F.sum("h2").alias("_s"),
        F.count("h2").alias("_n"),
        F.count_if(on_or_after("posted_date", since(as_of, 7))).alias("posted_this_week"),
    )
    uniq = skills.select(_sketch("skill")).scalar()
    return head.select(
        "total_jobs",
        "companies_hiring",
        "cities",
        uniq.alias("unique_skills"),
        mean_mid("_s", "_n", 1, HALF_UP).alias("avg_salary_lpa"),
        "posted_this_week",
    )


_PS = (25, 50, 75, 90)


def approx_salary_percentiles(posts: DataFrame) -> DataFrame:
    """p25..p90 from a quantile sketch; min, max and count exact; one row."""
    mids = posts.where(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()).select(
        mid_decimal().alias("mid")
    )
    n = mids.count()
    if n == 0:
        return mids.agg(
            *[F.lit(None).cast("double").alias(f"p{p}") for p in _PS],
            F.lit(None).cast("double").alias("min"),
            F.lit(None).cast("double").alias("max"),
            F.lit(0).cast("long").alias("count"),
        )
    # The sketch returns the value of 1-based rank ceil(q * n); ask for rank index + 1.
    qs = [(min(n * p // 100, n - 1) + 0.5) / n for p in _PS]
    agg = mids.agg(
        F.percentile_approx("mid", qs, QUANTILE_ACCURACY).alias("_q"),
        F.min("mid").alias("_min"),
        F.max("mid").alias("_max"),
        F.count(F.lit(1)).alias("count"),
    )
    return agg.select(
        *[round_decimal(F.col("_q")[i], 1, HALF_EVEN).alias(f"p{p}") for i, p in enumerate(_PS)],
        round_decimal("_min", 1, HALF_EVEN).alias("min"),
        round_decimal("_max", 1, HALF_EVEN).alias("max"),
        "count",
    )


def run_approx_market_summary(spark, root, as_of=STORE_AS_OF):
    t = Tables(spark, root)
    return approx_market_summary(t.job_posts, t.job_skills, as_of)


def run_approx_salary_percentiles(spark, root):
    return approx_salary_percentiles(Tables(spark, root).job_posts)
