"""Learned estimates meet their acceptance bars on held-out rows; sketches meet their error bounds."""

import pytest
from pyspark.sql import functions as F

from hirelens.functions.exact import mid_decimal
from hirelens.operators import approx, market, models
from hirelens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_salary_estimate_beats_title_median(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    pred = models.salary_estimate(t.job_posts)
    labels = t.job_posts.where(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()).select(
        "job_id", "title", mid_decimal().cast("double").alias("mid"))
    hold = labels.where(F.col("job_id") % 10 == 0)
    train = labels.where(F.col("job_id") % 10 != 0)
    overall = train.agg(F.median("mid")).first()[0]
    per_title = train.groupBy("title").agg(F.median("mid").alias("tm"))
    base = hold.join(per_title, "title", "left").select(F.avg(F.abs(F.coalesce("tm", F.lit(overall)) - F.col("mid")))).first()[0]
    ours = hold.join(pred, "job_id").select(F.avg(F.abs(F.col("predicted_mid") - F.col("mid")))).first()[0]
    assert pred.count() == t.job_posts.count()
    assert pred.where(F.col("predicted_mid").isNull() | F.isnan("predicted_mid")).count() == 0
    assert ours <= 0.9 * base, (ours, base)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approximations_within_bounds(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    exact = market.market_summary(t.job_posts, t.job_skills).first()
    est = approx.approx_market_summary(t.job_posts, t.job_skills).first()
    for k in ("companies_hiring", "cities", "unique_skills"):
        assert abs(est[k] - exact[k]) <= round(0.02 * exact[k]), k
    for k in ("total_jobs", "avg_salary_lpa", "posted_this_week"):
        assert est[k] == exact[k]
    mids = sorted(float(r[0]) for r in t.job_posts.where("salary_min IS NOT NULL AND salary_max IS NOT NULL")
                  .select(mid_decimal()).collect())
    n = len(mids)
    got = approx.approx_salary_percentiles(t.job_posts).first()
    for p in (25, 50, 75, 90):
        idx = min(n * p // 100, n - 1)
        lo, hi = max(0, int(idx - 0.01 * n)), min(n - 1, int(idx + 0.01 * n))
        allowed = {round(m, 1) for m in mids[lo:hi + 1]}
        assert any(abs(got[f"p{p}"] - a) < 0.051 for a in allowed), p
    assert got["count"] == n


def test_only_labelled_rows_count_as_held_out(spark, odd):
    t = Tables(spark, odd)
    unlabelled = t.job_posts.withColumn("salary_max", F.when(F.col("job_id") % 20 != 0, F.col("salary_max")))
    held = models.salary_estimate(unlabelled).where("is_holdout").select("job_id")
    want = unlabelled.where("job_id % 10 = 0 and salary_min is not null and salary_max is not null").select("job_id")
    assert want.count() > 0 and held.exceptAll(want).count() == want.exceptAll(held).count() == 0
    raw = t.raw_postings.withColumn("role_category", F.when(F.col("ingest_seq") % 20 != 0, F.col("role_category")))
    held = models.role_classifier(raw).where("is_holdout").select("ingest_seq")
    want = raw.where("ingest_seq % 10 = 0 and role_category is not null and title is not null").select("ingest_seq")
    assert held.exceptAll(want).count() == want.exceptAll(held).count() == 0
