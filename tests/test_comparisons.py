"""Similar postings, the market cube, pay premiums, career moves and the nowcast against plain recounts in Python."""

import datetime as dt
from collections import defaultdict
from decimal import  Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from hirelens.operators import cube, nowcast, related
from hirelens.sources.tables import Tables


def _mid(r):
    return None if r.salary_min is None or r.salary_max is None else (Fraction(r.salary_min) + Fraction(r.salary_max)) / 2


def _rounded(x, rule):
    return float((Decimal(x.numerator) / Decimal(x.denominator)).quantize(Decimal("0.1"), rule))


def test_similar_postings_with_one_very_common_set_and_a_very_long_one(spark):
    # made-up skills for the test
    rows = [(i, s, None) for i in range(500) for s in ("a", "b")] + [(900, "a", None), (901, "z", None)]
    rows += [(i, f"s{n}", None) for i in (902, 903) for n in range(700)]
    skills = spark.createDataFrame(rows, "job_id long, skill string, category string")
    posts = spark.createDataFrame([(i,) for i in [*range(500), 900, 901, 902, 903, 904]], "job_id long")
    got = related.similar_postings(posts, skills)
    counts = {r.job_id: (r["count"], r.total) for r in got.groupBy("job_id").agg(F.count("*").alias("count"), F.sum("similarity").alias("total")).collect()}
    assert counts == {**{i: (10, 10.0) for i in range(500)}, 900: (10, 5.0), 902: (1, 1.0), 903: (1, 1.0)}
    assert related.similar_postings(posts.limit(0), skills).count() == 0


def test_nowcast_is_close_and_ignores_later_postings(spark, sf01):
    posts = Tables(spark, sf01).job_posts
    got = {(r.cutoff, r.week_start): r for r in nowcast.weekly_posting_nowcast(posts).collect()}
    totals, seen = defaultdict(int), defaultdict(int)
    for r in posts.where("posted_date is not null").select("posted_date", F.unix_seconds("created_at").alias("at")).collect():
        week = r.posted_date - dt.timedelta(r.posted_date.weekday())
        totals[week] += 1
        for age in range(1, 5):
            cutoff = week + dt.timedelta(7 * age)
            seen[cutoff, week] += r["at"] < (cutoff - dt.date(1970, 1, 1)).days * 86400
    assert len(got) == 22 * 4 and all(r.seen == seen[k] and r.estimate >= r.seen for k, r in got.items())
    missing = sum(totals[w] - r.seen for (_, w), r in got.items())
    assert sum(abs(r.estimate - totals[w]) for (_, w), r in got.items()) <= missing / 2
    early = {k: r for k, r in got.items() if k[0] <= dt.date(2026, 4, 6)}
    before = nowcast.weekly_posting_nowcast(posts.where("created_at < '2026-04-06'"), last_cutoff=dt.date(2026, 4, 6))
    assert {(r.cutoff, r.week_start): r for r in before.collect()} == early
    assert {r.estimate for r in nowcast.weekly_posting_nowcast(posts.limit(0)).collect()} == {0.0}
