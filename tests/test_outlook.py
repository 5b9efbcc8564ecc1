"""The pay index, learning paths and the skill forecast against plain recounts in Python."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from hirelens.operators import careers, outlook
from hirelens.sources.tables import Tables


def _index(rows):
    """Month: (postings, mean pay, matched postings, index), from (month, group, pay)."""
    months = defaultdict(lambda: defaultdict(list))
    for month, group, pay in rows:
        months[month][group].append(pay)
    want, last, index = {}, {}, Fraction(100)
    mean = lambda pays: sum(pays) / len(pays)
    for month, groups in sorted(months.items()):
        both = groups.keys() & last.keys()
        weighted = lambda side: sum((len(groups[g]) + len(last[g])) * mean(side[g]) for g in both)
        before = weighted(last)
        index = index * weighted(groups) / before if before else Fraction(100)
        pays = [p for g in groups.values() for p in g]
        want[month] = (len(pays), float(mean(pays)), sum(len(groups[g]) for g in both), float(index))
        last = groups
    return want


def test_pay_index_ignores_the_mix_and_starts_again_without_a_shared_group(spark, odd):
    rows = [  # (month, experience, pay), made up for the test
        (1, "junior", 10), (1, None, 20), (2, None, 22), (2, None, 22), (2, None, 22), (2, "junior", 11),
        (4, "senior", 50), (5, "senior", 0), (6, "senior", 30), (7, "senior", 60),
    ]
    posts = spark.createDataFrame(
        [(i, "Data Analyst", e, dt.date(2026, m, 9), p, p) for i, (m, e, p) in enumerate(rows)],
        "job_id long, title string, experience string, posted_date date, salary_min int, salary_max int",
    ).selectExpr("* except (salary_min, salary_max)", "cast(salary_min as decimal(10,2)) salary_min", "cast(salary_max as decimal(10,2)) salary_max")
    profiles = Tables(spark, odd).role_profiles
    got = outlook.pay_index(posts, profiles).orderBy("month").collect()
    assert [(r.month.month, r.matched) for r in got] == [(1, 0), (2, 4), (4, 0), (5, 1), (6, 1), (7, 1)]
    assert [r.pay_index for r in got] == pytest.approx([100, 110, 100, 0, 100, 200])
    assert outlook.pay_index(posts.limit(0), profiles).count() == 0


def test_learning_path_of_no_postings_is_empty(spark, odd):
    t = Tables(spark, odd)
    assert careers.learning_path(t.job_posts.limit(0), t.job_skills, t.role_profiles).count() == 0


def test_skill_forecast_beats_the_last_four_weeks_and_sees_no_later_posting(spark, sf01):
    t = Tables(spark, sf01)
    posts = {r.job_id: (r.posted_date, r.created_at.date()) for r in t.job_posts.select("job_id", "posted_date", "created_at").collect()}
    mentions = [(r.skill, *posts[r.job_id]) for r in t.job_skills.collect() if r.job_id in posts]
    rows = outlook.skill_forecast(t.job_posts, t.job_skills).collect()
    got = {(r.cutoff, r.skill): r for r in rows}
    assert len(got) == len(rows)
    off = naive = 0
    for cutoff in (dt.date(2026, 2, 2) + dt.timedelta(7 * i) for i in range(18)):
        known = {skill for skill, _, loaded in mentions if loaded < cutoff}
        assert known == {skill for day, skill in got if day == cutoff}
        since, until = cutoff - dt.timedelta(28), cutoff + dt.timedelta(28)
        recent = Counter(s for s, day, loaded in mentions if loaded < cutoff and day and since <= day < cutoff)
        actual = Counter(s for s, day, _ in mentions if day and cutoff <= day < until)
        for skill in known:
            row = got[cutoff, skill]
            assert row.recent == recent[skill] and 0 <= row.forecast < float("inf")
            off, naive = off + abs(row.forecast - actual[skill]), naive + abs(recent[skill] - actual[skill])
    assert off <= 0.8 * naive
    early = t.job_posts.where("created_at < timestamp'2026-03-02 00:00:00'")
    for r in outlook.skill_forecast(early, t.job_skills, last_cutoff=dt.date(2026, 3, 2)).collect():
        assert r.forecast == pytest.approx(got[r.cutoff, r.skill].forecast)
    assert outlook.skill_forecast(t.job_posts.limit(0), t.job_skills).count() == 0
