"""Reposts, versions, vacancies and store repair on hand-worked and odd rows. All postings here are made up for the tests."""

import datetime as dt
import tempfile

from hirelens.operators import reposts, trends
from hirelens.plans import repair, store
from hirelens.sources.schemas import SCHEMAS
from hirelens.sources.tables import Tables

DAY = dt.date(2026, 3, 2)


def _rows(spark, table, rows):
    fields = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], fields)


def _post(job_id, title="Analyst", company="Acme", day=DAY, **more):
    return dict(job_id=job_id, title=title, company=company, posted_date=day, **more)


def _raw(seq, title="Analyst", company="Acme", day="2026-03-02", batch=1, **more):
    return dict(ingest_seq=seq, batch_id=batch, title=title, company=company, posted_date=day, **more)


def test_reposts_prefer_stored_postings_then_the_same_spelling_then_the_first(spark):
    posts = _rows(spark, "job_posts", [
        _post(9, "Data-Analyst "), _post(5, "data  analyst"), _post(7, "Data Analyst", None), _post(8, "C Developer"),
    ])
    raw = _rows(spark, "raw_postings", [
        _raw(1, "Data-Analyst "), _raw(2, "DATA ANALYST"), _raw(3, "C++ Developer"), _raw(4, "c++ developer!", "ACME"),
        _raw(5, "C++ Developer", batch=2), _raw(6, "Data Analyst", None), _raw(7, "?", "Acme"), _raw(8, None), _raw(9, None),
        _raw(10, "Élan", day=None), _raw(11, "Élan", day=None), _raw(12, "Élan"), _raw(13, "élan", batch=0), _raw(14, "data analyst", day="3 March"),
    ])
    got = {tuple(r) for r in reposts.match_reposts(raw, posts).collect()}
    assert got == {(1, 9, None, True), (2, 5, None, False), (4, None, 3, False), (5, None, 3, True), (12, None, 13, False)}


def test_versions_count_repeats_and_changes_back(spark):
    posts = _rows(spark, "job_posts", [_post(4, city="Pune"), _post(2, city=None, description="x"), _post(3, None), _post(6, "Other")])
    raw = _rows(spark, "raw_postings", [
        _raw(1, city="Pune", batch=2), _raw(2, city="Pune", url="u", description="y"), _raw(3, day="never"), _raw(4, city="Pune", batch=3),
    ])
    got = reposts.posting_versions(posts, raw).where("title = 'Analyst'").orderBy("version").collect()
    assert [(r.version, r.job_id, r.ingest_seq, r.changed, r.postings, r.is_current) for r in got] == [
        (1, 2, None, [], 1, False),
        (2, 4, None, ["city", "description"], 1, False),
        (3, None, 2, ["description", "url"], 1, False),
        (4, None, 1, ["description", "url"], 2, True),
    ]
    s = store.PostingStore(spark, tempfile.mkdtemp(prefix="hirelens-store-"))
    s.commit({"job_posts": (posts, "append")})
    assert store.record_versions(s, raw).count() == s.read("posting_versions").count() == 5


def test_a_vacancy_ends_after_more_than_thirty_days_without_an_advertisement(spark):
    days = [0, 0, 30, 61, 91]
    posts = _rows(spark, "job_posts", [
        *[_post(10 - i, "Analyst" if i else "ANALYST", day=DAY + dt.timedelta(d), city="Gurgaon") for i, d in enumerate(days)],
        _post(20, city=None), _post(21, "--"), _post(22, day=None), _post(23, company=None),
    ])
    aliases = _rows(spark, "city_aliases", [dict(alias="Gurgaon", city="Gurugram")])
    last = DAY + dt.timedelta(91)
    got = reposts.vacancies(posts, aliases, as_of=last + dt.timedelta(30)).orderBy("job_id").collect()
    assert [tuple(r) for r in got] == [
        (6, "Analyst", "Acme", "Gurugram", 2, DAY + dt.timedelta(61), last, 30, True),
        (8, "Analyst", "Acme", "Gurugram", 3, DAY, DAY + dt.timedelta(30), 30, False),
        (20, "Analyst", "Acme", "", 1, DAY, DAY, 0, False),
    ]


def test_a_repaired_store_has_nothing_left_to_repair(spark, odd):
    s, t = store.PostingStore.open_over(spark, tempfile.mkdtemp(prefix="hirelens-store-"), odd), Tables(spark, odd)
    first = {r.job_id: tuple(r) for r in repair.repair_store(s, t.skill_catalog).collect()}
    assert sum(r[3] for r in first.values()) == t.job_posts.count() - len(first) > 0
    posts, mentions = s.read("job_posts").collect(), s.read("job_skills").collect()
    fresh = trends.weekly_skill_trends(s.read("job_posts"), s.read("job_skills"))
    assert fresh.exceptAll(s.read("skill_trends")).count() == s.read("skill_trends").exceptAll(fresh).count() == 0
    again = {r.job_id: tuple(r) for r in repair.repair_store(s, t.skill_catalog).collect()}
    assert again == {k: (*r[:3], 0, r[4]) for k, r in first.items()}
    assert sorted(map(str, s.read("job_posts").collect())) == sorted(map(str, posts))
    assert sorted(map(str, s.read("job_skills").collect())) == sorted(map(str, mentions))


def test_repairs_build_on_each_other_and_a_failure_changes_nothing(spark, odd, monkeypatch):
    catalog = _rows(spark, "skill_catalog", [
        dict(ordinal=0, skill="SQL", category="technical", aliases=["sql"]), dict(ordinal=1, skill="Excel", category="tool", aliases=["excel"])])
    posts = _rows(spark, "job_posts", [
        _post(1, salary_text="6-12 LPA", description="Excel"), _post(2, description="SQL"), _post(3, "Other", description="excel"),
        _post(4, "Third", salary_text="9999999999 LPA")])
    mentions = _rows(spark, "job_skills", [
        dict(job_id=2, skill=" sql", category="soft"), dict(job_id=2, skill="SQL", category=None), dict(job_id=9, skill="SQL")])
    s = store.PostingStore(spark, tempfile.mkdtemp(prefix="hirelens-store-"))
    s.commit({"job_posts": (posts, "append"), "job_skills": (mentions, "append")})
    before = s.state()
    with monkeypatch.context() as m:
        m.setattr(repair, "rollup_changes", lambda *a, **k: 1 / 0)
        try:
            repair.repair_store(s, catalog)
            raise AssertionError("should have failed")
        except ZeroDivisionError:
            assert s.state() == before
    got = {r.job_id: (r.salary_min and float(r.salary_min), r.merged, r.skills) for r in repair.repair_store(s, catalog).collect()}
    assert got == {1: (6.0, 1, ["SQL"]), 3: (None, 0, ["Excel"]), 4: (None, 0, [])}
    assert {tuple(r) for r in s.read("job_skills").collect()} == {(1, "SQL", "technical"), (3, "Excel", "tool")}
