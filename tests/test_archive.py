"""Moving old postings to the archive changes nothing for rollups and duplicate checks."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from hirelens.plans import repair, store
from hirelens.sources.tables import Tables

ROLLUPS = ("skill_trends", "company_stats", "city_stats")


def _open(spark, folder):
    return store.PostingStore.open_over(spark, tempfile.mkdtemp(prefix="hirelens-store-"), folder)


def _rows(df):
    return Counter(map(str, df.collect()))


def test_rollups_and_ingest_work_as_without_an_archive(spark, odd):
    plain, archived, t = _open(spark, odd), _open(spark, odd), Tables(spark, odd)
    moved = {r.job_id: r for r in store.archive(archived, keep_days=60).collect()}
    first = dt.date(2026, 6, 30) - dt.timedelta(60)
    skills = Counter(r.job_id for r in t.job_skills.collect())
    old = {r.job_id: r.posted_date for r in t.job_posts.collect() if r.posted_date and r.posted_date < first}
    assert {i: (r.posted_date, r.mentions) for i, r in moved.items()} == {i: (day, skills[i]) for i, day in old.items()} and old
    for name, where in store.ARCHIVES.items():
        assert _rows(archived.read(name)) + _rows(archived.read(where)) == _rows(getattr(t, name))
        assert not any(r.job_id in old for r in archived.read(name).collect())

    before = archived.state()
    assert store.archive(archived, keep_days=60).count() == 0 and archived.state() == before

    for s in (plain, archived):
        store.refresh_rollups(s)
    for name in ROLLUPS:
        assert _rows(archived.read(name)) == _rows(plain.read(name))
    outcomes = [_rows(store.ingest_into(s, t.raw_postings, t.skill_catalog)) for s in (plain, archived)]
    assert outcomes[0] == outcomes[1]
    late = store.archive(archived, keep_days=60).collect()  # backdated postings that came in since
    assert late and not {r.job_id for r in late} & old.keys()
    for s in (plain, archived):
        store.refresh_rollups(s)
    for name in ROLLUPS:
        assert _rows(archived.read(name)) == _rows(plain.read(name))


def test_a_failed_run_moves_nothing_and_other_jobs_know_the_archive(spark, odd, monkeypatch):
    s, t = _open(spark, odd), Tables(spark, odd)
    before = s.state()
    with monkeypatch.context() as m:
        m.setattr(store.PostingStore, "_publish", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.archive(s)
    assert s.state() == before
    store.archive(s, keep_days=-400)  # all dated postings
    assert s.read("job_posts").where("posted_date is not null").count() == 0
    weeks = lambda: {r.week for r in s.read("city_stats").select("week").distinct().collect()}
    repair.repair_store(s, t.skill_catalog)
    assert len(weeks()) > 10
    store.reseed(s, t, 5)
    assert store.with_archive(s, "job_posts").count() == s.read("job_posts").count() == 5
