"""Store jobs: commits, idempotent ingest, rollup refresh, reseed, compaction."""

import tempfile

import pytest
from pyspark.sql import functions as F

from hirelens.operators import trends
from hirelens.plans import store
from hirelens.sources.tables import Tables
from tests.conftest import assert_same, duck_for


def _store(spark, src):
    return store.PostingStore.open_over(spark, tempfile.mkdtemp(prefix="hirelens-store-"), src)


def test_refresh_rollups_upserts_stored_rows(spark, sf01):
    s = _store(spark, sf01)
    got = store.refresh_rollups(s)
    assert_same(got, duck_for(sf01), trends.UPSERT_SKILL_TRENDS_SQL)
    assert s.read("refresh_log").count() == 1
    assert s.read("company_stats").count() > 0


def test_uncommitted_run_is_invisible(spark, odd):
    s = _store(spark, odd)
    t = Tables(spark, odd)
    s._write("job_posts", t.job_posts.limit(3))
    assert s.read("job_posts").count() == t.job_posts.count()


def test_reseed_replaces_everything_but_chat(spark, odd):
    s = _store(spark, odd)
    t = Tables(spark, odd)
    row = store.reseed(s, t, n=300, seed=5).first()
    assert row.jobs_in_db == 300 and row.chat_rows == t.chat_log.count()
    assert row.skills_in_db == s.read("job_skills").count() > 0
    fresh = trends.weekly_skill_trends(s.read("job_posts"), s.read("job_skills"))
    assert fresh.exceptAll(s.read("skill_trends")).count() == 0
    assert s.read("skill_trends").exceptAll(fresh).count() == 0


def test_scrape_then_daily_refresh_inserts_nothing_twice(spark, odd):
    s = _store(spark, odd)
    t = Tables(spark, odd)
    first = store.scrape_run(s, t, n=150, seed=3).first()
    assert 0 < first.jobs_inserted <= 150
    again = store.daily_refresh(s, t, n=150, seed=3).first()
    assert again.jobs_inserted == 0 and again.refreshed_at is not None


def test_compact_store_merges_natural_keys(spark, sf01):
    s = _store(spark, sf01)
    moved = {r.job_id: r.kept_job_id for r in store.compact(s).collect()}
    posts = s.read("job_posts")
    assert posts.where(F.col("job_id").isin(list(moved))).count() == 0
    left = posts.where(F.col("company").isNotNull() & F.col("posted_date").isNotNull())
    assert left.groupBy("title", "company", "posted_date").count().where("count > 1").count() == 0
    skills = s.read("job_skills")
    assert skills.groupBy("job_id", "skill").count().where("count > 1").count() == 0
    assert skills.where(F.col("job_id").isin(list(moved))).count() == 0


def _turn(spark, i):
    return spark.createDataFrame([(i, "s", "user", "made-up message", None)], store._schema("chat_log"))


def test_store_objects_that_share_a_root_keep_each_others_rows(spark, odd):
    a = _store(spark, odd)
    b = store.PostingStore(spark, a.root)
    before = b.read("chat_log").count()
    a.commit({"chat_log": (_turn(spark, -1), "append")})
    b.begin()
    b.read("chat_log")
    b.commit({"chat_log": (_turn(spark, -2), "append")})
    assert a.read("chat_log").count() == before + 2
    b.commit({"chat_log": (_turn(spark, -3), "append")})
    with pytest.raises(store.StoreChanged):  # computed from rows that are no longer all
        a.commit({"chat_log": (_turn(spark, -4), "replace")})
    assert a.read("chat_log").count() == before + 3


def test_generated_batches_never_share_numbers(spark, odd):
    s, t = _store(spark, odd), Tables(spark, odd)
    first = store.scrape_run(s, t, n=20, seed=3).first()
    second = store.scrape_run(s, t, n=20, seed=1003).first()
    assert first.jobs_inserted > 0 and second.jobs_inserted > 0
    assert s.read("ingest_log").count() == 40


def test_failed_daily_refresh_leaves_the_store_as_before(spark, odd, monkeypatch):
    s, t = _store(spark, odd), Tables(spark, odd)
    before = s.state()

    def fail(*args, **more):
        raise ValueError("made to fail for the test")

    monkeypatch.setattr(store, "rollup_changes", fail)
    with pytest.raises(ValueError):
        store.daily_refresh(s, t, n=20, seed=3)
    assert s.state() == before


def test_invalid_postings_enter_quarantine_once(spark, odd):
    s, t = _store(spark, odd), Tables(spark, odd)
    invalid = store.validate_postings(s, t.raw_postings).where("not valid").count()
    assert s.read("quarantine").count() == invalid > 0
    store.validate_postings(s, t.raw_postings)
    store.ingest_into(s, t.raw_postings, t.skill_catalog)
    assert s.read("quarantine").count() == invalid


def test_repairs_are_stored_and_leave_nothing_to_repair(spark, odd):
    s, t = _store(spark, odd), Tables(spark, odd)
    pay = {r.job_id: (r.salary_min, r.salary_max) for r in store.backfill_salaries(s).collect()}
    stored = s.read("job_posts").where(F.col("job_id").isin(list(pay))).collect()
    assert pay and {r.job_id: (r.salary_min, r.salary_max) for r in stored} == pay
    assert s.read("job_posts").count() == t.job_posts.count()
    found = store.backfill_skills(s, t.skill_catalog)
    assert s.read("job_skills").count() == t.job_skills.count() + found.count()
    assert store.backfill_skills(s, t.skill_catalog).count() == 0
    assert store.fix_categories(s, t.skill_catalog).count() > 0
    assert store.fix_categories(s, t.skill_catalog).count() == 0


def test_chat_turns_are_appended_to_the_log(spark, odd):
    s, t = _store(spark, odd), Tables(spark, odd)
    new = store.append_chat_turns(s, t.chat_asks)
    assert new.count() > 0 and s.read("chat_log").count() == t.chat_log.count() + new.count()
    assert s.read("chat_log").join(new, "id").count() == new.count()


def test_rollup_upsert_is_stored(spark, odd):
    s = _store(spark, odd)
    first = store.upsert_skill_trends(s).collect()
    assert sorted(map(str, store.upsert_skill_trends(s).collect())) == sorted(map(str, first)) != []


def test_postings_come_back_after_a_reseed(spark, odd):
    s, t = _store(spark, odd), Tables(spark, odd)
    first = store.scrape_run(s, t, n=20, seed=3).first()
    assert first.jobs_inserted == 20
    store.reseed(s, t, n=5, seed=7)
    assert s.read("ingest_log").count() == 0
    again = store.scrape_run(s, t, n=20, seed=3).first()
    assert again.jobs_inserted == 20 and again.total_in_db == 25
    assert store.scrape_run(s, t, n=20, seed=3).first().jobs_inserted == 0


def test_an_emptied_store_is_seeded_again(spark, odd):
    s, t = _store(spark, odd), Tables(spark, odd)
    assert store.seed_if_empty(s, t, n=20, seed=3).first() == (False, t.job_posts.count())
    store.scrape_run(s, t, n=20, seed=3)
    s.commit({"job_posts": (t.job_posts.limit(0), "replace")})
    assert store.seed_if_empty(s, t, n=20, seed=3).first() == (True, 20)
    assert s.read("job_posts").select("job_id").distinct().count() == 20
    assert s.read("job_skills").join(s.read("job_posts"), "job_id", "left_anti").count() == 0
    fresh = trends.weekly_skill_trends(s.read("job_posts"), s.read("job_skills"))
    assert fresh.exceptAll(s.read("skill_trends")).count() == 0


def test_a_crash_while_publishing_leaves_the_store_readable(spark, odd, monkeypatch):
    s = _store(spark, odd)
    before = s.read("chat_log").count()

    def crash(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(store.PostingStore, "_rename", crash)
        with pytest.raises(KeyboardInterrupt):
            s.commit({"chat_log": (_turn(spark, -1), "append")})
    assert s.read("chat_log").count() == before
    s.commit({"chat_log": (_turn(spark, -2), "append")})
    assert s.read("chat_log").count() == before + 1


def test_a_job_that_reads_a_table_twice_notices_a_change_in_between(spark, odd):
    a = _store(spark, odd)
    b = store.PostingStore(spark, a.root)
    a.read("chat_log")
    b.commit({"chat_log": (_turn(spark, -1), "append")})
    a.read("chat_log")
    with pytest.raises(store.StoreChanged):
        a.commit({"chat_log": (_turn(spark, -2), "append")})
