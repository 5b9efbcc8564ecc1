"""Chat log queries against plain-SQL statements run by DuckDB, plus assembly properties."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirelens.operators import chat
from hirelens.plans import store
from hirelens.sources.tables import read_table
from tests.conftest import assert_same, duck_for, rows_of

CASES = [
    (chat.run_recent_history, chat.RECENT_HISTORY_SQL),
    (chat.run_session_activity, chat.SESSION_ACTIVITY_SQL),
    (chat.run_chat_context, chat.CHAT_CONTEXT_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    got = assert_same(run(spark, root), duck_for(root), sql)
    assert got


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_append_chat_turns_ids_follow_request_order(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = store.run_append_chat_turns(spark, root).collect()
    asks = read_table(spark, root, "chat_asks").where("message IS NOT NULL").collect()
    top = read_table(spark, root, "chat_log").agg(F.max("id")).first()[0]
    assert len(got) == len(asks) > 0
    by_request = {r.request_id: r for r in got}
    ordered = sorted(asks, key=lambda a: (a.asked_at, a.request_id))
    ids = [by_request[a.request_id].id for a in ordered]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and ids[0] > top
    for a in asks:
        r = by_request[a.request_id]
        assert r.session_id == (a.session_id if a.session_id is not None else "default")
        assert r.role == "user" and r.message == a.message
        assert r.created_at == a.asked_at.replace(microsecond=0)


def test_recent_history_keeps_last_by_id_on_tied_times(spark):
    # made-up log: twelve messages logged in the same second
    rows = [(i, "s1", "user", f"m{i}", "2026-01-01 10:00:00") for i in range(1, 13)]
    log = spark.createDataFrame(rows, "id long, session_id string, role string, message string, created_at string")
    log = log.withColumn("created_at", F.to_timestamp("created_at"))
    got = [(r.seq, r.id) for r in chat.recent_history(log).orderBy("seq").collect()]
    assert got == [(i - 2, i) for i in range(3, 13)]


def test_assemble_messages_sees_earlier_requests(spark):
    # made-up session history and requests
    log = spark.createDataFrame(
        [(1, "a", "user", "hi", "2026-01-01 10:00:00"), (2, "a", "assistant", "hello", "2026-01-01 10:00:01")],
        "id long, session_id string, role string, message string, created_at string",
    ).withColumn("created_at", F.to_timestamp("created_at"))
    asks = spark.createDataFrame(
        [(10, "a", "q1", "2026-01-02 00:00:00"), (11, "a", "q2", "2026-01-02 00:00:05"),
         (12, None, "q3", "2026-01-02 00:00:01"), (13, "a", None, "2026-01-02 00:00:02")],
        "request_id long, session_id string, message string, asked_at string",
    ).withColumn("asked_at", F.to_timestamp("asked_at"))
    posts = read_table(spark, "/nonexistent", "job_posts")
    skills = read_table(spark, "/nonexistent", "job_skills")
    out = {r.request_id: r for r in chat.assemble_messages(asks, log, posts, skills).collect()}
    assert sorted(out) == [10, 11, 12]
    assert [h.content for h in out[10].history] == ["hi", "hello"]
    assert [h.content for h in out[11].history] == ["hi", "hello", "q1"]
    assert out[12].session_id == "default" and out[12].history == []
    assert "totals" in out[10].system_context


@pytest.fixture(params=["8", "300"])
def partitions(spark, request):
    """Few partitions, and more than there are turns in most sessions; without reuse of exchanges."""
    names = {"spark.sql.shuffle.partitions": request.param, "spark.sql.exchange.reuse": "false"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_next_role_equals_plain_lead(spark, odd, partitions):
    log = read_table(spark, odd, "chat_log")
    w = Window.partitionBy("session_id").orderBy("created_at", "id")
    want = log.select("id", F.lead("role").over(w).alias("n"))
    got = chat.next_role(log).select("id", F.col("_next").alias("n"))
    assert rows_of(got) == rows_of(want)


def test_preceding_turns_equal_plain_window(spark, odd, partitions):
    log = read_table(spark, odd, "chat_log")
    stream = log.select(
        "session_id", F.lit(0).alias("_k"), F.col("created_at").alias("_t"), F.col("id").alias("_i"),
        "role", F.col("message").alias("content"),
    )
    w = Window.partitionBy("session_id").orderBy("_k", "_t", "_i").rowsBetween(-3, -1)
    want = stream.select("_i", F.collect_list(F.struct("role", "content")).over(w).alias("h"))
    got = chat.preceding_turns(stream, 3).select("_i", F.col("history").alias("h"))
    assert rows_of(got) == rows_of(want)


def test_replies_are_logged_after_their_requests(spark):
    # made-up requests and one reply
    asks = spark.createDataFrame(
        [(7, "a", "q1", "2026-01-02 00:00:00"), (8, None, "q2", "2026-01-02 00:00:00"), (9, "a", None, "2026-01-02 00:00:00")],
        "request_id long, session_id string, message string, asked_at string",
    ).withColumn("asked_at", F.to_timestamp("asked_at"))
    replies = spark.createDataFrame([(7, "r1", "2026-01-02 00:00:03.5"), (9, "r3", "2026-01-02 00:00:04")], "request_id long, message string, replied_at string")
    log = read_table(spark, "/nonexistent", "chat_log")
    got = chat.append_chat_turns(asks, log, replies.withColumn("replied_at", F.to_timestamp("replied_at"))).orderBy("id").collect()
    assert [(r.request_id, r.session_id, r.role, r.message, r.created_at.second) for r in got] == [
        (7, "a", "user", "q1", 0), (7, "a", "assistant", "r1", 3), (8, "default", "user", "q2", 0)]
