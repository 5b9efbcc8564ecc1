"""The data side of the market assistant: context, history and message assembly.

The assistant is given a market snapshot (``chat_context``), the recent
turns of the user's session and the new message.  These are table jobs over
the chat log and the posting store; the language-model call itself is out
of scope.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.calendar import STORE_AS_OF
from hirelens.functions.exact import HALF_UP, mean_mid
from hirelens.functions.ranking import rank_all, top_k
from hirelens.operators import market
from hirelens.sources.tables import Tables

DEFAULT_SESSION = "default"
HISTORY_TURNS = 10


def _log_order(desc: bool = False):
    if desc:
        return [F.col("created_at").desc(), F.col("id").desc()]
    return [F.col("created_at").asc(), F.col("id").asc()]


def recent_history(chat_log: DataFrame, limit: int = HISTORY_TURNS) -> DataFrame:
    """Each session's last ``limit`` messages by (created_at, id), numbered oldest first.

    The cut is a per-session ``row_number <= limit``, which Spark applies
    before the shuffle as well, so a very long session sends at most
    ``limit`` rows per task to its reducer.
    """
    newest = Window.partitionBy("session_id").orderBy(*_log_order(desc=True))
    kept = chat_log.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= limit)
    oldest = Window.partitionBy("session_id").orderBy(*_log_order())
    return kept.select(
        "session_id",
        F.row_number().over(oldest).alias("seq"),
        "id",
        "role",
        "message",
        "created_at",
    )


def next_role(chat_log: DataFrame) -> DataFrame:
    """Each message's session, role and time with the role of the next message of its session (NULL for the last).

    All messages are numbered once, and each finds the next number; so a long
    session is never sorted in one task.
    """
    order = [F.col("session_id"), *_log_order()]
    ranked = rank_all(chat_log.select("session_id", "role", "created_at", "id"), order, "_n")
    following = ranked.select(
        (F.col("_n") - 1).alias("_n"), F.col("session_id").alias("_session"), F.col("role").alias("_role")
    )
    return ranked.join(following, "_n", "left").select(
        "id", "session_id", "role", "created_at",
        F.when(F.col("session_id").eqNullSafe(F.col("_session")), F.col("_role")).alias("_next"),
    )


def session_activity(chat_log: DataFrame) -> DataFrame:
    """Per session: message counts by role, unanswered user turns, first and last activity."""
    nxt = next_role(chat_log)
    unanswered = (F.col("role") == "user") & (F.col("_next").isNull() | (F.col("_next") != "assistant"))
    return nxt.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("role") == "user").alias("user_turns"),
        F.count_if(F.col("role") == "assistant").alias("assistant_turns"),
        F.count_if(unanswered).alias("unanswered"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def pending_turns(chat_asks: DataFrame) -> DataFrame:
    """Requests with a message, as user turns of their session (NULL session is 'default')."""
    return chat_asks.where(F.col("message").isNotNull()).select(
        "request_id",
        F.coalesce(F.col("session_id"), F.lit(DEFAULT_SESSION)).alias("session_id"),
        "message",
        "asked_at",
    )


def append_chat_turns(chat_asks: DataFrame, chat_log: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """New log rows for pending requests: ids above every logged id, increasing in request order.

    ``replies`` (request_id, message, replied_at) holds the assistant's answers;
    each is logged right after its request.  Requests without one stay unanswered.

    The turns are sorted by (asked_at, request_id) with a range-partitioned
    sort; ``monotonically_increasing_id`` then grows along that order across
    and within partitions, so no single task numbers all requests.  The ids
    are offset past the largest logged id (a scalar subquery).
    """
    base = chat_log.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    asked = pending_turns(chat_asks)
    turns = asked.withColumns({"role": F.lit("user"), "said_at": F.col("asked_at")})
    if replies is not None:
        answers = replies.select("request_id", "message", F.lit("assistant").alias("role"), F.col("replied_at").alias("said_at"))
        turns = turns.unionByName(asked.drop("message").join(answers, "request_id"))
    ordered = turns.orderBy(F.col("asked_at").asc(), F.col("request_id").asc(), F.col("role").desc())
    numbered = ordered.withColumn("_n", F.monotonically_increasing_id() + 1)
    return numbered.select(
        "request_id",
        (base + F.col("_n")).cast("long").alias("id"),
        "session_id",
        "role",
        "message",
        F.date_trunc("second", "said_at").alias("created_at"),
    )


# ----------------------------------------------------------------- snapshot


def _ranked_section(df: DataFrame, section: str, name_col: str, order, k: int) -> DataFrame:
    ranked = top_k(df, order, k)
    return ranked.select(
        F.lit(section).alias("section"),
        F.col("rank").cast("int").alias("rank"),
        F.col(name_col).cast("string").alias("name"),
        F.col("postings").cast("long").alias("postings"),
        F.col("avg_salary").cast("double").alias("avg_salary"),
    )


def chat_context(posts: DataFrame, skills: DataFrame) -> DataFrame:
    """The assistant's market snapshot as (section, rank, name, postings, avg_salary) rows."""
    pp = market.priced(posts)
    head = pp.agg(
        F.count(F.lit(1)).alias("_jobs"), F.sum("h2").alias("_s"), F.count("h2").alias("_n")
    )
    companies = market.distinct_count(posts, "company")
    totals = head.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("rank"), F.lit("postings").alias("name"),
                         F.col("_jobs").alias("postings"), F.lit(None).cast("double").alias("avg_salary")),
                F.struct(F.lit(2).alias("rank"), F.lit("companies").alias("name"),
                         companies.alias("postings"), F.lit(None).cast("double").alias("avg_salary")),
                F.struct(F.lit(3).alias("rank"), F.lit("avg_salary").alias("name"),
                         F.lit(None).cast("long").alias("postings"),
                         mean_mid("_s", "_n", 1, HALF_UP).alias("avg_salary")),
            )
        ).alias("_t")
    ).select(F.lit("totals").alias("section"), "_t.rank", "_t.name", "_t.postings", "_t.avg_salary")

    def grouped(df, key):
        return df.groupBy(key).agg(
            F.count(F.lit(1)).alias("postings"), mean_mid(F.sum("h2"), F.count("h2"), 0, HALF_UP).alias("avg_salary")
        )

    sk = grouped(market.mentions(pp, skills, "h2"), "skill")
    skills_part = _ranked_section(sk, "skills", "skill", [F.desc("postings"), F.asc("skill")], 20)
    cities = grouped(pp.where(F.col("city").isNotNull()), "city")
    cities_part = _ranked_section(cities, "cities", "city", [F.desc("postings"), F.asc("city")], 10)
    firms = grouped(pp, "company")
    firms_part = _ranked_section(
        firms, "companies", "company", [F.desc("postings"), F.col("company").asc_nulls_last()], 10
    )
    titles = grouped(pp.where(F.col("salary_min").isNotNull()), "title").where(F.col("postings") >= 3)
    titles_part = _ranked_section(
        titles, "titles", "title", [F.col("avg_salary").desc_nulls_last(), F.asc("title")], 12
    )
    parts = [totals, skills_part, cities_part, firms_part, titles_part]
    return reduce(DataFrame.unionByName, parts)


def _pay(col):
    return F.when(col.isNotNull(), F.concat(F.lit(", avg "), F.format_number(col, 1), F.lit(" LPA"))).otherwise(
        F.lit("")
    )


def render_context(context: DataFrame) -> DataFrame:
    """One row holding the snapshot as text: one line per row, sections in a fixed order."""
    order = F.when(F.col("section") == "totals", 0).when(F.col("section") == "skills", 1).when(
        F.col("section") == "cities", 2
    ).when(F.col("section") == "companies", 3).otherwise(4)
    line = F.concat(
        F.col("section"), F.lit(" #"), F.col("rank").cast("string"), F.lit(": "),
        F.coalesce(F.col("name"), F.lit("(unknown)")),
        F.when(F.col("postings").isNotNull(), F.concat(F.lit(" - "), F.col("postings").cast("string"), F.lit(" postings"))).otherwise(F.lit("")),
        _pay(F.col("avg_salary")),
    )
    keyed = context.select(F.struct(order.alias("o"), F.col("rank").alias("r"), line.alias("l")).alias("x"))
    return keyed.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("x")), lambda x: x["l"]), "\n").alias("system_context")
    )


def preceding_turns(stream: DataFrame, turns: int, wanted: Column | None = None) -> DataFrame:
    """Each turn with ``history``: the ``turns`` turns before it in its session, oldest first.

    ``stream`` is ordered within a session by (_k, _t, _i); ``wanted`` says which
    turns are returned.  All turns are numbered once, and each looks up the numbers
    before its own; so a busy session is not gathered in one task.
    """
    ranked = rank_all(stream, [F.col("session_id"), F.col("_k"), F.col("_t"), F.col("_i")], "_n")
    chosen = ranked if wanted is None else ranked.where(wanted)
    numbers = chosen.select("_n", "session_id", F.explode(F.sequence(F.col("_n") - turns, F.col("_n") - 1)).alias("_at"))
    earlier = ranked.select(
        F.col("_n").alias("_at"), F.col("session_id").alias("_session"), F.struct("_n", "role", "content").alias("_turn")
    )
    found = numbers.join(earlier, "_at").where(F.col("session_id").eqNullSafe(F.col("_session")))
    gathered = found.groupBy("_n").agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    history = F.transform("_turns", lambda x: F.struct(x["role"].alias("role"), x["content"].alias("content")))
    none = F.array().cast("array<struct<role:string,content:string>>")
    return chosen.join(gathered, "_n", "left").withColumn("history", F.coalesce(history, none)).drop("_n", "_turns")


def assemble_messages(
    chat_asks: DataFrame, chat_log: DataFrame, posts: DataFrame, skills: DataFrame, turns: int = HISTORY_TURNS
) -> DataFrame:
    """Per pending request: the rendered snapshot, the session's last turns before it, and the message.

    Only the last ``turns`` logged messages of each session can matter, so
    the log is cut per session first; pending turns follow all logged ones
    in (asked_at, request_id) order, and each request looks up the ``turns``
    turns before it.
    """
    asks = pending_turns(chat_asks)
    logged = recent_history(chat_log, turns).select(
        "session_id",
        F.lit(0).alias("_k"),
        F.col("created_at").alias("_t"),
        F.col("id").alias("_i"),
        F.lit(None).cast("long").alias("request_id"),
        "role",
        F.col("message").alias("content"),
    )
    asked = asks.select(
        "session_id",
        F.lit(1).alias("_k"),
        F.col("asked_at").alias("_t"),
        F.col("request_id").alias("_i"),
        "request_id",
        F.lit("user").alias("role"),
        F.col("message").alias("content"),
    )
    hist = preceding_turns(logged.unionByName(asked), turns, F.col("_k") == 1)
    ctx = render_context(chat_context(posts, skills))
    return (
        hist.join(asks.select("request_id", F.col("message").alias("user_message")), "request_id")
        .select("request_id", "session_id", "history", "user_message", ctx.scalar().alias("system_context"))
    )


def market_brief(posts: DataFrame, skills: DataFrame, as_of=STORE_AS_OF) -> DataFrame:
    """The market brief as ranked (section, rank, name, postings, avg_salary, line) rows."""
    s = market.market_summary(posts, skills, as_of)
    overview = s.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("rank"), F.lit("postings").alias("name"),
                         F.col("total_jobs").alias("postings"), F.lit(None).cast("double").alias("avg_salary")),
                F.struct(F.lit(2).alias("rank"), F.lit("companies").alias("name"),
                         F.col("companies_hiring").alias("postings"), F.lit(None).cast("double").alias("avg_salary")),
                F.struct(F.lit(3).alias("rank"), F.lit("avg_salary").alias("name"),
                         F.lit(None).cast("long").alias("postings"), F.col("avg_salary_lpa").alias("avg_salary")),
                F.struct(F.lit(4).alias("rank"), F.lit("last_7_days").alias("name"),
                         F.col("posted_this_week").alias("postings"), F.lit(None).cast("double").alias("avg_salary")),
            )
        ).alias("_o")
    ).select(F.lit("overview").alias("section"), "_o.rank", "_o.name", "_o.postings", "_o.avg_salary")

    def section(df, name, key, n, avg):
        return df.select(
            F.lit(name).alias("section"),
            F.col("rank").cast("int").alias("rank"),
            F.col(key).alias("name"),
            F.col(n).cast("long").alias("postings"),
            F.col(avg).cast("double").alias("avg_salary"),
        )

    parts = [
        overview,
        section(market.top_skills(posts, skills, 20), "skills", "skill", "job_count", "avg_salary"),
        section(market.city_demand(posts, 10), "cities", "city", "jobs", "avg_salary"),
        section(market.company_hiring(posts, 10), "companies", "company", "open_roles", "avg_salary"),
        section(market.salary_by_title(posts, limit=10), "title_pay", "title", "jobs", "avg"),
        section(market.skills_by_salary(posts, skills, 10), "skill_pay", "skill", "jobs", "avg"),
    ]
    rows = reduce(DataFrame.unionByName, parts)
    count_line = F.when(
        F.col("postings").isNotNull(), F.concat(F.lit(" with "), F.col("postings").cast("string"), F.lit(" postings"))
    ).otherwise(F.lit(""))
    line = F.when(
        F.col("section") == "overview",
        F.concat(
            F.lit("Overview "), F.col("name"), F.lit(": "),
            F.coalesce(F.col("postings").cast("string"), F.format_number("avg_salary", 1), F.lit("n/a")),
            F.when(F.col("name") == "avg_salary", F.lit(" LPA")).otherwise(F.lit("")),
        ),
    ).otherwise(
        F.concat(F.col("rank").cast("string"), F.lit(". "), F.coalesce(F.col("name"), F.lit("(unnamed)")),
                 count_line, _pay(F.col("avg_salary")))
    )
    return rows.select("section", "rank", "name", "postings", "avg_salary", line.alias("line"))


def run_recent_history(spark, root, limit=HISTORY_TURNS):
    return recent_history(Tables(spark, root).chat_log, limit)


def run_session_activity(spark, root):
    return session_activity(Tables(spark, root).chat_log)


def run_chat_context(spark, root):
    t = Tables(spark, root)
    return chat_context(t.job_posts, t.job_skills)


def run_assemble_messages(spark, root):
    t = Tables(spark, root)
    return assemble_messages(t.chat_asks, t.chat_log, t.job_posts, t.job_skills)


def run_market_brief(spark, root, as_of=STORE_AS_OF):
    t = Tables(spark, root)
    return market_brief(t.job_posts, t.job_skills, as_of)


RECENT_HISTORY_SQL = """
SELECT session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY created_at, id) AS INTEGER) AS seq,
       id, role, message, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY created_at DESC, id DESC) AS r FROM chat_log)
WHERE r <= 10
"""

SESSION_ACTIVITY_SQL = """
WITH n AS (SELECT *, lead(role) OVER (PARTITION BY session_id ORDER BY created_at, id) AS nxt FROM chat_log)
SELECT session_id, count(*) AS messages, count(*) FILTER (WHERE role = 'user') AS user_turns,
       count(*) FILTER (WHERE role = 'assistant') AS assistant_turns,
       count(*) FILTER (WHERE role = 'user' AND (nxt IS NULL OR nxt <> 'assistant')) AS unanswered,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM n GROUP BY session_id
"""

CHAT_CONTEXT_SQL = """
WITH p AS (SELECT *, (CAST(salary_min * 100 AS BIGINT) + CAST(salary_max * 100 AS BIGINT)) AS h2 FROM job_posts),
g AS (SELECT 'skills' AS section, skill AS name, count(*) AS postings, sum(h2) AS sh, count(h2) AS nh
      FROM job_skills JOIN p USING (job_id) GROUP BY skill
      UNION ALL SELECT 'cities', city, count(*), sum(h2), count(h2) FROM p WHERE city IS NOT NULL GROUP BY city
      UNION ALL SELECT 'companies', company, count(*), sum(h2), count(h2) FROM p GROUP BY company
      UNION ALL SELECT 'titles', title, count(*), sum(h2), count(h2) FROM p WHERE salary_min IS NOT NULL
                GROUP BY title HAVING count(*) >= 3),
a AS (SELECT section, name, postings,
             CASE WHEN nh > 0 THEN CAST((2 * sh + 200 * nh) // (400 * nh) AS DOUBLE) END AS avg_salary FROM g),
r AS (SELECT *, CAST(CASE WHEN section = 'titles'
                  THEN row_number() OVER (PARTITION BY section ORDER BY avg_salary DESC NULLS LAST, name)
                  ELSE row_number() OVER (PARTITION BY section ORDER BY postings DESC, name NULLS LAST) END AS INTEGER) AS rank
      FROM a)
SELECT section, rank, name, postings, avg_salary FROM r
WHERE rank <= CASE section WHEN 'skills' THEN 20 WHEN 'titles' THEN 12 ELSE 10 END
UNION ALL SELECT 'totals', 1, 'postings', count(*), NULL FROM job_posts
UNION ALL SELECT 'totals', 2, 'companies', count(DISTINCT company), NULL FROM job_posts
UNION ALL SELECT 'totals', 3, 'avg_salary', NULL,
       CAST((2 * sum(h2) * 10 + 200 * count(h2)) // (400 * count(h2)) AS DOUBLE) / 10 FROM p
"""
