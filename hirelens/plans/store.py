"""The posting store on plain Parquet: write folders, publish them, read what is published.

Layout under the store root::

    <table>/<unique name>/part-*.parquet   data of one job
    _state/<n>.json                        the store after its n-th change

A state file lists each table's live folders, the last increment taken from
each stream, and the numbers given to generated batches.  A job writes
new folders and then publishes all its changes with the next state file, so a
failed job leaves the store as it was.  The file is written under another name and
then renamed, so nobody reads half of it, and its final name must be free: of two jobs
that publish at once, one fails and can be run again.  Every read starts from the
newest state, so several store objects can share a root.

Tables that are amended little by little (weekly rollups, chat histories) consist of slices,
such as weeks.  A change can replace just the slices that it touches: its folder holds their
rows, and the state notes that these slices no longer count in the folders before.

Old postings can move to an archive (``archive``).  Jobs that need all history, such as
duplicate checks and rollups, read both through ``with_archive``.
"""

from __future__ import annotations

import datetime as _dt
import functools
import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.calendar import STORE_AS_OF, as_date, week_label
from hirelens.functions.skills import with_category
from hirelens.operators import chat, quality, reposts, trends
from hirelens.plans import generate, ingest
from hirelens.sources.schemas import SCHEMAS
from hirelens.sources.tables import Tables, new_work_path, pin
from hirelens.sources.tables import path_exists as _exists

EXTRA_SCHEMAS = {
    "ingest_log": T.StructType(
        [
            T.StructField("ingest_seq", T.LongType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("outcome", T.StringType()),
            T.StructField("reason", T.StringType()),
            T.StructField("job_id", T.LongType()),
            T.StructField("posted_on", T.DateType()),
        ]
    ),
    "quarantine": T.StructType(
        [
            T.StructField("ingest_seq", T.LongType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("posted_date", T.StringType()),
        ]
    ),
    "refresh_log": T.StructType(
        [T.StructField("run_id", T.LongType()), T.StructField("refreshed_at", T.TimestampType())]
    ),
    "chat_history": T.StructType(
        [
            T.StructField("session_id", T.StringType()),
            T.StructField("seq", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("role", T.StringType()),
            T.StructField("message", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    "weekly_postings_live": T.StructType(
        [T.StructField("week", T.StringType()), T.StructField("jobs", T.LongType())]
    ),
    "skill_demand_live": T.StructType(
        [
            T.StructField("skill", T.StringType()),
            T.StructField("postings", T.LongType()),
            T.StructField("last_batch", T.LongType()),
        ]
    ),
    "scrape_health": T.StructType(
        [
            T.StructField("scrape_day", T.DateType()),
            T.StructField("source", T.StringType()),
            T.StructField("received", T.LongType()),
            T.StructField("rejected", T.LongType()),
            T.StructField("without_salary", T.LongType()),
            T.StructField("without_skills", T.LongType()),
            T.StructField("last_batch", T.LongType()),
        ]
    ),
    "posting_versions": T.StructType(
        [
            T.StructField("title", T.StringType()),
            T.StructField("company", T.StringType()),
            T.StructField("posted_date", T.DateType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("job_id", T.LongType()),
            T.StructField("ingest_seq", T.LongType()),
            T.StructField("changed", T.ArrayType(T.StringType())),
            T.StructField("postings", T.LongType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    ),
}

#: Tables whose old rows can move to an archive, and the archive's name.
ARCHIVES = {"job_posts": "archived_posts", "job_skills": "archived_skills"}
EXTRA_SCHEMAS |= {archive: SCHEMAS[name] for name, archive in ARCHIVES.items()}

#: Tables that consist of slices, and the value that names a row's slice.
SLICES = {
    "skill_trends": "week",
    "company_stats": "week",
    "city_stats": "week",
    "chat_history": "string(pmod(xxhash64(session_id), 64))",
    "scrape_health": "string(scrape_day)",
}

#: Arrival numbers from here on belong to generated postings.
GENERATED_FROM = 1 << 60


def _schema(name: str) -> T.StructType:
    return SCHEMAS.get(name) or EXTRA_SCHEMAS[name]


class StoreChanged(RuntimeError):
    """Another job changed the same tables meanwhile; nothing was published, so the job can be run again."""


def job(work):
    """A function that changes a store: it starts from the newest tables, whatever was read before."""

    @functools.wraps(work)
    def run(store: "PostingStore", *args, **kwargs):
        store.begin()
        return work(store, *args, **kwargs)

    return run


class PostingStore:
    """A folder of published tables; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._read: dict[str, list] = {}

    def _files(self, name: str):
        """A path under the root, and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def state(self) -> dict:
        """The newest published state."""
        empty = {"version": 0, "tables": {}, "slices": {}, "replaced": {}, "streams": {}, "batches": {}, "numbered": 0}
        if not _exists(self.spark, f"{self.root}/_state"):
            return empty
        folder, files = self._files("_state")
        versions = [int(f.getPath().getName()[:-5]) for f in files.listStatus(folder) if f.getPath().getName().endswith(".json")]
        if not versions:
            return empty
        stream = files.open(self._files(f"_state/{max(versions)}.json")[0])
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def has_increment(self, stream: str, batch_id: int) -> bool:
        """Whether a stream's increment is already in the store."""
        return self.state()["streams"].get(stream, -1) >= batch_id

    def begin(self) -> None:
        """Start a job: what it reads from now on must still be current when it publishes."""
        self._read = {}

    def read(self, name: str, slices: list[str] | None = None) -> DataFrame:
        """Published rows of a table, or of some of its slices (an empty typed table when there are none)."""
        state = self.state()
        folders = state["tables"].get(name, [])
        replaced = {f: state["replaced"].get(f, []) for f in folders}
        self._read.setdefault(name, replaced)  # a later read may meet another job's change, which publishing has to notice
        if slices is not None:
            folders = [f for f in folders if f not in state["slices"] or set(slices) & set(state["slices"][f])]
        rows = self.spark.createDataFrame([], _schema(name))
        if whole := [f for f in folders if not replaced[f]]:
            rows = self.spark.read.schema(_schema(name)).parquet(*whole)
        for folder in (f for f in folders if replaced[f]):
            part = self.spark.read.schema(_schema(name)).parquet(folder)
            rows = rows.unionByName(part.where(~F.expr(SLICES[name]).isin(replaced[folder])))
        return rows if slices is None else rows.where(F.expr(SLICES[name]).isin(slices))

    def _write(self, name: str, df: DataFrame) -> str:
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        df.select(*_schema(name).names).write.parquet(path)
        return path

    def commit(self, changes: dict, increment: tuple[str, int] | None = None, batch: str | None = None, size: int = 0) -> None:
        """Write each ``name -> (DataFrame, mode)`` and publish all together.

        Mode ``append`` adds to the table, ``replace`` takes its place, and a list of slices replaces just those.
        ``increment`` is the stream and batch id that the changes come from; ``batch`` and ``size`` are a generated
        batch and how many numbers it uses.
        """
        written = {name: (self._write(name, df), mode) for name, (df, mode) in changes.items()}
        self._publish(written, increment, batch, size)

    def _publish(self, written: dict, increment=None, batch=None, size: int = 0) -> None:
        state, read = self.state(), self._read
        self._read = {}
        for name in written:
            live = {f: state["replaced"].get(f, []) for f in state["tables"].get(name, [])}
            if read.get(name, live) != live:
                raise StoreChanged(f"{name} has changed since this job read it")
        for name, (path, mode) in written.items():
            folders = state["tables"].get(name, [])
            if mode == "replace":
                for folder in folders:
                    state["replaced"].pop(folder, None)
                    state["slices"].pop(folder, None)
                folders = []
            elif mode != "append":
                folders = [f for f in folders if self._keeps_rows(state, f, mode)]
                state["slices"][path] = mode
            state["tables"][name] = [*folders, path]
        if increment:
            state["streams"][increment[0]] = increment[1]
        if batch and batch not in state["batches"]:
            state["batches"][batch] = state["numbered"]
            state["numbered"] += size
        state["version"] += 1
        draft, files = self._files(f"_state/{uuid.uuid4().hex}.draft")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(state), "utf-8"))
        out.close()
        self._rename(draft, files, f"_state/{state['version']}.json")

    @staticmethod
    def _keeps_rows(state: dict, folder: str, slices: list[str]) -> bool:
        """Note in ``state`` that slices of a folder are replaced; false if none of its own are left."""
        gone = {*state["replaced"].pop(folder, []), *slices}
        if folder in state["slices"] and gone >= set(state["slices"][folder]):
            del state["slices"][folder]
            return False
        state["replaced"][folder] = sorted(gone)
        return True

    def _rename(self, draft, files, name: str) -> None:
        """Give a finished file its name, unless another job took that name first."""
        jvm, spark = self.spark._jvm, self.spark.sparkContext
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
        no_options = spark._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(draft, self._files(name)[0], no_options)
        except Py4JJavaError as error:
            if "AlreadyExists" in str(error.java_exception):
                files.delete(draft, False)
                raise StoreChanged(f"another job published {name} first") from error
            raise

    @classmethod
    def open_over(cls, spark: SparkSession, root: str, source: str, tables=None) -> "PostingStore":
        """A new store whose first state points at existing tables under ``source`` (no copy)."""
        store = cls(spark, root)
        names = tables or ("job_posts", "job_skills", "skill_trends", "chat_log")
        locations = {}
        for name in names:
            for candidate in (f"{source.rstrip('/')}/{name}.parquet", f"{source.rstrip('/')}/{name}"):
                if _exists(spark, candidate):
                    locations[name] = candidate
                    break
        store._publish({name: (path, "replace") for name, path in locations.items()})
        return store


# ------------------------------------------------------------------ jobs


def _checkpointed(df: DataFrame) -> DataFrame:
    """Pin a result that is read after the tables it came from are rewritten."""
    return pin(df)


def with_archive(store: PostingStore, name: str) -> DataFrame:
    """All rows that a table has held: those in the store and those moved to its archive."""
    rows = store.read(name)
    if not store.state()["tables"].get(ARCHIVES[name]):
        return rows
    return rows.unionByName(store.read(ARCHIVES[name]))


def new_rejects(store: PostingStore, checked: DataFrame) -> DataFrame:
    """Quarantine rows for the invalid ones of ``checked`` that aren't in quarantine yet."""
    low, high = checked.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    held = store.read("quarantine").select("ingest_seq").where(F.col("ingest_seq").between(F.lit(low), F.lit(high)))
    return checked.where(~F.col("valid")).select("ingest_seq", "batch_id", "reason", "title", "posted_date").join(
        held, "ingest_seq", "left_anti"
    )


@job
def validate_postings(store: PostingStore, raw: DataFrame) -> DataFrame:
    """Check raw postings and put the invalid ones in quarantine, each once; returns the verdict on every row."""
    store.commit({"quarantine": (new_rejects(store, ingest.validated(raw)), "append")})
    return ingest.validate_raw_postings(raw)


def ingest_changes(store: PostingStore, raw: DataFrame, catalog: DataFrame, anew: bool = False):
    """Outcomes of ingesting ``raw`` and the table changes that publish them.

    Rows whose ``ingest_seq`` is already in the ingest log are skipped, so
    re-running the same batches inserts nothing.  The outcomes are pinned
    (checkpointed) because they are read after the store has changed.
    ``anew`` starts an emptied store over: earlier arrivals and mentions are forgotten.
    """
    low, high = raw.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    seen = store.read("ingest_log").select("ingest_seq").where(F.col("ingest_seq").between(F.lit(low), F.lit(high)))
    fresh = _checkpointed(raw if anew else raw.join(seen, "ingest_seq", "left_anti"))
    out = _checkpointed(ingest.ingest_outcomes(fresh, with_archive(store, "job_posts")))
    log = out.join(fresh.select("ingest_seq", "batch_id"), "ingest_seq")
    quarantine = new_rejects(store, ingest.validated(fresh))
    posts = ingest.new_postings(fresh, out)
    mentions = ingest.ingest_job_skills(fresh, out, catalog).select("job_id", "skill", "category")
    mode = "replace" if anew else "append"
    changes = {
        "job_posts": (posts, mode),
        "job_skills": (mentions, mode),
        "ingest_log": (log, mode),
        "quarantine": (quarantine, "append"),
    }
    return out, changes


@job
def ingest_into(store: PostingStore, raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ingest raw postings and publish them in one step; returns the per-row outcomes."""
    out, changes = ingest_changes(store, raw, catalog)
    store.commit(changes)
    return out


def with_rollups(store: PostingStore, changes: dict) -> dict:
    """Ingest changes together with the rollups of the weeks that their new postings fall in."""
    posts, skills = changes["job_posts"][0], changes["job_skills"][0]
    days = [r[0] for r in posts.select("posted_date").where("posted_date is not null").distinct().collect()]
    every_post = with_archive(store, "job_posts").unionByName(posts)
    every_skill = with_archive(store, "job_skills").unionByName(skills)
    return changes | rollup_changes(store, every_post, every_skill, days=days)


def compute_rollups(posts: DataFrame, skills: DataFrame) -> dict:
    return {
        "skill_trends": trends.weekly_skill_trends(posts, skills),
        "company_stats": trends.weekly_company_stats(posts, skills),
        "city_stats": trends.weekly_city_stats(posts),
    }


_ROLLUP_KEYS = {"skill_trends": ["skill", "week"], "company_stats": ["company", "week"], "city_stats": ["city", "week"]}


def rollup_changes(store: PostingStore, posts: DataFrame, skills: DataFrame, merge=True, days=None) -> dict:
    """The three rollups recomputed over ``posts`` as table changes (snapshots), with a refresh record.

    ``merge``: new rows replace stored rows of the same key, other stored
    rows stay.  ``days``: only the weeks of these dates are recomputed, from a
    scan bounded by their first and last day, and only the slices of those weeks
    are replaced.
    """
    weeks = None
    if days is not None:
        first, last = (min(days), max(days)) if days else (_dt.date(1970, 1, 1), _dt.date(1970, 1, 1))
        near = F.col("posted_date").between(F.lit(first - _dt.timedelta(7)), F.lit(last + _dt.timedelta(7)))
        touched = store.spark.createDataFrame([(d,) for d in days], "day date").select(week_label("day").alias("week"))
        weeks = sorted({r["week"] for r in touched.collect()})
        posts = posts.where(near & week_label("posted_date").isin(weeks))
    changes = {}
    for name, df in compute_rollups(posts, skills).items():
        if weeks == []:
            break
        if merge and weeks is None:
            df = trends.upsert_by_key(store.read(name), df, _ROLLUP_KEYS[name])
        changes[name] = (df, "replace" if weeks is None else weeks)
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    stamp = store.spark.createDataFrame([(store.state()["version"] + 1, now)], EXTRA_SCHEMAS["refresh_log"])
    return changes | {"refresh_log": (stamp, "append")}


@job
def refresh_rollups(store: PostingStore, merge: bool = True) -> DataFrame:
    """Recompute the weekly rollups over all postings and publish them with a refresh record.

    Returns the skill rollup as published.
    """
    store.commit(rollup_changes(store, with_archive(store, "job_posts"), with_archive(store, "job_skills"), merge=merge))
    return store.read("skill_trends")


def replace_postings(store: PostingStore, posts: DataFrame, skills: DataFrame) -> None:
    store.commit({"job_posts": (posts, "replace"), "job_skills": (skills, "replace")})


@job
def reseed(store: PostingStore, catalogs: Tables, n: int = 1000, seed: int = 0, as_of=STORE_AS_OF) -> DataFrame:
    """Replace postings and mentions with ``n`` generated ones and rebuild every rollup from scratch, as one change.

    The store also forgets its archive and which arrivals it has seen, so that they are inserted again when they come back.
    """
    gen = generate.generate_postings(
        store.spark, catalogs.role_profiles, catalogs.experience_levels, catalogs.name_lists, n, seed, as_of
    )
    raw = generate.generated_as_raw(gen, catalogs.role_profiles, batch_id=0, as_of=as_of)
    outcomes = raw.select(
        "ingest_seq", F.lit("inserted").alias("outcome"), (F.col("ingest_seq") + 1).alias("job_id"),
        F.to_date("posted_date").alias("posted_on"),
    )
    posts = _checkpointed(ingest.new_postings(raw, outcomes))
    mentions = _checkpointed(
        ingest.ingest_job_skills(raw, outcomes, catalogs.skill_catalog).select("job_id", "skill", "category")
    )
    forgotten = store.spark.createDataFrame([], EXTRA_SCHEMAS["ingest_log"])
    changes = {"job_posts": (posts, "replace"), "job_skills": (mentions, "replace"), "ingest_log": (forgotten, "replace")}
    if store.state()["tables"].get("archived_posts"):
        changes |= {archive: (store.spark.createDataFrame([], EXTRA_SCHEMAS[archive]), "replace") for archive in ARCHIVES.values()}
    store.commit(changes | rollup_changes(store, posts, mentions, merge=False))
    return _report(store, n)


def _report(store: PostingStore, n: int) -> DataFrame:
    def count(name):
        return store.read(name).select(F.count(F.lit(1))).scalar()

    p = store.read("job_posts").agg(F.count(F.lit(1)).alias("jobs_in_db"))
    return p.select(
        "jobs_in_db",
        count("job_skills").alias("skills_in_db"),
        count("skill_trends").alias("trend_rows"),
        count("chat_log").alias("chat_rows"),
    )


def _generated(store: PostingStore, catalogs: Tables, n: int, seed: int, as_of) -> tuple[DataFrame, str]:
    """A generated batch as arrivals, and its name.

    The store numbers each batch once, above all scraped arrivals, so the same batch is known again and different
    ones never share a number.
    """
    gen = generate.generate_postings(
        store.spark, catalogs.role_profiles, catalogs.experience_levels, catalogs.name_lists, n, seed, as_of
    )
    state, day = store.state(), as_date(as_of)
    name = f"{day} {seed} {n}"
    base = GENERATED_FROM + state["batches"].get(name, state["numbered"])
    raw = generate.generated_as_raw(gen, catalogs.role_profiles, batch_id=day.toordinal(), seq_base=base, as_of=as_of)
    return raw, name


def _counts(store: PostingStore) -> tuple[int, int]:
    return store.read("job_posts").count(), store.read("job_skills").count()


@job
def scrape_run(store: PostingStore, catalogs: Tables, n: int = 1000, seed: int = 0, as_of=STORE_AS_OF) -> DataFrame:
    """Generate ``n`` postings, ingest the new ones, report counts; rollups are left alone."""
    raw, name = _generated(store, catalogs, n, seed, as_of)
    out, changes = ingest_changes(store, raw, catalogs.skill_catalog)
    store.commit(changes, batch=name, size=n)
    posts, skills = _counts(store)
    return store.spark.createDataFrame(
        [(int(n), out.where("outcome = 'inserted'").count(), posts, skills)],
        "jobs_scraped bigint, jobs_inserted bigint, total_in_db bigint, total_skills bigint",
    )


@job
def daily_refresh(store: PostingStore, catalogs: Tables, n: int = 200, seed: int = 0, as_of=STORE_AS_OF) -> DataFrame:
    """Scrape a small batch and bring every rollup up to date, published as one change; one row with the refresh time."""
    raw, name = _generated(store, catalogs, n, seed, as_of)
    out, changes = ingest_changes(store, raw, catalogs.skill_catalog)
    posts = with_archive(store, "job_posts").unionByName(changes["job_posts"][0])
    skills = with_archive(store, "job_skills").unionByName(changes["job_skills"][0])
    store.commit(changes | rollup_changes(store, posts, skills), batch=name, size=n)
    trend_rows = store.read("skill_trends").count()
    stamp = store.read("refresh_log").agg(F.max("refreshed_at")).first()[0]
    return store.spark.createDataFrame(
        [(int(n), out.where("outcome = 'inserted'").count(), store.read("job_posts").count(), trend_rows, stamp)],
        "jobs_generated bigint, jobs_inserted bigint, total_in_db bigint, trend_rows bigint, refreshed_at timestamp",
    )


@job
def seed_if_empty(store: PostingStore, catalogs: Tables, n: int = 1000, seed: int = 0, as_of=STORE_AS_OF) -> DataFrame:
    """Seed an empty store with generated postings; refresh the rollups either way.

    An emptied store takes the generated postings even if it held the same ones before.
    """
    seeded = with_archive(store, "job_posts").isEmpty()
    if seeded:
        raw, name = _generated(store, catalogs, n, seed, as_of)
        store.commit(ingest_changes(store, raw, catalogs.skill_catalog, anew=True)[1], batch=name, size=n)
    refresh_rollups(store)
    jobs = store.read("job_posts").count()
    return store.spark.createDataFrame([(bool(seeded), jobs)], "seeded boolean, jobs_in_db bigint")


@job
def compact(store: PostingStore) -> DataFrame:
    """Merge postings sharing a natural key into the smallest job_id; returns (job_id, kept_job_id)."""
    posts, skills = store.read("job_posts"), store.read("job_skills")
    moved = _checkpointed(compact_plan(posts))
    survivors = posts.join(moved.select("job_id"), "job_id", "left_anti")
    repointed = skills.join(moved, "job_id", "left").select(
        F.coalesce("kept_job_id", "job_id").alias("job_id"), "skill", "category", F.col("job_id").alias("_from")
    )
    first = repointed.groupBy("job_id", "skill").agg(F.min_by("category", "_from").alias("category"))
    replace_postings(store, survivors, first)
    return moved


def compact_plan(posts: DataFrame) -> DataFrame:
    """(job_id, kept_job_id) for every posting whose natural key is held by a smaller job_id."""
    keyed = posts.where(
        F.col("title").isNotNull() & F.col("company").isNotNull() & F.col("posted_date").isNotNull()
    ).select("job_id", "title", "company", "posted_date")
    keep = keyed.groupBy("title", "company", "posted_date").agg(F.min("job_id").alias("kept_job_id"))
    return keyed.join(keep, ["title", "company", "posted_date"]).where(
        F.col("job_id") != F.col("kept_job_id")
    ).select("job_id", "kept_job_id")


@job
def backfill_skills(store: PostingStore, catalog: DataFrame) -> DataFrame:
    """Append mentions found in the text of postings that have none."""
    found = _checkpointed(quality.skills_backfill(store.read("job_posts"), store.read("job_skills"), catalog))
    store.commit({"job_skills": (found, "append")})
    return found


@job
def backfill_salaries(store: PostingStore) -> DataFrame:
    """Rewrite postings with salary numbers parsed from their text where they were missing."""
    posts = store.read("job_posts")
    fill = _checkpointed(quality.salary_backfill(posts))
    patched = posts.join(
        fill.select("job_id", F.col("salary_min").alias("_lo"), F.col("salary_max").alias("_hi")), "job_id", "left"
    ).select(
        *[
            F.coalesce("_lo", "salary_min").alias("salary_min")
            if c == "salary_min"
            else (F.when(F.col("_lo").isNotNull(), F.col("_hi")).otherwise(F.col("salary_max")).alias("salary_max")
                  if c == "salary_max" else F.col(c))
            for c in posts.columns
        ]
    )
    store.commit({"job_posts": (patched, "replace")})
    return fill


@job
def remove_orphans(store: PostingStore) -> DataFrame:
    orphans = _checkpointed(quality.orphan_skill_rows(store.read("job_skills"), store.read("job_posts")))
    kept = store.read("job_skills").join(store.read("job_posts").select("job_id"), "job_id", "left_semi")
    store.commit({"job_skills": (kept, "replace")})
    return orphans


@job
def fix_categories(store: PostingStore, catalog: DataFrame) -> DataFrame:
    skills = store.read("job_skills")
    wrong = _checkpointed(quality.category_backfill(skills, catalog))
    fixed = with_category(skills.drop("category"), catalog)
    store.commit({"job_skills": (fixed, "replace")})
    return wrong


@job
def upsert_skill_trends(store: PostingStore) -> DataFrame:
    merged = trends.upsert_skill_trends(store.read("skill_trends"), with_archive(store, "job_posts"), with_archive(store, "job_skills"))
    store.commit({"skill_trends": (merged, "replace")})
    return store.read("skill_trends")


@job
def append_chat_turns(store: PostingStore, chat_asks: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """Log pending requests, and the assistant's replies if given; returns the new turns with their requests."""
    new = _checkpointed(chat.append_chat_turns(chat_asks, store.read("chat_log"), replies))
    store.commit({"chat_log": (new.drop("request_id"), "append")})
    return new


@job
def record_versions(store: PostingStore, raw: DataFrame) -> DataFrame:
    """Write the change history of all postings, stored and incoming, as a table; returns it."""
    store.commit({"posting_versions": (reposts.posting_versions(with_archive(store, "job_posts"), raw), "replace")})
    return store.read("posting_versions")


@job
def archive(store: PostingStore, keep_days: int = 168, as_of=STORE_AS_OF) -> DataFrame:
    """Move postings dated more than ``keep_days`` before ``as_of`` to the archive, with their mentions, as one change.

    Undated postings and mentions without a posting stay.  Rollups and duplicate checks go on as if nothing had
    moved.  Returns each moved posting with its number of mentions; a run that finds none changes nothing.
    """
    posts, skills = store.read("job_posts"), store.read("job_skills")
    old = F.col("posted_date") < F.lit(as_date(as_of) - _dt.timedelta(keep_days))
    ids = posts.where(old).select("job_id")
    mentions = skills.join(ids, "job_id", "left_semi").groupBy("job_id").agg(F.count(F.lit(1)).alias("mentions"))
    moved = _checkpointed(
        posts.where(old).select("job_id", "posted_date").join(mentions, "job_id", "left").fillna(0, ["mentions"])
    )
    if not moved.isEmpty():
        ids = moved.select("job_id")
        store.commit(
            {
                "archived_posts": (posts.where(old), "append"),
                "archived_skills": (skills.join(ids, "job_id", "left_semi"), "append"),
                "job_posts": (posts.where(~old | old.isNull()), "replace"),
                "job_skills": (skills.join(ids, "job_id", "left_anti"), "replace"),
            }
        )
    return moved


# ------------------------------------------------------------------ runners
# Each runner opens a fresh store over the given tables in the shared work
# folder, runs the job there and returns what it reports.


def _fresh_store(spark, root, label) -> PostingStore:
    return PostingStore.open_over(spark, new_work_path(spark, label), root)


def run_refresh_rollups(spark, root):
    return refresh_rollups(_fresh_store(spark, root, "refresh"))


def run_upsert_skill_trends(spark, root):
    return upsert_skill_trends(_fresh_store(spark, root, "upsert"))


def run_validate_raw_postings(spark, root):
    return validate_postings(_fresh_store(spark, root, "validate"), Tables(spark, root).raw_postings)


def run_ingest_postings(spark, root):
    t = Tables(spark, root)
    return ingest_into(_fresh_store(spark, root, "ingest"), t.raw_postings, t.skill_catalog)


def run_ingest_job_skills(spark, root):
    t = Tables(spark, root)
    outcomes = ingest_into(_fresh_store(spark, root, "mentions"), t.raw_postings, t.skill_catalog)
    return ingest.ingest_job_skills(t.raw_postings, outcomes, t.skill_catalog).select("ingest_seq", "skill", "category")


def run_backfill_skills_from_text(spark, root):
    return backfill_skills(_fresh_store(spark, root, "skills"), Tables(spark, root).skill_catalog)


def run_backfill_salary_from_text(spark, root):
    return backfill_salaries(_fresh_store(spark, root, "salaries"))


def run_category_backfill(spark, root):
    return fix_categories(_fresh_store(spark, root, "categories"), Tables(spark, root).skill_catalog)


def run_append_chat_turns(spark, root):
    return append_chat_turns(_fresh_store(spark, root, "turns"), Tables(spark, root).chat_asks)


def run_reseed(spark, root, n=1000, seed=11, as_of=STORE_AS_OF):
    return reseed(_fresh_store(spark, root, "reseed"), Tables(spark, root), n, seed, as_of)


def run_seed_if_empty(spark, root, n=1000, seed=11, as_of=STORE_AS_OF):
    return seed_if_empty(_fresh_store(spark, root, "seed"), Tables(spark, root), n, seed, as_of)


def run_scrape_run(spark, root, n=1000, seed=11, as_of=STORE_AS_OF):
    return scrape_run(_fresh_store(spark, root, "scrape"), Tables(spark, root), n, seed, as_of)


def run_daily_refresh(spark, root, n=200, seed=11, as_of=STORE_AS_OF):
    return daily_refresh(_fresh_store(spark, root, "daily"), Tables(spark, root), n, seed, as_of)


def run_posting_versions(spark, root):
    return record_versions(_fresh_store(spark, root, "versions"), Tables(spark, root).raw_postings)


def run_compact_store(spark, root):
    return compact(_fresh_store(spark, root, "compact"))


def run_archive_store(spark, root, keep_days=168, as_of=STORE_AS_OF):
    return archive(_fresh_store(spark, root, "archive"), keep_days, as_of)
