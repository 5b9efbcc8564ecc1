"""Seeded, distributed generation of synthetic postings from the catalogs.

Every random draw is a pure function of (seed, row id, field name) through
``xxhash64``, so the same ``n`` and ``seed`` give the same rows however
``spark.range`` splits the work.  Catalog choices are literal arrays built
from the small catalogs; no join and no Python code runs per row.

Draws:

* title: a profile with probability proportional to its weight, then one of
  its titles uniformly;
* company, city and experience level: uniform;
* salary band: the overlap of the level's and the profile's ranges (``hi``
  becomes ``lo + 4`` when the overlap is empty); ``salary_min`` uniform in
  the lower half of the band, ``salary_max`` uniform between
  ``salary_min + 2`` and ``hi``, both to one decimal;
* skills: every core skill, 2 to 5 distinct optional skills, and with
  probability 0.3 one bonus skill;
* age in days: floor of a triangular draw on [0, 90] with mode 5;
* source 60/40 between the two boards; job type 60/20/20.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.calendar import STORE_AS_OF, as_date
from hirelens.operators.enrich import apply_url_column
from hirelens.sources.tables import Tables, collect_catalog

BOARDS = ("hirewire", "proconnect")
JOB_TYPES = (("Full-time", 0.6), ("Hybrid", 0.8), ("Remote", 1.0))
MAX_AGE_DAYS = 90
MODE_AGE_DAYS = 5


def _uniform(seed: int, field: str) -> Column:
    """A uniform draw in [0, 1) from (seed, id, field)."""
    h = F.xxhash64(F.lit(int(seed)), F.col("id"), F.lit(field))
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def _pick(values: list, idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def _index(u: Column, n: int) -> Column:
    return F.least(F.floor(u * n).cast("int"), F.lit(n - 1))


def generate_postings(
    spark: SparkSession,
    role_profiles: DataFrame,
    experience_levels: DataFrame,
    name_lists: DataFrame,
    n: int,
    seed: int = 0,
    as_of=STORE_AS_OF,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic postings, reproducible from ``seed``."""
    profiles = sorted(
        collect_catalog(role_profiles.select("ordinal", "titles", "core", "optional", "salary_lo", "salary_hi",
                                             "role_category", "weight")),
        key=lambda r: r["ordinal"],
    )
    levels = sorted(collect_catalog(experience_levels), key=lambda r: r["ordinal"])
    names = collect_catalog(name_lists)
    companies = [r["name"] for r in sorted((r for r in names if r["list"] == "company"), key=lambda r: r["ordinal"])]
    cities = [r["name"] for r in sorted((r for r in names if r["list"] == "city"), key=lambda r: r["ordinal"])]
    bonus = [r["name"] for r in sorted((r for r in names if r["list"] == "bonus_skill"), key=lambda r: r["ordinal"])]

    # Title pool: (profile index, title) with cumulative probability.
    total_weight = float(sum(max(p["weight"], 0) for p in profiles if p["titles"]))
    cum, pool_profile, pool_title, acc = [], [], [], 0.0
    for i, p in enumerate(profiles):
        titles = list(p["titles"] or [])
        for t in titles:
            acc += max(p["weight"], 0) / total_weight / len(titles)
            cum.append(acc)
            pool_profile.append(i)
            pool_title.append(t)
    cum[-1] = 1.0

    base = spark.range(0, int(n), numPartitions=partitions) if partitions else spark.range(0, int(n))
    u_title = _uniform(seed, "title")
    slot = F.size(F.filter(F.array(*[F.lit(c) for c in cum[:-1]]), lambda c: c <= u_title))
    df = base.select(
        "id",
        slot.alias("_slot"),
        _index(_uniform(seed, "company"), len(companies)).alias("_company"),
        _index(_uniform(seed, "city"), len(cities)).alias("_city"),
        _index(_uniform(seed, "level"), len(levels)).alias("_level"),
    )
    prof = _pick(pool_profile, F.col("_slot"))
    df = df.withColumn("_p", prof)
    p_lo = _pick([p["salary_lo"] for p in profiles], F.col("_p"))
    p_hi = _pick([p["salary_hi"] for p in profiles], F.col("_p"))
    l_lo = _pick([lv["salary_lo"] for lv in levels], F.col("_level"))
    l_hi = _pick([lv["salary_hi"] for lv in levels], F.col("_level"))
    df = df.withColumn("_lo", F.greatest(p_lo, l_lo).cast("double")).withColumn(
        "_hi0", F.least(p_hi, l_hi).cast("double")
    )
    df = df.withColumn("_hi", F.when(F.col("_lo") >= F.col("_hi0"), F.col("_lo") + 4).otherwise(F.col("_hi0")))
    smin = F.round(F.col("_lo") + _uniform(seed, "salary_min") * ((F.col("_lo") + F.col("_hi")) / 2 - F.col("_lo")), 1)
    df = df.withColumn("_smin", smin)
    smax = F.round(
        F.col("_smin") + 2 + _uniform(seed, "salary_max") * (F.col("_hi") - F.col("_smin") - 2), 1
    )
    # Skills: core, then 2-5 optional ones ordered by a per-row hash, then maybe a bonus skill.
    core = _pick([list(p["core"] or []) for p in profiles], F.col("_p"))
    optional = _pick([list(p["optional"] or []) for p in profiles], F.col("_p"))
    k = F.lit(2) + _index(_uniform(seed, "optional_count"), 4)
    shuffled = F.transform(
        F.array_sort(
            F.transform(optional, lambda s: F.struct(F.xxhash64(F.lit(int(seed)), F.col("id"), s).alias("h"), s.alias("s")))
        ),
        lambda x: x["s"],
    )
    chosen = F.slice(shuffled, 1, k)
    with_bonus = F.when(
        _uniform(seed, "bonus") < 0.3,
        F.concat(F.concat(core, chosen), F.array(_pick(bonus, _index(_uniform(seed, "bonus_pick"), len(bonus))))),
    ).otherwise(F.concat(core, chosen)) if bonus else F.concat(core, chosen)
    u_age = _uniform(seed, "age")
    split = MODE_AGE_DAYS / MAX_AGE_DAYS
    age = F.when(
        u_age < split, F.sqrt(u_age * (MAX_AGE_DAYS * MODE_AGE_DAYS))
    ).otherwise(F.lit(MAX_AGE_DAYS) - F.sqrt((1 - u_age) * (MAX_AGE_DAYS * (MAX_AGE_DAYS - MODE_AGE_DAYS))))
    day0 = as_date(as_of)
    u_job = _uniform(seed, "job_type")
    job_type = F.when(u_job < JOB_TYPES[0][1], JOB_TYPES[0][0]).when(u_job < JOB_TYPES[1][1], JOB_TYPES[1][0]).otherwise(
        JOB_TYPES[2][0]
    )
    city = _pick(cities, F.col("_city"))
    return df.select(
        F.col("id").alias("gen_id"),
        _pick(pool_title, F.col("_slot")).alias("title"),
        _pick(companies, F.col("_company")).alias("company"),
        city.alias("city"),
        city.alias("location"),
        F.col("_smin").cast("decimal(10,2)").alias("salary_min"),
        smax.cast("decimal(10,2)").alias("salary_max"),
        F.concat(_pick([lv["years"] for lv in levels], F.col("_level")), F.lit(" years")).alias("experience"),
        job_type.alias("job_type"),
        F.when(_uniform(seed, "source") < 0.6, BOARDS[0]).otherwise(BOARDS[1]).alias("source"),
        F.date_sub(F.lit(day0), F.floor(age).cast("int")).alias("posted_date"),
        _pick([p["role_category"] for p in profiles], F.col("_p")).alias("role_category"),
        with_bonus.alias("skills"),
    )


def generated_as_raw(gen: DataFrame, role_profiles: DataFrame, batch_id: int, seq_base: int = 0, as_of=STORE_AS_OF):
    """Generated postings shaped as scraped raw rows, ready for ingest."""
    from hirelens.functions.roles import classify_columns, profile_entries

    _, _, base_url = classify_columns("title", profile_entries(role_profiles))
    skills_text = F.array_join(F.slice(F.col("skills"), 1, 5), ", ")
    description = F.concat(
        F.col("company"), F.lit(" is hiring a "), F.col("title"), F.lit(" in "), F.col("city"),
        F.lit(". Experience: "), F.col("experience"), F.lit(". Skills: "), skills_text,
        F.lit(". Function: "), F.col("role_category"), F.lit("."),
    )
    stamp = _dt.datetime.combine(as_date(as_of), _dt.time())
    return gen.select(
        (F.col("gen_id") + F.lit(int(seq_base))).alias("ingest_seq"),
        F.lit(int(batch_id)).cast("long").alias("batch_id"),
        "title",
        "company",
        "location",
        "city",
        "salary_min",
        "salary_max",
        F.format_string("%.1f-%.1f LPA", F.col("salary_min").cast("double"), F.col("salary_max").cast("double")).alias(
            "salary_text"
        ),
        "experience",
        "job_type",
        "source",
        apply_url_column(F.col("title"), F.col("city"), F.col("source"), base_url).alias("url"),
        F.date_format("posted_date", "yyyy-MM-dd").alias("posted_date"),
        description.alias("description"),
        "role_category",
        "skills",
        F.lit(stamp).alias("scraped_at"),
    )


def run_generate_postings(spark, root, seed=7, as_of=STORE_AS_OF):
    """Generates as many postings as the store holds, so the run grows with the store."""
    t = Tables(spark, root)
    n = t.job_posts.count()
    return generate_postings(spark, t.role_profiles, t.experience_levels, t.name_lists, n, seed, as_of)
