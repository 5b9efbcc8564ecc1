"""Declared schemas of every stored table and catalog.

Tables are always read with these schemas, never inferred, so an empty or
missing table still has the right columns and types.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_MONEY = T.DecimalType(10, 2)
_STRINGS = T.ArrayType(T.StringType())


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POSTING_FIELDS = [
    ("title", _S),
    ("company", _S),
    ("location", _S),
    ("city", _S),
    ("salary_min", _MONEY),
    ("salary_max", _MONEY),
    ("salary_text", _S),
    ("experience", _S),
    ("job_type", _S),
    ("source", _S),
    ("url", _S),
]

JOB_POSTS = _struct(
    ("job_id", _L),
    *POSTING_FIELDS,
    ("posted_date", T.DateType()),
    ("description", _S),
    ("created_at", T.TimestampType()),
)

JOB_SKILLS = _struct(("job_id", _L), ("skill", _S), ("category", _S))

RAW_POSTINGS = _struct(
    ("ingest_seq", _L),
    ("batch_id", _L),
    *POSTING_FIELDS,
    ("posted_date", _S),
    ("description", _S),
    ("role_category", _S),
    ("skills", _STRINGS),
    ("scraped_at", T.TimestampType()),
)

CHAT_LOG = _struct(
    ("id", _L),
    ("session_id", _S),
    ("role", _S),
    ("message", _S),
    ("created_at", T.TimestampType()),
)

CHAT_ASKS = _struct(
    ("request_id", _L),
    ("session_id", _S),
    ("message", _S),
    ("asked_at", T.TimestampType()),
)

SKILL_TRENDS = _struct(
    ("skill", _S), ("week", _S), ("count", _L), ("pct_of_jobs", _D), ("avg_salary", _D)
)

COMPANY_STATS = _struct(
    ("company", _S), ("week", _S), ("job_count", _L), ("avg_salary", _D), ("top_skills", _STRINGS)
)

CITY_STATS = _struct(
    ("city", _S), ("week", _S), ("job_count", _L), ("avg_salary", _D), ("top_roles", _STRINGS)
)

SKILL_CATALOG = _struct(("ordinal", _I), ("skill", _S), ("category", _S), ("aliases", _STRINGS))

ROLE_PROFILES = _struct(
    ("ordinal", _I),
    ("profile", _S),
    ("role_category", _S),
    ("titles", _STRINGS),
    ("core", _STRINGS),
    ("optional", _STRINGS),
    ("salary_lo", _I),
    ("salary_hi", _I),
    ("base_url", _S),
    ("weight", _I),
)

EXPERIENCE_LEVELS = _struct(
    ("ordinal", _I), ("label", _S), ("years", _S), ("salary_lo", _I), ("salary_hi", _I)
)

CITY_ALIASES = _struct(("alias", _S), ("city", _S))

NAME_LISTS = _struct(("list", _S), ("ordinal", _I), ("name", _S))

SCHEMAS = {
    "job_posts": JOB_POSTS,
    "job_skills": JOB_SKILLS,
    "raw_postings": RAW_POSTINGS,
    "chat_log": CHAT_LOG,
    "chat_asks": CHAT_ASKS,
    "skill_trends": SKILL_TRENDS,
    "company_stats": COMPANY_STATS,
    "city_stats": CITY_STATS,
    "skill_catalog": SKILL_CATALOG,
    "role_profiles": ROLE_PROFILES,
    "experience_levels": EXPERIENCE_LEVELS,
    "city_aliases": CITY_ALIASES,
    "name_lists": NAME_LISTS,
}

# Columns a stored posting carries, in table order.
JOB_POST_COLUMNS = [f.name for f in JOB_POSTS.fields]
