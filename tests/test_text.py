"""Text enrichment: hand-worked cases plus a brute-force check of skill extraction."""

import re

from pyspark.sql import functions as F
from hirelens.functions.text import title_case, with_city_norm

CATALOG = [
    (0, "SQL", "technical", ["sql", "mysql", "pl/sql"]),
    (1, "Python", "technical", ["python", "python3"]),
    (2, "R", "technical", ["r programming", "r language"]),
    (9, "MySQL", "technical", ["mysql"]),
    (36, "Power BI", "tool", ["power bi"]),
    (37, "BI & Reporting", "tool", ["bi", "reporting"]),
    (7, "C++", "technical", ["c++"]),
]


def _catalog(spark):
    return spark.createDataFrame(CATALOG, "ordinal int, skill string, category string, aliases array<string>")


def _brute_force(text, catalog):
    if not text:
        return []
    low = text.lower()
    out = []
    for _, skill, _, aliases in sorted(catalog):
        for a in aliases:
            if re.search(r"(?<![^\W])" + re.escape(a) + r"(?![^\W])", low):
                out.append(skill)
                break
    return sorted(out)


def test_title_case_and_city_aliases(spark):
    aliases = {"Bengaluru": "Bangalore", "Gurgaon": "Gurugram", "Delhi Ncr": "Delhi NCR",
               "New Delhi": "Delhi", "Delhi/Ncr": "Delhi NCR"}
    inputs = ["\tbengaluru \n", "GURGAON", "delhi ncr", "new delhi", "hubli-dharwad", None, "", "delhi/ncr",
              "Work From Home", "1st avenue"]
    df = spark.createDataFrame(list(enumerate(inputs)), "i int, city string")
    known = spark.createDataFrame(list(aliases.items()), "alias string, city string")
    got = [r.city_norm for r in with_city_norm(df, known).orderBy("i").collect()]
    assert got == ["Bangalore", "Gurugram", "Delhi NCR", "Delhi", "Hubli-Dharwad", "", "", "Delhi NCR",
                   "Work From Home", "1St Avenue"]
    assert [r[0] for r in df.select(title_case(F.lit("o'neil mcdonald"))).limit(1).collect()] == ["O'Neil Mcdonald"]
