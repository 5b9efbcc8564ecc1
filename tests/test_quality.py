"""Column profile against a brute-force pandas count of the odd rows."""

import pandas as pd

from hirelens.operators import quality
from hirelens.sources.tables import Tables


def test_column_null_profile_matches_pandas(spark, odd):
    posts = Tables(spark, odd).job_posts
    got = {r.column_name: (r.nulls, r.blanks, r.distinct_values) for r in quality.column_null_profile(posts).collect()}
    pdf = pd.read_parquet(f"{odd}/job_posts.parquet")
    assert list(got) == list(pdf.columns) or set(got) == set(pdf.columns)
    for col in pdf.columns:
        s = pdf[col]
        nulls = int(s.isna().sum())
        if s.dtype == object and col not in ("salary_min", "salary_max", "posted_date"):
            blanks = int(s.dropna().map(lambda v: str(v).strip() == "").sum())
        else:
            blanks = 0
        distinct = int(s.dropna().astype(str).nunique()) if col != "created_at" else int(s.dropna().nunique())
        assert got[col] == (nulls, blanks, distinct), col
