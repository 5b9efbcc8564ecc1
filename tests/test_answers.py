"""Pay quoted in the assistant's replies against the stored postings."""

import re
from decimal import Decimal

from hirelens.operators import answers
from hirelens.sources.tables import Tables


def test_verdicts_on_made_up_replies(spark, odd):
    t = Tables(spark, odd)
    posts = spark.createDataFrame(  # made up for the test: medians are 20.0 in Pune and 0.5 in Mumbai
        [(1, "Data Analyst", "pune ", "10"), (2, "data analyst", "Pune", "20"), (3, "Data Analyst", "PUNE", "99"), (4, "Data Analyst", "Hybrid - Pune", "40"),
         (5, "QA Engineer", "Pune", None), (6, "QA Engineer", "Bombay", "0.5")],
        "job_id long, title string, city string, pay string",
    ).selectExpr("job_id", "title", "city", "cast(pay as decimal(10,2)) salary_min", "cast(pay as decimal(10,2)) salary_max")
    cases = [
        ("A Data Analyst in Pune earns 22 LPA.", "Data Analyst", "Pune", 22.0, 20.0, "right"),
        ("DATA ANALYST, pune: 18.0lpa; yes, 18 LPA", "Data Analyst", "Pune", 18.0, 20.0, "right"),
        ("Data Analyst in Pune: 22.01 LPA", "Data Analyst", "Pune", 22.01, 20.0, "wrong"),
        ("Data Analyst in Pune: 1,020 LPA", "Data Analyst", "Pune", 1020.0, 20.0, "wrong"),
        (f"Data Analyst in Pune: {'9' * 60} LPA", "Data Analyst", "Pune", float("9" * 60), 20.0, "wrong"),
        ("Data Analyst in Hybrid - Pune: 40 LPA", "Data Analyst", "Hybrid - Pune", 40.0, 40.0, "right"),
        ("Data Analyst in Hybrid - Pune or Pune: 40 LPA", "Data Analyst", None, 40.0, None, "unclear"),
        ("QA Engineer in Mumbai: .55 or 0.55 LPA", "QA Engineer", "Mumbai", 0.55, 0.5, "right"),
        ("QA Engineer in Pune: 9 LPA", "QA Engineer", "Pune", 9.0, None, "no data"),
        ("Data Analyst in Pune: 8-14 LPA", "Data Analyst", "Pune", None, 20.0, "unclear"),
        ("Data Analyst in Pune: 8 to 14 LPA", "Data Analyst", "Pune", None, 20.0, "unclear"),
        ("Data Analyst in Pune: 8 LPA, then 14 LPA", "Data Analyst", "Pune", None, 20.0, "unclear"),
        ("Data Analyst in Pune: 14 LPAs, x14 LPA", "Data Analyst", "Pune", None, 20.0, "unclear"),
        ("Data Analysts in Punes: 14 LPA", None, None, 14.0, None, "unclear"),
        ("Data Analyst or QA Engineer, Pune, 14 LPA", None, "Pune", 14.0, None, "unclear"),
        ("", None, None, None, None, "unclear"),
        ("so " * 200_000 + "a Data Analyst in Pune gets 20 LPA", "Data Analyst", "Pune", 20.0, 20.0, "right"),
    ]
    log = spark.createDataFrame([(i, "assistant", c[0]) for i, c in enumerate(cases)] + [(99, "user", cases[0][0])], "id long, role string, message string")
    got = answers.check_chat_pay(log, posts, t.role_profiles, t.name_lists, t.city_aliases)
    assert [tuple(r)[1:] for r in got.orderBy("id").collect()] == [c[1:] for c in cases]
    assert answers.check_chat_pay(log.limit(0), posts, t.role_profiles, t.name_lists, t.city_aliases).count() == 0
