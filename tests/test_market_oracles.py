"""Market queries against plain-SQL statements of the same results, run by DuckDB."""

import pytest

from hirelens.operators import filters, market
from tests.conftest import assert_same, duck_for

CASES = [
    (market.run_dataset_counts, market.DATASET_COUNTS_SQL),
    (market.run_market_summary, market.MARKET_SUMMARY_SQL),
    (market.run_top_skills, market.TOP_SKILLS_SQL),
    (market.run_top_skills_by_category, market.TOP_SKILLS_BY_CATEGORY_SQL),
    (market.run_top_skills_by_role, market.TOP_SKILLS_BY_ROLE_SQL),
    (market.run_skills_by_salary, market.SKILLS_BY_SALARY_SQL),
    (market.run_skills_by_salary_by_role, market.SKILLS_BY_SALARY_BY_ROLE_SQL),
    (market.run_job_titles, market.JOB_TITLES_SQL),
    (market.run_skill_categories, market.SKILL_CATEGORIES_SQL),
    (market.run_city_demand, market.CITY_DEMAND_SQL),
    (market.run_city_top_skills, market.CITY_TOP_SKILLS_SQL),
    (market.run_city_top_skills_all, market.CITY_TOP_SKILLS_ALL_SQL),
    (market.run_company_hiring, market.COMPANY_HIRING_SQL),
    (market.run_company_top_skills, market.COMPANY_TOP_SKILLS_SQL),
    (market.run_salary_distribution, market.SALARY_DISTRIBUTION_SQL),
    (market.run_salary_bracket_by_experience, market.SALARY_BRACKET_BY_EXPERIENCE_SQL),
    (market.run_salary_percentiles, market.SALARY_PERCENTILES_SQL),
    (market.run_salary_percentiles_by_role, market.SALARY_PERCENTILES_BY_ROLE_SQL),
    (market.run_salary_percentiles_per_title, market.SALARY_PERCENTILES_PER_TITLE_SQL),
    (market.run_salary_percentiles_per_company, market.SALARY_PERCENTILES_PER_COMPANY_SQL),
    (market.run_salary_by_title, market.SALARY_BY_TITLE_SQL),
    (market.run_salary_by_title_for_role, market.SALARY_BY_TITLE_FOR_ROLE_SQL),
    (filters.run_filter_role, filters.FILTER_ROLE_SQL),
    (filters.run_filter_recent, filters.FILTER_RECENT_SQL),
    (filters.run_filter_experience, filters.FILTER_EXPERIENCE_SQL),
    (filters.run_search_jobs, filters.SEARCH_JOBS_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    got = assert_same(run(spark, root), duck_for(root), sql)
    if folder == "sf01":
        assert got, "the sample should give rows"
