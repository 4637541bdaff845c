"""Survey, crawl, clickstream and schema-report jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tessera.plans import (catalog, catalog_sql, clicks, clicks_sql, crawl, crawl_sql, survey,
                           survey_sql)
from tests.compare import compare, duck_connection
from tests.conftest import data_root

CASES = {
    "clicks_language_mix": (clicks.clicks_language_mix_job, clicks_sql.CLICKS_LANGUAGE_MIX),
    "domain_directory": (crawl.domain_directory_job, crawl_sql.DOMAIN_DIRECTORY),
    "survey_pay_by_role_and_country": (survey.survey_pay_by_role_and_country_job,
                                       survey_sql.SURVEY_PAY_BY_ROLE_AND_COUNTRY),
    "domain_line_rejects": (crawl.domain_line_rejects_job, crawl_sql.DOMAIN_LINE_REJECTS),
    "survey_null_profile": (survey.survey_null_profile_job, survey_sql.SURVEY_NULL_PROFILE),
    "survey_missingness": (survey.survey_missingness_job, survey_sql.SURVEY_MISSINGNESS),
    "survey_employment_by_country": (survey.survey_employment_by_country_job,
                                     survey_sql.SURVEY_EMPLOYMENT_BY_COUNTRY),
    "survey_roles": (survey.survey_roles_job, survey_sql.SURVEY_ROLES),
    "survey_majors": (survey.survey_majors_job, survey_sql.SURVEY_MAJORS),
    "missing_major_by_year": (survey.missing_major_by_year_job, survey_sql.MISSING_MAJOR_BY_YEAR),
    "survey_experience_box_by_year": (survey.survey_experience_box_by_year_job,
                                      survey_sql.SURVEY_EXPERIENCE_BOX_BY_YEAR),
    "ingest_domain_lines": (crawl.ingest_domain_lines_job, crawl_sql.INGEST_DOMAIN_LINES),
    "domains_per_tld": (crawl.domains_per_tld_job, crawl_sql.DOMAINS_PER_TLD),
    "subdomains_per_tld": (crawl.subdomains_per_tld_job, crawl_sql.SUBDOMAINS_PER_TLD),
    "top_referrers": (clicks.top_referrers_job, clicks_sql.TOP_REFERRERS),
    "clicks_by_category": (clicks.clicks_by_category_job, clicks_sql.CLICKS_BY_CATEGORY),
    "export_internal_links": (clicks.export_internal_links_job, clicks_sql.EXPORT_INTERNAL_LINKS),
    "top_search_landing_pages": (clicks.top_search_landing_pages_job,
                                 clicks_sql.TOP_SEARCH_LANDING_PAGES),
    "table_schema_report": (catalog.table_schema_report_job, catalog_sql.TABLE_SCHEMA_REPORT),
}

ORDERED = {"clicks_language_mix", "domains_per_tld", "subdomains_per_tld", "top_referrers"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    compare(job(spark, tables), duck_connection(tables), sql, ordered=name in ORDERED)


def test_one_domain_is_looked_up_in_any_case(spark):
    directory = crawl.domain_directory_job(spark, os.path.join(data_root(), "sf0.01"))
    row = directory.orderBy("domain").first()
    assert crawl.look_up_domain(directory, row["domain"].upper(), row["top_level_domain"].title()).collect() == [row]
    assert crawl.look_up_domain(directory, "no-such-domain", "gov").count() == 0
