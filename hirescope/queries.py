"""Runnable jobs: each takes a session and the folder holding the raw relations as Parquet
(``raw_job_postings.parquet`` and so on) and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the functions they wrap take
DataFrames and can be reused on any source.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirescope.plans import (
    audits,
    companies,
    demand,
    graphs,
    links,
    loads,
    ml,
    pipeline,
    postings,
    reports,
    skills,
)
from hirescope.schemas import JOB_POSTINGS
from hirescope.sources.raw import read_raw, read_raw_tables


def _loaded(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return loads.load_all(read_raw_tables(spark, folder))


def _current(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    raw = read_raw(spark, folder, "job_postings")
    return postings.dedupe_job_postings(loads.load_job_postings(raw), columns)


# ---- loads


def load_job_postings(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_job_postings(read_raw(spark, folder, "job_postings"))


def load_job_postings_with_flags(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_job_postings(read_raw(spark, folder, "job_postings"), keep_flags=True)


def load_companies(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_companies(read_raw(spark, folder, "companies"))


def load_company_industries(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_company_industries(read_raw(spark, folder, "company_industries"))


def load_company_specialities(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_company_specialities(read_raw(spark, folder, "company_specialities"))


def load_job_industries(spark: SparkSession, folder: str) -> DataFrame:
    return loads.load_job_industries(read_raw(spark, folder, "job_industries"))


def load_benefits(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder)["benefits"]


def load_employee_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder)["employee_counts"]


def load_job_skills(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder)["job_skills"]


# ---- dashboard reports


def top_titles_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return reports.top_titles_by_industry(t["job_postings"], t["job_industries"])


def top_salaries_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return reports.top_salaries_by_industry(t["job_postings"], t["job_industries"])


def postings_by_company_size(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return reports.postings_by_company_size(t["companies"], t["job_postings"], link="cross")


def postings_by_company_size_by_name(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return reports.postings_by_company_size(t["companies"], t["job_postings"], link="name")


def postings_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return reports.postings_by_industry(_loaded(spark, folder)["job_industries"])


def postings_by_work_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.postings_by_work_type(_loaded(spark, folder)["job_postings"])


def title_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.title_chart_series(top_titles_by_industry(spark, folder))


# ---- posting analyses


def dedupe_job_postings(spark: SparkSession, folder: str) -> DataFrame:
    return _current(spark, folder)


def annualized_salary_by_title(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["title", "currency", "max_salary", "med_salary", "pay_period"]
    return postings.annualized_salary_by_title(_current(spark, folder, cols))


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["title", "currency", "max_salary", "med_salary", "pay_period"]
    return postings.salary_outliers(_current(spark, folder, cols))


def application_rate_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["formatted_experience_level", "views", "applies"]
    return postings.application_rate_by_experience(_current(spark, folder, cols))


def postings_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return postings.postings_by_week(_current(spark, folder, ["listed_time"]))


def postings_rolling_7day(spark: SparkSession, folder: str) -> DataFrame:
    return postings.postings_rolling_7day(_current(spark, folder, ["listed_time", "work_type"]))


def posting_lifetime_by_work_type(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["work_type", "listed_time", "closed_time"]
    return postings.posting_lifetime_by_work_type(_current(spark, folder, cols))


def expired_open_postings(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["company_name", "title", "expiry", "closed_time"]
    return postings.expired_open_postings(_current(spark, folder, cols))


def open_postings_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return postings.open_postings_by_day(_current(spark, folder, ["listed_time", "closed_time", "expiry"]))


def reposted_postings(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["company_name", "original_listed_time", "listed_time"]
    return postings.reposted_postings(_current(spark, folder, cols))


def keyword_search_postings(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["title", "description", "company_name"]
    return postings.keyword_search_postings(_current(spark, folder, cols))


def postings_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return postings.postings_by_state(_current(spark, folder, ["location", "max_salary"]))


def postings_by_experience_level(spark: SparkSession, folder: str) -> DataFrame:
    return postings.postings_by_experience_level(load_job_postings(spark, folder))


def top_companies_by_postings(spark: SparkSession, folder: str) -> DataFrame:
    return postings.top_companies_by_postings(read_raw(spark, folder, "job_postings"))


def approx_company_posting_counts(spark: SparkSession, folder: str) -> DataFrame:
    return postings.approx_company_posting_counts(read_raw(spark, folder, "job_postings"))


# ---- industry analyses


# ---- company analyses


def latest_employee_counts(spark: SparkSession, folder: str) -> DataFrame:
    return companies.latest_employee_counts(_loaded(spark, folder)["employee_counts"])


def company_growth(spark: SparkSession, folder: str) -> DataFrame:
    return companies.company_growth(_loaded(spark, folder)["employee_counts"])


def company_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return companies.company_profile(
        t["companies"], t["company_industries"], t["company_specialities"], t["employee_counts"],
        t["job_postings"],
    )


def company_industry_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    current = _current(spark, folder, ["company_name"])
    return companies.company_industry_mix(current, t["companies"], t["company_industries"])


def company_name_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return companies.company_name_match_rate(
        load_job_postings(spark, folder), read_raw(spark, folder, "companies")
    )


def speciality_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return companies.speciality_frequency(load_company_specialities(spark, folder))


# ---- skills and benefits


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skill_cooccurrence(_loaded(spark, folder)["job_skills"])


def skills_per_posting(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skills_per_posting(
        read_raw(spark, folder, "job_postings"), _loaded(spark, folder)["job_skills"]
    )


def skill_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return skills.skill_spelling_variants(read_raw(spark, folder, "job_skills"), read_raw(spark, folder, "job_postings"))


def benefits_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return skills.benefits_coverage(
        _loaded(spark, folder)["benefits"], read_raw(spark, folder, "job_postings")
    )


# ---- audits


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_columns(_loaded(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_primary_key(_loaded(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_foreign_key(_loaded(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.column_profile(read_raw_tables(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_rows(read_raw_tables(spark, folder))


def posting_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return audits.posting_time_anomalies(read_raw(spark, folder, "job_postings"))


def zip_code_validation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.zip_code_validation(read_raw(spark, folder, "companies"))


def url_validation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.url_validation(read_raw(spark, folder, "job_postings"))


def epoch_unit_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.epoch_unit_audit(read_raw(spark, folder, "job_postings"))


def load_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_tables(spark, folder)
    return audits.load_row_reconciliation(raw, loads.load_all(raw))


# ---- links


def link_postings_to_companies(spark: SparkSession, folder: str) -> DataFrame:
    return links.link_postings_to_companies(_current(spark, folder, ["company_name"]), read_raw(spark, folder, "companies"))


def industry_code_names(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return links.industry_code_names(link_postings_to_companies(spark, folder), t["job_industries"], t["company_industries"])


def posting_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    cols = ["title", "company_name", "work_type", "formatted_experience_level", "location", "listed_time", "currency", "max_salary", "med_salary", "pay_period"]
    return demand.posting_profile(
        _current(spark, folder, cols), link_postings_to_companies(spark, folder), t["companies"], t["job_industries"], t["job_skills"], t["benefits"])


def demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    t = _loaded(spark, folder)
    return demand.demand_shifts(_current(spark, folder, ["title", "listed_time"]), t["job_industries"], t["job_skills"])


def hiring_and_headcount(spark: SparkSession, folder: str) -> DataFrame:
    current = _current(spark, folder, ["listed_time"])
    return demand.hiring_and_headcount(current, link_postings_to_companies(spark, folder), _loaded(spark, folder)["employee_counts"])


def hiring_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    current = _current(spark, folder, ["title", "location", "listed_time", "closed_time", "expiry"])
    return demand.hiring_campaigns(current, link_postings_to_companies(spark, folder))


# ---- stored tables and end-to-end jobs

DATABASE = "hirescope"


def refresh_all(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Full refresh of the curated tables of ``database`` from the raw relations in
    ``folder``; the returned counts are read from the published tables."""
    return pipeline.refresh_all(spark, read_raw_tables(spark, folder), database)


def refresh_reports(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """The dashboard run: refresh the curated tables, then store the five reports."""
    refresh_all(spark, folder, database)
    return pipeline.refresh_reports(spark, database)


def refresh_with_quarantine(
    spark: SparkSession, folder: str, database: str = DATABASE + "_quarantined"
) -> DataFrame:
    """Full refresh that also stores every rejected raw row with its reason."""
    return pipeline.refresh_with_quarantine(spark, read_raw_tables(spark, folder), database)


# ---- similarity and graphs


def skill_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.skill_pagerank(_loaded(spark, folder)["job_skills"])


def company_speciality_components(spark: SparkSession, folder: str) -> DataFrame:
    return graphs.company_speciality_components(load_company_specialities(spark, folder))


# ---- learning jobs


def salary_prediction(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["title", "company_name", "formatted_experience_level", "work_type", "location",
            "max_salary", "med_salary", "min_salary", "pay_period", "currency"]
    t = _loaded(spark, folder)
    return ml.salary_prediction(_current(spark, folder, cols), t["job_industries"], t["companies"])


def experience_level_classifier(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["title", "description", "formatted_experience_level"]
    return ml.experience_level_classifier(_current(spark, folder, cols))


def title_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return ml.title_clustering(load_job_postings(spark, folder))
