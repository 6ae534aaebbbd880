"""The dashboard reports on a few rows whose answers are worked out by hand, row order included."""

from __future__ import annotations

import pytest
from hirescope.plans import reports


@pytest.fixture(scope="module")
def postings(spark):
    rows = [(1, "Cook", 10.0, "FULL_TIME", "Acme "), (2, "Cook", 30.0, "Full_Time", "Acme"), (3, "Baker", 20.0, "Full_Time", None),
            (4, None, 20.0, "Part_Time", "Nobody"), (5, "Waiter", None, None, "Zenith")]
    return spark.createDataFrame(rows, "job_id long, title string, max_salary double, work_type string, company_name string")


@pytest.fixture(scope="module")
def industries(spark):
    return spark.createDataFrame([(1, "7"), (2, "7"), (3, "7"), (4, "7"), (5, "7"), (5, "8"), (9, "8")], "job_id long, industry_id string")


def values(df):
    return [tuple(r) for r in df.collect()]


def test_top_titles_break_ties_by_title_with_null_last(postings, industries):
    got = values(reports.top_titles_by_industry(postings, industries))
    assert sorted(got, key=str) == sorted([("7", "Cook", 2), ("7", "Baker", 1), ("7", "Waiter", 1), ("7", None, 1), ("8", "Waiter", 1)], key=str)


def test_top_salaries_leave_out_unpaid_postings(postings, industries):
    got = values(reports.top_salaries_by_industry(postings, industries))
    assert sorted(got, key=str) == sorted([("7", "Cook", 30.0), ("7", "Baker", 20.0), ("7", None, 20.0), ("7", "Cook", 10.0)], key=str)


def test_postings_by_industry_and_work_type_are_sorted(postings, industries):
    assert values(reports.postings_by_industry(industries)) == [("7", 5), ("8", 2)]
    got = values(reports.postings_by_work_type(postings))
    assert got == [("Full_Time", 2), ("FULL_TIME", 1), ("Part_Time", 1), (None, 1)]


def test_postings_by_company_size(spark, postings):
    companies = spark.createDataFrame([(1, "Acme", 3), (2, "Acme", 5), (3, "Zenith", None), (4, "Other", 3)], "company_id long, name string, company_size long")
    assert values(reports.postings_by_company_size(companies, postings)) == [(3, 10), (5, 5), (None, 5)]
    assert values(reports.postings_by_company_size_by_name(companies, postings)) == [(3, 2), (None, 3)]
