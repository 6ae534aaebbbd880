"""Pay outliers against their title's median: brute force on the sample and made-up odd rows."""

from __future__ import annotations

import math

import pandas as pd

from hirescope import queries as q
from hirescope.plans import postings

FACTORS = {"Yearly": 1, "Monthly": 12, "Biweekly": 26, "Weekly": 52, "Hourly": 2080}


def brute_force(current: pd.DataFrame, factor: float = 10.0, min_postings: int = 3) -> dict:
    pay = current["max_salary"].where(current["max_salary"].notna(), current["med_salary"])
    rows = current.assign(pay=pay, mult=current["pay_period"].map(FACTORS))
    rows = rows[(rows["currency"] == "USD") & rows["pay"].notna() & rows["mult"].notna()]
    rows = rows.assign(title=rows["title"].str.lower(), annual_pay=rows["pay"] * rows["mult"])
    out = {}
    for _, group in rows.groupby(["title", "pay_period"], dropna=False):
        values = sorted(group["annual_pay"])
        if len(values) < min_postings:
            continue
        median = values[math.ceil(0.5 * len(values)) - 1]
        if median <= 0:
            continue
        for r in group.itertuples():
            ratio = r.annual_pay / median
            if ratio >= factor or ratio <= 1.0 / factor:
                out[r.job_id] = (r.title, r.pay_period, r.annual_pay, median, len(values))
    return out


def as_dict(df) -> dict:
    return {r.job_id: (r.title, r.pay_period, r.annual_pay, r.group_median, r.group_postings)
            for r in df.collect()}


def test_salary_outliers_match_brute_force(spark, sf001):
    cols = ["title", "currency", "max_salary", "med_salary", "pay_period"]
    current = q._current(spark, sf001, cols)
    expected = brute_force(current.toPandas())
    got = as_dict(q.salary_outliers(spark, sf001))
    assert got.keys() == expected.keys()
    for job_id, row in expected.items():
        assert got[job_id][:2] == row[:2] and got[job_id][4] == row[4]
        assert math.isclose(got[job_id][2], row[2]) and math.isclose(got[job_id][3], row[3])


def test_salary_outliers_odd_rows(spark):
    # Made-up postings: one pay typed a thousand times too high, an even-sized group, a NULL pay,
    # a non-USD row, a group too small to judge and titles that differ only by case.
    rows = [
        (1, "Data Analyst", "USD", 70000.0, None, "Yearly"),
        (2, "data analyst", "USD", None, 72000.0, "Yearly"),
        (3, "DATA ANALYST", "USD", 75000.0, None, "Yearly"),
        (4, "data analyst", "USD", 75000000.0, None, "Yearly"),
        (5, "data analyst", "USD", None, None, "Yearly"),
        (6, "data analyst", "EUR", 9.0, None, "Yearly"),
        (7, "Nurse", "USD", 40.0, None, "Hourly"),
        (8, "nurse", "USD", 42.0, None, "Hourly"),
        (9, "nurse", "USD", 3.0, None, "Hourly"),
        (10, "Welder", "USD", 1.0, None, "Hourly"),
        (11, "welder", "USD", 900.0, None, "Hourly"),
    ]
    schema = "job_id long, title string, currency string, max_salary double, med_salary double, pay_period string"
    got = as_dict(postings.salary_outliers(spark.createDataFrame(rows, schema)))
    expected = brute_force(pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]))
    assert got == expected
    assert set(got) == {4, 9}
    assert got[4][3] == 72000.0 and got[4][4] == 4
    assert got[9][3] == 40.0 * 2080 and got[9][4] == 3
