"""Estimating jobs against exact answers computed on the same rows."""

from __future__ import annotations

import math

import pytest

from hirescope import queries as q
from oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_heavy_company_names(spark, folder):
    got = {r.company_name: r.postings for r in q.approx_company_posting_counts(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute(
        "SELECT lower(trim(company_name, ' ')), count(*) FROM raw_job_postings "
        "WHERE job_id IS NOT NULL AND company_name IS NOT NULL GROUP BY 1"
    ).fetchall()
    total = sum(n for _, n in rows)
    for name, n in rows:
        if n >= 0.01 * total:
            assert abs(got[name] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert name not in got
