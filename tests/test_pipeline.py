"""The refresh pipeline, stored-table appends and key merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirescope import queries as q
from hirescope.plans import pipeline, postings
from hirescope.sources.raw import read_raw_tables


def snapshot(spark, db):
    return {
        name: sorted(map(tuple, spark.table(f"{db}.{name}").collect()), key=repr)
        for name in ("job_postings", "companies", "benefits", "job_skills")
    }


def test_refresh_twice_gives_the_same_tables(spark, sf0001):
    first = sorted(q.refresh_all(spark, sf0001, "refresh_twice").collect())
    a = snapshot(spark, "refresh_twice")
    second = sorted(q.refresh_all(spark, sf0001, "refresh_twice").collect())
    assert first == second
    assert snapshot(spark, "refresh_twice") == a
    counts = dict(first)
    assert counts["job_postings"] == spark.table("refresh_twice.job_postings").count()


def test_failed_check_leaves_old_tables(spark, sf0001, sf001):
    q.refresh_all(spark, sf0001, "refresh_fail")
    before = snapshot(spark, "refresh_fail")
    raw = read_raw_tables(spark, sf001)
    # Made-up bad input for the test: one currency code longer than its 10-character limit.
    raw["job_postings"] = raw["job_postings"].withColumn(
        "currency", F.when(F.col("job_id") == F.lit(raw["job_postings"].first().job_id), F.lit("X" * 11)).otherwise(F.col("currency"))
    )
    with pytest.raises(pipeline.RefreshFailed):
        pipeline.refresh_all(spark, raw, "refresh_fail")
    assert snapshot(spark, "refresh_fail") == before


def test_children_have_no_orphans_after_refresh(spark, sf0001):
    q.refresh_all(spark, sf0001, "refresh_orphans")
    p = spark.table("refresh_orphans.job_postings").select("job_id")
    for child in ("benefits", "job_skills"):
        assert spark.table(f"refresh_orphans.{child}").join(p, "job_id", "left_anti").count() == 0


def test_reports_are_stored(spark, sf0001):
    rows = dict(q.refresh_reports(spark, sf0001, "refresh_reports_db").collect())
    assert set(rows) == set(pipeline.REPORTS)
    assert rows["top_titles_by_industry"] == spark.table("refresh_reports_db.top_titles_by_industry").count()


def test_quarantine_reconciles(spark, sf001):
    raw = read_raw_tables(spark, sf001)
    quarantined = {(r.source, r.reason): r.rows for r in q.refresh_with_quarantine(spark, sf001, "quarantine_db").collect()}
    for name, df in raw.items():
        loaded = spark.table(f"quarantine_db.{name}").count()
        rejected = sum(n for (s, _), n in quarantined.items() if s == name)
        if name == "company_specialities":
            complete = df.where("company_id IS NOT NULL AND speciality IS NOT NULL")
            tokens = complete.select(F.explode(F.split("speciality", ",", -1))).count()
            nulls = quarantined.get((name, "null_key"), 0)
            assert tokens == loaded + rejected - nulls
        else:
            assert df.count() == loaded + rejected
