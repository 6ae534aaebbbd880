"""Column functions and relational operators on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope.functions import (
    epoch_to_timestamp,
    null_unless_matches,
    null_unless_prefix,
    state_code,
    title_case,
    trim_spaces,
)
from hirescope.operators.relational import (
    cast_columns,
    filter_max_length,
    keep_with_parent,
    split_to_rows,
    top_values_per_group,
)
from hirescope.schemas import TABLES


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_title_case_words_between_delimiters(spark):
    got = one_col(spark, ["HOURLY", "fulltime", "FULL_TIME", "MID-SENIOR level", "a/b c", "", None]).select(
        title_case("v").alias("t")
    )
    assert [r.t for r in got.collect()] == ["Hourly", "Fulltime", "Full_Time", "Mid-Senior Level", "A/B C", "", None]


def test_trim_removes_only_plain_spaces(spark):
    got = one_col(spark, ["  ", "\ta", " a ", None]).select(trim_spaces("v").alias("t"))
    assert [r.t for r in got.collect()] == ["", "\ta", "a ", None]


@pytest.mark.parametrize(
    "raw,expected",
    [
        (" SW1A 1AA ", "SW1A 1AA"),
        ("12345-6789", "12345-6789"),
        ("---", "---"),
        ("12", None),
        ("12345-67890", None),
        ("75#01", None),
        ("12345\n", None),
        (None, None),
    ],
)
def test_postal_code_rule(spark, raw, expected):
    got = one_col(spark, [raw]).select(null_unless_matches("v").alias("z")).first().z
    assert got == expected


@pytest.mark.parametrize(
    "raw,kept", [("HTTP://x", True), ("httpfoo", True), (" https://x", False), ("www.x", False), ("http_x", True)]
)
def test_url_prefix_rule(spark, raw, kept):
    got = one_col(spark, [raw]).select(null_unless_prefix("v").alias("u")).first().u
    assert got == (raw if kept else None)


def test_epoch_units_and_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = one_col(spark, [1700000000, 1700000000000, 1700000000000000, None], "bigint").select(
            epoch_to_timestamp("v").alias("t")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = dt.datetime(2023, 11, 14, 22, 13, 20)
    assert [r.t for r in rows] == [want, want, want, None]


def test_state_code(spark):
    got = one_col(spark, ["Austin, TX ", "Remote, usa", "United States", "Boston, ma", None]).select(
        state_code("v").alias("s")
    )
    assert [r.s for r in got.collect()] == ["TX", None, None, "MA", None]


def test_split_keeps_empty_tokens(spark):
    df = spark.createDataFrame([(1, "a,,a,"), (2, "Marketing, Sales, HR"), (3, None)], "id int, s string")
    got = split_to_rows(df, "s").collect()
    assert [r.s for r in got if r.id == 1] == ["a", "", "a", ""]
    assert [r.s for r in got if r.id == 2] == ["Marketing", "Sales", "HR"]
    assert not [r for r in got if r.id == 3]


def test_filter_max_length_drops_long_rows(spark):
    df = one_col(spark, ["", "x" * 100, "x" * 101, " " + "x" * 100 + " "])
    assert filter_max_length(df, "v", 100).count() == 3


def test_whole_numbers_through_decimal(spark):
    df = spark.createDataFrame([("12",), ("12.0",), (" 7 ",)], "a string")
    got = cast_columns(df, TABLES["job_skills"].raw_struct[:1]).collect()
    assert [r.job_id for r in got] == [12, 12, 7]


@pytest.mark.parametrize("text", ["abc", "2.5"])
def test_bad_number_fails(spark, text):
    df = spark.createDataFrame([(text,)], "a string")
    with pytest.raises(Exception):
        cast_columns(df, TABLES["job_skills"].raw_struct[:1]).collect()


def test_semi_join_never_multiplies(spark):
    parent = spark.createDataFrame([(1,), (1,)], "job_id bigint")
    child = spark.createDataFrame([(1, "a"), (2, "b")], "job_id bigint, v string")
    assert [tuple(r) for r in keep_with_parent(child, parent, "job_id").collect()] == [(1, "a")]


def test_top_values_ties_by_value_null_last(spark):
    rows = [(1, f"t{i:02d}") for i in range(12)] + [(1, None)]
    df = spark.createDataFrame(rows, "g int, title string")
    got = top_values_per_group(df, "g", "title", 10, "n").orderBy("title").collect()
    assert [r.title for r in got] == [f"t{i:02d}" for i in range(10)]


def test_report_plans_stay_in_the_jvm(spark, sf001):
    from hirescope import queries as q

    for fn in (q.top_titles_by_industry, q.top_salaries_by_industry):
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan
        assert "Python" not in plan and "ArrowEval" not in plan
    plan = q.postings_by_company_size(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" in plan or "partial_count" in plan
