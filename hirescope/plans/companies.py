"""Analyses of companies: headcount snapshots, profiles, name matching and specialities.

Postings name their company only by free text, so every posting ↔ company link here goes
through an exact trimmed-name match. Postings are always counted per name first (partial
counts, map-side) and only the counts are joined to companies: the hot staffing firm that names
a tenth of all postings then costs one row per task, not a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.time import epoch_to_timestamp
from hirescope.operators.relational import nulls_lowest, top_rows_per_group
from hirescope.plans.loads import with_loaded
from hirescope.plans.postings import with_current
from hirescope.plans.reports import company_by_name


def latest_employee_counts(employee_counts: DataFrame) -> DataFrame:
    """Per company the snapshot with the greatest time_recorded (ties: larger employee count,
    then larger follower count, NULL lowest), as a UTC timestamp, and the snapshot count."""
    order = F.struct(
        F.col("time_recorded"), *nulls_lowest("employee_count"), *nulls_lowest("follower_count")
    )
    pick = F.max_by(F.struct("employee_count", "follower_count", "time_recorded"), order).alias("s")
    agg = employee_counts.groupBy("company_id").agg(pick, F.count(F.lit(1)).alias("snapshots"))
    return agg.select(
        "company_id",
        F.col("s.employee_count").alias("employee_count"),
        F.col("s.follower_count").alias("follower_count"),
        epoch_to_timestamp(F.col("s.time_recorded"), "s").alias("recorded_at"),
        "snapshots",
    )


def company_growth(employee_counts: DataFrame) -> DataFrame:
    """Employee count at each company's first and last snapshot time (ties: the larger count),
    days between them and relative growth; companies with one snapshot time are left out."""
    rows = employee_counts.where(F.col("employee_count").isNotNull())
    first = F.min_by("employee_count", F.struct(F.col("time_recorded"), -F.col("employee_count")))
    last = F.max_by("employee_count", F.struct("time_recorded", "employee_count"))
    agg = rows.groupBy("company_id").agg(
        first.alias("first_count"),
        last.alias("last_count"),
        F.min("time_recorded").alias("t0"),
        F.max("time_recorded").alias("t1"),
    )
    growth = F.when(
        F.col("first_count") != 0, (F.col("last_count") - F.col("first_count")) / F.col("first_count")
    )
    return agg.where(F.col("t1") > F.col("t0")).select(
        "company_id",
        "first_count",
        "last_count",
        ((F.col("t1") - F.col("t0")) / 86400.0).alias("days"),
        growth.cast("double").alias("growth"),
    )


def postings_per_name(postings: DataFrame) -> DataFrame:
    """Distinct jobs per trimmed company name of the loaded postings."""
    named = postings.where(F.col("company_name").isNotNull())
    return named.groupBy(F.trim("company_name").alias("match_name")).agg(
        F.count_distinct("job_id").alias("postings")
    )


def company_profile(
    companies: DataFrame,
    company_industries: DataFrame,
    company_specialities: DataFrame,
    employee_counts: DataFrame,
    postings: DataFrame,
) -> DataFrame:
    """One wide row per company id: attributes of its row with the lowest trimmed name (then
    lowest description, NULL last), sorted distinct industries and non-empty specialities,
    latest headcount and the distinct jobs whose company name equals its name."""
    order = F.struct(*[c for n in ("name", "description") for c in (F.col(n).isNull(), F.col(n))])
    attrs = companies.groupBy("company_id").agg(
        F.min_by(F.struct("name", "company_size", "country"), order).alias("a")
    )
    inds = company_industries.groupBy("company_id").agg(
        F.array_sort(F.collect_set("industry")).alias("industries")
    )
    specs = (
        company_specialities.where(F.col("speciality") != "")
        .groupBy("company_id")
        .agg(F.array_sort(F.collect_set("speciality")).alias("specialities"))
    )
    latest = latest_employee_counts(employee_counts).select(
        "company_id", F.col("employee_count").alias("latest_employee_count")
    )
    per_name = postings_per_name(postings)
    empty = F.array().cast("array<string>")
    out = (
        attrs.join(inds, "company_id", "left")
        .join(specs, "company_id", "left")
        .join(latest, "company_id", "left")
        .join(per_name, F.col("a.name") == F.col("match_name"), "left")
    )
    return out.select(
        "company_id",
        F.col("a.name").alias("name"),
        F.col("a.company_size").alias("company_size"),
        F.col("a.country").alias("country"),
        F.coalesce("industries", empty).alias("industries"),
        F.coalesce("specialities", empty).alias("specialities"),
        "latest_employee_count",
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
    )


def company_industry_mix(current: DataFrame, companies: DataFrame, company_industries: DataFrame) -> DataFrame:
    """Current postings per company industry name. A posting matched by trimmed name to a
    company (lowest id per name) counts once under each of its distinct industries; unmatched
    postings and companies without industries count under NULL.

    Postings are counted by name first, so only counts meet the companies and their industries."""
    named = current.where(F.col("company_name").isNotNull())
    named = named.groupBy(F.trim("company_name").alias("match_name")).agg(F.count(F.lit(1)).alias("n"))
    per_company = (
        named.join(company_by_name(companies, ()), "match_name", "left")
        .groupBy("company_id")
        .agg(F.sum("n").alias("n"))
    )
    inds = company_industries.select("company_id", "industry").distinct()
    mixed = per_company.join(inds, "company_id", "left")
    return mixed.groupBy("industry").agg(F.sum("n").cast("bigint").alias("postings"))


def company_name_match_rate(postings: DataFrame, raw_companies: DataFrame) -> DataFrame:
    """Loaded postings whose company name matches the trimmed name of some company, those that
    do not, and those without a name: rows and distinct names of each outcome."""
    per_name = postings.groupBy("company_name").agg(F.count(F.lit(1)).alias("n"))
    names = (
        raw_companies.where(F.col("company_id").isNotNull() & F.col("name").isNotNull())
        .select(F.trim("name").alias("company_name"))
        .distinct()
        .withColumn("__m", F.lit(True))
    )
    tagged = per_name.join(names, "company_name", "left")
    outcome = (
        F.when(F.col("company_name").isNull(), "no_name")
        .when(F.col("__m"), "matched")
        .otherwise("unmatched")
    )
    return tagged.groupBy(outcome.alias("outcome")).agg(
        F.sum("n").cast("bigint").alias("postings"),
        F.count("company_name").alias("distinct_names"),
    )


def speciality_frequency(company_specialities: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` lower-cased non-empty speciality tokens held by the most companies, ranked."""
    tokens = company_specialities.select("company_id", F.lower("speciality").alias("speciality"))
    counts = (
        tokens.where(F.col("speciality") != "")
        .groupBy("speciality")
        .agg(F.count_distinct("company_id").alias("companies"))
    )
    order = [F.col("companies").desc(), F.col("speciality").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "speciality", "companies")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw relations.

LATEST_EMPLOYEE_COUNTS_SQL = with_loaded(
    """
SELECT company_id, employee_count, follower_count, make_timestamp(time_recorded * 1000000) AS recorded_at,
       snapshots
FROM (
  SELECT *, count(*) OVER (PARTITION BY company_id) AS snapshots,
         row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC,
                            employee_count DESC NULLS LAST, follower_count DESC NULLS LAST) AS rn
  FROM employee_counts
) WHERE rn = 1
""",
    "employee_counts",
)

COMPANY_GROWTH_SQL = with_loaded(
    """
SELECT company_id,
       arg_min(employee_count, (time_recorded, -employee_count)) AS first_count,
       arg_max(employee_count, (time_recorded, employee_count)) AS last_count,
       (max(time_recorded) - min(time_recorded)) / 86400.0 AS days,
       CASE WHEN arg_min(employee_count, (time_recorded, -employee_count)) <> 0 THEN
         (arg_max(employee_count, (time_recorded, employee_count))
          - arg_min(employee_count, (time_recorded, -employee_count)))
         / arg_min(employee_count, (time_recorded, -employee_count)) END AS growth
FROM employee_counts WHERE employee_count IS NOT NULL
GROUP BY company_id HAVING count(DISTINCT time_recorded) >= 2
""",
    "employee_counts",
)

COMPANY_INDUSTRY_MIX_SQL = with_current(
    """
, named AS (
  SELECT match_name, company_id FROM (
    SELECT trim(name, ' ') AS match_name, company_id,
           row_number() OVER (PARTITION BY trim(name, ' ') ORDER BY company_id) AS rn
    FROM raw_companies WHERE company_id IS NOT NULL AND name IS NOT NULL
  ) WHERE rn = 1
), inds AS (
  SELECT DISTINCT company_id, trim(industry, ' ') AS industry
  FROM raw_company_industries WHERE company_id IS NOT NULL AND industry IS NOT NULL
)
SELECT i.industry, CAST(count(*) AS BIGINT) AS postings
FROM current_postings c
LEFT JOIN named n ON c.company_name = n.match_name
LEFT JOIN inds i ON n.company_id = i.company_id
WHERE c.company_name IS NOT NULL
GROUP BY i.industry
"""
).replace(")\n, named AS", "),\nnamed AS")

COMPANY_NAME_MATCH_RATE_SQL = with_loaded(
    """
SELECT CASE WHEN company_name IS NULL THEN 'no_name'
            WHEN company_name IN (SELECT trim(name, ' ') FROM raw_companies
                                  WHERE company_id IS NOT NULL AND name IS NOT NULL) THEN 'matched'
            ELSE 'unmatched' END AS outcome,
       CAST(count(*) AS BIGINT) AS postings, CAST(count(DISTINCT company_name) AS BIGINT) AS distinct_names
FROM job_postings GROUP BY 1
""",
    "job_postings",
)

SPECIALITY_FREQUENCY_SQL = with_loaded(
    """
SELECT CAST(row_number() OVER (ORDER BY companies DESC, speciality) AS INTEGER) AS rank, speciality, companies
FROM (
  SELECT lower(speciality) AS speciality, CAST(count(DISTINCT company_id) AS BIGINT) AS companies
  FROM company_specialities WHERE speciality <> '' GROUP BY 1
) ORDER BY companies DESC, speciality LIMIT 50
""",
    "company_specialities",
)

COMPANY_PROFILE_SQL = with_loaded(
    """
, attrs AS (
  SELECT company_id, name, company_size, country FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY name NULLS LAST, description NULLS LAST) AS rn
    FROM companies
  ) WHERE rn = 1
), inds AS (
  SELECT company_id, list_sort(list(DISTINCT industry)) AS industries FROM company_industries GROUP BY 1
), specs AS (
  SELECT company_id, list_sort(list(DISTINCT speciality)) AS specialities
  FROM company_specialities WHERE speciality <> '' GROUP BY 1
), latest AS (
  SELECT company_id, employee_count FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY time_recorded DESC,
                                 employee_count DESC NULLS LAST, follower_count DESC NULLS LAST) AS rn
    FROM employee_counts
  ) WHERE rn = 1
), per_name AS (
  SELECT company_name AS match_name, count(DISTINCT job_id) AS postings
  FROM job_postings WHERE company_name IS NOT NULL GROUP BY 1
)
SELECT a.company_id, a.name, a.company_size, a.country,
       coalesce(i.industries, CAST([] AS VARCHAR[])) AS industries,
       coalesce(s.specialities, CAST([] AS VARCHAR[])) AS specialities,
       l.employee_count AS latest_employee_count,
       CAST(coalesce(p.postings, 0) AS BIGINT) AS postings
FROM attrs a
LEFT JOIN inds i USING (company_id)
LEFT JOIN specs s USING (company_id)
LEFT JOIN latest l USING (company_id)
LEFT JOIN per_name p ON a.name = p.match_name
""",
    "companies",
    "company_industries",
    "company_specialities",
    "employee_counts",
    "job_postings",
)
