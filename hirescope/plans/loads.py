"""Loads: raw staging relations → curated tables.

Each load is a narrow projection and filter of its raw relation, fused into one whole-stage
codegen span with the scan. The three child loads that must find a parent (benefits, job skills,
employee counts) add a left-semi join on the parent key: the parent side is reduced to its key
column and, when small, AQE turns the join into a broadcast; when large it stays a sort-merge
semi-join and never multiplies child rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import (
    null_unless_matches,
    null_unless_prefix,
    title_case,
    trim_spaces,
)
from hirescope.functions.time import epoch_to_timestamp
from hirescope.operators.relational import keep_with_parent, require_not_null, split_to_rows
from hirescope.schemas import (
    COMPANIES,
    COMPANY_INDUSTRIES,
    COMPANY_SPECIALITIES,
    EMPLOYEE_COUNTS,
    EPOCH_COLUMNS,
    JOB_INDUSTRIES,
    JOB_POSTINGS,
)

# Longest speciality token the load keeps (the column itself allows 255 characters).
SPECIALITY_TOKEN_LIMIT = 100

# How each posting column is cleaned.
POSTING_TRIMMED = ("company_name", "title", "description", "location", "skills_desc", "posting_domain")
POSTING_TITLE_CASED = ("pay_period", "formatted_work_type", "formatted_experience_level", "work_type")
POSTING_LOWER_CASED = ("application_type", "compensation_type")
POSTING_UPPER_CASED = ("currency",)
POSTING_URLS = ("job_posting_url", "application_url")
POSTING_FLAGS = ("remote_allowed", "sponsored")


def industry_code(c) -> F.Column:
    """Industry code text → whole number; padding spaces are ignored, other text fails."""
    return trim_spaces(c).cast("bigint")


def posting_column(name: str, keep_flags: bool = False):
    """The cleaning expression of one curated posting column over the raw relation."""
    c = F.col(name)
    if name in POSTING_TRIMMED:
        e = trim_spaces(c)
    elif name in POSTING_TITLE_CASED:
        e = title_case(trim_spaces(c))
    elif name in POSTING_LOWER_CASED:
        e = F.lower(trim_spaces(c))
    elif name in POSTING_UPPER_CASED:
        e = F.upper(trim_spaces(c))
    elif name in EPOCH_COLUMNS:
        e = epoch_to_timestamp(c)
    elif name in POSTING_URLS:
        e = null_unless_prefix(c, "http")
    elif name in POSTING_FLAGS and not keep_flags:
        e = F.lit(None).cast("boolean")
    else:
        e = c
    return e.alias(name)


def load_job_postings(raw: DataFrame, keep_flags: bool = False) -> DataFrame:
    """Curated postings: rows with a job_id, text trimmed and case-normalised, epochs converted
    to UTC timestamps (unit read from magnitude), URLs kept only when they start with 'http' in
    any case. The remote and sponsored flags are declared but not loaded unless ``keep_flags``.
    Repeated rows are kept."""
    return require_not_null(raw, "job_id").select(
        *[posting_column(n, keep_flags) for n in JOB_POSTINGS.names]
    )


def load_companies(raw: DataFrame) -> DataFrame:
    """Curated companies: rows with a company_id, text trimmed, postal code kept only when the
    trimmed value is 3-10 ASCII letters, digits, spaces or hyphens."""
    trimmed = {"name", "description", "state", "country", "city", "address", "url"}
    cols = []
    for n in COMPANIES.names:
        if n in trimmed:
            cols.append(trim_spaces(n).alias(n))
        elif n == "zip_code":
            cols.append(null_unless_matches(n).alias(n))
        else:
            cols.append(F.col(n))
    return require_not_null(raw, "company_id").select(*cols)


def load_company_industries(raw: DataFrame) -> DataFrame:
    """Curated company industries: both fields present, industry trimmed, case kept."""
    return require_not_null(raw, ["company_id", "industry"]).select(
        "company_id", trim_spaces("industry").alias("industry")
    )


def load_company_specialities(raw: DataFrame, limit: int = SPECIALITY_TOKEN_LIMIT) -> DataFrame:
    """Curated specialities: each comma-separated list split into one row per trimmed token,
    empty tokens included, tokens longer than ``limit`` characters dropped."""
    tokens = split_to_rows(
        require_not_null(raw, ["company_id", "speciality"]).select(*COMPANY_SPECIALITIES.names),
        "speciality",
        ",",
    )
    return tokens.where(F.length("speciality") <= limit).select(*COMPANY_SPECIALITIES.names)


def load_job_industries(raw: DataFrame) -> DataFrame:
    """Curated job industries: both fields present, the industry code text read as a number.
    Orphans (jobs without a posting) are kept."""
    return require_not_null(raw, ["job_id", "industry_id"]).select(
        "job_id", industry_code("industry_id").alias("industry_id")
    )


def clean_benefits(raw: DataFrame) -> DataFrame:
    return require_not_null(raw, "job_id").select("job_id", "inferred", trim_spaces("type").alias("type"))


def clean_employee_counts(raw: DataFrame) -> DataFrame:
    return require_not_null(raw, "company_id").select(*EMPLOYEE_COUNTS.names)


def clean_job_skills(raw: DataFrame) -> DataFrame:
    return require_not_null(raw, ["job_id", "skill_abr"]).select("job_id", trim_spaces("skill_abr").alias("skill_abr"))


# The tables whose rows are stored only with their parent, and how their rows are cleaned.
CLEAN_CHILDREN = {"benefits": clean_benefits, "job_skills": clean_job_skills, "employee_counts": clean_employee_counts}


def load_benefits(raw: DataFrame, postings: DataFrame) -> DataFrame:
    """Curated benefits: rows whose job_id is among ``postings``; type trimmed."""
    return keep_with_parent(clean_benefits(raw), postings, "job_id")


def load_employee_counts(raw: DataFrame, companies: DataFrame) -> DataFrame:
    """Curated employee counts: snapshots whose company_id is among ``companies``; values and
    the epoch of ``time_recorded`` unchanged."""
    return keep_with_parent(clean_employee_counts(raw), companies, "company_id")


def load_job_skills(raw: DataFrame, postings: DataFrame) -> DataFrame:
    """Curated job skills: both fields present and the job among ``postings``; code trimmed,
    case kept."""
    return keep_with_parent(clean_job_skills(raw), postings, "job_id")


def posting_keys(raw_postings: DataFrame) -> DataFrame:
    """The job ids the child loads check against; the postings load keeps exactly the non-NULL
    ones, so the semi-joins can read the raw relation's key column without cleaning text."""
    return raw_postings.select("job_id").where(F.col("job_id").isNotNull())


def company_keys(raw_companies: DataFrame) -> DataFrame:
    """The company ids of the companies load."""
    return raw_companies.select("company_id").where(F.col("company_id").isNotNull())


def load_all(raw: dict[str, DataFrame], keep_flags: bool = False) -> dict[str, DataFrame]:
    """All eight curated tables from the raw relations, keyed by table name, parents first."""
    postings = load_job_postings(raw["job_postings"], keep_flags)
    companies = load_companies(raw["companies"])
    return {
        "job_postings": postings,
        "companies": companies,
        "job_industries": load_job_industries(raw["job_industries"]),
        "benefits": load_benefits(raw["benefits"], posting_keys(raw["job_postings"])),
        "job_skills": load_job_skills(raw["job_skills"], posting_keys(raw["job_postings"])),
        "employee_counts": load_employee_counts(
            raw["employee_counts"], company_keys(raw["companies"])
        ),
        "company_industries": load_company_industries(raw["company_industries"]),
        "company_specialities": load_company_specialities(raw["company_specialities"]),
    }



# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of each load, over the raw relations registered under their
# own names. Tests compare the loads with these statements.


def _duck_title_case(c: str) -> str:
    trimmed = f"trim({c}, ' ')"
    return (
        f"array_to_string(list_transform(regexp_extract_all({trimmed}, '[^ _/-]+|[ _/-]'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '')"
    )


def _duck_epoch(c: str) -> str:
    return (
        f"make_timestamp(CASE WHEN abs({c}) < 100000000000 THEN {c} * 1000000 "
        f"WHEN abs({c}) < 100000000000000 THEN {c} * 1000 ELSE {c} END)"
    )


def _duck_posting_column(name: str, keep_flags: bool) -> str:
    if name in POSTING_TRIMMED:
        e = f"trim({name}, ' ')"
    elif name in POSTING_TITLE_CASED:
        e = _duck_title_case(name)
    elif name in POSTING_LOWER_CASED:
        e = f"lower(trim({name}, ' '))"
    elif name in POSTING_UPPER_CASED:
        e = f"upper(trim({name}, ' '))"
    elif name in EPOCH_COLUMNS:
        e = _duck_epoch(name)
    elif name in POSTING_URLS:
        e = f"CASE WHEN {name} ILIKE 'http%' THEN {name} END"
    elif name in POSTING_FLAGS and not keep_flags:
        e = "CAST(NULL AS BOOLEAN)"
    else:
        e = name
    return f"{e} AS {name}"


def _duck_postings(keep_flags: bool) -> str:
    cols = ",\n  ".join(_duck_posting_column(n, keep_flags) for n in JOB_POSTINGS.names)
    return f"SELECT\n  {cols}\nFROM raw_job_postings WHERE job_id IS NOT NULL"


LOAD_JOB_POSTINGS_SQL = _duck_postings(False)

LOAD_JOB_POSTINGS_WITH_FLAGS_SQL = _duck_postings(True)

LOAD_COMPANIES_SQL = """
SELECT company_id, trim(name, ' ') AS name, trim(description, ' ') AS description, company_size,
  trim(state, ' ') AS state, trim(country, ' ') AS country, trim(city, ' ') AS city,
  CASE WHEN regexp_full_match(trim(zip_code, ' '), '[0-9A-Za-z -]{3,10}')
       THEN trim(zip_code, ' ') END AS zip_code,
  trim(address, ' ') AS address, trim(url, ' ') AS url
FROM raw_companies WHERE company_id IS NOT NULL
"""

LOAD_COMPANY_INDUSTRIES_SQL = """
SELECT company_id, trim(industry, ' ') AS industry
FROM raw_company_industries WHERE company_id IS NOT NULL AND industry IS NOT NULL
"""

LOAD_COMPANY_SPECIALITIES_SQL = """
SELECT company_id, speciality FROM (
  SELECT company_id, trim(unnest(string_split(speciality, ',')), ' ') AS speciality
  FROM raw_company_specialities WHERE company_id IS NOT NULL AND speciality IS NOT NULL
) WHERE length(speciality) <= 100
"""

LOAD_JOB_INDUSTRIES_SQL = """
SELECT job_id, CAST(trim(industry_id, ' ') AS BIGINT) AS industry_id
FROM raw_job_industries WHERE job_id IS NOT NULL AND industry_id IS NOT NULL
"""

LOAD_BENEFITS_SQL = """
SELECT job_id, inferred, trim(type, ' ') AS type
FROM raw_benefits
WHERE job_id IS NOT NULL AND job_id IN (SELECT job_id FROM raw_job_postings)
"""

LOAD_EMPLOYEE_COUNTS_SQL = """
SELECT company_id, employee_count, follower_count, time_recorded
FROM raw_employee_counts
WHERE company_id IS NOT NULL AND company_id IN (SELECT company_id FROM raw_companies)
"""

LOAD_JOB_SKILLS_SQL = """
SELECT job_id, trim(skill_abr, ' ') AS skill_abr
FROM raw_job_skills
WHERE job_id IS NOT NULL AND skill_abr IS NOT NULL
  AND job_id IN (SELECT job_id FROM raw_job_postings)
"""

# The curated tables as named DuckDB subqueries, for reference SQL of later queries.
LOADED_TABLES_SQL = {
    "job_postings": LOAD_JOB_POSTINGS_SQL,
    "companies": LOAD_COMPANIES_SQL,
    "job_industries": LOAD_JOB_INDUSTRIES_SQL,
    "benefits": LOAD_BENEFITS_SQL,
    "job_skills": LOAD_JOB_SKILLS_SQL,
    "employee_counts": LOAD_EMPLOYEE_COUNTS_SQL,
    "company_industries": LOAD_COMPANY_INDUSTRIES_SQL,
    "company_specialities": LOAD_COMPANY_SPECIALITIES_SQL,
}


def with_loaded(sql: str, *tables: str) -> str:
    """Prefix ``sql`` with CTEs naming the listed curated tables after their load SQL."""
    ctes = ",\n".join(f"{t} AS (\n{LOADED_TABLES_SQL[t].strip()}\n)" for t in tables)
    return f"WITH {ctes}\n{sql.strip()}"
