"""Declared shapes of the job-market data: raw staging relations and curated tables.

Every schema here is declared, never inferred. Raw relations mirror the input files as the loads
receive them (CSV fields typed by position, JSON fields pulled out by name). Curated tables carry
the rules the loads must respect: NOT NULL columns, maximum text lengths, primary keys and the
parent links of child tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
BOOLEAN = T.BooleanType()
TIMESTAMP = T.TimestampNTZType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None  # (parent table, key column)
    fmt: str = "csv"  # format of the input file the table is loaded from
    raw_fields: tuple[Column, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def raw_struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.raw_fields])

    @property
    def raw_table(self) -> str:
        return "raw_" + self.name

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


def _c(name, dtype, not_null=False, max_length=None):
    return Column(name, dtype, not_null, max_length)


# The 27 posting columns in file order; epochs stay numbers in the raw relation.
_POSTING_COLUMNS = (
    ("job_id", LONG, True, None),
    ("company_name", STRING, False, 255),
    ("title", STRING, False, 255),
    ("description", STRING, False, None),
    ("max_salary", DOUBLE, False, None),
    ("med_salary", DOUBLE, False, None),
    ("min_salary", DOUBLE, False, None),
    ("pay_period", STRING, False, 50),
    ("formatted_work_type", STRING, False, 50),
    ("location", STRING, False, 255),
    ("applies", LONG, False, None),
    ("original_listed_time", "epoch", False, None),
    ("remote_allowed", BOOLEAN, False, None),
    ("views", LONG, False, None),
    ("job_posting_url", STRING, False, 1000),
    ("application_url", STRING, False, 1000),
    ("application_type", STRING, False, 100),
    ("expiry", "epoch", False, None),
    ("closed_time", "epoch", False, None),
    ("formatted_experience_level", STRING, False, 100),
    ("skills_desc", STRING, False, None),
    ("listed_time", "epoch", False, None),
    ("posting_domain", STRING, False, 255),
    ("sponsored", BOOLEAN, False, None),
    ("work_type", STRING, False, 100),
    ("currency", STRING, False, 10),
    ("compensation_type", STRING, False, 100),
)

EPOCH_COLUMNS = ("original_listed_time", "expiry", "closed_time", "listed_time")

JOB_POSTINGS = TableSpec(
    "job_postings",
    tuple(_c(n, TIMESTAMP if t == "epoch" else t, nn, ml) for n, t, nn, ml in _POSTING_COLUMNS),
    primary_key=("job_id",),
    fmt="csv",
    raw_fields=tuple(_c(n, LONG if t == "epoch" else t) for n, t, _, _ in _POSTING_COLUMNS),
)

BENEFITS = TableSpec(
    "benefits",
    (_c("job_id", LONG, True), _c("inferred", BOOLEAN), _c("type", STRING, False, 100)),
    parent=("job_postings", "job_id"),
    fmt="csv",
    raw_fields=(_c("job_id", LONG), _c("inferred", BOOLEAN), _c("type", STRING)),
)

_COMPANY_COLUMNS = (
    _c("company_id", LONG, True),
    _c("name", STRING, False, 255),
    _c("description", STRING),
    _c("company_size", LONG),
    _c("state", STRING, False, 100),
    _c("country", STRING, False, 100),
    _c("city", STRING, False, 100),
    _c("zip_code", STRING, False, 20),
    _c("address", STRING, False, 500),
    _c("url", STRING, False, 1000),
)

COMPANIES = TableSpec(
    "companies",
    _COMPANY_COLUMNS,
    primary_key=("company_id",),
    fmt="json",
    raw_fields=tuple(_c(c.name, c.dtype) for c in _COMPANY_COLUMNS),
)

EMPLOYEE_COUNTS = TableSpec(
    "employee_counts",
    (
        _c("company_id", LONG, True),
        _c("employee_count", LONG),
        _c("follower_count", LONG),
        _c("time_recorded", LONG),
    ),
    parent=("companies", "company_id"),
    fmt="csv",
    raw_fields=(
        _c("company_id", LONG),
        _c("employee_count", LONG),
        _c("follower_count", LONG),
        _c("time_recorded", LONG),
    ),
)

JOB_SKILLS = TableSpec(
    "job_skills",
    (_c("job_id", LONG, True), _c("skill_abr", STRING, True, 100)),
    primary_key=("job_id", "skill_abr"),
    parent=("job_postings", "job_id"),
    fmt="csv",
    raw_fields=(_c("job_id", LONG), _c("skill_abr", STRING)),
)

JOB_INDUSTRIES = TableSpec(
    "job_industries",
    (_c("job_id", LONG, True), _c("industry_id", LONG, True)),
    primary_key=("job_id", "industry_id"),
    parent=("job_postings", "job_id"),
    fmt="json",
    raw_fields=(_c("job_id", LONG), _c("industry_id", STRING)),
)

COMPANY_SPECIALITIES = TableSpec(
    "company_specialities",
    (_c("company_id", LONG, True), _c("speciality", STRING, True, 255)),
    primary_key=("company_id", "speciality"),
    parent=("companies", "company_id"),
    fmt="json",
    raw_fields=(_c("company_id", LONG), _c("speciality", STRING)),
)

COMPANY_INDUSTRIES = TableSpec(
    "company_industries",
    (_c("company_id", LONG, True), _c("industry", STRING, True, 255)),
    primary_key=("company_id", "industry"),
    parent=("companies", "company_id"),
    fmt="json",
    raw_fields=(_c("company_id", LONG), _c("industry", STRING)),
)

# Parents first, so that children can be filtered against freshly loaded parents.
TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        JOB_POSTINGS,
        COMPANIES,
        JOB_INDUSTRIES,
        BENEFITS,
        JOB_SKILLS,
        EMPLOYEE_COUNTS,
        COMPANY_INDUSTRIES,
        COMPANY_SPECIALITIES,
    )
}

RAW_TABLES = tuple(t.raw_table for t in TABLES.values())
