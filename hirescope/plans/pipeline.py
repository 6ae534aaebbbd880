"""The end-to-end jobs: full refresh of the curated tables, the dashboard run, and a refresh
that keeps every rejected raw row aside with its reason.

A refresh writes each curated table as a new version folder, parents first, so that the child
loads are filtered against the parents just written (read back from storage, which also cuts
the lineage). Only when every version is written and passes the declared NOT NULL and length
rules are the catalog entries switched to the new folders. A failed check raises before
anything is published, leaving the stored tables as they were; rerunning the job on the same
input publishes identical tables, so a run stopped halfway is repaired by running it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import trim_spaces
from hirescope.operators.relational import drop_with_parent
from hirescope.plans import loads, reports
from hirescope.plans.audits import check_columns
from hirescope.plans.loads import SPECIALITY_TOKEN_LIMIT
from hirescope.plans.releases import StoredTable, database_tables, publish_tables
from hirescope.plans.tables import new_version_path, publish, replace_table, write_version
from hirescope.schemas import TABLES

PARENTS = ("job_postings", "companies")
REPORTS = (
    "top_titles_by_industry",
    "top_salaries_by_industry",
    "postings_by_company_size",
    "postings_by_industry",
    "postings_by_work_type",
)


class RefreshFailed(RuntimeError):
    """A curated table broke a declared rule; nothing was published."""


def _stage_curated(spark: SparkSession, raw: dict[str, DataFrame], database: str, run_id: str, keep_flags: bool):
    """Write all eight curated tables as unpublished versions, parents first; return paths."""
    paths: dict[str, str] = {}

    def stage(name: str, df: DataFrame) -> DataFrame:
        paths[name] = new_version_path(spark, database, name, run_id)
        write_version(df, paths[name])
        return spark.read.schema(TABLES[name].struct).parquet(paths[name])

    postings = stage("job_postings", loads.load_job_postings(raw["job_postings"], keep_flags))
    companies = stage("companies", loads.load_companies(raw["companies"]))
    stage("job_industries", loads.load_job_industries(raw["job_industries"]))
    stage("benefits", loads.load_benefits(raw["benefits"], postings.select("job_id")))
    stage("job_skills", loads.load_job_skills(raw["job_skills"], postings.select("job_id")))
    stage("employee_counts", loads.load_employee_counts(raw["employee_counts"], companies.select("company_id")))
    stage("company_industries", loads.load_company_industries(raw["company_industries"]))
    stage("company_specialities", loads.load_company_specialities(raw["company_specialities"]))
    return paths


def _check_and_publish(spark: SparkSession, database: str, paths: dict[str, str]) -> DataFrame:
    staged = {n: spark.read.schema(TABLES[n].struct).parquet(p) for n, p in paths.items()}
    broken = check_columns(staged).where(F.col("violations") > 0).collect()
    if broken:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in broken)
        raise RefreshFailed(f"declared rules broken, nothing published: {detail}")
    publish_tables(spark, database, {n: StoredTable(TABLES[n].struct, (p,)) for n, p in paths.items()})
    counts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n, p in paths.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_all(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    database: str,
    run_id: str | None = None,
    keep_flags: bool = False,
) -> DataFrame:
    """Load, check and publish the eight curated tables of ``database`` from the raw relations;
    returns (table_name, rows). Raises :class:`RefreshFailed` and publishes nothing when a
    NOT NULL or length rule is broken."""
    run = run_id or uuid.uuid4().hex
    paths = _stage_curated(spark, raw, database, run, keep_flags)
    return _check_and_publish(spark, database, paths)


def curated(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The published curated tables of ``database``, all of one refresh."""
    return database_tables(spark, database)


def dashboard_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dashboard reports over curated tables."""
    p, ji, c = tables["job_postings"], tables["job_industries"], tables["companies"]
    return {
        "top_titles_by_industry": reports.top_titles_by_industry(p, ji),
        "top_salaries_by_industry": reports.top_salaries_by_industry(p, ji),
        "postings_by_company_size": reports.postings_by_company_size(c, p, link="cross"),
        "postings_by_industry": reports.postings_by_industry(ji),
        "postings_by_work_type": reports.postings_by_work_type(p),
    }


def refresh_reports(spark: SparkSession, database: str, run_id: str | None = None) -> DataFrame:
    """Compute the five reports from the published curated tables and store each as a table
    named after it, replacing the previous one; returns (report, rows)."""
    run = run_id or uuid.uuid4().hex
    rows = []
    for name, df in dashboard_reports(curated(spark, database)).items():
        path = replace_table(spark, database, name, df, run)
        rows.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------------------------------------
# quarantine

REQUIRED = {
    "job_postings": ("job_id",),
    "companies": ("company_id",),
    "job_industries": ("job_id", "industry_id"),
    "benefits": ("job_id",),
    "job_skills": ("job_id", "skill_abr"),
    "employee_counts": ("company_id",),
    "company_industries": ("company_id", "industry"),
    "company_specialities": ("company_id", "speciality"),
}

QUARANTINE_TABLE = "quarantine"


def rejected_rows(raw: dict[str, DataFrame], parents: dict[str, DataFrame]) -> DataFrame:
    """Every raw row a load drops, as (source, reason, record): ``null_key`` when a required
    field is NULL, ``orphan`` when a child has no loaded parent, ``too_long`` for each
    speciality token over the length limit. ``record`` is the raw row (or token) as JSON."""
    frames = []
    for name, df in raw.items():
        req = REQUIRED[name]
        missing = F.lit(False)
        for c in req:
            missing = missing | F.col(c).isNull()
        record = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        frames.append(
            df.where(missing).select(
                F.lit(name).alias("source"), F.lit("null_key").alias("reason"), record.alias("record")
            )
        )
        spec = TABLES[name]
        if name in ("benefits", "job_skills", "employee_counts"):
            parent, key = spec.parent
            complete = df.where(~missing)
            orphans = drop_with_parent(complete, parents[parent].select(key), key)
            frames.append(
                orphans.select(
                    F.lit(name).alias("source"),
                    F.lit("orphan").alias("reason"),
                    F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("record"),
                )
            )
        if name == "company_specialities":
            tokens = df.where(~missing).select(
                "company_id", F.explode(F.split("speciality", ",", -1)).alias("token")
            )
            long = tokens.where(F.length(trim_spaces("token")) > SPECIALITY_TOKEN_LIMIT)
            frames.append(
                long.select(
                    F.lit(name).alias("source"),
                    F.lit("too_long").alias("reason"),
                    F.to_json(F.struct("company_id", trim_spaces("token").alias("speciality"))).alias("record"),
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def refresh_with_quarantine(
    spark: SparkSession, raw: dict[str, DataFrame], database: str, run_id: str | None = None
) -> DataFrame:
    """:func:`refresh_all`, plus a ``quarantine`` table holding every rejected raw row with its
    source and reason; returns (source, reason, rows) of the quarantine."""
    run = run_id or uuid.uuid4().hex
    paths = _stage_curated(spark, raw, database, run, False)
    parents = {n: spark.read.parquet(paths[n]) for n in PARENTS}
    qpath = new_version_path(spark, database, QUARANTINE_TABLE, run)
    write_version(rejected_rows(raw, parents), qpath)
    _check_and_publish(spark, database, paths)
    publish(spark, database, QUARANTINE_TABLE, qpath)
    return spark.read.parquet(qpath).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows"))
