"""The five dashboard reports and the chart series derived from them.

Every report reads curated tables (or the loads over the raw relations) and returns an
uncollected DataFrame; the caller decides whether to show, chart or store it.

Plan notes, for data far larger than one machine:

* the posting ↔ industry join shuffles both sides on ``job_id`` with only the two columns each
  side needs; counting is combined map-side before the shuffle on ``(industry_id, title)``;
* the per-industry top-k uses a literal limit, so Spark inserts a partial ``WindowGroupLimit``
  before the window's shuffle: a hot industry ships at most ``n`` rows per task;
* the company-size report never builds the company × posting product the dashboard writes: it
  multiplies two counts, which gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.relational import (
    count_by,
    join_job_industries,
    require_not_null,
    sort_rows,
    top_rows_per_group,
    top_values_per_group,
)
from hirescope.plans.loads import with_loaded

TOP_N = 10


def top_titles_by_industry(
    postings: DataFrame, job_industries: DataFrame, n: int = TOP_N
) -> DataFrame:
    """The ``n`` most posted titles of each industry.

    Every posting row pairs with every bridge row of its job, so repeats on either side count
    again. Titles compare exactly; NULL is a title. Ties go to the smaller title, NULL last.
    """
    pairs = join_job_industries(
        postings.select("job_id", "title"), job_industries.select("job_id", "industry_id")
    )
    top = top_values_per_group(pairs, "industry_id", "title", n, alias="nb_offres")
    return top.select("industry_id", "title", "nb_offres")


def top_salaries_by_industry(
    postings: DataFrame, job_industries: DataFrame, n: int = TOP_N
) -> DataFrame:
    """The ``n`` posting–industry pairs with the highest raw ``max_salary`` per industry.

    Amounts are ranked as stored, whatever their pay period or currency, so an hourly and a
    yearly figure compete directly (that is what the dashboard shows). Ties go to the smaller
    title, NULL last; a title or posting may repeat.
    """
    paid = require_not_null(postings.select("job_id", "title", "max_salary"), "max_salary")
    pairs = join_job_industries(paid, job_industries.select("job_id", "industry_id"))
    order = [F.col("max_salary").desc(), F.col("title").asc_nulls_last()]
    return top_rows_per_group(pairs, "industry_id", order, n).select(
        "industry_id", "title", "max_salary"
    )


def postings_by_company_size(
    companies: DataFrame, postings: DataFrame, link: str = "cross"
) -> DataFrame:
    """Posting counts by company size.

    ``link="cross"`` reproduces the dashboard, which links every company to every posting: the
    count per size is (companies of that size) × (all postings). It is computed as a product of
    two aggregates, the one-row posting count being broadcast, instead of the pair enumeration.
    No postings gives no rows. ``link="name"`` gives the distribution the title promises: each
    posting takes the size of the company whose trimmed name equals its trimmed company name.
    """
    if link == "name":
        return postings_by_company_size_by_name(companies, postings)
    sizes = count_by(companies.select("company_size"), "company_size", "companies")
    total = postings.select("job_id").groupBy().agg(F.count(F.lit(1)).alias("postings"))
    total = total.where(F.col("postings") > 0)
    joined = sizes.crossJoin(F.broadcast(total))
    out = joined.select("company_size", (F.col("companies") * F.col("postings")).alias("nb_offres"))
    return sort_rows(out, [F.col("company_size").asc_nulls_last()])


def company_by_name(companies: DataFrame, columns: tuple[str, ...] = ("company_size",)) -> DataFrame:
    """One company per exact trimmed name: the one with the lowest company_id.

    Names are not unique, so this is the deterministic pick used wherever postings are linked
    to companies by name. Aggregated with ``min_by``, combined map-side.
    """
    named = companies.where(F.col("company_id").isNotNull() & F.col("name").isNotNull())
    picked = F.min_by(F.struct("company_id", *columns), F.col("company_id")).alias("c")
    return (
        named.groupBy(F.trim("name").alias("match_name"))
        .agg(picked)
        .select("match_name", *[F.col("c." + c).alias(c) for c in ("company_id", *columns)])
    )


def postings_by_company_size_by_name(companies: DataFrame, postings: DataFrame) -> DataFrame:
    """Postings per size of the company named on each posting (lowest id per trimmed name).

    Unmatched postings and those without a name count under a NULL size, so the counts sum to
    the posting count. Postings are counted by name before the join, so a hot name is one row there.
    """
    named = company_by_name(companies)
    per_name = postings.groupBy(F.trim("company_name").alias("match_name")).agg(F.count(F.lit(1)).alias("n"))
    out = per_name.join(named, "match_name", "left").groupBy("company_size").agg(F.sum("n").alias("nb_offres"))
    return sort_rows(out, [F.col("company_size").asc_nulls_last()])


def postings_by_industry(job_industries: DataFrame) -> DataFrame:
    """Bridge rows per industry code, largest first. Postings are not read, so orphan and
    repeated links count."""
    out = count_by(job_industries.select(F.col("industry_id").alias("industry")), "industry", "nb_offres")
    return sort_rows(out, [F.col("nb_offres").desc(), F.col("industry").asc_nulls_last()])


def postings_by_work_type(postings: DataFrame) -> DataFrame:
    """Postings per normalised ``work_type`` (not ``formatted_work_type``), largest first; NULL
    is its own group."""
    out = count_by(postings.select("work_type"), "work_type", "nb_offres")
    return sort_rows(out, [F.col("nb_offres").desc(), F.col("work_type").asc_nulls_last()])


def chart_series(report: DataFrame, x: str, y: str) -> DataFrame:
    """The bar-chart data of a report: ``y`` totalled per label ``x`` (labels may repeat across
    groups, as titles do across industries)."""
    return report.groupBy(x).agg(F.sum(y).alias("total")).select(x, "total")


def title_chart_series(top_titles: DataFrame) -> DataFrame:
    """Chart data of the top-titles report: total postings per title across industries."""
    return chart_series(top_titles, "title", "nb_offres")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw relations.


POSTINGS_BY_COMPANY_SIZE_BY_NAME_SQL = with_loaded(
    """
SELECT n.company_size, CAST(count(*) AS BIGINT) AS nb_offres
FROM job_postings jp LEFT JOIN (
  SELECT match_name, company_size FROM (
    SELECT trim(name, ' ') AS match_name, company_size,
           row_number() OVER (PARTITION BY trim(name, ' ') ORDER BY company_id) AS rn
    FROM companies WHERE name IS NOT NULL
  ) WHERE rn = 1
) n ON trim(jp.company_name, ' ') = n.match_name
GROUP BY n.company_size
ORDER BY n.company_size ASC NULLS LAST
""",
    "companies",
    "job_postings",
)
