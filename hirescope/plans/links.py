"""Links that the raw data lacks: from postings to companies, and from industry codes to names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import trim_spaces
from hirescope.operators.relational import top_rows_per_group
from hirescope.plans.loads import with_loaded
from hirescope.plans.postings import with_current

# Every character that Unicode counts as white space, as a character class.
WHITE_SPACE = r"[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def one_spaced(name: Column) -> Column:
    """``name`` with each run of white space as one space, and none at its ends."""
    return F.trim(F.regexp_replace(name, WHITE_SPACE + "+", " "))


def link_postings_to_companies(current: DataFrame, companies: DataFrame) -> DataFrame:
    """The company of each current posting, by name: (job_id, company_id, match, candidates).

    A name is first looked for as it is but for outer spaces (``exact``), then, if no company has it,
    in lower case and with white space evened out (``folded``). Of several companies of that name the
    smallest id is taken and their number given. Names without text match nothing.

    Names are matched once each, however many postings share one."""
    named = companies.where("company_id is not null").select("company_id", trim_spaces("name").alias("name"), F.lower(one_spaced(F.col("name"))).alias("folded")).where("folded != ''")

    def by(key: str) -> DataFrame:
        return named.groupBy(key).agg(F.min("company_id").alias(f"{key}_id"), F.countDistinct("company_id").alias(f"{key}_count"))

    posted = current.select("job_id", trim_spaces("company_name").alias("name"))
    names = posted.select("name").distinct().join(by("name"), "name", "left")
    names = names.withColumn("folded", F.when(F.col("name_id").isNull(), F.lower(one_spaced(F.col("name"))))).join(by("folded"), "folded", "left")
    found = names.select(
        "name", F.coalesce("name_id", "folded_id").alias("company_id"), F.coalesce("name_count", "folded_count").alias("candidates"),
        F.when(F.col("name_id").isNotNull(), "exact").otherwise("folded").alias("match"))
    return posted.join(found.where("company_id is not null"), "name", "left").select(
        "job_id", "company_id", F.coalesce("match", F.lit("none")).alias("match"), F.coalesce("candidates", F.lit(0)).alias("candidates"))


def industry_code_names(links: DataFrame, job_industries: DataFrame, company_industries: DataFrame) -> DataFrame:
    """A name for each numeric industry code: the one that most companies have which post under it.

    Each company has one vote for each of its names, in lower case, however many jobs it posts; ties go
    to the first name by code points. ``companies`` posted under the code and have a name, ``matching``
    of them this one; ``share`` compares with ``overall_share``, the name's share among all companies
    that post, so that a merely common name shows."""
    names = company_industries.select("company_id", F.lower("industry").alias("industry")).where(one_spaced(F.col("industry")) != "").distinct()
    posting = job_industries.join(links.where("company_id is not null"), "job_id").select("industry_id", "company_id").distinct()
    votes = posting.join(names, "company_id")
    companies = votes.groupBy("industry_id").agg(F.countDistinct("company_id").alias("companies"))
    counted = votes.groupBy("industry_id", "industry").agg(F.count("*").alias("matching"))
    best = top_rows_per_group(counted, "industry_id", [F.desc("matching"), F.asc("industry")], 1)
    overall = votes.select("company_id", "industry").distinct().groupBy("industry").agg(F.count("*").alias("having"))
    everyone = votes.agg(F.countDistinct("company_id").alias("everyone"))
    found = best.join(companies, "industry_id").join(overall, "industry").crossJoin(F.broadcast(everyone))
    return job_industries.select("industry_id").distinct().join(found, "industry_id", "left").select(
        "industry_id", "industry", F.coalesce("companies", F.lit(0)).alias("companies"), F.coalesce("matching", F.lit(0)).alias("matching"),
        (F.col("matching") / F.col("companies")).alias("share"), (F.col("having") / F.col("everyone")).alias("overall_share"))



def folded_sql(name: str) -> str:
    return f"lower(trim(regexp_replace({name}, '{WHITE_SPACE}+', ' ', 'g'), ' '))"


LINK_POSTINGS_TO_COMPANIES_SQL = with_current(
    f"""
, named AS (
  SELECT company_id, trim(name, ' ') AS name, {folded_sql('name')} AS folded
  FROM raw_companies WHERE company_id IS NOT NULL AND {folded_sql('name')} <> ''
), by_name AS (SELECT name, min(company_id) AS id, count(DISTINCT company_id) AS n FROM named GROUP BY name
), by_folded AS (SELECT folded, min(company_id) AS id, count(DISTINCT company_id) AS n FROM named GROUP BY folded)
SELECT job_id, coalesce(e.id, f.id) AS company_id,
       CASE WHEN e.id IS NOT NULL THEN 'exact' WHEN f.id IS NOT NULL THEN 'folded' ELSE 'none' END AS match,
       CAST(coalesce(e.n, f.n, 0) AS BIGINT) AS candidates
FROM current_postings p LEFT JOIN by_name e ON e.name = p.company_name
LEFT JOIN by_folded f ON e.id IS NULL AND f.folded = {folded_sql('p.company_name')}
""")

INDUSTRY_CODE_NAMES_SQL = with_loaded(
    f"""
, links AS ({LINK_POSTINGS_TO_COMPANIES_SQL})
, names AS (SELECT DISTINCT company_id, lower(industry) AS industry FROM company_industries WHERE {folded_sql('industry')} <> '')
, votes AS (
  SELECT DISTINCT industry_id, company_id, industry FROM job_industries JOIN links USING (job_id) JOIN names USING (company_id)
), counted AS (
  SELECT industry_id, industry, count(*) AS matching, row_number() OVER (PARTITION BY industry_id ORDER BY count(*) DESC, industry) AS place
  FROM votes GROUP BY industry_id, industry)
SELECT codes.industry_id, industry, coalesce(companies, 0) AS companies, coalesce(matching, 0) AS matching, matching / companies AS share,
       CASE WHEN industry IS NOT NULL THEN (SELECT count(DISTINCT company_id) FROM votes v WHERE v.industry = counted.industry)
         / (SELECT count(DISTINCT company_id) FROM votes) END AS overall_share
FROM (SELECT DISTINCT industry_id FROM job_industries) codes
LEFT JOIN (SELECT industry_id, count(DISTINCT company_id) AS companies FROM votes GROUP BY industry_id) USING (industry_id)
LEFT JOIN counted ON counted.industry_id = codes.industry_id AND place = 1
""",
    "job_industries", "company_industries")
