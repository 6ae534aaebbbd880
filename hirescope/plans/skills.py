"""Analyses of the skills and benefits attached to postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.relational import keep_with_parent, require_not_null
from hirescope.plans.loads import with_loaded

SKILL_SPELLING_VARIANTS_SQL = """
WITH per_job AS (
  SELECT upper(replace(skill_abr, ' ', '')) AS code, job_id, count(DISTINCT skill_abr) AS raw,
         count(DISTINCT trim(skill_abr, ' ')) AS loaded
  FROM raw_job_skills
  WHERE skill_abr IS NOT NULL AND job_id IN (SELECT job_id FROM raw_job_postings)
  GROUP BY 1, 2)
SELECT code AS skill_abr, count(*) AS postings, count(*) FILTER (WHERE raw > 1) AS varied_postings,
       CAST(sum(raw) AS BIGINT) AS raw_pairs, CAST(sum(loaded) AS BIGINT) AS loaded_pairs
FROM per_job GROUP BY 1
"""


def skill_codes(job_skills: DataFrame) -> DataFrame:
    """Distinct (job_id, upper-cased trimmed code) of the loaded skills."""
    return job_skills.select("job_id", F.upper(F.trim("skill_abr")).alias("skill")).distinct()


def skill_cooccurrence(job_skills: DataFrame) -> DataFrame:
    """Jobs requesting each unordered pair of distinct skill codes, with the pair's Jaccard
    index over the jobs of either code.

    A job's codes are collected as a set (bounded by the code vocabulary, merged map-side) and
    its pairs are generated by array functions inside the task; only (pair, count) rows are
    shuffled.
    """
    codes = skill_codes(job_skills)
    per_job = codes.groupBy("job_id").agg(F.array_sort(F.collect_set("skill")).alias("s"))
    n = F.size("s")
    pairs = per_job.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), n - 1),
                    lambda i: F.transform(
                        F.slice("s", i + 2, n),
                        lambda b: F.struct(F.element_at("s", i + 1).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p")
    ).where(n >= 2)
    counts = pairs.groupBy(F.col("p.a").alias("skill_a"), F.col("p.b").alias("skill_b")).agg(
        F.count(F.lit(1)).alias("postings")
    )
    jobs = codes.groupBy("skill").agg(F.count(F.lit(1)).alias("jobs"))
    ja = jobs.select(F.col("skill").alias("skill_a"), F.col("jobs").alias("ja"))
    jb = jobs.select(F.col("skill").alias("skill_b"), F.col("jobs").alias("jb"))
    out = counts.join(ja, "skill_a").join(jb, "skill_b")
    return out.select(
        "skill_a",
        "skill_b",
        "postings",
        (F.col("postings") / (F.col("ja") + F.col("jb") - F.col("postings"))).alias("jaccard"),
    )


def skills_per_posting(raw_postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    """How many distinct jobs request exactly n distinct skill codes (0 included)."""
    jobs = raw_postings.where(F.col("job_id").isNotNull()).select("job_id").distinct()
    per_job = skill_codes(job_skills).groupBy("job_id").agg(F.count(F.lit(1)).alias("n_skills"))
    joined = jobs.join(per_job, "job_id", "left")
    return joined.groupBy(F.coalesce("n_skills", F.lit(0)).cast("bigint").alias("n_skills")).agg(
        F.count(F.lit(1)).alias("postings")
    )


def skill_spelling_variants(raw_job_skills: DataFrame, raw_postings: DataFrame) -> DataFrame:
    """How much spellings that differ only by case or spaces inflate the count of each skill code.

    A code is the raw text in upper case without spaces. Per code: the jobs with it, those that have
    it in several raw spellings, and the distinct pairs of job and spelling, raw and as loaded
    (trimmed). A job's spellings are counted before the codes, so a common code is spread over its
    jobs."""
    kept = keep_with_parent(require_not_null(raw_job_skills, ["job_id", "skill_abr"]), raw_postings, "job_id")
    code = F.upper(F.replace("skill_abr", F.lit(" "), F.lit("")))
    spellings = kept.select("job_id", code.alias("code"), "skill_abr").distinct()
    per_job = spellings.groupBy("code", "job_id").agg(
        F.count(F.lit(1)).alias("raw"), F.size(F.collect_set(F.trim("skill_abr"))).alias("loaded")
    )
    return per_job.groupBy(F.col("code").alias("skill_abr")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("raw") > 1).alias("varied_postings"),
        F.sum("raw").alias("raw_pairs"),
        F.sum("loaded").alias("loaded_pairs"),
    )


def benefits_coverage(benefits: DataFrame, raw_postings: DataFrame) -> DataFrame:
    """Per lower-cased benefit type: distinct jobs offering it, those where it was inferred,
    and the share of all distinct posted jobs."""
    typed = benefits.where(F.col("type").isNotNull()).select(
        "job_id", F.lower("type").alias("benefit_type"), "inferred"
    )
    per_job = typed.groupBy("benefit_type", "job_id").agg(
        F.max(F.coalesce("inferred", F.lit(False))).alias("inferred")
    )
    agg = per_job.groupBy("benefit_type").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if("inferred").alias("inferred_postings")
    )
    total = raw_postings.where(F.col("job_id").isNotNull()).agg(
        F.count_distinct("job_id").alias("__jobs")
    )
    return agg.crossJoin(F.broadcast(total)).select(
        "benefit_type", "postings", "inferred_postings", (F.col("postings") / F.col("__jobs")).alias("share")
    )



# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw relations.

SKILL_COOCCURRENCE_SQL = with_loaded(
    """
, codes AS (SELECT DISTINCT job_id, upper(trim(skill_abr, ' ')) AS skill FROM job_skills),
jobs AS (SELECT skill, count(*) AS n FROM codes GROUP BY skill),
pairs AS (
  SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
  FROM codes a JOIN codes b ON a.job_id = b.job_id AND a.skill < b.skill GROUP BY 1, 2
)
SELECT p.skill_a, p.skill_b, CAST(p.postings AS BIGINT) AS postings,
       p.postings / (ja.n + jb.n - p.postings) AS jaccard
FROM pairs p JOIN jobs ja ON ja.skill = p.skill_a JOIN jobs jb ON jb.skill = p.skill_b
""",
    "job_skills",
).replace(")\n, codes AS", "),\ncodes AS")

SKILLS_PER_POSTING_SQL = with_loaded(
    """
, jobs AS (SELECT DISTINCT job_id FROM raw_job_postings WHERE job_id IS NOT NULL),
per_job AS (SELECT job_id, count(DISTINCT upper(trim(skill_abr, ' '))) AS n FROM job_skills GROUP BY job_id)
SELECT CAST(coalesce(p.n, 0) AS BIGINT) AS n_skills, CAST(count(*) AS BIGINT) AS postings
FROM jobs j LEFT JOIN per_job p USING (job_id) GROUP BY 1
""",
    "job_skills",
).replace(")\n, jobs AS", "),\njobs AS")

BENEFITS_COVERAGE_SQL = with_loaded(
    """
SELECT lower(type) AS benefit_type, CAST(count(DISTINCT job_id) AS BIGINT) AS postings,
       CAST(count(DISTINCT job_id) FILTER (WHERE inferred) AS BIGINT) AS inferred_postings,
       count(DISTINCT job_id) / (SELECT count(DISTINCT job_id) FROM raw_job_postings WHERE job_id IS NOT NULL) AS share
FROM benefits WHERE type IS NOT NULL GROUP BY 1
""",
    "benefits",
)
