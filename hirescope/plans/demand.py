"""What employers look for, and for how long: wide posting rows, monthly demand, hiring beside
headcount, and campaigns of overlapping postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import state_code
from hirescope.functions.time import epoch_to_timestamp, seconds_between
from hirescope.plans.links import LINK_POSTINGS_TO_COMPANIES_SQL, folded_sql, one_spaced
from hirescope.plans.loads import with_loaded
from hirescope.plans.postings import DEDUPE_JOB_POSTINGS_SQL, annual_factor


def month_of(time: Column) -> Column:
    """The first day of the month."""
    return F.trunc(time.cast("date"), "month")


def posting_profile(
    current: DataFrame, links: DataFrame, companies: DataFrame, job_industries: DataFrame, job_skills: DataFrame, benefits: DataFrame
) -> DataFrame:
    """One wide row for each current posting: attributes, yearly pay, company, and sorted lists of its
    industries, skills and benefits (empty if it has none)."""

    def listed(rows: DataFrame, value: Column, name: str) -> DataFrame:
        kept = rows.select("job_id", value.alias("value")).where(F.col("value").isNotNull() & (F.col("value").cast("string") != ""))
        return kept.groupBy("job_id").agg(F.array_sort(F.collect_set("value")).alias(name))

    sizes = companies.groupBy("company_id").agg(F.max("company_size").alias("company_size"))
    pay = F.when(F.col("currency") == "USD", F.coalesce("max_salary", "med_salary") * annual_factor(F.col("pay_period")))
    wide = current.join(links.select("job_id", "company_id"), "job_id", "left").join(sizes, "company_id", "left")
    lists = {
        "industries": (job_industries, F.col("industry_id")), "skills": (job_skills, F.upper("skill_abr")), "benefits": (benefits, F.lower("type"))}
    for name, (rows, value) in lists.items():
        wide = wide.join(listed(rows, value, name), "job_id", "left")
    return wide.select(
        "job_id", "title", "company_name", "work_type", F.col("formatted_experience_level").alias("experience_level"),
        state_code("location").alias("state"), "listed_time", pay.cast("double").alias("annual_pay"), "company_id",
        F.col("company_size").cast("bigint").alias("company_size"), *[F.coalesce(name, F.array()).alias(name) for name in lists])


def demand_shifts(current: DataFrame, job_industries: DataFrame, job_skills: DataFrame) -> DataFrame:
    """The share of new postings that each title, skill and industry has in each month, and its change
    from the month before.

    Counts are gathered into one row for each value and laid beside the few months there are, so months
    without a posting show as well."""
    jobs = current.select("job_id", month_of(F.col("listed_time")).alias("month"), F.lower("title").alias("title"))

    def having(rows: DataFrame, value: Column, attribute: str) -> DataFrame:
        values = rows.select("job_id", value.alias("value")).where("value != ''").distinct()
        return values.join(jobs.select("job_id", "month"), "job_id").select(F.lit(attribute).alias("attribute"), "value", "month")

    values = jobs.where("title != ''").select(F.lit("title").alias("attribute"), F.col("title").alias("value"), "month")
    values = values.union(having(job_skills, F.upper("skill_abr"), "skill"))
    values = values.union(having(job_industries, F.col("industry_id").cast("string"), "industry"))
    counted = values.groupBy("attribute", "value", "month").agg(F.count("*").alias("n"))
    by_value = counted.groupBy("attribute", "value").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("month").isNotNull(), F.struct("month", "n")))).alias("found"))
    totals = jobs.where("month is not null").groupBy("month").agg(F.count("*").alias("jobs"))
    months = totals.agg(F.array_sort(F.collect_list(F.struct("month", "jobs"))).alias("months"))

    def share(of: Column) -> Column:
        return F.coalesce(F.col("found")[of["month"]], F.lit(0)) / of["jobs"]

    def row(of: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("months", i - 1))
        return F.struct(
            of["month"].alias("month"), F.coalesce(F.col("found")[of["month"]], F.lit(0)).alias("postings"), share(of).alias("share"),
            F.when(i > 0, share(of) - share(before)).alias("change"))

    return by_value.crossJoin(F.broadcast(months)).select("attribute", "value", F.inline(F.transform("months", row)))


def hiring_and_headcount(current: DataFrame, links: DataFrame, employee_counts: DataFrame) -> DataFrame:
    """New postings and the latest headcount of each company by month, for months in which it posted
    or was counted."""
    posted = current.select("job_id", month_of(F.col("listed_time")).alias("month")).join(links, "job_id")
    count = F.struct("time_recorded", "employee_count")
    events = posted.select("company_id", "month", F.lit(1).alias("posting")).unionByName(
        employee_counts.where("employee_count is not null").select(
            "company_id", month_of(epoch_to_timestamp("time_recorded", "s")).alias("month"), F.lit(0).alias("posting"), count.alias("count")),
        allowMissingColumns=True)
    months = events.where("company_id is not null and month is not null").groupBy("company_id", "month").agg(
        F.sum("posting").alias("postings"), F.max("count")["employee_count"].cast("bigint").alias("counted"))
    by_month = Window.partitionBy("company_id").orderBy("month")
    known = months.withColumn("employee_count", F.last("counted", ignorenulls=True).over(by_month))
    return known.select(
        "company_id", "month", "postings", "employee_count", (F.col("employee_count") - F.lag("employee_count").over(by_month)).alias("change"),
        F.when(F.col("employee_count") != 0, 100 * F.col("postings") / F.col("employee_count")).alias("postings_per_100"))


def hiring_campaigns(current: DataFrame, links: DataFrame) -> DataFrame:
    """Postings of one company and title whose open times overlap or touch, joined into campaigns.

    Postings are first joined within the day they start on, then those parts with each other, so no
    task has to order all postings of a company that always looks for the same role."""
    role = ["company_id", "title"]
    jobs = current.select(
        "job_id", F.lower(one_spaced(F.col("title"))).alias("title"), "location", F.col("listed_time").alias("started"),
        F.least("closed_time", "expiry").alias("ended"))
    jobs = jobs.where("title != '' and ended > started").join(links.where("company_id is not null").select("job_id", "company_id"), "job_id")

    def joined(rows: DataFrame, within: list, name: str) -> DataFrame:
        """``rows`` with the start of the unbroken time that each belongs to."""
        order = Window.partitionBy(*within).orderBy("started", "ended")
        before = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
        first = F.when(before.isNull() | (F.col("started") > before), F.col("started"))
        return rows.withColumn("first", first).withColumn(name, F.max("first").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("first")

    parts = joined(jobs.withColumn("day", F.col("started").cast("date")), [*role, "day"], "part")
    spans = parts.groupBy(*role, F.col("part").alias("started")).agg(F.max("ended").alias("ended"))
    campaigns = joined(spans, role, "campaign").select(*role, F.col("started").alias("part"), "campaign")
    found = parts.join(campaigns, [*role, "part"]).groupBy(*role, F.col("campaign").alias("started"))
    return found.agg(
        F.max("ended").alias("ended"), F.count("job_id").alias("postings"), F.count_distinct("location").alias("locations"),
    ).withColumn("days", seconds_between("ended", "started") / 86400)


# ---- the same results as SQL

LINKED_SQL = f"current_postings AS ({DEDUPE_JOB_POSTINGS_SQL}), links AS ({LINK_POSTINGS_TO_COMPANIES_SQL})"

POSTING_PROFILE_SQL = with_loaded(
    f"""
, {LINKED_SQL}
SELECT job_id, title, company_name, work_type, formatted_experience_level AS experience_level,
       CASE WHEN position(',' IN location) > 0
             AND regexp_full_match(trim(split_part(trim(location, ' '), ',', -1), ' '), '[A-Za-z]{{2}}')
            THEN upper(trim(split_part(trim(location, ' '), ',', -1), ' ')) END AS state,
       listed_time,
       CASE WHEN currency = 'USD' THEN coalesce(max_salary, med_salary) * CASE pay_period WHEN 'Yearly' THEN 1
           WHEN 'Monthly' THEN 12 WHEN 'Biweekly' THEN 26 WHEN 'Weekly' THEN 52 WHEN 'Hourly' THEN 2080 END END AS annual_pay,
       company_id, (SELECT max(company_size) FROM companies c WHERE c.company_id = links.company_id) AS company_size,
       coalesce(industries, []), coalesce(skills, []), coalesce(benefits, [])
FROM current_postings JOIN links USING (job_id)
LEFT JOIN (SELECT job_id, list_sort(list(DISTINCT industry_id)) AS industries FROM job_industries GROUP BY job_id) USING (job_id)
LEFT JOIN (SELECT job_id, list_sort(list(DISTINCT upper(skill_abr))) AS skills FROM job_skills WHERE skill_abr <> '' GROUP BY job_id) USING (job_id)
LEFT JOIN (SELECT job_id, list_sort(list(DISTINCT lower(type))) AS benefits FROM benefits WHERE type <> '' GROUP BY job_id) USING (job_id)
""",
    "companies", "job_industries", "job_skills", "benefits")

DEMAND_SHIFTS_SQL = with_loaded(
    f"""
, current_postings AS ({DEDUPE_JOB_POSTINGS_SQL})
, jobs AS (SELECT job_id, CAST(date_trunc('month', listed_time) AS DATE) AS month, lower(title) AS title FROM current_postings)
, found AS (
  SELECT job_id, 'title' AS attribute, title AS value FROM jobs WHERE title <> ''
  UNION SELECT job_id, 'skill', upper(skill_abr) FROM job_skills WHERE skill_abr <> ''
  UNION SELECT job_id, 'industry', CAST(industry_id AS VARCHAR) FROM job_industries
), months AS (SELECT month, count(*) AS jobs FROM jobs WHERE month IS NOT NULL GROUP BY month
), counted AS (SELECT attribute, value, month, count(*) AS n FROM found JOIN jobs USING (job_id) GROUP BY ALL
), shares AS (
  SELECT attribute, value, month, coalesce(n, 0) AS postings, coalesce(n, 0) / jobs AS share
  FROM (SELECT DISTINCT attribute, value FROM counted) CROSS JOIN months LEFT JOIN counted USING (attribute, value, month))
SELECT *, share - lag(share) OVER (PARTITION BY attribute, value ORDER BY month) AS change FROM shares
""",
    "job_industries", "job_skills")

HIRING_AND_HEADCOUNT_SQL = with_loaded(
    f"""
, {LINKED_SQL}
, counts AS (
  SELECT company_id, time_recorded, employee_count, CAST(date_trunc('month', make_timestamp(time_recorded * 1000000)) AS DATE) AS month
  FROM employee_counts WHERE employee_count IS NOT NULL AND time_recorded IS NOT NULL
), posted AS (
  SELECT company_id, CAST(date_trunc('month', listed_time) AS DATE) AS month, count(*) AS n
  FROM current_postings JOIN links USING (job_id) WHERE company_id IS NOT NULL AND listed_time IS NOT NULL GROUP BY ALL
), months AS (
  SELECT company_id, month, coalesce(n, 0) AS postings,
    (SELECT c.employee_count FROM counts c WHERE c.company_id = m.company_id AND c.month <= m.month
     ORDER BY c.time_recorded DESC, c.employee_count DESC LIMIT 1) AS employee_count
  FROM (SELECT company_id, month FROM counts UNION SELECT company_id, month FROM posted) m LEFT JOIN posted USING (company_id, month))
SELECT *, employee_count - lag(employee_count) OVER (PARTITION BY company_id ORDER BY month) AS change,
       CASE WHEN employee_count <> 0 THEN 100 * postings / employee_count END AS postings_per_100
FROM months
""",
    "employee_counts")

# A job starts a campaign if no other of its company and title is open just before.
HIRING_CAMPAIGNS_SQL = f"""
WITH {LINKED_SQL}
, jobs AS (
  SELECT job_id, company_id, {folded_sql('title')} AS title, location, listed_time AS started, least(closed_time, expiry) AS ended
  FROM current_postings JOIN links USING (job_id) WHERE company_id IS NOT NULL AND {folded_sql('title')} <> '' AND least(closed_time, expiry) > listed_time
), starts AS (
  SELECT DISTINCT company_id, title, started FROM jobs a WHERE NOT EXISTS (
    SELECT 1 FROM jobs b WHERE b.company_id = a.company_id AND b.title = a.title AND b.started < a.started AND b.ended >= a.started)
), placed AS (
  SELECT jobs.*, (SELECT max(s.started) FROM starts s WHERE s.company_id = jobs.company_id AND s.title = jobs.title AND s.started <= jobs.started) AS campaign
  FROM jobs)
SELECT company_id, title, campaign AS started, max(ended) AS ended, count(*) AS postings, count(DISTINCT location) AS locations,
       epoch(max(ended) - campaign) / 86400 AS days
FROM placed GROUP BY company_id, title, campaign
"""
