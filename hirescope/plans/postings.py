"""Analyses of job postings: the current row per job and what it says about time, pay and
demand.

Most analyses read the deduplicated postings: one row per job, the latest scrape. Deduplication
is a ``max_by`` aggregation keyed by ``job_id`` that combines repeats map-side; callers pass the
columns they need so that long text is only shuffled when it is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import fold_key, state_code
from hirescope.functions.time import seconds_between
from hirescope.operators.relational import latest_per_key, nulls_lowest, require_not_null
from hirescope.plans.loads import with_loaded

# Yearly multiplier of each loaded pay period (hours in a working year for hourly pay).
ANNUAL_FACTORS = {"Yearly": 1, "Monthly": 12, "Biweekly": 26, "Weekly": 52, "Hourly": 2080}

DEFAULT_AS_OF = datetime(2024, 5, 1)
DEFAULT_PHRASE = "data analyst"


def dedupe_order():
    """Which scrape of a job is current: latest listed_time, then most views, then most
    applies, NULL lowest."""
    return [*nulls_lowest("listed_time"), *nulls_lowest("views"), *nulls_lowest("applies")]


def dedupe_job_postings(postings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per job_id of the loaded postings: its latest scrape (see :func:`dedupe_order`).

    ``columns`` limits the carried columns (job_id always included) so that analyses needing a
    few fields do not shuffle descriptions.
    """
    cols = list(columns) if columns else postings.columns
    if "job_id" not in cols:
        cols = ["job_id", *cols]
    return latest_per_key(postings, "job_id", dedupe_order(), cols).select(*cols)


def annual_factor(pay_period) -> F.Column:
    e = None
    for period, factor in ANNUAL_FACTORS.items():
        e = (F.when(pay_period == period, F.lit(factor)) if e is None
             else e.when(pay_period == period, F.lit(factor)))
    return e


def annualized_salary_by_title(current: DataFrame) -> DataFrame:
    """Mean yearly pay per lower-cased title over current USD postings with a salary.

    Pay is max_salary, else med_salary; it is scaled to a year by the pay period (hourly pay
    over 2080 hours); postings with another or no period are left out.
    """
    pay = F.coalesce("max_salary", "med_salary")
    factor = annual_factor(F.col("pay_period"))
    rows = current.where((F.col("currency") == "USD") & pay.isNotNull() & factor.isNotNull())
    return rows.groupBy(F.lower("title").alias("title")).agg(
        F.count(F.lit(1)).alias("postings"), F.avg(pay * factor).alias("mean_annual_pay")
    )


def salary_outliers(current: DataFrame, factor: float = 10.0, min_postings: int = 3) -> DataFrame:
    """Current USD postings whose yearly pay is ``factor`` times above or below the median of
    their lower-cased title and pay period, for review before pay reports use them.

    Pay and its yearly scaling follow ``annualized_salary_by_title``. Only groups with at least
    ``min_postings`` paid postings have a median worth comparing against. The median is a
    ``percentile_approx`` sketch, combined map-side, so a title holding a third of all rows
    never gathers its values in one task; it is exact while a group is small. The per-group
    medians are joined back on the group key, which lets adaptive execution split a hot key.
    """
    pay = F.coalesce("max_salary", "med_salary")
    paid = (
        current.where((F.col("currency") == "USD") & pay.isNotNull()
                      & annual_factor(F.col("pay_period")).isNotNull())
        .select("job_id", F.lower("title").alias("title"), "pay_period",
                (pay * annual_factor(F.col("pay_period"))).alias("annual_pay"))
    )
    spread = (
        paid.groupBy("title", "pay_period")
        .agg(F.count(F.lit(1)).alias("group_postings"),
             F.percentile_approx("annual_pay", 0.5).alias("group_median"))
        .where((F.col("group_postings") >= min_postings) & (F.col("group_median") > 0))
    )
    ratio = F.col("annual_pay") / F.col("group_median")
    return (
        paid.join(spread, ["title", "pay_period"])
        .withColumn("pay_ratio", ratio)
        .where((ratio >= factor) | (ratio <= 1.0 / factor))
        .select("job_id", "title", "pay_period", "annual_pay", "group_median", "pay_ratio",
                "group_postings")
    )


def application_rate_by_experience(current: DataFrame) -> DataFrame:
    """Applications per view by experience level over current postings with both counters."""
    rows = require_not_null(current, ["views", "applies"])
    agg = rows.groupBy(F.col("formatted_experience_level").alias("experience_level")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("views").alias("total_views"),
        F.sum("applies").alias("total_applies"),
    )
    rate = F.when(F.col("total_views") != 0, F.col("total_applies") / F.col("total_views"))
    return agg.withColumn("apply_rate", rate.cast("double"))


def postings_by_week(current: DataFrame) -> DataFrame:
    """New postings per Monday-started week (UTC), gaps filled with 0, and the change from the
    previous week. Only the aggregated weeks reach the final single-partition window, so its
    size follows the time span, not the data."""
    weekly = current.groupBy(F.date_trunc("week", "listed_time").cast("timestamp_ntz").alias("week_start")).agg(
        F.count(F.lit(1)).alias("postings")
    )
    bounds = weekly.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    weeks = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    filled = weeks.join(weekly, "week_start", "left").select(
        "week_start", F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings")
    )
    prev = F.lag("postings").over(Window.orderBy("week_start"))
    return filled.withColumn("change", (F.col("postings") - prev).cast("bigint"))


def postings_rolling_7day(current: DataFrame) -> DataFrame:
    """Daily new postings per work type over every day of the listing span, with the sum over
    that day and the six before it."""
    day = F.date_trunc("day", "listed_time").cast("timestamp_ntz")
    daily = current.groupBy("work_type", day.alias("day")).agg(F.count(F.lit(1)).alias("postings"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    # Each work type expands the day range itself; the only join is with the one-row bounds.
    types = daily.select("work_type").distinct()
    grid = types.crossJoin(F.broadcast(bounds)).select(
        "work_type", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    ).alias("g")
    d = daily.alias("d")
    on = F.col("g.work_type").eqNullSafe(F.col("d.work_type")) & (F.col("g.day") == F.col("d.day"))
    filled = grid.join(d, on, "left").select(
        F.col("g.work_type").alias("work_type"),
        F.col("g.day").alias("day"),
        F.coalesce(F.col("d.postings"), F.lit(0)).cast("bigint").alias("postings"),
    )
    w = Window.partitionBy("work_type").orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("rolling_7d", F.sum("postings").over(w).cast("bigint"))


def posting_lifetime_by_work_type(current: DataFrame) -> DataFrame:
    """Hours from listing to closing of closed postings, per work type."""
    rows = current.where(F.col("closed_time") >= F.col("listed_time"))
    hours = seconds_between("closed_time", "listed_time") / 3600.0
    return rows.groupBy("work_type").agg(
        F.count(F.lit(1)).alias("closed_postings"),
        F.avg(hours).alias("mean_hours"),
        F.min(hours).alias("min_hours"),
        F.max(hours).alias("max_hours"),
    )


def expired_open_postings(current: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current postings whose expiry is before ``as_of`` (UTC wall time) and that never closed,
    with the days since expiry."""
    at = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    rows = current.where((F.col("expiry") < at) & F.col("closed_time").isNull())
    return rows.select(
        "job_id", "company_name", "title", "expiry",
        (seconds_between(at, "expiry") / 86400.0).alias("days_overdue"),
    )


def open_postings_by_day(current: DataFrame) -> DataFrame:
    """For each UTC day on which a posting opens or ends, how many do, and how many are open at its end.

    A posting ends when it is closed or expires, whichever comes first, or never. Postings that end no
    later than they open are left out. Openings and endings are added up by day before the running
    total, so its single partition holds a row for each day, not for each posting."""
    ends = F.least("closed_time", "expiry")
    spans = current.where(F.col("listed_time").isNotNull() & (ends.isNull() | (ends > F.col("listed_time"))))
    change = lambda at, opened: F.struct(F.to_date(at).alias("day"), F.lit(opened).alias("opened"), F.lit(1 - opened).alias("ended"))
    changes = spans.select(F.explode(F.array(change(F.col("listed_time"), 1), change(ends, 0))).alias("c")).select("c.*").where("day is not null")
    days = changes.groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("open_postings", F.sum(F.col("opened") - F.col("ended")).over(so_far))


def reposted_postings(current: DataFrame) -> DataFrame:
    """Per company name: current postings, how many were relisted after their first listing,
    and the mean days between first and latest listing of those."""
    rows = current.where(F.col("company_name").isNotNull())
    reposted = F.col("original_listed_time") < F.col("listed_time")
    gap = seconds_between("listed_time", "original_listed_time") / 86400.0
    return rows.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(reposted).alias("reposted"),
        F.avg(F.when(reposted, gap)).alias("mean_gap_days"),
    )


def keyword_search_postings(current: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Current postings whose title or description contains ``phrase``, ignoring case."""
    p = F.lit(phrase.lower())
    in_title = F.coalesce(F.lower("title").contains(p), F.lit(False))
    in_desc = F.coalesce(F.lower("description").contains(p), F.lit(False))
    return current.where(in_title | in_desc).select(
        "job_id", "title", "company_name", in_title.alias("in_title")
    )


def postings_by_state(current: DataFrame) -> DataFrame:
    """Current postings per two-letter state code at the end of the location text."""
    return current.groupBy(state_code("location").alias("state")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("max_salary").alias("paid_postings"),
    )


def postings_by_experience_level(postings: DataFrame) -> DataFrame:
    """Distinct jobs per (experience level, work type) of the loaded postings."""
    return postings.groupBy(
        F.col("formatted_experience_level").alias("experience_level"), "work_type"
    ).agg(F.count_distinct("job_id").alias("postings"))


def top_companies_by_postings(raw_postings: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` company names (trimmed, lower-cased) with the most distinct jobs.

    Distinct (name, job) pairs are shuffled on both columns, so a hot staffing firm spreads over
    many tasks; per-name counts are combined map-side, and the global top-k keeps ``n`` rows per
    task before merging.
    """
    rows = raw_postings.where(F.col("job_id").isNotNull() & F.col("company_name").isNotNull())
    counts = rows.groupBy(fold_key("company_name").alias("company_name")).agg(
        F.count_distinct("job_id").alias("postings")
    )
    top = counts.orderBy(F.col("postings").desc(), F.col("company_name").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("postings").desc(), F.col("company_name").asc()))
    return top.select(rank.alias("rank"), "company_name", "postings")


def approx_company_posting_counts(raw_postings: DataFrame, share: float = 0.01) -> DataFrame:
    """Company names (trimmed, lower-cased) holding at least ``share`` of the named rows, with
    their row counts.

    Counts are exact: a grouped count combines partial counts map-side, so even a name holding a
    third of all rows ships one partial count per task, and nothing is collected to the driver.
    The total is a one-row aggregate joined by broadcast.
    """
    rows = raw_postings.where(F.col("job_id").isNotNull() & F.col("company_name").isNotNull())
    counts = rows.groupBy(fold_key("company_name").alias("company_name")).agg(
        F.count(F.lit(1)).alias("postings")
    )
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("postings") >= F.col("total") * F.lit(share))
        .select("company_name", "postings")
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw relations.

DEDUPE_JOB_POSTINGS_SQL = with_loaded(
    """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY listed_time DESC NULLS LAST,
                               views DESC NULLS LAST, applies DESC NULLS LAST) AS rn
  FROM job_postings
) WHERE rn = 1
""",
    "job_postings",
)


def with_current(sql: str) -> str:
    """``sql`` with a ``current_postings`` CTE holding the deduplicated postings."""
    return f"WITH current_postings AS (\n{DEDUPE_JOB_POSTINGS_SQL}\n)\n{sql.strip()}"


ANNUALIZED_SALARY_BY_TITLE_SQL = with_current(
    """
SELECT lower(title) AS title, CAST(count(*) AS BIGINT) AS postings,
       avg(coalesce(max_salary, med_salary) * CASE pay_period WHEN 'Yearly' THEN 1
           WHEN 'Monthly' THEN 12 WHEN 'Biweekly' THEN 26 WHEN 'Weekly' THEN 52
           WHEN 'Hourly' THEN 2080 END) AS mean_annual_pay
FROM current_postings
WHERE currency = 'USD' AND coalesce(max_salary, med_salary) IS NOT NULL
  AND pay_period IN ('Yearly', 'Monthly', 'Biweekly', 'Weekly', 'Hourly')
GROUP BY lower(title)
"""
)

APPLICATION_RATE_BY_EXPERIENCE_SQL = with_current(
    """
SELECT formatted_experience_level AS experience_level, CAST(count(*) AS BIGINT) AS postings,
       CAST(sum(views) AS BIGINT) AS total_views, CAST(sum(applies) AS BIGINT) AS total_applies,
       CASE WHEN sum(views) <> 0 THEN sum(applies) / sum(views) END AS apply_rate
FROM current_postings WHERE views IS NOT NULL AND applies IS NOT NULL
GROUP BY formatted_experience_level
"""
)

POSTINGS_BY_WEEK_SQL = with_current(
    """
, weekly AS (
  SELECT date_trunc('week', listed_time) AS week_start, count(*) AS postings
  FROM current_postings GROUP BY 1
), weeks AS (
  SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS week_start
  FROM weekly
)
SELECT w.week_start, CAST(coalesce(p.postings, 0) AS BIGINT) AS postings,
       CAST(coalesce(p.postings, 0) - lag(coalesce(p.postings, 0)) OVER (ORDER BY w.week_start) AS BIGINT) AS change
FROM weeks w LEFT JOIN weekly p USING (week_start)
"""
).replace(")\n, weekly AS", "),\nweekly AS")

POSTINGS_ROLLING_7DAY_SQL = with_current(
    """
, daily AS (
  SELECT work_type, date_trunc('day', listed_time) AS day, count(*) AS postings
  FROM current_postings GROUP BY 1, 2
), days AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM daily
), grid AS (
  SELECT t.work_type, d.day FROM (SELECT DISTINCT work_type FROM daily) t, days d
)
SELECT g.work_type, g.day, CAST(coalesce(p.postings, 0) AS BIGINT) AS postings,
       CAST(sum(coalesce(p.postings, 0)) OVER (PARTITION BY g.work_type ORDER BY g.day
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM grid g LEFT JOIN daily p ON g.work_type IS NOT DISTINCT FROM p.work_type AND g.day = p.day
"""
).replace(")\n, daily AS", "),\ndaily AS")

POSTING_LIFETIME_BY_WORK_TYPE_SQL = with_current(
    """
SELECT work_type, CAST(count(*) AS BIGINT) AS closed_postings,
       avg(epoch_us(closed_time) - epoch_us(listed_time)) / 3600000000.0 AS mean_hours,
       min(epoch_us(closed_time) - epoch_us(listed_time)) / 3600000000.0 AS min_hours,
       max(epoch_us(closed_time) - epoch_us(listed_time)) / 3600000000.0 AS max_hours
FROM current_postings WHERE closed_time >= listed_time
GROUP BY work_type
"""
)

EXPIRED_OPEN_POSTINGS_SQL = with_current(
    """
SELECT job_id, company_name, title, expiry,
       (epoch_us(TIMESTAMP '2024-05-01 00:00:00') - epoch_us(expiry)) / 86400000000.0 AS days_overdue
FROM current_postings
WHERE expiry < TIMESTAMP '2024-05-01 00:00:00' AND closed_time IS NULL
"""
)

REPOSTED_POSTINGS_SQL = with_current(
    """
SELECT company_name, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE original_listed_time < listed_time) AS BIGINT) AS reposted,
       avg(CASE WHEN original_listed_time < listed_time
           THEN (epoch_us(listed_time) - epoch_us(original_listed_time)) / 86400000000.0 END) AS mean_gap_days
FROM current_postings WHERE company_name IS NOT NULL
GROUP BY company_name
"""
)

KEYWORD_SEARCH_POSTINGS_SQL = with_current(
    """
SELECT job_id, title, company_name,
       coalesce(contains(lower(title), 'data analyst'), false) AS in_title
FROM current_postings
WHERE coalesce(contains(lower(title), 'data analyst'), false)
   OR coalesce(contains(lower(description), 'data analyst'), false)
"""
)

POSTINGS_BY_STATE_SQL = with_current(
    """
SELECT CASE WHEN position(',' IN location) > 0
             AND regexp_full_match(trim(split_part(trim(location, ' '), ',', -1), ' '), '[A-Za-z]{2}')
            THEN upper(trim(split_part(trim(location, ' '), ',', -1), ' ')) END AS state,
       CAST(count(*) AS BIGINT) AS postings, CAST(count(max_salary) AS BIGINT) AS paid_postings
FROM current_postings GROUP BY 1
"""
)

POSTINGS_BY_EXPERIENCE_LEVEL_SQL = with_loaded(
    """
SELECT formatted_experience_level AS experience_level, work_type,
       CAST(count(DISTINCT job_id) AS BIGINT) AS postings
FROM job_postings GROUP BY 1, 2
""",
    "job_postings",
)

TOP_COMPANIES_BY_POSTINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY postings DESC, company_name) AS INTEGER) AS rank,
       company_name, postings
FROM (
  SELECT lower(trim(company_name, ' ')) AS company_name, CAST(count(DISTINCT job_id) AS BIGINT) AS postings
  FROM raw_job_postings WHERE job_id IS NOT NULL AND company_name IS NOT NULL
  GROUP BY 1
) ORDER BY postings DESC, company_name LIMIT 25
"""

APPROX_COMPANY_POSTING_COUNTS_SQL = """
WITH named AS (
  SELECT lower(trim(company_name, ' ')) AS company_name
  FROM raw_job_postings WHERE job_id IS NOT NULL AND company_name IS NOT NULL
)
SELECT company_name, CAST(count(*) AS BIGINT) AS postings FROM named
GROUP BY company_name HAVING count(*) >= 0.01 * (SELECT count(*) FROM named)
"""

OPEN_POSTINGS_BY_DAY_SQL = with_current(
    """
, spans AS (
  SELECT CAST(listed_time AS DATE) AS first_day, CAST(least(closed_time, expiry) AS DATE) AS last_day FROM current_postings
  WHERE least(closed_time, expiry) IS NULL OR least(closed_time, expiry) > listed_time
), days AS (SELECT first_day AS day FROM spans UNION SELECT last_day FROM spans WHERE last_day IS NOT NULL)
SELECT day, (SELECT count(*) FROM spans WHERE first_day = day) AS opened, (SELECT count(*) FROM spans WHERE last_day = day) AS ended,
       (SELECT count(*) FROM spans WHERE first_day <= day AND (last_day IS NULL OR last_day > day)) AS open_postings
FROM days
""")
