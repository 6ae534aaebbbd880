"""Audits of raw relations and curated tables: declared rules, keys, profiles and the fate of
each raw row under the load rules.

Storage does not enforce NOT NULL, maximum lengths, primary or foreign keys, so these jobs check
them. Each audit is one aggregation pass per table (partial aggregates, no row ever reaches the
driver) and returns a small table of findings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.functions.text import POSTAL_CODE_PATTERN, trim_spaces
from hirescope.functions.time import epoch_to_timestamp, epoch_unit
from hirescope.operators.relational import drop_with_parent
from hirescope.plans.loads import (
    SPECIALITY_TOKEN_LIMIT,
    company_keys,
    posting_keys,
    with_loaded,
)
from hirescope.schemas import EPOCH_COLUMNS, TABLES

URL_COLUMNS = ("job_posting_url", "application_url")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_row(agg: DataFrame, entries: list[tuple[list[Column], str]], names: list[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry: literal key columns plus a value."""
    structs = [
        F.struct(*[k.alias(n) for k, n in zip(keys, names[:-1])], F.col(f"`{alias}`").alias(names[-1]))
        for keys, alias in entries
    ]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# ---------------------------------------------------------------------------------------------
# declared rules of the curated tables


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every declared NOT NULL and maximum-length rule, zero counts included.
    Lengths count characters; NULL never breaks a length rule."""
    frames = []
    for name, df in tables.items():
        spec = TABLES[name]
        aggs, entries = [], []
        for c in spec.columns:
            if c.not_null:
                alias = f"{c.name}/not_null"
                aggs.append(F.count_if(F.col(c.name).isNull()).alias(alias))
                entries.append(([F.lit(name), F.lit(c.name), F.lit("not_null")], alias))
            if c.max_length is not None:
                alias = f"{c.name}/max_length"
                aggs.append(F.count_if(F.length(c.name) > c.max_length).alias(alias))
                entries.append(([F.lit(name), F.lit(c.name), F.lit("max_length")], alias))
        if aggs:
            frames.append(
                _unpivot_row(df.agg(*aggs), entries, ["table_name", "column_name", "rule", "violations"])
            )
    return _union(frames)


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared key value occurring in more than one row, with its count. Composite keys
    render as their parts joined by '|'."""
    frames = []
    for name, df in tables.items():
        keys = TABLES[name].primary_key
        if not keys:
            continue
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
        key_value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        frames.append(counted.select(F.lit(name).alias("table_name"), key_value.alias("key_value"), "occurrences"))
    return _union(frames)


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared parent link: child rows whose non-NULL key has no parent row."""
    frames = []
    for name, df in tables.items():
        spec = TABLES[name]
        if spec.parent is None or name not in tables:
            continue
        parent, key = spec.parent
        orphans = drop_with_parent(df.select(key), tables[parent], key)
        frames.append(
            orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
                F.lit(name).alias("child_table"), F.lit(key).alias("child_column"), "orphans"
            )
        )
    return _union(frames)


# ---------------------------------------------------------------------------------------------
# raw relations


def render_value(c: Column, dtype: T.DataType) -> Column:
    """A value as text: numbers in plain decimal, booleans 'false'/'true', text unchanged."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        whole = (c == F.floor(c)) & (F.abs(c) < 1e15)
        plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,10)").cast("string"), "0+$", ""), r"\.$", "")
        return F.when(whole, F.concat(c.cast("bigint").cast("string"), F.lit(".0"))).otherwise(plain)
    return c.cast("string")


def column_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: rows, NULLs, exact distinct values, minimum and maximum as
    text, and the longest text in characters. One aggregation pass per table; the distinct
    counts are planned by Spark as one expanded aggregation keyed by (column, value)."""
    names = ["table_name", "column_name", "rows", "nulls", "distinct_values", "min_value", "max_value", "max_length"]
    frames = []
    for table, df in raw.items():
        tname = TABLES[table].raw_table
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            aggs += [
                F.count(c).alias(f"n{i}"),
                F.count_distinct(c).alias(f"d{i}"),
                F.min(c).alias(f"lo{i}"),
                F.max(c).alias(f"hi{i}"),
                (F.max(F.length(c)) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int")).alias(f"ml{i}"),
            ]
        agg = df.agg(*aggs)
        structs = [
            F.struct(
                F.lit(tname).alias(names[0]),
                F.lit(f.name).alias(names[1]),
                F.col("__rows").alias(names[2]),
                (F.col("__rows") - F.col(f"n{i}")).alias(names[3]),
                F.col(f"d{i}").alias(names[4]),
                render_value(F.col(f"lo{i}"), f.dataType).alias(names[5]),
                render_value(F.col(f"hi{i}"), f.dataType).alias(names[6]),
                F.col(f"ml{i}").cast("bigint").alias(names[7]),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        frames.append(agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*"))
    return _union(frames)


def duplicate_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows (NULL equal to NULL), surplus rows and the number of
    non-NULL first-column values carried by more than one row."""
    frames = []
    for table, df in raw.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        totals = groups.agg(
            F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        first = df.columns[0]
        repeated = (
            df.where(F.col(first).isNotNull())
            .groupBy(first)
            .agg(F.count(F.lit(1)).alias("__n"))
            .agg(F.count_if(F.col("__n") > 1).alias("repeated_keys"))
        )
        frames.append(
            totals.crossJoin(repeated).select(
                F.lit(TABLES[table].raw_table).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                "distinct_rows",
                (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("surplus_rows"),
                "repeated_keys",
            )
        )
    return _union(frames)


def posting_time_anomalies(raw_postings: DataFrame) -> DataFrame:
    """Loaded postings with expiry or closing before listing, an original listing after the
    listing, or a listing epoch given in seconds. NULL times raise no flag."""
    flags = {
        "expiry_before_listed": F.col("expiry") < F.col("listed_time"),
        "closed_before_listed": F.col("closed_time") < F.col("listed_time"),
        "original_after_listed": F.col("original_listed_time") > F.col("listed_time"),
    }
    rows = raw_postings.where(F.col("job_id").isNotNull()).select(
        "job_id",
        F.col("listed_time").alias("__raw_listed"),
        *[epoch_to_timestamp(c).alias(c) for c in EPOCH_COLUMNS],
    )
    out = rows.select(
        "job_id",
        "listed_time",
        *[F.coalesce(e, F.lit(False)).alias(n) for n, e in flags.items()],
        F.coalesce(F.abs("__raw_listed") < 100_000_000_000, F.lit(False)).alias("seconds_epoch"),
    )
    any_flag = reduce(lambda a, b: a | b, [F.col(n) for n in [*flags, "seconds_epoch"]])
    return out.where(any_flag)


def zip_code_validation(raw_companies: DataFrame) -> DataFrame:
    """How raw postal codes fare under the load rule: kept as they are, kept after trimming
    spaces, rejected, or missing."""
    z = F.col("zip_code")
    passes = trim_spaces(z).rlike(POSTAL_CODE_PATTERN)
    outcome = (
        F.when(z.isNull(), "missing")
        .when(passes & (trim_spaces(z) == z), "kept")
        .when(passes, "trimmed")
        .otherwise("rejected")
    )
    rows = raw_companies.where(F.col("company_id").isNotNull())
    return rows.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("companies"))


def url_validation(raw_postings: DataFrame) -> DataFrame:
    """Per URL column: values kept, nulled or missing under the load's 'http' prefix rule,
    zero counts included."""
    rows = raw_postings.where(F.col("job_id").isNotNull())
    aggs, entries = [], []
    for c in URL_COLUMNS:
        kept = F.col(c).ilike("http%")
        for outcome, cond in (("kept", kept), ("nulled", F.col(c).isNotNull() & ~kept), ("missing", F.col(c).isNull())):
            alias = f"{c}/{outcome}"
            aggs.append(F.count_if(cond).alias(alias))
            entries.append(([F.lit(c), F.lit(outcome)], alias))
    return _unpivot_row(rows.agg(*aggs), entries, ["column_name", "outcome", "rows"])


def epoch_unit_audit(raw_postings: DataFrame) -> DataFrame:
    """Per posting time column and implied epoch unit: values, and the earliest and latest
    instant they denote (UTC wall time)."""
    stacked = raw_postings.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in EPOCH_COLUMNS])
        ).alias("r")
    ).select("r.*")
    unit = F.coalesce(epoch_unit("v"), F.lit("missing"))
    ts = epoch_to_timestamp("v")
    return stacked.groupBy("column_name", unit.alias("unit")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(ts).alias("earliest"), F.max(ts).alias("latest")
    )


def load_row_reconciliation(raw: dict[str, DataFrame], loaded: dict[str, DataFrame]) -> DataFrame:
    """Per input table: raw rows, loaded rows, and rows dropped for a NULL required field, for
    a missing parent, or (speciality tokens) for length."""
    required = {
        "job_postings": ["job_id"],
        "companies": ["company_id"],
        "job_industries": ["job_id", "industry_id"],
        "benefits": ["job_id"],
        "job_skills": ["job_id", "skill_abr"],
        "employee_counts": ["company_id"],
        "company_industries": ["company_id", "industry"],
        "company_specialities": ["company_id", "speciality"],
    }
    parents = {
        "benefits": posting_keys(raw["job_postings"]),
        "job_skills": posting_keys(raw["job_postings"]),
        "employee_counts": company_keys(raw["companies"]),
    }
    frames = []
    for name, df in raw.items():
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required[name]])
        counts = df.agg(
            F.count(F.lit(1)).alias("raw_rows"), F.count_if(~complete).alias("null_dropped")
        )
        if name in parents:
            key = TABLES[name].parent[1]
            orphans = drop_with_parent(df.where(complete).select(key), parents[name], key)
            counts = counts.crossJoin(orphans.agg(F.count(F.lit(1)).alias("orphan_dropped")))
        else:
            counts = counts.withColumn("orphan_dropped", F.lit(0).cast("bigint"))
        if name == "company_specialities":
            tokens = df.where(complete).select(
                F.explode(F.split("speciality", ",", -1)).alias("t")
            )
            long = tokens.agg(
                F.count_if(F.length(trim_spaces("t")) > SPECIALITY_TOKEN_LIMIT).alias("long_dropped")
            )
            counts = counts.crossJoin(long)
        else:
            counts = counts.withColumn("long_dropped", F.lit(0).cast("bigint"))
        n_loaded = loaded[name].agg(F.count(F.lit(1)).alias("loaded_rows"))
        frames.append(
            counts.crossJoin(n_loaded).select(
                F.lit(name).alias("table_name"), "raw_rows", "loaded_rows", "null_dropped",
                "orphan_dropped", "long_dropped",
            )
        )
    return _union(frames)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw relations.


def _duck_rules() -> str:
    parts = []
    for name, spec in TABLES.items():
        for c in spec.columns:
            if c.not_null:
                parts.append(
                    f"SELECT '{name}' AS table_name, '{c.name}' AS column_name, 'not_null' AS rule, "
                    f"CAST(count(*) FILTER (WHERE {c.name} IS NULL) AS BIGINT) AS violations FROM {name}"
                )
            if c.max_length is not None:
                parts.append(
                    f"SELECT '{name}', '{c.name}', 'max_length', "
                    f"CAST(count(*) FILTER (WHERE length({c.name}) > {c.max_length}) AS BIGINT) FROM {name}"
                )
    return with_loaded("\nUNION ALL\n".join(parts), *TABLES)


CHECK_COLUMNS_SQL = _duck_rules()


def _duck_primary_keys() -> str:
    parts = []
    for name, spec in TABLES.items():
        if spec.primary_key:
            k = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in spec.primary_key)
            keys = ", ".join(spec.primary_key)
            parts.append(
                f"SELECT '{name}' AS table_name, {k} AS key_value, CAST(count(*) AS BIGINT) AS occurrences "
                f"FROM {name} GROUP BY {keys} HAVING count(*) > 1"
            )
    return with_loaded("\nUNION ALL\n".join(parts), *TABLES)


CHECK_PRIMARY_KEY_SQL = _duck_primary_keys()


def _duck_foreign_keys() -> str:
    parts = []
    for name, spec in TABLES.items():
        if spec.parent:
            parent, key = spec.parent
            parts.append(
                f"SELECT '{name}' AS child_table, '{key}' AS child_column, CAST(count(*) AS BIGINT) AS orphans "
                f"FROM {name} WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
            )
    return with_loaded("\nUNION ALL\n".join(parts), *TABLES)


CHECK_FOREIGN_KEY_SQL = _duck_foreign_keys()


def _duck_profile() -> str:
    parts = []
    for spec in TABLES.values():
        for f in spec.raw_fields:
            c = f.name
            lo, hi = (f"CAST({a}({c}) AS VARCHAR)" for a in ("min", "max"))
            ml = f"CAST(max(length({c})) AS BIGINT)" if isinstance(f.dtype, T.StringType) else "CAST(NULL AS BIGINT)"
            parts.append(
                f"SELECT '{spec.raw_table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
                f"CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, "
                f"{lo} AS min_value, {hi} AS max_value, {ml} AS max_length FROM {spec.raw_table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _duck_profile()


def _duck_duplicates() -> str:
    parts = []
    for spec in TABLES.values():
        first = spec.raw_fields[0].name
        parts.append(
            f"SELECT '{spec.raw_table}' AS table_name, CAST((SELECT count(*) FROM {spec.raw_table}) AS BIGINT) AS rows, "
            f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {spec.raw_table})) AS BIGINT) AS distinct_rows, "
            f"CAST((SELECT count(*) FROM {spec.raw_table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {spec.raw_table})) AS BIGINT) AS surplus_rows, "
            f"CAST((SELECT count(*) FROM (SELECT {first} FROM {spec.raw_table} WHERE {first} IS NOT NULL "
            f"GROUP BY {first} HAVING count(*) > 1)) AS BIGINT) AS repeated_keys"
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_ROWS_SQL = _duck_duplicates()


def _duck_ts(c: str) -> str:
    return (
        f"make_timestamp(CASE WHEN abs({c}) < 100000000000 THEN {c} * 1000000 "
        f"WHEN abs({c}) < 100000000000000 THEN {c} * 1000 ELSE {c} END)"
    )


POSTING_TIME_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT job_id, {_duck_ts('listed_time')} AS listed_time,
    coalesce({_duck_ts('expiry')} < {_duck_ts('listed_time')}, false) AS expiry_before_listed,
    coalesce({_duck_ts('closed_time')} < {_duck_ts('listed_time')}, false) AS closed_before_listed,
    coalesce({_duck_ts('original_listed_time')} > {_duck_ts('listed_time')}, false) AS original_after_listed,
    coalesce(abs(listed_time) < 100000000000, false) AS seconds_epoch
  FROM raw_job_postings WHERE job_id IS NOT NULL
) WHERE expiry_before_listed OR closed_before_listed OR original_after_listed OR seconds_epoch
"""

ZIP_CODE_VALIDATION_SQL = """
SELECT CASE WHEN zip_code IS NULL THEN 'missing'
            WHEN regexp_full_match(trim(zip_code, ' '), '[0-9A-Za-z -]{3,10}') AND trim(zip_code, ' ') = zip_code THEN 'kept'
            WHEN regexp_full_match(trim(zip_code, ' '), '[0-9A-Za-z -]{3,10}') THEN 'trimmed'
            ELSE 'rejected' END AS outcome,
       CAST(count(*) AS BIGINT) AS companies
FROM raw_companies WHERE company_id IS NOT NULL GROUP BY 1
"""

URL_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, o.outcome, CAST(count(r.v) AS BIGINT) AS rows FROM "
    f"(VALUES ('kept'), ('nulled'), ('missing')) o(outcome) LEFT JOIN ("
    f"SELECT CASE WHEN {c} IS NULL THEN 'missing' WHEN {c} ILIKE 'http%' THEN 'kept' ELSE 'nulled' END AS v "
    f"FROM raw_job_postings WHERE job_id IS NOT NULL) r ON r.v = o.outcome GROUP BY o.outcome"
    for c in URL_COLUMNS
)

EPOCH_UNIT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CASE WHEN {c} IS NULL THEN 'missing' WHEN abs({c}) < 100000000000 THEN 'seconds' "
    f"WHEN abs({c}) < 100000000000000 THEN 'milliseconds' ELSE 'microseconds' END AS unit, "
    f"CAST(count(*) AS BIGINT) AS rows, min({_duck_ts(c)}) AS earliest, max({_duck_ts(c)}) AS latest "
    f"FROM raw_job_postings GROUP BY 2"
    for c in EPOCH_COLUMNS
)


def _duck_reconciliation() -> str:
    required = {
        "job_postings": "job_id IS NOT NULL",
        "companies": "company_id IS NOT NULL",
        "job_industries": "job_id IS NOT NULL AND industry_id IS NOT NULL",
        "benefits": "job_id IS NOT NULL",
        "job_skills": "job_id IS NOT NULL AND skill_abr IS NOT NULL",
        "employee_counts": "company_id IS NOT NULL",
        "company_industries": "company_id IS NOT NULL AND industry IS NOT NULL",
        "company_specialities": "company_id IS NOT NULL AND speciality IS NOT NULL",
    }
    parts = []
    for name, spec in TABLES.items():
        raw = spec.raw_table
        ok = required[name]
        if spec.parent and name in ("benefits", "job_skills", "employee_counts"):
            parent, key = spec.parent
            orphan = (
                f"(SELECT count(*) FROM {raw} WHERE {ok} AND {key} NOT IN "
                f"(SELECT {key} FROM raw_{parent} WHERE {key} IS NOT NULL))"
            )
        else:
            orphan = "0"
        if name == "company_specialities":
            long = (
                f"(SELECT count(*) FROM (SELECT unnest(string_split(speciality, ',')) AS t FROM {raw} "
                f"WHERE {ok}) WHERE length(trim(t, ' ')) > 100)"
            )
        else:
            long = "0"
        parts.append(
            f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM {raw}) AS BIGINT) AS raw_rows, "
            f"CAST((SELECT count(*) FROM {name}) AS BIGINT) AS loaded_rows, "
            f"CAST((SELECT count(*) FROM {raw} WHERE NOT ({ok})) AS BIGINT) AS null_dropped, "
            f"CAST({orphan} AS BIGINT) AS orphan_dropped, CAST({long} AS BIGINT) AS long_dropped"
        )
    return with_loaded("\nUNION ALL\n".join(parts), *TABLES)


LOAD_ROW_RECONCILIATION_SQL = _duck_reconciliation()
