"""Relational building blocks shared by the loads, reports and audits.

Each function takes and returns DataFrames and only declares the logical plan; Catalyst picks
join strategies (broadcast or sort-merge, re-planned at runtime by AQE), pushes filters into the
scans and prunes columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.functions.text import trim_spaces, whole_number


def _cols(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


# ---------------------------------------------------------------------------------------------
# projections and predicates


def require_not_null(df: DataFrame, columns: str | Iterable[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL (NaN is a value and is kept)."""
    cond = None
    for c in _cols(columns):
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def filter_max_length(df: DataFrame, column: str, n: int) -> DataFrame:
    """Keep rows whose trimmed ``column`` has at most ``n`` characters; longer rows are dropped."""
    return df.where(F.length(trim_spaces(column)) <= n)


def cast_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Name positional columns after ``schema`` and cast them to its types.

    '12.0' reads as the whole number 12, and any other fraction fails the job; in ANSI mode so does
    every value that does not parse.
    """
    out = []
    for src, fld in zip(df.columns, schema.fields):
        c = F.col(f"`{src}`")
        if isinstance(fld.dataType, T.LongType):
            c = whole_number(trim_spaces(c))
        elif not isinstance(fld.dataType, T.StringType):
            c = c.cast(fld.dataType)
        out.append(c.alias(fld.name))
    return df.select(*out)


def split_to_rows(df: DataFrame, column: str, separator: str = ",") -> DataFrame:
    """One row per trimmed token of ``column``; empty tokens stay, a NULL list gives no row."""
    tokens = F.transform(F.split(F.col(column), re.escape(separator), -1), trim_spaces)
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*others, F.explode(tokens).alias(column))


# ---------------------------------------------------------------------------------------------
# joins


def join_job_industries(postings: DataFrame, job_industries: DataFrame) -> DataFrame:
    """Inner equi-join on job_id: each posting row once per matching bridge row."""
    return postings.join(job_industries, "job_id", "inner")


def keep_with_parent(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` occurs in ``parent``: a semi-join, never multiplying rows."""
    return child.join(parent.select(key), key, "left_semi")


def drop_with_parent(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` with a non-NULL ``key`` absent from ``parent`` (the orphans)."""
    return child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")


# ---------------------------------------------------------------------------------------------
# aggregation, windows and sorting


def count_by(df: DataFrame, keys: str | Sequence[str], alias: str = "count") -> DataFrame:
    """Row count per group; NULL is a group. Partial counts are combined map-side."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(alias))


def top_rows_per_group(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """At most ``n`` rows per group in ``order``; the rank column is not returned.

    A literal ``n`` lets Spark plan a partial ``WindowGroupLimit`` before the shuffle, so each
    task ships at most ``n`` rows per group however hot the group is.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    rn = "__row_number"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= n).drop(rn)


def top_values_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    value: str,
    n: int,
    alias: str = "count",
) -> DataFrame:
    """The ``n`` most frequent values of ``value`` in each group, ties by value, NULL last."""
    counted = count_by(df, [*_cols(group), value], alias)
    order = [F.col(alias).desc(), F.col(value).asc_nulls_last()]
    return top_rows_per_group(counted, group, order, n)


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort (range-partitioned by Spark), no limit."""
    return df.orderBy(*order)


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Implemented as ``max_by`` over a struct, which aggregates partially before the shuffle, so
    repeated rows of a key are collapsed map-side. ``order`` entries should already encode NULL
    handling (see ``nulls_lowest``).
    """
    keys = _cols(key)
    keep = [c for c in (columns or df.columns) if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*order)).alias("__row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("__row." + c).alias(c) for c in keep])


def nulls_lowest(c: Column | str) -> list[Column]:
    """Sort-key pair that orders a nullable column with NULL below every value."""
    v = F.col(c) if isinstance(c, str) else c
    return [v.isNotNull(), v]
