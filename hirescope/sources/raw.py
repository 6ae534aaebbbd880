"""Reading the raw staging relations when they are already stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.schemas import TABLES


def raw_path(folder: str, raw_table: str) -> str:
    return f"{folder.rstrip('/')}/{raw_table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw relation (``job_postings`` or ``raw_job_postings``) with its declared schema."""
    spec = TABLES[table.removeprefix("raw_")]
    return spark.read.schema(spec.raw_struct).parquet(raw_path(folder, spec.raw_table))


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All eight raw relations, keyed by curated table name (``job_postings``, ...)."""
    return {name: read_raw(spark, folder, name) for name in TABLES}
