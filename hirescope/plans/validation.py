"""Reading all source files to the end, with unreadable records set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.plans.releases import StoredTable, commit, release, write_rows, write_split
from hirescope.schemas import TABLES
from hirescope.sources.files import source_file
from hirescope.sources.records import checked_records, csv_records, json_records

REFUSED = "refused_records"


def validate_source_files(spark: SparkSession, uri: str, location: str) -> DataFrame:
    """Reads the eight source files below ``uri`` and counts their records: (source, accepted,
    bad_shape, bad_value).

    Accepted records are stored at ``location`` as the staging tables ``staged_<table>``, refused ones
    as ``refused_records`` with their source, reason and original text, all in one release. Each file
    is read once."""
    new: dict[str, StoredTable] = {}
    refused, counts = [], []
    for name, spec in TABLES.items():
        path = source_file(uri, name)
        records = csv_records(spark, path) if spec.fmt == "csv" else json_records(spark, path)
        marked = checked_records(records, spec).withColumn("refused", F.col("reason").isNotNull())
        accepted, bad = write_split(spark, location, marked, "refused")
        new[f"staged_{name}"] = StoredTable(spec.raw_struct, accepted.folders)
        bad_rows = bad.read(spark).select(F.lit(name).alias("source"), "reason", "text")
        refused.append(bad_rows)
        counts.append(new[f"staged_{name}"].read(spark).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("source"), F.lit("accepted").alias("reason"), "n"))
        counts.append(bad_rows.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n")))
    rows = write_rows(spark, location, reduce(DataFrame.unionByName, refused))
    commit(spark, location, release(spark, location) | new | {REFUSED: rows})
    kinds = ["accepted", "bad_shape", "bad_value"]
    return reduce(DataFrame.unionByName, counts).groupBy("source").pivot("reason", kinds).agg(F.sum("n")).fillna(0, kinds)
