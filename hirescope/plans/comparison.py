"""What a new version of stored tables would change, told before it replaces the old one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "copies"


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that one side has more often, with a last column ``copies``: how many of them the new
    side adds, negative for removed ones. NULL equals NULL; both sides are counted before the shuffle."""
    counted = old.withColumn(COPIES, F.lit(-1)).unionByName(new.withColumn(COPIES, F.lit(1)))
    return counted.groupBy(*old.columns).agg(F.sum(COPIES).alias(COPIES)).where(f"{COPIES} <> 0")


def compare_tables(old: dict[str, DataFrame], new: dict[str, DataFrame], location: str) -> DataFrame:
    """Writes the changed rows of each table (see :func:`changed_rows`) to a folder of its name below
    ``location`` and returns a row of counts for each table.

    A table's first column is its id. ``changed_ids`` are those that both sides have, with different
    rows. Nothing but ``location`` is written."""

    def counts(name: str) -> list[DataFrame]:
        before, after = old[name], new[name]
        key = before.columns[0]
        changed_rows(before, after).write.parquet(f"{location}/{name}")
        changes = before.sparkSession.read.parquet(f"{location}/{name}")
        both = changes.select(key).distinct().join(before.select(key), key, "left_semi").join(after.select(key), key, "left_semi")
        found = [
            before.agg(F.count("*").alias("old_rows")), after.agg(F.count("*").alias("new_rows")), both.agg(F.count("*").alias("changed_ids")),
            changes.agg(F.sum(F.greatest(COPIES, F.lit(0))).alias("added"), F.sum(F.greatest(-F.col(COPIES), F.lit(0))).alias("removed"))]
        return [df.withColumn("table_name", F.lit(name)) for df in found]

    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [df for name in new for df in counts(name)])
    measures = ("old_rows", "new_rows", "added", "removed", "changed_ids")
    return parts.groupBy("table_name").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
