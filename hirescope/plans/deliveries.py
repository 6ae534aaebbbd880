"""Keeping stored tables up to date delivery by delivery.

A delivery holds new rows of any of the eight raw relations. They are loaded and added to the stored
tables. A benefit, skill or headcount row may arrive before its posting or company: it waits in a
table of its own and is stored once, with the delivery that brings its parent. Tables, waiting rows
and the delivery's name change in one release, so a job that stops can be run again, and a delivery
that was applied before changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.plans import loads
from hirescope.plans.releases import StoredTable, commit, release, write_rows, write_split
from hirescope.schemas import TABLES

DELIVERIES = "deliveries"
INDEPENDENT = {
    "job_postings": loads.load_job_postings,
    "companies": loads.load_companies,
    "job_industries": loads.load_job_industries,
    "company_industries": loads.load_company_industries,
    "company_specialities": loads.load_company_specialities,
}


def waiting(child: str) -> str:
    """Name of the table with the rows of ``child`` whose parent is still missing."""
    return f"waiting_{child}"


def apply_delivery(spark: SparkSession, location: str, raw: dict[str, DataFrame], delivery: str) -> bool:
    """Adds the raw relations of ``delivery``, by table name, to the store at ``location``; tells
    whether it was new. Repeated rows are kept. Only one delivery may be applied at a time."""
    stored = release(spark, location)
    applied = stored.get(DELIVERIES)
    if applied and applied.read(spark).where(F.col("delivery") == delivery).count():
        return False
    new = {name: stored.get(name, StoredTable(spec.struct)) for name, spec in TABLES.items()}
    for name, load in INDEPENDENT.items():
        if name in raw:
            new[name] = new[name].with_rows(write_rows(spark, location, load(raw[name])))
    for child, clean in loads.CLEAN_CHILDREN.items():
        parent, key = TABLES[child].parent
        rows = stored[waiting(child)].read(spark) if waiting(child) in stored else spark.createDataFrame([], TABLES[child].struct)
        if child in raw:
            rows = rows.unionByName(clean(raw[child]))
        parents = new[parent].read(spark).select(key).distinct().withColumn("has_parent", F.lit(True))
        marked = rows.join(parents, key, "left").withColumn("has_parent", F.coalesce("has_parent", F.lit(False)))
        new[waiting(child)], admitted = write_split(spark, location, marked.select(*TABLES[child].names, "has_parent"), "has_parent")
        new[child] = new[child].with_rows(admitted)
    name = write_rows(spark, location, spark.createDataFrame([(delivery,)], "delivery string"))
    new[DELIVERIES] = applied.with_rows(name) if applied else name
    commit(spark, location, stored | new)
    return True
