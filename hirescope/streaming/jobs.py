"""Structured Streaming jobs: the loads and reports kept current as raw files arrive.

Every job reads a folder of arriving raw files with the declared schema, keeps its progress and
state in a checkpoint folder (on shared storage, so a restarted driver or a lost executor
resumes where the job stopped), and writes through an exactly-once path: the file sink's commit
log, or a ``foreachBatch`` merge keyed so that replaying a batch rewrites the same rows.

Event time is carried as a ``TIMESTAMP`` instant (watermarks require it) and converted to UTC
wall time on output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirescope.functions.text import fold_key
from hirescope.functions.time import epoch_micros, epoch_to_timestamp
from hirescope.operators.relational import keep_with_parent, nulls_lowest, top_rows_per_group
from hirescope.plans import loads
from hirescope.plans.postings import dedupe_order
from hirescope.plans.tables import merge_by_key
from hirescope.schemas import TABLES

# Rows this far behind the latest event time seen are still counted.
LATENESS = "14 days"


def read_stream(
    spark: SparkSession, source: str, table: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving raw files of ``table`` under ``source`` with the declared raw schema."""
    spec = TABLES[table]
    reader = spark.readStream.schema(spec.raw_struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.options(header=True, escape='"', multiLine=True, mode="FAILFAST").csv(source)
    if fmt == "json":
        return reader.options(multiLine=True, mode="FAILFAST").json(source)
    return reader.parquet(source)


def event_time(epoch: Column | str) -> Column:
    """An epoch (unit read from magnitude) as a TIMESTAMP instant, for watermarks and windows."""
    return F.timestamp_micros(epoch_micros(epoch))


def wall_time(instant: Column | str) -> Column:
    """A TIMESTAMP instant as UTC wall-clock TIMESTAMP_NTZ."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return epoch_to_timestamp(F.unix_micros(c), "us")


def _start(df_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def _merge_sink(location: str, key: str | list[str], order: list[Column]) -> Callable[[DataFrame, int], None]:
    keys = [key] if isinstance(key, str) else key

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if len(keys) == 1:
            merge_by_key(spark, location, batch, keys[0], order)
        else:
            composite = batch.withColumn("__key", F.to_json(F.struct(*keys)))
            merge_by_key(spark, location, composite, "__key", order)

    return sink


# ---------------------------------------------------------------------------------------------
# jobs


def stream_load_job_postings(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, trigger: dict | None = None, **read
) -> StreamingQuery:
    """Append every arriving posting row, loaded as the batch load does, to the Parquet table
    at ``table_path``. The file sink commits each batch once in its log, so restarts neither
    lose nor duplicate rows."""
    loaded = loads.load_job_postings(read_stream(spark, source, "job_postings", **read))
    return _start(loaded.writeStream.format("parquet").outputMode("append").option("path", table_path), checkpoint, trigger)


def stream_upsert_postings(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, trigger: dict | None = None, **read
) -> StreamingQuery:
    """Merge each micro-batch of loaded postings into the current-state table by job_id, a row
    replacing the stored one only when it is a later scrape; replays rewrite the same rows."""
    loaded = loads.load_job_postings(read_stream(spark, source, "job_postings", **read))
    sink = _merge_sink(table_path, "job_id", dedupe_order())
    return _start(loaded.writeStream.foreachBatch(sink), checkpoint, trigger)


def stream_postings_by_hour(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, trigger: dict | None = None, **read
) -> StreamingQuery:
    """Hourly counts of newly listed postings by event time, rows up to 14 days late included.
    Window counts are updated per batch and merged into ``table_path`` by window; windows older
    than the watermark are final and their state is dropped."""
    raw = read_stream(spark, source, "job_postings", **read).where(F.col("job_id").isNotNull())
    counts = (
        raw.select(event_time("listed_time").alias("t"))
        .withWatermark("t", LATENESS)
        .groupBy(F.window("t", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("postings"))
        .select(
            wall_time("w.start").alias("window_start"),
            wall_time("w.end").alias("window_end"),
            "postings",
        )
    )
    sink = _merge_sink(table_path, "window_start", [F.col("postings")])
    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def stream_company_daily_postings(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, trigger: dict | None = None, **read
) -> StreamingQuery:
    """Daily postings per trimmed, lower-cased company name by event time, rows up to 14 days
    late included. Per-batch partial counts are combined in the state store, so the hot
    staffing firm adds one state update per batch and partition."""
    raw = read_stream(spark, source, "job_postings", **read).where(
        F.col("job_id").isNotNull() & F.col("company_name").isNotNull()
    )
    counts = (
        raw.select(fold_key("company_name").alias("company_name"), event_time("listed_time").alias("t"))
        .withWatermark("t", LATENESS)
        .groupBy("company_name", F.window("t", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("postings"))
        .select("company_name", wall_time("w.start").alias("day"), "postings")
    )
    sink = _merge_sink(table_path, ["company_name", "day"], [F.col("postings")])
    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def stream_dedupe_postings(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, trigger: dict | None = None, **read
) -> StreamingQuery:
    """Pass each job_id through once: the first row seen wins and later rows with that id are
    dropped, across batches and restarts (the seen ids live in the checkpointed state store)."""
    raw = read_stream(spark, source, "job_postings", **read).where(F.col("job_id").isNotNull())
    first = raw.dropDuplicates(["job_id"])
    return _start(first.writeStream.format("parquet").outputMode("append").option("path", table_path), checkpoint, trigger)


def stream_latest_employee_counts(
    spark: SparkSession,
    source: str,
    companies: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    **read,
) -> StreamingQuery:
    """Each company's latest snapshot kept current: arriving rows of known companies update a
    per-company aggregate in the state store (a late, older snapshot never wins), and every
    updated company row is merged into ``table_path``."""
    raw = read_stream(spark, source, "employee_counts", **read).where(F.col("company_id").isNotNull())
    kept = keep_with_parent(raw, companies.where(F.col("company_id").isNotNull()), "company_id")
    order = F.struct(F.col("time_recorded"), *nulls_lowest("employee_count"), *nulls_lowest("follower_count"))
    latest = kept.groupBy("company_id").agg(
        F.max_by(F.struct("employee_count", "follower_count", "time_recorded"), order).alias("s"),
        F.count(F.lit(1)).alias("snapshots"),
    ).select(
        "company_id",
        F.col("s.employee_count").alias("employee_count"),
        F.col("s.follower_count").alias("follower_count"),
        epoch_to_timestamp(F.col("s.time_recorded"), "s").alias("recorded_at"),
        "snapshots",
    )
    sink = _merge_sink(table_path, "company_id", [F.col("snapshots")])
    return _start(latest.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def stream_skill_counts(
    spark: SparkSession,
    source: str,
    postings: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    **read,
) -> StreamingQuery:
    """Running rows per (upper-cased skill code, job) of arriving skill rows whose job is among
    ``postings``, merged into ``table_path``; :func:`skill_counts` totals them per code."""
    raw = read_stream(spark, source, "job_skills", **read)
    rows = raw.where(F.col("job_id").isNotNull() & F.col("skill_abr").isNotNull())
    kept = keep_with_parent(rows, postings.where(F.col("job_id").isNotNull()), "job_id")
    counts = kept.groupBy(F.upper(F.trim("skill_abr")).alias("skill_abr"), "job_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    sink = _merge_sink(table_path, ["skill_abr", "job_id"], [F.col("rows")])
    return _start(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def skill_counts(per_job: DataFrame) -> DataFrame:
    """Rows and distinct jobs per skill code from the merged (skill, job, rows) table."""
    return per_job.groupBy("skill_abr").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("postings")
    )


def stream_top_titles_by_industry(
    spark: SparkSession,
    postings_source: str,
    industries_source: str,
    pairs_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    **read,
) -> StreamingQuery:
    """Pair arriving postings with arriving industry links on job_id, whichever comes first
    (a stream-stream inner join; both sides stay in the state store), and append each batch's
    pair counts per (industry, title) under its batch id. Rewriting a batch id on replay keeps
    the counts exact; :func:`top_titles_from_pair_counts` turns them into the report."""
    p = read_stream(spark, postings_source, "job_postings", **read).where(F.col("job_id").isNotNull())
    p = p.select(F.col("job_id").alias("p_job_id"), F.trim("title").alias("title"))
    ji = read_stream(spark, industries_source, "job_industries", **read)
    ji = loads.load_job_industries(ji)
    pairs = p.join(ji, p.p_job_id == ji.job_id, "inner").select("industry_id", "title")

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("industry_id", "title").agg(F.count(F.lit(1)).alias("nb_offres"))
        (
            counts.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(pairs_path)
        )

    return _start(pairs.writeStream.outputMode("append").foreachBatch(sink), checkpoint, trigger)


def top_titles_from_pair_counts(pair_counts: DataFrame, n: int = 10) -> DataFrame:
    """The top-titles report from per-batch (industry, title) pair counts."""

    totals = pair_counts.groupBy("industry_id", "title").agg(F.sum("nb_offres").cast("bigint").alias("nb_offres"))
    order = [F.col("nb_offres").desc(), F.col("title").asc_nulls_last()]
    return top_rows_per_group(totals, "industry_id", order, n).select("industry_id", "title", "nb_offres")
