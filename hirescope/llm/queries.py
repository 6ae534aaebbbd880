"""Corpus jobs over a folder of Parquet tables: ``fn(spark, folder)``.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html) are the inputs. Each job applies one operator of this
package to its whole table and returns a row for each document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, html_text, language, mixing, near_duplicates, packing, quality, repeated_text, secrets, token_files, warc


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reads them back: where each document's ids start,
    how many there are, and their checksum."""
    return token_files.read_tokens(token_files.write_tokens(read(spark, folder, "documents")), with_ids=False)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text. ``items_sha256`` is the digest of the found
    items' ids, joined by commas."""
    found = decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each page and its length in characters."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-copies that each document belongs to, and the class's size."""
    return near_duplicates.with_class(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule outcome and classifier verdict for each document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, read(spark, folder, "labels"))
    return quality.assess(docs, model, "q").select("doc_id", "q.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's cell in the mix, its probability to be kept and whether it is."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    return mixing.with_probability(docs, "m").select("doc_id", "m.*")


def is_held_out(doc_id: str) -> Column:
    """A quarter of the documents, by checksum of the id, that never trains the language model."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; models learn from documents not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~is_held_out("doc_id")))
    found = language.with_language(docs.select("doc_id", "text"), model, "l")
    return found.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), F.col("l.lang").alias("lang_pred"), "l.score", "l.entropy", "l.rejected")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC archives and reads their records back."""
    records = warc.read_archives(warc.write_archives(read(spark, folder, "pages")))
    return records.where("gap_start is null").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is passages found elsewhere too, and the rest with its digest. Half
    characters at the ends of removed passages are shown as U+FFFD in ``text``."""
    found = repeated_text.without_repeats(read(spark, folder, "documents").select("doc_id", "text"), "r")
    removed = F.aggregate("r.removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return found.select(
        "doc_id", "r.n_bytes", removed.alias("n_removed"), F.size("r.removed").cast("long").alias("n_spans"),
        F.sha2("r.kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("r.kept").cast("string")).alias("text"))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials found in each document: counts by pattern, a digest of the patterns' spans,
    and all spans."""
    found = secrets.with_secrets(read(spark, folder, "documents").select("doc_id", "text"), "s")
    of = lambda kind: F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("long")
    patterns = F.filter("s", lambda x: x["kind"] != "random")
    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(span_list(patterns), 256).alias("base_sha256"), span_list(F.col("s")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences that hold the sources by their shares: a row for each piece
    of a document, with its place in the document and in its sequence."""
    return packing.pack(read(spark, folder, "documents"), with_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
