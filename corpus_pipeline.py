"""From raw documents to token files: quality, near-copies, benchmark texts, mix, tokens.

Each stage takes (spark, docs, folder) and returns a DataFrame. It is written as Parquet and read
again as the next stage's documents, so a lost executor never repeats an earlier stage. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.llm import decontamination, mixing, near_duplicates, quality, token_files
from hirescope.llm.queries import read
from hirescope.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs, quality.train(docs, read(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.sample_mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return token_files.read_tokens(token_files.write_tokens(docs), with_ids=False)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages in order to the folder's documents."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
