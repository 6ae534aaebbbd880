"""Sampling a corpus to target shares of sources, languages and topics.

Each document has a weight, the number of its words. The weights are added up by (source, language,
topic) and raked by iterative proportional fitting: each cell's factor is scaled until the sums for
every source, language and topic have their target shares. Documents are then kept with
probabilities in proportion to their cell's factor, scaled so that the sample has the wanted size.
A cell that would need more words than it has is kept whole.

Topics are those of a k-means clustering of hashed words over all texts. Tasks add up the vectors
nearest to each centre, so only the centres meet on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import scratch_path

from .quality import SPACE
from .text_arrays import flat, owners, runs, segment_hashes, text_slices

MARGINS = ("source", "lang", "topic")
# Without explicit targets, shares are raised to this power, which lifts small groups.
TEMPER = 0.7
SWEEPS = 12
# The share of all words that the sample keeps.
KEEP = 0.7
TOLERANCE = 0.005
# So many cells share a partition. If that is all of them, they are joined and grouped without a shuffle.
CELLS_PER_TASK = 10_000

# The vectors of so many texts, added up by the tasks that read them, meet in one task.
TEXTS_PER_TASK = 10_000
TOPICS = 8
WORD_BITS = 10
# Texts whose vectors are held at once, and the unit of their whole-number sums, which are the same
# in any order.
VECTOR_ROWS = 1024
UNIT = 1 << 20


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each word."""
    data, offsets = flat(texts)
    starts, ends = runs(~SPACE[data])
    return owners(starts, offsets), (segment_hashes(data, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def unit_vectors(text: np.ndarray, hashed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A unit vector of hashed word counts (square roots) for each of ``n`` texts, and its number of words."""
    counts = np.bincount(text << WORD_BITS | hashed, minlength=n << WORD_BITS).reshape(n, -1)
    vectors = np.sqrt(counts, dtype=np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9), counts.sum(1)


def word_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return unit_vectors(*hashed_words(texts), len(texts))


def packed_vectors(packed: list[bytes]) -> np.ndarray:
    """The unit vectors of texts given as their words' hashes, 16 bits each."""
    text = np.repeat(np.arange(len(packed)), [len(x) // 2 for x in packed])
    return unit_vectors(text, np.frombuffer(b"".join(packed), np.uint16).astype(np.int64), len(packed))[0]


def fit_topics(docs: DataFrame, text: str = "text", topics: int = TOPICS, rounds: int = 20) -> np.ndarray:
    """Centres of ``topics`` clusters over all texts, copies included; one centre at zero if there is
    no text with words. The first centres are different texts."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            owner, hashed = hashed_words(part)
            at = np.searchsorted(owner, np.arange(len(part) + 1))
            out += [hashed[a:b].astype(np.uint16).tobytes() for a, b in zip(at, at[1:])]
        return pa.array(out, pa.binary())

    path = scratch_path(docs.sparkSession, "topics")
    docs.select(pack(F.col(f"`{text}`")).alias("words")).write.parquet(path)
    words = docs.sparkSession.read.parquet(path).where(F.octet_length("words") > 0)
    first = words.groupBy(F.xxhash64("words").alias("hash")).agg(F.min("words").alias("words")).orderBy("hash").limit(topics).collect()
    if not first:
        return np.zeros((1, 1 << WORD_BITS), np.float32)
    centres = packed_vectors([bytes(x.words) for x in first])
    tasks = words.count() // TEXTS_PER_TASK + 1

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            total = np.zeros(centres.shape, np.int64)
            for batch in batches:
                for i in range(0, len(batch), VECTOR_ROWS):
                    vectors = packed_vectors(batch["words"].slice(i, VECTOR_ROWS).to_pylist())
                    nearest = (vectors @ centres.T).argmax(1)
                    whole = np.rint(vectors * UNIT).astype(np.int64)
                    for k in np.unique(nearest):
                        total[k] += whole[nearest == k].sum(0)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"at": at, "total": total.ravel()[at]})

        sums = words.mapInArrow(add_up, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).coalesce(tasks).toArrow()
        total = np.zeros(centres.size)
        total[sums["at"].to_numpy()] = sums["total"].to_numpy()
        total = total.reshape(centres.shape)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        moved = np.where(length > 0, total / np.maximum(length, 1), centres).astype(np.float32)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def with_topic(docs: DataFrame, centres: np.ndarray, into: str, text: str = "text") -> DataFrame:
    """``docs`` with one more column ``into``: a struct of the text's ``topic`` (a number as text)
    and its ``n_words``. NULL counts as the empty text, which has topic 0."""
    shared = docs.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("topic string, n_words long")
    def assign(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            vectors, n = word_vectors(part)
            topic = (vectors @ shared.value.T).argmax(1)
            out.append(pa.StructArray.from_arrays([pa.array(topic).cast(pa.string()), pa.array(n)], ["topic", "n_words"]))
        return pa.concat_arrays(out)

    return docs.withColumn(into, assign(F.col(f"`{text}`")))


def tempered(cells: DataFrame, margin: str, power: float = TEMPER) -> DataFrame:
    """Target shares of a margin: its present shares raised to ``power``."""
    shares = cells.groupBy(margin).agg(F.pow(F.sum("n_words"), F.lit(power)).alias("share"))
    total = shares.agg(F.sum("share").alias("total"))
    return shares.crossJoin(total).select(margin, (F.col("share") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], sweeps: int = SWEEPS) -> DataFrame:
    """``cells`` (MARGINS, ``n_words``) with the ``factor`` that gives every margin its target
    shares (margin, ``share``), relative to their sum.

    A value without a target, or with one of 0, gets factor 0. If the targets contradict each other
    the fit ends after ``sweeps``; the last margin is then met and the others as nearly as
    possible."""
    cells = cells.where("n_words > 0").withColumn("factor", F.lit(1.0))
    tasks = cells.count() // CELLS_PER_TASK + 1
    for margin in MARGINS:
        share = targets[margin].select(margin, F.col("share").alias(f"{margin}_share"))
        cells = cells.join(share, margin, "left").fillna(0.0, [f"{margin}_share"])
    cells = cells.coalesce(tasks).checkpoint().coalesce(tasks)
    columns = cells.columns
    for _ in range(sweeps):
        for margin in MARGINS:
            now = F.sum(F.col("n_words") * F.col("factor")).over(Window.partitionBy(margin))
            cells = cells.withColumn("now", now).withColumn("before", F.col("factor"))
            cells = cells.withColumn("factor", F.when(F.col("now") > 0, F.col("before") * F.col(f"{margin}_share") / F.col("now")).otherwise(0.0))
            cells = cells.withColumn(f"{margin}_off", F.when(F.col("factor") > 0, F.abs(F.col("factor") / F.col("before") - 1)).otherwise(0.0))
        # After the first margin all sums are shares: if the others hardly change, all of them fit.
        off = F.greatest(*[F.col(f"{m}_off") for m in MARGINS[1:]])
        cells = cells.select(*columns, off.alias("off")).coalesce(tasks).checkpoint().coalesce(tasks)
        worst = cells.agg(F.max("off")).first()[0]
        cells = cells.drop("off")
        if worst is None or worst < TOLERANCE:
            break
    return cells.select(*MARGINS, "n_words", "factor")


def scale_for(factors: DataFrame, keep: float) -> float:
    """The scale at which probabilities ``min(1, scale * factor)`` keep about ``keep`` of all words."""
    some = factors.where("factor > 0")
    low, high, total = some.agg(F.min("factor"), F.max("factor"), F.sum("n_words")).first()
    if not total:
        return 1.0
    scales = np.geomspace(1 / high, 1 / low, 100).tolist()
    kept = some.agg(*[F.sum(F.col("n_words") * F.least(F.lit(1.0), F.col("factor") * s)) for s in scales]).first()
    return float(np.interp(keep * total, list(kept), scales))


def with_probability(docs: DataFrame, into: str, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                     lang: str = "lang", targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP,
                     seed: int = 1) -> DataFrame:
    """``docs`` with one more column ``into``: a struct of ``source``, ``lang``, ``topic``,
    ``n_words``, the ``probability`` to keep the document, and ``kept``, drawn with it.

    ``targets`` gives shares by margin and value; margins left out are tempered. NULL counts as the
    value ''. Documents without words are never kept. The draw depends on the id, the text and
    ``seed`` alone, so equal rows share it."""
    spark = docs.sparkSession
    kept = [F.col(f"`{c}`") for c in docs.columns]
    named = with_topic(docs, fit_topics(docs, text), "__t", text)
    value = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    named = named.select(*kept, F.struct(value(source).alias("source"), value(lang).alias("lang"), "__t.topic", "__t.n_words").alias("__m"))
    cells = named.groupBy(*[F.col(f"__m.{m}").alias(m) for m in MARGINS]).agg(F.sum("__m.n_words").alias("n_words")).checkpoint()
    tasks = cells.count() // CELLS_PER_TASK + 1
    cells = cells.coalesce(tasks)
    wanted = {
        m: spark.createDataFrame(list(targets[m].items()), f"{m} string, share double") if targets and m in targets else tempered(cells, m)
        for m in MARGINS
    }
    factors = rake(cells, {m: t.coalesce(tasks).checkpoint().coalesce(tasks) for m, t in wanted.items()})
    scale = scale_for(factors, keep)
    # Written out, the table's size is known to the planner, which broadcasts it only if small.
    path = scratch_path(spark, "mixing")
    factors.select(F.struct(*MARGINS).alias("__cell"), F.least(F.lit(1.0), F.col("factor") * scale).alias("__p")).write.parquet(path)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{text}`")), F.lit(1 << 40)) / float(1 << 40)
    cell = F.struct(*[F.col(f"__m.{m}").alias(m) for m in MARGINS])
    joined = named.withColumn("__cell", cell).join(spark.read.parquet(path), "__cell", "left")
    p = F.coalesce("__p", F.lit(0.0))
    return joined.select(*kept, F.struct("__m.*", p.alias("probability"), (draw < p).alias("kept")).alias(into))


def sample_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents that the draw keeps; columns stay as they are."""
    return with_probability(docs, "__mix", **options).where("__mix.kept").select(*[F.col(f"`{c}`") for c in docs.columns])
