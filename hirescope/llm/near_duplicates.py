"""Near-copies of documents by BagMinHash.

A document is the bag of its five-word shingles with their counts. Each unit of weight of each
shingle carries Poisson processes of points, one for each signature component; the smallest point
of a component is equal in two documents with a probability of exactly their weighted Jaccard
similarity. The weight axis is divided into intervals of doubling length, so a shingle that occurs
often costs a few processes, not one for each occurrence.

Signatures are banded. Documents that share a band are compared with leaders of it, not with each
other, which joins large groups of near-copies at little cost. Whatever bands still hold several
classes is then searched exactly: two similar bags share one of their rarest shingles, so those with
a rare shingle in common are compared. A link counts when the bags themselves are similar enough.
Texts with the same bag are one node throughout, so exact copies never meet in a band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.graph import components
from hirescope.session import scratch_path

from .decontamination import LOWER
from .quality import SPACE
from .text_arrays import flat, mix, owners, runs, segment_hashes, text_slices, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
# Leaders of a band, which its nodes are compared with before the exact search. They change its cost only.
LEADERS = 4
# Each gram of a bag flips one of so many bits, in words of 64.
SKETCH_WORDS = 16
# Shingles are ordered by how often their hash range occurs.
RANGE_BITS = 20
# Nodes with the same rare shingle are compared in blocks of about this many.
BLOCK = 1000
# Each rare shingle carries so many of those before it, to tell whether a pair has met already.
BEFORE = 4
# Each file that a task keeps costs time, so fewer texts than this for each shuffle partition are kept in fewer files.
TEXTS_PER_TASK = 1000

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle hash, count), sorted. Words are split at white space, A-Z in lower case; a
    text of fewer than five words has one shingle of them all, one without words none."""
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends = runs(~SPACE[data])
    words, text = segment_hashes(data, starts, ends), owners(starts, offsets)
    n = np.bincount(text, minlength=len(texts))
    shingles = window_hashes(words, SHINGLE)
    inside = text[: len(shingles)] == text[SHINGLE - 1 :] if len(shingles) else np.zeros(0, bool)
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    first = np.searchsorted(text, short)
    joined = n[short].astype(np.uint64)
    for i in range(SHINGLE - 1):
        some = n[short] > i
        joined[some] = mix(joined[some] * GOLDEN + words[first[some] + i])
    text = np.concatenate((text[: len(shingles)][inside], short))
    shingles = np.concatenate((shingles[inside], joined))
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    at = np.flatnonzero(new)
    return text[at], shingles[at], np.diff(at, append=len(text))


def signatures(text: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n: int, size: int) -> np.ndarray:
    """The smallest point of each component for each text (infinite without shingles)."""
    out = np.full(n * size, np.inf)
    # Intervals [0,1), [1,2), [2,4), [4,8) .. of the weight axis, as far as the count reaches.
    last = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64)
    entry = np.repeat(np.arange(len(text)), last + 1)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(last + 1) - last - 1, last + 1)
    low, length = np.where(level > 0, 2.0 ** (level - 1), 0), np.where(level > 1, 2.0 ** (level - 1), 1)
    weight = np.bincount(text, counts, n)
    reach = np.log(size) + 3
    seeds = mix(shingles[entry] + level.astype(np.uint64) * GOLDEN)
    owner = text[entry]
    count = counts[entry]
    todo = np.arange(len(entry))
    while len(todo):
        # Points beyond the limit cannot be the smallest of a component that has any within it.
        limit = reach / np.maximum(weight, 1)
        live, seed, time = todo, seeds[todo], np.zeros(len(todo))
        while len(live):
            seed = mix(seed + GOLDEN)
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (size * length[live])
            near = time <= limit[owner[live]]
            live, seed, time = live[near], seed[near], time[near]
            other = mix(seed ^ GOLDEN)
            at = low[live] + (other >> np.uint64(32)).astype(np.float64) * 2.0**-32 * length[live]
            valid = at < count[live]
            component = ((other & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(out, owner[live[valid]] * size + component[valid], time[valid])
        open_ = np.isinf(out.reshape(n, size)).any(1) & (weight > 0)
        todo = todo[open_[owner[todo]]]
        reach *= 2
    return out.reshape(n, size)


def sketch(texts: pa.Array) -> pa.Array:
    """For each text the ``node`` that stands for its bag, the bag's ``size``, its ``bands``, the
    ``grams``: 32-bit shingle hashes, each with its occurrence mixed in, sorted, and their ``bits``."""
    n = len(texts)
    text, shingles, counts = bags(texts)
    points = signatures(text, shingles, counts, n, BANDS * ROWS).view(np.uint64).reshape(n * BANDS, ROWS)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), n)
    for i in range(ROWS):
        bands = mix(bands * GOLDEN + points[:, i])
    each = np.repeat(np.arange(len(text)), counts)
    nth = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = (mix(shingles[each] + nth.astype(np.uint64) * GOLDEN) >> np.uint64(32)).astype(np.uint32)
    offsets = np.searchsorted(text[each], np.arange(n + 1))
    grams = grams[np.lexsort((grams, text[each]))]
    sizes = np.diff(offsets)
    flips = text[each] * (64 * SKETCH_WORDS) + (grams % np.uint32(64 * SKETCH_WORDS)).astype(np.int64)
    bits = np.packbits((np.bincount(flips, minlength=n * 64 * SKETCH_WORDS) & 1).astype(np.uint8)).view(np.int64)
    node = np.zeros(n, np.uint64)
    full = sizes > 0
    if full.any():
        node[full] = mix(np.add.reduceat(mix(shingles * GOLDEN + counts.astype(np.uint64)), np.searchsorted(text, np.flatnonzero(full))))
    empty = pa.array(~full)
    bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64)))
    bits = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(bits))
    grams = pa.array([grams[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
    return pa.StructArray.from_arrays(
        [pa.array(node.view(np.int64), mask=~full), pa.array(sizes.astype(np.int64)), bands, grams, bits], ["node", "size", "bands", "grams", "bits"])


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two bags."""
    both = np.sort(np.concatenate((np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32))))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(len(both) - shared, 1)


def linked(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``pairs`` whose bags ``a`` and ``b`` have a similarity of at least SIMILARITY."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similarity(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())

    left = nodes.select(F.col("node").alias("a"), F.col("grams").alias("grams_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("grams").alias("grams_b"))
    return pairs.join(left, "a").join(right, "b").where(compare("grams_a", "grams_b") >= SIMILARITY).select(*pairs.columns)


def leader_pairs(members: DataFrame) -> DataFrame:
    """For each (band, node, size, class) member a few pairs of nodes of different classes: ``a``,
    ``class_a``, ``b``, ``class_b``.

    Each band of several classes has LEADERS leaders. A node is paired, for each of these ranks, with
    the leader that most of its bands share."""
    rank = lambda i: F.xxhash64(F.lit(i), "node")
    lead = members.groupBy("band").agg(
        F.min("class").alias("low"), F.max("class").alias("high"),
        *[F.min_by(F.struct("node", "size", "class"), rank(i)).alias(f"lead{i}") for i in range(LEADERS)])
    leaders = F.array(*[F.struct(F.lit(i).alias("rank"), F.col(f"lead{i}").alias("to")) for i in range(LEADERS)])
    lead = lead.where("low < high").select("band", leaders.alias("leaders"))
    near = members.join(lead, "band").select("node", "size", "class", F.explode("leaders").alias("l"))
    near = near.select("node", "size", "class", "l.rank", "l.to").where("class != to.class")
    near = near.where((F.col("size") >= SIMILARITY * F.col("to.size")) & (F.col("to.size") >= SIMILARITY * F.col("size")))
    near = near.select("rank", F.struct("node", "class").alias("one"), F.struct("to.node", "to.class").alias("other"))
    shared = near.groupBy("one", "rank", "other").agg(F.count("*").alias("n"))
    best = shared.groupBy("one", "rank").agg(F.max_by("other", F.struct("n", "other")).alias("other"))
    pairs = best.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()
    return pairs.select(
        F.col("a.node").alias("a"), F.col("a.class").alias("class_a"), F.col("b.node").alias("b"), F.col("b.class").alias("class_b"))


def range_counts(nodes: DataFrame) -> np.ndarray:
    """How many grams of ``nodes`` lie in each range of hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RANGE_BITS, np.int64)
        for batch in batches:
            for grams in batch["grams"]:
                np.add.at(total, np.frombuffer(grams.as_py(), np.uint32) >> np.uint32(32 - RANGE_BITS), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"range": at, "n": total[at]})

    counts = nodes.select("grams").mapInArrow(count, "range long, n long").groupBy("range").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << RANGE_BITS, np.int64)
    out[counts["range"].to_numpy()] = counts["n"].to_numpy()
    return out


def rare_grams(nodes: DataFrame) -> DataFrame:
    """(node, size, class, bits, gram, left, before) of the rarest grams of each node, as many as it takes
    for two similar nodes to share one. ``left`` counts the node's grams from this one on, in order of
    rarity; ``before`` holds the last few ahead of it. Grams that no other node can have are left out."""
    counts = nodes.sparkSession.sparkContext.broadcast(range_counts(nodes))

    @F.arrow_udf("array<struct<gram long, left long, before array<int>>>")
    def rarest(bags: pa.Array) -> pa.Array:
        grams, left, offsets = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], [0]
        for bag in bags:
            all_ = np.frombuffer(bag.as_py(), np.uint32)
            n = counts.value[all_ >> np.uint32(32 - RANGE_BITS)]
            first = np.lexsort((all_, n))[: len(all_) - int(np.ceil(SIMILARITY * len(all_) - 1e-6)) + 1]
            at = np.flatnonzero(n[first] > 1)
            grams.append(all_[first[at]])
            left.append(len(all_) - at)
            offsets.append(offsets[-1] + len(at))
        grams, offsets = np.concatenate(grams), np.array(offsets)
        at = np.arange(len(grams))
        n = np.minimum(at - np.repeat(offsets[:-1], np.diff(offsets)), BEFORE)
        ends = np.cumsum(n)
        earlier = grams[np.repeat(at - ends, n) + np.arange(n.sum())]
        before = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(earlier.view(np.int32)))
        found = pa.StructArray.from_arrays([pa.array(grams.astype(np.int64)), pa.array(np.concatenate(left)), before], ["gram", "left", "before"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)

    return nodes.select("node", "size", "class", "bits", F.explode(rarest("grams")).alias("g")).select("node", "size", "class", "bits", "g.*")


def rare_pairs(nodes: DataFrame) -> DataFrame:
    """All pairs of ``nodes`` (node, size, class, grams, bits) of different classes that may be similar,
    as ``leader_pairs`` gives them.

    Grams that only one of two bags has flip a bit of one only, so bags differ in at least as many grams
    as bits. This tells most pairs apart that share a gram but are not similar, and never others.

    Of two nodes of different classes one at least is not of the class that most nodes with their
    shared gram have. Only such nodes look for others, so a large class is never paired with itself.

    Similar nodes share many rare grams. They meet at the first of them; at later ones, a shared gram
    just before shows that they have met."""
    rare = rare_grams(nodes).checkpoint()
    by_class = rare.groupBy("gram", "class").agg(F.count("*").alias("n"))
    by_gram = by_class.groupBy("gram").agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("classes"))
    by_gram = by_gram.where("classes > 1").select("gram", "main", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    rare = rare.join(by_gram, "gram").coalesce(nodes.count() // TEXTS_PER_TASK + 1).checkpoint()
    one = rare.where("class != main").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    one = one.select("gram", "block", F.struct("node", "class").alias("one"), F.col("size").alias("one_size"), F.col("left").alias("one_left"), F.col("bits").alias("one_bits"), F.col("before").alias("one_before"))
    other = rare.select("gram", F.pmod(F.xxhash64("node"), "blocks").alias("block"), F.struct("node", "class").alias("other"), (F.col("class") == F.col("main")).alias("in_main"), "size", "left", "bits", "before")
    # Similar nodes share so many grams that the first shared one has at least as many from it on.
    shared = SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("one_size")) - 1e-6
    pairs = one.join(other, ["gram", "block"]).where(F.col("one.class") != F.col("other.class")).where(F.least("left", "one_left") >= shared)
    different = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("one_bits")[i])) for i in range(SKETCH_WORDS))
    pairs = pairs.where(different <= (1 - SIMILARITY) / (1 + SIMILARITY) * (F.col("size") + F.col("one_size")) + 1e-6)
    pairs = pairs.where(F.col("in_main") | (F.col("one.node") < F.col("other.node"))).where(~F.arrays_overlap("before", "one_before"))
    pairs = pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()
    return pairs.select(
        F.col("a.node").alias("a"), F.col("a.class").alias("class_a"), F.col("b.node").alias("b"), F.col("b.class").alias("class_b"))


def similar_nodes(rows: DataFrame) -> DataFrame:
    """(node, component) of the nodes that share a band, from (node, size, bands, grams, bits)."""
    in_bands = rows.select(F.explode("bands").alias("band"), "node", "size")
    shared = in_bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    tasks = rows.count() // TEXTS_PER_TASK + 1
    members = in_bands.join(shared.select("band"), "band").distinct().coalesce(tasks).checkpoint()
    nodes = rows.select("node", "size", "grams", "bits").join(members.select("node").distinct(), "node", "left_semi")
    nodes = nodes.dropDuplicates(["node"]).coalesce(tasks).checkpoint()

    def merged(classes: DataFrame, pairs: DataFrame) -> DataFrame:
        links = linked(pairs, nodes).select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
        found = components(links, tasks).withColumnRenamed("node", "class")
        if found.isEmpty():
            return classes
        classes = classes.join(found, "class", "left").select("node", F.coalesce("component", "class").alias("class"))
        return classes.coalesce(tasks).checkpoint()

    classes = nodes.select("node", F.col("node").alias("class"))
    classes = merged(classes, leader_pairs(members.withColumn("class", F.col("node"))))
    classed = members.join(classes, "node")
    mixed = classed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    open_ = classed.join(mixed.select("band"), "band").select("node", "class").distinct()
    classes = merged(classes, rare_pairs(nodes.join(open_, "node").coalesce(tasks).checkpoint()))
    return classes.withColumnRenamed("class", "component")


def with_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``class_id``, ``class_size``) for each document. The class holds all documents
    that are linked by similarities of at least SIMILARITY, directly or through others; its id is
    the smallest document id in it.

    NULL texts and texts without words are in no class with others: their class id is their own
    id. Repeated rows are members each; a class whose ids are all NULL has a NULL id."""
    spark = docs.sparkSession

    @F.arrow_udf("node long, size long, bands array<long>, grams binary, bits array<long>")
    def sketches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([sketch(part) for part in text_slices(texts)])

    path = scratch_path(spark, "near-duplicates")
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), sketches(F.col(f"`{text}`")).alias("s"))
    rows.select("doc_id", "s.*").write.parquet(path)
    rows = spark.read.parquet(path)
    members = rows.select("doc_id", "node")
    found = similar_nodes(rows.where("node is not null").drop("doc_id"))
    by_node = members.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    classes = by_node.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    totals = classes.groupBy("component").agg(F.min("first").alias("class_id"), F.sum("n").alias("class_size"))
    classes = classes.join(totals.where("class_size > 1"), "component").select("node", "class_id", "class_size")
    return members.join(classes, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents whose class has one with a smaller id. Documents without an
    id are kept, as are repeated rows of the document that stays."""
    gone = with_class(docs, doc_id, text).where("doc_id != class_id").select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs[doc_id] == gone["__gone"], "left_anti")
