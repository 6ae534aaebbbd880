"""Packing documents into sequences of one length whose tokens come from the sources in target
proportions.

Each source is a queue. A queue is owed its share of every sequence and is served, by turns, when
what it is owed pays for the rest of its first document or for a piece of GRAIN tokens. What it is
still owed, or has had too much, is carried to the next sequence. The same account is kept between
blocks of sequences, which tasks fill independently of each other, so no queue, however long, has to
pass through one task.

Every token gets a place and only the last few sequences are shorter: what is left for them is split
into lengths that are powers of two, so nothing needs padding.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import scratch_path

from .text_arrays import text_slices
from .word_tokens import WordEncoder

SEQUENCE = 4096
END_OF_DOCUMENT = 2
GRAIN = 256
# The sources with the most documents have a queue each; all others share the last one.
QUEUES = 256
# A task holds one block of this many tokens at most.
BLOCK_TOKENS = 1 << 26
BROADCAST_STARTS = 200_000


@functools.lru_cache(1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def lengths(tokens: int, sequence: int) -> list[int]:
    """The lengths of the last sequences, for fewer tokens than fill one: powers of two."""
    return [1 << bit for bit in reversed(range(sequence.bit_length())) if tokens >> bit & 1]


def deal(size: int, left: np.ndarray, weights: np.ndarray, owed: np.ndarray) -> np.ndarray:
    """How many of ``size`` tokens each queue gives, by its weight as long as it has any ``left``.

    ``owed``, the fractions carried from one call to the next, is updated."""
    space, room = float(size), np.maximum(left - owed, 0)
    while space > 1e-6 and (active := np.where(room > 1e-6, weights, 0)).any():
        part = np.minimum(space * active / active.sum(), room)
        owed += part
        room -= part
        space -= part.sum()
    given = np.clip(np.floor(owed), 0, left).astype(np.int64)
    while missing := size - int(given.sum()):
        step = 1 if missing > 0 else -1
        can = given < left if step > 0 else given > 0
        given[np.argmax(np.where(can, step * (owed - given), -np.inf))] += step
    owed -= given
    return given


def block_ends(totals: np.ndarray, weights: np.ndarray, sequence: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each block its first sequence, and for each queue the tokens dealt out up to its end."""
    full = int(totals.sum()) // sequence
    blocks = max(1, min(blocks, full))
    first = np.arange(blocks + 1) * full // blocks
    ends, owed = np.zeros((blocks, len(totals)), np.int64), np.zeros(len(totals))
    done = np.zeros(len(totals), np.int64)
    for block in range(blocks - 1):
        done = done + deal(int(first[block + 1] - first[block]) * sequence, totals - done, weights, owed)
        ends[block] = done
    ends[-1] = totals
    return first[:-1], ends


def fill(queues: dict[int, deque], sizes: list[int], grain: int) -> Iterator[tuple[int, int, tuple, int, int]]:
    """Deals the documents of one block, (tokens, ..) each, to sequences of the given ``sizes``, which
    hold exactly all of them: (sequence, offset, document, begin, end) for each piece. A queue's share
    of each sequence is its share of the block."""
    left = {q: sum(d[0] for d in docs) for q, docs in queues.items()}
    share = {q: n / sum(left.values()) for q, n in left.items()}
    begun = dict.fromkeys(queues, 0)
    owed = dict.fromkeys(queues, 0.0)
    turn = list(queues)
    for index, size in enumerate(sizes):
        offset = 0

        def serve(q: int, most: int) -> tuple[int, int, tuple, int, int]:
            nonlocal offset
            doc, begin = queues[q][0], begun[q]
            end = min(doc[0], begin + most, begin + size - offset)
            piece = index, offset, doc, begin, end
            offset += end - begin
            owed[q] -= end - begin
            left[q] -= end - begin
            begun[q] = end
            if end == doc[0]:
                queues[q].popleft()
                begun[q] = 0
            return piece

        turn = [q for q in turn if left[q]]
        for q in turn:
            owed[q] += size * share[q]
        for q in turn:
            while left[q] and offset < size and owed[q] >= min(queues[q][0][0] - begun[q], grain):
                yield serve(q, int(owed[q]))
        while offset < size:
            q = max((q for q in turn if left[q]), key=owed.__getitem__)
            yield serve(q, size)
        turn.append(turn.pop(0))


def token_queues(docs: DataFrame, queues: list[str | None], folder: str, definition: str, doc_id: str, text: str, source: str) -> DataFrame:
    """Encodes all documents: ``doc_id``, ``queue``, ``ids``, ``n`` tokens, and the place in the queue
    as the ``part`` of the table and the tokens ``before`` it there."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((definition, {s: i for i, s in enumerate(queues)}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, known = shared.value
        encoder, before, part = _encoder(definition), defaultdict(int), TaskContext.get().partitionId()
        end = np.array([END_OF_DOCUMENT], encoder.kind).tobytes()
        for batch in batches:
            done = 0
            for texts in text_slices(batch["text"]):
                rows = batch.slice(done, len(texts))
                ids = [x + end for x in encoder.encode(texts.to_pylist())]
                n = [len(x) // len(end) for x in ids]
                queue = [known.get(s, len(known)) for s in rows["source"].to_pylist()]
                at = []
                for q, count in zip(queue, n):
                    at.append(before[q])
                    before[q] += count
                done += len(texts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "queue": pa.array(queue, pa.int32()), "part": pa.array([part] * len(n), pa.int32()),
                    "before": at, "n": n, "ids": pa.array(ids, pa.binary())})

    kind = dict(docs.select(F.col(f"`{doc_id}`").alias("id")).dtypes)["id"]
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").cast("string").alias("source"), F.col(f"`{text}`").cast("string").alias("text"))
    rows.mapInArrow(encode, f"doc_id {kind}, queue int, part int, before long, n long, ids binary").write.parquet(folder)
    return spark.read.parquet(folder)


def pack(docs: DataFrame, weights: dict[str | None, float] | None = None, doc_id: str = "doc_id", text: str = "text",
         source: str = "source", tokenizer: str | None = None, sequence: int = SEQUENCE, grain: int = GRAIN, with_ids: bool = True) -> DataFrame:
    """The pieces that fill the sequences: ``sequence_id`` and ``offset`` there, ``doc_id``, ``start``
    (tokens of the document before the piece), ``length``, ``doc_tokens``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and, unless left out, the ``ids``.

    ``weights`` are the sources' target shares of each sequence, by default their shares of all
    tokens, so that all queues end together. A source without a weight gets 0: it follows when the
    others have run out, as nothing is left out. Documents end with the id END_OF_DOCUMENT. A NULL or
    empty text is that id alone; documents without a source are a queue; repeated rows and ids are
    documents each. ``tokenizer`` is a definition of the tokenizers library, by default
    word_bpe_49k.json in TOKENIZER_DIR; ``sequence`` is a power of two."""
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    sources = docs.groupBy(F.col(f"`{source}`").cast("string").alias("source")).count().orderBy(F.desc("count"), "source").limit(QUEUES - 1)
    names = [r["source"] for r in sources.collect()]
    rows = token_queues(docs, names, scratch_path(spark, "packing"), definition, doc_id, text, source)

    parts = rows.groupBy("queue", "part").agg(F.sum("n").alias("tokens"), F.max(F.octet_length("ids") / F.col("n")).cast("int").alias("width"))
    totals, width, listed = np.zeros(len(names) + 1, np.int64), 2, 0
    for r in parts.groupBy("queue").agg(F.sum("tokens").alias("tokens"), F.max("width").alias("width"), F.count("*").alias("parts")).collect():
        totals[r["queue"]], width = r["tokens"], r["width"]
        listed += r["parts"]
    share = totals.astype(float) if weights is None else np.array([float(weights.get(s, 0)) for s in names] + [0.0])
    # Queues without a weight come last, but they come.
    share = np.where(share > 0, share, 1e-12 * max(share.max(), 1) * (totals > 0))
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(totals.sum()) // BLOCK_TOKENS))
    first, ends = block_ends(totals, share, sequence, blocks)
    plan = spark.sparkContext.broadcast((first, ends))
    full = int(totals.sum()) // sequence
    rest = lengths(int(totals.sum()) % sequence, sequence)

    @F.arrow_udf("array<struct<block int, begin long, end long>>")
    def cuts(queue: pa.Array, at: pa.Array, n: pa.Array) -> pa.Array:
        """The parts of a document that different blocks get."""
        _, ends = plan.value
        out = []
        for q, begin, count in zip(queue.to_pylist(), at.to_pylist(), n.to_pylist()):
            block, done, found = int(np.searchsorted(ends[:, q], begin, "right")), 0, []
            while done < count:
                end = min(count, int(ends[block, q]) - begin)
                if end > done:
                    found.append({"block": block, "begin": done, "end": end})
                    done = end
                block += 1
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("block", pa.int32()), ("begin", pa.int64()), ("end", pa.int64())])))

    def fill_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, _ = plan.value
        ends_at = [*first[1:].tolist(), full]

        def pieces(block: int, queues: dict[int, deque]) -> Iterator[pa.RecordBatch]:
            sizes = [sequence] * (ends_at[block] - int(first[block])) + (rest if block == len(first) - 1 else [])
            out: list[tuple] = []
            for index, offset, (_, doc, start, doc_tokens, ids), begin, end in fill(queues, sizes, grain):
                part = ids[begin:end]
                out.append((int(first[block]) + index, offset, doc, start + begin, end - begin, doc_tokens, zlib.crc32(part), part))
                if len(out) == 4096:
                    yield batch_of(out)
                    out = []
            if out:
                yield batch_of(out)

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            columns = dict(zip(("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids_crc32"), map(list, zip(*out))))
            columns["doc_id"] = pa.array(columns["doc_id"], doc_type)
            if with_ids:
                offsets = np.concatenate(([0], np.cumsum(columns["length"]))).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(offsets, np.concatenate([x[-1] for x in out]).astype(np.int32))
            return pa.RecordBatch.from_pydict(columns)

        doc_type = pa.null()
        current, queues = None, {}
        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for r in zip(*[batch[c].to_pylist() for c in ("block", "queue", "doc_id", "begin", "doc_tokens", "ids")]):
                if r[0] != current:
                    if queues:
                        yield from pieces(current, queues)
                    current, queues = r[0], defaultdict(deque)
                ids = np.frombuffer(r[5], f"<u{width}").astype("<u4")
                queues[r[1]].append((len(ids), r[2], r[3], r[4], ids))
        if queues:
            yield from pieces(current, queues)

    by_part = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("queue", "part", F.coalesce(F.sum("tokens").over(by_part), F.lit(0)).alias("first"))
    # A few bytes for each queue and part; beyond that Spark joins them by a shuffle.
    starts = F.broadcast(starts) if listed <= BROADCAST_STARTS else starts
    placed = rows.join(starts, ["queue", "part"]).withColumn("at", F.col("first") + F.col("before"))
    cut = placed.withColumn("cut", F.explode(cuts("queue", "at", "n"))).select(
        "cut.block", "queue", "at", "doc_id", "cut.begin", F.col("n").alias("doc_tokens"),
        F.substring("ids", F.col("cut.begin").cast("int") * width + 1, (F.col("cut.end") - F.col("cut.begin")).cast("int") * width).alias("ids"))
    kind = dict(rows.dtypes)["doc_id"]
    return cut.repartition(len(first), "block").sortWithinPartitions("block", "queue", "at").mapInArrow(
        fill_blocks, f"sequence_id long, offset long, doc_id {kind}, start long, length long, doc_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from their pieces: ``sequence_id``, ``ids`` and the ``lengths`` of the pieces,
    for attention masks that keep documents apart."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias("p")
    return pieces.groupBy("sequence_id").agg(inside).select("sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.length").alias("lengths"))
