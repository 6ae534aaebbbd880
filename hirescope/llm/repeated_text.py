"""Removing long passages that occur more than once in a corpus.

Every 400-byte string that starts at two places is removed from both, byte-exactly, whether the
places lie in one document or in two.

1. *Anchors.* Each text gets sparse anchors: 32-byte strings whose hash is the smallest within some
   400-byte window. Equal windows have equal anchors, so only windows around an anchor that occurs
   twice can repeat. An anchor's surroundings (all windows that hold it) are hashed as a whole;
   surroundings that occur twice are repeated in full and need no further work.
2. *Suffix arrays.* Of the rest, surroundings with the same anchor meet in a shard. A shard's suffix
   array is built by Larsson-Sadakane refinement, common prefixes of neighbours by Kasai's rule, and
   positions that share 400 bytes with a neighbour are repeated.
3. An anchor with more different surroundings than a shard may hold is spread over all tasks: its
   windows are counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import scratch_path

from .text_arrays import BASE, BYTE_CODES, flat, mix, owners, runs, segment_hashes, spread, text_slices

LENGTH = 400
GRAM = 32
SHARD_BYTES = 3 << 20
LARGEST_GROUP = 3000
# No UTF-8 text holds this byte; it keeps the pieces of a shard apart.
BREAK = 255


def _slide(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width``."""
    step = 1
    while 2 * step <= width:
        x = pick(x[:-step], x[step:])
        step *= 2
    return pick(x[: len(x) - (width - step)], x[width - step :]) if width > step else x


def anchors(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """For each anchor its text, the range of its surroundings there, the hash of the anchor and
    that of the surroundings (with the anchor's place in them)."""
    data, offsets = flat(texts)
    starts, ends = offsets[:-1], offsets[1:] - 1
    long = ends - starts >= LENGTH
    none = np.zeros(0, np.int64)
    if not long.any():
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    h = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)[data]
    step = 1
    while step < GRAM:
        h = h[:-step] * np.uint32(pow(0x9E3779B1, step, 1 << 32)) + h[step:]
        step *= 2
    h = ((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)) | np.uint32(1)
    width = LENGTH - GRAM + 1
    low = _slide(h, width, np.minimum)
    low[~spread(starts[long], ends[long] - LENGTH + 1, len(low))] = 0
    pad = np.zeros(width - 1, np.uint32)
    at = np.flatnonzero(_slide(np.concatenate((pad, low, pad)), width, np.maximum) == h)
    text = owners(at, offsets)
    # In periodic text all minima are equal. The first and last in each half window are enough.
    same = np.zeros(len(at) + 1, bool)
    half = at // (width // 2)
    same[1:-1] = (h[at][1:] == h[at][:-1]) & (half[1:] == half[:-1]) & (text[1:] == text[:-1])
    keep = ~(same[:-1] & same[1:])
    at, text = at[keep], text[keep]
    begin, end = np.maximum(at - LENGTH + GRAM, starts[text]), np.minimum(at + LENGTH, ends[text])
    gram = np.zeros(len(at), np.uint64)
    for i in range(GRAM):
        gram = gram * BASE + BYTE_CODES[data[at + i]]
    around = mix(segment_hashes(data, begin, end) + (at - begin).astype(np.uint64))
    return text, begin - starts[text], end - starts[text], mix(gram), around


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of all suffixes and the rank of each. Larsson-Sadakane: suffixes sorted by
    their first h bytes are refined to 2h by the ranks of what follows; groups of one are done."""
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i : n + i]
    order = np.argsort(key)
    sorted_key = key[order]
    first = np.concatenate(([True], sorted_key[1:] != sorted_key[:-1]))
    group = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = group, -1
    h = 8
    slots = np.flatnonzero(~first | np.concatenate((~first[1:], [False])))
    while len(slots):
        suffixes, own = order[slots], group[slots]
        key = own * (n + 2) + rank[np.minimum(suffixes + h, n)] + 1
        by = np.argsort(key)
        suffixes, key = suffixes[by], key[by]
        first = np.concatenate(([True], key[1:] != key[:-1]))
        order[slots] = suffixes
        group[slots] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        rank[suffixes] = group[slots]
        slots = slots[~first | np.concatenate((~first[1:], [False]))]
        h *= 2
    return order, rank[:n]


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix the length of its common prefix with the one before it in sorted order.

    Kasai's rule: if the bytes before both are equal, the length is one less than that of the
    suffix one place earlier. Only the others are compared byte by byte, all at once."""
    n = len(data)
    before = np.empty(n, np.int64)
    before[order[0]], before[order[1:]] = n, order[:-1]
    padded = np.concatenate((data, np.zeros(9, np.uint8)))
    left = np.concatenate(([0], data)).astype(np.int16)
    at = np.arange(n)
    fresh = (at == 0) | (before == 0) | (before == n) | (left[at] != left[np.minimum(before, n)])
    todo = np.flatnonzero(fresh & (before < n))
    length = np.zeros(n, np.int64)
    words = np.lib.stride_tricks.as_strided(padded, (n + 1, 8), (1, 1))
    while len(todo):
        a, b = todo + length[todo], before[todo] + length[todo]
        inside = np.maximum(a, b) < n
        todo, a, b = todo[inside], a[inside], b[inside]
        equal = words[a] == words[b]
        more = np.where(equal.all(1), 8, equal.argmin(1))
        more = np.minimum(more, n - np.maximum(a, b))
        length[todo] += more
        todo = todo[more == 8]
    starts = np.flatnonzero(fresh)
    return np.repeat(length[starts] + starts, np.diff(starts, append=n)) - at


def repeated(pieces: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(piece, start, end) of each range covered by strings of LENGTH bytes that start twice in the
    pieces."""
    data = np.frombuffer(bytes([BREAK]).join(pieces) + bytes([BREAK]), np.uint8)
    order, _ = suffix_array(data)
    prefix = common_prefixes(data, order)
    shared = prefix[order] >= LENGTH
    hit = order[shared | np.concatenate((shared[1:], [False]))]
    sizes = np.array([len(p) + 1 for p in pieces])
    starts = np.cumsum(sizes) - sizes
    piece = np.searchsorted(starts, hit, "right") - 1
    inside = hit + LENGTH <= starts[piece] + sizes[piece] - 1
    begins, ends = runs(spread(hit[inside], hit[inside] + LENGTH, len(data)))
    piece = np.searchsorted(starts, begins, "right") - 1
    yield from zip(piece.tolist(), (begins - starts[piece]).tolist(), (ends - starts[piece]).tolist())


def joined(rows: list[tuple[int, int, bytes]]) -> list[tuple[int, int, bytes]]:
    """Overlapping pieces (text, start, bytes) of a text as one, so that no place counts twice."""
    out: list[tuple[int, int, list[bytes]]] = []
    key, end = None, 0
    for text, start, data in sorted(rows):
        if text != key or start > end:
            out.append((text, start, [data]))
            key, end = text, start + len(data)
        elif start + len(data) > end:
            out[-1][2].append(data[end - start :])
            end = start + len(data)
    return [(text, start, b"".join(parts)) for text, start, parts in out]


SPANS = "key long, begin int, end int"


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges among pieces (``anchor``, ``key``, ``begin``, ``piece``) sorted by anchor.
    A shard ends with the anchor that fills it."""

    def search(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        pieces = joined(rows)
        found = list(repeated([p for _, _, p in pieces]))
        return pa.RecordBatch.from_pydict({
            "key": pa.array([pieces[i][0] for i, _, _ in found], pa.int64()),
            "begin": pa.array([pieces[i][1] + a for i, a, _ in found], pa.int32()),
            "end": pa.array([pieces[i][1] + b for i, _, b in found], pa.int32())})

    rows, size, last = [], 0, None
    for batch in batches:
        for anchor, key, begin, piece in zip(*(batch[c].to_pylist() for c in ("anchor", "key", "begin", "piece"))):
            if anchor != last and size > SHARD_BYTES:
                yield search(rows)
                rows, size = [], 0
            rows.append((key, begin, piece))
            size += len(piece)
            last = anchor
    if rows:
        yield search(rows)


def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash and place of each window of LENGTH bytes in the pieces."""
    for batch in batches:
        for i in range(0, len(batch), 500):
            part = batch.slice(i, 500)
            data, offsets = flat(part["piece"].cast(pa.large_binary()), b"\xff")
            n = np.diff(offsets) - LENGTH
            first = np.repeat(offsets[:-1], n)
            step = np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n)
            hashes = segment_hashes(data, first + step, first + step + LENGTH)
            yield pa.RecordBatch.from_pydict({
                "window": hashes.view(np.int64), "key": np.repeat(part["key"].to_numpy(), n),
                "begin": (np.repeat(part["begin"].to_numpy(), n) + step).astype(np.int32)})


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(``key``, ``begin``, ``end``) byte ranges that together cover all repeated passages of the
    texts (``key``, ``text``). Equal keys stand for equal texts, each a text of its own."""

    @F.arrow_udf("array<struct<begin int, end int, anchor long, around long>>")
    def find(column: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(column):
            text, begin, end, anchor, around = anchors(part)
            values = pa.StructArray.from_arrays(
                [pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))],
                ["begin", "end", "anchor", "around"])
            out.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)), values))
        return pa.concat_arrays(out)

    spark = texts.sparkSession
    path = scratch_path(spark, "anchors")
    texts.select("key", F.inline(find("text"))).write.parquet(path)
    places = spark.read.parquet(path)
    kinds = places.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("key", "begin", "end")).alias("one"))
    kinds = kinds.checkpoint()
    whole = places.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi").select("key", "begin", "end")

    groups = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = kinds.join(groups, "anchor").select("anchor", "kinds", "one.*")
    wanted = open_.groupBy("key").agg(F.collect_list(F.struct("anchor", "kinds", "begin", "end")).alias("places"))
    bytes_ = texts.join(wanted, "key").select("key", F.col("text").cast("binary").alias("text"), F.explode("places").alias("p"))
    pieces = bytes_.select(
        "p.anchor", "p.kinds", "key", "p.begin", F.substring("text", F.col("p.begin") + 1, F.col("p.end") - F.col("p.begin")).alias("piece"))
    path = scratch_path(spark, "pieces")
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)
    small = pieces.where(F.col("kinds") <= LARGEST_GROUP).select("anchor", "key", "begin", "piece")
    found = small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search_shards, SPANS)

    large = pieces.where(F.col("kinds") > LARGEST_GROUP).select("key", "begin", "piece")
    windows = large.mapInArrow(window_rows, "window long, key long, begin int")
    place = F.struct("key", "begin")
    twice = windows.groupBy("window").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("window")
    spread_out = windows.join(twice, "window", "left_semi").select("key", "begin", (F.col("begin") + LENGTH).alias("end"))
    return whole.unionByName(found).unionByName(spread_out)


def without_repeats(docs: DataFrame, into: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one more column ``into``: a struct of the text's ``n_bytes``, the ``removed``
    byte ranges (maximal, in order) and the ``kept`` bytes.

    NULL counts as the empty text. Kept bytes may end inside a character; they are binary."""
    keyed = docs.withColumn("__key", F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`")))
    texts = keyed.where(F.octet_length(F.col(f"`{text}`")) >= LENGTH).select(F.col("__key").alias("key"), F.col(f"`{text}`").alias("text"))
    spans = repeated_spans(texts).groupBy(F.col("key").alias("__key")).agg(F.collect_set(F.struct("begin", "end")).alias("__spans"))

    @F.arrow_udf("n_bytes long, removed array<struct<begin long, end long>>, kept binary")
    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, ranges in zip(column, spans):
            data = (text.as_py() or "").encode()
            ranges = ranges.values
            if ranges is None:
                out.append({"n_bytes": len(data), "removed": [], "kept": data})
                continue
            begin, end = (ranges.field(i).to_numpy() for i in (0, 1))
            gone = spread(begin, end, len(data))
            out.append({
                "n_bytes": len(data), "removed": [{"begin": int(a), "end": int(b)} for a, b in zip(*runs(gone))],
                "kept": np.frombuffer(data, np.uint8)[~gone].tobytes()})
        span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())]))

    result = keyed.join(spans, "__key", "left").withColumn(into, cut(F.col(f"`{text}`"), F.col("__spans")))
    return result.select(*[F.col(f"`{c}`") for c in docs.columns], into)
