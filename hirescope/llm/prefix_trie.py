"""The prefix tree of conversations: which beginnings they share, and what sharing them would save.

A conversation is the path of its turns' digests. Sorted paths are peeled: where the next path leaves
the last one, the last one is cut back from its deepest turn, one turn at a time, and each node found
this way is added to the one above, together with the conversations that end there. So nodes are found
and added up in one pass, and only one path is held.

Tasks peel ranges of the sorted paths, which may begin and end within a group of equal ones. Nodes on
the first and the last path of a range may go on in the neighbours, so their sums are set aside, two
paths for each range, and peeled once more in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import scratch_path

from .conversation_repair import batches_of, rows_of

DIGEST = 16
# Ids are joined to texts of this many before they are sent on.
IDS_IN_A_TEXT = 10_000

SUMS = ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *[(c, pa.int64()) for c in SUMS]])
OPEN = pa.struct([("part", pa.int64()), ("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("sums", pa.list_(pa.list_(pa.int64())))])
NODE_COLUMNS = "node binary, parent binary, " + ", ".join(f"{c} long" for c in SUMS)


class Node:
    __slots__ = ("hash", "size", "first", "convs", "children", "leaves", "saved", "shared")

    def __init__(self, hash_, size: int, shared: bool):
        self.hash, self.size, self.shared = hash_, size, shared
        self.first = None
        self.convs = self.children = self.leaves = self.saved = 0

    def add(self, first: int | None, convs: int, children: int, leaves: int, saved: int) -> None:
        if first is not None and (self.first is None or first < self.first):
            self.first = first
        self.convs += convs
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def sums(self) -> list:
        return [self.first, self.convs, self.children, self.leaves, self.saved]


def peel(paths: Iterable[tuple[bytes, list[int], dict[int, list]]], whole: bool) -> Iterator[tuple]:
    """Nodes of sorted ``paths``, each with the text size of its turns and, by depth, sums to add.

    Unless the paths are ``whole``, nodes on the first and last one are not returned but their sums:
    (path, sizes, sums by depth)."""
    stack: list[Node] = []
    path, first_path, first_sizes, set_aside = b"", None, [], {}

    def close(depth: int) -> Iterator[tuple]:
        while len(stack) > depth:
            node = stack.pop()
            if node.shared:
                set_aside[len(stack)] = node.sums()
                continue
            node.leaves += not node.children
            node.saved += (node.convs - 1) * node.size
            above = stack[-1] if stack else None
            yield node.hash.digest(), above.hash.digest() if above else None, len(stack), *node.sums()
            if above:
                above.add(node.first, node.convs, 1, node.leaves, node.saved)

    sizes: list[int] = []
    for new, new_sizes, sums in paths:
        depth = 0
        while path[depth * DIGEST : (depth + 1) * DIGEST] == new[depth * DIGEST : (depth + 1) * DIGEST] != b"":
            depth += 1
        begins = first_path is None
        if begins:
            first_path, first_sizes = new, new_sizes
            stack.append(Node(hashlib.md5(), 0, not whole))
        yield from close(depth + 1)
        for at in range(depth, len(new_sizes)):
            hash_ = stack[-1].hash.copy()
            hash_.update(new[at * DIGEST : (at + 1) * DIGEST])
            stack.append(Node(hash_, new_sizes[at], begins and not whole))
        for at, values in sums.items():
            stack[at].add(*values)
        path, sizes = new, new_sizes
    if whole:
        yield from close(0)
    elif first_path is not None:
        if set_aside:
            yield first_path, first_sizes, set_aside
        yield path, sizes, {depth: node.sums() for depth, node in enumerate(stack)}


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv_id, path, sizes): the digests of all turns in order and the bytes of their texts."""
    value = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).cast("binary")
    digest = F.md5(F.concat(F.md5(value(role)).cast("binary"), value(text)))
    number = F.col(f"`{conv_id}`").cast("long").alias("conv_id")
    step = F.struct(F.col(f"`{turn}`").alias("turn"), digest.alias("digest"), F.octet_length(value(text)).cast("long").alias("size"))
    rows = turns.select(number, step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(number), allowMissingColumns=True)
    steps = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return steps.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes"))


def ids_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from (node, conv_id): the digest of the ids in ascending order, joined by
    commas. Ids are joined where they lie sorted, so that a node that many conversations end at
    sends few rows to the task that digests them."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            node, ids = None, []
            for new, conv in rows_of(batches):
                if ids and (new != node or len(ids) == IDS_IN_A_TEXT):
                    yield node, ids[0], ",".join(map(str, ids))
                    ids = []
                node = new
                ids.append(conv)
            if ids:
                yield node, ids[0], ",".join(map(str, ids))

        yield from batches_of(texts(), pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            node, total = None, None
            for new, _, ids in rows_of(batches):
                if new == node:
                    total.update(b"," + ids.encode())
                    continue
                if total:
                    yield node, total.hexdigest()
                node, total = new, hashlib.sha256(ids.encode())
            if total:
                yield node, total.hexdigest()

        yield from batches_of(found(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    joined = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one on: ``conv_id`` (the
    smallest of the conversations that begin so), ``depth`` (its turns), ``parent_conv_id`` (that of the
    beginning with one turn less), ``n_convs``, ``n_children`` and ``n_leaves`` (beginnings with one turn
    more, and those below that nothing follows), ``saved_tokens`` (bytes of text that need not be read
    twice in and below it), and ``ends_sha256`` (of the ids of conversations that end here).

    Turns are equal if role and text are; NULL counts as empty. They are taken in order of ``turn``,
    NULL first, those of equal order by their digest. Conversations may be listed separately, for
    those without turns. Rows without an id belong to none. No conversations give no rows. The turns of
    one conversation are held by one task as 16-byte digests, never as texts."""
    spark = turns.sparkSession
    folder = scratch_path(spark, "prefix-tree")
    conversation_paths(turns, conversations, conv_id, turn, role, text).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    def peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def found() -> Iterator[tuple]:
            items = ((path, sizes, {len(sizes): [conv, 1, 0, 0, 0]}) for conv, path, sizes in rows_of(batches))
            for row in peel(items, whole=False):
                if len(row) > 3:
                    yield *row, None
                else:
                    path, sizes, sums = row
                    yield *[None] * len(NODE), {"part": part, "path": path, "sizes": sizes, "sums": [[d, *v] for d, v in sums.items()]}

        yield from batches_of(found(), NODE.append(pa.field("open", OPEN)))

    def peel_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = ((path, sizes, {depth: values for depth, *values in sums}) for path, sizes, sums in rows_of(batches))
        yield from batches_of(peel(items, whole=True), NODE)

    order = ["path", "conv_id"]
    in_ranges = paths.repartitionByRange(*order).sortWithinPartitions(*order)
    in_ranges.mapInArrow(peel_range, NODE_COLUMNS + ", open struct<part long, path binary, sizes array<long>, sums array<array<long>>>").write.parquet(f"{folder}/nodes")
    rows = spark.read.parquet(f"{folder}/nodes")
    rest = rows.where("open is not null").select("open.*").coalesce(1).sortWithinPartitions("part", "path").select("path", "sizes", "sums")
    nodes = rows.where("open is null").drop("open").unionByName(rest.mapInArrow(peel_rest, NODE_COLUMNS))

    ends = ids_digests(paths.select(F.unhex(F.md5("path")).alias("node"), "conv_id"))
    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
