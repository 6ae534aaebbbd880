"""Repairing the turn structure of conversations at the least cost.

A conversation should be nothing, or user and assistant by turns after an optional system message.
Each row is kept, given another role or deleted, and rows without text are inserted where one is
missing. A Viterbi search over the last role finds the cheapest edits; of equally cheap ones the
first in alphabetical order (Delete, Insert, Keep, Rerole) wins.

The search keeps one path for each last role. Paths share their beginnings in a tree whose nodes
count what follows them. Once all paths go through one node, the edits up to it are final and leave
memory, so that a conversation of any length streams through. Two paths of equal cost are compared
by all that is still open: their alphabetical order is carried from row to row.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
# The role that a repaired conversation needs next, by the initial of the last one.
NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
# Rows to insert at the end, by the last role.
MISSING_AT_END = {"": 0, "s": 2, "u": 1, "a": 0}
BATCH = 1000


@functools.lru_cache(1024)
def moves(initial: str, fault: str | None) -> list[tuple[str, str, str, int]]:
    """What can be done with a row: (last role before, edits, last role after, cost).

    Rows are inserted before one that stays, never before a deleted one: after it comes first in
    the alphabet at the same cost."""
    found = []
    for before in NEXT:
        found.append((before, "D", before, DELETE))
        if fault in ("blank", "duplicate"):
            continue
        last, cost = before, KEEP_TRUNCATED if fault == "truncated" else 0
        # A third inserted row would lead back to the same last role.
        for inserted in ("", "I", "II"):
            role = NEXT[last][0]
            if initial == role or (initial == "s" and last == ""):
                found.append((before, inserted + "K", initial, cost))
            if initial != role:
                found.append((before, inserted + "R", role, cost + REROLE))
            last, cost = role, cost + INSERT
    return found


class Step:
    """The edits that a path makes up to and including one row."""

    __slots__ = ("row", "last", "edits", "above", "below")

    def __init__(self, row, last: str, edits: str, above: Step | None):
        self.row, self.last, self.edits, self.above = row, last, edits, above
        self.below: set[Step] = set()


class Repair:
    """Takes the rows of one conversation in order and returns steps as soon as they are final."""

    def __init__(self):
        self.root = Step(None, "", "", None)
        # For each last role the cost, the alphabetical rank and the end of the best path.
        self.paths = {"": (0, 0, self.root)}

    def add(self, row, initial: str, fault: str | None) -> Iterator[Step]:
        best: dict[str, tuple] = {}
        for before, edits, after, cost in moves(initial, fault):
            if before in self.paths:
                paid, rank, _ = self.paths[before]
                option = (paid + cost, rank, edits, before)
                if after not in best or option < best[after]:
                    best[after] = option
        # What can follow nothing or a system message can follow an answer too, but for a system message.
        if "a" in best:
            for last, gain in (("", DELETE), ("s", 0)):
                if last in best and best[last][0] > best["a"][0] + gain:
                    del best[last]
        old, self.paths = self.paths, {}
        for rank, after in enumerate(sorted(best, key=lambda role: best[role][1:])):
            paid, _, edits, before = best[after]
            step = Step(row, before, edits, old[before][2])
            step.above.below.add(step)
            self.paths[after] = (paid, rank, step)
        for _, _, step in old.values():
            while not step.below and step.above:
                step.above.below.discard(step)
                step = step.above
        while len(self.root.below) == 1:
            (self.root,) = self.root.below
            self.root.above = None
            yield self.root

    def end(self) -> Iterator[Step]:
        """What is still open, and rows missing at the end."""
        def cost(role: str):
            paid, rank, _ = self.paths[role]
            return paid + MISSING_AT_END[role] * INSERT, rank

        role = min(self.paths, key=cost)
        steps = [Step(None, role, "I" * MISSING_AT_END[role], None)]
        step = self.paths[role][2]
        while step.above:
            steps.append(step)
            step = step.above
        yield from reversed(steps)


def edited(step: Step) -> Iterator[tuple]:
    """(edit, turn, role, new role, text, fault) for each edit of a step."""
    last = step.last
    for edit in step.edits:
        if edit == "I":
            yield "I", None, None, NEXT[last], "", None
            last = NEXT[last][0]
        else:
            turn, role, text, fault = step.row
            yield edit, turn, role, {"K": role, "R": NEXT[last], "D": None}[edit], text, fault


def repaired_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Edits of all conversations, from (conversation, turn, role, text, repeated) in order."""
    current, repair = None, None
    for conv, turn, role, text, repeated in rows:
        if repair is None or conv != current:
            if repair:
                yield from ((current, *e) for step in repair.end() for e in edited(step))
            current, repair = conv, Repair()
        end = text.rstrip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if repeated else None if end in SENTENCE_ENDS else "truncated"
        yield from ((conv, *e) for step in repair.add((turn, role, text, fault), role[:1], fault) for e in edited(step))
    if repair:
        yield from ((current, *e) for step in repair.end() for e in edited(step))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repair(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each edit: ``conv_id``, ``edit`` (K, R, D or I), ``turn``, ``role`` and ``text`` as
    found, ``new_role`` (NULL if deleted) and ``fault`` of the row (blank, duplicate, truncated).

    Rows are taken by turn, NULL first, then by role and text. NULL roles and texts count as empty.
    A row whose role and text were there before is a duplicate, repeated rows included. NULL ids are
    one conversation. The edits of a conversation follow each other in order within one partition,
    and a conversation is streamed, never held, by the task that repairs it."""
    value = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    named = rows.select(F.col(f"`{conv_id}`").cast("long").alias("conv_id"), F.col(f"`{turn}`").cast("long").alias("turn"), value(role).alias("role"), value(text).alias("text"))
    by_turn = F.col("turn").asc_nulls_first()
    same = Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)
    marked = named.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    ordered = marked.sortWithinPartitions("conv_id", by_turn, "role", "text", "repeated")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("conv_id", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), *[(c, pa.string()) for c in ("role", "new_role", "text", "fault")]]
        yield from batches_of(repaired_rows(rows_of(batches)), pa.schema(kinds))

    return ordered.mapInArrow(edit, "conv_id long, edit string, turn long, role string, new_role string, text string, fault string")


class Summary:
    """Adds up the edits of one conversation."""

    def __init__(self):
        self.first = self.last_turn = self.last_role = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.empty = True

    def add(self, edit: str, turn: int | None, role: str | None, new_role: str | None, text: str, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if turn is not None and turn != self.last_turn:
                self.first = turn if self.first is None else self.first
                self.last_turn, self.turns = turn, self.turns + 1
            if self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.last_role = role[:1]
        if fault:
            self.faults[fault] += 1
            self.cost += KEEP_TRUNCATED * (fault == "truncated" and edit != "D")
        if new_role is not None:
            self.text.update(f"{'' if self.empty else chr(10)}{new_role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last_turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def summaries(repaired: DataFrame) -> DataFrame:
    """For each conversation of ``repair``'s result: missing turn numbers (``gaps``), rows by fault,
    neighbours whose roles do not fit (``illegal``), ``cost``, all edits (``audit``) and the digest of
    the repaired conversation, a line ``role:text`` for each row."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            current, total = None, None
            for conv, *edit in rows_of(batches):
                if total is None or conv != current:
                    if total:
                        yield current, *total.row()
                    current, total = conv, Summary()
                total.add(*edit)
            if total:
                yield current, *total.row()

        numbers = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
        yield from batches_of(rows(), pa.schema([*[(c, pa.int64()) for c in numbers], ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    return repaired.mapInArrow(
        add_up, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
