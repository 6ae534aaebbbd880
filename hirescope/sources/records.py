"""Input files as records: the original text of each, and what it says by the declared fields.

A CSV record is a data line (quoted line ends do not end it), a JSON record an element of a file's
outer array. Records keep their text, so those that cannot be read can be set aside as they came.

JSON arrays are cut into elements while they stream through, by following quotes and braces, so an
array file of any size is read without ever being held as one value. Each element is then parsed by
Spark, which refuses repeated keys. One task cuts one file; large inputs should arrive as many files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.schemas import TableSpec

CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}
ESCAPED = re.compile(rb"\\.", re.DOTALL)
JSON_SPACE = b" \t\r\n"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def csv_records(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The data lines of CSV files with a header: one column, ``text``.

    Spark hands out the text of records that do not fit the schema, and with one column declared only
    a line of a single field fits."""
    lines = spark.read.schema("field string, record string").options(
        header=True, enforceSchema=True, multiLine=multi_line, columnNameOfCorruptRecord="record", columnPruning=False, **CSV_OPTIONS)
    return lines.csv(path).select(F.coalesce("record", "field").alias("text"))


def csv_fields(records: DataFrame, spec: TableSpec) -> DataFrame:
    """``text`` of CSV records and ``f``, their fields as strings by position; NULL if there are more or
    fewer. A record is parsed once, in a step of its own, whatever the number of fields."""
    names = [f"`{f.name}` string" for f in spec.raw_fields]
    row = F.from_csv("text", ", ".join([*names, "`__record` string"]), {**CSV_OPTIONS, "columnNameOfCorruptRecord": "__record"})
    fields = F.struct(*[F.col(f"row.{f.name}").alias(f.name) for f in spec.raw_fields])
    return records.select("text", row.alias("row")).select("text", F.when(F.col("row.__record").isNull(), fields).alias("f"))


class ArrayCutter:
    """Cuts one JSON array, given in pieces that end at a closing brace, into its elements."""

    def __init__(self):
        self.parts: list[bytes] = []
        self.depth = self.count = 0
        self.in_string = False

    def add(self, piece: bytes) -> bytes | None:
        """Takes a piece, its brace included, and returns an element if one ends there."""
        self.parts.append(piece)
        quoted = ESCAPED.sub(b"", piece).split(b'"')
        outside = quoted[self.in_string :: 2]
        self.depth += sum(p.count(b"{") - p.count(b"}") for p in outside)
        self.in_string ^= len(quoted) % 2 == 0
        if self.in_string or self.depth > 0:
            return None
        return self._take()

    def _take(self) -> bytes:
        """What has gathered, without the bracket or comma before it; a wrong one stays and so makes
        the element unreadable."""
        text, self.parts, self.depth = b"".join(self.parts), [], 0
        if not self.count:
            text = text.removeprefix(BYTE_ORDER_MARK)
        text = text.strip(JSON_SPACE)
        before = b"," if self.count else b"["
        self.count += 1
        return text[1:].lstrip(JSON_SPACE) if text.startswith(before) else b"?" + text

    def end(self, rest: bytes) -> bytes | None:
        """Takes what follows the last brace: nothing but the closing bracket, or a broken element."""
        self.parts.append(rest)
        text = b"".join(self.parts).strip(JSON_SPACE)
        if not self.count:
            text = text.removeprefix(BYTE_ORDER_MARK).removeprefix(b"[").strip(JSON_SPACE)
        return None if text == b"]" else text or b"?"


def json_records(spark: SparkSession, path: str) -> DataFrame:
    """The elements of JSON files that hold one array each: one column, ``text``. What is no element,
    such as the rest of a file that breaks off, is a record too, which no parser accepts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, cutter, last = None, ArrayCutter(), None
        for batch in batches:
            found: list[bytes | None] = []
            for name, piece in zip(batch["file"].to_pylist(), batch["piece"].to_pylist()):
                # The last piece of a file has no brace after it.
                if last is not None:
                    found.append(cutter.end(last) if name != file else cutter.add(last + b"}"))
                if name != file:
                    file, cutter = name, ArrayCutter()
                last = piece
            yield pa.RecordBatch.from_pydict({"text": pa.array([t for t in found if t is not None], pa.binary())})
        if last is not None:
            yield pa.RecordBatch.from_pydict({"text": pa.array([t for t in [cutter.end(last)] if t is not None], pa.binary())})

    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    in_order = pieces.repartition("file").sortWithinPartitions("file", "block", "line")
    return in_order.select("file", "piece").mapInArrow(cut, "text binary").select(F.col("text").cast("string").alias("text"))


def json_fields(records: DataFrame, spec: TableSpec, strict: bool = False) -> DataFrame:
    """``text`` of JSON objects and ``f``, their fields as strings by name; missing ones are NULL. An object
    that repeats a key, text that is no JSON object and invalid UTF-8 give NULL, or fail the job if
    ``strict``. A record is parsed once, in a step of its own."""
    text = F.col("text")
    is_object = F.when(F.is_valid_utf8(text) & text.startswith("{"), text)
    if strict:
        is_object = F.coalesce(is_object, F.raise_error(F.concat(F.lit("not a JSON object: "), F.left(F.make_valid_utf8(text), F.lit(200)))).cast("string"))
    value = F.parse_json(is_object) if strict else F.try_parse_json(is_object)
    fields = F.struct(*[F.variant_get("value", f"$.{f.name}", "string").alias(f.name) for f in spec.raw_fields])
    return records.select("text", value.alias("value")).select("text", F.when(F.col("value").isNotNull(), fields).alias("f"))


def typed_or_null(text: Column, dtype: T.DataType) -> Column:
    """A field by its declared type, NULL if it cannot be read so. An empty field is NULL."""
    text = F.nullif(text, F.lit(""))
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.LongType):
        number = text.try_cast("decimal(38,15)")
        return F.when(number == F.floor(number), number.try_cast("bigint"))
    return text.try_cast(dtype)


def checked_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The table's fields of each record, with ``reason`` and ``text`` of those that are refused:
    ``bad_shape`` (a wrong number of fields, a repeated field, no record at all) or ``bad_value`` (a
    field that is not of its declared type)."""
    read = csv_fields if spec.fmt == "csv" else json_fields
    values = read(records, spec).select("text", "f", *[typed_or_null(F.col(f"f.{f.name}"), f.dtype).alias(f.name) for f in spec.raw_fields])
    wrong = F.lit(False)
    for f in spec.raw_fields:
        wrong = wrong | (F.nullif(F.col(f"f.{f.name}"), F.lit("")).isNotNull() & F.col(f.name).isNull())
    reason = F.when(F.col("f").isNull(), "bad_shape").when(wrong, "bad_value")
    return values.withColumn("reason", reason).select(*[f.name for f in spec.raw_fields], "reason", F.when(F.col("reason").isNotNull(), F.col("text")).alias("text"))
