"""Raw input files: listing a source location and reading CSV and JSON-array files into the
staging relations with declared schemas.

CSV fields bind by position and JSON fields by name; nothing is inferred. Malformed input fails
the read instead of turning into NULLs. A multi-line CSV or a JSON array file is
read by one task per file, so a large input should arrive as many files (a folder or glob is
accepted wherever a path is); ``multi_line=False`` reads single-line CSV and JSON Lines, which
Spark splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.functions.text import whole_number
from hirescope.functions.time import epoch_to_timestamp
from hirescope.schemas import TABLES, TableSpec
from hirescope.sources.records import json_fields, json_records


def list_source_files(spark: SparkSession, uri: str) -> DataFrame:
    """Every regular file below ``uri`` (recursively): path, size in bytes and last
    modification time as UTC wall time. Names starting with '.' or '_' are skipped by Spark's
    listing; file contents are never read because only metadata columns are selected."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(uri)
    return files.select(
        "path",
        "length",
        epoch_to_timestamp(F.unix_micros("modificationTime"), "us").alias("modified"),
    )


def _typed(c, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.nullif(c, F.lit(""))
    text = F.nullif(c, F.lit(""))
    if isinstance(dtype, T.LongType):
        return whole_number(text)
    return text.cast(dtype)


def scan_csv(spark: SparkSession, path: str, spec: TableSpec, multi_line: bool = True) -> DataFrame:
    """A CSV input as its typed staging relation.

    One header line (its names are ignored), comma separators, optional double quotes with a
    doubled quote as escape, quoted commas and newlines as data. Fields bind to the declared
    columns by position; an empty field, quoted or not, is NULL; other text keeps its spaces.
    Too few or too many fields, or a value that does not parse as its type, fail the read.
    """
    strings = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(spec.raw_fields))])
    df = (
        spark.read.schema(strings)
        .options(
            header=True,
            enforceSchema=True,
            multiLine=multi_line,
            quote='"',
            escape='"',
            mode="FAILFAST",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .csv(path)
    )
    return df.select(
        *[_typed(F.col(f"_c{i}"), f.dtype).alias(f.name) for i, f in enumerate(spec.raw_fields)]
    )


def scan_json_array(spark: SparkSession, path: str, spec: TableSpec, multi_line: bool = True) -> DataFrame:
    """A JSON input (one top-level array of objects per file) as its staging relation.

    One row per array element; fields bind by name to the declared fields; a missing field,
    JSON null and the empty string are all NULL; other strings keep their spaces. A byte-order
    mark is skipped; invalid UTF-8, numbers with leading zeros and an object that repeats a key fail
    the read. Without ``multi_line`` each line holds an object, as in JSON Lines.
    """
    records = json_records(spark, path) if multi_line else spark.read.text(path).select(F.col("value").alias("text")).where("trim(text) != ''")
    return json_fields(records, spec, strict=True).select(*[_typed(F.col(f"f.{f.name}"), f.dtype).alias(f.name) for f in spec.raw_fields])


def source_file(uri: str, table: str) -> str:
    """Path of a table's input file below a source location."""
    spec = TABLES[table]
    return f"{uri.rstrip('/')}/{table}.{spec.fmt}"


def read_source(spark: SparkSession, uri: str, table: str, multi_line: bool = True) -> DataFrame:
    """The staging relation of one table, read from its file below ``uri``."""
    spec = TABLES[table]
    reader = scan_csv if spec.fmt == "csv" else scan_json_array
    return reader(spark, source_file(uri, table), spec, multi_line)


def read_sources(spark: SparkSession, uri: str, multi_line: bool = True) -> dict[str, DataFrame]:
    """All eight staging relations read from their files below ``uri``."""
    return {name: read_source(spark, uri, name, multi_line) for name in TABLES}


def staging_views(spark: SparkSession, uri: str, multi_line: bool = True) -> DataFrame:
    """Register the eight input files as temporary views named ``stg_<table>`` and return one
    row per view with its row count (CSV data lines or JSON array elements)."""
    counts = []
    for name, df in read_sources(spark, uri, multi_line).items():
        view = f"stg_{name}"
        df.createOrReplaceTempView(view)
        counts.append(
            spark.table(view).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(view).alias("view_name"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
