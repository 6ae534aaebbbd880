"""Files that tasks write and read themselves, below a folder that all executors share."""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame

MAX_TASKS = 10_000


def located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str) -> tuple[BinaryIO, str]:
    """A new file under a name that no other attempt of a task uses, and its address. Readers go by
    the list of files that the job returns, so what a lost attempt leaves behind is never read."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = located(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{uri.rsplit('/', 1)[1]}", compression=None), uri


def open_to_read(uri: str) -> BinaryIO:
    system, path = located(uri)
    return system.open_input_file(path)


def one_task_each(rows: DataFrame) -> DataFrame:
    """Rows that each stand for much work, such as a file to read, dealt evenly over that many
    tasks. With a fixed number of partitions Spark does not join them for being small."""
    return rows.repartition(max(1, min(rows.count(), MAX_TASKS)))
