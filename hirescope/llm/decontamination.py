"""Finding benchmark texts inside training documents.

Benchmark items are cut into windows of 13 words (an item with fewer words is one window). The
windows' hashes are broadcast as a sorted array; every window of every document is looked up, and a
hit counts only when the words themselves are equal. Documents are scanned where they are read:
nothing is shuffled.

A benchmark larger than one broadcast may be (``BLOCK_BYTES``) is scanned in blocks of items, one
pass over the documents for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .text_arrays import (
    flat, runs, segment_hashes, spread, string_lists, text_slices, window_hashes,
)

WINDOW = 13
BLOCK_BYTES = 32 << 20

# A word is a run of digits, letters and non-ASCII characters, with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True

HITS = "n_words long, hits array<struct<first long, end long, item string>>"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends = runs(WORD[data])
    return data, starts, ends, segment_hashes(data, starts, ends), np.searchsorted(starts, offsets)


class WindowIndex:
    """The windows of benchmark items: sorted hashes for each window length, and their words."""

    def __init__(self, items: list[tuple[str, str]], n: int = WINDOW):
        self.items: dict[bytes, set[str]] = {}
        hashes: dict[int, list[np.ndarray]] = {}
        for item, text in items:
            data, starts, ends, hashed, _ = _words(pa.array([text], pa.large_string()))
            if not len(starts):
                continue
            size = min(n, len(starts))
            hashes.setdefault(size, []).append(window_hashes(hashed, size))
            words = [data[s:e].tobytes() for s, e in zip(starts, ends)]
            for i in range(len(words) - size + 1):
                self.items.setdefault(b" ".join(words[i : i + size]), set()).add(item)
        self.hashes = {size: np.unique(np.concatenate(h)) for size, h in hashes.items()}

    def find(self, texts: pa.Array) -> pa.Array:
        """For each text its number of words and its hits: word ranges equal to a window."""
        data, starts, ends, hashed, first = _words(texts)
        found = []
        for size, known in self.hashes.items():
            windows = window_hashes(hashed, size)
            at = np.searchsorted(known, windows)
            hits = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == windows)
            text = np.searchsorted(first, hits, "right") - 1
            inside = hits + size <= first[text + 1]
            for i, t in zip(hits[inside].tolist(), text[inside].tolist()):
                words = b" ".join([data[s:e].tobytes() for s, e in zip(starts[i : i + size], ends[i : i + size])])
                for item in self.items.get(words, ()):
                    found.append((t, i - int(first[t]), i - int(first[t]) + size, item))
        found.sort()
        values = [{"first": a, "end": b, "item": item} for _, a, b, item in found]
        kind = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("item", pa.string())])
        lists = string_lists(np.array([x[0] for x in found], np.int64), values, len(texts), kind)
        return pa.StructArray.from_arrays([pa.array(np.diff(first)), lists], ["n_words", "hits"])


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> list[Column]:
    """Conditions that split the items into blocks of about ``block_bytes`` of text."""
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = 1 + size // block_bytes
    key = F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks))
    return [key == b for b in range(blocks)]


def find_windows(
    docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", n: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with one more column ``into``: a struct of the text's number of words and its hits,
    (first word, end word, item) for each place where a window of an item occurs.

    A NULL text has no words. Items without words have no windows; an item without an id is
    reported under the empty id. Repeated items are reported once."""
    spark = docs.sparkSession
    kept = docs.columns
    for i, block in enumerate(benchmark_blocks(benchmark, item_id, item_text, block_bytes)):
        rows = benchmark.where(block).select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), item_text)
        index = spark.sparkContext.broadcast(WindowIndex([(a, b) for a, b in rows.collect() if b], n))

        @F.arrow_udf(HITS)
        def find(texts: pa.Array) -> pa.Array:
            parts = [index.value.find(part) for part in text_slices(texts)]
            return pa.concat_arrays(parts)

        found = find(F.col(f"`{text}`"))
        if i:
            docs = docs.withColumn("__block", found).select(
                *[F.col(f"`{c}`") for c in kept],
                F.struct(
                    F.col(f"`{into}`.n_words").alias("n_words"),
                    F.array_union(f"`{into}`.hits", "__block.hits").alias("hits"),
                ).alias(into),
            ).checkpoint()
        else:
            docs = docs.withColumn(into, found)
    return docs


def covered_words(hits: str) -> Column:
    """How many words lie inside any hit."""
    ranges = F.transform(hits, lambda h: F.sequence(h["first"], h["end"] - 1))
    return F.size(F.array_distinct(F.flatten(ranges))).cast("long")


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its words, those inside an item's windows (``n_hit``), the items
    found and whether the document counts as contaminated: a hit and at least a twentieth of its
    words hit. NULL and empty texts have no words and are clean."""
    found = find_windows(docs.select(doc_id, text), benchmark, "found", text)
    rows = found.select(doc_id, "found.n_words", F.col("found.hits").alias("hits"))
    rows = rows.withColumn("n_hit", covered_words("hits"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    return rows.select(doc_id, "n_words", "n_hit", items.alias("items"), is_contaminated("n_words", "n_hit").alias("contaminated"))


def is_contaminated(n_words: str, n_hit: str) -> Column:
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones; columns stay as they are."""
    found = find_windows(docs, benchmark, "__found", text)
    found = found.withColumn("__hit", covered_words("__found.hits"))
    return found.where(~is_contaminated("__found.n_words", "__hit")).select(*[F.col(f"`{c}`") for c in docs.columns])


@F.arrow_udf(StringType())
def cut_spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """The texts without the bytes from the first to the last word of each hit."""
    out = []
    for text, spans in zip(texts.to_pylist(), hits.to_pylist()):
        if text and spans:
            data, starts, ends, _, _ = _words(pa.array([text], pa.large_string()))
            raw = np.frombuffer(text.encode(), np.uint8)
            gone = spread(starts[[h["first"] for h in spans]], ends[[h["end"] - 1 for h in spans]], len(raw))
            text = raw[~gone].tobytes().decode()
        out.append(text)
    return pa.array(out, pa.string())


def remove_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the passages that equal a window of an item cut out of the text."""
    found = find_windows(docs, benchmark, "__found", text)
    return found.withColumn(text, cut_spans(F.col(f"`{text}`"), F.col("__found.hits"))).select(
        *[F.col(f"`{c}`") for c in docs.columns]
    )
