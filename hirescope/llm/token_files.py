"""Token ids of a corpus in seekable Zstandard files.

Each document is a Zstandard frame of its own, so a reader decompresses only the documents it asks
for. A last ordinary frame holds the document ids. The file ends in the seek table of the public
Zstandard seekable format: for each frame its compressed and plain size and a checksum (the low 32
bits of XXH64 of the plain bytes). Standard Zstandard tools can unpack such a file.

Ids are little-endian unsigned integers of two bytes, or four if the vocabulary needs them.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import scratch_path

from .storage import create, one_task_each, open_to_read
from .text_arrays import text_slices

END_OF_TEXT = 0
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
LEVEL = 3
CACHED_WORDS = 800_000
# A reading task takes this many documents of a file.
DOCUMENTS_PER_READ = 8192

# Every character that Unicode counts as white space.
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
OTHER_SPACES = SPACES.replace(" ", "").replace("\n", "")


def is_plain(text: str) -> bool:
    """Whether all white space is single spaces or line ends between words."""
    ends = " \n"
    return not (
        text == "" or text[0] in ends or text[-1] in ends or any(pair in text for pair in ("  ", " \n", "\n ", "\n\n"))
        or any(c in text for c in OTHER_SPACES)
    )


# Byte-level vocabularies write each byte as a visible character: those of these ranges as
# themselves, the others as the characters from U+0100 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
HIDDEN = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


class Encoder:
    """Encodes whole texts with a byte-level BPE tokenizer, remembering the ids of words.

    The tokenizer never joins what stands before white space with what follows, so a text's ids are
    those of its words, each with the white space before it. ``known`` holds a word's ids after a
    space, and under "\\n" + word those after a line end."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Split

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.kind = f"<u{self.width}"
        self.end = np.array([END_OF_TEXT], self.kind).tobytes()
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.marks = {c: np.array(self.tokenizer.encode(c, add_special_tokens=False).ids, self.kind).tobytes() for c in ".,"}
        # For words of letters alone, which need no further splitting.
        self.words = Tokenizer.from_str(definition)
        self.words.pre_tokenizer = Split(HIDDEN[10], "isolated")
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> list[str]:
        """Encodes the unknown words and returns them."""
        new = words.difference(self.known)
        ended = [w for w in new if w[-1] in ".," and w[:-1].strip("\n").isalpha()]
        new.difference_update(ended)
        stems = {w[:-1] for w in ended}.difference(self.known)
        letters = [w for w in new if w.isalpha() or w[0] == "\n" and w[1:].isalpha()]
        new.difference_update(letters)
        letters += stems.difference(letters)
        self._encode_lines(letters, self.words, lambda lines: lines.encode().decode("latin-1").translate(HIDDEN))
        self._encode_lines(list(new), self.tokenizer, lambda lines: lines)
        for word in ended:
            self.known[word] = self.known[word[:-1]] + self.marks[word[-1]]
        return [*new, *letters, *ended]

    def _encode_lines(self, words: list[str], tokenizer, written) -> None:
        """Encodes words as one text with a word on each line."""
        for i in range(0, len(words), 10_000):
            part = words[i : i + 10_000]
            lines = written("\n".join([w[1:] if w[0] == "\n" else " " + w for w in part]))
            ids = np.array(tokenizer.encode_batch_fast([lines], add_special_tokens=False)[0].ids + [self.line_end], self.kind)
            data, ends = ids.tobytes(), (np.flatnonzero(ids == self.line_end) * self.width).tolist()
            begin, line_end = 0, data[-self.width :]
            for word, end in zip(part, ends, strict=True):
                self.known[word] = line_end + data[begin:end] if word[0] == "\n" else data[begin:end]
                begin = end + self.width

    def _ids(self, chunk: str) -> bytes:
        """The ids of a learned word with any white space before it."""
        word = chunk.lstrip(SPACES)
        if word and chunk[: -len(word)] in ("", " ", "\n"):
            return self.known[word] if chunk[0] == " " else self.known["\n" + word][(chunk == word) * self.width :]
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, self.kind).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, with the end id. The names of special tokens are those tokens."""
        marked = {t for t in texts if any(name in t for name in self.special)}
        if marked:
            whole = {t: np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, self.kind).tobytes() + self.end for t in marked}
            rest = iter(self.encode([t for t in texts if t not in marked]))
            return [whole[t] if t in marked else next(rest) for t in texts]
        split = [f"\n{t}".replace("\n", " \n").split(" ")[1:] if is_plain(t) else None for t in texts]
        words = set(chain.from_iterable(filter(None, split)))
        chunks = {t: CHUNK.findall(t) for t, plain in zip(texts, split) if plain is None}
        for chunk in set(chain.from_iterable(chunks.values())):
            word = chunk.lstrip(SPACES)
            if word:
                words.add(word if chunk[0] == " " else "\n" + word)
        new = self._learn(words)
        odd = {c: self._ids(c) for c in set(chain.from_iterable(chunks.values()))}
        get = self.known.__getitem__
        out = [
            b"".join(map(odd.__getitem__, chunks[t])) + self.end if plain is None
            else b"".join(map(get, plain))[self.width :] + self.end
            for t, plain in zip(texts, split)
        ]
        if len(self.known) > CACHED_WORDS:
            for word in new:
                del self.known[word]
        return out


class TokenFileWriter:
    def __init__(self, file: BinaryIO, width: int):
        self.file, self.width = file, width
        self.compress = zstandard.ZstdCompressor(level=LEVEL).compress
        self.table: list[bytes] = []
        self.ids: list[int | None] = []

    def _frame(self, data: bytes) -> None:
        packed = self.compress(data)
        self.file.write(packed)
        self.table.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def write(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.ids.append(doc_id)

    def close(self) -> None:
        null = np.array([i is None for i in self.ids], np.uint8)
        self._frame(bytes([self.width]) + null.tobytes() + np.array([i or 0 for i in self.ids], "<i8").tobytes())
        body = b"".join(self.table) + struct.pack("<IBI", len(self.table), 0x80, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(body)) + body)
        self.file.close()


class TokenFile:
    """Reads single documents of a file."""

    def __init__(self, file: BinaryIO):
        self.file = file
        size = file.seek(0, 2)
        file.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE:
            raise ValueError("the file has no seek table")
        file.seek(size - 9 - 12 * frames)
        self.table = np.frombuffer(file.read(12 * frames), "<u4").reshape(-1, 3)
        self.at = np.concatenate(([0], np.cumsum(self.table[:, 0], dtype=np.int64)))
        index = self._frame(frames - 1)
        self.width = index[0]
        self.null = np.frombuffer(index, np.uint8, frames - 1, 1) > 0
        self.ids = np.frombuffer(index, "<i8", frames - 1, frames)
        self.n_tokens = self.table[:-1, 1].astype(np.int64) // self.width

    def __len__(self) -> int:
        return len(self.ids)

    def _frame(self, i: int) -> bytes:
        self.file.seek(int(self.at[i]))
        data = zstandard.ZstdDecompressor().decompress(self.file.read(int(self.table[i, 0])))
        if len(data) != self.table[i, 1] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.table[i, 2]:
            raise ValueError(f"frame {i} fails its checksum")
        return data

    def tokens(self, i: int) -> np.ndarray:
        return np.frombuffer(self._frame(i), f"<u{self.width}")


@functools.lru_cache(1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def write_tokens(docs: DataFrame, folder: str | None = None, doc_id: str = "doc_id", text: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """Writes the token ids of all documents in ascending order of their ids and returns the list of
    files: ``part`` (their order), ``uri``, ``n_docs``, ``n_tokens``. The list is kept beside the
    files.

    NULL counts as the empty text, a document of the end id alone. NULL ids come first; documents
    with equal ids are ordered by a hash of their text. ``folder`` must be shared by all executors
    (default: a new one below the session's checkpoint folder). ``tokenizer`` is a definition of
    the tokenizers library, by default byte_bpe_50k.json in TOKENIZER_DIR."""
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "tokens")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, n = _encoder(definition.value), None, 0
        for batch in batches:
            ids, done = batch["id"].to_pylist(), 0
            for part in text_slices(batch["text"]):
                if out is None:
                    file, uri = create(f"{folder}/files", ".tokens.zst")
                    out = TokenFileWriter(file, encoder.width)
                for i, tokens in zip(ids[done:], encoder.encode(part.to_pylist())):
                    out.write(i, tokens)
                    n += len(tokens) // encoder.width
                done += len(part)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "uri": [uri], "n_docs": [len(out.ids)], "n_tokens": [n]})

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    order = [F.col("id"), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(write, "part long, uri string, n_docs long, n_tokens long").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def read_tokens(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Each document of the listed files: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as unsigned 32-bit integers) and, unless left out, the
    ``ids``."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    pieces = starts.select("uri", "start", F.explode(F.sequence(F.lit(0), F.col("n_docs") - 1, F.lit(DOCUMENTS_PER_READ))).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.to_pylist():
                with open_to_read(piece["uri"]) as f:
                    file = TokenFile(f)
                    begin = piece["start"] + np.cumsum(file.n_tokens) - file.n_tokens
                    last = min(len(file), piece["first"] + DOCUMENTS_PER_READ)
                    for first in range(piece["first"], last, 256):
                        part = slice(first, min(last, first + 256))
                        ids = [file.tokens(i).astype("<u4") for i in range(part.start, part.stop)]
                        columns = {
                            "doc_id": pa.array(file.ids[part], pa.int64(), mask=file.null[part]), "start": begin[part],
                            "n_tokens": file.n_tokens[part], "ids_crc32": [zlib.crc32(x) for x in ids]}
                        if with_ids:
                            columns["ids"] = pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))
                        yield pa.RecordBatch.from_pydict(columns)

    kind = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return one_task_each(pieces).mapInArrow(read, kind)
