"""Finding credentials in texts.

Three patterns find assignments to password-like names, access key ids and long hexadecimal
strings. A fourth test needs no pattern: a byte-pair vocabulary learned from ordinary text needs
many tokens for a random string, so a string with few characters per token is a likely secret. The
shorter it is, the fewer they must be, as short words of an unusual language come near.
Known digests (hexadecimal strings of a digest's length, UUIDs) and identifiers (host names, paths,
dotted or hyphenated words, plain numbers) are no such strings.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

# Strings that may be random, and the runs of letters and digits in them.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{12,}")
SHORTEST = 12
RUN = re.compile(r"[A-Za-z0-9]{12,}")
DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
DIGEST_LENGTHS = {32, 36, 40, 56, 64, 96, 128}
IDENTIFIER = re.compile(r"(?:[A-Za-z]{2,}\d{0,4}|\d+)(?:[._/=+-]+(?:[A-Za-z]+\d{0,4}|\d+))*[._/=+-]*")
MAX_CHARS_PER_TOKEN = 2.2
# For runs of less than LONG_RUN characters.
LONG_RUN, MAX_CHARS_PER_TOKEN_SHORT = 19, 1.5

# How a vocabulary's ranks expect a text to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(1)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def is_random(text: str, ranks: bytes) -> bool:
    """Whether a whole string of letters, digits and signs is random, or a run of letters and digits in it."""
    if DIGEST.fullmatch(text) and len(text) in DIGEST_LENGTHS:
        return False
    few = lambda x, most: len(x) <= most * len(_encoding(ranks).encode_ordinary(x))
    if len(text) >= 20 and re.search("[0-9]", text) and not IDENTIFIER.fullmatch(text) and few(text, MAX_CHARS_PER_TOKEN):
        return True
    runs = [x for x in RUN.findall(text) if not DIGEST.fullmatch(x)]
    return any(few(x, MAX_CHARS_PER_TOKEN if len(x) >= LONG_RUN else MAX_CHARS_PER_TOKEN_SHORT) for x in runs)


def uncovered(ranges: Iterable[tuple[int, int]], spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of ``ranges`` that no span covers. Both are sorted and walked through together."""
    first = 0
    for start, end in ranges:
        while first < len(spans) and spans[first][1] <= start:
            first += 1
        at = first
        while at < len(spans) and spans[at][0] < end:
            if spans[at][0] > start:
                yield start, spans[at][0]
            start = max(start, spans[at][1])
            at += 1
        if start < end:
            yield start, end


def find_secrets(text: str | None, ranks: bytes) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret in code points, by start and then in the order of KINDS. Of
    a random string that a pattern covers in part, the rest is tested."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    open_ = uncovered((m.span() for m in CANDIDATE.finditer(text)), sorted(found))
    found += [(a, b, 3) for a, b in open_ if b - a >= SHORTEST and is_random(text[a:b], ranks)]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2], x[1]))]


def with_secrets(docs: DataFrame, into: str, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with one more column ``into``: an array of (start, end, kind), empty for NULL.

    ``vocabulary`` is a tiktoken rank file; by default byte_bpe_50k.tiktoken in TOKENIZER_DIR. The
    driver reads it and sends it to the executors."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<struct<start long, end long, kind string>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        spans = [find_secrets(x.as_py(), ranks.value) for x in texts]
        return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in x] for x in spans], kind)

    return docs.withColumn(into, scan(F.col(f"`{text}`")))
