"""Language identification by character language models.

For each language an interpolated Kneser-Ney model of order 4 is estimated from all labelled
texts. A text gets the language whose model has the lowest cross-entropy per character; the margin
to the second language, calibrated on texts kept out of the counts, says how sure that is.

Models see letters only: texts are lower-cased, and whatever lies between two words becomes one
space. N-grams are packed into 64-bit keys (16 bits a character).

No n-gram is left out, however many there are. The log-probability of a character is written as a
sum over all n-grams that end in it and all contexts before it::

    log p(d | abc) = weight(abcd) + back_off(abc) + log p(d | bc)

with weight 0 for an unseen n-gram and back-off 0 for an unseen context. Spark computes the terms and
stores them in blocks of sorted hash arrays, cut by ranges of keys. A task that scores texts takes one
block after the other and adds up, so it never holds the whole model.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.session import scratch_path

from .logistic import calibrate, sigmoid
from .storage import create, open_to_read
from .text_arrays import text_slices

ORDER = 4
UNKNOWN = "und"
# Below the shortest n-grams all 16-bit characters are equally likely.
LOG_UNIFORM = -math.log(1 << 16)

# Terms in a block of the model, and blocks that a Python worker keeps for the next texts.
BLOCK_TERMS = 1 << 16
KEPT_BLOCKS = 128
# Texts are scored together until they have so many characters, or so many different n-grams times
# languages.
GROUP_CHARS = 1 << 24
GROUP_CELLS = 1 << 25
# One labelled text in so many is left out of the counts, and at most so many of them calibrate.
CALIBRATION_SHARE = 50
CALIBRATION_ROWS = 2000
CALIBRATION_TEXT_BYTES = 1 << 16

MIN_CONFIDENCE = 0.5

# An odd factor: it spreads the keys, and no two keys share a hash.
HASH = np.uint64(0x9E3779B97F4A7C15)


@functools.cache
def letters() -> np.ndarray:
    """For each code point its lower-case letter's lowest 16 bits, or 32 if it is no letter."""
    table = np.full(0x110000, 32, np.uint64)
    for i in (*range(65, 0xD800), *range(0xE000, 0x110000)):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0]) & 0xFFFF or 1
    return table


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The packed 4-gram that ends in each letter or word end, where each text's grams begin, and
    its number of letters. Spaces after each text keep it apart from the next."""
    gap = "\x00" * (ORDER - 1)
    joined = gap + gap.join(texts.to_pylist()) + gap
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)[ORDER - 1 :]
    codes = letters()[points]
    letter = codes != 32
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False) + ORDER - 1)
    for i in range(1, ORDER):
        keep[ends - i] = True
    starts = np.concatenate(([0], np.cumsum(np.add.reduceat(keep, np.concatenate(([0], ends[:-1])), dtype=np.int64))[:-1]))
    n_letters = np.add.reduceat(letter, np.concatenate(([0], ends[:-1])), dtype=np.int64)
    padded = np.concatenate((np.full(ORDER - 1, 32, np.uint64), codes[keep]))
    packed = padded[: len(padded) - ORDER + 1]
    for i in range(1, ORDER):
        packed = packed << np.uint64(16) | padded[i : len(padded) - ORDER + 1 + i]
    return packed, starts, n_letters


class HashArray:
    """A set of 64-bit keys as an array sorted by hash. The top bits of a hash lead to its place."""

    def __init__(self, keys: np.ndarray):
        hashes = keys * HASH
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(0))
        self.shift = np.uint64(64 - min(24, max(1, int(len(keys) * 4).bit_length())))
        buckets = np.arange((1 << 64 - int(self.shift)) + 1)
        self.starts = np.searchsorted((hashes[self.order] >> self.shift).astype(np.int64), buckets).astype(np.int32)
        self.longest = int(np.diff(self.starts).max())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key in the array, and whether it is there."""
        hashes = keys * HASH
        at = self.starts[(hashes >> self.shift).astype(np.int64)]
        known = self.hashes[at] == hashes
        left = np.flatnonzero(~known)
        for i in range(1, self.longest):
            place = np.minimum(at[left] + i, len(self.hashes) - 1)
            hit = self.hashes[place] == hashes[left]
            at[left[hit]] = place[hit]
            known[left[hit]] = True
            left = left[~hit]
        known &= at < len(self.hashes) - 1
        return at, known


def count_grams(rows: DataFrame) -> DataFrame:
    """(lang, gram, n) over all rows of (text, lang). Each task adds up its own counts before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(name: str) -> tuple[np.ndarray, np.ndarray]:
            keys = np.concatenate([k for k, _ in held[name]])
            order = np.argsort(keys)
            starts = np.flatnonzero(np.concatenate(([True], keys[order][1:] != keys[order][:-1])))
            return keys[order][starts], np.add.reduceat(np.concatenate([n for _, n in held[name]])[order], starts)

        for batch in batches:
            table = pa.table(batch)
            for name in table["lang"].unique().to_pylist():
                texts = table.filter(pc.equal(table["lang"], name))["text"].combine_chunks()
                for part in text_slices(texts):
                    held.setdefault(name, []).append(np.unique(grams(part)[0], return_counts=True))
                    if len(held[name]) >= 16:
                        held[name] = [merged(name)]
        for name in held:
            keys, n = merged(name)
            for i in range(0, len(keys), 1 << 16):
                part = slice(i, i + (1 << 16))
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([name] * len(keys[part]), pa.string()),
                    "gram": keys[part].view(np.int64), "n": n[part].astype(np.int64)})

    counts = rows.mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def suffix(key: Column, length: int) -> Column:
    """The last ``length`` characters of packed n-grams."""
    return key.bitwiseAND(F.lit((1 << 16 * length) - 1)) if length < ORDER else key


def stored(rows: DataFrame) -> DataFrame:
    path = scratch_path(rows.sparkSession, "language")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The terms (context, key, lang, term) of the models from the counts (lang, gram, n) of 4-grams.

    ``context`` tells back-offs of contexts from weights of n-grams. Lower orders count the different
    characters seen before an n-gram instead of its occurrences. The shorter n-gram of a seen one has
    always been seen, so the joins lose none."""
    levels = [stored(counts)]
    for order in range(ORDER - 1, 0, -1):
        shorter = levels[0].groupBy("lang", suffix(F.col("gram"), order).alias("gram"))
        levels.insert(0, stored(shorter.agg(F.count("*").alias("n"))))
    terms, lower = [], None
    for order, level in enumerate(levels, 1):
        ones, twos = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discounts = level.groupBy("lang").agg(
            F.when((ones > 0) & (twos > 0), ones / (ones + 2 * twos)).otherwise(0.5).alias("discount"))
        before = F.shiftrightunsigned("gram", 16).alias("before")
        contexts = level.groupBy("lang", before).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        # One row for each language.
        contexts = contexts.join(F.broadcast(discounts), "lang").withColumn(
            "back_off", F.log(F.col("discount") * F.col("kinds") / F.col("total")))
        seen = level.select("*", before, suffix(F.col("gram"), order - 1).alias("shorter")).join(contexts, ["lang", "before"])
        if lower is None:
            seen = seen.withColumn("log_shorter", F.lit(LOG_UNIFORM))
        else:
            seen = seen.join(lower.select("lang", F.col("gram").alias("shorter"), F.col("log_p").alias("log_shorter")), ["lang", "shorter"])
        backed = F.col("back_off") + F.col("log_shorter")
        log_p = F.log((F.col("n") - F.col("discount")) / F.col("total") + F.exp(backed))
        lower = stored(seen.select("lang", "gram", log_p.alias("log_p"), (log_p - backed).alias("term")))
        terms.append(lower.select(F.lit(False).alias("context"), F.col("gram").alias("key"), "lang", "term"))
        terms.append(contexts.select(F.lit(True).alias("context"), F.col("before").alias("key"), "lang", F.col("back_off").alias("term")))
    return functools.reduce(DataFrame.union, terms)


@dataclass(frozen=True)
class Block:
    """Where a part of the terms is stored, and its lowest and highest key."""

    context: bool
    first: int
    last: int
    uri: str


def write_blocks(terms: DataFrame, languages: list[str]) -> list[Block]:
    """Stores the terms by ranges of keys. Only the blocks' addresses come back."""
    folder = scratch_path(terms.sparkSession, "language-blocks")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pa.array(languages)
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            held.clear()
            for context in (False, True):
                part = table.filter(pc.equal(table["context"], context))
                if len(part):
                    out, uri = create(folder, ".arrow")
                    part = pa.table({
                        "key": part["key"], "lang": pc.index_in(part["lang"], index), "term": part["term"].cast(pa.float32())})
                    with out, pa.ipc.new_file(out, part.schema) as file:
                        file.write_table(part)
                    yield pa.RecordBatch.from_pydict({
                        "context": [context], "first": [part["key"][0].as_py()], "last": [part["key"][-1].as_py()], "uri": [uri]})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK_TERMS:
                yield from flush()
        if held:
            yield from flush()

    parts = max(1, math.ceil(terms.count() / BLOCK_TERMS))
    ranges = terms.repartitionByRange(parts, "context", "key").sortWithinPartitions("context", "key")
    return [Block(*row) for row in ranges.mapInArrow(write, "context boolean, first long, last long, uri string").collect()]


@functools.lru_cache(KEPT_BLOCKS)
def load_block(uri: str) -> tuple[HashArray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's keys, where the terms of each begin (in the order of hashes), and for each term its
    language and value."""
    with open_to_read(uri) as file:
        table = pa.ipc.open_file(file).read_all()
    keys = table["key"].to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    found = HashArray(keys[starts])
    bounds = np.stack((starts, np.append(starts[1:], len(keys))))[:, found.order]
    return found, bounds, table["lang"].to_numpy(), table["term"].to_numpy()


@dataclass
class LanguageModel:
    """The learned languages, the blocks of their terms, and the calibration of margins."""

    languages: list[str]
    blocks: list[Block]
    slope: float = 1.0
    shift: float = 0.0

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """For each language (row) the log-probability of the last character of each different key."""
        out = np.full((len(self.languages), len(keys)), LOG_UNIFORM, np.float32)
        for context in (False, True):
            blocks = [b for b in self.blocks if b.context == context]
            for length in range(ORDER):
                # N-grams have 1 to 4 characters, contexts 0 to 3.
                part = keys >> np.uint64(16) if context else keys
                size = length if context else length + 1
                part = part & np.uint64((1 << 16 * size) - 1)
                order = np.argsort(part.view(np.int64))
                part = part[order]
                for block in blocks:
                    begin, end = (int(np.searchsorted(part.view(np.int64), x, side)) for x, side in ((block.first, "left"), (block.last, "right")))
                    if begin < end:
                        found, bounds, lang, term = load_block(block.uri)
                        at, known = found.find(part[begin:end])
                        first, last = bounds[:, at[known]]
                        n = last - first
                        terms = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                        out[lang[terms], np.repeat(order[begin:end][known], n)] += term[terms]
        return out

    def entropies(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Cross-entropy per character of each text (row) in each language, and its letters, for one
        slice of texts after the other."""
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        kinds: list[np.ndarray] = []

        def scored() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            known = np.unique(np.concatenate(kinds))
            array, log_p = HashArray(known), self.log_probability(known)
            log_p = log_p[:, array.order]
            for keys, starts, letters in held:
                at, _ = array.find(keys)
                sums = np.stack([np.add.reduceat(row[at], starts, dtype=np.float64) for row in log_p], 1)
                yield -sums / np.diff(starts, append=len(keys))[:, None], letters
            held.clear()
            kinds.clear()

        for part in text_slices(texts):
            held.append(grams(part))
            kinds.append(np.unique(held[-1][0]))
            if sum(len(k) for k, _, _ in held) >= GROUP_CHARS or sum(map(len, kinds)) * len(self.languages) >= GROUP_CELLS:
                yield from scored()
        if held:
            yield from scored()

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the likeliest language (-1 without letters), the margin to the second, and the
        cross-entropy."""
        best, margin, lowest = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]
        for entropy, n in self.entropies(texts):
            order = np.sort(entropy, 1)
            best.append(np.where(n > 0, entropy.argmin(1), -1))
            margin.append(order[:, 1] - order[:, 0] if len(self.languages) > 1 else np.ones(len(n)))
            lowest.append(order[:, 0])
        return np.concatenate(best), np.concatenate(margin), np.concatenate(lowest)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """The model of the languages that label ``docs``. Rows without text or label are passed over;
    repeated rows count each time. None if no text is labelled."""
    rows = docs.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).dropna()
    out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0
    terms = stored(kneser_ney(count_grams(rows.where(~out))))
    languages = sorted(r.lang for r in terms.where("context and key = 0").select("lang").distinct().collect())
    if not languages:
        return None
    model = LanguageModel(languages, write_blocks(terms, languages))

    held = rows.where(out & (F.octet_length("text") <= CALIBRATION_TEXT_BYTES) & F.col("lang").isin(languages))
    held = held.orderBy(F.xxhash64("text", "lang"), "text", "lang").limit(CALIBRATION_ROWS)
    tried = with_language(held, model, "found").select("found.margin", (F.col("found.lang") == F.col("lang")).cast("long").alias("right")).toArrow()
    if len(tried):
        model.slope, model.shift = calibrate(tried["margin"].to_numpy(), tried["right"].to_numpy())
    return model


def with_language(docs: DataFrame, model: LanguageModel | None, into: str, text: str = "text") -> DataFrame:
    """``docs`` with one more column ``into``: a struct of the likeliest ``lang``, the probability
    ``score`` that it is right, ``entropy`` per character, its ``margin`` to the second language, and
    ``rejected`` when the score is below ``MIN_CONFIDENCE``.

    NULL, texts without letters and all texts without a model get ``und``, score 0, rejected. Of
    languages that tie, the first by name is taken; repeated rows get the same result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, entropy double, margin double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        model = shared.value
        languages = model.languages if model else []
        if model:
            best, margin, entropy = model.predict(texts)
            score = np.where(best >= 0, sigmoid(model.slope * margin + model.shift), 0)
        else:
            best, (margin, score, entropy) = np.full(len(texts), -1), np.zeros((3, len(texts)))
        names = pa.array([*languages, UNKNOWN]).take(pa.array(np.where(best < 0, len(languages), best)))
        return pa.StructArray.from_arrays(
            [names, pa.array(score), pa.array(np.where(best >= 0, entropy, 0)), pa.array(np.where(best >= 0, margin, 0)),
             pa.array(score < MIN_CONFIDENCE)],
            ["lang", "score", "entropy", "margin", "rejected"])

    return docs.withColumn(into, identify(F.col(f"`{text}`")))
