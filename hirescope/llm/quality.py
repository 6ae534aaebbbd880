"""Text quality: counted rules and a classifier trained on labelled documents.

The rules reject short texts and texts that mostly repeat themselves. The classifier is a logistic
regression on hashed word and character n-grams; its scores are calibrated to probabilities on
labelled rows kept out of the fit, and a fixed threshold decides. Both look at whole texts, in
Arrow batches where the texts are read, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .logistic import calibrate, fit_sparse, sigmoid
from .text_arrays import flat, mix, owners, runs, segment_hashes, text_slices, window_hashes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
THRESHOLD = 0.5
BITS = 18

# The classifier is fitted on at most this many labelled documents of at most this many bytes each.
SAMPLE_ROWS = 3000
SAMPLE_TEXT_BYTES = 1 << 16
# The fit runs on the driver, so it takes apart few texts at a time.
FIT_SLICE_BYTES = 1 << 17

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs again anywhere, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] |= same
    again[order[:-1]] |= same
    before[order[1:]] = same
    return again, before


@dataclass
class Parts:
    """The words of a slice of texts."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Parts:
        data, offsets = flat(texts)
        starts, ends = runs(~SPACE[data])
        return cls(data, offsets, starts, ends, owners(starts, offsets), segment_hashes(data, starts, ends))


def counts(parts: Parts) -> list[np.ndarray]:
    """COUNTS of each text."""
    data, offsets, owner = parts.data, parts.offsets, parts.owner
    n = len(offsets) - 1
    per_text = lambda mask: np.add.reduceat(mask.astype(np.int64), offsets[:-1]) if n else np.zeros(0, np.int64)
    chars = per_text(~SPACE[data] & ((data & 0xC0) != 0x80))
    symbols = per_text(SYMBOL[data])

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1)) if len(line_ends) else line_ends
    worded = np.searchsorted(parts.starts, line_ends) > np.searchsorted(parts.starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = owners(line_starts, offsets)
    lines = segment_hashes(data, line_starts, line_ends)
    _, before = _repeated(mix(lines + line_owner.astype(np.uint64)))

    triples = window_hashes(parts.hashes, 3)
    inside = np.flatnonzero(owner[: len(triples)] == owner[2:]) if len(triples) else np.zeros(0, np.int64)
    again, _ = _repeated(mix(triples[inside] + owner[inside].astype(np.uint64)))
    repeated = np.zeros(len(owner), bool)
    for i in range(3):
        repeated[inside[again] + i] = True
    return [
        np.bincount(owner, minlength=n), chars, symbols,
        np.bincount(line_owner[before], minlength=n), np.bincount(owner[repeated], minlength=n),
    ]


def features(parts: Parts, bits: int = BITS) -> list[tuple[np.ndarray, np.ndarray]]:
    """(text, hashed feature) for each word, word pair and run of four bytes, none of which reaches from
    one text into the next."""
    shift = np.uint64(64 - bits)
    pairs = window_hashes(parts.hashes, 2)
    inside = parts.owner[: len(pairs)] == parts.owner[1:] if len(pairs) else np.zeros(0, bool)
    data = parts.data.astype(np.uint32)
    fours = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    fours = (fours * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
    text = np.repeat(np.arange(len(parts.offsets) - 1), np.diff(parts.offsets))
    within = text[: len(fours)] == text[3:] if len(text) > 3 else np.zeros(0, bool)
    return [
        (parts.owner, (parts.hashes >> shift).astype(np.int64)),
        (parts.owner[: len(pairs)][inside], (pairs[inside] >> shift).astype(np.int64)),
        (text[: len(fours)][within], fours[within]),
    ]


@dataclass
class QualityModel:
    """Hashed n-gram weights with the calibration of their scores."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, parts: Parts) -> np.ndarray:
        """The calibrated probability that each text is of good quality."""
        return sigmoid(self.slope * self.score(parts) + self.shift)

    def score(self, parts: Parts) -> np.ndarray:
        n = len(parts.offsets) - 1
        total = np.full(n, self.bias)
        for text, feature in features(parts):
            sums = np.bincount(text, self.weights[feature], n)
            total += sums / np.maximum(np.bincount(text, minlength=n), 1)
        return total


def fit(texts: list[str], good: np.ndarray) -> QualityModel | None:
    """A model of the labelled texts; every fifth serves the calibration. None if there are not
    at least five texts of each class."""
    if min((good == 1).sum(), (good == 0).sum()) < 5:
        return None
    held = np.zeros(len(texts), bool)
    for kind in (0, 1):
        held[np.flatnonzero(good == kind)[::5]] = True
    columns, values, sizes = [], [], []
    chosen = pa.array([t for t, h in zip(texts, held) if not h], pa.large_string())
    for part in text_slices(chosen, FIT_SLICE_BYTES):
        rows, found, weighed = [], [], []
        for text, feature in features(Parts.of(part)):
            # Equal features of a text are summed, each kind of n-gram weighing 1 in all.
            keys, n = np.unique(text.astype(np.int64) << BITS | feature.astype(np.int64), return_counts=True)
            rows.append(keys >> BITS)
            found.append((keys & ((1 << BITS) - 1)).astype(np.int32))
            weighed.append((n / np.bincount(text, minlength=len(part))[rows[-1]]).astype(np.float32))
        row = np.concatenate(rows)
        order = np.argsort(row, kind="stable")
        columns.append(np.concatenate(found)[order])
        values.append(np.concatenate(weighed)[order])
        sizes.append(np.bincount(row, minlength=len(part)))
    starts = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
    columns = np.concatenate(columns)
    values = np.concatenate(values)
    weights, bias = fit_sparse(starts, columns, values, good[~held], 1 << BITS)
    del columns, values
    model = QualityModel(weights.astype(np.float32), bias, 1.0, 0.0)
    rest = pa.array([t for t, h in zip(texts, held) if h], pa.large_string())
    scores = np.concatenate([model.score(Parts.of(part)) for part in text_slices(rest, FIT_SLICE_BYTES)])
    model.slope, model.shift = calibrate(scores, good[held])
    return model


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fits the classifier on a sample of the labelled documents: the ``sample_rows`` ids that come
    first by hash. Rows without id or label are passed over, as are texts over
    ``SAMPLE_TEXT_BYTES``; an id labelled twice counts with its lower label."""
    chosen = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).groupBy(doc_id).agg(F.min(label).alias("__good"))
    chosen = chosen.orderBy(F.xxhash64(doc_id), doc_id).limit(sample_rows)
    texts = docs.select(doc_id, text).where(F.octet_length(text) <= SAMPLE_TEXT_BYTES)
    rows = texts.join(F.broadcast(chosen), doc_id).dropDuplicates([doc_id]).select(doc_id, text, "__good").toArrow()
    rows = rows.sort_by(doc_id)
    return fit(rows[text].to_pylist(), (rows["__good"].to_numpy() > 0).astype(np.int64))


def assess(docs: DataFrame, model: QualityModel | None, into: str, text: str = "text") -> DataFrame:
    """``docs`` with one more column ``into``: a struct of COUNTS, the classifier's probability of
    good quality, ``base_failed`` (too short or mostly repeated) and ``kept``.

    NULL counts as the empty text, which is too short. Without a model (no labelled rows of both
    classes) the probability is 1 and the rules alone decide."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", probability double")
    def measures(texts: pa.Array) -> pa.Array:
        out = []
        for part in text_slices(texts):
            parts = Parts.of(part)
            probability = shared.value.probability(parts) if shared.value else np.ones(len(part))
            out.append(pa.StructArray.from_arrays([pa.array(c) for c in (*counts(parts), probability)], [*COUNTS, "probability"]))
        return pa.concat_arrays(out)

    m = lambda c: F.col(f"`{into}`.{c}")
    failed = (m("n_words") < MIN_WORDS) | (100 * m("n_repeat_words") > MAX_REPEATED_PERCENT * m("n_words"))
    return docs.withColumn(into, measures(F.col(f"`{text}`"))).withColumn(
        into, F.struct(*[m(c).alias(c) for c in (*COUNTS, "probability")], failed.alias("base_failed"),
                       (~failed & (m("probability") >= THRESHOLD)).alias("kept")))


def keep_good(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """``docs`` without the rejected ones; columns stay as they are."""
    return assess(docs, model, "__quality", text).where("__quality.kept").select(*[F.col(f"`{c}`") for c in docs.columns])
