"""Packing: every token has one place, sequences are full, and sources keep their shares."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirescope.llm import packing
from hirescope.llm.word_tokens import WordEncoder

SOURCES = ["big", "big", "big", "small", "other", None]


def definition() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(definition())


def test_word_encoder_equals_the_library_on_any_characters(library):
    with open(definition(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    rng = random.Random(5)
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()] + ["᠎", "​", "﻿"]
    letters = list("aBz.,'ßéİΣσ́ǅ漢\U000200000١!<|>") + spaces
    words = ["", "Word,", "don't", "<|endoftext|>", "Été."]
    texts = ["".join(rng.choice(letters + words) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, encoder.kind).tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def check_places(pieces, docs, library, sequence):
    """Each document's ids, exactly once, and sequences without gaps."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == p.length > 0
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4"))
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in docs:
        want = library.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        found = sorted(by_doc.pop(doc_id), key=lambda p: p.start)
        assert [i for p in found for i in p.ids] == want
        assert [p.start for p in found] == np.cumsum([0] + [p.length for p in found])[:-1].tolist()
        assert {p.doc_tokens for p in found} == {len(want)}
    assert not by_doc
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    short = []
    for inside in by_sequence.values():
        inside.sort(key=lambda p: p.offset)
        assert [p.offset for p in inside] == np.cumsum([0] + [p.length for p in inside])[:-1].tolist()
        total = sum(p.length for p in inside)
        if total != sequence:
            short.append(total)
    assert len(short) == len(set(short)) and all(n & (n - 1) == 0 and n < sequence for n in short)


@pytest.mark.parametrize("weights", [None, {"small": 3.0, "big": 1.0}])
def test_every_token_has_one_place(spark, library, weights):
    rng = random.Random(1)
    texts = [None, "", " ", "one"] + [" ".join(rng.choice(["Red", "green,", "blue.", "x1"]) for _ in range(rng.choice([3, 40, 900]))) for _ in range(150)]
    docs = [(i, t) for i, t in enumerate(texts)]
    rows = spark.createDataFrame([(i, t, SOURCES[i % 6], "clash") for i, t in docs], "doc_id long, text string, source string, ids string")
    pieces = packing.pack(rows.repartition(5), weights, sequence=256, grain=32).collect()
    check_places(pieces, docs, library, 256)


def test_sequences_keep_the_shares(spark):
    """A source with a third of all text and two small ones are in each sequence by their shares."""
    rows = [(i, "word " * 99, s) for i, s in enumerate(["hot"] * 400 + ["a"] * 400 + ["b"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(docs, sequence=1024, grain=64).join(docs.select("doc_id", "source"), "doc_id")
    shares = pieces.groupBy("sequence_id").pivot("source", ["hot", "a", "b"]).agg(F.sum("length")).fillna(0).orderBy("sequence_id").collect()
    assert len(shares) == 84000 // 1024 + 1
    full = [r for r in shares if r.hot + r.a + r.b == 1024]
    for r in full:
        assert abs(r.hot - 487.6) < 200 and abs(r.a - 487.6) < 200 and r.b < 200
    # What one sequence lacks, the next ones make up for.
    for i in range(0, len(full) - 8, 8):
        assert abs(sum(r.b for r in full[i : i + 8]) / (8 * 1024) - 40 / 840) < 0.02


def test_weights_set_the_shares_until_a_source_ends(spark):
    rows = [(i, "word " * 99, s) for i, s in enumerate(["a"] * 600 + ["b"] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packing.pack(docs, {"a": 0.5, "b": 0.5}, sequence=1024).join(docs.select("doc_id", "source"), "doc_id")
    early = {r.source: r.n for r in pieces.where("sequence_id < 29").groupBy("source").agg(F.sum("length").alias("n")).collect()}
    assert abs(early["b"] / (early["a"] + early["b"]) - 0.5) < 0.03


def test_whole_sequences(spark, library):
    docs = spark.createDataFrame([(1, "a b c d", "s"), (2, "e f g", "s")], "doc_id long, text string, source string")
    found = packing.sequences(packing.pack(docs, sequence=4)).orderBy("sequence_id").collect()
    assert [len(r.ids) for r in found] == [4, 4, 1] and all(sum(r.lengths) == len(r.ids) for r in found)
    letters = {i for t in "abcdefg" for i in library.encode(t).ids} | {packing.END_OF_DOCUMENT}
    assert {i for r in found for i in r.ids} == letters


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack(empty).count() == 0


def test_dealing_gives_all_and_nothing_twice():
    rng = np.random.default_rng(3)
    for _ in range(200):
        totals = rng.integers(0, 3000, 6) * (rng.random(6) < 0.8)
        weights = rng.random(6) * (totals > 0) + 1e-12
        first, ends = packing.block_ends(totals, weights, 64, int(rng.integers(1, 9)))
        assert (np.diff(np.vstack((0 * totals, ends)), axis=0) >= 0).all() and (ends[-1] == totals).all()
        assert (ends[:-1].sum(1) == first[1:] * 64).all()
