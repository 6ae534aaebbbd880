"""Fast encoding with a lower-casing, word-based BPE tokenizer that drops white space.

Such a tokenizer never joins what white space separates, so a text's ids are those of its words, one
after the other. Words are encoded once and remembered.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np

CACHED_WORDS = 800_000
# Python splits at these characters, which the tokenizer keeps as symbols.
SPLIT_BUT_KEPT = "\x1c\x1d\x1e\x1f"
# Anything but Latin letters that stay single in lower case, digits and white space.
SIGN_BEFORE_MARK = re.compile("[^\\s0-9A-Za-zÀ-ÖØ-öø-įı-ɏ][.,]")
# Letters before this one are single characters in every Unicode form.
FIRST_OTHER_LETTER = "ɐ"

# Byte-level vocabularies write each byte as a visible character: those of these ranges as
# themselves, the others as the characters from U+0100 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
HIDDEN = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


class WordEncoder:
    """Gives the ids of whole texts, as the tokenizer itself does, in little-endian ``kind``."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Split

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.kind = "<u2" if max(vocabulary.values()) < 1 << 16 else "<u4"
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # For lower-case words of Latin letters, which need no further splitting.
        self.words = Tokenizer.from_str(definition)
        self.words.normalizer = None
        self.words.pre_tokenizer = Split(HIDDEN[10], "removed")
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _letters(self, words: list[str]) -> None:
        """Encodes lower-case words of Latin letters."""
        for i in range(0, len(words), 10_000):
            part = words[i : i + 10_000]
            lines = "\n".join(part)
            lines = lines.replace("\n", HIDDEN[10]) if lines.isascii() else lines.encode().decode("latin-1").translate(HIDDEN)
            ids = np.array(self.words.encode_batch_fast([lines], add_special_tokens=False)[0].ids, self.kind)
            data, ends = ids.tobytes(), ((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()
            self.known.update({w: data[i:j] for w, i, j in zip(part, [0, *ends[:-1]], ends, strict=True)})

    def _learn(self, words: set[str]) -> list[str]:
        """Encodes the unknown words and returns them."""
        known = self.known
        new = words.difference(known)
        lower = {w: w.lower() for w in new if w.isalpha()}
        latin = {w: s for w, s in lower.items() if s.isascii() or s.isalpha() and max(s) < FIRST_OTHER_LETTER}
        stems = sorted(set(latin.values()).difference(known), key=str.isascii)
        self._letters(stems)
        known.update({w: known[s] for w, s in latin.items()})
        other = list(new.difference(known))
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            known[word] = np.array(found.ids, self.kind).tobytes()
        return [*new, *stems]

    def encode(self, texts: list[str]) -> list[bytes]:
        odd = {t for t in texts if any(c in t for c in SPLIT_BUT_KEPT) or any(s in t for s in self.special)}
        # A full stop or comma after a letter or digit is a token of its own, so words need not be
        # learned with each of them.
        split = [
            None if t in odd else (t if SIGN_BEFORE_MARK.search(t) else t.replace(".", " .").replace(",", " ,")).split() for t in texts]
        new = self._learn(set(chain.from_iterable(filter(None, split))))
        get = self.known.__getitem__
        out = [self._whole(t) if words is None else b"".join(map(get, words)) for t, words in zip(texts, split)]
        if len(self.known) > CACHED_WORDS:
            for word in new:
                self.known.pop(word, None)
        return out
