"""Encoding whole texts with the `tokenizers` library, reusing the ids of words seen before."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import filterfalse
from struct import pack

import numpy as np

from cardrisk.llm.batches import LOWER_ASCII

WORD_TOKENIZER = "word_bpe_49k.json"

#: Marks that may trail a word and always form a token group of their own.
_MARKS = b".,!?;:*$%&#|\""

_LATIN = re.compile("[a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+").fullmatch

_PROBE = 'The cat, sat!! on "mats" 42 times | it\'s Éa naïve; co-op #1 end. x'


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON text; ``path`` defaults to the word tokenizer in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as f:
        return f.read()


def vocabulary_bits(spec: str, *extra_ids: int) -> int:
    """Bits that the largest token id needs."""
    parsed = json.loads(spec)
    largest = max([*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed.get("added_tokens", [])), *extra_ids])
    return max(1, int(largest).bit_length())


class TextEncoder:
    """Turns UTF-8 texts into token ids, as little-endian unsigned 32-bit bytes.

    A tokenizer that drops white space, lower-cases and marks word ends gives
    a word the same ids wherever it stands.  For such a tokenizer each
    distinct word is encoded once and remembered (up to ``remembered`` words,
    then the memory starts anew); any other tokenizer gets whole texts.
    """

    def __init__(self, spec: str, remembered: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(spec)
        self._known: dict[bytes, bytes] = {}
        self._remembered = remembered
        parsed = json.loads(spec)
        self._special = [t["content"].encode() for t in parsed.get("added_tokens", [])]
        self._byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._space = self._byte_level.pre_tokenize_str(" ")[0][0]
        self._by_word = bool(parsed["model"].get("end_of_word_suffix")) and self._words(_PROBE.encode()) == self._whole(_PROBE)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text; a missing text has none."""
        if not self._by_word:
            return [self._whole((t or b"").decode()) for t in texts]
        words = [self._split(t or b"") for t in texts]
        if len(self._known) > self._remembered:
            self._known = {}
        known = self._known
        new: set[bytes] = set()
        for w in words:
            new.update(filterfalse(known.__contains__, w))
        if new:
            self._learn(list(new))
        return [b"".join([known[x] for x in w]) for w in words]

    def _words(self, text: bytes) -> bytes:
        self._learn(list(set(self._split(text))))
        return b"".join(self._known[x] for x in self._split(text))

    def _split(self, text: bytes) -> list[bytes]:
        # A special token is matched in its own case, so a text that may hold one keeps its capitals.
        if any(s in text or s in text.translate(LOWER_ASCII) for s in self._special if s[:2] in text):
            return text.split()
        return text.translate(LOWER_ASCII).split()

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words, split into letters and trailing marks where that is all they hold."""
        known, split, stems = self._known, [], set()
        for word in words:
            stem = word.rstrip(_MARKS)
            if stem.isalpha() or _LATIN(stem.decode()):
                if len(stem) < len(word):
                    split.append((word, stem, word[len(stem) :]))
                if stem not in known:
                    stems.add(stem)
            else:
                known[word] = self._whole(word.decode())
        if stems:
            self._learn_stems(list(stems))
        for word, stem, marks in split:
            if marks not in known:
                known[marks] = self._whole(marks.decode())
            known[word] = known[stem] + known[marks]

    def _learn_stems(self, stems: list[bytes]) -> None:
        """Take words of letters only through the tokenizer's own steps; each is one token group."""
        text = self._tokenizer.normalizer.normalize_str(b" ".join(stems).decode())
        groups = self._byte_level.pre_tokenize_str(text)[0][0].split(self._space)
        tokenize = self._tokenizer.model.tokenize
        for stem, group in zip(stems, groups, strict=True):
            ids = [token.id for token in tokenize(group)]
            self._known[stem] = pack("<%dI" % len(ids), *ids)


@lru_cache(maxsize=2)
def shared_encoder(spec: str) -> TextEncoder:
    """One encoder per Python process, so that later tasks know the words of earlier ones."""
    return TextEncoder(spec)
