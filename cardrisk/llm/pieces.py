"""N-best segmentation of texts into SentencePiece pieces, and back.

All ways to cover a text with vocabulary pieces form a lattice.  A forward
Viterbi pass gives the best score of every beginning.  These scores are exact
estimates for an A* search that runs backwards from the end, so it finishes
segmentations in the order of their score and does no needless work.

No piece of the vocabulary crosses certain pairs of characters, such as a
letter and the space after it.  The lattice falls apart there, and each part is
searched once per task, however often it occurs.
"""

from __future__ import annotations

import os
import re
from bisect import insort
from collections.abc import Iterator
from functools import lru_cache
from heapq import nsmallest
from itertools import count
from math import inf
from operator import add
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.batches import map_columns

PIECE_MODEL = "piece_bpe_32k.model"
_SPACE = "▁"  # stands for a space in pieces

_SEGMENTED = pa.schema([("doc_id", pa.int64()), ("rank", pa.int32()), ("score", pa.float64()), ("ids", pa.binary())])
_DECODED = pa.schema([("doc_id", pa.int64()), ("rank", pa.int32()), ("score", pa.float64()), ("n_pieces", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])

Segmentation = tuple[float, bytes]
#: Best score and ids of a part, then what each further choice loses and its ids.
Part = tuple


def read_piece_model(path: str | None = None) -> bytes:
    """The model file's content; ``path`` defaults to the piece model in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as f:
        return f.read()


class PieceLattice:
    """Finds the ``n`` best segmentations of texts by the summed scores of their pieces.

    A character without a piece of its own is spelled in byte pieces and costs
    more than any piece.  So does the sign that stands for spaces when it
    occurs in a text itself, which keeps decoding exact.
    """

    def __init__(self, model: bytes, n: int = 2, remembered: int = 350_000):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.n, self.remembered = n, remembered
        self.bytes_at = {}
        self.pieces: dict[str, tuple[float, bytes]] = {}
        for i in range(size):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes_at[int(piece[1:-1], 16)] = pack("<I", i)
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                own = piece.replace(_SPACE, " ")
                self.pieces[own] = (vocabulary.get_score(i), pack("<I", i))
        least = min(s for s, _ in self.pieces.values() if s > -1e8)  # runs of spaces have a far lower one
        self.pieces = {p: (max(s, least - 1), i) for p, (s, i) in self.pieces.items()}
        self.unknown = least - 10
        self.characters = {p for p in self.pieces if len(p) == 1}
        self.automaton = Automaton()  # finds all pieces in a text, longer ones first among those that end together
        for piece, (score, ids) in self.pieces.items():
            self.automaton.add_word(piece, (len(piece), score, ids))
        self.automaton.make_automaton()
        self.joined = {p[k : k + 2] for p in self.pieces for k in range(len(p) - 1)}
        # Chunks end before a space or after a word.  A sign that some piece joins to a mark is no part of a word here.
        joining = "".join(sorted({re.escape(p[0]) for p in self.joined if re.fullmatch(r"\w[^\w ]", p)}))
        word, mark = rf"[^\W{joining}]", rf"(?:[^\w ]|[{joining}])" if joining else r"[^\w ]"
        self.chunks = re.compile(rf" *{mark}*{word}+| *{mark}+| +")
        self.chunked = not any(p[1] == " " != p[0] for p in self.joined)
        self.known: dict[str, Part] = {}
        self.older: dict[str, Part] = {}  # known before; what still occurs moves back

    def search(self, text: str) -> list[Segmentation]:
        """The best segmentations of one part of the lattice, best first."""
        edges = self.automaton.iter(text)  # by end, then longest first: the character's own piece comes last
        if not self.characters.issuperset(text):
            spelled = [(i, (1, self.unknown, b"".join([self.bytes_at[b] for b in c.encode()]))) for i, c in enumerate(text) if c not in self.characters]
            edges = sorted([*edges, *spelled], key=lambda edge: (edge[0], -edge[1][0]))
        best, last_piece = [0.0], [(0, 0.0, b"")]
        ends: list[list[tuple[int, float, bytes]]] = [[]]  # by place, the pieces that end there
        choices, top = [], -inf
        for _, piece in edges:
            length, score, _ = piece
            score += best[-length]
            if score > top:
                top, chosen = score, piece
            choices.append(piece)
            if length == 1:
                best.append(top)
                last_piece.append(chosen)
                ends.append(choices)
                choices, top = [], -inf
        # The estimates are exact, so the best piece before a place never changes an entry's estimate:
        # it is followed at once, and only other pieces are queued.  Each entry stands for a finished
        # segmentation of that score, so no more entries than segmentations still wanted can matter.
        found: list[Segmentation] = []
        order = count()
        queue: list[tuple] = [(-best[-1], next(order), len(text), 0.0, None)]
        while queue:
            _, _, at, score, behind = queue.pop(0)
            wanted = self.n - len(found) - 1
            del queue[wanted:]
            while at:
                chosen = last_piece[at]
                if wanted:
                    for piece in ends[at]:
                        if piece is not chosen:
                            length, value, ids = piece
                            loss = -(best[at - length] + value + score)
                            if len(queue) < wanted or loss < queue[-1][0]:
                                insort(queue, (loss, next(order), at - length, value + score, (ids, behind)))
                                del queue[wanted:]
                length, value, ids = chosen
                at, score, behind = at - length, value + score, (ids, behind)
            pieces = []
            while behind:
                ids, behind = behind
                pieces.append(ids)
            found.append((score, b"".join(pieces)))
        return found

    @staticmethod
    def _part(found: list[Segmentation]) -> Part:
        best = found[0][0]
        others = [x for score, ids in found[1:] for x in (best - score, ids)]
        return (best, found[0][1], *(others or (inf,)))

    def _combine(self, parts: list[Part]) -> list[Segmentation]:
        """Best choices of one segmentation from each part."""
        total, ids = sum([p[0] for p in parts]), [p[1] for p in parts]
        # A part whose second choice loses more than n - 1 other parts' do can't differ from its first choice.
        open_parts = sorted(i for loss, i in nsmallest(self.n - 1, zip([p[2] for p in parts], count(), strict=False)) if loss < inf)
        choices: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
        for i in open_parts:
            losses = (0.0, *parts[i][2::2])
            choices = sorted((loss + more, (*picks, k)) for loss, picks in choices for k, more in enumerate(losses))[: self.n]
        out = []
        for loss, picks in choices:
            chosen = ids.copy() if any(picks) else ids
            for i, k in zip(open_parts, picks, strict=True):
                chosen[i] = parts[i][2 * k + 1]
            out.append((total - loss, b"".join(chosen)))
        return out

    def _learn(self, chunk: str) -> Part:
        known, older, parts, start = self.known, self.older, [], 0
        if chunk in older:
            known[chunk] = older[chunk]
            return known[chunk]
        if all(map(self.joined.__contains__, map(add, chunk, chunk[1:]))):
            known[chunk] = self._part(self.search(chunk))
            return known[chunk]
        for end in range(1, len(chunk) + 1):
            if end == len(chunk) or chunk[end - 1 : end + 1] not in self.joined:
                part = chunk[start:end]
                if part not in known:
                    known[part] = older.get(part) or self._part(self.search(part))
                parts.append(known[part])
                start = end
        if len(parts) > 1:
            known[chunk] = self._part(self._combine(parts))
        return known[chunk]

    def segment(self, text: str) -> list[Segmentation]:
        """Scores and ids (little-endian unsigned 32-bit) of the text's best segmentations, best first."""
        if not text:
            return [(0.0, b"")]
        text = " " + text  # the model's words begin with a space
        if len(self.known) > self.remembered // 2:
            self.known, self.older = {}, self.known
        known = self.known
        chunks = self.chunks.findall(text) if self.chunked else [text]
        return self._combine([known.get(c) or self._learn(c) for c in chunks])


@lru_cache(maxsize=2)
def shared_lattice(model: bytes, n: int) -> PieceLattice:
    """One lattice per Python process, so that later tasks know the words of earlier ones."""
    return PieceLattice(model, n)


class PieceDecoder:
    """Turns piece ids back into the text that they cover."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        self.spelled = []
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            self.spelled.append(bytes([int(piece[1:-1], 16)]) if vocabulary.is_byte(i) else piece.replace(_SPACE, " ").encode())

    def decode(self, ids: bytes) -> str:
        spelled = self.spelled
        return b"".join([spelled[i] for i in np.frombuffer(ids, "<u4").tolist()])[1:].decode(errors="replace")


def segment_texts(docs: DataFrame, model: bytes, n: int = 2) -> DataFrame:
    """The ``n`` best segmentations of every whole text of ``docs`` (doc_id, text).

    Returns doc_id, rank (from 1), score and ids.  Texts with fewer
    segmentations return them all; a missing or empty one has a single
    segmentation without pieces.
    """

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        lattice = shared_lattice(model, n)
        for doc_ids, texts in slices:
            rows = [(i, rank, score, ids) for i, t in zip(doc_ids, texts, strict=True) for rank, (score, ids) in enumerate(lattice.segment((t or b"").decode()), 1)]
            yield dict(zip(_SEGMENTED.names, map(list, zip(*rows, strict=True)), strict=True))

    return map_columns(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id", "text"], work, _SEGMENTED)


def decode_pieces(segmented: DataFrame, model: bytes) -> DataFrame:
    """``segmented`` with n_pieces and the text that the ids stand for."""

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        decoder = PieceDecoder(model)
        for columns in slices:
            ids = columns[3]
            yield dict(zip(_SEGMENTED.names, columns, strict=True)) | {"n_pieces": [len(i) // 4 for i in ids], "text": [decoder.decode(i) for i in ids]}

    return map_columns(segmented, _SEGMENTED.names, work, _DECODED)
