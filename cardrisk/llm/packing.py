"""Packing documents into training sequences by minimum bin slack.

Each document is cut into full windows and one rest.  The rests are combined so
that each window comes as close to its capacity as any choice of the remaining
rests allows: a bit set records which sums the remaining lengths can reach, and
walking back through it gives how often each length is used.  Every task packs
its own documents, so nothing is shuffled and the work grows with the input.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.batches import map_columns
from cardrisk.llm.tokenizer import shared_encoder

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
)
#: Tokens of rests that are packed together; more give closer fits and take more memory.
POOL_TOKENS = 4_000_000


def closest_fill(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """How often to use each length so that the sum comes closest to ``room`` from below.

    ``lengths`` is ascending and holds the keys of ``counts``.
    """
    reached, whole, steps = 1, (1 << (room + 1)) - 1, []  # bit s: a sum of s can be made
    for k in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[k]
        left, take = min(counts[length], room // length), 1
        while left > 0 and not reached >> room & 1:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= reached << length * take & whole
            left, take = left - take, 2 * take
        if reached >> room & 1:
            break
    at, used = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            used[length] = used.get(length, 0) + take
    return used


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``sizes`` (1 to ``capacity`` each) by window.

    Each window takes the longest size left and the closest fill of what
    remains, and the same choice is repeated for as long as sizes last.
    """
    by_length: dict[int, list[int]] = {}
    for i, size in enumerate(sizes):
        by_length.setdefault(size, []).append(i)
    counts, lengths, windows = {k: len(v) for k, v in by_length.items()}, sorted(by_length), []
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        used = closest_fill(lengths, counts, capacity - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        for _ in range(min(counts[k] // n for k, n in used.items())):
            windows.append([by_length[k].pop() for k, n in used.items() for _ in range(n)])
        for k in used:
            counts[k] = len(by_length[k])
            if not counts[k]:
                lengths.remove(k)
    return windows


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, most_padding: int = 32, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in a sequence of at most ``capacity``.

    Returns one row per piece of a document: doc_id, start (the document's ids
    before the piece), length, doc_tokens, sequence_id, offset in the sequence,
    and ids (little-endian unsigned 32-bit integers).  ``end_id`` closes each
    document, so a missing or empty text has that id alone.

    Rests that leave more than ``most_padding`` places free in their window, as
    those longer than half of it may, are strung together and cut into full
    windows.  What remains at the end of a task is less than one window; it is
    cut into sequences whose lengths are powers of two, which need no padding.
    Sequence ids are unique; they don't run without gaps.  Rows that repeat are
    packed as often as they come.
    """
    end = end_id.to_bytes(4, "little")

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        encoder = shared_encoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 33
        rests: list[tuple] = []  # doc_id, start, doc_tokens, ids

        def rows(sequences: list[list[tuple]]) -> dict:
            nonlocal next_id
            out: dict[str, list] = {name: [] for name in _PIECES.names}
            for sequence in sequences:
                offset = 0
                for doc_id, start, total, ids in sequence:
                    values = (doc_id, start, len(ids) // 4, total, next_id, offset, ids)
                    for name, value in zip(_PIECES.names, values, strict=True):
                        out[name].append(value)
                    offset += len(ids) // 4
                next_id += 1
            return out

        def packed(last: bool) -> Iterator[list[tuple]]:
            """Sequences made of the rests; less than one window waits for more rests unless these are the last."""
            nonlocal rests
            pool, rests = rests, []
            for window in fill_windows([len(r[3]) // 4 for r in pool], capacity):
                pieces = [pool[i] for i in window]
                if capacity - sum(len(p[3]) // 4 for p in pieces) <= most_padding:
                    yield pieces
                else:
                    rests += pieces
            full, left = divmod(sum(len(r[3]) // 4 for r in rests), capacity)
            sizes = [capacity] * full
            if last:
                sizes += [left] if capacity - left <= most_padding else [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1]
            rests.reverse()
            for size in sizes:
                yield cut_off(rests, size)

        held = 0
        for doc_ids, texts in slices:
            full = []
            for doc_id, encoded in zip(doc_ids, encoder.encode(texts), strict=True):
                ids = encoded + end
                total = len(ids) // 4
                cut = total - total % capacity
                full += [[(doc_id, at, total, ids[4 * at : 4 * (at + capacity)])] for at in range(0, cut, capacity)]
                if cut < total:
                    rests.append((doc_id, cut, total, ids[4 * cut :]))
                    held += total - cut
            if held >= pool_tokens:
                full += packed(last=False)
                held = sum(len(r[3]) // 4 for r in rests)
            if full:
                yield rows(full)
        if rests:
            yield rows(list(packed(last=True)))

    return map_columns(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id", "text"], work, _PIECES)


def cut_off(pieces: list[tuple], size: int) -> list[tuple]:
    """Take ``size`` tokens from the end of the list of pieces, cutting the last piece taken where it is too long."""
    taken = []
    while size:
        doc_id, start, total, ids = pieces.pop()
        if len(ids) // 4 > size:
            pieces.append((doc_id, start + size, total, ids[4 * size :]))
            ids = ids[: 4 * size]
        taken.append((doc_id, start, total, ids))
        size -= len(ids) // 4
    return taken
