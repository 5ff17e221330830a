"""Near-duplicate detection by SimHash fingerprints and pivot distance tables.

A text's fingerprint has 64 bits; alike texts differ in few of them.  If two
fingerprints differ in at most d bits, their Hamming distances to any third
fingerprint differ by at most d too.  So the distances to fixed reference
fingerprints are computed once for each fingerprint, pairs whose distances
differ by more for any reference are discarded, and only the rest are compared.

Comparing everything with everything would grow with the square of the corpus.
Fingerprints therefore meet only where some of their segments are equal: with
d + 2 segments, d differing bits leave at least two segments untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.config import materialize, shuffle_partitions
from cardrisk.llm.batches import LOWER_ASCII, map_columns

REFERENCES = 24
_PRINTS = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Signed 64-bit SimHash of a text's word shingles, each counted as often as it occurs."""
    import xxhash

    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(n)), strict=False))
    digests = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and fingerprint ``bits`` (signed) of every whole text of ``docs``; a missing text counts as empty."""

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        for doc_ids, texts in slices:
            yield {"doc_id": doc_ids, "bits": [fingerprint(t or b"", shingle_words) for t in texts]}

    return map_columns(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id", "text"], work, _PRINTS)


def _references() -> np.ndarray:
    return np.random.default_rng(11).integers(0, 1 << 64, REFERENCES, np.uint64)


def linked_pairs(prints: np.ndarray, left: np.ndarray, right: np.ndarray, table: np.ndarray, most_bits: int) -> np.ndarray:
    """Which of the pairs (left[i], right[i]) differ in at most ``most_bits`` bits.

    ``table`` holds each print's distances to the references, one row per
    reference; each row discards about half of the unlike pairs left.
    """
    alive = np.arange(len(left))
    for row in table:
        if not len(alive):
            return alive
        alive = alive[np.abs(row[left[alive]] - row[right[alive]]) <= most_bits]
    return alive[np.bitwise_count(prints[left[alive]] ^ prints[right[alive]]) <= most_bits]


def _links_within(prints: np.ndarray, ends: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that connect, within each run of equal keys, all prints that links connect.

    Runs end before the positions in ``ends``.  Short runs are compared pair
    by pair, all at once.  In a long one each print that joins a component is
    compared with those outside it only, so that a large group of near copies
    costs few comparisons and gives one link per member.
    """
    table = np.stack([np.bitwise_count(prints ^ r) for r in _references()]).astype(np.int8)
    starts = np.concatenate([[0], ends[:-1]])
    lengths = ends - starts
    run_end = np.repeat(ends, lengths)
    short = np.repeat(lengths <= 16, lengths)
    a, b, position = [], [], np.arange(len(prints))
    for shift in range(1, 16):
        left = position[short & (position + shift < run_end)]
        if not len(left):
            break
        kept = linked_pairs(prints, left, left + shift, table, most_bits)
        a.append(left[kept])
        b.append(left[kept] + shift)
    for k in np.flatnonzero(lengths > 16):
        outside = np.arange(starts[k], ends[k])
        while len(outside):
            queue, outside = [outside[0]], outside[1:]
            while queue and len(outside):
                at = queue.pop()
                found = linked_pairs(prints, np.full(len(outside), at), outside, table, most_bits)
                joined = outside[found]
                a.append(np.full(len(joined), at))
                b.append(joined)
                queue.extend(joined)
                outside = np.delete(outside, found)
    return np.concatenate([np.zeros(0, np.int64), *a]), np.concatenate([np.zeros(0, np.int64), *b])


def fingerprint_links(prints: DataFrame, most_bits: int = 4) -> DataFrame:
    """Links between the distinct fingerprints in ``prints`` (bits) at most ``most_bits`` bits apart.

    Returns pairs (a, b), a > b, enough of them to connect all that links
    connect.  The prints of a key stay together in one task, as bare 64-bit
    numbers.
    """
    n = most_bits + 2
    edges = [64 * k // n for k in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    pairs = [x | y for x, y in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))
    keyed = prints.select("bits", F.explode(keys).alias("key")).repartition(shuffle_partitions(prints.sparkSession), "key").sortWithinPartitions("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(ready_keys: np.ndarray, ready: np.ndarray) -> pa.RecordBatch:
            ends = np.append(np.flatnonzero(np.diff(ready_keys)) + 1, len(ready))
            a, b = _links_within(ready.view(np.uint64), ends, most_bits)
            return pa.RecordBatch.from_arrays([np.maximum(ready[a], ready[b]), np.minimum(ready[a], ready[b])], schema=_LINKS)

        for batch in batches:
            held = np.concatenate([held, batch["bits"].to_numpy()])
            held_keys = np.concatenate([held_keys, batch["key"].to_numpy()])
            whole = np.searchsorted(held_keys, held_keys[-1]) if len(held_keys) else 0  # the last key may go on
            if whole:
                yield links(held_keys[:whole], held[:whole])
                held, held_keys = held[whole:], held_keys[whole:]
        if len(held):
            yield links(held_keys, held)

    return keyed.mapInArrow(run, "a long, b long").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it is connected with) for every node of ``links`` (a, b).

    Each round ties every node's larger neighbours, and then the node itself
    and its smaller ones, to the smallest node in reach, until nothing changes.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("v")).join(smallest, "a").select(F.col("v").alias("a"), F.col("m").alias("b"))
        larger = larger.unionByName(smallest.where("a != m").withColumnRenamed("m", "b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = materialize(smaller.unionByName(lowest.withColumnRenamed("m", "b")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) whose fingerprints links connect.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id in the group.  Texts without
    a word all have the fingerprint zero.  Rows without a doc_id belong to
    their group, but give it no name.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, most_bits)).withColumnRenamed("node", "bits")
    grouped = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    named = grouped.join(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
