"""Token-id files: ids bit-packed at the width of the vocabulary, in document order.

A written folder holds two Parquet tables.  ``blocks`` has one row for each run
of whole documents: where the run starts in its shard, the ids of the run
packed at a fixed width of ``bits`` bits, and for each document its id and the
offset of its first token.  ``shards`` has one row per shard with the number of
ids before it.  Since the width is fixed, the bits of any token lie at a known
place: a reader fetches only the blocks it needs and unpacks them as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import gcd

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.config import shuffle_partitions
from cardrisk.llm.batches import map_columns
from cardrisk.llm.tokenizer import shared_encoder, vocabulary_bits

BLOCK_IDS = 1 << 18

_BLOCKS = pa.schema(
    [
        ("shard", pa.int32()),
        ("first_id", pa.int64()),
        ("n_ids", pa.int64()),
        ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int64())),
        ("packed", pa.binary()),
    ]
)
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The ids' lowest ``bits`` bits each, one after another, lowest bit first."""
    ids = np.asarray(ids)
    period = 64 // gcd(bits, 64)  # after so many ids a 64-bit word starts anew
    rows = -(-len(ids) // period)
    grid = np.zeros(rows * period, np.uint64)
    grid[: len(ids)] = ids
    grid = grid.reshape(rows, period)
    words = np.zeros((rows, bits * period // 64), "<u8")
    for k in range(period):
        word, shift = divmod(k * bits, 64)
        words[:, word] |= grid[:, k] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= grid[:, k] >> np.uint64(64 - shift)
    return words.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """Ids ``first`` to ``first + count`` of a packed run, without touching the rest."""
    begin = first * bits // 8
    part = packed[begin : (first + count) * bits // 8 + 1] + bytes(8)
    windows = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))  # the 64 bits from each byte on
    at = np.arange(first, first + count, dtype=np.int64) * bits - 8 * begin
    return ((windows[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text of ``docs`` (doc_id, text), in ascending doc_id order, into ``path``.

    ``tokenizer`` is the tokenizer's JSON text; ``end_id`` follows each
    document, so a missing or empty text has that id alone.  Rows without a
    doc_id come first; rows that share one follow each other, ordered by text.
    """
    bits = vocabulary_bits(tokenizer, end_id)
    end = np.array([end_id], "<u4").tobytes()

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        encoder = shared_encoder(tokenizer)
        shard, first, ids, starts, parts, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def block() -> dict:
            packed = pack_ids(np.frombuffer(b"".join(parts), "<u4"), bits)
            return {"shard": [shard], "first_id": [first], "n_ids": [held], "bits": [bits], "doc_ids": [ids], "doc_starts": [starts], "packed": [packed]}

        for doc_ids, texts in slices:
            for doc_id, encoded in zip(doc_ids, encoder.encode(texts), strict=True):
                ids.append(doc_id)
                starts.append(held)
                parts += (encoded, end)
                held += len(encoded) // 4 + 1
                if held >= block_ids:
                    yield block()
                    first, ids, starts, parts, held = first + held, [], [], [], 0
        if ids:
            yield block()

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")
    map_columns(ordered, ["doc_id", "text"], work, _BLOCKS).write.parquet(f"{path}/blocks")
    totals = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_ids").alias("n")).orderBy("shard").collect()  # one row per shard
    before = np.cumsum([0, *(r.n for r in totals)]).tolist()
    rows = [(r.shard, start) for r, start in zip(totals, before, strict=False)]
    spark.createDataFrame(rows, "shard int, shard_start long").coalesce(1).write.parquet(f"{path}/shards")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.parquet(f"{path}/shards")  # one row per shard
    return spark.read.parquet(f"{path}/blocks").join(F.broadcast(shards), "shard").withColumn("start", F.col("shard_start") + F.col("first_id"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        for columns in slices:
            for start, n, bits, doc_ids, starts, packed in zip(*columns, strict=True):
                ids = unpack_ids(packed, bits, 0, n).tobytes()
                ends = [*starts[1:], n]
                yield {
                    "doc_id": doc_ids,
                    "start": [start + s for s in starts],
                    "n_tokens": [e - s for s, e in zip(starts, ends, strict=True)],
                    "ids": [ids[4 * s : 4 * e] for s, e in zip(starts, ends, strict=True)],
                }

    return map_columns(_blocks(spark, path), ["start", "n_ids", "bits", "doc_ids", "doc_starts", "packed"], work, _DOCUMENTS)


def read_token_range(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """Random access: ``count`` ids from position ``start`` of the whole corpus, read from their own blocks only."""
    found = _blocks(spark, path).where((F.col("start") < start + count) & (F.col("start") + F.col("n_ids") > start))
    parts = [np.zeros(0, "<u4")]
    for r in found.select("start", "n_ids", "bits", "packed").orderBy("start").toLocalIterator():
        first = max(0, start - r.start)
        parts.append(unpack_ids(bytes(r.packed), r.bits, first, min(r.n_ids, start + count - r.start) - first))
    return np.concatenate(parts)
