"""Token files and packed sequences against plain encoding."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardrisk.llm.packing import closest_fill, fill_windows, pack_documents
from cardrisk.llm.storage import new_folder
from cardrisk.llm.token_files import pack_ids, read_token_files, read_token_range, unpack_ids, write_token_files
from cardrisk.llm.tokenizer import TextEncoder, read_tokenizer
from tests.llm.rows import ODD, no_documents, odd_documents


@pytest.fixture(scope="module")
def spec():
    return read_tokenizer()


def plain_ids(spec, text):
    return Tokenizer.from_str(spec).encode(text or "", add_special_tokens=False).ids


def test_words_are_encoded_as_in_whole_texts(spec):
    encoder = TextEncoder(spec)
    texts = [t or "" for _, t in ODD]
    texts += ["A<|ENDOFTEXT|>b <|endoftext|>c", "it's IT'S 12,3 co-op\x1c\xa0z áb ́c", "ΣΑΣ İx ǅ ﬁ 日本語 ª", "x y​z ẞ"]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(spec, text)


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 31, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    packed = pack_ids(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    for first, count in ((0, 1001), (0, 0), (13, 500), (1000, 1)):
        assert (unpack_ids(packed, bits, first, count) == ids[first : first + count]).all()


def test_token_files_keep_order_and_ids(spark, spec):
    path = new_folder(spark, "test")
    write_token_files(odd_documents(spark), path, spec, end_id=2, block_ids=50)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    expected = [(i, [*plain_ids(spec, t), 2]) for i, t in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *(len(ids) for _, ids in expected)]).tolist()[:-1]
    assert all(r.n_tokens == len(r.ids) // 4 for r in rows)
    stream = [x for _, ids in expected for x in ids]
    for start, count in ((0, 5), (40, 300), (len(stream) - 3, 100), (len(stream), 4)):
        assert read_token_range(spark, path, start, count).tolist() == stream[start : start + count]


def test_token_files_of_nothing(spark, spec):
    path = new_folder(spark, "test")
    write_token_files(no_documents(spark), path, spec, end_id=2)
    assert read_token_files(spark, path).count() == 0


def test_closest_fill_is_the_best_of_all_choices():
    draw = random.Random(3)
    for _ in range(200):
        sizes = [draw.randint(1, 30) for _ in range(draw.randint(0, 9))]
        room = draw.randint(0, 60)
        counts = {s: sizes.count(s) for s in sizes}
        used = closest_fill(sorted(counts), counts, room)
        assert all(n <= counts[s] for s, n in used.items())
        sums = {sum(c) for k in range(len(sizes) + 1) for c in combinations(sizes, k)}
        assert sum(s * n for s, n in used.items()) == max(s for s in sums if s <= room)


def test_windows_hold_every_size_once():
    draw = random.Random(4)
    sizes = [draw.randint(1, 2048) for _ in range(3000)]
    windows = fill_windows(sizes, 2048)
    assert sorted(i for w in windows for i in w) == list(range(3000))
    filled = [sum(sizes[i] for i in w) for w in windows]
    assert max(filled) <= 2048
    assert len(windows) <= sum(sizes) / 2048 * 1.02 + 1


@pytest.mark.parametrize("pool", [4_000_000, 100])
def test_packed_pieces_cover_each_document_once(spark, spec, pool):
    rows = pack_documents(odd_documents(spark).repartition(3), spec, end_id=1, capacity=256, most_padding=8, pool_tokens=pool).collect()
    sequences, texts = {}, {}
    for r in rows:
        assert r.length == len(r.ids) // 4 > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append(r)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and (256 - end <= 8 or end & (end - 1) == 0)
    for doc_id in {i for i, _ in ODD}:
        own = [[*plain_ids(spec, t), 1] for i, t in ODD if i == doc_id]
        assert sum(r.length for r in texts[doc_id]) == sum(map(len, own))
        if len(own) == 1:
            pieces = sorted(texts[doc_id], key=lambda r: r.start)
            assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == own[0]
            assert {r.doc_tokens for r in pieces} == {len(own[0])}


def test_documents_over_half_a_window_share_windows(spark, spec):
    draw = random.Random(5)
    sizes = [draw.randint(1030, 2010) for _ in range(1000)]
    docs = spark.createDataFrame([(i, "a " * (n - 1)) for i, n in enumerate(sizes)], "doc_id long, text string").coalesce(1)
    for pool in (4_000_000, 100_000):
        rows = pack_documents(docs, spec, end_id=1, pool_tokens=pool).drop("ids").collect()
        assert sum(r.length for r in rows) == sum(sizes)
        assert len({r.sequence_id for r in rows}) <= sum(sizes) / 2048 * 1.02


def test_packing_nothing(spark, spec):
    assert pack_documents(no_documents(spark), spec, end_id=1).count() == 0
