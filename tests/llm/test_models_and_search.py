"""Near duplicates and vector search against brute force; classifiers on held-out rows; the pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cardrisk.llm import vector_search
from cardrisk.llm.language_id import identify_languages, language_dictionaries
from cardrisk.llm.quality_model import fit_naive_bayes_svm, score_quality, train_quality_model
from cardrisk.llm.simhash import connected_components, fingerprint, fingerprint_links, near_duplicate_groups
from tests.llm.rows import ODD, no_documents, odd_documents


def groups_of(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("A b c d e f a b c d", "a b", "x", "été ÉTÉ a b c", "a\x1cb \x0bc"):
        words = "".join(c.lower() if c < "\x80" else c for c in text).encode().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode()) % (1 << 64) == expected
    assert fingerprint(b" \n") == 0


def test_links_connect_what_brute_force_connects(spark):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for centre in list(prints)[:20]:  # pairs just inside and just outside the limit
        for n in (1, 4, 5):
            prints.add(centre ^ sum(1 << b for b in draw.sample(range(64), n)))
    centre = draw.getrandbits(64)
    prints |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(400)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "bits long")
    links = fingerprint_links(frame, 4)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % (1 << 64)).bit_count() <= 4]
    expected = groups_of(near, signed)
    assert {p: roots.get(p, p) for p in signed} == expected
    assert links.count() < len(near)


def test_components_of_chains_and_stars(spark):
    draw = random.Random(6)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, 200 + k) for k in range(1, 50)] + [(3, 3), (9, 4), (4, 9)]
    draw.shuffle(links)
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups_of(links, {x for pair in links for x in pair})
    assert {n: found.get(n, n) for n in expected} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_odd_documents(spark):
    found = near_duplicate_groups(odd_documents(spark)).collect()
    assert len(found) == len(ODD)
    own = {(r.doc_id, r.fingerprint): r.component_id for r in found}
    assert own[1, "0" * 16] == own[2, "0" * 16] == own[3, "0" * 16] == 1
    assert near_duplicate_groups(no_documents(spark)).count() == 0


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(6, 8))
    rows = [(int(i), (centres[i % 6] + 0.2 * draw.normal(size=8)).tolist()) for i in range(1000)]
    rows += [(i, [0.5] * 8) for i in range(1000, 1500)]  # one vector many times
    good = dict(rows)
    odd = [(1501, None), (1550, [1.0, None] * 4), (1600, [float("nan")] * 8), (1650, [float("inf")] * 8), (1700, []), (None, [1.0] * 8), (0, rows[0][1])]
    short = [(1750, [1.0, 2.0]), (1751, [3.0, 1.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + short], "vec_id long, embedding array<double>, score string").repartition(4)
    got = {}
    for r in vector_search.largest_inner_products(table, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids = np.array(list(good))
    whole = np.floor(256 * np.array(list(good.values()))).astype(np.int64)
    assert set(got) == {i for i in good if i % 50 == 0} | {1750}
    for query in sorted(set(got) - {1750}):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert got[query] == [(k, int(ids[i]), int(scores[i])) for k, i in enumerate(order, 1)]
    assert got[1750] == [(1, 1751, 256 * 768 + 512 * 256)]
    assert vector_search.largest_inner_products(table.where("false"), F.lit(True), k=5).count() == 0


def test_scores_of_large_components_are_exact(spark):
    long = [(i, [float(150_001 * (i + 1)) * (-1) ** (k * i) for k in range(256)]) for i in range(5)]
    large = [(10, [2.0**21, 1.0]), (11, [2.0**22 + 0.5, -3.0]), (12, [-1.0, 2.0**30])]
    rows = {i: [int(np.floor(256 * x)) for x in v] for i, v in long + large}
    table = spark.createDataFrame(long + large, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.largest_inner_products(table, F.lit(True), k=5).collect()}
    for q, v in rows.items():
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for i, w in rows.items() if i != q and len(w) == len(v))
        assert [found[q, k] for k in range(1, len(scores) + 1)] == [(i, -s) for s, i in scores]


def test_quality_model_reads_the_words_and_finds_rare_bad_texts(spark):
    # Made-up texts that differ in their words only; one in fifty is an advertisement.
    report, advert = "The court heard the case and the judge ruled on {} points.", "The pills cure the pain and the order ships in {} hours."
    rows = [(i, (advert if i % 50 == 0 else report).format(i), int(i % 50 > 0)) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(table, table.select("doc_id", "quality"), learn=F.col("doc_id") < 600, most_rows=20)
    assert all((r.score >= 0.5) == (r.doc_id % 50 > 0) for r in score_quality(table, model).collect())


def test_repeated_ids_and_clashing_names_in_language_samples(spark):
    rows = [(1, "one text in English", "en")] * 400 + [(2, "ein deutscher Text", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"rank": F.lit(7), "slot": F.lit("x")})
    dictionaries = language_dictionaries(docs)
    assert dictionaries == {"de": b"ein deutscher text", "en": b"one text in english"}
    signs = spark.createDataFrame([(1, "½ ² 12 ①"), (2, "ein Text")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(signs, dictionaries).collect()} == {1: "und", 2: "de"}


def test_quality_model_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(docs, train_quality_model(docs, labels, learn=~held_out))
    right = scored.join(labels, "doc_id").where(held_out).agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int")), F.count("*")).first()
    assert right[0] >= 0.97 and right[1] > 50
    odd = score_quality(odd_documents(spark), train_quality_model(docs, labels)).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_quality_model_without_two_classes(spark):
    docs = odd_documents(spark)
    for rows in ([], [(5, 1), (4, 1), (77, 0)], [(5, None)]):
        model = train_quality_model(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert all(r.score > 0.5 for r in score_quality(docs, model).collect())
    assert fit_naive_bayes_svm([np.array([1])], np.array([0])).score(np.array([1])) < 0.5


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, language_dictionaries(docs, learn=~held_out)).join(docs, "doc_id").where(held_out)
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.95


def test_languages_of_odd_documents(spark):
    # Sentences made up for the test.
    known = [(i, t, lang) for i, (t, lang) in enumerate([("the dog and the cat are in the house with the children", "en"), ("der Hund und die Katze sind mit den Kindern in dem Haus", "de"), (None, "de"), ("12", None)])]
    dictionaries = language_dictionaries(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert sorted(dictionaries) == ["de", "en"]
    found = {(r.doc_id, r.lang_pred, r.rejected) for r in identify_languages(odd_documents(spark), dictionaries).collect()}
    assert {(i, "und", True) for i in (1, 2, 3)} <= found
    assert all(lang in ("de", "en", "und") for _, lang, _ in found)
    assert language_dictionaries(no_documents(spark)) == {}
    assert {r.lang_pred for r in identify_languages(odd_documents(spark), {}).collect()} == {"und"}


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_stages_take_odd_documents(spark, sf0001, make):
    docs = make(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns
    kept = [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, sf0001).collect()]
    if make is odd_documents:
        assert sorted(kept, key=lambda i: i or 0) == [None, 1, 4, 5, 7, 7, 8, 9]
    corpus_pipeline.pack_sequences(spark, docs, sf0001).collect()


def test_each_group_of_copies_keeps_one_row(spark):
    # Made-up texts: copies without an id, copies with and without one, and two texts that share an id.
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(None, one), (None, one), (None, two), (6, two), (5, two), (5, three), (5, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == [(None, one), (5, two), (5, three)]


def test_pipeline_keeps_clean_documents(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    kept = packed.select("doc_id").distinct()
    bad = labels.where("quality = 0")
    assert kept.join(bad, "doc_id").count() <= 0.05 * bad.count()
    assert kept.count() > 400
