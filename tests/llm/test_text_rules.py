"""Licence scans, quality rules, URL filters and piece segmentation against plain versions."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from cardrisk.llm import url_filter
from cardrisk.llm.licenses import NOTICES, evaluate_expression, scan_licenses
from cardrisk.llm.pieces import PieceDecoder, PieceLattice, decode_pieces, read_piece_model, segment_texts
from cardrisk.llm.quality_rules import Condition, apply_quality_rules, learn_rules, text_statistics
from tests.llm.rows import ODD, no_documents, odd_documents


def test_notices_are_found_at_their_words(spark):
    # Made-up licence lines for the test.
    texts = [
        "Released Under the MIT-license. under the mit license version 2",
        "Apache License, Version 2.0; apache license version 20",
        "CC BY-NC cc by nc cc by nd, under  the\nmit   license",
        "été under the mit licenseé",
        *(t for _, t in ODD),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in scan_licenses(docs).collect():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c < "\x80" else c for c in texts[row.doc_id] or ""))
        places = [(i, label) for phrase, label in NOTICES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.last_word == max((i for i, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert scan_licenses(no_documents(spark)).count() == 0


@pytest.mark.parametrize(
    ("text", "labels", "freedom"),
    [
        ("MIT", {"mit"}, 1.0),
        ("MIT OR GPL-3.0-only", {"mit", "gpl-3"}, 1.0),
        ("MIT AND GPL-3.0-only", {"mit", "gpl-3"}, 0.4),
        ("GPL-2.0 AND GPL-3.0 OR MIT", {"mit", "gpl-2", "gpl-3"}, 1.0),
        ("GPL-2.0 AND (GPL-3.0 OR MIT)", {"mit", "gpl-2", "gpl-3"}, 0.4),
        ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT */", {"mit", "gpl-2"}, 0.7),
        ("(MIT OR", {"mit"}, 1.0),
        ("((", set(), None),
        (")", set(), None),
        ("Own-1.0", {"own-1.0"}, 0.0),
        ("LicenseRef-Mine", {"licenseref-mine"}, 0.0),
        ("LGPL-2.1", {"lgpl"}, 0.6),
        ("AGPL-3.0", {"agpl-3"}, 0.3),
        ("GPL-2.0+ OR CC-BY-4.0", {"gpl-2", "cc-by"}, 0.9),
        ("CC0-1.0 AND 0BSD AND BSD-3-Clause", {"cc0-1.0", "bsd"}, 1.0),
        ("see the LICENSE file", set(), None),
        ("MIT with all files", {"mit"}, 1.0),
        ("MIT AND (", {"mit"}, 1.0),
        ("GPL-3.0 AND (MIT OR ((see below", {"gpl-3", "mit"}, 0.4),
    ],
)
def test_licence_expressions(text, labels, freedom):
    assert evaluate_expression(text) == (labels, freedom)


def test_identifier_tag_adds_its_labels(spark):
    docs = spark.createDataFrame([(1, "// SPDX-License-Identifier: Apache-2.0 OR MPL-2.0\ncode")], "doc_id long, text string")
    row = scan_licenses(docs).first()
    assert (row.base_labels, row.labels, row.score) == ("", "apache-2,mpl-2", 1.0)


def plain_statistics(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_a_plain_count(spark):
    # Made-up lines with repeats for the test.
    texts = [t for _, t in ODD] + ["a b c a b c", "a a a a", "a b c d", "x\n\nx\n \nx y", "a b c d a b x b c d", "la la la", "\x0ba\x0cb\x1cc d", "🙂 🙂 🙂 🙂 🙂"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in text_statistics(docs).collect():
        assert tuple(row[1:]) == plain_statistics(texts[row.doc_id]), texts[row.doc_id][:80]


def test_rules_are_learned_from_labels(spark):
    # Every fifth text is spoilt with symbols, and every seventh repeats itself.
    rows, labels = [], []
    for i in range(900):
        words = [f"w{i}x{k}" for k in range(80)]
        bad = i % 5 == 0 or i % 7 == 0
        rows.append((i, " ".join(w + "***" if i % 5 == 0 else w for w in (words[:4] * 10 + words[:50] if i % 7 == 0 else words))))
        labels.append((i, 0 if bad else 1))
    statistics = text_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    marks = spark.createDataFrame([*labels, (None, 1), (3, None), (10**6, 0)], "doc_id long, quality int")
    rules = learn_rules(statistics, marks)
    assert {c.measure for r in rules for c in r} <= {"symbols_per_word", "repeated_word_share", "mean_word_length", "words"}
    judged = {r.doc_id: r for r in apply_quality_rules(statistics, rules).collect()}
    assert all(judged[i].kept == bool(q) for i, q in labels)
    assert "***" in rows[0][1] and judged[0].reason


def made_up_statistics(spark, kinds):
    """Statistics and labels of texts given as (how many, words, symbols, quality), 5 letters a word."""
    rows = [(w, s, q) for n, w, s, q in kinds for _ in range(n)]
    columns = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    statistics = spark.createDataFrame([(i, w, 5 * w, s, 0, 0) for i, (w, s, _) in enumerate(rows)], columns)
    return statistics, spark.createDataFrame([(i, q) for i, (_, _, q) in enumerate(rows)], "doc_id long, quality int")


def test_rare_bad_texts_have_their_own_thresholds(spark):
    statistics, labels = made_up_statistics(spark, [(3000, 100, 0, 1), (20, 100, 60, 0)])
    judged = apply_quality_rules(statistics, learn_rules(statistics, labels)).join(labels, "doc_id")
    assert judged.where("kept != (quality = 1)").count() == 0


def test_learning_goes_on_after_a_rule_that_fails(spark):
    # Long texts are mostly bad, but nothing tells the good ones among them apart.
    statistics, labels = made_up_statistics(spark, [(900, 100, 0, 1), (40, 200, 0, 1), (80, 200, 0, 0), (40, 100, 60, 0)])
    rules = learn_rules(statistics, labels)
    assert [c.measure for r in rules for c in r] == ["symbols_per_word"]
    assert apply_quality_rules(statistics, rules).where("reason is not null").count() == 40


def test_rules_without_labels_or_texts(spark):
    statistics = text_statistics(odd_documents(spark))
    assert learn_rules(statistics, spark.createDataFrame([], "doc_id long, quality int")) == []
    kept = {r.doc_id: r.kept for r in apply_quality_rules(statistics, []).collect()}
    assert not any(kept.values())
    assert apply_quality_rules(text_statistics(no_documents(spark)), [(Condition("words", True, 3.0),)]).count() == 0


def test_urls_are_judged_as_if_all_rules_were_tried(spark):
    # Made-up addresses for the test.
    hosts = ["net", "Example.NET", "a.example.net", "notexample.net", "example.com", "x.example.com", "b.org", "org", "www.casino-win.example.org", "supercasino.org", "example.net:80"]
    paths = ["", "/", "/en/1", "/en", "/de/x?u=://z/fr/", "/fr/#a", "/FR/", "?a/en/", "#/", "/a/cheap-pills"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "net/", "://", "://net/", "http://é.net/é"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = url_filter.SITE_RULES
    for row in url_filter.judge_urls(pages).collect():
        url = urls[row.page_id] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = "".join(c.lower() if c < "\x80" else c for c in host)
        fits = [r for r in rules if (host == (h := r.split("/")[0]) or host.endswith("." + h)) and path.startswith(r[len(h) :])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        spam = re.search("(^|[^0-9a-z])(casino|cheap-pills)([^0-9a-z]|$)", host + path)
        assert row.verdict == (rules[rule] if rule else "block" if spam else "allow"), url
    assert url_filter.judge_urls(pages.where("false")).count() == 0


def test_unwanted_hosts_are_blocked_by_category(spark):
    # Made-up addresses for the test.
    verdicts = {
        "https://www.best-betting.example.com/a": "block",
        "https://poker.example.com": "block",
        "http://x.adserver.example.com:80/b": "block",
        "http://viagra-shop.example.com/?a": "block",
        "http://free.porn/": "block",
        "http://adult-videos.example.com/": "block",
        "http://x.ad-tracker.example.com/": "block",
        "http://anti-spam.example.com/": "allow",
        "http://tracker.example.org/": "allow",
        "http://bug-tracker.example.com/": "allow",
        "http://adult-swim-lessons.example.com/": "allow",
        "http://alphabet.example.com/tracking/poker": "allow",
        "http://example.com/spam": "allow",
        "http://example.com?spam": "allow",
    }
    pages = spark.createDataFrame(list(enumerate(verdicts)), "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()} == dict(enumerate(verdicts.values()))


def test_rules_are_filed_under_tokens_that_fitting_urls_hold():
    assert url_filter.rule_tokens("example.net/en/") == {"example", "net", "en"}
    assert url_filter.rule_tokens("example.net/en") == {"example", "net"}
    assert url_filter.rule_tokens("*ads*") == set()
    assert url_filter.rule_tokens("^ads^") == {"ads"}
    assert url_filter.rule_tokens("//free-ads^") == {"free", "ads"}


def all_scores(lattice, text):
    """Scores of every segmentation, best first."""
    scores = [[0.0]] + [[] for _ in text]
    for end in range(1, len(text) + 1):
        for start in range(end):
            piece = lattice.pieces.get(text[start:end])
            value = piece[0] if piece else lattice.unknown if end - start == 1 else None
            if value is not None:
                scores[end] += [s + value for s in scores[start]]
    return sorted(scores[-1], reverse=True)


def test_best_segmentations_are_the_best_of_all():
    lattice, decoder = PieceLattice(read_piece_model(), n=5), PieceDecoder(read_piece_model())
    for text in ("the cat, sat", "hello  ab", "é\n▁€ it", "x", "aaaaaaa", "a-b a-b"):
        found = lattice.segment(text)
        assert [s for s, _ in found] == all_scores(lattice, " " + text.replace("▁", "￾"))[: len(found)]
        assert len(set(found)) == len(found)
        assert all(decoder.decode(ids) == text for _, ids in found)


def test_segmented_texts_decode_to_themselves(spark):
    model = read_piece_model()
    rows = decode_pieces(segment_texts(odd_documents(spark), model), model).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows if r["rank"] == 1) == sorted((i or 0, t or "") for i, t in ODD)
    assert {(r.doc_id, r.text) for r in rows if r["rank"] == 2} <= {(i, t or "") for i, t in ODD}
    assert segment_texts(no_documents(spark), model).count() == 0
