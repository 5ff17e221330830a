"""Periodic runs, paragraph sketches and conversation repair against plain versions of each."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cardrisk.llm.conversation_repair import Report, repair_reports, repaired_turns
from cardrisk.llm.paragraph_sketch import PARAGRAPH, compare_versions, differing_paragraphs, paragraph_digests
from cardrisk.llm.periodic_runs import find_runs, periodic_runs, run_summary, runs_in_text
from tests.llm.rows import LONG, ODD, no_documents, odd_documents


def plain_runs(words, least_exponent, least_length):
    """Every run, by comparing the text with itself at each distance."""
    found, n = set(), len(words)
    for period in range(1, n):
        i = 0
        while i + period < n:
            if words[i] != words[i + period]:
                i += 1
                continue
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            run = words[start : i + period]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(least_length, least_exponent * period) and not shorter:
                found.add((start, len(run), period))
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("exponent", "length"), [(4, 6), (2, 2), (3, 1)])
def test_runs_equal_plain_search(exponent, length):
    draw = random.Random(exponent)
    for _ in range(400):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randint(0, 40))]
        expected = plain_runs(words, exponent, length)
        assert periodic_runs(words, exponent, length) == expected
        assert runs_in_text(words, exponent, length) == expected


def test_runs_of_odd_documents(spark):
    extra = spark.createDataFrame([(20, "a b " + "x y z " * 5 + "x q"), (21, "go " * 6)], "doc_id long, text string")
    docs = odd_documents(spark).select("doc_id", "text").unionByName(extra)
    found = find_runs(docs)
    rows = {r.doc_id: r for r in run_summary(found).collect()}
    assert found.count() == len(ODD) + 2
    assert tuple(rows[20])[1:6] == (1, 2, 16, 3, 5333)
    assert rows[20].runs_sha256 == hashlib.sha256(b"2,16,3\n").hexdigest()
    assert rows[20].collapsed_sha256 == hashlib.sha256(b"a b x y z q").hexdigest()
    assert tuple(rows[21])[1:6] == (1, 0, 6, 1, 6000)
    assert tuple(rows[9])[1:6] == (1, 0, len(LONG.split()), 4, 1000 * len(LONG.split()) // 4)
    for blank in (1, 2, 3):
        assert tuple(rows[blank])[1:6] == (0, None, None, None, None)
        assert rows[blank].collapsed_sha256 == rows[blank].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert find_runs(no_documents(spark)).count() == 0


def paragraphs(text):
    return set(re.findall(PARAGRAPH, text or ""))


def test_sketches_give_back_the_differing_paragraphs(spark):
    draw = random.Random(5)
    rows = []
    for i in range(60):
        left = [f"line {draw.randrange(40)}" for _ in range(draw.choice([0, 1, 5, 60]))]
        right = left[: len(left) // 2] + [f"line {draw.randrange(40, 80)}" for _ in range(draw.choice([0, 1, 5]))]
        rows.append((i, "\n".join(left), "\n".join(right)))
    texts = spark.createDataFrame(rows, "i long, l string, r string")
    pairs = texts.select("i", paragraph_digests(F.col("l")).alias("left"), paragraph_digests(F.col("r")).alias("right"))
    lines = spark.createDataFrame([(f"line {i}",) for i in range(80)], "line string").select("line", F.xxhash64("line").alias("digest"))
    expected = {(i, line, 1 if line in paragraphs(a) else -1) for i, a, b in rows for line in paragraphs(a) ^ paragraphs(b)}
    for cells in (None, F.lit(1)):  # tables of one cell get stuck and are enlarged
        found = differing_paragraphs(pairs, ["i"], cells).join(lines, "digest").select("i", "line", "n").collect()
        assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_versions_of_odd_documents(spark):
    docs = odd_documents(spark).withColumn("other", F.lit("The cat sat on the mat.\nNot here."))
    found = compare_versions(docs.withColumn("same", F.col("text")), "text", {"other": "other", "same": "same"})
    rows = found.collect()
    assert len(rows) == len(ODD) and {"lang", "source", "score", "start"} <= set(found.columns)
    assert all(r.near_same == 1 and r.fingerprint == r.same_fingerprint for r in rows)
    texts = dict(ODD)
    for r in rows:
        if r.doc_id not in (4, 7):
            own, other = paragraphs(texts[r.doc_id]), paragraphs("The cat sat on the mat.\nNot here.")
            assert r.near_other == pytest.approx(len(own & other) / len(own | other))
    assert len({r.fingerprint for r in rows if r.doc_id in (1, 2)}) == 1
    assert compare_versions(no_documents(spark).withColumn("other", F.lit("x")), "text", {"other": "other"}).count() == 0


def test_comparing_versions_shuffles_each_pair_once(spark):
    from cardrisk.llm.paragraph_sketch import peel, subtracted_sketches

    pairs = spark.createDataFrame([(1, [1, 2], [2, 3], 4)], "i long, left array<long>, right array<long>, cells long")
    state = subtracted_sketches(pairs.repartition(4, "i"), ["i"])
    for table in range(3):
        state = peel(state, ["i"], table)
    assert state._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def cheapest_repair(turns):
    """Cost and edits of the cheapest repair, trying every edit at every turn; made-up turns are (initial, fault)."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    ways = {"": (0, "")}

    def insert():
        for _ in range(4):
            for last, (cost, edits) in list(ways.items()):
                for role in set(follows[last]) & set("ua"):
                    ways[role] = min(ways.get(role, (9**9, "")), (cost + 2, edits + "I"))

    for initial, fault in turns:
        insert()
        new = {}
        for last, (cost, edits) in ways.items():
            new[last] = min(new.get(last, (9**9, "")), (cost + 3, edits + "D"))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                for role in follows[last]:
                    if role == initial:
                        new[role] = min(new.get(role, (9**9, "")), (cost, edits + "K"))
                    if role in "ua":
                        new[role] = min(new.get(role, (9**9, "")), (cost + 2, edits + "R"))
        ways = new
    insert()
    return min(way for last, way in ways.items() if last in ("", "a"))


@pytest.mark.parametrize("length", [0, 1, 2, 5, 9, 700])
def test_repair_is_the_cheapest_with_least_edits(length):
    draw = random.Random(length)
    roles = {"s": b"system", "u": b"user", "a": b"assistant", "t": b"tool"}
    for _ in range(300 if length < 10 else 5):
        turns, report, written = [], Report(lambda *turn: written.append(turn)), []
        for i in range(length):
            initial = draw.choice("suuaaat") if draw.random() < 0.4 else "ua"[i % 2]
            fault = draw.choice([None] * 6 + ["blank", "duplicate", "truncated"])
            turns.append((initial, fault))
            report.add(i, roles[initial], {"blank": b" \n", "truncated": b"well"}.get(fault, b"well."), fault == "duplicate")
        cost, audit = report.repair.finish()
        assert (cost, audit) == cheapest_repair(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(role.decode()[0] for _, role, _ in written))
        assert "".join(edit for edit, _, _ in written) == audit.replace("D", "")


def test_repair_of_odd_conversations(spark):
    # Made-up chat turns with typical damage.
    turns = [
        (1, 0, "user", "Hello."),
        (1, 1, "assistant", "Hi"),
        (1, 1, "assistant", "Hi"),
        (1, 4, "user", "And then?"),
        (2, None, "system", "Be kind."),
        (2, 3, "assistant", None),
        (3, 0, "user", ""),
        (None, 0, None, "Who said this?"),
    ]
    table = spark.createDataFrame([(*t, 7) for t in turns], "conv_id long, turn long, role string, text string, cost int")
    rows = {r.conv_id: tuple(r)[1:] for r in repair_reports(table).collect()}
    lines = {
        1: b"user:Hello.\nassistant:Hi\nuser:And then?\nassistant:",
        2: b"",
        3: b"",
        None: b"",
    }
    assert {i: r[-1] for i, r in rows.items()} == {i: hashlib.sha256(text).hexdigest() for i, text in lines.items()}
    assert rows[1][:-1] == (2, 0, 1, 1, 1, 6, "KKDKI")
    assert rows[2][:-1] == (0, 1, 0, 0, 1, 6, "DD")
    assert rows[3][:-1] == (0, 1, 0, 0, 0, 3, "D")
    kept = repaired_turns(table).where("conv_id = 1").orderBy("place").collect()
    assert [(r.place, r.edit, r.role, r.text) for r in kept] == [(0, "K", "user", "Hello."), (1, "K", "assistant", "Hi"), (2, "K", "user", "And then?"), (3, "I", "assistant", "")]
    assert repair_reports(table.where("false")).count() == repaired_turns(table.where("false")).count() == 0
