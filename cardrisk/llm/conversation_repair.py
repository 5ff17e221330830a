"""Repairing the turn structure of conversations at the least cost.

A well-formed conversation has an optional system turn, then user and assistant
turns in pairs.  Damaged ones are parsed along all ways to mend them at once:
each turn may be kept, get the role that fits, or be deleted, and empty turns may
be inserted before it.  The ways share one graph-structured stack.  Since ways
with the same top go on alike, only the cheapest of them stays, so a turn costs
the same however long the conversation is.  As soon as all remaining ways agree
on the first turns, these are written and forgotten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.config import shuffle_partitions
from cardrisk.llm.batches import map_columns

#: Stack tops (nothing, system, user, pair) and where a role's initial leads from each.
SHIFTS = {0: {b"s": 1, b"u": 2}, 1: {b"u": 2}, 2: {b"a": 3}, 3: {b"u": 2}}
COMPLETE = (0, 3)
#: What an inserted or renamed turn becomes at each top.
FITTING = {0: b"user", 1: b"user", 2: b"assistant", 3: b"user"}

RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: From any top, any other's way on costs at most this much more; dearer ways can't win any more.
MOST_LEAD = 2 * INSERT + DELETE
#: Turns that may wait until the ways are compared for a common beginning.
WAITING = 64

LEGAL = {b"su", b"ua", b"au"}

Write = Callable[[str, bytes, bytes], None]


class Repair:
    """Repairs one conversation as its turns come in; ``write`` gets (edit, role, text) of each turn that stays.

    Edits are K (kept), R (renamed), I (inserted) and D (deleted, not written).
    Among equally cheap repairs the one whose edits come first in ASCII order
    is taken.
    """

    def __init__(self, write: Write):
        self.write = write
        self.tops: dict[int, tuple[int, str]] = {0: (0, "")}
        self.waiting: list[tuple[bytes, bytes]] = []
        self.done: list[str] = []
        self.top = 0

    def _insertions(self) -> None:
        for _ in range(2):
            for top, (cost, edits) in list(self.tops.items()):
                self._merge(self.tops, SHIFTS[top][FITTING[top][:1]], (cost + INSERT, edits + "I"))

    @staticmethod
    def _merge(tops: dict[int, tuple[int, str]], top: int, way: tuple[int, str]) -> None:
        if top not in tops or way < tops[top]:
            tops[top] = way

    def add(self, role: bytes, text: bytes, must_go: bool, truncated: bool) -> None:
        self._insertions()
        tops: dict[int, tuple[int, str]] = {}
        extra = TRUNCATED if truncated else 0
        for top, (cost, edits) in self.tops.items():
            self._merge(tops, top, (cost + DELETE, edits + "D"))
            if not must_go:
                kept = SHIFTS[top].get(role[:1])
                if kept:
                    self._merge(tops, kept, (cost + extra, edits + "K"))
                self._merge(tops, SHIFTS[top][FITTING[top][:1]], (cost + extra + RENAME, edits + "R"))
        most = min(tops.values())[0] + MOST_LEAD
        self.tops = {top: way for top, way in tops.items() if way[0] <= most}
        self.waiting.append((role, text))
        if len(self.waiting) >= WAITING:
            self._settle(commonprefix([edits for _, edits in self.tops.values()]))

    def _settle(self, edits: str) -> None:
        used = 0
        for edit in edits:
            role, text = FITTING[self.top], b""
            if edit != "I":
                own, text = self.waiting[used]
                role = own if edit == "K" else role
                used += 1
            if edit != "D":
                self.write(edit, role, text)
                self.top = SHIFTS[self.top][role[:1]]
        self.waiting = self.waiting[used:]
        self.tops = {top: (cost, way[len(edits) :]) for top, (cost, way) in self.tops.items()}
        self.done.append(edits)

    def finish(self) -> tuple[int, str]:
        """Cost and edits of the cheapest repair."""
        self._insertions()
        cost, edits = min(way for top, way in self.tops.items() if top in COMPLETE)
        self._settle(edits)
        return cost, "".join(self.done)


class Report:
    """Faults of one conversation, and its repair."""

    def __init__(self, write: Write):
        self.repair = Repair(write)
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.first_turn = self.last_turn = None
        self.turns = 0
        self.initial = None

    def add(self, turn: int | None, role: bytes | None, text: bytes | None, seen: bool) -> None:
        role, text = role or b"", text or b""
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        words = text.rstrip()
        fault = "blank" if not words else "duplicate" if seen else "truncated" if words[-1:] not in (b".", b"!", b"?") else None
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in LEGAL:
            self.counts["illegal"] += 1
        self.initial = role[:1]
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns together and in order, with ``seen`` for those whose role and text came before."""
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").withColumn("seen", earlier)
    return rows.repartition(shuffle_partitions(turns.sparkSession), "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "seen")


def _conversations(slices: Iterator[list[list]], start: Callable[[int | None], Report], end: Callable[[int | None, Report], None]) -> Iterator[None]:
    """Feed each conversation's turns to a report of its own; yields after every slice."""
    conv_id, report = None, None
    for columns in slices:
        for this_id, *turn in zip(*columns, strict=True):
            if report is None or this_id != conv_id:
                if report is not None:
                    end(conv_id, report)
                conv_id, report = this_id, start(this_id)
            report.add(*turn)
        yield
    if report is not None:
        end(conv_id, report)
        yield


_COLUMNS = ["conv_id", "turn", "role", "text", "seen"]
_TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPORTS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations, turn by turn: conv_id, place (from 0), edit, role and text.

    ``turns`` holds conv_id, turn, role and text.  Turns are taken by turn
    number, those without one first; equal numbers go by role and text.
    Blank and missing texts, and turns that repeat an earlier role and text,
    are deleted.  Turns without a conv_id form one conversation.  One with
    nothing left has no row.
    """

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        rows: list[tuple] = []

        def start(conv_id: int | None) -> Report:
            place = iter(range(1 << 62))
            return Report(lambda edit, role, text: rows.append((conv_id, next(place), edit, role.decode(), text.decode())))

        for _ in _conversations(slices, start, lambda conv_id, report: report.repair.finish()):
            yield dict(zip(_TURNS.names, zip(*rows, strict=True), strict=True)) if rows else {name: [] for name in _TURNS.names}
            rows.clear()

    return map_columns(_in_order(turns), _COLUMNS, work, _TURNS)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, and the cost, edits and checksum of its repair.

    Takes the turns as :func:`repaired_turns` does.  gaps counts the missing
    turn numbers; blank, duplicate and truncated count turns by their first
    fault; illegal counts neighbours whose roles can't follow each other.
    audit holds the edits' initials, repaired_sha256 the checksum of the
    repaired ``role:text`` lines.  A checksum can only be taken in order, so
    one task reads a conversation from start to end; it holds a few turns at a time.
    """

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        out: dict[str, list] = {name: [] for name in _REPORTS.names}
        digests = {}

        def start(conv_id: int | None) -> Report:
            digest, between = hashlib.sha256(), iter([b""])
            digests[conv_id] = digest
            return Report(lambda edit, role, text: digest.update(next(between, b"\n") + role + b":" + text))

        def end(conv_id: int | None, report: Report) -> None:
            cost, audit = report.repair.finish()
            values = (conv_id, report.gaps(), *report.counts.values(), cost, audit, digests.pop(conv_id).hexdigest())
            for name, value in zip(_REPORTS.names, values, strict=True):
                out[name].append(value)

        for _ in _conversations(slices, start, end):
            yield out
            for values in out.values():
                values.clear()

    return map_columns(_in_order(turns), _COLUMNS, work, _REPORTS)
