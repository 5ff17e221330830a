"""Runs of periodically repeating words, found with a suffix automaton and a link-cut forest.

A run is a stretch of words that repeats with some period and that no
neighbouring word extends.  The suffix automaton of a text arranges all its
passages in a tree, in which the path from a prefix to the root holds every
passage that ends with that prefix.  Appending a word colours this path with the
word's position.  The path then falls into segments that an earlier position had
coloured: the longest passage of a segment ended there last and ends here again.
If the passage is at least as long as the distance between both ends, it forms a
square, and where the next word breaks the repetition, that square's run ends.
The coloured paths are kept as splay trees, so that a word costs logarithmic
time on average, however often the text repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.batches import map_columns

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Link and longest length of each state, and the state of each prefix; state 1 is the root, 0 is none."""
    links, lengths, steps, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        state = len(links)
        links.append(1)
        lengths.append(lengths[last] + 1)
        steps.append({})
        at = last
        while at and word not in steps[at]:
            steps[at][word] = state
            at = links[at]
        if at:
            target = steps[at][word]
            if lengths[target] != lengths[at] + 1:
                copy = len(links)
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                steps.append(dict(steps[target]))
                links[target] = copy
                while at and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = links[at]
                target = copy
            links[state] = target
        prefixes.append(state)
        last = state
    return links, lengths, prefixes


class ColouredPaths:
    """A forest whose root paths are coloured one after another.

    Each maximal stretch of one colour is a splay tree ordered by depth; the
    colour is kept at the tree's root.
    """

    def __init__(self, parents: list[int]):
        self.up = list(parents)  # in a splay tree, or from its root to the node above the path
        self.above = [0] * len(parents)
        self.below = [0] * len(parents)
        self.colours = [-1] * len(parents)

    def _to_root(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        while True:
            p = up[x]
            if not p or (above[p] != x and below[p] != x):
                return
            g = up[p]
            if g and (above[g] == p or below[g] == p):
                self._rotate(p if (above[g] == p) == (above[p] == x) else x)
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        p = up[x]
        g = up[p]
        if g and above[g] == p:
            above[g] = x
        elif g and below[g] == p:
            below[g] = x
        else:
            self.colours[x] = self.colours[p]
        if above[p] == x:
            child = above[p] = below[x]
            below[x] = p
        else:
            child = below[p] = above[x]
            above[x] = p
        if child:
            up[child] = p
        up[p], up[x] = x, g

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Give the path from ``node`` to its root a colour; returns (former colour, deepest node) of its stretches."""
        up, below, colours = self.up, self.below, self.colours
        stretches, lower, x = [], 0, node
        while x:
            self._to_root(x)
            cut = below[x]
            if cut:
                colours[cut] = colours[x]
            if colours[x] >= 0:
                stretches.append((colours[x], x))
            below[x] = lower
            lower, x = x, up[x]
        colours[lower] = colour
        self._to_root(node)
        return stretches


def periodic_runs(words: list, least_exponent: int = 4, least_length: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least_exponent`` (2 or more) periods, by start and period."""
    links, lengths, prefixes = suffix_automaton(words)
    paths, found, n = ColouredPaths(links), [], len(words)
    for end, state in enumerate(prefixes):
        for before, node in paths.recolour(state, end):
            period = end - before
            length = lengths[node] + period
            if length >= least_length and length >= least_exponent * period and (end + 1 == n or words[end + 1] != words[end + 1 - period]):
                found.append((end - length + 1, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def runs_in_text(words: list, least_exponent: int = 4, least_length: int = 6) -> list[tuple[int, int, int]]:
    """The runs of a whole text; only stretches that can hold one go through the automaton.

    In a run of k periods each pair of neighbouring words comes k - 1 times or
    more, so a run never reaches over a rarer pair.
    """
    pairs = list(zip(words, words[1:], strict=False))
    counts = Counter(pairs)
    often = {p for p, n in counts.items() if n >= least_exponent - 1}
    if not often:
        return []
    found = []
    for m in re.finditer(b"\x01{%d,}" % max(1, least_length - 1), bytes(map(often.__contains__, pairs))):
        first = m.start()
        found += [(first + s, length, period) for s, length, period in periodic_runs(words[first : m.end() + 1], least_exponent, least_length)]
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside runs and the first period of each run, joined by spaces."""
    dropped = bytearray(len(words))
    for start, length, period in runs:
        dropped[start + period : start + length] = b"\x01" * (length - period)
    return b" ".join([w for w, d in zip(words, dropped, strict=True) if not d])


def find_runs(docs: DataFrame, least_exponent: int = 4, least_length: int = 6) -> DataFrame:
    """Runs of every whole text of ``docs`` (doc_id, text), and the text without the repetitions.

    Returns one row per row of ``docs``, repeated ones included: doc_id,
    n_words, runs (start word, length and period in words, by start, then
    period) and collapsed.  Words are separated by ASCII white space.  A
    missing, empty or blank text has no word, no run and an empty collapsed
    text.  Other columns are ignored.
    """

    def work(slices: Iterator[list[list]]) -> Iterator[dict]:
        for doc_ids, texts in slices:
            words = [(t or b"").split() for t in texts]
            runs = [runs_in_text(w, least_exponent, least_length) for w in words]
            yield {
                "doc_id": doc_ids,
                "n_words": list(map(len, words)),
                "runs": [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs],
                "collapsed": [collapse(w, r).decode() for w, r in zip(words, runs, strict=True)],
            }

    return map_columns(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id", "text"], work, _FOUND)


def run_summary(found: DataFrame) -> DataFrame:
    """Per document: its longest run and checksums of all runs and of the collapsed text.

    ``found`` is a result of :func:`find_runs`.  Of equally long runs the first
    one counts, then the one with the shorter period; without runs it is NULL.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.withColumn("longest", longest)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
