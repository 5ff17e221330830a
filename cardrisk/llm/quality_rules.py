"""Quality rules: a decision list learned from text statistics, as plain Spark expressions.

Sequential covering learns one rule at a time.  A rule is a conjunction of
thresholds on text statistics; it grows until it covers hardly any good text,
is pruned on rows held back for that, and then the texts it covers are set
aside for the next one.  The rules are readable and run as one ``CASE``
expression; neither learning nor applying them needs Python on the executors.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.config import materialize

SYMBOLS = "#*$%&|<>"
_SPACE = r"[\\x20\\x09-\\x0D]+"

#: Statistics by name, as SQL over the columns of :func:`text_statistics`.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_100_words": "100 * n_dup_lines / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}

# The positions of all 3-word windows are sorted by the windows' hashes, so equal windows lie side by side.
# Hash and position share one number: the position takes the lowest `b` bits, as many as the text needs.
# `transform(array(x), name -> ...)[0]` gives a value a name, so that it is computed once.
_REPEATED_WORDS = """
if(size(words) < 4, 0L,
  transform(array(cast(ceil(log2(size(words))) as int)), b ->
    transform(array(sort_array(transform(sequence(0, size(words) - 3), i ->
        shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), b) | cast(i as bigint)))), s ->
      transform(array(sort_array(transform(
          filter(s, (x, i) -> shiftright(x, b) = coalesce(shiftright(get(s, i - 1), b), ~shiftright(x, b))
                           or shiftright(x, b) = coalesce(shiftright(get(s, i + 1), b), ~shiftright(x, b))),
          x -> x & (shiftleft(1L, b) - 1)))), p ->
        aggregate(transform(p, (x, i) -> least(3L, x - coalesce(get(p, i - 1), -3L))), 0L, (total, x) -> total + x)
      )[0])[0])[0])
"""


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts that describe every whole text of ``docs`` (doc_id, text); a missing text has none of anything.

    n_words: runs of characters other than white space; word_chars: their
    code points; n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines with
    a word that equal an earlier one; n_repeat_words: words that lie in a
    3-word window found at least twice in the text.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.expr(f"filter(split(coalesce(text, ''), '{_SPACE}'), w -> w != '')").alias("words"))
    lines = r"filter(split(text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')"
    return base.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.expr("aggregate(words, 0L, (n, w) -> n + length(w))").alias("word_chars"),
        (F.octet_length("text") - F.octet_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.expr(f"cast(transform(array({lines}), l -> size(l) - size(array_distinct(l)))[0] as bigint)").alias("n_dup_lines"),
        F.expr(_REPEATED_WORDS).alias("n_repeat_words"),
    )


@dataclass(frozen=True)
class Condition:
    """One threshold on a measure."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return reduce(Column.__and__, (c.column() for c in rule), F.lit(True))


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Thresholds by measure: midpoints between quantiles of the bad rows and of the good ones.

    Each kind has its own quantiles, so rare bad rows get thresholds as close
    as frequent ones do.
    """
    shares = [i / 64 for i in range(65)]
    kinds = [F.percentile_approx(F.expr(f"if(bad = {k}, {e}, null)"), shares, 10_000).alias(f"{m}_{k}") for m, e in MEASURES.items() for k in (0, 1)]
    found = rows.agg(*kinds).first()
    steps = {m: sorted({*(found[f"{m}_0"] or ()), *(found[f"{m}_1"] or ())}) for m in MEASURES}
    return {m: [(a + b) / 2 for a, b in zip(s, s[1:], strict=False)] for m, s in steps.items() if len(s) > 1}


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], barred: Collection[tuple[str, bool]] = ()) -> tuple[Condition | None, int, int]:
    """The threshold that best separates bad rows from good ones, and how many of both it covers.

    All thresholds of all measures are judged from one small table of counts,
    save those on a ``barred`` side (measure, above).
    """
    bins = [F.expr(f"struct('{m}' as measure, size(filter(array({', '.join(f'{x!r}D' for x in c)}), t -> t < {MEASURES[m]})) as bin)") for m, c in cuts.items()]
    counted = rows.select("bad", F.explode(F.array(*bins)).alias("b")).groupBy("b.measure", "b.bin").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
    table: dict[str, dict[int, tuple[int, int]]] = {}
    for r in counted:
        table.setdefault(r.measure, {})[r.bin] = (r.bad, r.good)
    best, value = (None, 0, 0), 0.0
    for measure, found in sorted(table.items()):
        all_bad, all_good = (sum(v[k] for v in found.values()) for k in (0, 1))
        bad = good = 0
        for i, cut in enumerate(cuts[measure]):
            bad, good = bad + found.get(i, (0, 0))[0], good + found.get(i, (0, 0))[1]
            for above, p, n in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                # Weighted accuracy: the share of bad rows covered, less that of good ones, which weighs twice.
                gain = p / max(1, all_bad) - 2 * n / max(1, all_good)
                if gain > value and (measure, above) not in barred:
                    best, value = (Condition(measure, above, cut), p, n), gain
    return best


def learn_rules(statistics: DataFrame, labels: DataFrame, most_rules: int = 6, most_conditions: int = 3, least_purity: float = 0.98) -> list[Rule]:
    """Rules that cover bad texts, from all rows of ``statistics`` that ``labels`` (doc_id, quality 0 or 1) marks.

    Two thirds of the rows, by a hash of their id, grow rules; the rest prune
    them and decide whether they stay: at least ``least_purity`` of what a
    rule covers there must be bad.  Without labels of both kinds there are no
    rules.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg((1 - F.max("quality")).cast("long").alias("bad"))
    rows = materialize(statistics.join(marked, "doc_id").withColumn("grows", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0))
    cuts = _thresholds(rows)
    rules: list[Rule] = []
    barred: set[tuple[str, bool]] = set()
    while cuts and len(rules) < most_rules:
        left = reduce(lambda d, r: d.where(~_holds(r)), rules, rows)
        rule, start = (), None
        while len(rule) < most_conditions:
            condition, _, good = _best_condition(left.where("grows").where(_holds(rule)), cuts, () if rule else barred)
            if condition is None or condition in rule:
                break
            start = start or condition
            # A later threshold on the same side of a measure is the stricter one.
            rule = (*(c for c in rule if (c.measure, c.above) != (condition.measure, condition.above)), condition)
            if not good:
                break
        if not rule:
            break
        # Pruning: of the rule's beginnings, the one that does best on the rows held back.
        heads = [rule[: i + 1] for i in range(len(rule))]
        sums = [f(F.when(_holds(h), F.col("bad") if k else 1 - F.col("bad")).otherwise(0)) for h in heads for k, f in ((1, F.sum), (0, F.sum))]
        counts = [x or 0 for x in left.where("not grows").agg(*(c.alias(f"c{i}") for i, c in enumerate(sums))).first()]
        judged = [((p - n) / (p + n), p, h) for h, p, n in zip(heads, counts[::2], counts[1::2], strict=True) if p and p / (p + n) >= least_purity]
        if not judged:
            # The next attempt starts from another side; stricter thresholds on this one were open to the rule as it grew.
            barred.add((start.measure, start.above))
            continue
        rules.append(max(judged, key=lambda x: (x[0], x[1], -len(x[2])))[2])
        barred.clear()
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the first rule that holds names the reason, else null."""
    reason = F.lit(None).cast("string")
    for rule in reversed(rules):
        reason = F.when(_holds(rule), " and ".join(map(str, rule))).otherwise(reason)
    return reason


def apply_quality_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``statistics`` with base_failed, reason (the learned rule that a text breaks) and kept.

    A text fails the base rules with fewer than 50 words, or with more than
    half of its words in repeated windows.
    """
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    judged = statistics.withColumns({"base_failed": failed, "reason": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("reason").isNull())
