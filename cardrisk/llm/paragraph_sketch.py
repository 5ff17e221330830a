"""Comparing versions of texts by invertible Bloom lookup sketches of their paragraphs.

A sketch deals each paragraph's digest into one cell of three tables.  A cell
holds how many digests it got, and the exclusive-or of the digests and of a
checksum of each.  Subtracting the sketch of one version from that of another
cancels what both share.  Where a cell is left with a single digest, that digest
is known and is taken out of its other two cells, which frees further digests.
So the paragraphs in which two versions differ come back from the sketches
alone.  If some stay stuck, the pair is sketched again in larger tables.

All steps are Spark expressions and aggregations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.config import materialize, shuffle_partitions

#: A paragraph is a line, or two sentences of a longer one, so that texts of one line can be compared too.
PARAGRAPH = r"(?:[^.!?\n]+[.!?]*){1,2}"

TABLES = 3
#: Cells per table of the sketch that a fingerprint spells out.
FINGERPRINT_CELLS = 4
#: Passes over the tables in one attempt; at one digest a cell, six leave about one digest in a billion.
PASSES = 8


def paragraph_digests(text: Column, pattern: str = PARAGRAPH) -> Column:
    """64-bit digests of the distinct paragraphs of a text; none for a missing or empty one."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))
    return F.array_distinct(F.transform(found, lambda p: F.xxhash64(p)))


def _cell(digest: Column, table: int, cells: Column | int, attempt: int = 0) -> Column:
    return (F.pmod(F.xxhash64(digest, F.lit(table), F.lit(attempt)), F.lit(cells) if isinstance(cells, int) else cells) + table * cells).cast("long")


def fingerprint(digests: Column) -> Column:
    """The small sketch of a set of digests as text: each cell's count (modulo 256) and digests, in hexadecimal."""

    def spelled(table: int, cell: int) -> Column:
        held = F.filter(digests, lambda d: _cell(d, table, FINGERPRINT_CELLS) == table * FINGERPRINT_CELLS + cell)
        joined = F.aggregate(held, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))
        return F.concat(F.lpad(F.hex(F.size(held) % 256), 2, "0"), F.lpad(F.hex(joined), 16, "0"))

    return F.lower(F.concat(*[spelled(t, c) for t in range(TABLES) for c in range(FINGERPRINT_CELLS)]))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(-1))


_STATE = ["cell", "digest", "n", "keys", "checks"]
_KEYS = ["cells", "cell", "digest"]


def _entry(cell: Column, digest: Column, n: Column, keys: Column, checks: Column) -> Column:
    return F.struct(*[value.cast("long").alias(name) for name, value in zip(_STATE, (cell, digest, n, keys, checks), strict=True)])


def _joined(rows: DataFrame, pair: list[str]) -> DataFrame:
    """Add up the entries of each cell; those that cancel go."""
    sums = rows.groupBy(*pair, *_KEYS).agg(F.sum("n").alias("n"), F.bit_xor("keys").alias("keys"), F.bit_xor("checks").alias("checks"))
    return sums.where("n != 0 or keys != 0 or checks != 0")


def subtracted_sketches(pairs: DataFrame, pair: list[str], attempt: int = 0) -> DataFrame:
    """Cells of the left sketch less those of the right one, for each pair of digest arrays.

    ``pairs`` has the columns ``pair``, which name a row, ``left``, ``right``
    and ``cells``, the size of one table.
    """
    zero = F.lit(0)
    signed = F.concat(F.transform("left", lambda d: F.struct(d.alias("d"), F.lit(1).alias("n"))), F.transform("right", lambda d: F.struct(d.alias("d"), F.lit(-1).alias("n"))))
    one = pairs.select(*pair, "cells", F.explode(signed).alias("e")).select(*pair, "cells", "e.d", "e.n")
    places = F.array(*[_entry(_cell(F.col("d"), t, F.col("cells"), attempt), zero, F.col("n"), F.col("d"), _check(F.col("d"))) for t in range(TABLES)])
    return _joined(one.select(*pair, "cells", F.explode(places).alias("e")).select(*pair, "cells", "e.*"), pair)


def peel(cells: DataFrame, pair: list[str], table: int, attempt: int = 0) -> DataFrame:
    """Take the digests that are alone in a cell of one table out of all tables.

    Such a digest gets a row of its own: cell -1, the digest, and n, which is 1
    if only the left version has it and -1 if only the right one does.
    """
    found = F.col("keys")
    alone = F.col("cell").between(table * F.col("cells"), (table + 1) * F.col("cells") - 1) & F.col("n").isin(1, -1) & (F.col("checks") == _check(found))
    zero = F.lit(0)
    others = [_entry(_cell(found, t, F.col("cells"), attempt), zero, -F.col("n"), found, F.col("checks")) for t in range(TABLES) if t != table]
    recovered = _entry(F.lit(-1), found, F.col("n"), zero, zero)
    same = _entry(*[F.col(c) for c in _STATE])
    rows = cells.select(*pair, "cells", F.explode(F.when(alone, F.array(recovered, *others)).otherwise(F.array(same))).alias("e"))
    return _joined(rows.select(*pair, "cells", "e.*"), pair)


def differing_paragraphs(pairs: DataFrame, pair: list[str], cells: Column | None = None) -> DataFrame:
    """Digests of the paragraphs that only one version of each pair has.

    ``pairs`` holds the columns ``pair``, which must tell its rows apart, and the
    digest arrays ``left`` and ``right``.  Returns pair, digest and n (1: left
    only, -1: right only).  ``cells`` is the size of a table in the first
    attempt (by default enough for texts that share nothing); pairs whose
    digests don't all come free are tried again with four times as much.
    """
    most = F.size("left") + F.size("right")
    cells = F.pow(2, F.ceil(F.log2(F.greatest(most, F.lit(4))))) if cells is None else cells
    width = shuffle_partitions(pairs.sparkSession)
    # All rows of a pair stay in one place, so that no later step shuffles.
    open_pairs = pairs.select(*pair, "left", "right", cells.cast("long").alias("cells")).where(most > 0)
    parts, attempt = [], 0
    while True:
        state = subtracted_sketches(open_pairs.repartition(width, *pair), pair, attempt)
        for turn in range(PASSES):
            state = peel(state, pair, turn % TABLES, attempt)
        state = materialize(state)
        stuck = state.where("cell >= 0").select(*pair).distinct()
        if stuck.isEmpty():
            parts.append(state)
            break
        parts.append(state.join(stuck, pair, "left_anti"))
        open_pairs = open_pairs.join(stuck, pair, "left_semi").withColumn("cells", 4 * F.col("cells"))
        attempt += 1
    return reduce(DataFrame.unionByName, parts).select(*pair, "digest", "n")


def compare_versions(rows: DataFrame, text: str, versions: dict[str, str]) -> DataFrame:
    """Fingerprint the column ``text`` and compare it with other text columns of the same row.

    ``versions`` maps text columns to the names of their results.  Adds
    ``fingerprint``, and for each version ``<name>_fingerprint`` and
    ``near_<name>``: the paragraphs that both texts have, as a share of those
    that either has (1 for two texts without any).  The text columns go, all
    others stay.  Missing texts count as empty.  Rows may repeat, each gets its
    own result.  Repetition and order of paragraphs within a text don't count.
    """
    kept = [c for c in rows.columns if c not in (text, *versions)]
    names = list(versions.values())
    digests = rows.select(
        F.struct(*kept).alias("kept"), paragraph_digests(F.col(text)).alias("left"), F.array(*[paragraph_digests(F.col(c)) for c in versions]).alias("others")
    )
    digests = materialize(digests.withColumn("row", F.monotonically_increasing_id()))
    pairs = digests.select("row", "left", F.posexplode("others").alias("version", "right"))
    differing = differing_paragraphs(pairs, ["row", "version"]).groupBy("row").pivot("version", list(range(len(names)))).count()
    differing = differing.select("row", *[F.col(str(i)).alias(f"differing_{i}") for i in range(len(names))])
    results = [fingerprint(F.col("left")).alias("fingerprint")]
    for i, name in enumerate(names):
        right, differ = F.col("others")[i], F.coalesce(f"differing_{i}", F.lit(0))
        most = F.size("left") + F.size(right)
        results += [fingerprint(right).alias(f"{name}_fingerprint"), F.when(most == 0, 1.0).otherwise((most - differ) / (most + differ)).alias(f"near_{name}")]
    return digests.join(differing, "row", "left").select("kept.*", *results)
