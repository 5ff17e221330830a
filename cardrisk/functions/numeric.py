"""Numeric expressions: rounding, ratios, logarithms and seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: str | Column, digits: int) -> Column:
    """Round a double the way NumPy does: scale, round half to even, unscale.

    0.125 gives 0.12 at two places, where Spark's ``round`` would give 0.13.
    """
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def log_amount(amount: str | Column) -> Column:
    """ln(amount + 1); NULL when amount is NULL or at most -1."""
    a = _col(amount)
    return F.when(a > F.lit(-1.0), F.log(a + F.lit(1.0)))


def seeded_hash_long(*parts: str | Column) -> Column:
    """A 60-bit non-negative integer from the MD5 of the parts joined with '|'.

    Depends only on the values, never on partitioning or row order.
    """
    text = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def md5_uniform(*parts: str | Column) -> Column:
    """A portable uniform number in [0, 1): first 8 hex digits of an MD5 over 2^32."""
    text = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
