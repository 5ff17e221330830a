"""Text expressions: canonical number text, card labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal_text(x: str | Column) -> Column:
    """Shortest decimal text of a double, without exponent or trailing zeros.

    100.0 gives '100', 1e7 '10000000', 20.5 '20.5', 0.0 '0', -1.0 '-1'.
    Spark's double-to-decimal cast starts from the shortest round-trip digits,
    so widening to 18 fractional digits and trimming zeros reproduces them.
    Values of 1e38 or more keep Spark's own spelling.
    """
    c = _col(x)
    wide = F.when(F.abs(c) < F.lit(1e19), c.cast("decimal(38,18)").cast("string"))
    whole = F.when(F.abs(c) < F.lit(1e38), c.cast("decimal(38,0)").cast("string"))
    trimmed = F.regexp_replace(F.regexp_replace(wide, r"0+$", ""), r"\.$", "")
    text = F.when(trimmed == F.lit("-0"), F.lit("0")).otherwise(trimmed)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(text, whole, c.cast("string")))


def card_label(bucket: str | Column, prefix: str = "card_", width: int = 4) -> Column:
    """'card_' followed by the bucket zero-padded to ``width`` digits (never truncated)."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", _col(bucket)))


def normalized_card_ref(ref: str | Column) -> Column:
    """Card reference trimmed and lower-cased, for matching faulty spellings."""
    return F.lower(F.trim(_col(ref)))
