"""Scalar column expressions used by the operators.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation.
"""

from cardrisk.functions.numeric import (
    log_amount,
    md5_uniform,
    round_half_even,
    safe_ratio,
    seeded_hash_long,
)
from cardrisk.functions.text import card_label, plain_decimal_text, normalized_card_ref
from cardrisk.functions.time import (
    event_micros,
    hour_of_day,
    is_night,
    micros_to_timestamp,
    offset_to_timestamp,
    utc_date,
)

__all__ = [
    "card_label",
    "event_micros",
    "hour_of_day",
    "is_night",
    "log_amount",
    "md5_uniform",
    "micros_to_timestamp",
    "normalized_card_ref",
    "offset_to_timestamp",
    "plain_decimal_text",
    "round_half_even",
    "safe_ratio",
    "seeded_hash_long",
    "utc_date",
]
