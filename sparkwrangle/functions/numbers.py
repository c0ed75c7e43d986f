"""Numeric column functions: rounding, floor division and base conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, decimals: int = 0) -> Column:
    """Round with halves to even (as Python's round does)."""
    return F.bround(c, decimals)


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward negative infinity, for a positive divisor."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def floor_mod(a: Column, b: int) -> Column:
    """The remainder that goes with ``floor_div`` (always in 0..b-1)."""
    return F.pmod(a, F.lit(b))


def parse_base(text: Column, base: int = 2) -> Column:
    """Integer from digits in ``base`` (an optional '0b'/'0x' prefix and '-' sign allowed)."""
    body = F.regexp_replace(text, r"^-?(0[bBxXoO])?", "")
    value = F.conv(body, base, 10).cast("long")
    return F.when(text.startswith("-"), -value).otherwise(value)
