"""Bitwise and base-2 column functions on 64-bit integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_not(c: Column) -> Column:
    """~x = -(x + 1)."""
    return F.bitwise_not(c.cast("long"))


def binary_text(c: Column) -> Column:
    """Base-2 text with a '0b' prefix and a '-' for negatives: 13 -> '0b1101', -5 -> '-0b101'."""
    v = c.cast("long")
    digits = F.bin(F.abs(v))
    return F.when(v < 0, F.concat(F.lit("-0b"), digits)).otherwise(F.concat(F.lit("0b"), digits))
