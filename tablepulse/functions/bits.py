"""Bitmap helpers for sets of integers stored in 64-bit blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, call_function, col, lit, pmod, shiftright


def block_index(column: str) -> Column:
    """Return the index of the 64-bit block that contains the value."""
    return shiftright(column, 6)


def bit_mask(column: str) -> Column:
    """Return the bit mask for the value within its block."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(column, 64).cast("int")
    )


def bitwise_and_not(column: str, mask: Column) -> Column:
    """Clear the bits of ``column`` that are set in ``mask``."""
    return col(column).bitwiseAND(bitwise_not(mask))
