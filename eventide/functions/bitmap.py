"""Visitor bitmap offsets.

A visitor maps to one bit of a fixed-size bitmap by folding the characters of its decimal
id: ``h = (h * 61 + code point) mod bits``. Two visitors that land on the same bit are
counted once, so a count of distinct offsets can only undercount the visitors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BITS = 1 << 29  # bitmap size in bits
HASH_MULTIPLIER = 61    # fold multiplier of the offset hash


def bitmap_offset(user_col: str | Column, bits: int = DEFAULT_BITS) -> Column:
    """Offset of a visitor id in a bitmap of ``bits`` bits.

    The remainder is taken at every step, so the accumulator stays below ``bits`` and
    the fold never overflows a BIGINT, whatever the length of the id.
    """
    c = F.col(user_col) if isinstance(user_col, str) else user_col
    chars = F.split(c.cast("string"), "")
    return F.aggregate(
        chars, F.lit(0).cast("bigint"),
        lambda acc, ch: F.pmod(acc * HASH_MULTIPLIER + F.ascii(ch), F.lit(bits).cast("bigint")))
