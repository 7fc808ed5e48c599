"""Two-bit encoding of bases in a 64-bit integer, with the first base in the most significant bits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PACKED_BASES = 31


def encode_bases(bases: Column) -> Column:
    """Encode A, C, G and T as the digits 0 to 3. Others are also 0; use ``encode_unknown_mask`` to tell them from A."""
    return F.translate(F.regexp_replace(bases, "[^ACGT]", "A"), "ACGT", "0123")


def encode_unknown_mask(bases: Column) -> Column:
    """Encode A, C, G and T as 0, and any other character as 3."""
    return F.translate(F.regexp_replace(bases, "[^ACGT]", "3"), "ACGT", "0000")


def pack_digits(digits: Column) -> Column:
    """Pack up to 31 base-4 digits into a long."""
    return F.conv(digits, 4, 10).cast("long")


def position_bitmask(positions: range, width: int) -> int:
    """Return the bitmask that selects the 0-based ``positions`` among ``width`` packed bases."""
    return (4 ** len(positions) - 1) << 2 * (width - positions.stop)
