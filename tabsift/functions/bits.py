"""Bit arithmetic on 64-bit words as Column expressions.

Spark runs with ANSI arithmetic, so nothing here multiplies or negates a
word: shifts and masks never overflow, while ``w * 2`` or ``-w`` could throw
at bit 63. Positions are numbered from the least significant bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64
ALL_ONES = -1


def shl(word: Column, n: Column) -> Column:
    """``word << n`` for a shift held in a column (0 to 63)."""
    return F.call_function("shiftleft", word, n.cast("int"))


def shr(word: Column, n: Column) -> Column:
    """Arithmetic ``word >> n`` for a shift held in a column."""
    return F.call_function("shiftright", word, n.cast("int"))


def shru(word: Column, n: Column) -> Column:
    """Logical ``word >>> n`` for a shift held in a column."""
    return F.call_function("shiftrightunsigned", word, n.cast("int"))


def word_index(pos: Column) -> Column:
    """Word holding position ``pos`` (non-negative)."""
    return F.shiftright(pos, 6)


def bit_in_word(pos: Column) -> Column:
    """Offset of ``pos`` inside its word, 0 to 63."""
    return pos.bitwiseAND(F.lit(63))


def single_bit(offset: Column) -> Column:
    """Word with only bit ``offset`` set; bit 63 gives a negative word."""
    return shl(F.lit(1).cast("long"), offset)


def bits_from(offset: Column) -> Column:
    """Word with bits ``offset`` to 63 set."""
    return shl(F.lit(ALL_ONES).cast("long"), offset)


def bits_below(offset: Column) -> Column:
    """Word with bits 0 to ``offset - 1`` set (``offset`` from 0 to 64)."""
    return F.when(offset >= 64, F.lit(ALL_ONES).cast("long")).otherwise(
        F.bitwise_not(bits_from(offset)))


def bits_through(offset: Column) -> Column:
    """Word with bits 0 to ``offset`` set."""
    return shru(F.lit(ALL_ONES).cast("long"), F.lit(63) - offset)


def lowest_bit(word: Column) -> Column:
    """Index of the lowest set bit of a non-zero word.

    ``~w & (w - 1)`` has exactly the bits below the lowest set bit.
    """
    return F.bit_count(F.bitwise_not(word).bitwiseAND(_minus_one(word)))


def highest_bit(word: Column) -> Column:
    """Index of the highest set bit of a non-zero word."""
    return F.length(F.bin(word)) - 1


def _minus_one(word: Column) -> Column:
    """``word - 1`` for a non-zero word without ANSI overflow at the smallest long."""
    return F.when(word == F.lit(-(2 ** 63)).cast("long"), F.lit(2 ** 63 - 1).cast("long")).otherwise(word - 1)


def set_offsets(word: Column) -> Column:
    """Array of the offsets (0 to 63) of the set bits of ``word``, ascending."""
    return F.filter(F.sequence(F.lit(0), F.lit(63)),
                    lambda i: F.bit_get(word, i) == 1)
