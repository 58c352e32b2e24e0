"""Bitset helpers that pack integers into 64-bit words, one row per 64 consecutive values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(number: Column) -> Column:
    """Return the index of the 64-bit word that contains the number's bit."""
    return F.shiftright(number.cast("long"), 6)


def bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only the number's bit set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )


def is_bit_set(word: Column, number: Column) -> Column:
    """Check whether the number's bit is set in ``word``, the word at its ``word_index``."""
    return word.bitwiseAND(bit_mask(number)) != 0
