"""Date sets stored as bitmaps: each 64-bit word represents a block of 64 consecutive days.

Grouping by :func:`day_block` and aggregating :func:`day_bit` with ``bit_or`` tracks a drive's
distinct days in a plain hash aggregate, using 1/64 of the rows. Adding a day is idempotent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bitwise_not,
    call_function,
    date_from_unix_date,
    floor,
    getbit,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    unix_date,
)

WORD_BITS = 64


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def set_bit_positions(bitmap: Column | str) -> Column:
    """Return the positions of the set bits in ascending order."""
    positions = sequence(lit(0), lit(WORD_BITS - 1))
    return F.filter(positions, lambda position: getbit(bitmap, position) == 1)


def day_block(day: Column | str) -> Column:
    """Return the index of the 64-day block containing a date."""
    return floor(unix_date(day) / WORD_BITS).cast("int")


def day_bit(day: Column | str) -> Column:
    """Return the single-bit mask for a date within its block."""
    return bit_mask(pmod(unix_date(day), lit(WORD_BITS)))


def date_from_bit(block: Column, position: Column) -> Column:
    """Convert a block index and bit position back to a date."""
    return date_from_unix_date(block * WORD_BITS + position)


def bits_after_first(bitmap: Column) -> Column:
    """Return a mask of all bits above the lowest set bit, or null if no bit is set."""
    lowest_position = array_min(set_bit_positions(bitmap))
    return call_function("shiftleft", lit(-2).cast("bigint"), lowest_position)


def run_starts(bitmap: Column) -> Column:
    """Return a mask of the first bit in each run of consecutive set bits."""
    return bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))


def run_ends(bitmap: Column) -> Column:
    """Return a mask of the last bit in each run of consecutive set bits."""
    return bitmap.bitwiseAND(bitwise_not(shiftrightunsigned(bitmap, 1)))
