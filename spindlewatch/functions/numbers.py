"""Exact integer arithmetic and validation rules for SMART readings."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, greatest, lit, log1p, when

from spindlewatch.schema import POWER_ON_HOURS, TEMPERATURE

BYTES_PER_TB = 10**12
HOURS_PER_DAY = 24
HOURS_PER_YEAR = 8760

# Sums of capacities and lifetime counters overflow 64-bit integers.
WIDE_INTEGER = "decimal(38,0)"

# Sensors report 0 and 255 when they have no reading.
_VALID_CELSIUS_RANGE = (1, 99)


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide integers, staying exact beyond the 53-bit precision of a double."""
    truncated_quotient = call_function("div", value, lit(divisor))
    return truncated_quotient - (value % divisor < 0).cast("int")


def terabytes(total_bytes: Column) -> Column:
    """Convert bytes to decimal terabytes."""
    return total_bytes.cast("double") / BYTES_PER_TB


def log_count(reading: Column | str) -> Column:
    """Compute ``ln(1 + reading)``, treating null or negative readings as zero."""
    return log1p(greatest(reading, lit(0)))


def valid_capacity() -> Column:
    """Return the capacity in bytes, or null if it is not positive."""
    return when(col("capacity_bytes") > 0, col("capacity_bytes"))


def valid_hours() -> Column:
    """Return the power-on hours, or null if they are negative."""
    return when(col(POWER_ON_HOURS) >= 0, col(POWER_ON_HOURS))


def valid_temperature() -> Column:
    """Return the temperature in Celsius, or null if it is out of range for a running drive."""
    return when(col(TEMPERATURE).between(*_VALID_CELSIUS_RANGE), col(TEMPERATURE))
