"""Calendar labels and reporting periods."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    datediff,
    lit,
    quarter,
    substring,
    when,
    year,
)

from spindlewatch.functions.parsing import parse

OTHER_PERIOD = "other"
UNDATED = "undated"


@dataclass(frozen=True)
class Period:
    """A named, inclusive date range."""

    name: str
    first: date
    last: date

    def holds(self, day: Column) -> Column:
        """Check whether a date falls within the period."""
        return day.between(self.first, self.last)

    def holds_text(self, date_str: Column) -> Column:
        """Check whether an unparsed date falls within the period, using string comparison."""
        return date_str.between(self.first.isoformat(), self.last.isoformat())


# The two quarters that the standard reports compare.
EARLIER_QUARTER = Period("2025_Q3", date(2025, 7, 1), date(2025, 9, 30))
LATER_QUARTER = Period("2026_Q1", date(2026, 1, 1), date(2026, 3, 31))
ANALYSIS_QUARTERS = (EARLIER_QUARTER, LATER_QUARTER)


def period_label(
    date_str: Column, periods: Sequence[Period] = ANALYSIS_QUARTERS
) -> Column:
    """Return the name of the first period containing an unparsed date, or ``other`` if none."""
    labels = [when(period.holds_text(date_str), period.name) for period in periods]
    return coalesce(*labels, lit(OTHER_PERIOD))


def quarter_label(day: Column | str) -> Column:
    """Format a date as its calendar quarter, e.g. ``2025_Q3``."""
    return concat(year(day).cast("string"), lit("_Q"), quarter(day).cast("string"))


def month_label(day: Column) -> Column:
    """Format a date as its month, e.g. ``2025-07``."""
    return substring(day.cast("string"), 1, 7)


def day_partition(col_name: str = "date") -> Column:
    """Return the partition value for an unparsed date: the date, or ``undated`` if invalid."""
    return when(parse(col_name, "date").isNull(), UNDATED).otherwise(col(col_name))


def delivery_lag(day: Column | str = "day") -> Column:
    """Return the number of calendar days from a row's date to its delivery (normally 1)."""
    return datediff(col("delivered_at").cast("date"), day)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")
