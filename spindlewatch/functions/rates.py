"""Annualized failure rate (AFR): failures per hundred drive-years of service."""

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

DAYS_PER_YEAR = 365
REPORT_DECIMALS = 4


def failed() -> Column:
    """Check whether the row reports a failure. Never returns null."""
    return col("failure").eqNullSafe(1)


def annualized_rate(
    failures: Column | str = "failures", drive_days: Column | str = "drive_days"
) -> Column:
    """Compute the AFR as a percentage, or null if there are no drive-days."""
    return try_divide(failures, drive_days) * DAYS_PER_YEAR * 100


def pooled_rate(window: WindowSpec) -> Column:
    """Compute the pooled AFR from ``failures`` and ``drive_days`` summed over a window."""
    return annualized_rate(
        F.sum("failures").over(window), F.sum("drive_days").over(window)
    )


def round_for_report(value: Column) -> Column:
    """Round a rate or proportion to report precision, using half-up rounding."""
    return F.round(value, REPORT_DECIMALS)


@dataclass(frozen=True)
class MinimumSupport:
    """The minimum number of drive-days a model needs for its rate to be reported.

    If ``one_in`` is set, a model with at least ``1 / one_in`` of all drive-days also qualifies, so
    the report remains useful for fleets too small to reach the fixed threshold.
    """

    drive_days: int
    one_in: int | None = None

    def bound(self, fleet_drive_days: int) -> int:
        """Return the drive-day threshold for a fleet of the given size."""
        if self.one_in is None:
            return self.drive_days
        return min(self.drive_days, -(-fleet_drive_days // self.one_in))


# Default thresholds for the ranked report and the profile, plus variants scaled to fleet size.
REPORT_SUPPORT = MinimumSupport(50_000)
PROFILE_SUPPORT = MinimumSupport(100_000)
SCALED_REPORT_SUPPORT = MinimumSupport(50_000, one_in=200)
SCALED_PROFILE_SUPPORT = MinimumSupport(100_000, one_in=100)
