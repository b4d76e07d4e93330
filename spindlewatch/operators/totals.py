"""Drive-day and failure counts per group, the base aggregate for all failure rates.

Counts are partially aggregated before the shuffle, so even a heavily skewed group shuffles only
one row per task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from spindlewatch.functions.rates import MinimumSupport, annualized_rate, failed
from spindlewatch.operators.cleaning import with_valid_day
from spindlewatch.workspace import checkpoint_summary


@dataclass(frozen=True)
class CheckpointedTotals:
    """Checkpointed per-group totals and their grand total of ``drive_days``."""

    rows: DataFrame
    drive_days: int

    def well_observed(self, min_support: MinimumSupport) -> Column:
        """Return a predicate for groups with enough drive-days to be reported."""
        return col("drive_days") >= min_support.bound(self.drive_days)


def checkpoint_totals(totals: DataFrame) -> CheckpointedTotals:
    """Materialize the totals so that downstream steps do not rescan the source rows."""
    checkpointed = checkpoint_summary(totals)
    return CheckpointedTotals(
        checkpointed, checkpointed.agg(total("drive_days")).first()[0]
    )


def count_exposure(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``drive_days`` (all rows) and ``failures`` (rows with failure = 1) per key."""
    return df.groupBy(*keys).agg(
        count("*").alias("drive_days"), count_if(failed()).alias("failures")
    )


def count_daily_exposure(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count exposure per key and valid ``day``. Dates are parsed after aggregation, not per row."""
    return with_valid_day(count_exposure(df, *keys, "date")).drop("date")


def roll_up_totals(totals: GroupedData, *extra_aggregates: Column) -> DataFrame:
    """Roll up grouped ``drive_days`` and ``failures`` totals without rescanning the source rows."""
    return totals.agg(
        F.sum("drive_days").alias("drive_days"),
        F.sum("failures").alias("failures"),
        *extra_aggregates
    )


def with_failure_rate(totals: DataFrame) -> DataFrame:
    """Add ``afr_percent`` to a table of ``drive_days`` and ``failures``."""
    return totals.withColumn("afr_percent", annualized_rate())


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional ``condition``; zero if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )
