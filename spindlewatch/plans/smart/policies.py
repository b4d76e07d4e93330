"""Backtest the costs and benefits of replacing drives at every SMART warning threshold.

Policies are not simulated individually. When a counter reaches a new running maximum, it triggers
replacement for exactly the thresholds between the previous maximum and the new one. Each new
maximum therefore adds the drive's metrics at one end of that range and subtracts them at the
other, and a cumulative sum in descending threshold order evaluates all policies at once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    stack,
    when,
    zeroifnull,
)

from spindlewatch.catalog import query
from spindlewatch.functions.rates import annualized_rate, failed
from spindlewatch.operators.drives import (
    aggregate_drive_days,
    max_readings,
    drive_history_window,
)
from spindlewatch.operators.ranking import with_running_totals
from spindlewatch.operators.totals import total
from spindlewatch.schema import WARNING_ATTRIBUTES, raw_column
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint

_METRICS = ("pulled_drives", "failures_avoided", "drive_days_lost")


def backtest_thresholds(
    snapshots: DataFrame, attributes: Sequence[int] = WARNING_ATTRIBUTES
) -> DataFrame:
    """Evaluate each attribute's observed values as drive replacement thresholds."""
    deltas = checkpoint(
        _threshold_deltas(snapshots, attributes)
        .groupBy("attribute", "threshold")
        .agg(*(F.sum(name).alias(name) for name in _METRICS))
    )
    fleet = deltas.filter(col("attribute").isNull())
    failures, drive_days = fleet.agg(
        total("failures_avoided"), total("drive_days_lost")
    ).first()
    policies = with_running_totals(
        deltas.dropna(), [desc("threshold")], _METRICS, ["attribute"]
    )
    remaining_afr = annualized_rate(
        failures - col("failures_avoided"), drive_days - col("drive_days_lost")
    )
    return policies.select(
        *deltas.columns, remaining_afr.alias("remaining_afr_percent")
    )


def _threshold_deltas(snapshots: DataFrame, attributes: Sequence[int]) -> DataFrame:
    """Return metric deltas by attribute and threshold. Null-attribute rows sum to fleet totals."""
    drive_window = Window.partitionBy("serial_number")
    preceding_window = drive_history_window().rowsBetween(Window.unboundedPreceding, -1)
    failed_on = F.min(when(col("failed"), col("day"))).over(drive_window)
    prev_max_cols = {
        f"record_{n}": F.max(raw_column(n)).over(preceding_window) for n in attributes
    }
    any_failure = bool_or(failed()).alias("failed")
    drive_days = (
        aggregate_drive_days(snapshots, any_failure, *max_readings(attributes))
        .withColumn("failed_on", failed_on)
        .filter(col("day") <= coalesce("failed_on", "day"))
        .withColumn("days", count("*").over(drive_window))
        .withColumn(
            "later_days", col("days") - row_number().over(drive_history_window())
        )
        .withColumns(prev_max_cols)
    )
    drive_metrics = [
        lit(1),
        col("failed_on").isNotNull().cast("int"),
        col("later_days"),
    ]
    # Count each drive in the fleet totals on its last day. Keep other days only for new readings.
    is_relevant = col("later_days") == 0
    rows = [(lit(None), is_relevant, lit(0), col("failed"), col("days"))]
    for attribute, prev_max in zip(
        attributes, map(zeroifnull, prev_max_cols), strict=True
    ):
        reading = when(~col("failed"), col(raw_column(attribute)))
        is_new_max = zeroifnull((reading > prev_max).cast("int"))
        is_relevant = is_relevant | (reading > 0) & (reading != prev_max)
        rows += [
            (lit(attribute), threshold, *(sign * metric for metric in drive_metrics))
            for threshold, sign in ((reading, is_new_max), (prev_max, -is_new_max))
        ]
    stack_values = (value.cast("bigint") for row in rows for value in row)
    return (
        drive_days.filter(is_relevant)
        .select(
            stack(lit(len(rows)), *stack_values).alias(
                "attribute", "threshold", *_METRICS
            )
        )
        .filter(col("threshold") > 0)
        .withColumn("attribute", col("attribute").cast("int"))
    )


@query
def replacement_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failures avoided and drive-days lost for every threshold-based replacement policy."""
    return backtest_thresholds(read_snapshots(spark, data_dir))
