"""Fleet population metrics: daily size, turnover and early failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    try_divide,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.dates import (
    EARLIER_QUARTER,
    LATER_QUARTER,
    Period,
    month_label,
)
from spindlewatch.functions.numbers import terabytes, valid_capacity, valid_hours
from spindlewatch.functions.rates import failed
from spindlewatch.operators.cleaning import with_valid_drive_and_day
from spindlewatch.operators.drives import aggregate_drive_days, summarize_drives
from spindlewatch.operators.totals import total
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint

_DAY_TOTALS = ("drives", "capacity", "failed")


def daily_census(snapshots: DataFrame) -> DataFrame:
    """Compute the daily drive count and raw capacity, with the drives added, failed and removed.

    A single pass aggregates the drive-days both by day and by drive. Drives with the same first and
    last day are then grouped, so the checkpoint size depends only on the date range.
    """
    drive_days = aggregate_drive_days(
        snapshots,
        F.max(valid_capacity()).alias("capacity"),
        bool_or(failed()).alias("failed"),
    )
    aggregates = checkpoint(
        drive_days.withColumn("seen", col("day"))
        .groupingSets([["day"], ["serial_number"]], "day", "serial_number")
        .agg(
            count("*").alias("drives"),
            total(col("capacity").cast("double")).alias("capacity"),
            count_if("failed").alias("failed"),
            F.min("seen").alias("first_day"),
            F.max("seen").alias("last_day"),
        )
        .groupBy(
            "day", "first_day", "last_day", (col("failed") > 0).alias("ever_failed")
        )
        .agg(
            count("*").alias("count"),
            *(F.sum(name).alias(name) for name in _DAY_TOTALS),
        )
    )
    daily_totals = aggregates.filter(col("day").isNotNull())
    spans = aggregates.filter(col("day").isNull())
    latest_day = spans.agg(F.max("last_day")).scalar()
    removed_spans = spans.filter(~col("ever_failed") & (col("last_day") < latest_day))
    added = spans.groupBy("first_day").sum("count").toDF("day", "added")
    removed = removed_spans.groupBy("last_day").sum("count").toDF("day", "removed")
    census = (
        daily_totals.join(added, "day", "left").join(removed, "day", "left").fillna(0)
    )
    capacity = terabytes(col("capacity")).alias("capacity_tb")
    return census.select("day", "drives", capacity, "added", "failed", "removed")


def turnover(
    snapshots: DataFrame,
    first: Period = EARLIER_QUARTER,
    second: Period = LATER_QUARTER,
) -> DataFrame:
    """Count each model's drives seen in both periods, only in the first, and only in the second."""
    in_first = first.holds_text(col("date"))
    in_second = second.holds_text(col("date"))
    drives = summarize_drives(
        with_valid_drive_and_day(snapshots.filter(in_first | in_second)),
        before=(bool_or, in_first),
        after=(bool_or, in_second),
        failed=(bool_or, failed()),
    )
    has_left_fleet = ~col("after")
    return drives.groupBy("model").agg(
        count_if(col("before") & col("after")).alias("kept"),
        count_if(has_left_fleet & col("failed")).alias("gone_failed"),
        count_if(has_left_fleet & ~col("failed")).alias("gone_other"),
        count_if(~col("before")).alias("arrived"),
    )


def early_failures(
    snapshots: DataFrame, days: int = 30, new_hours_threshold: int = 720
) -> DataFrame:
    """Summarize outcomes in the first ``days`` for drives installed new, per model and install month."""
    day = col("day")
    drives = summarize_drives(
        with_valid_drive_and_day(snapshots),
        installed=(F.min, day),
        first_seen_new=(F.min, when(valid_hours() < new_hours_threshold, day)),
        failed_on=(F.min, when(failed(), day)),
        last_day=(F.max, day),
    )
    outcome = (
        when(datediff("failed_on", "installed") <= days, "failed")
        .when(datediff("last_day", "installed") >= days, "survived")
        .otherwise("undecided")
    )
    failed_count = count_if(outcome == "failed")
    survived_count = count_if(outcome == "survived")
    return (
        drives.filter(col("first_seen_new") == col("installed"))
        .groupBy("model", month_label(col("installed")).alias("install_month"))
        .agg(
            count("*").alias("drives"),
            failed_count.alias(f"failed_in_{days}d"),
            survived_count.alias(f"survived_{days}d"),
            count_if(outcome == "undecided").alias("undecided"),
            try_divide(failed_count, failed_count + survived_count).alias(
                "early_failure_share"
            ),
        )
    )


@query
def fleet_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fleet size and raw capacity per day, with the drives added, failed and removed."""
    return daily_census(read_snapshots(spark, data_dir))


@query
def fleet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained, lost and new drives per model between the two studied quarters."""
    return turnover(read_snapshots(spark, data_dir))


@query
def install_cohort_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report early failures by model and month of installation, to spot bad batches."""
    return early_failures(read_snapshots(spark, data_dir))
