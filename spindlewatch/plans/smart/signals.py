"""Evaluate SMART counters as early warning signals of drive failure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.rates import failed
from spindlewatch.operators.cleaning import with_valid_drive_and_day
from spindlewatch.operators.drives import max_readings
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.operators.ranking import with_exclusive_running_total
from spindlewatch.operators.totals import total
from spindlewatch.operators.unpivot import unpivot_readings
from spindlewatch.schema import WARNING_ATTRIBUTES, raw_column
from spindlewatch.sources.tables import read_snapshots, create_small_dataframe


def warning_signals(
    snapshots: DataFrame, attributes: Sequence[int] = WARNING_ATTRIBUTES
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each attribute as a failure warning.

    A drive had a warning before failing if and only if its first warning preceded its first
    failure, so a single aggregation of first dates avoids joining snapshots to failures.
    """
    day = col("day")
    first_days = [
        struct(
            lit(attribute).alias("attribute"),
            F.min(when(col(raw_column(attribute)).isNotNull(), day)).alias(
                "first_reading"
            ),
            F.min(when(col(raw_column(attribute)) > 0, day)).alias("first_warning"),
        )
        for attribute in attributes
    ]
    drives = (
        with_valid_drive_and_day(snapshots)
        .groupBy("serial_number")
        .agg(
            F.min(when(failed(), day)).alias("failed_on"),
            array(*first_days).alias("first_days"),
        )
    )
    has_failed = col("failed_on").isNotNull()
    has_reading, has_warning = (
        col(date_col).isNotNull() & (~has_failed | (col(date_col) < col("failed_on")))
        for date_col in ("first_reading", "first_warning")
    )
    per_attribute = drives.select("failed_on", inline("first_days")).filter(has_reading)
    counts = per_attribute.groupBy("attribute").agg(
        count_if(has_failed & has_warning).alias("failed_warned"),
        count_if(has_failed & ~has_warning).alias("failed_quiet"),
        count_if(~has_failed & has_warning).alias("healthy_warned"),
        count_if(~has_failed & ~has_warning).alias("healthy_quiet"),
    )
    attributes_df = create_small_dataframe(
        snapshots.sparkSession, zip(attributes), "attribute int"
    )
    true_positives = col("failed_warned")
    return (
        attributes_df.join(counts, "attribute", "left")
        .fillna(0)
        .withColumns(
            {
                "warning_precision": try_divide(
                    true_positives, true_positives + col("healthy_warned")
                ),
                "warning_recall": try_divide(
                    true_positives, true_positives + col("failed_quiet")
                ),
            }
        )
    )


def prefailure_trend(
    snapshots: DataFrame,
    attributes: Sequence[int] = WARNING_ATTRIBUTES,
    lookback_days: int = 30,
) -> DataFrame:
    """Compute the exact median reading and share above zero, by attribute and days before failure.

    The median is derived from cumulative counts per reading, so no group is collected in memory.
    """
    columns = {attribute: raw_column(attribute) for attribute in attributes}
    valid_df = with_valid_drive_and_day(snapshots)
    failures = (
        valid_df.filter(failed())
        .groupBy("serial_number")
        .agg(F.min("day").alias("failed_on"))
    )
    prefailure_days = (
        join_lookup(valid_df, failures, ["serial_number"])
        .withColumn("days_before", datediff("failed_on", "day"))
        .filter(col("days_before").between(0, lookback_days))
        .groupBy("serial_number", "days_before")
        .agg(*max_readings(attributes))
    )
    group_keys = ["attribute", "days_before"]
    unpivoted = unpivot_readings(prefailure_days, columns, "attribute", ["days_before"])
    counts = unpivoted.groupBy(*group_keys, "reading").count()
    counts = with_exclusive_running_total(
        counts, ["reading"], "count", "below", group_keys
    )
    # Safe to broadcast: at most one row per attribute and day.
    group_sizes = broadcast(
        counts.groupBy(*group_keys).agg(F.sum("count").alias("drives"))
    )
    is_median = col("drives").between(
        2 * col("below"), 2 * (col("below") + col("count"))
    )
    return (
        counts.join(group_sizes, group_keys)
        .groupBy(*group_keys, "drives")
        .agg(
            (total("count", col("reading") > 0) / col("drives")).alias(
                "share_above_zero"
            ),
            avg(when(is_median, col("reading"))).alias("median_reading"),
        )
    )


@query
def smart_warning_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each warning counter predicts drive failure."""
    return warning_signals(read_snapshots(spark, data_dir))


@query
def smart_prefailure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize warning counter trends over the 30 days before a failure."""
    return prefailure_trend(read_snapshots(spark, data_dir))
