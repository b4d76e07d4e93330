"""Row-level checks for missing values, duplicates, late arrivals and inconsistent model names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    to_date,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.dates import delivery_lag, month_label
from spindlewatch.functions.numbers import valid_capacity
from spindlewatch.functions.parsing import parse
from spindlewatch.functions.text import (
    UNKNOWN,
    non_empty,
    normalized_name,
    coalesce_text,
    null_if_empty,
)
from spindlewatch.operators.cleaning import filter_has_model
from spindlewatch.operators.totals import (
    roll_up_totals,
    count_daily_exposure,
    count_exposure,
    total,
)
from spindlewatch.sources.tables import read_snapshots


def count_issues_per_date(snapshots: DataFrame) -> DataFrame:
    """Count duplicate drive rows and missing or invalid core values per raw date string."""
    counts = snapshots.groupBy(coalesce_text("date", "").alias("date")).agg(
        count("*").alias("row_count"),
        count_distinct(null_if_empty("serial_number")).alias("drives"),
        count_if(~non_empty("serial_number")).alias("no_serial"),
        count_if(~non_empty("model")).alias("no_model"),
        count_if(valid_capacity().isNull()).alias("bad_capacity"),
        count_if(col("failure").isNull() | ~col("failure").isin(0, 1)).alias(
            "bad_failure"
        ),
    )
    return counts.select(
        "date",
        parse("date", "date").isNotNull().alias("date_ok"),
        "row_count",
        "drives",
        (col("row_count") - col("no_serial") - col("drives")).alias("repeated_rows"),
        "no_serial",
        "no_model",
        "bad_capacity",
        "bad_failure",
    )


def lateness_per_month(snapshots: DataFrame, allowed_lag_days: int = 1) -> DataFrame:
    """Compute late row counts and the exact p99 delivery lag per datacenter and month.

    The percentile is computed from a histogram of lags in days to avoid sorting the snapshot rows.
    """
    datacenter = coalesce_text("datacenter", UNKNOWN).alias("datacenter")
    daily = count_daily_exposure(
        snapshots, datacenter, to_date("delivered_at").alias("delivered_at")
    )
    month = month_label(col("day")).alias("month")
    lag_histogram = roll_up_totals(
        daily.groupBy("datacenter", month, delivery_lag().alias("lag"))
    )
    month_window = Window.partitionBy("datacenter", "month")
    cumulative_rows = F.sum("drive_days").over(month_window.orderBy("lag"))
    reaches_p99 = cumulative_rows * 100 >= F.sum("drive_days").over(month_window) * 99
    is_late = col("lag") > allowed_lag_days
    return (
        lag_histogram.withColumn("covers_99", reaches_p99)
        .groupBy("datacenter", "month")
        .agg(
            total("drive_days").alias("row_count"),
            total("drive_days", is_late).alias("late_rows"),
            total("failures", is_late).alias("late_failures"),
            F.min(when(col("covers_99"), col("lag"))).alias("p99_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def map_model_spellings(snapshots: DataFrame) -> DataFrame:
    """Map each model name to its most frequent variant, ignoring case and whitespace."""
    normalized = normalized_name("model")
    variant_window = (
        Window.partitionBy("normalized")
        .orderBy(desc("drive_days"), "model")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    variants = count_exposure(filter_has_model(snapshots), "model").withColumn(
        "normalized", normalized
    )
    return variants.select(
        "model",
        "normalized",
        first("model").over(variant_window).alias("canonical"),
        "drive_days",
        F.sum("drive_days").over(variant_window).alias("group_drive_days"),
    )


@query
def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate drive rows and missing or invalid core values per snapshot date."""
    return count_issues_per_date(read_snapshots(spark, data_dir))


@query
def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag per datacenter and month, to decide when a period's metrics are final."""
    return lateness_per_month(read_snapshots(spark, data_dir))


@query
def model_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map model name variants to a canonical name so drive-days are not split across them."""
    return map_model_spellings(read_snapshots(spark, data_dir))
