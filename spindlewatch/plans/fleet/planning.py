"""Procurement metrics: spare drive forecasts, capacity forecasts and write load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    regr_slope,
    unix_date,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.numbers import WIDE_INTEGER, terabytes
from spindlewatch.functions.poisson import poisson_quantile
from spindlewatch.functions.rates import DAYS_PER_YEAR
from spindlewatch.functions.text import UNKNOWN, non_empty, coalesce_text
from spindlewatch.operators.cleaning import (
    with_valid_drive_and_day,
    filter_has_model,
    filter_has_serial,
)
from spindlewatch.operators.drives import (
    aggregate_drive_days,
    drive_history_window,
    most_frequent_model,
)
from spindlewatch.operators.totals import count_daily_exposure
from spindlewatch.schema import BLOCKS_WRITTEN
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint

BYTES_PER_BLOCK = 512


def forecast_spares(
    snapshots: DataFrame, days: int = 90, service_level: float = 0.95
) -> DataFrame:
    """Forecast failures, and the spares needed to meet ``service_level``, per datacenter and model."""
    rates = checkpoint(
        count_daily_exposure(filter_has_model(snapshots), "model")
        .groupBy("model")
        .agg(
            (F.sum("failures") / F.sum("drive_days")).alias("rate"),
            F.max("day").alias("day"),
        )
    )
    # Collect the latest date as a literal so the second scan can skip the files of all other days.
    latest_date = rates.agg(F.max("day").cast("string")).first()[0]
    live_counts = (
        filter_has_serial(filter_has_model(snapshots))
        .filter((col("date") == latest_date) & (col("failure") == 0))
        .groupBy(coalesce_text("datacenter", UNKNOWN).alias("datacenter"), "model")
        .agg(count_distinct("serial_number").alias("live_drives"))
    )
    expected_failures = col("live_drives") * col("rate") * days
    return live_counts.join(rates, "model").select(
        *live_counts.columns,
        expected_failures.alias("expected_failures"),
        poisson_quantile(expected_failures, service_level).alias("spares"),
    )


def forecast_capacity(snapshots: DataFrame, days: int = 90) -> DataFrame:
    """Estimate terabytes per datacenter by linear regression, on the latest day and ``days`` later."""
    valid_rows = snapshots.filter(non_empty("datacenter") & (col("capacity_bytes") > 0))
    trends = checkpoint(
        with_valid_drive_and_day(valid_rows)
        .groupBy("datacenter", unix_date("day").alias("day_no"), "serial_number")
        .agg(F.max("capacity_bytes").cast("double").alias("capacity"))
        .groupBy("datacenter", "day_no")
        .agg(terabytes(F.sum("capacity")).alias("installed"))
        .groupBy("datacenter")
        .agg(
            count("*").alias("days_observed"),
            regr_slope("installed", "day_no").alias("slope"),
            avg("installed").alias("mean_installed"),
            avg("day_no").alias("mean_day"),
            F.max("day_no").alias("last_day"),
        )
    )
    days_from_mean = trends.agg(F.max("last_day")).scalar() - col("mean_day")
    return trends.select(
        "datacenter",
        "days_observed",
        (col("mean_installed") + col("slope") * days_from_mean).alias("fitted_tb"),
        (col("mean_installed") + col("slope") * (days_from_mean + days)).alias(
            "forecast_tb"
        ),
    )


def write_load(snapshots: DataFrame) -> DataFrame:
    """Sum terabytes written per model, excluding intervals in which the counter decreased.

    A single pass produces, for each drive, one row per day with a reading and one row with a null
    day per model name. Only two rows that both have a non-null day form an interval.
    """
    drive_key = "serial_number"
    reading_day = when(col(BLOCKS_WRITTEN).isNotNull(), col("day"))
    aggregates = (
        with_valid_drive_and_day(snapshots)
        .withColumn("day", reading_day)
        .groupingSets(
            [[drive_key, "day"], [drive_key, "model"]], drive_key, "day", "model"
        )
        .agg(count("*").alias("rows"), F.max(BLOCKS_WRITTEN).alias("reading"))
    )
    deltas = {
        "blocks": col("reading").cast(WIDE_INTEGER)
        - lag("reading").over(drive_history_window()),
        "days": datediff("day", lag("day").over(drive_history_window())),
    }
    is_valid_interval = col("days").isNotNull() & (col("blocks") >= 0)
    sums = [F.sum(when(is_valid_interval, col(name))).alias(name) for name in deltas]
    drives = (
        aggregates.withColumns(deltas)
        .groupBy(drive_key)
        .agg(most_frequent_model("rows").alias("model"), *sums)
    )
    tb_written = terabytes(F.sum("blocks") * BYTES_PER_BLOCK)
    return (
        drives.filter(col("days").isNotNull())
        .groupBy("model")
        .agg(
            count("*").alias("drives"),
            F.sum("days").alias("covered_days"),
            tb_written.alias("tb_written"),
            (tb_written / F.sum("days") * DAYS_PER_YEAR).alias("tb_per_drive_year"),
        )
    )


@query
def spares_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast failures in the next 90 days, and the spares to stock, per datacenter and model."""
    return forecast_spares(read_snapshots(spark, data_dir))


@query
def capacity_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each datacenter's trend in installed capacity 90 days ahead."""
    return forecast_capacity(read_snapshots(spark, data_dir))


@query
def write_load_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute terabytes written per drive-year for each model, allowing for counter resets."""
    return write_load(read_snapshots(spark, data_dir))
