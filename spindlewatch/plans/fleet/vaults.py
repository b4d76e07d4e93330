"""Anomalies attributable to a vault rather than to a drive model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    lag,
    percentile,
    sqrt,
    try_divide,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.numbers import valid_temperature
from spindlewatch.functions.rates import failed
from spindlewatch.functions.text import null_if_empty
from spindlewatch.operators.cleaning import with_valid_drive_and_day, filter_has_model
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.operators.totals import roll_up_totals, count_exposure
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint


def excess_failures(snapshots: DataFrame) -> DataFrame:
    """Compare each vault's failures with those expected from the fleet-wide rates of its models."""
    exposure = checkpoint(
        count_exposure(filter_has_model(snapshots), "vault_id", "model")
    )
    rates = exposure.groupBy("model").agg(
        (F.sum("failures") / F.sum("drive_days")).alias("rate")
    )
    vault_exposure = join_lookup(
        exposure.filter(col("vault_id").isNotNull()), rates, ["model"]
    )
    vaults = roll_up_totals(
        vault_exposure.groupBy("vault_id"),
        F.sum(col("drive_days") * col("rate")).alias("expected_failures"),
    )
    expected = col("expected_failures")
    return vaults.withColumns(
        {
            "excess_ratio": try_divide("failures", expected),
            "z_score": try_divide(col("failures") - expected, sqrt(expected)),
        }
    )


def failures_in_vaults(snapshots: DataFrame) -> DataFrame:
    """Return the failure rows that have a serial number, a valid date and a vault ID."""
    return with_valid_drive_and_day(
        snapshots.filter(failed() & col("vault_id").isNotNull())
    )


def failure_bursts(
    snapshots: DataFrame, max_gap_days: int = 3, min_drives: int = 2
) -> DataFrame:
    """Sessionize each vault's failures into bursts with gaps of at most ``max_gap_days``.

    The window runs over a vault's distinct failure days, so its size is bounded by the date range.
    """
    failures = checkpoint(
        failures_in_vaults(snapshots)
        .select("vault_id", "day", "serial_number", "pod_id", "model")
        .distinct()
    )
    vault_window = Window.partitionBy("vault_id").orderBy("day")
    continues_burst = datediff("day", lag("day").over(vault_window)) <= max_gap_days
    burst_days = (
        failures.select("vault_id", "day")
        .distinct()
        .withColumn("first_day", when(continues_burst, None).otherwise(col("day")))
        .withColumn("first_day", F.max("first_day").over(vault_window))
    )
    bursts = (
        join_lookup(failures, burst_days, ["vault_id", "day"])
        .groupBy("vault_id", "first_day")
        .agg(
            F.max("day").alias("last_day"),
            count_distinct("serial_number").alias("drives"),
            count_distinct("pod_id").alias("pods"),
            count_distinct(null_if_empty("model")).alias("models"),
        )
    )
    return bursts.filter(col("drives") >= min_drives)


def find_hot_drives(
    snapshots: DataFrame, margin: int = 10, min_drives: int = 5
) -> DataFrame:
    """Find drives at least ``margin`` degrees above their vault's exact median for the day.

    The median is computed from a per-degree histogram, at most 99 rows regardless of vault size.
    Only the vault-days that contain an outlier are then joined back to the readings.
    """
    vault_day_key = ["vault_id", "day"]
    readings = (
        with_valid_drive_and_day(snapshots)
        .select(
            *vault_day_key, "serial_number", valid_temperature().alias("temperature")
        )
        .filter(col("vault_id").isNotNull() & col("temperature").isNotNull())
    )
    max_temperature = F.max("temperature").alias("temperature")
    threshold = col("vault_median") + margin
    affected_vault_days = (
        readings.groupBy(*vault_day_key, "serial_number")
        .agg(max_temperature)
        .groupBy(*vault_day_key, "temperature")
        .count()
        .groupBy(*vault_day_key)
        .agg(
            max_temperature,
            percentile("temperature", 0.5, col("count")).alias("vault_median"),
            F.sum("count").alias("vault_drives"),
        )
        .filter((col("vault_drives") >= min_drives) & (col("temperature") >= threshold))
        .drop("temperature")
    )
    return (
        join_lookup(readings, affected_vault_days, vault_day_key)
        .filter(col("temperature") >= threshold)
        .groupBy(*vault_day_key, "serial_number")
        .agg(
            max_temperature,
            *[F.max(name).alias(name) for name in ("vault_median", "vault_drives")]
        )
    )


@query
def vault_excess_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vault's failure count with the count expected from its model mix."""
    return excess_failures(read_snapshots(spark, data_dir))


@query
def vault_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of closely spaced failures in a vault, which threaten its redundancy."""
    return failure_bursts(read_snapshots(spark, data_dir))


@query
def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drives that run much hotter than the rest of their vault on the same day."""
    return find_hot_drives(read_snapshots(spark, data_dir))
