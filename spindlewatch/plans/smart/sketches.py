"""Approximate statistics from Spark's mergeable sketches, which avoid shuffling raw readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
    trunc,
)

from spindlewatch.catalog import query
from spindlewatch.functions.dates import month_label
from spindlewatch.operators.cleaning import with_valid_drive_and_day, filter_has_model
from spindlewatch.schema import raw_attributes, raw_column
from spindlewatch.sinks.tables import write_table
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import new_folder

# Reallocated sectors, power-on hours, temperature and blocks written.
QUANTILE_ATTRIBUTES = (5, 9, 194, 241)

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# A KLL sketch of this size has a normalized rank error below 0.3%.
_KLL_SIZE = 1200

# Tracking this many values keeps each count's error below 0.2% of the total readings.
_TRACKED_VALUES = 1500

# Merge task sketches into this many buckets first, so that no single task receives them all.
_MERGE_PARTITIONS = 64


def monthly_drive_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute exact ``drive_days`` and an HLL ``sketch`` of serial numbers per model and month."""
    return (
        with_valid_drive_and_day(filter_has_model(snapshots))
        .groupBy("model", trunc("day", "month").alias("month"))
        .agg(
            count("*").alias("drive_days"),
            hll_sketch_agg("serial_number", _HLL_LOG_REGISTERS).alias("sketch"),
        )
        .withColumn("month", month_label(col("month")))
    )


def estimate_drives(sketches: DataFrame) -> DataFrame:
    """Estimate each model's distinct drives from sketches, per month and across ``all`` months."""
    overall = sketches.groupBy("model").agg(
        lit("all").alias("month"),
        F.sum("drive_days").alias("drive_days"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = sketches.unionByName(overall)
    return combined.withColumn("approx_drives", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def reading_quantiles(
    snapshots: DataFrame,
    attributes: Sequence[int] = QUANTILE_ATTRIBUTES,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles per model. Each is an observed reading with full 64-bit precision."""
    ranks = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_bigint("sketch", ranks)
    sketch_sql = f"kll_sketch_agg_bigint({{}}, {_KLL_SIZE})"
    return (
        _sketch_attributes(filter_has_model(snapshots), "model", attributes, sketch_sql)
        .select("*", posexplode(quantiles).alias("place", "approx_value"))
        .withColumn("percentile", get(lit(list(percentiles)), col("place")))
        .select("model", "attribute", "percentile", "readings", "approx_value")
    )


def frequent_readings(snapshots: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of a raw SMART column's readings."""
    bucketed = snapshots.withColumn("part", spark_partition_id() % _MERGE_PARTITIONS)
    sketch_sql = f"approx_top_k_accumulate({{}}, {_TRACKED_VALUES})"
    # At most 1 / min_share values can qualify; request twice that many candidates.
    top_k = min(int(2 / min_share), _TRACKED_VALUES)
    candidates = expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        _sketch_attributes(
            bucketed, "part", raw_attributes(snapshots.columns), sketch_sql
        )
        .groupBy("attribute")
        .agg(
            F.sum("readings").alias("readings"),
            expr(f"approx_top_k_combine(sketch, {_TRACKED_VALUES})").alias("sketch"),
        )
        .select(
            "attribute", "readings", inline(candidates).alias("reading", "approx_rows")
        )
        .dropna(subset="reading")
        .filter(col("approx_rows") >= col("readings") * min_share)
        .select("attribute", "reading", "readings", "approx_rows")
    )


def _sketch_attributes(
    df: DataFrame, key: str, attributes: Sequence[int], sketch_sql: str
) -> DataFrame:
    """Compute a ``readings`` count and a ``sketch`` per ``key`` and reported ``attribute``.

    ``sketch_sql`` is a template with a placeholder for the column name. Only the aggregated
    sketches are unpivoted, not the input rows.
    """
    struct_exprs = (
        f"({attribute} AS attribute, count({name}) AS readings, {sketch_sql.format(name)} AS sketch)"
        for attribute, name in zip(attributes, map(raw_column, attributes), strict=True)
    )
    sketches = df.groupBy(key).agg(
        expr(f"array({', '.join(struct_exprs)})").alias("sketches")
    )
    return sketches.select(key, inline("sketches")).filter(col("readings") > 0)


@query
def approx_distinct_drives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct drives per model and month from stored, mergeable HLL sketches."""
    sketches = monthly_drive_sketches(read_snapshots(spark, data_dir))
    output = output or new_folder(spark, "sketches")
    return estimate_drives(write_table(sketches, output, "drive_sketches"))


@query
def approx_smart_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of wear, age, temperature and writes for each model."""
    return reading_quantiles(read_snapshots(spark, data_dir))


@query
def approx_frequent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values of each raw SMART column, such as defaults or stuck sensors."""
    return frequent_readings(read_snapshots(spark, data_dir))
