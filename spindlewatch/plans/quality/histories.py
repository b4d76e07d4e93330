"""Data quality checks on drive histories: reporting gaps, conflicts and counter resets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    first,
    getbit,
    lag,
    lit,
    sequence,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.day_sets import (
    WORD_BITS,
    bits_after_first,
    date_from_bit,
    day_bit,
    day_block,
    run_ends,
    run_starts,
)
from spindlewatch.functions.numbers import valid_capacity
from spindlewatch.functions.rates import failed
from spindlewatch.functions.text import null_if_empty
from spindlewatch.operators.cleaning import (
    with_valid_day,
    with_valid_drive_and_day,
    filter_has_serial,
)
from spindlewatch.operators.drives import (
    aggregate_drive_days,
    max_readings,
    drive_history_window,
    previous_reading,
    pair_consecutive_readings,
)
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.operators.ranking import with_rank
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint

# Monotonic SMART counters: power-on hours, power cycles, blocks written and blocks read.
LIFETIME_ATTRIBUTES = (9, 12, 241, 242)


def find_gaps(snapshots: DataFrame, key: str) -> DataFrame:
    """Find gaps where a drive or vault, identified by ``key``, was missing while others reported.

    Only the first and last day of each run of consecutive days are sorted.
    """
    day_bitmaps = checkpoint(
        with_valid_day(snapshots)
        .groupBy(key, day_block("day").alias("block"))
        .agg(bit_or(day_bit("day")).alias("days"))
    )
    days = col("days")
    fleet_days = _explode_day_bitmap(
        day_bitmaps.groupBy("block").agg(bit_or(days).alias("days")), days
    )
    calendar = with_rank(fleet_days.select("day"), ["day"], "day_no")
    last_seen = lag("day").over(Window.partitionBy(key).orderBy("day"))
    is_run_start = getbit(run_starts(days), "position") == 1
    gaps = (
        _explode_day_bitmap(day_bitmaps, run_starts(days).bitwiseOR(run_ends(days)))
        .withColumns({"last_seen": last_seen, "next_seen": col("day")})
        .filter(is_run_start & (datediff("next_seen", "last_seen") > 1))
    )
    for boundary in ("last_seen", "next_seen"):
        gaps = join_lookup(gaps, calendar.toDF(boundary, f"{boundary}_no"), [boundary])
    missed_days = (
        (col("next_seen_no") - col("last_seen_no") - 1).cast("int").alias("missed_days")
    )
    return gaps.select(key, "last_seen", "next_seen", missed_days).filter(
        "missed_days > 0"
    )


def _explode_day_bitmap(day_bitmaps: DataFrame, bitmap: Column) -> DataFrame:
    """Explode each block's bitmap into one row per set bit, with its ``position`` and ``day``."""
    return (
        day_bitmaps.withColumn(
            "position", explode(sequence(lit(0), lit(WORD_BITS - 1)))
        )
        .filter(getbit(bitmap, "position") == 1)
        .withColumn("day", date_from_bit(col("block"), col("position")))
    )


def find_conflicts(snapshots: DataFrame) -> DataFrame:
    """Return one row per drive and conflict type, with the associated count.

    Snapshots are scanned once and aggregated into day bitmaps per drive, vault, model and capacity.
    """
    identity_cols = [
        null_if_empty("model").alias("model"),
        valid_capacity().alias("capacity"),
    ]
    day_bitmaps = checkpoint(
        with_valid_drive_and_day(snapshots)
        .groupBy(
            "serial_number", day_block("day").alias("block"), "vault_id", *identity_cols
        )
        .agg(
            bit_or(day_bit("day")).alias("seen"),
            bit_or(when(failed(), day_bit("day"))).alias("failed"),
        )
    )
    distinct_counts = day_bitmaps.groupBy("serial_number").agg(
        count_distinct("model").alias("several_models"),
        count_distinct("capacity").alias("several_capacities"),
    )
    # A consistent drive history has one model, one capacity and at most one failure.
    max_allowed = when(
        col("issue").isin("two_vaults", "seen_after_failure"), 0
    ).otherwise(1)
    return (
        distinct_counts.unpivot("serial_number", None, "issue", "amount")
        .union(
            _count_conflicting_days(day_bitmaps).unpivot(
                "serial_number", None, "issue", "amount"
            )
        )
        .filter(col("amount") > max_allowed)
    )


def _count_conflicting_days(day_bitmaps: DataFrame) -> DataFrame:
    """Count each drive's multi-vault days, failure days and days seen after its first failure."""
    block = col("block")
    seen_bits = col("seen")
    failed_bits = col("failed")
    bitmap_aggs = [bit_or(name).alias(name) for name in ("seen", "failed")]
    vault_bits = when(col("vault_id").isNotNull(), seen_bits)
    vault_window = Window.partitionBy("serial_number", "block").orderBy("vault_id")
    preceding_vault_bits = bit_or(vault_bits).over(
        vault_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        day_bitmaps.groupBy("serial_number", "block", "vault_id")
        .agg(*bitmap_aggs)
        .withColumn("twice", vault_bits.bitwiseAND(preceding_vault_bits))
        .groupBy("serial_number", "block")
        .agg(*bitmap_aggs, bit_or("twice").alias("twice"))
    )
    first_failure_block = F.min(when(failed_bits.isNotNull(), block)).over(
        Window.partitionBy("serial_number")
    )
    after_failure_bits = when(block > col("failed_in"), seen_bits).when(
        block == col("failed_in"), seen_bits.bitwiseAND(bits_after_first(failed_bits))
    )
    return (
        blocks.withColumn("failed_in", first_failure_block)
        .groupBy("serial_number")
        .agg(
            F.sum(bit_count("twice")).alias("two_vaults"),
            F.sum(bit_count(failed_bits)).alias("failed_again"),
            F.sum(bit_count(after_failure_bits)).alias("seen_after_failure"),
        )
    )


def find_counter_resets(
    snapshots: DataFrame, attributes: Sequence[int] = LIFETIME_ATTRIBUTES
) -> DataFrame:
    """Find lifetime counter readings that are lower than the drive's previous reading."""
    reading_pairs = pair_consecutive_readings(
        aggregate_drive_days(snapshots, *max_readings(attributes)), attributes
    )
    return reading_pairs.filter(col("reading") < col("previous_reading"))


def backfill_capacities(snapshots: DataFrame) -> DataFrame:
    """Return imputed capacities for the drive-days that lack a valid one.

    Forward-fills the drive's previous valid capacity, falling back to its first valid one.
    """
    drive_days = aggregate_drive_days(
        snapshots, F.max(valid_capacity()).alias("reading")
    )
    full_window = drive_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_day, previous_capacity = previous_reading("reading")
    first_day = F.min(when(col("reading").isNotNull(), col("day"))).over(full_window)
    first_capacity = first("reading", ignorenulls=True).over(full_window)
    filled = drive_days.select(
        "*",
        coalesce(previous_capacity, first_capacity).alias("capacity_bytes"),
        coalesce(previous_day, first_day).alias("source_day"),
    )
    return filled.filter(col("reading").isNull()).drop("reading")


@query
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a drive was missing from the snapshots and then reappeared."""
    return find_gaps(
        filter_has_serial(read_snapshots(spark, data_dir)), "serial_number"
    )


@query
def vault_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vault-wide reporting outages, which explain simultaneous gaps across many drives."""
    return find_gaps(
        read_snapshots(spark, data_dir).filter("vault_id IS NOT NULL"), "vault_id"
    )


@query
def drive_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicts in drive histories, such as shared serials and snapshots after a failure."""
    return find_conflicts(read_snapshots(spark, data_dir))


@query
def smart_counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a lifetime counter decreased, a sign of a refurbished drive."""
    return find_counter_resets(read_snapshots(spark, data_dir))


@query
def capacity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid capacities from the same drive's other snapshots."""
    return backfill_capacities(read_snapshots(spark, data_dir))
