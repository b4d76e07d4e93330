"""Drive location history, slot replacements, and vaults connected by drive moves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.rates import failed
from spindlewatch.operators.cleaning import with_valid_drive_and_day, filter_has_serial
from spindlewatch.operators.components import connected_components
from spindlewatch.operators.drives import aggregate_drive_days, drive_history_window
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.schema import SLOT_COLUMNS
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint, checkpoint_summary


def _filter_slotted_rows(snapshots: DataFrame) -> DataFrame:
    for name in SLOT_COLUMNS:
        snapshots = snapshots.filter(col(name).isNotNull())
    return snapshots


def location_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per period a drive spent in a slot, valid until its next move (SCD Type 2)."""
    locations = aggregate_drive_days(
        _filter_slotted_rows(snapshots), F.max(struct(*SLOT_COLUMNS)).alias("place")
    )
    full_window = drive_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    location_changes = locations.withColumns(
        {
            "moved": ~lag("place")
            .over(drive_history_window())
            .eqNullSafe(col("place")),
            "days_from_here": count("*").over(full_window)
            - row_number().over(drive_history_window())
            + 1,
        }
    ).filter("moved")
    days_after_period = lead("days_from_here", default=0).over(drive_history_window())
    return location_changes.select(
        "serial_number",
        col("day").alias("valid_from"),
        lead("day").over(drive_history_window()).alias("valid_to"),
        "place.*",
        (col("days_from_here") - days_after_period).alias("days_seen"),
    )


def find_replacements(snapshots: DataFrame) -> DataFrame:
    """For each failure, find the first other drive to report from the same slot on a later day."""
    slot_day_key = [*SLOT_COLUMNS, "day"]
    rows = with_valid_drive_and_day(_filter_slotted_rows(snapshots))
    failures = checkpoint(
        rows.filter(failed()).select(*slot_day_key, "serial_number").distinct()
    )
    observations = join_lookup(
        rows.select(*slot_day_key, "serial_number"),
        failures.select(*SLOT_COLUMNS).distinct(),
        SLOT_COLUMNS,
        "left_semi",
    )
    successors = _find_slot_successors(observations).join(
        failures.select(slot_day_key).distinct(), slot_day_key, "semi"
    )
    next_drive = col("next_drive")
    replacement = when(
        next_drive["serial"] != col("serial_number"), next_drive
    ).otherwise(col("next_other_drive"))
    return join_lookup(failures, successors, slot_day_key).select(
        "serial_number",
        col("day").alias("failed_on"),
        *SLOT_COLUMNS,
        replacement["serial"].alias("replacement_serial"),
        replacement["day"].alias("replaced_on"),
        datediff(replacement["day"], "day").alias("days_to_replace"),
    )


def _find_slot_successors(observations: DataFrame) -> DataFrame:
    """Per slot and day, find the first later observation of each of the next two distinct drives.

    Whichever drive failed, one of the two is its replacement, which avoids joining failures to all
    later observations. Only the two smallest serial numbers of a slot and day can be candidates.
    """
    slot_day_key = [*SLOT_COLUMNS, "day"]
    serial_rank = row_number().over(
        Window.partitionBy(*slot_day_key).orderBy("serial_number")
    )
    observation = struct("day", col("serial_number").alias("serial"))
    candidates = (
        observations.distinct()
        .withColumn("place", serial_rank)
        .filter(col("place") <= 2)
        .groupBy(*slot_day_key)
        .agg(
            F.min(observation).alias("first"),
            F.min(when(col("place") == 2, observation)).alias("second"),
        )
    )
    latest_first_window = Window.partitionBy(*SLOT_COLUMNS).orderBy(desc("day"))
    later_days_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    next_if_changed = when(
        col("next_drive.serial") != col("first.serial"), col("next_drive")
    )
    other_drive = last(coalesce("second", next_if_changed), ignorenulls=True).over(
        later_days_window
    )
    return candidates.withColumn(
        "next_drive", lag("first").over(latest_first_window)
    ).select(*slot_day_key, "next_drive", other_drive.alias("next_other_drive"))


def find_connected_vaults(snapshots: DataFrame) -> DataFrame:
    """Group vaults into connected components, linking those that share a serial number.

    Each drive links its vaults only to the one with the smallest ID (``home``) rather than
    pairwise. This gives the same components with one edge per drive and vault.
    """
    vault_rows = filter_has_serial(snapshots).filter(col("vault_id").isNotNull())
    drive_vaults = checkpoint(vault_rows.select("serial_number", "vault_id").distinct())
    moved_drives = (
        drive_vaults.groupBy("serial_number")
        .agg(F.min("vault_id").alias("home"), count("*").alias("vaults"))
        .filter(col("vaults") > 1)
        .drop("vaults")
    )
    edges = checkpoint_summary(
        join_lookup(drive_vaults, moved_drives, ["serial_number"], "left")
        .groupBy("vault_id", coalesce("home", "vault_id").alias("home"))
        .count()
    )
    components = connected_components(edges.select("vault_id", "home")).toDF(
        "vault_id", "group_id"
    )
    home_drive_count = when(col("vault_id") == col("home"), col("count"))
    vaults = (
        edges.groupBy("vault_id")
        .agg(F.sum(home_drive_count).alias("drives"))
        .join(components, "vault_id", "left")
        .withColumn("group_id", coalesce("group_id", "vault_id"))
    )
    group_sizes = vaults.groupBy("group_id").agg(
        count("*").alias("group_vaults"), F.sum("drives").alias("group_drives")
    )
    return join_lookup(vaults, group_sizes, ["group_id"]).select(
        "vault_id", *group_sizes.columns
    )


@query
def drive_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each drive's locations with the date range in which each is valid."""
    return location_history(read_snapshots(spark, data_dir))


@query
def slot_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failure, find the drive that next filled the slot and how many days that took."""
    return find_replacements(read_snapshots(spark, data_dir))


@query
def vault_exchange_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vaults linked by drives moved between them, to trace reused hardware."""
    return find_connected_vaults(read_snapshots(spark, data_dir))
