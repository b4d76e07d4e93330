"""Merge revisions (upserts and deletes) into published drive-days.

Snapshots and revisions are both versions of a drive-day, and the latest version wins. Deleted
drive-days stay in the table as tombstones. This makes the merge idempotent and order-independent:
a stale or redelivered revision changes nothing, and never undoes a delete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from spindlewatch.catalog import query
from spindlewatch.functions.dates import day_partition, month_label
from spindlewatch.functions.rates import annualized_rate, failed
from spindlewatch.functions.text import non_empty
from spindlewatch.operators.cleaning import filter_has_model
from spindlewatch.operators.drives import aggregate_by_drive
from spindlewatch.plans.ingest.dedupe import DELIVERY_ORDER, KEY
from spindlewatch.sinks.reports import run_concurrently
from spindlewatch.sinks.tables import StoredTable
from spindlewatch.sources.tables import REVISIONS, read_snapshots, read_table
from spindlewatch.workspace import new_folder

VALUES = ("model", "capacity_bytes", "failure")

# A snapshot has a null revision id, so a revision with the same timestamp takes precedence.
_VERSION_ORDER = ("as_of", "revision_id", *DELIVERY_ORDER[1:], "deleted")

VERSION_SCHEMA = (
    "serial_number string, date string, as_of timestamp_ntz, revision_id bigint, failure int, "
    "capacity_bytes bigint, model string, deleted boolean"
)


def has_key() -> Column:
    """Return whether both drive-day key columns are non-empty. The date is not validated."""
    return non_empty("serial_number") & non_empty("date")


def is_applicable() -> Column:
    """Return whether a revision has a key and a supported operation. Never null."""
    return has_key() & non_empty("op") & col("op").isin("upsert", "delete")


def snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """Convert snapshot rows that have a key to drive-day versions."""
    return snapshots.filter(has_key()).select(
        *KEY,
        col("delivered_at").alias("as_of"),
        lit(None).cast("bigint").alias("revision_id"),
        lit(False).alias("deleted"),
        *VALUES,
    )


def revision_versions(revisions: DataFrame) -> DataFrame:
    """Convert applicable revisions to drive-day versions, with null values for deletes."""
    is_delete = col("op") == "delete"
    return revisions.filter(is_applicable()).select(
        *KEY,
        col("revised_at").alias("as_of"),
        "revision_id",
        is_delete.alias("deleted"),
        *[when(~is_delete, col(name)).alias(name) for name in VALUES],
    )


def latest_version(among: Column | None = None) -> Column:
    """Return an aggregate for a drive-day's latest version, optionally filtered by ``among``."""
    version = struct(*_VERSION_ORDER)
    return F.max(version if among is None else when(among, version))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each drive-day."""
    latest = aggregate_by_drive(versions, "date", latest_version().alias("newest"))
    return latest.select(*KEY, "newest.*")


def _drive_day_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/drive_days", VERSION_SCHEMA, day_partition())


def store_base_rows(snapshots: DataFrame, output: str) -> None:
    """Overwrite ``output/drive_days`` with the latest delivery of each drive-day."""
    table = _drive_day_table(snapshots.sparkSession, output)
    table.replace(get_latest_versions(snapshot_versions(snapshots)))


def apply_revisions(revisions: DataFrame, output: str) -> DataFrame:
    """Merge revisions into ``output/drive_days`` and return its non-deleted drive-days.

    Only the affected day partitions are rewritten. Revisions that cannot be applied are written to
    ``output/rejected_revisions``. To recover from an interruption, retry the same call.
    """
    spark = revisions.sparkSession
    month = month_label(col("revised_at"))
    table = _drive_day_table(spark, output)
    rejected = StoredTable(
        spark, f"{output}/rejected_revisions", revisions.schema.toDDL(), month
    )
    changes = revision_versions(revisions)
    run_concurrently(
        spark,
        lambda: table.merge(
            changes, KEY, lambda old, new: get_latest_versions(old.unionByName(new))
        ),
        lambda: rejected.upsert(
            revisions.filter(~is_applicable()).distinct(), ["revision_id"]
        ),
    )
    return table.read().filter(~col("deleted")).select(*KEY, *VALUES, "revision_id")


def restated_rates(snapshots: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute per-model metrics before and after the revisions, shuffling the drive-days once."""
    versions = snapshot_versions(snapshots).unionByName(revision_versions(revisions))
    states = aggregate_by_drive(
        versions,
        "date",
        latest_version(among=col("revision_id").isNull()).alias("before"),
        latest_version().alias("after"),
    )
    rows = states.unpivot([], ["before", "after"], "state", "version").select(
        "state", "version.*"
    )

    def build_metrics(state: str) -> list[Column]:
        in_state = col("state") == state
        drive_days = count_if(in_state)
        failures = count_if(in_state & failed())
        return [
            drive_days.alias(f"drive_days_{state}"),
            failures.alias(f"failures_{state}"),
            annualized_rate(failures, drive_days).alias(f"afr_{state}"),
        ]

    return (
        filter_has_model(rows)
        .groupBy("model")
        .agg(*build_metrics("before"), *build_metrics("after"))
    )


@query
def merge_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the drive-day table and return it after applying all updates, inserts and deletes."""
    output = output or new_folder(spark, "revised")
    store_base_rows(read_snapshots(spark, data_dir), output)
    return apply_revisions(read_table(spark, data_dir, REVISIONS), output)


@query
def afr_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's drive-days, failures and failure rate before and after the revisions."""
    return restated_rates(
        read_snapshots(spark, data_dir), read_table(spark, data_dir, REVISIONS)
    )
