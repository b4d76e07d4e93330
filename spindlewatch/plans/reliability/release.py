"""Quarter-end release: merge snapshots and revisions into final drive-days and failure rates.

A release is one version of the ``drive_days`` table. Its reports are written to a new folder
first, and the version's manifest references that folder, so the release is published atomically.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    to_date,
    trunc,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.dates import quarter_label
from spindlewatch.functions.rates import annualized_rate, failed, pooled_rate
from spindlewatch.functions.text import non_empty, normalized_name
from spindlewatch.operators.cleaning import has_valid_date
from spindlewatch.operators.drives import aggregate_by_drive, most_frequent_model
from spindlewatch.plans.ingest.revisions import (
    is_applicable,
    latest_version,
    revision_versions,
    snapshot_versions,
)
from spindlewatch.sinks.reports import write_report
from spindlewatch.sinks.tables import StoredTable
from spindlewatch.sources.tables import REVISIONS, read_snapshots, read_table
from spindlewatch.workspace import checkpoint, new_folder

KEPT = "kept"

_DRIVE_DAY_SCHEMA = (
    "serial_number string, day date, model string, capacity_bytes bigint, failure int"
)


@dataclass(frozen=True)
class Release:
    """The final ``drive_days`` and the folder holding the ``rates`` and ``input_rows`` reports."""

    drive_days: DataFrame
    reports: str


def resolve_drive_days(snapshots: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest version of each drive-day, with its ``records`` count and ``outcome``.

    The outcome is ``deleted``, ``after_failure`` or ``kept``. Kept rows are assigned their drive's
    most frequent model.
    """
    versions = snapshot_versions(snapshots).unionByName(revision_versions(revisions))
    drive_window = Window.partitionBy("serial_number")
    first_failure_day = F.min(when(failed(), col("day"))).over(drive_window)
    outcome = (
        when(col("deleted"), "deleted")
        .when(col("day") > first_failure_day, "after_failure")
        .otherwise(KEPT)
    )
    version_aggs = latest_version().alias("newest"), count("*").alias("records")
    return (
        aggregate_by_drive(versions.filter(has_valid_date()), "date", *version_aggs)
        .select("serial_number", to_date("date").alias("day"), "newest.*", "records")
        .withColumn("outcome", outcome)
        .withColumn("model", when(col("outcome") == KEPT, normalized_name("model")))
        .withColumn(
            "votes", count("*").over(Window.partitionBy("serial_number", "model"))
        )
        .withColumn("model", most_frequent_model("votes", over=drive_window))
    )


def quarterly_rates(drive_days: DataFrame) -> DataFrame:
    """Compute each model's quarterly failure rate and its cumulative rate through that quarter."""
    cumulative_window = Window.partitionBy("model").orderBy("opens")
    return (
        drive_days.groupBy("model", trunc("day", "quarter").alias("opens"))
        .agg(
            count_distinct("serial_number").alias("drives"),
            count("*").alias("drive_days"),
            count_if(failed()).alias("failures"),
        )
        .select(
            "model",
            quarter_label("opens").alias("quarter"),
            "drives",
            "drive_days",
            "failures",
            annualized_rate().alias("afr_percent"),
            pooled_rate(cumulative_window).alias("lifetime_afr_percent"),
        )
    )


def input_row_outcomes(
    snapshots: DataFrame, revisions: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Count input ``rows`` by outcome: kept, or the reason they were excluded."""
    reject_reason = when(~non_empty("serial_number"), "no_serial").when(
        ~has_valid_date(), "bad_date"
    )
    unit_count = lit(1).alias("rows")
    return (
        snapshots.select(reject_reason.alias("outcome"), unit_count)
        .union(
            revisions.select(
                reject_reason.when(~is_applicable(), "unknown_op"), unit_count
            )
        )
        .union(resolved.select("outcome", unit_count))
        .union(resolved.select(lit("superseded"), col("records") - 1))
        .dropna()
        .groupBy("outcome")
        .agg(F.sum("rows").alias("rows"))
    )


def run_release(snapshots: DataFrame, revisions: DataFrame, output: str) -> DataFrame:
    """Publish a new release to ``output``, replacing any previous one, and return its rates."""
    table = _table(snapshots.sparkSession, output)
    reports_dir = f"reports/{uuid.uuid4().hex}"
    resolved = checkpoint(resolve_drive_days(snapshots, revisions))
    staged = table.stage(resolved.filter(col("outcome") == KEPT))
    rates = checkpoint(quarterly_rates(table.read_writes(staged)))
    outcomes = input_row_outcomes(snapshots, revisions, resolved)
    write_report(rates, f"{output}/{reports_dir}", "rates", ["model", "quarter"])
    write_report(outcomes, f"{output}/{reports_dir}", "input_rows", ["outcome"])
    table.publish(staged, None, reports=reports_dir)
    return rates


def current_release(spark: SparkSession, output: str) -> Release:
    """Return the most recently published release."""
    table = _table(spark, output)
    manifest = table.manifest()
    return Release(
        table.read_writes(manifest.writes), f"{output}/{manifest.notes['reports']}"
    )


def _table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/drive_days", _DRIVE_DAY_SCHEMA, quarter_label("day")
    )


@query
def quarterly_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each model's quarterly and lifetime failure rates from the final drive-days."""
    snapshots = read_snapshots(spark, data_dir)
    revisions = read_table(spark, data_dir, REVISIONS)
    return run_release(snapshots, revisions, output or new_folder(spark, "release"))
