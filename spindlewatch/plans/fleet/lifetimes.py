"""Incrementally maintained drive table: one row per drive with its date range, age and status.

The drive table cannot be updated from its own rows, because a late-arriving row may duplicate a day
or change the most frequent model. It is derived from mergeable partial aggregates instead: one row
per drive, model and 64-day block. Their manifest lists the loaded deliveries, so that each is
counted exactly once.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, concat_ws, lit, when

from spindlewatch.catalog import query
from spindlewatch.functions.dates import LATER_QUARTER, timestamp_ntz_literal
from spindlewatch.functions.day_sets import day_bit, day_block
from spindlewatch.functions.rates import failed
from spindlewatch.operators.cleaning import with_valid_drive_and_day
from spindlewatch.operators.drives import most_frequent_model
from spindlewatch.schema import POWER_ON_HOURS
from spindlewatch.sinks.tables import SERIAL_BUCKETS, StoredTable, serial_bucket
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint, new_folder

_SPAN_AGGREGATES = {
    "first_day": F.min,
    "last_day": F.max,
    "failed_on": F.min,
    "power_on_hours": F.max,
}
_AGGREGATES = {**_SPAN_AGGREGATES, "days": bit_or, "row_count": F.sum}
_KEY = ("serial_number", "model", "block")

_DRIVE_SCHEMA = (
    "serial_number string, model string, first_day date, last_day date, days_seen bigint, "
    "failed_on date, power_on_hours bigint, status string"
)


def update_drive_table(
    delivery: DataFrame, delivery_id: str, output: str, buckets: int = SERIAL_BUCKETS
) -> DataFrame:
    """Update ``output/drives`` with the snapshots of one delivery and return the table.

    ``delivery_id``, such as a file path or batch number, makes the load idempotent: a delivery that
    was already loaded is skipped. Timestamps and load order do not matter. Only the buckets of the
    delivery's drives are rewritten, unless it advances the latest day, which all statuses depend on.
    """
    spark = delivery.sparkSession
    bucket = serial_bucket(buckets)
    updates = _merge_aggregates(_to_partial_aggregates(delivery), *_KEY)
    partition_expr = concat_ws("_", bucket, "block")
    aggregates = StoredTable(
        spark, f"{output}/drive_tallies", updates.schema.toDDL(), partition_expr
    )
    drives = StoredTable(spark, f"{output}/drives", _DRIVE_SCHEMA, bucket)

    state = {
        "deliveries": [],
        "latest_day": date.min.isoformat(),
    } | aggregates.manifest().notes
    if delivery_id not in state["deliveries"]:
        updates = checkpoint(updates)
        last_day = updates.agg(F.max("last_day")).first()[0] or date.min
        state["deliveries"].append(delivery_id)
        state["latest_day"] = max(state["latest_day"], last_day.isoformat())
        aggregates.merge(
            updates,
            _KEY,
            lambda old, new: _merge_aggregates(old.union(new), *_KEY),
            **state,
        )

    drive_state = drives.manifest().notes
    since_version = (
        drive_state["tallies_version"]
        if drive_state.get("latest_day") == state["latest_day"]
        else 0
    )
    if stale_buckets := {
        p.partition("_")[0] for p in aggregates.changed_since(since_version)
    }:
        manifest = aggregates.manifest()
        bucket_aggregates = aggregates.read(
            [p for p in manifest.writes if p.partition("_")[0] in stale_buckets]
        )
        rows = _build_drive_rows(
            bucket_aggregates, date.fromisoformat(state["latest_day"])
        )
        drives.replace(
            rows,
            stale_buckets,
            tallies_version=manifest.version,
            latest_day=state["latest_day"],
        )
    return drives.read()


def _to_partial_aggregates(snapshots: DataFrame) -> DataFrame:
    return with_valid_drive_and_day(snapshots).select(
        "serial_number",
        "model",
        day_block("day").alias("block"),
        col("day").alias("first_day"),
        col("day").alias("last_day"),
        when(failed(), col("day")).alias("failed_on"),
        col(POWER_ON_HOURS).alias("power_on_hours"),
        day_bit("day").alias("days"),
        lit(1).cast("bigint").alias("row_count"),
    )


def _merge_aggregates(aggregates: DataFrame, *keys: str) -> DataFrame:
    return aggregates.groupBy(*keys).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in _AGGREGATES.items()]
    )


def _build_drive_rows(aggregates: DataFrame, latest_day: date) -> DataFrame:
    models = (
        _merge_aggregates(aggregates, "serial_number", "model")
        .groupBy("serial_number")
        .agg(most_frequent_model("row_count").alias("model"))
    )
    spans = (
        _merge_aggregates(aggregates, "serial_number", "block")
        .groupBy("serial_number")
        .agg(
            F.sum(bit_count("days")).alias("days_seen"),
            *[agg_fn(name).alias(name) for name, agg_fn in _SPAN_AGGREGATES.items()],
        )
    )
    status = (
        when(col("failed_on").isNotNull(), "failed")
        .when(col("last_day") == latest_day, "active")
        .otherwise("removed")
    )
    return models.join(spans, "serial_number").select(
        "serial_number",
        "model",
        "first_day",
        "last_day",
        "days_seen",
        "failed_on",
        "power_on_hours",
        status.alias("status"),
    )


@query
def drive_lifetimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the drive table from the deliveries before 2026, then update it with the later ones."""
    snapshots = read_snapshots(spark, data_dir)
    output = output or new_folder(spark, "lifetimes")
    before_cutoff = col("delivered_at") < timestamp_ntz_literal(LATER_QUARTER.first)
    update_drive_table(snapshots.filter(before_cutoff), "before 2026", output)
    return update_drive_table(snapshots.filter(~before_cutoff), "since 2026", output)
