"""Per-drive streaming state: latest status and delivery gap detection."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lead,
    lit,
    struct,
    unix_date,
)

from spindlewatch.catalog import query
from spindlewatch.functions.dates import timestamp_ntz_literal
from spindlewatch.functions.numbers import floor_div
from spindlewatch.functions.rates import failed
from spindlewatch.operators.cleaning import with_valid_drive_and_day, filter_has_serial
from spindlewatch.schema import POWER_ON_HOURS
from spindlewatch.sinks.tables import SERIAL_BUCKETS, serial_bucket
from spindlewatch.sources.tables import SNAPSHOTS, stream_table
from spindlewatch.streaming.runner import StreamJob, StreamTarget
from spindlewatch.workspace import new_folder

_SESSION_SCHEMA = "serial_number string, first_at timestamp_ntz, last_at timestamp_ntz, failed boolean"
_GAP_SCHEMA = "serial_number string, silent_since timestamp_ntz, resumed_at timestamp_ntz, had_failed boolean"


def start_drive_status(
    snapshots: DataFrame, target: StreamTarget, num_buckets: int = SERIAL_BUCKETS
) -> StreamJob:
    """Upsert each drive's latest record into ``drive_status``, by event date, not arrival order.

    The table is the only state. Each micro-batch rewrites only the buckets containing its drives.
    """
    records = with_valid_drive_and_day(snapshots).select(
        "serial_number",
        col("day").alias("last_day"),
        "delivered_at",
        "model",
        "vault_id",
        col(POWER_ON_HOURS).alias("power_on_hours"),
        failed().alias("ever_failed"),
    )
    schema = records.schema.toDDL()
    status_table = target.table(
        snapshots.sparkSession, "drive_status", schema, serial_bucket(num_buckets)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        status_table.merge(
            _get_latest_status(batch_df),
            ["serial_number"],
            lambda old, new: _get_latest_status(old.union(new)),
        )

    streaming_query = target.each_batch(records, "drive_status", process_batch)
    return StreamJob(
        [streaming_query], lambda: status_table.read().drop("delivered_at")
    )


def _get_latest_status(records: DataFrame) -> DataFrame:
    status_struct = struct(*records.drop("serial_number", "ever_failed").columns)
    return (
        records.groupBy("serial_number")
        .agg(
            F.max(status_struct).alias("current"),
            bool_or("ever_failed").alias("ever_failed"),
        )
        .select("serial_number", "current.*", "ever_failed")
    )


def start_delivery_gap_monitor(
    snapshots: DataFrame,
    target: StreamTarget,
    gap_days: int = 3,
    num_buckets: int = SERIAL_BUCKETS,
) -> StreamJob:
    """Track per-drive delivery gaps longer than ``gap_days`` in the ``silences`` table.

    State is stored in ``delivery_spells``, with one row per delivery session (roughly one per
    drive). Each micro-batch extends or merges sessions, and gaps are the intervals between them.
    Only buckets with new deliveries or newly timed-out sessions are rewritten.
    """
    spark = snapshots.sparkSession
    max_gap = lit(timedelta(days=gap_days))
    sessions_table = target.table(
        spark, "delivery_spells", _SESSION_SCHEMA, serial_bucket(num_buckets)
    )
    gaps_table = target.table(
        spark, "silences", _GAP_SCHEMA, serial_bucket(num_buckets)
    )
    # A window of gap_days cannot contain a gap, so only its first and last delivery matter.
    window_id = floor_div(unix_date(col("first_at").cast("date")), gap_days)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_sessions = _aggregate_sessions(batch_df, window_id)
        sessions_table.merge(
            batch_sessions,
            ["serial_number"],
            lambda old, new: _merge_sessions(old.union(new), max_gap),
        )
        progress = {
            "spells_version": 0,
            "now": datetime.min.isoformat(),
        } | gaps_table.manifest().notes
        stale_buckets = sessions_table.changed_since(progress["spells_version"])
        prev_watermark = datetime.fromisoformat(progress["now"])
        watermark = max(
            prev_watermark,
            sessions_table.read(stale_buckets).agg(F.max("last_at")).first()[0]
            or prev_watermark,
        )
        is_expiring = (col("last_at") + max_gap).between(
            timestamp_ntz_literal(prev_watermark), timestamp_ntz_literal(watermark)
        )
        unchanged_sessions = sessions_table.read(
            sessions_table.manifest().writes.keys() - stale_buckets
        )
        stale_buckets |= sessions_table.rows_per_part(
            unchanged_sessions.filter(is_expiring)
        ).keys()
        gaps_df = _find_delivery_gaps(
            sessions_table.read(stale_buckets),
            max_gap,
            timestamp_ntz_literal(watermark),
        )
        gaps_table.replace(
            gaps_df,
            stale_buckets,
            spells_version=sessions_table.manifest().version,
            now=watermark.isoformat(),
        )

    deliveries = filter_has_serial(snapshots).select(
        "serial_number",
        col("delivered_at").alias("first_at"),
        col("delivered_at").alias("last_at"),
        failed().alias("failed"),
    )
    return StreamJob(
        [target.each_batch(deliveries, "silences", process_batch)], gaps_table.read
    )


def _aggregate_sessions(intervals: DataFrame, session_id: Column) -> DataFrame:
    return (
        intervals.withColumn("spell", session_id)
        .groupBy("serial_number", "spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            bool_or("failed").alias("failed"),
        )
        .drop("spell")
    )


def _merge_sessions(sessions: DataFrame, max_gap: Column) -> DataFrame:
    """Merge each drive's sessions that overlap or are at most ``max_gap`` apart."""
    drive_window = Window.partitionBy("serial_number").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        drive_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions.withColumn(
        "after_silence", col("first_at") > prev_max_end + max_gap
    )
    return _aggregate_sessions(flagged_df, count_if("after_silence").over(drive_window))


def _find_delivery_gaps(
    sessions: DataFrame, max_gap: Column, watermark: Column
) -> DataFrame:
    drive_window = Window.partitionBy("serial_number").orderBy("first_at")
    gaps_df = sessions.select(
        "serial_number",
        col("last_at").alias("silent_since"),
        lead("first_at").over(drive_window).alias("resumed_at"),
        bool_or("failed").over(drive_window).alias("had_failed"),
    )
    return gaps_df.filter(
        coalesce("resumed_at", watermark) > col("silent_since") + max_gap
    )


@query
def stream_drive_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the current status of each drive; late rows never overwrite newer state."""
    target = StreamTarget(output or new_folder(spark, "drive-status"))
    return start_drive_status(stream_table(spark, data_dir, SNAPSHOTS), target).finish()


@query
def stream_silent_drives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report delivery gaps over three days, and whether each drive had failed or later resumed."""
    target = StreamTarget(output or new_folder(spark, "silent-drives"))
    return start_delivery_gap_monitor(
        stream_table(spark, data_dir, SNAPSHOTS), target
    ).finish()
