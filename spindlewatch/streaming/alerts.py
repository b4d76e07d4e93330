"""Streaming alerts for SMART counter jumps and vault failures, and failure warning lead times."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_or,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    size,
    trunc,
    try_subtract,
    unix_date,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.dates import month_label
from spindlewatch.functions.day_sets import WORD_BITS, set_bit_positions, bit_mask
from spindlewatch.functions.numbers import floor_div
from spindlewatch.functions.rates import failed
from spindlewatch.operators.cleaning import with_valid_drive_and_day
from spindlewatch.operators.drives import (
    aggregate_drive_days,
    max_readings,
    pair_consecutive_readings,
)
from spindlewatch.plans.fleet.vaults import failures_in_vaults
from spindlewatch.schema import MEDIA_ATTRIBUTES, WARNING_ATTRIBUTES, raw_column
from spindlewatch.sources.tables import SNAPSHOTS, stream_table
from spindlewatch.streaming.runner import StreamJob, StreamTarget
from spindlewatch.workspace import checkpoint_to_parquet, new_folder, scratch_folder

DAYS_PER_WEEK = 7

_DRIVE_WEEK = ["serial_number", "week"]
_ALERT_KEY = ["serial_number", "attribute", "day"]
_ALERT_SCHEMA = (
    "serial_number string, attribute int, day date, reading bigint, increase bigint, "
    "withdrawn boolean, week date"
)


def find_counter_jumps(
    drive_days: DataFrame, attributes: Sequence[int], min_increase: int
) -> DataFrame:
    """Find increases of ``min_increase`` or more between consecutive readings within a week."""
    increase = try_subtract("reading", "previous_reading")
    return (
        pair_consecutive_readings(drive_days, attributes)
        .filter(datediff("day", "previous_day") <= DAYS_PER_WEEK)
        .select(*_ALERT_KEY, "reading", increase.alias("increase"))
        .filter(col("increase") >= min_increase)
    )


def start_smart_alerts(
    snapshots: DataFrame,
    target: StreamTarget,
    attributes: Sequence[int] = MEDIA_ATTRIBUTES,
    min_increase: int = 10,
) -> StreamJob:
    """Start a stream that updates ``smart_alerts``, withdrawing alerts invalidated by late data.

    A late reading can fall between any two others, so all are appended to the ``readings`` table.
    It can only affect alerts in its own week and the next, so only those weeks are recomputed.
    Readings are aggregated by maximum, so appending a batch twice does not change the result.
    """
    spark = snapshots.sparkSession
    columns = [raw_column(attribute) for attribute in attributes]
    counters_ddl = ", ".join(f"{name} bigint" for name in columns)
    schema = f"serial_number string, day date, {counters_ddl}, week date"
    readings = target.table(spark, "readings", schema, col("week"))
    alerts = target.table(spark, "smart_alerts", _ALERT_SCHEMA, col("week"))

    def compute_alerts(drive_days: DataFrame) -> DataFrame:
        jumps = find_counter_jumps(drive_days, attributes, min_increase)
        return _with_week(jumps).withColumn("withdrawn", lit(False))

    def compute_changes(new_readings: DataFrame, scratch_dir: str) -> DataFrame:
        weeks = checkpoint_to_parquet(
            new_readings.select(*_DRIVE_WEEK).distinct(), scratch_dir
        )
        input_weeks = _shift_weeks(weeks, -1, 0, 1)
        affected_weeks = _shift_weeks(weeks, 0, 1)
        drive_days = (
            readings.read(readings.rows_per_part(input_weeks))
            .join(input_weeks, _DRIVE_WEEK, "left_semi")
            .unionByName(new_readings)
            .groupBy("serial_number", "day")
            .agg(*max_readings(attributes))
        )
        active_alerts = compute_alerts(drive_days).join(
            affected_weeks, _DRIVE_WEEK, "left_semi"
        )
        active_alerts = checkpoint_to_parquet(active_alerts, scratch_dir)
        existing_alerts = alerts.read(alerts.rows_per_part(affected_weeks)).join(
            affected_weeks, _DRIVE_WEEK, "semi"
        )
        withdrawn_alerts = existing_alerts.join(active_alerts, _ALERT_KEY, "left_anti")
        return active_alerts.unionByName(
            withdrawn_alerts.withColumn("withdrawn", lit(True))
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_folder(spark) as scratch_dir:
            new_readings = _with_week(
                aggregate_drive_days(batch, *max_readings(attributes))
            )
            new_readings = checkpoint_to_parquet(new_readings, scratch_dir)
            is_first_batch = not readings.manifest().version
            alerts.upsert(
                (
                    compute_alerts(new_readings)
                    if is_first_batch
                    else compute_changes(new_readings, scratch_dir)
                ),
                _ALERT_KEY,
            )
            readings.append(new_readings)

    rows = snapshots.select("serial_number", "date", *columns).dropna(
        "all", subset=columns
    )
    return StreamJob(
        [target.each_batch(rows, "smart_alerts", process_batch)],
        lambda: alerts.read()
        .filter(~col("withdrawn"))
        .select(*_ALERT_KEY, "reading", "increase"),
    )


def _with_week(df: DataFrame) -> DataFrame:
    """Add the ``week`` partition column: the Monday of the week containing ``day``."""
    return df.withColumn("week", trunc("day", "week"))


def _shift_weeks(drive_weeks: DataFrame, *offsets: int) -> DataFrame:
    week_starts = array(
        *[date_add("week", DAYS_PER_WEEK * offset) for offset in offsets]
    )
    return _with_week(
        drive_weeks.select("serial_number", explode(week_starts).alias("day"))
    )


def start_vault_alerts(
    snapshots: DataFrame,
    target: StreamTarget,
    days: int = DAYS_PER_WEEK,
    min_drives: int = 3,
) -> StreamJob:
    """Start a stream that upserts clusters of drive failures into ``vault_alerts``.

    An alert is a sliding window of ``days`` with at least ``min_drives`` failed drives in a vault.
    The state holds only failures, a tiny fraction of the rows. Counts never decrease, so alerts
    are never withdrawn.
    """
    window_ends = sequence("day", date_add("day", days - 1))
    windows = (
        failures_in_vaults(snapshots)
        .select("vault_id", explode(window_ends).alias("last_day"), "serial_number")
        .dropDuplicates()
        .groupBy("vault_id", "last_day")
        .agg(count("*").alias("failed_drives"))
        .filter(col("failed_drives") >= min_drives)
    )
    month = month_label(col("last_day"))
    return target.upsert(windows, "vault_alerts", ["vault_id", "last_day"], month)


def start_warning_match(
    snapshots: DataFrame, target: StreamTarget, days: int = 14
) -> StreamJob:
    """Start a stream that matches each failure to the warnings in the preceding ``days``.

    Results are upserted into ``failure_warnings``. The state is two bitmaps per block of days, one
    for failures and one for warnings, and only for drives that have either. Each bitmap starts
    ``days`` before its block, so it covers the lookback window of every failure in the block, and
    a warning may arrive before or after its failure.
    """
    if not 0 < days <= WORD_BITS // 2:
        raise ValueError(f"days must be between 1 and {WORD_BITS // 2}")
    block_days = WORD_BITS - days
    epoch_day = unix_date("day")
    has_warning = greatest(*map(raw_column, WARNING_ATTRIBUTES)) > 0
    blocks = sequence(
        floor_div(epoch_day, block_days), floor_div(epoch_day + days, block_days)
    )
    bitmap_start = (col("block") * block_days - days).cast("int")
    bit_pos = epoch_day - bitmap_start
    bitmaps = (
        with_valid_drive_and_day(snapshots.filter(has_warning | failed()))
        .withColumn("block", explode(blocks))
        .groupBy("serial_number", "block")
        .agg(
            bit_or(when(has_warning, bit_mask(bit_pos)).otherwise(0)).alias("warnings"),
            bit_or(when(failed() & (bit_pos >= days), bit_mask(bit_pos))).alias(
                "failures"
            ),
        )
    )
    failure_pos = col("failure_place")
    prior_warnings = F.filter(
        set_bit_positions("warnings"),
        lambda pos: pos.between(failure_pos - days, failure_pos - 1),
    )
    matches = (
        bitmaps.dropna(subset="failures")
        .withColumn("failure_place", explode(set_bit_positions("failures")))
        .select(
            "serial_number",
            date_from_unix_date(bitmap_start + failure_pos).alias("failed_on"),
            size(prior_warnings).cast("bigint").alias("warning_days"),
            (failure_pos - array_min(prior_warnings)).alias("lead_days"),
        )
    )
    month = month_label(col("failed_on"))
    return target.upsert(
        matches, "failure_warnings", ["serial_number", "failed_on"], month
    )


@query
def stream_smart_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on drives whose bad-sector or error counters jump between consecutive readings."""
    target = StreamTarget(output or new_folder(spark, "smart-alerts"))
    return start_smart_alerts(stream_table(spark, data_dir, SNAPSHOTS), target).finish()


@query
def stream_vault_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on vaults with three or more failed drives within seven days."""
    target = StreamTarget(output or new_folder(spark, "vault-alerts"))
    return start_vault_alerts(stream_table(spark, data_dir, SNAPSHOTS), target).finish()


@query
def stream_warning_to_failure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each failure to the SMART warnings of the preceding two weeks to measure lead time."""
    target = StreamTarget(output or new_folder(spark, "failure-warnings"))
    return start_warning_match(
        stream_table(spark, data_dir, SNAPSHOTS), target
    ).finish()
