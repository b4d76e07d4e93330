"""Aggregate snapshots to drive-day and drive level.

A shared or placeholder serial number can have any number of rows, but only one per calendar day
after aggregation to drive-days. All windows over a drive's history therefore run on drive-days.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    last,
    lit,
    stack,
    struct,
    unix_date,
    when,
)

from spindlewatch.functions.text import UNKNOWN, non_empty, coalesce_text
from spindlewatch.operators.cleaning import with_valid_drive_and_day
from spindlewatch.operators.totals import total
from spindlewatch.schema import raw_column

# A task needs a few hundred megabytes to group and sort this many rows.
ROWS_PER_TASK = 500_000

# A function that can re-aggregate its own partial results (min, max, sum, bool_or), and its input.
Measure = tuple[Callable[[Column | str], Column], Column | str]


def aggregate_drive_days(snapshots: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` over valid snapshots, one row per ``serial_number`` and ``day``."""
    return aggregate_by_drive(with_valid_drive_and_day(snapshots), "day", *aggregates)


def aggregate_by_drive(rows: DataFrame, day: str, *aggregates: Column) -> DataFrame:
    """Aggregate rows that have a serial number by ``serial_number`` and the given ``day`` column.

    The input is counted, then repartitioned by drive into partitions of about ``ROWS_PER_TASK``.
    Per-drive windows reuse this partitioning, so task count grows with the input while task size
    stays bounded. Hot keys (serials with more rows than that) get map-side partial aggregation
    before any shuffle.
    """
    hot_keys_agg = collect_list(
        when(col("count") > ROWS_PER_TASK, col("serial_number"))
    )
    num_rows, hot_keys = (
        rows.groupBy("serial_number").count().agg(total("count"), hot_keys_agg).first()
    )
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, -(-num_rows // ROWS_PER_TASK)
    )

    def repartition(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "serial_number")

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("serial_number", day).agg(*aggregates)

    if not hot_keys:
        return aggregate(repartition(rows))
    is_hot_key = col("serial_number").isin(hot_keys)
    return repartition(
        aggregate(repartition(rows.filter(~is_hot_key))).union(
            aggregate(rows.filter(is_hot_key))
        )
    )


def max_readings(attributes: Sequence[int]) -> list[Column]:
    """Return a max aggregate for each attribute's raw column, keeping the column name."""
    return [F.max(name).alias(name) for name in map(raw_column, attributes)]


def drive_history_window() -> WindowSpec:
    """Return a per-drive window ordered by day. Range frames are measured in calendar days."""
    return Window.partitionBy("serial_number").orderBy(unix_date("day"))


def previous_reading(col_name: str) -> tuple[Column, Column]:
    """Return the day and value of the drive's previous non-null reading of ``col_name``."""
    window = drive_history_window().rowsBetween(Window.unboundedPreceding, -1)
    reading_day = when(col(col_name).isNotNull(), col("day"))
    return F.max(reading_day).over(window), last(col_name, ignorenulls=True).over(
        window
    )


def pair_consecutive_readings(
    drive_days: DataFrame, attributes: Sequence[int]
) -> DataFrame:
    """Return one row per pair of consecutive non-null readings for each drive and attribute.

    Unpivoting happens last so that all attributes share a single sort of the drive-days.
    """
    lag_cols, stack_args = {}, []
    for attribute, name in zip(attributes, map(raw_column, attributes), strict=True):
        lag_cols[f"{name}_day"], lag_cols[f"{name}_before"] = previous_reading(name)
        stack_args += [lit(attribute), name, f"{name}_day", f"{name}_before"]
    value_cols = ["reading", "previous_day", "previous_reading"]
    unpivoted = stack(lit(len(attributes)), *stack_args).alias("attribute", *value_cols)
    return (
        drive_days.withColumns(lag_cols)
        .select("serial_number", "day", unpivoted)
        .dropna(subset=value_cols)
        .select("serial_number", "attribute", "day", *value_cols)
    )


def most_frequent_model(row_count: str, over: WindowSpec | None = None) -> Column:
    """Select the most frequent model from per-model row counts, breaking ties by smallest name."""
    sort_key = when(
        non_empty("model"), struct((-col(row_count)).alias("rarity"), "model")
    )
    most_frequent = F.min(sort_key) if over is None else F.min(sort_key).over(over)
    return coalesce_text(most_frequent["model"], UNKNOWN)


def summarize_drives(rows: DataFrame, **measures: Measure) -> DataFrame:
    """Return one row per ``serial_number`` with its most frequent ``model`` and the measures."""
    per_model = rows.groupBy("serial_number", "model").agg(
        count("*").alias("_rows"),
        *[agg_func(value).alias(name) for name, (agg_func, value) in measures.items()],
    )
    return per_model.groupBy("serial_number").agg(
        most_frequent_model("_rows").alias("model"),
        *[agg_func(name).alias(name) for name, (agg_func, _) in measures.items()],
    )
