"""Ranks, running totals and top-N queries that avoid sorting a large table in one task.

An unpartitioned or heavily skewed window bottlenecks on a single task. Large tables are instead
range-partitioned by the sort order. The window is computed within each range, then offset by the
total of the preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    rank,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from spindlewatch.workspace import checkpoint, fits_single_partition

Order = Sequence[Column | str]


def with_rank(
    df: DataFrame, order_by: Order, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based rank as a bigint. Ties share a rank and leave a gap.

    Without ties this is equivalent to ``row_number``. Tied rows go to the same partition, so if
    most rows tie, count them first and use :func:`with_exclusive_running_total` on the counts.
    """
    return _apply_range_partitioned_window(
        df, order_by, within, {output_col: lit(1)}, lambda _, w: rank().over(w)
    )


def with_exclusive_running_total(
    df: DataFrame,
    order_by: Order,
    weight_col: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of the integer ``weight_col`` over rows that sort strictly before each row."""

    def exclusive_sum(value: Column, window: WindowSpec) -> Column:
        ties = window.rangeBetween(Window.currentRow, Window.currentRow)
        return F.sum(value).over(window) - F.sum(value).over(ties)

    return _apply_range_partitioned_window(
        df, order_by, within, {output_col: col(weight_col)}, exclusive_sum
    )


def with_running_totals(
    df: DataFrame, order_by: Order, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Replace each of the integer ``columns`` with its running total, including tied rows."""
    weights = {name: col(name) for name in columns}
    return _apply_range_partitioned_window(
        df, order_by, within, weights, lambda value, w: F.sum(value).over(w)
    )


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``list_no``. Tasks keep only their local top N."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("list_no", row_number().over(Window.orderBy(*order_by)))


def _apply_range_partitioned_window(
    df: DataFrame,
    order_by: Order,
    within: Sequence[str],
    weights: Mapping[str, Column],
    window_func: Callable[[Column, WindowSpec], Column],
) -> DataFrame:
    def build_window_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return {
            name: window_func(weight, window).cast("bigint")
            for name, weight in weights.items()
        }

    df = checkpoint(df)
    if fits_single_partition(df):
        return df.coalesce(1).withColumns(build_window_columns(*within))

    # Range boundaries are sampled, so checkpoint to give both reads below the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_piece", struct(spark_partition_id().alias("_range"), *within)
        )
    )
    preceding_ranges = (
        Window.partitionBy(*[col("_piece")[key] for key in within])
        .orderBy("_piece._range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = (
        partitioned.groupBy("_piece")
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .withColumns({name: F.sum(name).over(preceding_ranges) for name in weights})
        .dropna("all", subset=list(weights))
        .select("_piece", struct(*weights).alias("_offsets"))
    )
    adjusted_cols = {
        name: col(name) + zeroifnull(col("_offsets")[name]) for name in weights
    }
    return (
        partitioned.withColumns(build_window_columns("_piece"))
        .join(broadcast(offsets), "_piece", "left")
        .withColumns(adjusted_cols)
        .drop("_piece", "_offsets")
    )
