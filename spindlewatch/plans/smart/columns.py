"""Exact profiles of the SMART columns."""

from collections.abc import Iterator, Sequence
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spindlewatch.catalog import query
from spindlewatch.operators.cleaning import filter_has_model
from spindlewatch.operators.unpivot import unpivot_readings
from spindlewatch.schema import raw_attributes, raw_column
from spindlewatch.sources.tables import read_snapshots, create_small_dataframe

CORRELATED_COLUMNS = (
    "failure",
    *map(raw_column, (5, 9, 12, 187, 188, 194, 197, 198, 199)),
)

# Sentinel attribute that is never null, so its count is the total row count.
_EVERY_ROW = -1

_BLOCK_BATCHES = 32
_MOMENTS = pa.struct(
    {
        "min": pa.int64(),
        "max": pa.int64(),
        "mean": pa.float64(),
        "variance": pa.float64(),
    }
)
_PAIR_MOMENTS = pa.schema(
    {
        "pair_no": pa.int32(),
        "rows": pa.int64(),
        "a": _MOMENTS,
        "b": _MOMENTS,
        "covariance": pa.float64(),
    }
)


def column_profile(snapshots: DataFrame) -> DataFrame:
    """Compute counts, range, mean and stddev for every SMART column, including all-null ones."""
    names = dict(
        enumerate(name for name in snapshots.columns if name.startswith("smart_"))
    )
    stats = (
        unpivot_readings(snapshots, names, "column_no")
        .groupBy("column_no")
        .agg(
            count("*").alias("filled_rows"),
            count_if(col("reading") == 0).alias("zero_rows"),
            F.min("reading").alias("min_value"),
            F.max("reading").alias("max_value"),
            avg("reading").alias("mean_value"),
            stddev_pop("reading").alias("stddev_value"),
        )
    )
    spark = snapshots.sparkSession
    columns_df = create_small_dataframe(
        spark, names.items(), "column_no int, column_name string"
    )
    null_rows = snapshots.agg(count("*")).scalar() - col("filled_rows")
    return (
        columns_df.join(stats, "column_no", "left")
        .fillna(0, ["filled_rows", "zero_rows"])
        .select(
            "column_name",
            "filled_rows",
            null_rows.alias("null_rows"),
            *stats.columns[2:],
        )
    )


def coverage_by_model(snapshots: DataFrame) -> DataFrame:
    """Compute each reported attribute's non-null fraction per model, and whether it varies."""
    columns = {
        attribute: raw_column(attribute)
        for attribute in raw_attributes(snapshots.columns)
    }
    columns[_EVERY_ROW] = "0"
    varies = F.min("reading") < F.max("reading")
    coverage = col("filled_rows") / F.max("filled_rows").over(
        Window.partitionBy("model")
    )
    return (
        unpivot_readings(filter_has_model(snapshots), columns, "attribute", ["model"])
        .groupBy("model", "attribute")
        .agg(count("*").alias("filled_rows"), varies.alias("varies"))
        .select(
            "model", "attribute", "filled_rows", coverage.alias("coverage"), "varies"
        )
        .where(col("attribute") != _EVERY_ROW)
    )


def correlations(
    snapshots: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    Each task reduces blocks of rows to their moments. A pair's sums of products combine the
    within-block and between-block terms, which is numerically stable for very large readings.
    """
    pair_window = Window.partitionBy("pair_no")
    row_count = col("rows")
    mean_offsets = {
        f"{side}_offset": col(f"{side}.mean")
        - F.sum(row_count * col(f"{side}.mean")).over(pair_window)
        / F.sum(row_count).over(pair_window)
        for side in "ab"
    }

    def sum_products(moment_col: str, left: str, right: str) -> Column:
        return F.sum(
            row_count
            * (col(moment_col) + col(f"{left}_offset") * col(f"{right}_offset"))
        )

    denominator = sqrt(
        sum_products("a.variance", "a", "a") * sum_products("b.variance", "b", "b")
    )
    # Rounding can give a constant column a tiny nonzero variance, so compare min and max instead.
    both_vary = (F.min("a.min") < F.max("a.max")) & (F.min("b.min") < F.max("b.max"))
    correlation = when(
        both_vary, try_divide(sum_products("covariance", "a", "b"), denominator)
    )
    stats = (
        snapshots.select(*(col(name).cast("bigint") for name in sorted(columns)))
        .mapInArrow(_block_moments, from_arrow_schema(_PAIR_MOMENTS))
        .withColumns(mean_offsets)
        .groupBy("pair_no")
        .agg(F.sum(row_count).alias("pair_rows"), correlation.alias("correlation"))
    )
    pairs_df = create_small_dataframe(
        snapshots.sparkSession,
        [
            (pair_no, a, b)
            for pair_no, (a, b) in enumerate(combinations(sorted(columns), 2))
        ],
        "pair_no int, column_a string, column_b string",
    )
    return (
        pairs_df.join(stats, "pair_no", "left").fillna(0, "pair_rows").drop("pair_no")
    )


def _block_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-block moments for each column pair that has rows where both are non-null."""

    def moments(values: np.ndarray) -> dict:
        min_value, max_value = values.min(), values.max()
        return {
            "min": min_value,
            "max": max_value,
            "mean": values.mean(),
            "variance": values.var(),
        }

    while block := list(islice(batches, _BLOCK_BATCHES)):
        columns = [
            (column.fill_null(0).to_numpy(), column.is_valid().to_numpy())
            for column in pa.Table.from_batches(block).columns
        ]
        pairs = []
        for pair_no, ((a, a_valid), (b, b_valid)) in enumerate(
            combinations(columns, 2)
        ):
            if len(indices := np.flatnonzero(a_valid & b_valid)):
                a, b = a[indices], b[indices]
                pair = {
                    "pair_no": pair_no,
                    "rows": len(indices),
                    "a": moments(a),
                    "b": moments(b),
                }
                pairs.append(
                    pair | {"covariance": ((a - a.mean()) * (b - b.mean())).mean()}
                )
        yield pa.RecordBatch.from_pylist(pairs, _PAIR_MOMENTS)


@query
def smart_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each SMART column's completeness, range, mean and standard deviation."""
    return column_profile(read_snapshots(spark, data_dir))


@query
def smart_coverage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the SMART attributes each model reports, and which of them are constant."""
    return coverage_by_model(read_snapshots(spark, data_dir))


@query
def smart_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among SMART readings and the failure flag."""
    return correlations(read_snapshots(spark, data_dir))
