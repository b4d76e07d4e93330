"""Deduplicate to one row per drive and day, so repeated deliveries do not inflate drive-days."""

from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from spindlewatch import filesystem
from spindlewatch.catalog import query
from spindlewatch.functions.parsing import parse, quoted
from spindlewatch.functions.text import non_empty
from spindlewatch.operators.cleaning import has_valid_date
from spindlewatch.operators.key_filter import (
    group_partitions_for_filter,
    flag_key_matches,
)
from spindlewatch.session import allow_unsorted_writes
from spindlewatch.sinks.tables import write_table
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint, new_folder, scratch_folder

KEY = ("serial_number", "date")

# When a drive-day has several versions, keep the one that sorts highest by these columns.
DELIVERY_ORDER = ("delivered_at", "failure", "capacity_bytes", "model")

# Row kinds: unique key, possible duplicate, invalid key. They are integers because a string
# partition column would cost Spark an extra copy of each wide row.
_SINGLE, _CONTESTED, _UNUSABLE = range(3)


def _has_valid_key() -> Column:
    return non_empty("serial_number") & has_valid_date()


def find_duplicate_keys(snapshots: DataFrame) -> DataFrame:
    """Return the valid (serial number, date) keys that have more than one row."""
    return (
        snapshots.groupBy(*KEY)
        .count()
        .filter((col("count") > 1) & _has_valid_key())
        .select(*KEY)
    )


def get_latest_deliveries(rows: DataFrame) -> DataFrame:
    """Return the latest full row per drive and date, with its ``versions`` count. Expects valid keys.

    An aggregate, unlike a window, drops duplicates map-side before the shuffle. Ties on
    :data:`DELIVERY_ORDER` are broken by the remaining columns, never by input order.
    """
    other_columns = [
        name for name in rows.columns if name not in (*KEY, *DELIVERY_ORDER)
    ]
    latest_row = expr(
        f"max(struct({', '.join(map(quoted, (*DELIVERY_ORDER, *other_columns)))}))"
    )
    return (
        rows.groupBy(*KEY)
        .agg(latest_row.alias("kept"), count("*").alias("versions"))
        .select(*KEY, "kept.*", "versions")
        .selectExpr(*map(quoted, rows.columns), "versions")
    )


def run_dedupe(snapshots: DataFrame, output: str) -> DataFrame:
    """Write deduplicated rows to ``output/snapshots``, and rows with invalid keys to ``unusable``.

    Dates are split into ranges whose duplicate keys fit in one key filter. Each range is processed
    independently and becomes one ``from_date`` partition of the table.

    A range's full rows are read once and staged, partitioned by kind. Files of unique rows are moved
    into the table without a rewrite; only the remaining rows are read again.
    """
    spark = snapshots.sparkSession
    path = f"{output}/snapshots"
    duplicate_keys = checkpoint(find_duplicate_keys(snapshots))
    date_ranges = list(
        group_partitions_for_filter(
            dict(duplicate_keys.groupBy("date").count().collect())
        )
    )
    start_dates = [date.min.isoformat(), *(dates[0] for dates in date_ranges[1:])]
    added_columns = {"day": parse("date", "date"), "versions": lit(1).cast("bigint")}
    empty_df = snapshots.withColumns(added_columns).limit(0)

    def read_or_empty(directory: str) -> DataFrame:
        if not filesystem.exists(spark, directory):
            return empty_df
        return spark.read.schema(empty_df.schema).parquet(
            filesystem.escape_glob(directory)
        )

    # Truncate the table by writing an empty DataFrame.
    write_table(empty_df, output, "snapshots", "day")
    allow_unsorted_writes(spark)
    with scratch_folder(spark, f"{output}/_sorting") as scratch_dir:
        for start, end in zip_longest(start_dates, start_dates[1:]):
            in_range = (col("date") >= start) & (
                col("date") < end if end else lit(True)
            )
            rows = snapshots
            if len(start_dates) > 1:
                # Rows with invalid keys are processed with the first range.
                is_valid = _has_valid_key()
                rows = rows.filter(
                    in_range | ~is_valid
                    if start == start_dates[0]
                    else in_range & is_valid
                )
            staging_dir, partition_dir = (
                f"{scratch_dir}/{start}",
                f"{path}/from_date={start}",
            )
            rows = _classify_rows(rows, duplicate_keys.filter(in_range)).withColumns(
                added_columns
            )
            rows.write.parquet(staging_dir, partitionBy="_kind")
            if filesystem.exists(spark, f"{staging_dir}/_kind={_SINGLE}"):
                filesystem.move_directory(
                    spark, f"{staging_dir}/_kind={_SINGLE}", partition_dir
                )
            possible_duplicates = read_or_empty(
                f"{staging_dir}/_kind={_CONTESTED}"
            ).drop("versions")
            get_latest_deliveries(possible_duplicates).write.parquet(
                partition_dir, "append"
            )
        invalid_rows = read_or_empty(
            f"{scratch_dir}/{start_dates[0]}/_kind={_UNUSABLE}"
        )
        write_table(invalid_rows.drop(*added_columns), output, "unusable")
    return read_or_empty(path)


def _classify_rows(snapshots: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add ``_kind``, marking each row's key as invalid, possibly in ``duplicate_keys``, or unique."""
    kind = (
        when(~_has_valid_key(), _UNUSABLE)
        .when(col("_kind"), _CONTESTED)
        .otherwise(_SINGLE)
    )
    return flag_key_matches(snapshots, duplicate_keys, "_kind").withColumn(
        "_kind", kind
    )


@query
def dedupe_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest delivery for each drive and day, with its version count."""
    deduplicated = run_dedupe(
        read_snapshots(spark, data_dir), output or new_folder(spark, "dedupe")
    )
    return deduplicated.select(
        "serial_number",
        "day",
        "model",
        "capacity_bytes",
        "failure",
        "delivered_at",
        "versions",
    )
