"""Schema drift checks for day file headers. Reading by position requires a stable column order."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    lag,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
)

from spindlewatch.catalog import query
from spindlewatch.functions.text import header_text, coalesce_text
from spindlewatch.schema import CORE_COLUMNS
from spindlewatch.sinks.reports import write_report
from spindlewatch.sources.listing import is_csv
from spindlewatch.sources.tables import LINES, read_table
from spindlewatch.workspace import checkpoint, new_folder

log = logging.getLogger(__name__)


def file_headers(lines: DataFrame) -> DataFrame:
    """Return the ``path`` and ``header`` of every CSV file in a line table."""
    first_lines = lines.filter((col("line_no") == 1) & is_csv(col("path")))
    return first_lines.select("path", header_text(col("line")).alias("header"))


def explode_header_columns(headers: DataFrame) -> DataFrame:
    """Explode ``header`` into one row per column, adding ``column_no`` and ``column_name``."""
    fields = posexplode(split("header", ",")).alias("column_no", "column_name")
    return headers.select("*", fields).withColumn("column_no", col("column_no") + 1)


def list_layouts(headers: DataFrame) -> DataFrame:
    """List the columns of each distinct header, with its first file and file count."""
    layouts = headers.groupBy("header").agg(
        F.min("path").alias("first_path"), F.count("*").alias("files")
    )
    return explode_header_columns(layouts).select(
        "first_path", "column_no", "column_name", "files"
    )


def header_drift(headers: DataFrame) -> DataFrame:
    """Check each file's leading columns and diff its header against the folder's previous file."""
    folder_window = Window.partitionBy(regexp_replace("path", r"[^/]*\z", "")).orderBy(
        "path"
    )
    with_previous = headers.select(
        "path",
        split("header", ",").alias("names"),
        lag("path").over(folder_window).alias("previous_path"),
        split(lag("header").over(folder_window), ",").alias("previous_names"),
    )

    def format_difference(left: str, right: str) -> Column:
        return coalesce_text(array_join(sort_array(array_except(left, right)), ","), "")

    return with_previous.select(
        "path",
        size("names").alias("column_count"),
        (F.slice("names", 1, len(CORE_COLUMNS)) == lit(list(CORE_COLUMNS))).alias(
            "leading_ok"
        ),
        "previous_path",
        format_difference("names", "previous_names").alias("added"),
        format_difference("previous_names", "names").alias("removed"),
    )


def run_header_check(lines: DataFrame, output: str) -> DataFrame:
    """Check headers, listing files with unexpected leading columns in ``output/unsafe_files``."""
    drift = checkpoint(header_drift(file_headers(lines)))
    unsafe_files = drift.filter(~col("leading_ok")).select("path", "column_count")
    write_report(unsafe_files, output, "unsafe_files", ["path"])
    if count := unsafe_files.count():
        log.warning(
            "%d files are unsafe to read by position; see %s/unsafe_files",
            count,
            output,
        )
    return drift


@query
def schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column names and positions of every header layout in the day files."""
    return list_layouts(file_headers(read_table(spark, data_dir, LINES)))


@query
def header_drift_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each day file's leading columns and report added or removed columns."""
    lines = read_table(spark, data_dir, LINES)
    return run_header_check(lines, output or new_folder(spark, "header-check"))
