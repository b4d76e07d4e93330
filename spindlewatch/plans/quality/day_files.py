"""File-level checks for issues that would double-count drive-days during a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    lit,
    struct,
    substring,
    substring_index,
    xxhash64,
)

from spindlewatch.catalog import query
from spindlewatch.functions.parsing import parse
from spindlewatch.functions.text import csv_field, is_blank, strip_line_ending
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.operators.totals import total
from spindlewatch.sources.listing import is_csv
from spindlewatch.sources.tables import LINES, read_table
from spindlewatch.workspace import checkpoint


def _data_lines(lines: DataFrame) -> DataFrame:
    line = col("line")
    non_blank = lines.filter(
        is_csv(col("path")) & (col("line_no") > 1) & ~is_blank(line)
    )
    return non_blank.withColumn("line", strip_line_ending(line))


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find CSV files whose data lines duplicate an earlier delivery, with the original's path.

    Line endings are ignored. Each file's 128-bit fingerprint is an order-independent XOR of its
    (line number, line) hashes, which avoids sorting, collecting or comparing files pairwise.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "line_no", "line")) for seed in (0, 1)]
    files = checkpoint(
        _data_lines(lines)
        .groupBy("path")
        .agg(
            count("*").alias("data_lines"),
            array(*hashes).alias("fingerprint"),
            F.max("modified_at").alias("landed_at"),
        )
    )
    originals = (
        files.groupBy("fingerprint")
        .agg(
            F.min(struct("landed_at", "path")).alias("first"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select("fingerprint", col("first.path").alias("original_path"))
    )
    duplicates = join_lookup(files, originals, ["fingerprint"]).filter(
        "path <> original_path"
    )
    return duplicates.select("path", "original_path", "data_lines")


def count_misdated_rows(lines: DataFrame) -> DataFrame:
    """Count rows per CSV file whose date differs from the file date or cannot be parsed.

    The file date is parsed from the file name prefix. If there is no date prefix, it is null and
    no rows are counted as mismatched.
    """
    line = strip_line_ending(col("line"))
    date_counts = (
        lines.filter(is_csv(col("path")))
        .groupBy("path", csv_field(line, 0).alias("date"))
        .agg(count_if((col("line_no") > 1) & (line != "")).alias("count"))
        .withColumn("stem", substring(substring_index("path", "/", -1), 1, 10))
        .withColumns({"file_day": parse("stem", "date"), "day": parse("date", "date")})
    )
    return date_counts.groupBy("path", "file_day").agg(
        total("count").alias("data_lines"),
        total("count", col("day") != col("file_day")).alias("other_day_rows"),
        total("count", col("day").isNull()).alias("undated_rows"),
    )


@query
def resent_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day files that duplicate an earlier file at another path and would be double-counted."""
    return find_resent_files(read_table(spark, data_dir, LINES))


@query
def misdated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day file whose date does not match the date in the file name."""
    return count_misdated_rows(read_table(spark, data_dir, LINES))
