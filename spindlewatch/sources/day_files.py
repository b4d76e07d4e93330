"""Read raw daily CSV files (one per feed and day) by column position."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get

from spindlewatch.functions.parsing import parse
from spindlewatch.functions.text import csv_fields, leading_fields_text
from spindlewatch.schema import CORE_COLUMNS, CORE_TYPES
from spindlewatch.sources.text_lines import Globs, scan_lines, without_headers

# Daily files are stored at quarter/feed/day.csv under the data root.
DAY_FILE_GLOB = "*/*/*.csv"
_DAY_FILE_PATH = r"^[^/]*/[^/]*/[^/]*\.csv\z"

# Each file has one header row, and quotes inside a quoted field are escaped by doubling.
CSV_DIALECT = {"header": "true", "escape": '"'}


def is_day_file(path: Column) -> Column:
    """Check whether a relative path matches :data:`DAY_FILE_GLOB`."""
    return path.rlike(_DAY_FILE_PATH)


def read_day_files(
    spark: SparkSession, globs: Globs, root: str | None = None
) -> DataFrame:
    """Apply :func:`parse_core_rows` to CSV files matching ``globs``, under ``root`` if given."""
    return parse_core_rows(scan_lines(spark, globs, root))


def parse_core_rows(lines: DataFrame) -> DataFrame:
    """Parse a scan into ``path`` and the five core columns, skipping headers and empty lines.

    Header names are ignored. Missing, empty or unparsable fields become null and the row is kept.
    Each line is first truncated after its fifth field, so any field count is accepted. Spark's CSV
    reader is not used because it drops whitespace-only lines, treats any carriage return as a line
    ending, and stops at a line with too many fields.
    """
    data_lines = without_headers(
        lines, leading_fields_text(col("line"), len(CORE_TYPES))
    )
    return with_core_types(
        with_core_strings(data_lines.filter(col("line") != ""))
    ).drop("line")


def with_core_strings(lines: DataFrame) -> DataFrame:
    """Add the core columns as strings, taken from the first five fields of each ``line``."""
    fields = csv_fields(leading_fields_text(col("line"), len(CORE_COLUMNS)))
    string_columns = {
        name: get("fields", index) for index, name in enumerate(CORE_COLUMNS)
    }
    return lines.withColumn("fields", fields).withColumns(string_columns).drop("fields")


def with_core_types(df: DataFrame) -> DataFrame:
    """Convert the core columns present in ``df`` from strings to their schema types."""
    present_columns = [name for name in CORE_COLUMNS if name in df.columns]
    return df.withColumns(
        {name: parse(name, CORE_TYPES[name]) for name in present_columns}
    )
