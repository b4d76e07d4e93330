"""Read raw day files by column position with a fixed schema, or by name with schema inference."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, explode

from spindlewatch.catalog import query
from spindlewatch.functions.parsing import quoted
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.operators.named_fields import (
    INFERRED_TYPES,
    OTHER_FIELDS,
    NamedLines,
    header_names_array,
)
from spindlewatch.operators.totals import total
from spindlewatch.sinks.file_tree import restored_tree
from spindlewatch.sinks.tables import write_table
from spindlewatch.sources.day_files import DAY_FILE_GLOB, is_day_file, read_day_files
from spindlewatch.sources.listing import is_csv
from spindlewatch.sources.tables import LINES, read_table, ensure_parallelism
from spindlewatch.workspace import checkpoint, new_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InferredLoad:
    """The inferred type and completeness of all ``columns``, and the stored, typed ``rows``."""

    columns: DataFrame
    rows: DataFrame


def infer_and_store(
    lines: NamedLines, output: str, *lineage_columns: str
) -> InferredLoad:
    """Infer each column's type from all of its values and overwrite the table ``output/typed``.

    Spark's built-in schema inference aligns columns by position, so it mixes them up when headers
    differ between files.
    """
    profile = checkpoint(lines.profile())
    table_columns = profile.filter(
        array_contains(header_names_array(lines.names), col("column_name"))
    )
    types = {row.column_name: row.inferred_type for row in table_columns.collect()}
    return InferredLoad(
        profile, write_table(lines.table(types, lineage_columns), output, "typed")
    )


def run_csv_load(raw_lines: DataFrame, output: str) -> DataFrame:
    """Load plain CSV files with inferred types and return a per-file load summary.

    Repeated header lines are skipped, and columns with an empty name are ignored.
    """
    lines = NamedLines.from_lines(raw_lines, ignored=[""]).without_repeated_headers()
    load = infer_and_store(lines, output, "path", "line_no")
    summary = checkpoint(
        _build_load_summary(load, raw_lines.filter(col("line_no") == 1).select("path"))
    )
    file_count, row_count = summary.agg(count("*"), total("table_rows")).first()
    log.info("loaded %d rows of %d files into %s/typed", row_count, file_count, output)
    return summary


def _build_load_summary(load: InferredLoad, files: DataFrame) -> DataFrame:
    """Count each file's stored rows and its non-null values by type."""
    non_null_terms = {dtype: ["0L"] for dtype in INFERRED_TYPES}
    for name, dtype in load.rows.drop("path", "line_no", OTHER_FIELDS).dtypes:
        non_null_terms[dtype].append(f"INT({quoted(name)} IS NOT NULL)")
    count_exprs = [
        f"{_balanced_sum_sql(terms)} AS {dtype}_values"
        for dtype, terms in non_null_terms.items()
    ]
    column_counts = load.rows.selectExpr("path", "1L AS table_rows", *count_exprs)

    map_keys = load.rows.select(
        "path", explode(F.map_keys(OTHER_FIELDS)).alias("column_name")
    )
    map_counts = join_lookup(map_keys, load.columns, ["column_name"]).selectExpr(
        "path",
        *(
            f"INT(inferred_type = '{dtype}') AS {dtype}_values"
            for dtype in INFERRED_TYPES
        ),
    )
    return (
        column_counts.unionByName(map_counts, allowMissingColumns=True)
        .unionByName(files, allowMissingColumns=True)
        .groupBy("path")
        .agg(*(total(name).alias(name) for name in column_counts.columns[1:]))
    )


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced tree; a 1,000-term chain would overflow the planner's stack."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


@query
def csv_positional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first five columns of wide, malformed day files by position, keeping every row."""
    with restored_tree(spark, data_dir) as root:
        return checkpoint(read_day_files(spark, DAY_FILE_GLOB, root))


@query
def csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the inferred type and completeness of every column in the plain CSV day files."""
    lines = read_table(spark, data_dir, LINES).filter(is_csv(col("path")))
    return NamedLines.from_lines(ensure_parallelism(lines, "path", "line_no")).profile()


@query
def csv_inferred_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the day files with an inferred schema and return a per-file load summary."""
    lines = read_table(spark, data_dir, LINES).filter(is_day_file(col("path")))
    return run_csv_load(
        ensure_parallelism(lines, "path", "line_no"),
        output or new_folder(spark, "csv-load"),
    )
