"""Raw file profiling: folder sizes, head and tail previews, and failure count reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    sequence,
    size,
    split,
    struct,
    substring_index,
)

from spindlewatch.catalog import query
from spindlewatch.functions.parsing import parse
from spindlewatch.functions.text import (
    csv_field,
    split_leading_fields,
    coalesce_text,
    strip_line_ending,
)
from spindlewatch.operators.ranking import with_rank
from spindlewatch.operators.totals import total
from spindlewatch.schema import CORE_COLUMNS
from spindlewatch.sinks.file_tree import restored_tree
from spindlewatch.sources.day_files import DAY_FILE_GLOB, is_day_file
from spindlewatch.sources.listing import is_csv, list_files
from spindlewatch.sources.tables import LINES, read_table
from spindlewatch.sources.text_lines import scan_lines, count_data_lines
from spindlewatch.workspace import checkpoint

# Matches a raw line whose fifth comma-separated field is exactly 1 and is not the last field.
FAILURE_PATTERN = "^[^,]*,[^,]*,[^,]*,[^,]*,1,"

PREVIEW_ROWS = 5


def folder_sizes(files: DataFrame, max_depth: int = 2) -> DataFrame:
    """Count files and bytes under each folder up to ``max_depth``, ranked by ascending size."""
    parts = split("path", "/")
    folders = (
        files.withColumn("depth", explode(sequence(lit(1), lit(max_depth))))
        .filter(col("depth") < size(parts))
        .groupBy(
            array_join(F.slice(parts, 1, col("depth")), "/").alias("folder"), "depth"
        )
        .agg(
            count("*").alias("files"),
            count_if(is_csv(col("path"))).alias("csv_files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    ranked = with_rank(folders, ["total_bytes", "folder"], "list_no")
    return ranked.withColumn("list_no", col("list_no").cast("int"))


def extract_core_fields(fields: Column | str) -> dict[str, Column]:
    """Extract the five core columns from a field array; missing fields become empty strings."""
    return {
        name: coalesce_text(get(fields, index), "")
        for index, name in enumerate(CORE_COLUMNS)
    }


def get_first_and_last_paths(files: DataFrame) -> tuple[str | None, str | None]:
    """Return the paths of the earliest and latest day files, ordered by file name, then path."""
    sort_key = struct(substring_index("path", "/", -1), "path")
    day_files = files.filter(is_day_file(col("path")))
    return tuple(
        day_files.agg(F.min(sort_key)["path"], F.max(sort_key)["path"]).first()
    )


def get_preview_rows(
    lines: DataFrame,
    first_path: str | None,
    last_path: str | None,
    num_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first raw data rows of ``first_path`` and the last ones of ``last_path``."""
    data_lines = lines.filter(col("line_no") > 1)

    def take_sample(side: str, path: str | None, order: Column) -> DataFrame:
        sample = data_lines.filter(col("path") == path).orderBy(order).limit(num_rows)
        return sample.select(lit(side).alias("side"), "line_no", "path", "line")

    samples = take_sample("head", first_path, asc("line_no")).union(
        take_sample("tail", last_path, desc("line_no"))
    )
    fields = split_leading_fields(strip_line_ending(col("line")), len(CORE_COLUMNS))
    return samples.withColumns(extract_core_fields(fields)).drop("line")


def cross_check_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count failures per day file by regex and by CSV parsing, along with mismatched lines.

    The methods disagree when quoting shifts or encloses the failure field, or when a line is
    truncated right after it.
    """
    lines = scan_lines(spark, DAY_FILE_GLOB, root)
    line = col("line")
    counts = count_data_lines(
        lines.withColumn("failure", csv_field(line, CORE_COLUMNS.index("failure"))),
        (line != "").alias("filled"),
        line.rlike(FAILURE_PATTERN).alias("by_pattern"),
        parse("failure", "int").eqNullSafe(1).alias("by_parsing"),
    )
    by_pattern = col("by_pattern")
    by_parsing = col("by_parsing")
    return counts.groupBy("path").agg(
        total("lines", col("filled")).alias("data_lines"),
        total("lines", by_pattern).alias("pattern_failures"),
        total("lines", by_parsing).alias("parsed_failures"),
        total("lines", by_pattern != by_parsing).alias("disagreeing_lines"),
    )


@query
def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes per raw data folder, two levels deep, ranked by size."""
    with restored_tree(spark, data_dir) as root:
        return checkpoint(folder_sizes(list_files(spark, root)))


@query
def file_edge_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the earliest day file and the last five of the latest."""
    lines = read_table(spark, data_dir, LINES)
    return get_preview_rows(
        lines, *get_first_and_last_paths(lines.filter(col("line_no") == 1))
    )


@query
def failure_count_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failure counts from raw text and from parsed fields for each day file."""
    with restored_tree(spark, data_dir) as root:
        return checkpoint(cross_check_failure_counts(spark, root))
