"""Profile a raw data directory, building all reports from one file listing and one scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit, size

from spindlewatch import filesystem
from spindlewatch.catalog import query
from spindlewatch.functions.dates import period_label
from spindlewatch.functions.parsing import parse
from spindlewatch.functions.rates import (
    PROFILE_SUPPORT,
    SCALED_PROFILE_SUPPORT,
    MinimumSupport,
)
from spindlewatch.functions.text import header_text, split_leading_fields
from spindlewatch.operators.totals import checkpoint_totals, total
from spindlewatch.plans.profiling.files import (
    PREVIEW_ROWS,
    extract_core_fields,
    get_first_and_last_paths,
    folder_sizes,
)
from spindlewatch.plans.profiling.headers import explode_header_columns
from spindlewatch.plans.profiling.metrics import (
    mean_terabytes,
    most_frequent,
    write_model_rates,
    write_quarter_rates,
)
from spindlewatch.schema import CORE_COLUMNS
from spindlewatch.sinks.file_tree import restored_tree
from spindlewatch.sinks.reports import run_concurrently, write_report
from spindlewatch.sources.day_files import DAY_FILE_GLOB
from spindlewatch.sources.listing import is_csv, list_files
from spindlewatch.sources.text_lines import FILE_ORDER, scan_lines, count_data_lines
from spindlewatch.workspace import checkpoint, checkpoint_summary, new_folder


def count_raw_lines(lines: DataFrame) -> DataFrame:
    """Count scanned lines by quarter and by raw model, capacity and failure values.

    No cleaning is applied: blank and malformed lines are counted, and quotes are treated as literal
    characters. Numbers are parsed after aggregation, once per distinct string.
    """
    core_field_count = len(CORE_COLUMNS)
    split_lines = lines.withColumn(
        "pieces", split_leading_fields(col("line"), core_field_count + 1)
    )
    counts_by_file = count_data_lines(
        split_lines.withColumns(extract_core_fields("pieces")),
        period_label(col("date")).alias("quarter"),
        "model",
        "capacity_bytes",
        "failure",
        (size("pieces") > core_field_count).alias("has_more_fields"),
    )
    failure = coalesce(parse("failure", "double"), lit(0))
    return (
        counts_by_file.filter(col("lines") > 0)
        .groupBy(*counts_by_file.drop("path", "lines").columns)
        .agg(F.sum("lines").alias("drive_days"))
        .withColumn("failures", failure * col("drive_days"))
    )


def compute_profile_metrics(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute summary metrics from a file listing and the output of :func:`count_raw_lines`."""
    total_bytes, csv_files = files.agg(
        total("size_bytes"), count_if(is_csv(col("path")))
    ).first()
    matches_failure_pattern = (col("failure") == "1") & col("has_more_fields")
    total_capacity = total(parse("capacity_bytes", "double") * col("drive_days"))
    return counts.agg(
        lit(total_bytes).cast("bigint").alias("total_bytes"),
        lit(csv_files).cast("bigint").alias("csv_files"),
        total("drive_days").alias("row_count"),
        count_distinct("model").alias("unique_models"),
        total("drive_days", parse("failure", "double") == 1).alias("failure_count"),
        total("drive_days", matches_failure_pattern).alias("pattern_failure_count"),
        mean_terabytes(total_capacity, total("drive_days")).alias(
            "average_capacity_tb"
        ),
    )


def run_profile(
    spark: SparkSession,
    root: str,
    output: str,
    support: MinimumSupport = PROFILE_SUPPORT,
) -> DataFrame:
    """Profile files under ``root``, overwrite the reports in ``output``, and return the metrics."""
    files, counts = run_concurrently(
        spark,
        lambda: checkpoint_summary(list_files(spark, root)),
        lambda: checkpoint_totals(
            count_raw_lines(scan_lines(spark, DAY_FILE_GLOB, root))
        ),
    )

    def write_metrics() -> DataFrame:
        metrics = checkpoint(compute_profile_metrics(files, counts.rows))
        write_report(metrics, output, "figures")
        return metrics

    def write_top_values(name: str, column: str) -> None:
        write_report(most_frequent(counts.rows, column), output, name, ["list_no"])

    metrics, *_ = run_concurrently(
        spark,
        write_metrics,
        lambda: write_report(folder_sizes(files), output, "folder_sizes", ["list_no"]),
        lambda: _write_preview(files, root, output),
        lambda: write_top_values("top_models", "model"),
        lambda: write_top_values("top_capacities", "capacity_bytes"),
        lambda: write_model_rates(counts, output, support),
        lambda: write_quarter_rates(counts.rows, output),
    )
    return metrics


def _write_preview(files: DataFrame, root: str, output: str) -> None:
    """Write the first file's header and head and the last file's tail, reading only those files."""
    spark = files.sparkSession

    def write_sample(name: str, path: str | None, from_start: bool) -> DataFrame:
        """Write a head or tail sample. Take one extra line and skip the first to omit the header."""
        lines = scan_lines(spark, [filesystem.escape_glob(path)] if path else [], root)
        sample = checkpoint(
            lines.orderBy(*FILE_ORDER, ascending=from_start).limit(PREVIEW_ROWS + 1)
        )
        fields = split_leading_fields(col("line"), len(CORE_COLUMNS))
        rows = sample.orderBy(*FILE_ORDER).offset(1).limit(PREVIEW_ROWS)
        write_report(
            rows.withColumns(extract_core_fields(fields)).select(*CORE_COLUMNS),
            output,
            name,
        )
        return sample

    first_path, last_path = get_first_and_last_paths(files)
    head, _ = run_concurrently(
        spark,
        lambda: write_sample("first_rows", first_path, from_start=True),
        lambda: write_sample("last_rows", last_path, from_start=False),
    )
    header = (
        head.orderBy(*FILE_ORDER)
        .limit(1)
        .select(header_text(col("line")).alias("header"))
    )
    write_report(header, output, "header")
    write_report(
        explode_header_columns(header).drop("header"), output, "columns", ["column_no"]
    )


@query
def dataset_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the raw files' size, rows, models, failures and mean capacity, saving all reports."""
    output = output or new_folder(spark, "profile")
    with restored_tree(spark, data_dir) as root:
        return run_profile(spark, root, output, SCALED_PROFILE_SUPPORT)
