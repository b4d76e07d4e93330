"""Reconcile the profile's failure table, the ranked report and its SQL version in a single scan.

The profile uses raw lines while the report parses them as CSV, so quotes, blank lines and
malformed numbers cause discrepancies. Lines are counted by raw and parsed values in one pass.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, zeroifnull

from spindlewatch.catalog import query
from spindlewatch.functions.parsing import parse
from spindlewatch.functions.rates import (
    REPORT_SUPPORT,
    SCALED_REPORT_SUPPORT,
    MinimumSupport,
)
from spindlewatch.functions.text import split_leading_fields
from spindlewatch.operators.ranking import top_n
from spindlewatch.operators.totals import checkpoint_totals, total
from spindlewatch.plans.profiling.files import extract_core_fields
from spindlewatch.plans.profiling.metrics import write_model_rates
from spindlewatch.plans.reliability.report import (
    REPORT_FOLDER,
    REPORTED_COLUMNS,
    SHOWN_ROWS,
    compare_with_manufacturers,
    model_totals,
    worst_models_by_sql,
)
from spindlewatch.schema import CORE_COLUMNS
from spindlewatch.sinks.file_tree import restored_tree
from spindlewatch.sinks.reports import write_report
from spindlewatch.sources.day_files import (
    DAY_FILE_GLOB,
    with_core_strings,
    with_core_types,
)
from spindlewatch.sources.tables import create_small_dataframe
from spindlewatch.sources.text_lines import scan_lines, count_data_lines
from spindlewatch.workspace import checkpoint, checkpoint_summary, new_folder

log = logging.getLogger(__name__)


def run_reconciliation(
    lines: DataFrame, output: str, support: MinimumSupport = REPORT_SUPPORT
) -> DataFrame:
    """Write all three results for the scanned day files and return a per-model comparison.

    Results go to ``profile``, ``report`` and ``sql`` under ``output``. The ``sql/agreement`` report
    records whether every row of the SQL result is also in the ranked report.
    """
    line_counts = checkpoint_summary(_count_raw_and_parsed(lines))
    profile_totals = checkpoint_totals(_raw_model_totals(line_counts))
    report_totals = checkpoint_totals(
        model_totals(with_core_types(line_counts), weight="lines")
    )
    ranked = checkpoint(compare_with_manufacturers(report_totals, support))
    sql_result = worst_models_by_sql(
        lines.sparkSession, support, totals=report_totals.rows
    )
    sql_ranked = checkpoint(
        top_n(sql_result, [desc_nulls_last("afr_percent"), "model"], SHOWN_ROWS)
    )
    sql_matches = (
        sql_ranked.drop("list_no").subtract(ranked.select(sql_result.columns)).isEmpty()
    )
    log.log(
        logging.INFO if sql_matches else logging.ERROR,
        "SQL and report agree: %s",
        sql_matches,
    )

    agreement = create_small_dataframe(
        lines.sparkSession, [(sql_matches,)], "sql_equals_report boolean"
    )
    write_model_rates(profile_totals, f"{output}/profile", support)
    write_report(ranked, f"{output}/report", REPORT_FOLDER, ["afr_rank", "model"])
    write_report(sql_ranked, f"{output}/sql", "worst_models", ["list_no"])
    write_report(agreement, f"{output}/sql", "agreement")

    parsed_totals = report_totals.rows.select(profile_totals.rows.columns)
    days_match = col("profile_days") == col("report_days")
    failures_match = col("profile_failures") == zeroifnull("report_failures")
    return (
        profile_totals.rows.toDF("model", "profile_days", "profile_failures")
        .join(
            parsed_totals.toDF("model", "report_days", "report_failures"),
            "model",
            "full",
        )
        .fillna(0, ["profile_days", "profile_failures", "report_days"])
        .withColumn("agrees", days_match & failures_match)
        .join(ranked.select("model", "afr_rank"), "model", "left")
        .join(
            sql_ranked.select("model", col("list_no").alias("sql_list_no")),
            "model",
            "left",
        )
    )


def _count_raw_and_parsed(lines: DataFrame) -> DataFrame:
    raw_fields = extract_core_fields("pieces")
    split_lines = lines.withColumn(
        "pieces", split_leading_fields(col("line"), len(CORE_COLUMNS))
    )
    per_file_counts = count_data_lines(
        with_core_strings(split_lines),
        *(raw_fields[name].alias(f"written_{name}") for name in ("model", "failure")),
        *REPORTED_COLUMNS,
    )
    group_cols = per_file_counts.drop("path", "lines").columns
    return (
        per_file_counts.filter(col("lines") > 0)
        .groupBy(*group_cols)
        .agg(F.sum("lines").alias("lines"))
    )


def _raw_model_totals(line_counts: DataFrame) -> DataFrame:
    return line_counts.groupBy(col("written_model").alias("model")).agg(
        F.sum("lines").alias("drive_days"),
        total(parse("written_failure", "double") * col("lines")).alias("failures"),
    )


@query
def study_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the profile, the ranked report and its SQL version for each model."""
    output = output or new_folder(spark, "reconciliation")
    with restored_tree(spark, data_dir) as root:
        lines = scan_lines(spark, DAY_FILE_GLOB, root)
        return run_reconciliation(lines, output, SCALED_REPORT_SUPPORT)
