"""Profiling metrics over uncleaned rows.

The reports take pre-aggregated counts, where each row represents ``drive_days`` drive-days. This
lets them work on both typed snapshots and raw text, and a single scan can feed all of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, try_divide

from spindlewatch.catalog import query
from spindlewatch.functions.dates import ANALYSIS_QUARTERS, Period, period_label
from spindlewatch.functions.numbers import BYTES_PER_TB, WIDE_INTEGER
from spindlewatch.functions.rates import (
    PROFILE_SUPPORT,
    SCALED_PROFILE_SUPPORT,
    MinimumSupport,
    annualized_rate,
)
from spindlewatch.functions.text import coalesce_text
from spindlewatch.operators.ranking import top_n, with_rank
from spindlewatch.operators.totals import (
    CheckpointedTotals,
    roll_up_totals,
    count_exposure,
    checkpoint_totals,
    total,
)
from spindlewatch.sinks.reports import write_report
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint, new_folder

RATE = "annualized_failure_rate_percent"
TOP_N = 20


def aggregate_counts(snapshots: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``drive_days`` and ``failures`` by key, treating null models as empty strings."""
    return (
        snapshots.fillna({"model": "", "failure": 0})
        .groupBy(*keys)
        .agg(count("*").alias("drive_days"), F.sum("failure").alias("failures"))
    )


def aggregate_counts_by_period(
    snapshots: DataFrame, periods: Sequence[Period] = ANALYSIS_QUARTERS
) -> DataFrame:
    """Apply :func:`aggregate_counts` by ``quarter``: the unparsed date's period, or ``other``."""
    return aggregate_counts(
        snapshots, period_label(col("date"), periods).alias("quarter")
    )


def value_counts(counts: DataFrame, column: str) -> DataFrame:
    """Sum ``drive_days`` for each distinct value of ``column``."""
    return counts.groupBy(column).agg(F.sum("drive_days").alias("drive_days"))


def most_frequent(counts: DataFrame, column: str, limit: int = TOP_N) -> DataFrame:
    """Return the most frequent values of ``column``, breaking ties by descending string value."""
    string_value = coalesce_text(col(column).cast("string"), "")
    return top_n(
        value_counts(counts, column), [desc("drive_days"), string_value.desc()], limit
    )


def write_model_rates(
    counts: CheckpointedTotals, output: str, support: MinimumSupport = PROFILE_SUPPORT
) -> DataFrame:
    """List the well-observed models, worst first, in ``output/failure_rate_by_model``."""
    model_rates = roll_up_totals(counts.rows.groupBy("model")).withColumn(
        RATE, annualized_rate()
    )
    eligible_models = model_rates.filter(counts.well_observed(support))
    order = [desc(RATE), "model"]
    write_report(eligible_models, output, "failure_rate_by_model", order)
    ranked = with_rank(eligible_models, order, "list_no")
    return ranked.withColumn("list_no", col("list_no").cast("int"))


def write_quarter_rates(counts: DataFrame, output: str) -> DataFrame:
    """Write the fleet's failure rate per ``quarter`` to ``output/failure_rate_by_quarter``."""
    rates = checkpoint(
        roll_up_totals(counts.groupBy("quarter")).withColumn(RATE, annualized_rate())
    )
    write_report(rates, output, "failure_rate_by_quarter", ["quarter"])
    return rates


def mean_terabytes(total_bytes: Column, row_count: Column) -> Column:
    """Return the mean capacity in terabytes, or null if there are no rows."""
    return try_divide(total_bytes.cast("double"), row_count) / BYTES_PER_TB


def capacity_totals(counts: DataFrame) -> DataFrame:
    """Compute exact total bytes, and mean capacity with and without invalid values.

    Wide decimal arithmetic runs once per distinct capacity instead of once per row.
    """
    weighted_bytes = col("capacity_bytes").cast(WIDE_INTEGER) * col("drive_days")
    is_valid = col("capacity_bytes") > 0
    return counts.agg(
        total("drive_days").alias("row_count"),
        total(weighted_bytes).alias("total_bytes"),
        mean_terabytes(total(weighted_bytes), total("drive_days")).alias(
            "average_capacity_tb"
        ),
        total("drive_days", is_valid).alias("valid_rows"),
        mean_terabytes(
            total(weighted_bytes, is_valid), total("drive_days", is_valid)
        ).alias("valid_average_tb"),
    )


def compute_summary_metrics(snapshots: DataFrame) -> DataFrame:
    """Compute row count, distinct models, failures and mean capacity in a single pass."""
    counts = count_exposure(snapshots.fillna({"model": ""}), "model", "capacity_bytes")
    weighted_bytes = col("capacity_bytes").cast(WIDE_INTEGER) * col("drive_days")
    return counts.agg(
        total("drive_days").alias("row_count"),
        count_distinct("model").alias("unique_models"),
        total("failures").alias("failure_count"),
        mean_terabytes(total(weighted_bytes), total("drive_days")).alias(
            "average_capacity_tb"
        ),
    )


def as_metric_rows(metrics: DataFrame) -> DataFrame:
    """Unpivot a single row of metrics into ``metric`` and ``value`` columns."""
    return metrics.unpivot([], metrics.columns, "metric", "value")


@query
def afr_by_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank models with enough data by descending failure rate on uncleaned rows; save as CSV."""
    counts = checkpoint_totals(
        aggregate_counts(read_snapshots(spark, data_dir), "model")
    )
    output = output or new_folder(spark, "model-rates")
    return write_model_rates(counts, output, SCALED_PROFILE_SUPPORT)


@query
def afr_by_quarter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the fleet's failure rate per analysis quarter and for other dates; save as CSV."""
    counts = aggregate_counts_by_period(read_snapshots(spark, data_dir))
    return write_quarter_rates(counts, output or new_folder(spark, "quarter-rates"))


@query
def model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drive-days for every raw model name, with no minimum support."""
    return value_counts(
        aggregate_counts(read_snapshots(spark, data_dir), "model"), "model"
    )


@query
def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 drive models with the most drive-days."""
    return most_frequent(
        aggregate_counts(read_snapshots(spark, data_dir), "model"), "model"
    )


@query
def top_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent drive capacities, including invalid values."""
    top = most_frequent(
        aggregate_counts(read_snapshots(spark, data_dir), "capacity_bytes"),
        "capacity_bytes",
    )
    return top.select("list_no", "capacity_bytes", "drive_days")


@query
def average_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean drive capacity with and without invalid values, and exact total bytes."""
    return capacity_totals(
        aggregate_counts(read_snapshots(spark, data_dir), "capacity_bytes")
    )


@query
def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot count, distinct models, failures and mean capacity, one metric per row."""
    return as_metric_rows(compute_summary_metrics(read_snapshots(spark, data_dir)))
