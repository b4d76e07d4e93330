"""The main report: drive models ranked by failure rate, each compared with its manufacturer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc_nulls_last, lit, when

from spindlewatch.catalog import query
from spindlewatch.functions.manufacturers import (
    MANUFACTURER_PREFIXES,
    PrefixRules,
    manufacturer_of,
)
from spindlewatch.functions.numbers import valid_capacity
from spindlewatch.functions.rates import (
    REPORT_SUPPORT,
    SCALED_REPORT_SUPPORT,
    MinimumSupport,
    annualized_rate,
    round_for_report,
)
from spindlewatch.operators.cleaning import clean, filter_has_model
from spindlewatch.operators.ranking import with_rank
from spindlewatch.operators.totals import (
    CheckpointedTotals,
    roll_up_totals,
    checkpoint_totals,
)
from spindlewatch.sinks.file_tree import restored_tree
from spindlewatch.sinks.reports import write_report
from spindlewatch.sources.day_files import (
    DAY_FILE_GLOB,
    with_core_strings,
    with_core_types,
)
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.sources.text_lines import Globs, scan_lines, count_data_lines
from spindlewatch.workspace import checkpoint, new_folder

REPORT_FOLDER = "failure_rate_by_model"
SHOWN_ROWS = 20
REPORTED_COLUMNS = ("model", "capacity_bytes", "failure")

MODEL_TOTALS_SQL = """
SELECT model, count(*) AS drive_days, sum(failure) AS failures
FROM drives
GROUP BY model
"""

# Derive the fleet total from the per-model totals so the drive-days are scanned only once.
WORST_MODELS_SQL = """
SELECT model, drive_days, failures, round(failures / drive_days * 365 * 100, 4) AS afr_percent
FROM (SELECT *, sum(drive_days) OVER () AS fleet FROM {model_totals})
WHERE drive_days >= :min_drive_days OR drive_days * :one_in >= fleet
ORDER BY afr_percent DESC NULLS LAST, model
LIMIT :length
"""


@dataclass(frozen=True)
class FailureReport:
    """The ranked ``models`` and the unfiltered ``totals`` for all models."""

    models: DataFrame
    totals: CheckpointedTotals


def model_totals(
    snapshots: DataFrame,
    rules: PrefixRules = MANUFACTURER_PREFIXES,
    weight: str | None = None,
) -> DataFrame:
    """Aggregate drive-days, failures and mean valid capacity per model in a single pass.

    The manufacturer depends only on the model, so it is derived after aggregation. ``weight``
    optionally names a column with the number of drive-days each row represents.
    """
    days = col(weight) if weight else lit(1)
    capacity = valid_capacity().cast("double")
    mean_capacity = F.sum(capacity * days) / F.sum(when(capacity.isNotNull(), days))
    totals = (
        filter_has_model(snapshots)
        .groupBy("model")
        .agg(
            F.sum(days).alias("drive_days"),
            F.sum(col("failure") * days).alias("failures"),
            mean_capacity.alias("avg_capacity_bytes"),
        )
    )
    return totals.select(manufacturer_of("model", rules).alias("manufacturer"), "*")


def manufacturer_rates(totals: DataFrame) -> DataFrame:
    """Roll up :func:`model_totals` by manufacturer, including models below minimum support."""
    manufacturer_totals = roll_up_totals(totals.groupBy("manufacturer"))
    return manufacturer_totals.withColumn(
        "afr_percent", round_for_report(annualized_rate())
    )


def rank_models(totals: CheckpointedTotals, support: MinimumSupport) -> DataFrame:
    """Add rounded ``afr_percent`` and ``afr_rank`` (worst first) to models meeting ``support``."""
    eligible = totals.rows.filter(totals.well_observed(support))
    rates = eligible.withColumn("afr_percent", round_for_report(annualized_rate()))
    ranked = with_rank(rates, [desc_nulls_last("afr_percent")], "afr_rank")
    return ranked.withColumn("afr_rank", col("afr_rank").cast("int"))


def build_failure_report(
    snapshots: DataFrame,
    support: MinimumSupport = REPORT_SUPPORT,
    rules: PrefixRules = MANUFACTURER_PREFIXES,
) -> FailureReport:
    """Rank the models that meet minimum support and compare each with its manufacturer baseline."""
    totals = checkpoint_totals(model_totals(snapshots, rules))
    return FailureReport(compare_with_manufacturers(totals, support), totals)


def compare_with_manufacturers(
    totals: CheckpointedTotals, support: MinimumSupport
) -> DataFrame:
    """Rank checkpointed :func:`model_totals` and join them to their manufacturer baselines."""
    # Safe to broadcast: at most one row per prefix rule.
    baselines = broadcast(
        manufacturer_rates(totals.rows).withColumnsRenamed(
            {name: f"mfr_{name}" for name in ("drive_days", "failures", "afr_percent")}
        )
    )
    comparisons = {
        "share_of_mfr_fleet": round_for_report(
            col("drive_days") / col("mfr_drive_days")
        ),
        "afr_vs_mfr_avg": round_for_report(col("afr_percent") - col("mfr_afr_percent")),
    }
    return (
        rank_models(totals, support)
        .join(baselines, "manufacturer")
        .withColumns(comparisons)
    )


def run_failure_report(
    spark: SparkSession,
    input_globs: Globs,
    output: str,
    support: MinimumSupport = REPORT_SUPPORT,
    rules: PrefixRules = MANUFACTURER_PREFIXES,
    root: str | None = None,
    also_by_sql: bool = False,
) -> DataFrame:
    """From raw day files to one CSV file in ``output/failure_rate_by_model``, ordered by rank.

    Prints the number of kept drive-days and the top of the ranking, if asked ``also_by_sql``. The
    files, whose globs may be relative to a ``root``, are read once. Equal lines are counted
    before their numbers are parsed.
    """
    string_fields = with_core_strings(scan_lines(spark, input_globs, root))
    line_counts = with_core_types(
        count_data_lines(string_fields, *REPORTED_COLUMNS).filter(col("lines") > 0)
    )
    totals = checkpoint_totals(model_totals(line_counts, rules, weight="lines"))
    models = checkpoint(compare_with_manufacturers(totals, support))
    sort_cols = ["afr_rank", "model"]
    print(f"Drive-days kept: {totals.drive_days}")
    models.orderBy(*sort_cols).show(SHOWN_ROWS, truncate=False)
    write_report(models, output, REPORT_FOLDER, sort_cols)
    if also_by_sql:
        worst_models_by_sql(spark, support, totals=totals.rows).show(truncate=False)
    return models


def register_drives_view(snapshots: DataFrame) -> None:
    """Register the cleaned snapshots as the temporary view ``drives``."""
    clean(snapshots).createOrReplaceTempView("drives")


def worst_models_by_sql(
    spark: SparkSession,
    support: MinimumSupport = REPORT_SUPPORT,
    limit: int = SHOWN_ROWS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return the models with the highest failure rates among those that meet minimum support.

    Aggregates the ``drives`` view unless precomputed ``totals`` are provided.
    """
    totals = spark.sql(MODEL_TOTALS_SQL) if totals is None else totals
    sql_params = {
        "min_drive_days": support.drive_days,
        "one_in": support.one_in,
        "length": limit,
    }
    return spark.sql(WORST_MODELS_SQL, args=sql_params, model_totals=totals)


@query
def failure_rate_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank models by failure rate from raw day files and compare each with its manufacturer."""
    output = output or new_folder(spark, "failure-report")
    with restored_tree(spark, data_dir) as root:
        return run_failure_report(
            spark, DAY_FILE_GLOB, output, SCALED_REPORT_SUPPORT, root=root
        )


@query
def failure_rate_sql_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 models with the highest failure rates, using Spark SQL."""
    register_drives_view(read_snapshots(spark, data_dir))
    return worst_models_by_sql(spark, SCALED_REPORT_SUPPORT)


@query
def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop snapshots without a model, derive the manufacturer and remove invalid capacities."""
    return clean(read_snapshots(spark, data_dir))


@query
def afr_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates for all manufacturers, including those not in the ranked report."""
    return manufacturer_rates(model_totals(read_snapshots(spark, data_dir)))
