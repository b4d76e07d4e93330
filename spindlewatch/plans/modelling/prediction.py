"""Predict failures from recent drive readings: train before a cutoff date, score on and after it.

To avoid data leakage, a drive-day's features use only the drive's rows up to that day, and
training labels use only outcomes that were already known at the cutoff.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    greatest,
    least,
    lit,
    rint,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.dates import LATER_QUARTER
from spindlewatch.functions.numbers import (
    HOURS_PER_YEAR,
    log_count,
    valid_hours,
    valid_temperature,
)
from spindlewatch.functions.rates import failed
from spindlewatch.operators.cleaning import filter_has_serial
from spindlewatch.operators.drives import (
    aggregate_drive_days,
    max_readings,
    drive_history_window,
)
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.operators.ranking import with_exclusive_running_total
from spindlewatch.schema import WARNING_ATTRIBUTES, raw_column
from spindlewatch.sinks.reports import write_report
from spindlewatch.sinks.tables import write_table
from spindlewatch.sources.tables import read_snapshots, create_small_dataframe
from spindlewatch.workspace import (
    checkpoint,
    checkpoint_to_parquet,
    new_folder,
    scratch_folder,
)

log = logging.getLogger(__name__)

HORIZON_DAYS = 30

# Feature names and their default values, which describe a new, healthy drive.
FEATURE_DEFAULTS = {
    "raised": 0.0,
    "rising": 0.0,
    "growth": 0.0,
    "age_years": 0.0,
    "celsius": 30.0,
}
FEATURES = list(FEATURE_DEFAULTS)

# SMART attributes for reallocated and pending sectors.
BAD_SECTOR_ATTRIBUTES = (5, 197)

_RISING_DAYS, _GROWTH_DAYS = 7, 30

# Clip outliers: packed or corrupt readings can be huge, and values above these caps add no signal.
_MAX_LOG_GROWTH, _MAX_AGE_YEARS = 8.0, 12.0


@dataclass(frozen=True)
class ScoringResult:
    """Scored drive-days (``rows``) and evaluation metrics against actual outcomes (``quality``)."""

    rows: DataFrame
    quality: DataFrame


def health_features(snapshots: DataFrame, cutoff: date) -> DataFrame:
    """Build features and labels for every drive-day before the drive's first failure.

    ``days_left`` is the number of days until failure, capped at the horizon, or null if unknown.
    ``fails`` indicates failure within the horizon. For days before the cutoff, both labels use
    only rows dated before the cutoff.
    """
    day = col("day")
    counters = [col(raw_column(n)) for n in WARNING_ATTRIBUTES]
    drive_days = aggregate_drive_days(
        snapshots,
        bool_or(failed()).alias("failed"),
        F.max(valid_hours()).alias("hours"),
        F.max(valid_temperature()).alias("celsius"),
        *max_readings(WARNING_ATTRIBUTES),
    )

    def counter_increases(days: int) -> list[Column]:
        lookback_window = drive_history_window().rangeBetween(-days, Window.currentRow)
        return [counter - F.min(counter).over(lookback_window) for counter in counters]

    def count_positive(values: list[Column]) -> Column:
        return sum(when(value > 0, 1).otherwise(0) for value in values)

    full_window = drive_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    growth = sum(
        least(log_count(delta), lit(_MAX_LOG_GROWTH))
        for delta in counter_increases(_GROWTH_DAYS)
    )
    age = least(coalesce("hours", lit(0)) / HOURS_PER_YEAR, lit(_MAX_AGE_YEARS))
    features = drive_days.select(
        "serial_number",
        "day",
        count_positive(counters).alias("raised"),
        count_positive(counter_increases(_RISING_DAYS)).alias("rising"),
        # Round to the nearest 0.25 to keep feature cardinality low regardless of fleet size.
        (rint(growth * 4) / 4).alias("growth"),
        (rint(age * 4) / 4).alias("age_years"),
        coalesce("celsius", lit(FEATURE_DEFAULTS["celsius"])).alias("celsius"),
        _has_bad_sectors().alias("bad_sectors"),
        F.min(when(col("failed"), day)).over(full_window).alias("failed_on"),
        when(day < cutoff, F.max(when(day < cutoff, day)).over(full_window))
        .otherwise(F.max(day).over(full_window))
        .alias("seen_until"),
    )
    is_failure_observable = (day >= cutoff) | (col("failed_on") < cutoff)
    days_to_failure = when(is_failure_observable, datediff("failed_on", day))
    fails = (days_to_failure <= HORIZON_DAYS).eqNullSafe(True)
    survives = datediff("seen_until", day) >= HORIZON_DAYS
    return (
        features.filter(col("failed_on").isNull() | (day < col("failed_on")))
        .withColumn("fails", fails)
        .withColumn(
            "days_left", when(fails, days_to_failure).when(survives, HORIZON_DAYS)
        )
        .drop("failed_on", "seen_until")
    )


def run_failure_prediction(
    snapshots: DataFrame, output: str, cutoff: date = LATER_QUARTER.first
) -> ScoringResult:
    """Score the ``risk`` of failure within the horizon and compare it to a warning-count baseline.

    Writes ``risk_model``, the ``risk_scores`` table and both ROC AUCs (``risk_quality``) to
    ``output``. Coefficients are constrained to be non-negative so that a warning sign never lowers
    the risk, which keeps the model plausible when trained on few failures.
    """
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=0.01,
        tol=1e-4,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURES), [0.0] * len(FEATURES)
        ),
    )
    label_col = f"fails_in_{HORIZON_DAYS}d"
    with scratch_folder(snapshots.sparkSession) as scratch_dir:
        features = checkpoint_to_parquet(
            health_features(snapshots, cutoff), scratch_dir
        )
        model = _train(
            estimator,
            features,
            cutoff,
            col("fails"),
            (0.0, 1.0),
            f"{output}/risk_model",
        )
        scores = model.transform(features.filter(col("day") >= cutoff)).select(
            "serial_number",
            "day",
            col("fails").alias(label_col),
            vector_to_array(col("probability"))[1].alias("risk"),
            col("raised").alias("baseline"),
        )
        saved_scores = write_table(scores, output, "risk_scores")
    unpivoted = saved_scores.unpivot(label_col, ["risk", "baseline"], "scorer", "score")
    metrics = _write_quality_report(
        area_under_roc(unpivoted, label_col), output, "risk_quality"
    )
    return ScoringResult(saved_scores.drop("baseline"), metrics)


def run_life_estimate(
    snapshots: DataFrame, output: str, cutoff: date = LATER_QUARTER.first
) -> ScoringResult:
    """Estimate remaining life in days, capped at the horizon, for drives with bad sectors.

    Writes ``life_model``, the ``life_estimates`` table and error metrics (``life_quality``) to
    ``output``. Only the histories of drives that ever report bad sectors are sorted.
    """
    bad_sector_drives = (
        filter_has_serial(snapshots)
        .filter(_has_bad_sectors())
        .select("serial_number")
        .distinct()
    )
    histories = join_lookup(
        snapshots, bad_sector_drives, ["serial_number"], "left_semi"
    )
    estimator = LinearRegression(weightCol="weight", regParam=0.1, solver="normal")
    bounds = (1.0, float(HORIZON_DAYS))
    with scratch_folder(snapshots.sparkSession) as scratch_dir:
        features = checkpoint_to_parquet(
            health_features(histories, cutoff).filter("bad_sectors"), scratch_dir
        )
        model = _train(
            estimator,
            features,
            cutoff,
            col("days_left"),
            bounds,
            f"{output}/life_model",
        )
        predicted_days = greatest(lit(bounds[0]), least("prediction", lit(bounds[1])))
        estimates = model.transform(features.filter(col("day") >= cutoff)).select(
            "serial_number",
            "day",
            col("days_left").alias("actual_days"),
            predicted_days.alias("predicted_days"),
        )
        saved_estimates = write_table(estimates, output, "life_estimates")
    error = col("predicted_days") - col("actual_days")
    stddev_product = stddev_pop("predicted_days") * stddev_pop("actual_days")
    metrics = saved_estimates.dropna(subset="actual_days").agg(
        count("*").alias("known_outcomes"),
        avg(error * error).alias("mean_squared_error"),
        var_pop("actual_days").alias("variance"),
        try_divide(covar_pop("predicted_days", "actual_days"), stddev_product).alias(
            "correlation"
        ),
    )
    return ScoringResult(
        saved_estimates, _write_quality_report(metrics, output, "life_quality")
    )


def area_under_roc(scores: DataFrame, label_col: str) -> DataFrame:
    """Compute exact ROC AUC per ``scorer``: the probability that a positive outranks a negative."""
    counts = scores.groupBy("scorer", "score").agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    cumulative = with_exclusive_running_total(
        counts, ["score"], "negatives", "below", within=["scorer"]
    )
    u_statistic = F.sum(col("positives") * (col("below") + col("negatives") / 2))
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return cumulative.groupBy("scorer").agg(
        try_divide(u_statistic, pair_count).alias("area_under_roc")
    )


def _has_bad_sectors() -> Column:
    return greatest(*map(raw_column, BAD_SECTOR_ATTRIBUTES)) > 0


def _train(
    estimator: Estimator,
    features: DataFrame,
    cutoff: date,
    label: Column,
    label_bounds: tuple[float, float],
    path: str,
) -> PipelineModel:
    """Fit on labeled drive-days before the cutoff, save the model, and return the reloaded copy.

    Identical examples are first aggregated into weighted rows. As in Laplace smoothing, each label
    bound gets a pseudo-count of 0.5, so a model can be fitted even when there are no failures.
    """
    examples = (
        features.filter((col("day") < cutoff) & col("days_left").isNotNull())
        .groupBy(*FEATURES, label.cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    prior = create_small_dataframe(
        features.sparkSession,
        [(*FEATURE_DEFAULTS.values(), bound, 0.5) for bound in label_bounds],
        ", ".join(f"{name} double" for name in examples.columns),
    )
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), estimator]
    Pipeline(stages=stages).fit(
        checkpoint(examples.union(prior))
    ).write().overwrite().save(path)
    return PipelineModel.load(path)


def _write_quality_report(metrics: DataFrame, output: str, name: str) -> DataFrame:
    metrics = checkpoint(metrics)
    write_report(metrics, output, name)
    log.info("%s: %s", name, [row.asDict() for row in metrics.collect()])
    return metrics


@query
def failure_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score 30-day failure risk for every drive-day from 2026 onward, training on earlier data."""
    output = output or new_folder(spark, "failure-prediction")
    return run_failure_prediction(read_snapshots(spark, data_dir), output).rows


@query
def remaining_life_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate remaining life, capped at 30 days, for drives with bad sectors."""
    output = output or new_folder(spark, "remaining-life")
    return run_life_estimate(read_snapshots(spark, data_dir), output).rows
