"""Survival analysis by drive age. Observations are left-truncated and mostly right-censored."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    log,
    posexplode,
    product,
    rint,
    when,
)

from spindlewatch.catalog import query
from spindlewatch.functions.numbers import HOURS_PER_DAY, floor_div, valid_hours
from spindlewatch.functions.rates import failed
from spindlewatch.operators.cleaning import filter_has_serial
from spindlewatch.operators.drives import summarize_drives
from spindlewatch.operators.totals import total
from spindlewatch.sources.tables import read_snapshots

MIN_SHAPE, MAX_SHAPE = 0.2, 10.0

# Within a bin, shape * offset is at most 0.5, so the Taylor series converges within 15 terms.
_BIN_WIDTH = 0.1
_MOMENTS = [f"moment_{power}" for power in range(16)]
_BISECTIONS = 60


def _observation_bounds(snapshots: DataFrame) -> DataFrame:
    """Return entry (min ``hours``) and exit (max ``hours``) rows per drive with a known age."""
    drives = summarize_drives(
        filter_has_serial(snapshots),
        entry=(F.min, valid_hours()),
        exit=(F.max, valid_hours()),
        failed=(bool_or, failed()),
    ).dropna(subset="entry")
    bounds = drives.select(
        "*", posexplode(array("entry", "exit")).alias("end", "hours")
    )
    is_exit = col("end") == 1
    return bounds.select(
        "model",
        "hours",
        is_exit.alias("is_exit"),
        (is_exit & col("failed")).alias("failed"),
    )


def kaplan_meier(snapshots: DataFrame) -> DataFrame:
    """Estimate each model's survival curve. The at-risk count is a running sum over age in days."""
    counts_by_age = (
        _observation_bounds(snapshots)
        .groupBy("model", floor_div(col("hours"), HOURS_PER_DAY).alias("age_days"))
        .agg(
            count_if(~col("is_exit")).alias("entered"),
            count_if("is_exit").alias("left"),
            count_if("failed").alias("failed"),
        )
    )
    age_window = Window.partitionBy("model").orderBy("age_days")
    at_risk = F.sum(col("entered") - col("left")).over(age_window) + col("left")
    events = counts_by_age.select(
        "model", "age_days", at_risk.alias("at_risk"), "failed"
    ).where("failed > 0")
    conditional_survival = 1 - col("failed") / col("at_risk")
    return events.withColumn("survival", product(conditional_survival).over(age_window))


def fit_weibull(snapshots: DataFrame, min_failures: int = 3) -> DataFrame:
    """Estimate each model's Weibull ``shape`` and ``scale_days`` by maximum likelihood.

    The likelihood requires the sum of exit^k - entry^k over all drives for each candidate shape k.
    To avoid one pass per candidate, log ages are grouped into narrow bins, each storing the signed
    sums of the powers of its offsets. A Taylor series then recovers the sum for any k to within
    rounding error. Ages fit in 64 bits, so a model has under 450 bins regardless of drive count.
    """
    is_exit = col("is_exit")
    log_age = col("log_age")
    offset = log_age - col("bin") * _BIN_WIDTH
    sign = when(is_exit, 1.0).otherwise(-1.0)
    bins = (
        # An entry at age zero contributes nothing; its log is undefined, so its bin is null.
        _observation_bounds(snapshots)
        .withColumn("log_age", log(col("hours") / HOURS_PER_DAY + is_exit.cast("int")))
        .withColumn("bin", rint(log_age / _BIN_WIDTH))
        .groupBy("model", "bin")
        .agg(
            count_if(is_exit).alias("drives"),
            count_if("failed").alias("failed_drives"),
            total(log_age, col("failed")).alias("failure_log_ages"),
            *[
                F.sum(sign * offset**power).alias(name)
                for power, name in enumerate(_MOMENTS)
            ],
        )
        .dropna(subset="bin")
    )

    def fit_group(model_bins: pd.DataFrame) -> pd.DataFrame:
        drives, failures = model_bins[["drives", "failed_drives"]].sum()
        params = (
            _solve_weibull(model_bins) if failures >= min_failures else (None, None)
        )
        return pd.DataFrame([(model_bins["model"].iloc[0], drives, failures, *params)])

    return bins.groupBy("model").applyInPandas(
        fit_group,
        "model string, drives bigint, failed_drives bigint, shape double, scale_days double",
    )


def _solve_weibull(bins: pd.DataFrame) -> tuple[float, float]:
    """Find (shape, scale) by bisection on the derivative of the concave profile log-likelihood."""
    centres = bins["bin"].to_numpy() * _BIN_WIDTH
    moments = bins[_MOMENTS].to_numpy()
    failures = bins["failed_drives"].sum()
    mean_log_age = bins["failure_log_ages"].sum() / failures

    def exposure_and_derivative(shape: float) -> tuple[float, float]:
        coefficients = [
            shape**power / math.factorial(power) for power in range(len(_MOMENTS) - 1)
        ]
        series = moments[:, :-1] @ coefficients
        series_derivative = moments[:, 1:] @ coefficients
        weights = np.exp(shape * centres)
        return weights @ series, weights @ (centres * series + series_derivative)

    low, high = MIN_SHAPE, MAX_SHAPE
    for _ in range(_BISECTIONS):
        shape = (low + high) / 2
        exposure, derivative = exposure_and_derivative(shape)
        if (1 / shape + mean_log_age) * exposure > derivative:
            low = shape
        else:
            high = shape
    return shape, (exposure / failures) ** (1 / shape)


@query
def survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each model's drives that survive to each age."""
    return kaplan_meier(read_snapshots(spark, data_dir))


@query
def weibull_life_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull life distribution per model to distinguish early failures from wear-out."""
    return fit_weibull(read_snapshots(spark, data_dir))
