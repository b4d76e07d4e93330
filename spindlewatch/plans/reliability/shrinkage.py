"""Empirical Bayes failure rates: estimates for low-exposure models shrink towards the fleet rate.

Each model's failure count is Poisson with its drive-days as exposure. Daily rates are drawn from a
shared gamma prior whose ``shape`` and ``rate`` maximize the marginal likelihood.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, log, log1p, sequence

from spindlewatch.catalog import query
from spindlewatch.functions.rates import annualized_rate
from spindlewatch.operators.cleaning import filter_has_model
from spindlewatch.operators.totals import (
    CheckpointedTotals,
    count_exposure,
    checkpoint_totals,
    with_failure_rate,
)
from spindlewatch.sources.tables import read_snapshots

MIN_SHAPE, MAX_SHAPE = 0.01, 100.0

# Each grid search pass narrows the rate interval 255-fold; four passes give about eight digits.
_GRID_POINTS = 256
_PASSES = 4
_BISECTIONS = 60

_log_gamma = np.vectorize(math.lgamma)


class GammaPrior(NamedTuple):
    """Prior equivalent to adding ``shape`` failures and ``rate`` drive-days to every model."""

    shape: float
    rate: float


def shrunk_rates(snapshots: DataFrame) -> DataFrame:
    """Compute each model's observed failure rate and its posterior mean under the fitted prior."""
    totals = checkpoint_totals(count_exposure(filter_has_model(snapshots), "model"))
    prior = fit_gamma_prior(totals)
    posterior_mean = annualized_rate(
        col("failures") + prior.shape, col("drive_days") + prior.rate
    )
    return with_failure_rate(totals.rows).withColumn(
        "shrunk_afr_percent", posterior_mean
    )


def fit_gamma_prior(totals: CheckpointedTotals) -> GammaPrior:
    """Fit the prior to per-model ``drive_days`` and ``failures``; return zeros if nothing failed.

    Each pass uses Spark to sum the rate-dependent terms over all models for a grid of rates. The
    shape terms need only a histogram of failure counts, which is small enough to collect: n
    failures produce fewer than sqrt(2n) distinct counts.
    """
    histogram = (
        totals.rows.filter(col("failures") > 0).groupBy("failures").count().collect()
    )
    if not histogram:
        return GammaPrior(0.0, 0.0)
    failures, model_counts = np.array(sorted(histogram), dtype=float).T

    # The prior mean, shape / rate, is between 0.5 / total drive-days and one failure per drive-day.
    low = math.log(MIN_SHAPE / 2)
    high = math.log(4 * MAX_SHAPE * totals.drive_days)
    for _ in range(_PASSES):
        log_rates, exposure_term, failure_term, exposure_grad, failure_grad = (
            _rate_terms(totals.rows, low, high)
        )
        shapes = _optimize_shapes(exposure_term, failures, model_counts)
        shape_term = (
            _log_gamma(shapes[:, None] + failures) - _log_gamma(shapes[:, None])
        ) @ model_counts
        log_likelihood = shape_term - shapes * exposure_term - failure_term
        is_increasing = shapes * exposure_grad + failure_grad < 0
        is_increasing[0], is_increasing[-1] = True, False
        peak_indices = np.flatnonzero(is_increasing[:-1] & ~is_increasing[1:])
        best_idx = peak_indices[np.argmax(log_likelihood[peak_indices])]
        low = float(log_rates[best_idx])
        high = float(log_rates[best_idx + 1])
    return GammaPrior(float(shapes[best_idx]), math.exp(low))


def _rate_terms(totals: DataFrame, low: float, high: float) -> np.ndarray:
    """Return a log-rate grid, the two log-likelihood sums on it and their log-rate gradients."""
    rate = exp("log_rate")
    days = col("drive_days")
    failures = col("failures")
    sums = (
        totals.withColumn("step", explode(sequence(lit(0), lit(_GRID_POINTS - 1))))
        .withColumn("log_rate", low + col("step") * ((high - low) / (_GRID_POINTS - 1)))
        .groupBy("log_rate")
        .agg(
            F.sum(log1p(days / rate)),
            F.sum(failures * log(days + rate)),
            F.sum(-days / (days + rate)),
            F.sum(failures * rate / (days + rate)),
        )
    )
    return np.array(sorted(sums.collect())).T


def _optimize_shapes(
    exposure_term: np.ndarray, failures: np.ndarray, model_counts: np.ndarray
) -> np.ndarray:
    """Find the maximum-likelihood shape at each grid point.

    Bisection is sufficient because the log-likelihood is concave in the shape.
    """
    low = np.full_like(exposure_term, MIN_SHAPE)
    high = np.full_like(exposure_term, MAX_SHAPE)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        shape_grad = (
            _digamma(mid[:, None] + failures) - _digamma(mid[:, None])
        ) @ model_counts
        low, high = np.where(shape_grad > exposure_term, (mid, high), (low, mid))
    return (low + high) / 2


def _digamma(values: np.ndarray) -> np.ndarray:
    """Approximate digamma by its asymptotic series, shifting inputs by 20 for 1e-13 accuracy."""
    shifted = values + 20
    series = (
        np.log(shifted)
        - 1 / (2 * shifted)
        - shifted**-2 / 12
        + shifted**-4 / 120
        - shifted**-6 / 252
    )
    return series - sum(1 / (values + offset) for offset in range(20))


@query
def afr_shrunk_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate failure rates for all models, including rare ones, by empirical Bayes shrinkage."""
    return shrunk_rates(read_snapshots(spark, data_dir))
