"""Exact Poisson confidence limits and quantiles, which Spark SQL lacks. Use on aggregated rows."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_BISECTION_STEPS = 60


def _poisson_cdf(mean: float) -> tuple[np.ndarray, np.ndarray]:
    """Return counts and their cumulative probabilities, truncating the negligible tails."""
    half_width = 12 * math.sqrt(mean) + 40
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width) + 1)
    log_weights = np.concatenate(([0.0], np.cumsum(np.log(mean / counts[1:]))))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts, cumulative / cumulative[-1]


def _solve_mean(count: int, probability: float) -> float:
    if count < 0:
        return 0.0
    half_width = 10 * math.sqrt(count) + 40
    low = max(0.0, count - half_width)
    high = count + half_width
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        if np.interp(count, *_poisson_cdf(mid)) > probability:
            low = mid
        else:
            high = mid
    return (low + high) / 2


def _quantile(mean: float, probability: float) -> int:
    if mean <= 0:
        return 0
    counts, cdf = _poisson_cdf(mean)
    return int(counts[np.searchsorted(cdf, probability)])


def poisson_mean(count: Column, probability: float) -> Column:
    """Solve for the Poisson mean where ``P(X <= count) = probability``; 0 for negative counts."""

    @pandas_udf("double")
    def mean_udf(counts: pd.Series) -> pd.Series:
        return counts.map(
            {value: _solve_mean(value, probability) for value in counts.unique()}
        )

    return mean_udf(count)


def poisson_quantile(mean: Column, probability: float) -> Column:
    """Return the smallest count ``k`` with ``P(X <= k) >= probability`` for a Poisson ``X``."""

    @pandas_udf("bigint")
    def quantile_udf(means: pd.Series) -> pd.Series:
        return means.map(
            {value: _quantile(value, probability) for value in means.unique()}
        )

    return quantile_udf(mean)
