"""Estimate the effect of age, temperature and SMART warnings on the daily odds of failure.

This is ridge logistic regression in which the intercept is penalized too, which MLlib does not
support. Newton's method runs one aggregation per iteration, over rows pre-aggregated by distinct
feature values.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from spindlewatch.catalog import query
from spindlewatch.functions.numbers import (
    HOURS_PER_YEAR,
    valid_hours,
    valid_temperature,
)
from spindlewatch.operators.totals import count_exposure, total
from spindlewatch.schema import MEDIA_ATTRIBUTES, raw_column
from spindlewatch.sources.tables import read_snapshots, create_small_dataframe
from spindlewatch.workspace import checkpoint

# Temperature is centered on a baseline of 30 degrees Celsius and scaled to units of 10 degrees.
_NORMAL_CELSIUS, _HEAT_STEP = 30, 10

_MAX_ITERATIONS = 100
_MAX_STEP_SIZE = 2.0

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-10.
_STEP_TOLERANCE = 1e-5


def hazard_odds(
    snapshots: DataFrame, attributes: Sequence[int] = MEDIA_ATTRIBUTES
) -> DataFrame:
    """Fit the regression and return each term's adjusted odds ratio and the training row count."""
    terms = {
        "intercept": lit(1),
        "age_years": valid_hours() / HOURS_PER_YEAR,
        "heat": (valid_temperature() - _NORMAL_CELSIUS) / _HEAT_STEP,
        **{
            f"smart_{n}": when(col(raw_column(n)) > 0, 1).otherwise(0)
            for n in attributes
        },
    }
    training_rows = snapshots.filter(col("failure").isin(0, 1)).withColumns(terms)
    exposure = checkpoint(
        count_exposure(training_rows.dropna(subset=list(terms)), *terms)
    )
    drive_days, failures = exposure.agg(total("drive_days"), total("failures")).first()
    initial_coefficients = np.zeros(len(terms))
    initial_coefficients[0] = math.log((failures + 1) / (drive_days - failures + 1))
    odds_ratios = np.exp(_minimize(exposure, list(terms), initial_coefficients))
    return create_small_dataframe(
        snapshots.sparkSession,
        [
            (term, ratio, drive_days)
            for term, ratio in zip(terms, odds_ratios, strict=True)
        ],
        "term string, odds_ratio double, training_rows bigint",
    )


def _minimize(
    exposure: DataFrame, terms: list[str], coefficients: np.ndarray
) -> np.ndarray:
    """Minimize the loss with bounded Newton steps, halving any step that increases it."""
    best_loss = math.inf
    step = np.zeros_like(coefficients)
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _penalized_loss(exposure, terms, coefficients + step)
        if loss > best_loss and not math.isclose(loss, best_loss):
            step = step / 2
            continue
        coefficients = coefficients + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        step_size = np.abs(step).max()
        if step_size < _STEP_TOLERANCE:
            return coefficients + step
        step = step * min(1.0, _MAX_STEP_SIZE / step_size)
    raise ArithmeticError(f"the regression did not settle in {_MAX_ITERATIONS} passes")


def _penalized_loss(
    exposure: DataFrame, terms: list[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the L2-penalized log loss, its gradient and its Hessian in a single pass."""
    pairs = list(combinations_with_replacement(terms, 2))
    log_odds = " + ".join(f"{term} * coefficients[{i}]" for i, term in enumerate(terms))
    sums = (
        # Pass coefficients as data, not constants, so every iteration reuses the generated code.
        exposure.withColumn("coefficients", explode(array(lit(coefficients.tolist()))))
        .selectExpr("*", f"{log_odds} AS log_odds")
        .selectExpr("*", "1 / (1 + exp(-log_odds)) AS chance")
        .selectExpr(
            "sum(drive_days * (greatest(log_odds, 0) - ln(greatest(chance, 1 - chance)))"
            " - failures * log_odds)",
            *[f"sum((drive_days * chance - failures) * {term})" for term in terms],
            *[f"sum(drive_days * chance * (1 - chance) * {a} * {b})" for a, b in pairs],
        )
        .first()
    )
    totals = np.array([value or 0.0 for value in sums])
    loss, gradient, upper_triangle = np.split(totals, [1, len(terms) + 1])
    hessian = np.zeros((len(terms), len(terms)))
    hessian[np.triu_indices(len(terms))] = upper_triangle
    return (
        loss[0] + coefficients @ coefficients / 2,
        gradient + coefficients,
        hessian + np.triu(hessian, 1).T + np.eye(len(terms)),
    )


@query
def hazard_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of age, temperature and SMART warnings on the daily odds of failure."""
    return hazard_odds(read_snapshots(spark, data_dir))
