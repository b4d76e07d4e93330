"""Confidence intervals and rank stability for per-model failure rates."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from spindlewatch.catalog import query
from spindlewatch.functions.poisson import poisson_mean
from spindlewatch.functions.rates import (
    SCALED_REPORT_SUPPORT,
    MinimumSupport,
    annualized_rate,
)
from spindlewatch.operators.cleaning import filter_has_model, filter_has_serial
from spindlewatch.operators.totals import (
    roll_up_totals,
    count_exposure,
    checkpoint_totals,
    with_failure_rate,
)
from spindlewatch.sources.tables import read_snapshots

_DRAWS_IN_MEMORY = 1 << 22


def rates_with_limits(snapshots: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute each model's failure rate with an exact two-sided Poisson confidence interval."""
    tail_prob = (1 - confidence) / 2
    failures = col("failures")
    return with_failure_rate(
        count_exposure(filter_has_model(snapshots), "model")
    ).withColumns(
        {
            "afr_low": annualized_rate(poisson_mean(failures - 1, 1 - tail_prob)),
            "afr_high": annualized_rate(poisson_mean(failures, tail_prob)),
        }
    )


def bootstrap_worst_five(
    snapshots: DataFrame,
    support: MinimumSupport = SCALED_REPORT_SUPPORT,
    num_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the probability of ranking in the worst five, for models with enough support.

    Drives with equal drive-days and failures are interchangeable. Sampling drives with replacement
    is therefore equivalent to one multinomial draw over these few groups, so the cost does not
    grow with fleet size. With 2,000 resamples the standard error is at most 0.012.
    """
    drives = count_exposure(
        filter_has_serial(filter_has_model(snapshots)), "model", "serial_number"
    )
    group_keys = [
        col("drive_days").alias("days_each"),
        col("failures").alias("failures_each"),
    ]
    groups = checkpoint_totals(
        roll_up_totals(drives.groupBy("model", *group_keys), count("*").alias("drives"))
    )
    eligible_models = roll_up_totals(groups.rows.groupBy("model")).where(
        groups.well_observed(support)
    )
    rates = (
        groups.rows.join(eligible_models, "model", "left_semi")
        .groupBy("model")
        .applyInPandas(
            lambda model_groups: _resampled_rates(model_groups, num_resamples, seed),
            "model string, resample int, rate double",
        )
    )
    rank = F.rank().over(Window.partitionBy("resample").orderBy(desc("rate")))
    probabilities = (
        rates.withColumn("place", rank)
        .where(col("place") <= 5)
        .groupBy("model")
        .agg((count("*") / num_resamples).alias("worst_five_chance"))
    )
    return (
        with_failure_rate(eligible_models)
        .join(probabilities, "model", "left")
        .fillna(0.0, "worst_five_chance")
    )


def _resampled_rates(
    groups: pd.DataFrame, num_resamples: int, seed: int
) -> pd.DataFrame:
    """Bootstrap one model's rate. Sorting and a per-model seed make reruns deterministic."""
    groups = groups.sort_values(["days_each", "failures_each"])
    model = groups["model"].iloc[0]
    drive_counts = groups["drives"].to_numpy()
    rng = np.random.default_rng([seed, zlib.crc32(model.encode())])
    days = groups["days_each"].to_numpy()
    failures = groups["failures_each"].to_numpy()
    max_batch_size = max(1, _DRAWS_IN_MEMORY // len(groups))
    rates = []
    for start in range(0, num_resamples, max_batch_size):
        batch_size = min(max_batch_size, num_resamples - start)
        samples = rng.multinomial(
            drive_counts.sum(), drive_counts / drive_counts.sum(), batch_size
        )
        rates.extend(samples @ failures / (samples @ days))
    return pd.DataFrame(
        {"model": model, "resample": range(num_resamples), "rate": rates}
    )


@query
def afr_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model failure rates with exact 95% intervals, so rare models can be reported too."""
    return rates_with_limits(read_snapshots(spark, data_dir))


@query
def afr_rank_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's probability of ranking in the worst five by resampling its drives."""
    return bootstrap_worst_five(read_snapshots(spark, data_dir))
