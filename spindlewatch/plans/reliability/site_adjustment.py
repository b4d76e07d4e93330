"""Adjust model failure rates for the confounding effect of the sites they are deployed in."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from spindlewatch.catalog import query
from spindlewatch.functions.rates import DAYS_PER_YEAR
from spindlewatch.functions.text import non_empty
from spindlewatch.operators.cleaning import filter_has_model
from spindlewatch.operators.totals import (
    roll_up_totals,
    count_exposure,
    with_failure_rate,
)
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint_summary

_ITERATIONS_PER_CHECKPOINT = 5


def site_adjusted_rates(snapshots: DataFrame, num_iterations: int = 25) -> DataFrame:
    """Estimate each model's failure rate, standardized to the fleet's average site.

    The daily failure rate of a model at a site is assumed to be the model rate times a site factor.
    The two are fitted alternately (iterative proportional fitting). Snapshots are scanned once;
    all iterations use the counts aggregated by model and site.
    """
    valid_snapshots = filter_has_model(snapshots).filter(non_empty("datacenter"))
    totals = checkpoint_summary(count_exposure(valid_snapshots, "model", "datacenter"))
    totals = totals.withColumn("factor", lit(1.0))
    model_rate = _refit_effect("model", "factor")
    site_factor = _refit_effect("datacenter", "rate")
    for iteration in range(1, num_iterations + 1):
        totals = totals.withColumn("rate", model_rate).withColumn("factor", site_factor)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            totals = checkpoint_summary(totals)
    mean_factor = totals.agg(
        F.sum(col("drive_days") * col("factor")) / F.sum("drive_days")
    )
    models = with_failure_rate(
        roll_up_totals(totals.groupBy("model"), F.max("rate").alias("rate"))
    )
    adjusted_rate = col("rate") * mean_factor.scalar() * DAYS_PER_YEAR * 100
    return models.withColumn("adjusted_afr_percent", adjusted_rate).drop("rate")


def _refit_effect(group_col: str, other_effect_col: str) -> Column:
    """Fit each group's effect to match its observed failures, holding the other effect fixed."""
    group_window = Window.partitionBy(group_col)
    exposure = F.sum(col("drive_days") * col(other_effect_col)).over(group_window)
    return coalesce(
        try_divide(F.sum("failures").over(group_window), exposure), lit(0.0)
    )


@query
def afr_adjusted_for_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-adjusted model failure rates so that high-failure sites do not bias them."""
    return site_adjusted_rates(read_snapshots(spark, data_dir))
