"""Principal component analysis and anomaly detection on per-drive SMART feature vectors."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bool_or, count, expr, pandas_udf

from spindlewatch.catalog import query
from spindlewatch.functions.numbers import log_count
from spindlewatch.functions.rates import failed
from spindlewatch.operators.cleaning import filter_has_serial
from spindlewatch.operators.drives import summarize_drives
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.schema import WARNING_ATTRIBUTES, raw_column
from spindlewatch.sources.tables import read_snapshots, create_small_dataframe
from spindlewatch.workspace import checkpoint

# Anomaly scoring uses warning counters and cable errors; PCA adds power-on hours and power cycles.
ERROR_ATTRIBUTES = (*WARNING_ATTRIBUTES, 199)
VARIATION_ATTRIBUTES = tuple(sorted((*ERROR_ATTRIBUTES, 9, 12)))

_NEGLIGIBLE_LOADING = 1e-6


def build_drive_vectors(snapshots: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return whether each drive ever ``failed``, and ``ln(1 + max reading)`` for each feature."""
    return (
        filter_has_serial(snapshots)
        .groupBy("serial_number")
        .agg(
            bool_or(failed()).alias("failed"),
            *[log_count(F.max(name)).alias(name) for name in features],
        )
    )


def _covariance(features: Sequence[str]) -> Column:
    """Return an aggregate for the population covariance matrix, flattened in row-major order.

    Symmetric entries share one aggregate expression.
    """
    entries = (
        "covar_pop({}, {})".format(*sorted(pair))
        for pair in product(features, features)
    )
    return expr(f"array({', '.join(entries)})")


def principal_components(
    snapshots: DataFrame,
    attributes: Sequence[int] = VARIATION_ATTRIBUTES,
    num_components: int = 3,
) -> DataFrame:
    """Return the loadings and explained variance ratio of the top principal components.

    The result is empty if the total variance is zero.
    """
    features = [raw_column(attribute) for attribute in attributes]
    entries = (
        build_drive_vectors(snapshots, features).agg(_covariance(features)).first()[0]
    )
    covariance = np.array([entry or 0.0 for entry in entries]).reshape(
        len(features), -1
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    rows = []
    for component in range(1, num_components + 1) if covariance.trace() > 0 else ():
        loadings = eigenvectors[:, -component]
        loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
        loadings[np.abs(loadings) < _NEGLIGIBLE_LOADING] = 0.0
        variance_ratio = max(eigenvalues[-component], 0.0) / covariance.trace()
        rows += [
            (component, *entry, variance_ratio)
            for entry in zip(attributes, loadings, strict=True)
        ]
    schema = "component int, attribute int, loading double, variance_share double"
    return create_small_dataframe(snapshots.sparkSession, rows, schema)


def anomaly_scores(
    snapshots: DataFrame,
    attributes: Sequence[int] = ERROR_ATTRIBUTES,
    ridge: float = 0.01,
) -> DataFrame:
    """Score each drive as one plus its squared Mahalanobis distance from its drive model's mean.

    ``ridge`` is added to the covariance diagonal, since many counters are constant within a model.
    """
    features = [raw_column(attribute) for attribute in attributes]
    dim = len(features)

    @pandas_udf("array<double>")
    def invert_covariance(matrices: pd.Series) -> pd.Series:
        regularized = np.array(matrices.tolist()).reshape(
            -1, dim, dim
        ) + ridge * np.eye(dim)
        return pd.Series(list(np.linalg.inv(regularized).reshape(-1, dim * dim)))

    max_readings = summarize_drives(
        filter_has_serial(snapshots), **{name: (F.max, name) for name in features}
    )
    drives = checkpoint(
        max_readings.withColumns({name: log_count(name) for name in features})
    )
    model_stats = drives.groupBy("model").agg(
        count("*").alias("peers"),
        array(*map(avg, features)).alias("mean"),
        invert_covariance(_covariance(features)).alias("precision"),
    )
    deviations = [f"({name} - mean[{i}])" for i, name in enumerate(features)]
    distance_sql = " + ".join(
        f"{a} * {b} * precision[{i}]"
        for i, (a, b) in enumerate(product(deviations, deviations))
    )
    return join_lookup(drives, model_stats, ["model"]).selectExpr(
        "serial_number", "model", "peers", f"1 + ({distance_sql}) AS anomaly_score"
    )


@query
def smart_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of drives' SMART readings, with their loadings."""
    return principal_components(read_snapshots(spark, data_dir))


@query
def smart_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each drive's error counters are for its model, without failure labels."""
    return anomaly_scores(read_snapshots(spark, data_dir))
