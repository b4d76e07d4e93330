"""Cluster drives into health profiles using k-means on the warning counters.

Lloyd's algorithm is initialized by grouping drives by their number of non-zero counters, and can
only improve on that baseline; MLlib's k-means does not accept initial centroids from Python. It
runs on distinct points weighted by drive count, so the healthy majority, all at the origin, is a
single row.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, least, lit

from spindlewatch.catalog import query
from spindlewatch.plans.modelling.geometry import build_drive_vectors
from spindlewatch.schema import WARNING_ATTRIBUTES, raw_column
from spindlewatch.sinks.reports import write_report
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint, checkpoint_summary, new_folder

FEATURE_COLUMNS = tuple(map(raw_column, WARNING_ATTRIBUTES))

# Clustering has converged once at most this fraction of drives is nearer to another centroid.
_REASSIGNMENT_TOLERANCE = 0.001
_MAX_ITERATIONS = 300


def cluster_drives(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Return each drive's features, number of non-zero ``warning_counters`` and ``cluster``."""
    warning_count = sum((col(name) > 0).cast("int") for name in FEATURE_COLUMNS)
    drives = checkpoint(
        build_drive_vectors(snapshots, FEATURE_COLUMNS).withColumn(
            "warning_counters", warning_count
        )
    )
    points = checkpoint_summary(
        drives.groupBy(*FEATURE_COLUMNS).agg(count("*").alias("drives"))
    )
    k = min(k, points.count())
    initial_label = least(warning_count, lit(k - 1))
    return drives.withColumn(
        "cluster", _refine_clusters(points, initial_label, k) if k else initial_label
    )


def run_clustering(snapshots: DataFrame, output: str, k: int = 5) -> DataFrame:
    """Cluster the drives and write centroids, sizes and failed fractions to ``output/clusters``."""
    drives = cluster_drives(snapshots, k)
    profiles = drives.groupBy("cluster").agg(
        count("*").alias("drives"),
        avg(col("failed").cast("int")).alias("failed_share"),
        *[avg(name).alias(f"centre_{name}") for name in FEATURE_COLUMNS],
    )
    write_report(profiles, output, "clusters", ["cluster"])
    return drives.select("serial_number", "warning_counters", "failed", "cluster")


def _refine_clusters(points: DataFrame, label: Column, k: int) -> Column:
    """Run Lloyd's algorithm until all ``k`` clusters are non-empty and the assignments converge."""
    centroids, _ = _compute_centroids(points, label, label)
    for _ in range(_MAX_ITERATIONS):
        has_all_clusters = len(centroids) == k
        while len(centroids) < k:
            farthest = points.orderBy(
                _nearest_centroid(centroids)["distance"].desc(), *FEATURE_COLUMNS
            ).select(*FEATURE_COLUMNS)
            centroids.append(np.array(farthest.first()))
        new_label = _nearest_centroid(centroids)["cluster"]
        centroids, reassigned_fraction = _compute_centroids(points, new_label, label)
        if has_all_clusters and reassigned_fraction <= _REASSIGNMENT_TOLERANCE:
            return label
        label = new_label
    raise ArithmeticError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")


def _compute_centroids(
    points: DataFrame, label: Column, prev_label: Column
) -> tuple[list[np.ndarray], float]:
    """Return the centroids of the non-empty clusters and the fraction of drives reassigned."""
    weight = col("drives")
    sums = (
        points.withColumns({"label": label, "earlier": prev_label})
        .groupBy("label")
        .agg(
            F.sum(weight),
            F.sum(weight * (col("label") != col("earlier")).cast("int")),
            *[F.sum(weight * col(name)) for name in FEATURE_COLUMNS],
        )
    )
    totals = np.array(sorted(sums.collect()))
    return list(totals[:, 3:] / totals[:, 1:2]), totals[:, 2].sum() / totals[:, 1].sum()


def _nearest_centroid(centroids: list[np.ndarray]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``cluster`` index."""
    distances = (
        " + ".join(
            f"pow({name} - {value:.17e}, 2)"
            for name, value in zip(FEATURE_COLUMNS, centroid, strict=True)
        )
        for centroid in centroids
    )
    candidates = (
        f"struct({sql} AS distance, {i} AS cluster)" for i, sql in enumerate(distances)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


@query
def drive_health_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster drives into five health profiles by their warning counters."""
    return run_clustering(
        read_snapshots(spark, data_dir), output or new_folder(spark, "clusters")
    )
