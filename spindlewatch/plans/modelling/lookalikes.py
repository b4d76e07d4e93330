"""Approximate nearest-neighbor search matching running drives to failed drives by age and wear.

Drives with identical readings share one point. A k-d tree built from a sample of the failed points
partitions the feature space into cells. Each query point first searches its own cell to get an
upper bound on its neighbor distances, then searches only the other cells within that radius.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    row_number,
    xxhash64,
)

from spindlewatch.catalog import query
from spindlewatch.functions.rates import failed
from spindlewatch.operators.blocks import cogroup_in_blocks
from spindlewatch.operators.cleaning import filter_has_serial
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.schema import raw_column
from spindlewatch.sources.tables import read_snapshots
from spindlewatch.workspace import checkpoint

# Age and wear: the warning counters, power-on hours, power cycles and cable errors.
WEAR_ATTRIBUTES = (5, 9, 12, 187, 188, 197, 198, 199)

_SAMPLE_PER_CELL = 32
_MAX_SAMPLE_SIZE = 500_000
_QUERIES_PER_BLOCK = 2048


class _KDTree:
    """A k-d tree of nested ``(axis, threshold, left, right)`` tuples; each leaf is a cell id."""

    def __init__(self, sample: np.ndarray):
        self.count = 0
        self.root = self._grow(sample)

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield cell ids with the indices of the points whose search radius may overlap the cell.

        A point with a zero radius maps to exactly one cell.
        """
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                yield node, indices
            elif len(indices):
                axis, threshold, left, right = node
                offsets = points[indices, axis] - threshold
                stack.append((left, indices[offsets <= radii[indices]]))
                stack.append((right, indices[offsets > -radii[indices]]))

    def _grow(self, points: np.ndarray) -> tuple | int:
        if len(points) > _SAMPLE_PER_CELL:
            axis = points.var(axis=0).argmax()
            threshold = points[:, axis].mean()
            if (is_left := points[:, axis] <= threshold).any() and not is_left.all():
                return (
                    axis,
                    threshold,
                    self._grow(points[is_left]),
                    self._grow(points[~is_left]),
                )
        self.count += 1
        return self.count


def find_nearest_failures(
    snapshots: DataFrame, k: int = 5, tolerance: float = 1.05, cell_drives: int = 1024
) -> DataFrame:
    """Find the ``k`` nearest failed drives to each running drive, by log-scaled maximum readings.

    Reported distances are exact, and each is within a factor of ``tolerance`` of the distance to
    the true nearest neighbor of the same rank.
    """
    features = (log1p(greatest(F.max(raw_column(n)), lit(0))) for n in WEAR_ATTRIBUTES)
    drives = checkpoint(
        filter_has_serial(snapshots)
        .groupBy("serial_number")
        .agg(bool_or(failed()).alias("failed"), array(*features).alias("point"))
    )
    failures = drives.filter("failed").select(col("serial_number").alias("id"), "point")
    failures = checkpoint(_first(failures, k, "point", ["id"]).drop("match_no"))
    running = drives.filter(~col("failed")).withColumn("id", xxhash64("point"))
    query_points = checkpoint(running.select("id", "point").distinct())

    sample_modulus = math.ceil(
        max(cell_drives / _SAMPLE_PER_CELL, failures.count() / _MAX_SAMPLE_SIZE)
    )
    sample = (
        failures.filter(xxhash64("id", "point") % sample_modulus == 0)
        .toArrow()
        .sort_by("id")
    )
    tree = _KDTree(_to_matrix(sample["point"]))
    candidates = checkpoint(_assign_cells(failures.withColumn("reach", lit(0.0)), tree))

    def search_cells(queries: DataFrame) -> DataFrame:
        return cogroup_in_blocks(
            queries,
            candidates,
            (_QUERIES_PER_BLOCK, 2 * cell_drives),
            lambda query_block, candidate_block: _find_nearest_neighbors(
                query_block, candidate_block, k
            ),
            "id bigint, failed_serial string, distance double",
        )

    order_by = ["distance", "failed_serial"]
    own_cell_queries = checkpoint(
        _assign_cells(query_points.withColumn("reach", lit(0.0)), tree)
    )
    own_cell_matches = checkpoint(
        _first(search_cells(own_cell_queries), k, "id", order_by)
    )
    kth_match = own_cell_matches.filter(col("match_no") == k)
    radius = coalesce(col("distance") / tolerance, lit(math.inf)).alias("reach")
    own_cell = col("cell").alias("home")
    radius_queries = own_cell_queries.join(kth_match, "id", "left").select(
        "id", "point", own_cell, radius
    )
    other_cell_matches = search_cells(
        _assign_cells(radius_queries, tree).filter(col("cell") != col("home"))
    )
    top_k = _first(
        own_cell_matches.drop("match_no").unionByName(other_cell_matches),
        k,
        "id",
        order_by,
    )
    matched = join_lookup(running.select("serial_number", "id"), top_k, ["id"])
    return matched.select("serial_number", "match_no", "failed_serial", "distance")


def _first(df: DataFrame, limit: int, key: str, order_by: list[str]) -> DataFrame:
    """Return the first ``limit`` rows per key, with their rank as ``match_no``.

    Spark also applies the limit within each task before the shuffle, so skewed keys are safe.
    """
    rank = row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("match_no", rank).filter(col("match_no") <= limit)


def _to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(-1, len(WEAR_ATTRIBUTES))


def _assign_cells(df: DataFrame, tree: _KDTree) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, indices in tree.within(
                _to_matrix(batch["point"]), batch["reach"].to_numpy()
            ):
                yield batch.take(indices).append_column(
                    "cell", pa.repeat(cell, len(indices))
                )

    return df.mapInArrow(assign_batches, f"{df.schema.toDDL()}, cell bigint")


def _find_nearest_neighbors(
    queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    candidates = candidates.sort_by("id")
    feature_pairs = zip(
        _to_matrix(queries["point"]).T, _to_matrix(candidates["point"]).T, strict=True
    )
    distances = np.sqrt(sum(np.subtract.outer(x, y) ** 2 for x, y in feature_pairs))
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return pa.table(
        {
            "id": np.repeat(queries["id"].to_numpy(), nearest.shape[1]),
            "failed_serial": candidates["id"].take(nearest.ravel()),
            "distance": np.take_along_axis(distances, nearest, axis=1).ravel(),
        }
    )


@query
def failure_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five failed drives most similar in age and wear to each non-failed drive."""
    return find_nearest_failures(read_snapshots(spark, data_dir))
