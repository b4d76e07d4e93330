"""Connected components of a graph stored as an edge table.

Each task first runs union-find on its own batches, which is enough to solve a small graph. The
result goes through the alternating large-star and small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and a chain
of any length converges in a logarithmic number of iterations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from spindlewatch.operators.lookup import join_lookup
from spindlewatch.workspace import checkpoint, checkpoint_to_parquet, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected two-column edge table with their component's smallest node.

    Returns ``node`` and ``component`` for every node except those smallest nodes themselves.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        current_edges = edges.mapInArrow(_collapse_batches, edges.schema)
        current_edges = checkpoint_to_parquet(
            _distinct_links(current_edges), scratch_dir
        )
        while not _is_star_forest(current_edges):
            current_edges = checkpoint_to_parquet(
                _large_star(current_edges), scratch_dir
            )
            current_edges = checkpoint_to_parquet(
                _small_star(current_edges), scratch_dir
            )
        return checkpoint(current_edges.withColumnRenamed("neighbour", "component"))


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find per batch, linking each node to the smallest node in its local component."""
    for batch in batches:
        parents = {}
        for edge in zip(*batch.to_pydict().values(), strict=True):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        roots = [_find_root(parents, node) for node in parents]
        yield pa.record_batch([list(parents), roots], schema=batch.schema)


def _find_root(parents: dict[int, int], node: int) -> int:
    """Return the union-find root of ``node``, using path halving."""
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _distinct_links(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("node", "neighbour")
        .filter(col("node") != col("neighbour"))
        .distinct()
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = join_lookup(edges, min_neighbours, ["neighbour"], "left")
    return _distinct_links(joined.select("node", coalesce("smallest", "neighbour")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _smallest_neighbours(edges), ["node"])
    return _distinct_links(
        joined.select(explode(array("node", "neighbour")), "smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("node", "neighbour")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("links") > 1)).isEmpty()
