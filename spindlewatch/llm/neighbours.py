"""Approximate nearest neighbours by inner product, using multiprobe p-stable LSH.

An extra coordinate maps all vectors onto a sphere, where maximizing inner product is equivalent to
minimizing distance (Neyshabur and Srebro, 2015). Every row is indexed in every hash table. Buckets
are grouped into cells, and a query is shuffled only to the cells containing a bucket it probes.
Candidates are ranked exactly within each cell, then the top results are merged across tables.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    col,
    exists,
    explode,
    forall,
    lit,
    posexplode,
    size,
    xxhash64,
)

from spindlewatch.llm import ragged
from spindlewatch.llm.stable_hashing import HashTables
from spindlewatch.operators.blocks import cogroup_in_blocks
from spindlewatch.workspace import checkpoint

# Points lie on the unit sphere, so the largest widths hash nearly all of them to one bucket.
_CANDIDATE_WIDTHS = 0.05 * 1.05 ** np.arange(160)

_BUCKET_ROWS = 32
_BLOCK_VALUES = 1 << 20
_SCORE_BATCH_SIZE = 1 << 20

_RESULTS_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"

Ranking = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    tables: int = 12,
    probes: int = 64,
    recall: float = 0.97,
    tuning_queries: int = 200,
) -> DataFrame:
    """Find each query's approximate top ``k`` rows by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score`` (the inner product in double precision). Ties go to the smaller id.

    Uses the smallest bucket width at which probing ``probes`` buckets in each of ``tables`` hash
    tables reaches the target ``recall``, measured against the exact neighbours of at most
    ``tuning_queries`` queries. Queries with fewer than ``k`` candidates fall back to exact search.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Duplicate ids keep their smallest vector, and short vectors are
    zero-padded. Other columns are ignored, and empty input gives empty output.
    """
    rows = checkpoint(_limit_duplicate_vectors(_clean_vectors(vectors), k))
    queries = checkpoint(_clean_vectors(queries))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    row_count, max_squared_norm = rows.agg(F.count("*"), F.max(squared_norm)).first()
    dimensions = rows.union(queries).agg(F.max(size("vector"))).first()[0]
    search = _NeighbourSearch(
        rows,
        row_count,
        _VectorSpace(dimensions or 1, math.sqrt(max_squared_norm or 1)),
        k,
    )

    num_hashes = max(2, round(math.log2(max(row_count, 1) / _BUCKET_ROWS)))
    index = HashTables.draw(search.space.dimensions + 1, tables, num_hashes, probes)
    sample = checkpoint(queries.orderBy(xxhash64("id")).limit(tuning_queries))
    results = search.probing(queries, search.tuned(index, sample, recall))
    results = checkpoint(results.filter(size("ids") == k))

    fallback_queries = checkpoint(
        queries.join(results.select(col("query_id").alias("id")), "id", "anti")
    )
    if not fallback_queries.isEmpty():
        results = results.union(search.exact(fallback_queries))
    ranked = results.select("query_id", posexplode(arrays_zip("ids", "scores")))
    return ranked.select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.ids").alias("vec_id"),
        col("col.scores").alias("score"),
    )


@dataclass(frozen=True)
class _VectorSpace:
    dimensions: int
    largest_norm: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        values, lengths = _flatten_lists(vectors)
        matrix = np.zeros((len(lengths), self.dimensions))
        matrix[np.arange(self.dimensions) < lengths[:, None]] = values
        return matrix

    def row_points(self, vectors: pa.Array) -> np.ndarray:
        scaled = self.matrix(vectors) / self.largest_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )

    def query_points(self, vectors: pa.Array) -> np.ndarray:
        matrix = self.matrix(vectors)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.column_stack([matrix, np.zeros(len(matrix))])


@dataclass(frozen=True)
class _NeighbourSearch:
    rows: DataFrame
    count: int
    space: _VectorSpace
    k: int

    def probing(self, queries: DataFrame, index: HashTables) -> DataFrame:
        """Return each query's top ``k`` rows from the buckets it probes."""
        space, k = self.space, self.k
        block_rows = max(1, _BLOCK_VALUES // max(space.dimensions, 64))
        num_cells = max(1, math.ceil(1.5 * self.count / block_rows))
        top_k_by_block = cogroup_in_blocks(
            _index_vectors(self.rows, space, index, num_cells),
            _generate_probes(queries, space, index, num_cells),
            (block_rows, block_rows),
            lambda rows, query_probes: _rerank(rows, query_probes, space, k),
            _RESULTS_SCHEMA,
        )
        by_query = top_k_by_block.repartition("query_id").sortWithinPartitions(
            "query_id"
        )
        return by_query.mapInArrow(
            lambda batches: _merge_top_k(batches, k), _RESULTS_SCHEMA
        )

    def exact(self, queries: DataFrame) -> DataFrame:
        """Return each query's exact top ``k`` rows by brute-force search."""
        return self.probing(
            queries, HashTables.draw(self.space.dimensions + 1, 1, 0, 1)
        )

    def tuned(self, index: HashTables, sample: DataFrame, recall: float) -> HashTables:
        """Return ``index`` with the smallest bucket width that reaches ``recall`` on ``sample``."""
        ground_truth = self.exact(sample).select("query_id", explode("ids").alias("id"))
        ground_truth = ground_truth.join(
            broadcast(sample.toDF("query_id", "query")), "query_id"
        )
        pairs = self.rows.join(broadcast(ground_truth), "id").toArrow()
        _, first_idx, query_idx = np.unique(pairs["query_id"].to_numpy(), True, True)
        queries = self.space.query_points(pairs["query"].take(first_idx))
        neighbours = self.space.row_points(pairs["vector"])

        def meets_recall(width: float) -> bool:
            trial_index = replace(index, width=width)
            found = np.zeros(len(neighbours), bool)
            for table in range(len(trial_index)):
                probed = trial_index.probe_order(queries, table)[query_idx]
                found |= (
                    probed == trial_index.buckets(neighbours, table)[:, None]
                ).any(axis=1)
            return found.sum() >= recall * len(found)

        return replace(
            index,
            width=_CANDIDATE_WIDTHS[
                bisect_left(_CANDIDATE_WIDTHS[:-1], True, key=meets_recall)
            ],
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("bigint").alias("id"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_rows = rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids for each distinct vector.

    Duplicates tie, so only the first ``k`` can be returned; the extra row allows for excluding the
    query's own id. Spark also applies this limit before the shuffle, so a heavily duplicated vector
    cannot overload one task.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        rows.withColumn("place", row_number).filter(col("place") <= k + 1).drop("place")
    )


def _assign_cells(buckets: np.ndarray, table: int, num_cells: int) -> np.ndarray:
    return table * num_cells + (ragged.mix64(buckets) % np.uint64(num_cells)).astype(
        np.int64
    )


def _index_vectors(
    rows: DataFrame, space: _VectorSpace, index: HashTables, num_cells: int
) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = space.row_points(batch["vector"])
            for table in range(len(index)):
                buckets = index.buckets(points, table)
                with_cell = batch.append_column(
                    "cell", pa.array(_assign_cells(buckets, table, num_cells))
                )
                yield with_cell.append_column("bucket", pa.array(buckets))

    return rows.mapInArrow(
        assign_buckets, f"{rows.schema.toDDL()}, cell bigint, bucket bigint"
    )


def _generate_probes(
    queries: DataFrame, space: _VectorSpace, index: HashTables, num_cells: int
) -> DataFrame:
    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = space.query_points(batch["vector"])
            query_idx = np.repeat(np.arange(len(batch)), index.probes)
            for table in range(len(index)):
                buckets = index.probe_order(points, table).ravel()
                cell_ids = _assign_cells(buckets, table, num_cells)
                order = np.lexsort((cell_ids, query_idx))
                bounds = ragged.run_bounds(query_idx, cell_ids[order])
                query_probes = batch.take(query_idx[bounds[:-1]])
                query_probes = query_probes.append_column(
                    "cell", pa.array(cell_ids[order[bounds[:-1]]])
                )
                probed = pa.ListArray.from_arrays(bounds, buckets[order])
                yield query_probes.append_column("buckets", probed)

    schema = f"{queries.schema.toDDL()}, cell bigint, buckets array<bigint>"
    return queries.mapInArrow(route_queries, schema)


def _iter_bucket_candidates(
    rows: pa.Table, query_probes: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, row indices) for each probed bucket, splitting queries into batches."""
    row_buckets = rows["bucket"].to_numpy()
    by_bucket = np.argsort(row_buckets)
    bucket_bounds = ragged.run_bounds(row_buckets[by_bucket])
    probed, lengths = _flatten_lists(query_probes["buckets"])
    buckets = ragged.find(row_buckets[by_bucket[bucket_bounds[:-1]]], probed)
    order = np.argsort(buckets)[np.count_nonzero(buckets < 0) :]
    buckets = buckets[order]
    query_idx = ragged.parent_indices(ragged.bounds_from_lengths(lengths))[order]
    for run_start, run_end in pairwise(ragged.run_bounds(buckets)):
        row_idx = by_bucket[
            bucket_bounds[buckets[run_start]] : bucket_bounds[buckets[run_start] + 1]
        ]
        batch_size = max(1, _SCORE_BATCH_SIZE // len(row_idx))
        for start in range(run_start, run_end, batch_size):
            yield query_idx[start : min(run_end, start + batch_size)], row_idx


def _rerank(
    rows: pa.Table, query_probes: pa.Table, space: _VectorSpace, k: int
) -> pa.Table:
    """Return the top ``k`` candidates for each query in one block.

    Candidates are shortlisted by matrix multiplication, whose rounding depends on row position.
    Final scores are therefore recomputed in a fixed summation order so equal vectors tie exactly.
    """
    ids = rows["id"].to_numpy()
    query_ids = query_probes["id"].to_numpy()
    vectors = space.matrix(rows["vector"])
    queries = space.matrix(query_probes["vector"])
    tolerance = 1e-12 * space.largest_norm * np.linalg.norm(queries, axis=1)
    top_scores = np.full((len(queries), k), -np.finfo(float).max / 2)

    def rescore_and_prune(candidates: list[Ranking]) -> Ranking:
        query_idx, row_idx, approx_scores = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        keep = approx_scores >= top_scores[query_idx, 0] - tolerance[query_idx]
        query_idx = query_idx[keep]
        row_idx = row_idx[keep]
        scores = np.zeros(keep.sum())
        for dimension in range(space.dimensions):
            scores += queries[query_idx, dimension] * vectors[row_idx, dimension]
        top_k = _top_k_indices(query_idx, ids[row_idx], scores, k)
        return query_idx[top_k], row_idx[top_k], scores[top_k]

    candidates, num_pending = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], 0
    for bucket_queries, bucket_rows in _iter_bucket_candidates(rows, query_probes):
        scores = queries[bucket_queries] @ vectors[bucket_rows].T
        scores[query_ids[bucket_queries, None] == ids[bucket_rows]] = -np.inf
        top_scores[bucket_queries] = np.partition(
            np.hstack([top_scores[bucket_queries], scores]), -k
        )[:, -k:]
        query_idx, row_idx = np.nonzero(
            scores
            >= (top_scores[bucket_queries, 0] - tolerance[bucket_queries])[:, None]
        )
        candidates.append(
            (
                bucket_queries[query_idx],
                bucket_rows[row_idx],
                scores[query_idx, row_idx],
            )
        )
        if (num_pending := num_pending + len(query_idx)) > _SCORE_BATCH_SIZE:
            candidates, num_pending = [rescore_and_prune(candidates)], 0
    query_idx, row_idx, scores = rescore_and_prune(candidates)
    return pa.Table.from_batches(
        [_to_result_batch(query_ids[query_idx], ids[row_idx], scores)]
    )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge partial results, sorted by query id, into one top-``k`` list per query.

    The last query in each batch is carried over because it may continue in the next batch.
    """
    carryover = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    for batch in batches:
        (ids, lengths), (scores, _) = _flatten_lists(batch["ids"]), _flatten_lists(
            batch["scores"]
        )
        incoming = (np.repeat(batch["query_id"].to_numpy(), lengths), ids, scores)
        ranking = [
            np.concatenate(parts) for parts in zip(carryover, incoming, strict=True)
        ]
        top_k = _top_k_indices(*ranking, k)
        is_complete = ranking[0][top_k] != batch["query_id"][-1].as_py()
        carryover = tuple(column[top_k[~is_complete]] for column in ranking)
        yield _to_result_batch(*(column[top_k[is_complete]] for column in ranking))
    yield _to_result_batch(*carryover)


def _top_k_indices(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` distinct ids, ordered by query and rank."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[ragged.run_bounds(query_ids[order], ids[order])[:-1]]
    bounds = ragged.run_bounds(query_ids[order])
    return order[ragged.ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]


def _to_result_batch(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    bounds = ragged.run_bounds(query_ids)
    return pa.record_batch(
        {
            "query_id": query_ids[bounds[:-1]],
            "ids": pa.ListArray.from_arrays(bounds, ids),
            "scores": pa.ListArray.from_arrays(bounds, scores),
        }
    )


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
