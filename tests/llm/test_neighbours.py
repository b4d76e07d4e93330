"""Tests comparing multi-probe LSH nearest-neighbour search with brute-force search."""

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from spindlewatch.llm import neighbours
from spindlewatch.llm.queries import embedding_neighbours
from spindlewatch.llm.stable_hashing import HashTables
from tests.llm import by_hand


def table(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors, "id": ids})
    )


def collect_rankings(result_df) -> dict[int, list[tuple[int, float]]]:
    rankings = defaultdict(list)
    for row in sorted(result_df.collect()):
        rankings[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(rankings[row.query_id])
    return rankings


def recall_at_k(rankings, vectors, k) -> float:
    ground_truth = {
        query: by_hand.nearest_neighbours(vectors, query, len(vectors))
        for query in rankings
    }
    for query, ranking in rankings.items():
        assert len(ranking) == k
        assert ranking == [pair for pair in ground_truth[query] if pair in ranking]
    return np.mean(
        [
            pair in ground_truth[query][:k]
            for query in rankings
            for pair in rankings[query]
        ]
    )


def test_probes_are_ordered_by_distance():
    index = HashTables.draw(5, 1, 3, probes=27)
    point = np.random.default_rng(1).random((1, 5))
    bucket_offsets = (point @ index.directions[0] + index.shifts[0])[0] % 1

    def probe_cost(steps) -> float:
        return sum(
            {-1: offset, 0: 0, 1: 1 - offset}[step] ** 2
            for step, offset in zip(steps, bucket_offsets)
        )

    steps = np.array(sorted(product((-1, 0, 1), repeat=3), key=probe_cost))
    expected = index.buckets(point, 0) + steps @ index.multipliers[0]
    assert index.probe_order(point, 0)[0].tolist() == expected.tolist()


def test_recall_on_sample_data(spark, data_root):
    rows = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    rankings = collect_rankings(embedding_neighbours(spark, f"{data_root}/sf0.1"))
    assert set(rankings) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    assert recall_at_k(rankings, vectors, 20) >= 0.9


def test_recall_with_varying_norms_and_many_duplicates_in_split_blocks(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_VALUES", 64 * 150)
    rng = np.random.default_rng(2)
    points = rng.standard_normal((900, 8)) * rng.uniform(0.2, 3, (900, 1))
    points[::3] = 3 * points[1]
    points[1::3] = points[2] + rng.normal(0, 1e-6, (300, 8))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark_at_scale, list(vectors.items()))
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df, k=5, tables=3, probes=8, tuning_queries=150
    )
    rankings = collect_rankings(result_df)
    assert len(rankings) == 900
    assert recall_at_k(rankings, vectors, 5) >= 0.9


def test_handles_invalid_vectors_ties_and_fewer_than_k_rows(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [-np.inf, 1.0]]
    valid = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0]),
        (2, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
    ]
    vectors_df = table(
        spark, [*valid, (4, [9.0, 9.0]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    )
    rankings = collect_rankings(
        neighbours.nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
        )
    )
    assert rankings == {0: [(2, 2.0), (3, 2.0), (4, -1.0)]}


def test_handles_empty_input(spark):
    assert (
        neighbours.nearest_neighbours(table(spark, []), table(spark, [])).collect()
        == []
    )
