"""Tests for SimHash fingerprints, VP-tree search and grouping against an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from spindlewatch.llm import simhash
from spindlewatch.llm.queries import simhash_groups
from spindlewatch.llm.vantage_tree import VantageTree
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_ROWS, prose


def close(first: int, second: int) -> bool:
    return (first ^ second).bit_count() <= 2


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate random fingerprints, most within a small Hamming distance of another."""
    rng, points = random.Random(6), [0, 2**64 - 1]
    while len(points) < count:
        point = rng.choice([rng.getrandbits(64), rng.choice(points), points[0]])
        points.append(
            point ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_vp_tree_finds_all_pairs_within_distance_and_prunes_leaves(distance):
    points = generate_clustered_fingerprints(1500)
    tree = VantageTree(points, leaf_size=8)
    actual = [pair for pairs in tree.matches(points, distance) for pair in zip(*pairs)]
    within_distance = np.bitwise_count(points[:, None] ^ tree.points) <= distance
    assert sorted(actual) == list(zip(*np.nonzero(within_distance)))
    leaf_visits, _ = tree.leaves_near(points, distance)
    assert len(leaf_visits) < 0.5 * len(points) * (len(tree.leaf_bounds) - 1)


def test_sharding_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_SHARD_FINGERPRINTS", 64)
    points = generate_clustered_fingerprints(1200)
    nodes_df = spark.createDataFrame(pa.table({"node": points.view(np.int64)}))
    rows = simhash.hamming_links(nodes_df, 2).collect()
    edges = {frozenset(node % 2**64 for node in row) for row in rows}
    actual = by_hand.connected_components(
        points.tolist(), lambda *pair: frozenset(pair) in edges
    )
    assert actual == by_hand.connected_components(points.tolist(), close)


def test_sample_groups_match_reference(spark, sample_dir, sample_texts):
    ids = sorted(sample_texts)
    fingerprints = [by_hand.simhash(sample_texts[doc_id]) for doc_id in ids]
    roots = by_hand.connected_components(fingerprints, close)
    expected = [
        (ids[n], f"{fingerprints[n]:016x}", ids[root]) for n, root in enumerate(roots)
    ]
    assert sorted(simhash_groups(spark, sample_dir).collect()) == expected


def test_deduplicates_large_near_duplicate_cluster(spark_at_scale, corpus):
    texts = [
        prose(n) if n % 3 else f"{prose(0, 1500)} edition {n % 40}" for n in range(240)
    ]
    roots = by_hand.connected_components(
        [by_hand.simhash(text) for text in texts], close
    )
    deduplicated = simhash.drop_near_duplicates(
        corpus(texts, 4, spark_at_scale)
    ).collect()
    assert sorted(deduplicated) == [(root, texts[root]) for root in sorted(set(roots))]
    assert len(deduplicated) < 170


def test_handles_edge_case_rows(odd_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    expected = [
        (n, by_hand.simhash(text), 1 if n in (2, 3) else n)
        for n, text in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input(corpus):
    assert simhash.near_duplicate_groups(corpus([])).collect() == []
