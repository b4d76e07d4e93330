"""Tests for SpotSigs extraction, pruned Jaccard and grouping against an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from spindlewatch.llm import spot_signatures
from spindlewatch.llm.spot_signatures import (
    SignatureExtractor,
    compare_text_columns,
    matching_groups,
    pruned_jaccard,
)
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_ROWS, prose


def compute_signatures(
    *texts: str | None, spotter: SignatureExtractor = SignatureExtractor()
) -> list[set[str]]:
    fingerprints = spotter.fingerprints(pa.array(texts, pa.string())).to_pylist()
    return [
        {fingerprint[i : i + 8] for i in range(0, len(fingerprint), 8)}
        for fingerprint in fingerprints
    ]


def jaccard(first: set, second: set) -> float:
    return len(first & second) / len(first | second) if first | second else 1.0


def test_signatures_are_chains_of_content_words_after_anchors():
    original, with_boilerplate, edited, with_stopword = compute_signatures(
        "the red fox ran off with blue eggs",
        "Home | Login | THE red, fox walked away with blue eggs: Print",
        "the red hen ran off with blue eggs",
        "the red and fox",
    )
    assert len(original) == 2 and with_boilerplate == original
    assert len(original & edited) == len(original & with_stopword) == 1


def test_distance_skips_content_words_and_chains_stop_at_document_boundaries():
    first, second = compute_signatures(
        "the x one x two", "the z one z two", spotter=SignatureExtractor(distance=2)
    )
    assert first == second
    assert (
        compute_signatures("ends with the", "more words")[0]
        == compute_signatures("ends with the")[0]
    )


def test_texts_without_anchors_get_distinct_signatures():
    first, second, punctuation_only = compute_signatures("1 2 3 4", "5 6 7 8", "?!")
    assert len(first) == 4 and not first & second and not punctuation_only


@pytest.mark.parametrize("threshold", [0, 0.3, 0.8, 1])
def test_pruned_jaccard_has_no_false_negatives(threshold):
    rng = random.Random(4)
    for _ in range(500):
        first = set(rng.sample(range(300), rng.choice([0, 4, 5, 40, 200])))
        second = set(sorted(first)[: int(len(first) * rng.choice([0.3, 0.8, 1]))])
        second |= set(rng.sample(range(300), rng.choice([0, 0, 3])))
        arrays = (np.array(sorted(members), np.uint32) for members in (first, second))
        exact = jaccard(first, second)
        assert pruned_jaccard(*arrays, threshold) == (
            exact if exact >= threshold else 0
        )


def test_groups_match_all_pairs_reference(corpus, monkeypatch):
    monkeypatch.setattr(spot_signatures, "_BLOCK_SETS", 16)
    rng, texts = random.Random(5), ["", None]
    for i in range(120):
        words = prose(i % 8 * (i % 3), 100).split()[: rng.randint(70, 100)]
        texts.append(" ".join(word for word in words if rng.random() > 0.03))
    expected = by_hand.connected_components(
        compute_signatures(*texts), lambda a, b: jaccard(a, b) >= 0.8
    )
    rows = sorted(matching_groups(corpus(texts)).collect())
    assert [row.component_id for row in rows] == expected
    assert 15 < len(set(expected)) < 100


def test_compares_edge_case_rows_independently(odd_docs):
    comparison_cols = {"same": col("text"), "other": lit("the end of something else")}
    rows = compare_text_columns(
        odd_docs.withColumns(comparison_cols), list(comparison_cols)
    ).collect()
    actual = [
        (r.near_same, r.matches_same, r.near_other, r.matches_other) for r in rows
    ]
    assert actual == [(1, True, 0, False)] * len(EDGE_CASE_ROWS)
    assert all(
        r.fingerprint == r.same_fingerprint and r.comparison == "comparison"
        for r in rows
    )


def test_grouping_handles_edge_case_rows_and_empty_input(odd_docs, corpus):
    actual = [
        (row.doc_id, row.component_id) for row in matching_groups(odd_docs).collect()
    ]
    expected = [
        (doc_id, 1 if doc_id in (2, 3) else doc_id) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert (
        matching_groups(corpus([])).collect()
        == compare_text_columns(corpus([]), []).collect()
        == []
    )
