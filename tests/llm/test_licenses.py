"""Tests that license scanning agrees with a brute-force containment search."""

import random

import pytest

from spindlewatch.llm.license_templates import TEMPLATES
from spindlewatch.llm.licenses import BAND_ROWS, min_lsh_bands, scan_licenses
from spindlewatch.llm.queries import license_notices
from tests.llm.made_up import EDGE_CASE_ROWS, prose


def matches(docs, **options) -> dict:
    return {
        row.doc_id: row.license_matches
        for row in scan_licenses(docs, **options).collect()
    }


def test_each_template_matches_only_its_license_at_correct_offsets(corpus):
    texts = [
        f"é {prose(n, n)}\n{notice}\nzzz" for n, (_, notice) in enumerate(TEMPLATES)
    ]
    for doc_id, (match,) in matches(corpus(texts)).items():
        name, notice = TEMPLATES[doc_id]
        assert texts[doc_id][match.start : match.end] == notice.removesuffix(".")
        assert (match.license, match.containment) == (name, 1)


def test_edited_notices_match_iff_containment_meets_threshold(corpus):
    rng = random.Random(1)
    templates = [
        (f"L{size}", " ".join(f"w{size}x{n}" for n in range(size))) for size in (30, 90)
    ]
    texts, expected = [], {}
    for doc_id in range(200):
        name, notice = rng.choice(templates)
        keep_mask = [rng.random() > 0.07 for _ in notice.split()]
        edited = (
            word if keep else "other" for word, keep in zip(notice.split(), keep_mask)
        )
        texts.append(
            f"{prose(doc_id, doc_id)} {' '.join(edited).upper()} {prose(doc_id)}"
        )
        containment = sum(
            all(keep_mask[i : i + 3]) for i in range(len(keep_mask) - 2)
        ) / (len(keep_mask) - 2)
        expected[doc_id] = [(name, containment)] if containment >= 0.8 else []
    actual = matches(corpus(texts), templates=templates)
    assert {
        n: [(m.license, m.containment) for m in actual[n]] for n in actual
    } == expected
    assert 50 < sum(map(bool, expected.values())) < 150


def test_ignores_scattered_fragments_and_detects_distant_repeats(corpus):
    scattered = f"GNU General Public License {prose(1, 200)} Public License, version 3"
    repeated = f"All rights reserved. {prose(2, 40_000)} All rights reserved."
    actual = matches(
        corpus([scattered, repeated, "All rights", "reserved"], partitions=1)
    )
    assert [len(actual[doc_id]) for doc_id in range(4)] == [0, 2, 0, 0]


@pytest.mark.parametrize("similarity", [0.1, 0.25, 0.5])
def test_lsh_band_count_is_minimal_for_target_miss_rate(similarity):
    bands = min_lsh_bands(similarity, 1e-4)
    band_miss_prob = 1 - similarity**BAND_ROWS
    assert band_miss_prob**bands <= 1e-4 < band_miss_prob ** (bands - 1)


def test_rejects_template_shorter_than_one_shingle(corpus):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(corpus([]), [("MIT", "MIT License")])


def test_handles_edge_case_rows_and_empty_input(odd_docs, corpus):
    rows = scan_licenses(odd_docs).collect()
    assert [(row.license_matches, row.start) for row in rows] == [([], "start")] * len(
        EDGE_CASE_ROWS
    )
    assert matches(corpus([])) == {}


def test_detects_license_notices_in_sample_data(spark, sample_dir, sample_texts):
    phrases = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    for row in license_notices(spark, sample_dir).collect():
        text = sample_texts[row.doc_id].lower().replace("!!", "").replace(" |", "")
        assert row.licenses == [
            name for name, phrase in phrases.items() if phrase in text
        ]
