"""Tests for pattern- and entropy-based secret detection and redaction. All credentials are fake."""

import hashlib
import math
import random
import string
from collections import Counter

import pytest

from spindlewatch.llm.batches import SLICE_BYTES
from spindlewatch.llm.queries import secret_findings
from spindlewatch.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    scan_secrets,
    window_entropies,
)
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_ROWS, prose

FAKE_SECRET = "q7Zr2LmX9vTb4NcK8wYs1HdG"


def test_rolling_entropy_matches_direct_computation():
    data = bytes(random.Random(9).choices(b"aaabbcdefgh0123", k=3000))
    windows = (Counter(data[i : i + 20]).values() for i in range(len(data) - 19))
    expected = [-sum(n / 20 * math.log2(n / 20) for n in counts) for counts in windows]
    assert list(window_entropies(data, 20)) == pytest.approx(expected)


def test_pattern_findings_match_reference_on_fuzzed_input(corpus):
    parts = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "to\u212aen",
        "=",
        ":",
        " ",
        '"',
        "é🙂",
        "\n",
    ]
    parts += ["abc", "abcdef", "AKIA", "ABCDEFG1", "0123456789ab"]
    rng = random.Random(10)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(2000)]
    kinds = set()
    for row in scan_secrets(corpus(texts)).collect():
        pattern_spans = [span for span in row.secrets if span.kind != "entropy"]
        assert pattern_spans == by_hand.pattern_secrets(row.text)
        kinds |= {kind for kind, _, _ in pattern_spans}
    assert kinds == {"assign", "access", "hex"}


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_detects_random_keys_for_each_alphabet(alphabet):
    rng = random.Random(11)
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    detected = [find_secrets(f"é {key} ") == [("entropy", 2, 42)] for key in keys]
    assert sum(detected) >= 0.97 * len(keys)


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (string.ascii_lowercase, 32),
        (string.ascii_uppercase, 32),
        (string.ascii_uppercase + "234567", 26),
    ],
)
def test_detects_random_keys_with_few_or_no_character_class_transitions(
    alphabet, length
):
    rng = random.Random(12)
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(2000)]
    detected = [
        find_secrets(f"é {key} ") == [("entropy", 2, 2 + length)] for key in keys
    ]
    assert sum(detected) >= 0.97 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean2",
        "usr/lib/python3/dist-packages/numpy",
        "a1a1a1a1a1a1a1a1a1a1z1z1z1",
        "3f2b8c1e-9d47-4a06-b5e3-7c19d0f4a862",
        f"sha512-{FAKE_SECRET}",
        f"{FAKE_SECRET}EXAMPLE",
    ],
)
def test_ignores_words_identifiers_and_allow_listed_strings(harmless):
    assert find_secrets(f"see {harmless} here") == []


def test_findings_with_same_start_offset_are_ordered_by_kind():
    assert find_secrets("token=AKIA" + "X" * 16) == [
        ("assign", 6, 26),
        ("access", 6, 26),
    ]


def test_allow_list_suppresses_only_entropy_findings():
    text = f"{FAKE_SECRET} and token={FAKE_SECRET}"
    assert [span.kind for span in find_secrets(text)] == ["entropy", "assign"]
    assert [span.kind for span in find_secrets(text, allow_list=["^q7Z"])] == ["assign"]


def test_redacts_all_secrets_at_end_of_long_text(corpus):
    prefix = prose(1, 40_000)
    text = f'{prefix} é token = "{"5e" * 16}", then {FAKE_SECRET}.'
    (row,) = redact_secrets(corpus([text])).collect()
    assert row.text == f'{prefix} é token = "[REDACTED]", then [REDACTED].'
    assert find_secrets(row.text) == []


def test_scans_and_redacts_every_slice_of_large_batch(corpus):
    filler = "é word " * (SLICE_BYTES // 32)
    texts = [
        f"{n} token=abcdef{n} {filler} AKIA{'X' * 16} {'5e' * 12}" for n in range(10)
    ]
    docs = corpus(texts, 1)
    actual = dict(scan_secrets(docs).select("doc_id", "secrets").collect())
    assert actual == dict(enumerate(map(by_hand.pattern_secrets, texts)))
    masked = [
        text.replace(filler, "...")
        for _, text in sorted(redact_secrets(docs).collect())
    ]
    assert masked == [
        f"{n} token=[REDACTED] ... [REDACTED] [REDACTED]" for n in range(10)
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, corpus):
    rows = scan_secrets(odd_docs).collect()
    assert [(row.secrets, row.start) for row in rows] == [([], "start")] * len(
        EDGE_CASE_ROWS
    )
    assert Counter(redact_secrets(odd_docs).collect()) == Counter(odd_docs.collect())
    assert scan_secrets(corpus([])).collect() == []


def test_sample_findings_match_reference(spark, sample_dir, sample_texts):
    rows = secret_findings(spark, sample_dir).collect()
    for row in rows:
        spans = by_hand.pattern_secrets(sample_texts[row.doc_id])
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        kinds = [s[0] for s in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
    assert len(rows) == len(sample_texts) and any(row.spans for row in rows)
