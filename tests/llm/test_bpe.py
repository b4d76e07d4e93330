"""Tests that BPE encoding and decoding match the tokenizers library."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from spindlewatch.llm.bpe import (
    MergeTable,
    decode_documents,
    encode_documents,
    load_tokenizer,
)
from spindlewatch.llm.queries import token_round_trips
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_ROWS

FRAGMENTS = [
    *"aaAZ  \t\n'1.!éßİΣς\u0301\u00a0\u0085\u001c\u200b\u3000ſ²漢🙂\x00",
    *(
        "'s",
        "'LL",
        "the",
        "ing",
        "aaaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(3)
    characters = [
        chr(codepoint)
        for codepoint in range(0x1F000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    return [
        *(text for _, text in EDGE_CASE_ROWS),
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)),
        *("".join(rng.choices(characters, k=6)) for _ in range(1000)),
        *(f"{character} a{character}1{character}." for character in characters[:0x250]),
        "a" * 5001,
        "".join(rng.choices("abcdefgh", k=5000)),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference(name):
    texts = generate_edge_case_texts()
    tokenizer = load_tokenizer(name)
    ids, bounds = tokenizer.encode(pa.array(texts))
    expected = by_hand.token_ids(texts, name)
    assert [ids[start:stop].tolist() for start, stop in pairwise(bounds)] == expected
    decoded = by_hand.load_reference_tokenizer(name).decode_batch(
        expected, skip_special_tokens=False
    )
    assert tokenizer.decode(ids, bounds).to_pylist() == decoded


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_long_words_with_repeated_fragments_match_reference(name):
    rng = random.Random(4)
    alphabets = [
        list("abcdefghijklmnopqrstuvwxyz"),
        ["a", "ha", "o", "n", "the"],
        list(".-=!*"),
    ]
    texts = [
        "".join(
            rng.choice(alphabet) * rng.choice([1, 1, 1, 2, 3, 51, 300])
            for _ in range(200)
        )
        for alphabet in alphabets * 20
    ]
    ids, _ = load_tokenizer(name).encode(pa.array(texts))
    assert ids.tolist() == [
        token for tokens in by_hand.token_ids(texts, name) for token in tokens
    ]


def test_handles_blank_batches_and_unknown_ids():
    tokenizer = load_tokenizer()
    ids, bounds = tokenizer.encode(pa.array([None, " "]))
    assert tokenizer.decode(ids, bounds).to_pylist() == ["", ""]
    assert tokenizer.decode(
        np.array([0, 10**9, 2]), np.array([0, 3])
    ).to_pylist() == ["! #"]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="rank after"):
        MergeTable(*np.array([(2, 1, 3), (0, 1, 2)]).T, longest=3)


def test_edge_case_rows_round_trip_with_byte_level_bpe(odd_docs, corpus):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    rows = decode_documents(encode_documents(odd_docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.decoded == (row.text or "") and row.ids == "ids" for row in rows)
    assert encode_documents(corpus([]), tokenizer).collect() == []


def test_sample_digests_match_reference(spark, sample_dir, sample_texts):
    reference = by_hand.load_reference_tokenizer()
    expected = {
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(
            sample_texts, by_hand.token_ids(list(sample_texts.values()))
        )
    }
    assert set(token_round_trips(spark, sample_dir).collect()) == expected
