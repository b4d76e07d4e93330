"""Tests that sequence packing emits each token exactly once and groups documents by BM25 rank."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from spindlewatch.llm import ragged
from spindlewatch.llm.bpe import load_tokenizer
from spindlewatch.llm.packing import (
    CorpusStats,
    InvertedIndex,
    pack_documents,
    retrieval_order,
)
from spindlewatch.llm.queries import packed_sequences
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_ROWS, prose


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def build_index(documents: list[list[int]], stats: CorpusStats) -> InvertedIndex:
    bounds = ragged.bounds_from_lengths(np.array([len(ids) for ids in documents]))
    return InvertedIndex(np.concatenate(documents).astype(np.uint16), bounds, stats)


def sequence_lengths(segments) -> list[int]:
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id]
        lengths[segment.sequence_id] += segment.length
    return list(lengths.values())


def test_scores_match_bm25_formula():
    rng = random.Random(7)
    documents = [
        [int(rng.paretovariate(0.5)) % 400 for _ in range(n + 1)] for n in range(80)
    ]
    stats = CorpusStats(np.linspace(0.1, 5, 400), mean_length=30)

    def bm25(query: list[int], ids: list[int]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(ids) / 30)
        term_freqs = {term: ids.count(term) for term in query}
        return sum(
            stats.idf[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in term_freqs.items()
        )

    for seed_doc in (0, 41, 79):
        expected = [bm25(documents[seed_doc], ids) for ids in documents]
        assert build_index(documents, stats).scores(seed_doc) == pytest.approx(
            expected, rel=1e-5
        )


def test_neighbours_fill_window_and_split_document_becomes_next_seed():
    documents = [[1, 2, 3], [9, 9, 9], [7, 8, 0], [1, 7, 8], [1, 2, 4], [9, 9, 9]]
    index = build_index(documents, CorpusStats(np.ones(10), mean_length=3))
    assert retrieval_order(index, np.full(6, 3), window=8) == [0, 4, 3, 2, 1, 5]


def test_each_sequence_contains_one_topic(corpus, tokenizer):
    topics = [
        "cat dog horse cow pig",
        "red blue green pink grey",
        "one two three four five",
    ]
    rng = random.Random(8)
    texts = [" ".join(rng.choices(topics[n % 3].split(), k=15)) for n in range(48)]
    topics_by_sequence = defaultdict(set)
    for segment in pack_documents(corpus(texts), tokenizer, 2, window=64).collect():
        topics_by_sequence[segment.sequence_id].add(segment.doc_id % 3)
    assert [len(topic_ids) for topic_ids in topics_by_sequence.values()] == [1] * 12


def test_packing_spreads_duplicates_across_shards_and_is_partition_invariant(
    corpus, tokenizer
):
    texts = [prose(n if n % 3 else 0) for n in range(150)]
    first, second = (
        pack_documents(
            corpus(texts, partitions), tokenizer, 2, 128, shard_tokens=6000
        ).collect()
        for partitions in (1, 5)
    )
    assert sorted(first) == sorted(second)
    shards = {segment.sequence_id >> 32 for segment in first}
    assert (
        len({segment.sequence_id >> 32 for segment in first if segment.doc_id % 3 == 0})
        >= 3
    )
    assert sum(length != 128 for length in sequence_lengths(first)) <= len(shards)


def test_packs_edge_case_rows_without_losing_tokens(odd_docs, corpus, tokenizer):
    segments = pack_documents(
        odd_docs, tokenizer, 2, window=100, shard_tokens=300
    ).collect()
    actual = Counter(
        (segment.doc_id, position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.token_ids, "<u4").tolist(), segment.start
        )
    )
    encoded = zip(
        EDGE_CASE_ROWS, by_hand.token_ids([text for _, text in EDGE_CASE_ROWS])
    )
    assert actual == Counter(
        (n, *pair) for (n, _), ids in encoded for pair in enumerate([*ids, 2])
    )
    assert max(sequence_lengths(segments)) == 100
    assert pack_documents(corpus([]), tokenizer, 2).collect() == []


def test_packs_all_sample_tokens_with_minimal_padding(spark, sample_dir, sample_texts):
    encoded = dict(zip(sample_texts, by_hand.token_ids(list(sample_texts.values()))))
    segments = sorted(packed_sequences(spark, sample_dir).collect())
    token_counts = Counter()
    for segment in segments:
        ids = np.array([*encoded[segment.doc_id], 2], "<u4")
        assert (segment.start, segment.doc_tokens) == (
            token_counts[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids[segment.start : segment.start + segment.length]
        )
        token_counts[segment.doc_id] += segment.length
    assert token_counts == {doc_id: len(ids) + 1 for doc_id, ids in encoded.items()}
    assert set(sorted(sequence_lengths(segments))[1:]) == {4096}
