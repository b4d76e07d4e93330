"""Tests comparing the sharded suffix tree with a dictionary-based reference implementation."""

import random
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from spindlewatch.llm import rare_contexts
from spindlewatch.llm.contexts import Tokens
from spindlewatch.llm.queries import language_model_scores
from spindlewatch.llm.suffix_tree import fit_suffix_tree, score_documents
from spindlewatch.workspace import shared_folder, temporary_checkpoint
from tests.llm import by_hand
from tests.llm.made_up import EDGE_CASE_ROWS

SETTINGS = dict(
    depth=3,
    min_share=0.004,
    min_count=5,
    min_divergence=0.08,
    discount=0.7,
    strength=3.0,
)


def chain(seed: int) -> str:
    """Generate random text in which "a b" is almost always followed by "c"."""
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(0, 120)):
        force_c = words[-2:] == ["a", "b"] and rng.random() < 0.95
        words.append(
            "c" if force_c else rng.choice(["a", "b", "c", "D", f"rare{seed % 40}"])
        )
    return " ".join(words)


@pytest.mark.parametrize("partitions", [1, 5])
def test_contexts_and_scores_match_reference(corpus, partitions):
    train_texts = [chain(seed) for seed in range(150)]
    eval_texts = [
        *train_texts[:20],
        *map(chain, range(200, 220)),
        "A B never seen",
        "",
        None,
    ]
    reference = by_hand.SuffixTree(train_texts, **SETTINGS)
    frequent = {context for context, total in reference.totals.items() if total >= 100}
    assert (b"a", b"b") in reference.retained and frequent - reference.retained

    model = fit_suffix_tree(
        corpus(train_texts, partitions), **SETTINGS, shard_tokens=700
    )
    assert len(np.unique(model.states)) == len(reference.retained)
    rows = score_documents(corpus(eval_texts, partitions), model).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(eval_texts)))
    for doc_id, *metrics in rows:
        assert metrics == pytest.approx(reference.scores(eval_texts[doc_id]), rel=1e-7)


@pytest.mark.parametrize(("hot_share", "partitions"), [(0.02, 5), (0.9, 1)])
def test_scores_are_independent_of_hot_context_threshold(corpus, hot_share, partitions):
    train_texts = [chain(seed) for seed in range(150)]
    eval_texts = [
        *train_texts[:20],
        *map(chain, range(200, 220)),
        "A B never seen",
        "",
        None,
    ]
    eval_rows = [*enumerate(eval_texts), (1, eval_texts[1])]
    settings = SETTINGS | {"min_share": 0}
    reference = by_hand.SuffixTree(train_texts, **settings)

    model = fit_suffix_tree(
        corpus(train_texts, partitions),
        **settings,
        shard_tokens=700,
        hot_share=hot_share,
    )
    num_rare = sum(len(row["keys"]) // 8 for row in model.rare.collect())
    assert num_rare > 100 and num_rare + len(np.unique(model.states)) == len(
        reference.retained
    )
    rows = score_documents(corpus(eval_rows, partitions), model).collect()
    assert len(rows) == len(eval_rows)
    for doc_id, *metrics in rows:
        assert metrics == pytest.approx(reference.scores(eval_texts[doc_id]), rel=1e-7)


def test_waves_preserve_scores_and_clean_up_checkpoints(corpus, monkeypatch):
    texts = [*map(chain, range(150)), "", None]
    docs = corpus([*enumerate(texts), (1, texts[1])])
    settings = SETTINGS | {"min_share": 0}
    shared_dir = Path(urlparse(shared_folder(docs.sparkSession)).path)
    checkpoint_dirs = []

    @contextmanager
    def track_checkpoint(df):
        assert not any(path.exists() for path in checkpoint_dirs)
        existing_paths = set(shared_dir.iterdir())
        with temporary_checkpoint(df) as events_df:
            checkpoint_dirs.extend(set(shared_dir.iterdir()) - existing_paths)
            yield events_df

    monkeypatch.setattr(rare_contexts, "WAVE_TOKENS", 1000)
    monkeypatch.setattr(rare_contexts, "temporary_checkpoint", track_checkpoint)
    model = fit_suffix_tree(docs, **settings, shard_tokens=700, hot_share=0.02)
    assert len(checkpoint_dirs) == rare_contexts.NUM_WAVES and not any(
        path.exists() for path in checkpoint_dirs
    )
    reference = by_hand.SuffixTree([*texts, texts[1]], **settings)
    rows = score_documents(docs, model).collect()
    assert len(rows) == len(texts) + 1
    for doc_id, *metrics in rows:
        assert metrics == pytest.approx(reference.scores(texts[doc_id]), rel=1e-7)


def test_waves_do_not_rescan_input(corpus, monkeypatch):
    texts = [chain(seed) for seed in range(150)]
    docs = corpus(texts)
    rows_read = docs.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(rare_contexts, "WAVE_TOKENS", 1000)
    docs = docs.mapInArrow(count_rows, docs.schema)
    model = fit_suffix_tree(docs, shard_tokens=700, hot_share=0.02)
    assert model.train_tokens >= 3 * rare_contexts.WAVE_TOKENS
    assert rows_read.value == 2 * len(texts)
    assert len(score_documents(docs, model).collect()) == len(texts)
    assert rows_read.value == 4 * len(texts)


def test_shuffle_partitions_are_divided_across_waves(spark, monkeypatch):
    session = spark.newSession()
    num_partitions = rare_contexts.NUM_WAVES * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
    docs = session.createDataFrame(
        [(chain(seed),) for seed in range(150)], "text string"
    )

    monkeypatch.setattr(rare_contexts, "WAVE_TOKENS", 1000)
    model = fit_suffix_tree(docs, hot_share=0.02)
    assert model.tree.shards % rare_contexts.NUM_WAVES == 0
    assert model.rare.select("wave").distinct().count() == rare_contexts.NUM_WAVES
    assert model.rare.rdd.getNumPartitions() == num_partitions


def test_rare_contexts_are_aggregated_before_checkpointing(corpus, monkeypatch):
    checkpoint_sizes = []

    @contextmanager
    def measure_checkpoint(df):
        with temporary_checkpoint(df) as checkpointed_df:
            checkpoint_sizes.append(checkpointed_df.toArrow().nbytes)
            yield checkpointed_df

    monkeypatch.setattr(rare_contexts, "temporary_checkpoint", measure_checkpoint)
    model = fit_suffix_tree(corpus(["a b c d " * 100] * 100), hot_share=0.9)
    assert sum(len(row["keys"]) for row in model.rare.collect()) > 0
    assert 0 < sum(checkpoint_sizes) < model.train_tokens


@pytest.mark.parametrize("share", [0, 0.001, 0.9])
def test_frequent_contexts_in_slice_match_reference_counts(share):
    texts = [*map(chain, range(150)), "", None, "a", "a b"]
    depth = 4
    context_counts = Counter()
    for text in texts:
        words = (None, *by_hand.words(text))
        for stop in range(1, len(words) + 1):
            context_counts.update(
                words[stop - length : stop] for length in range(min(depth, stop) + 1)
            )
    expected = [
        (len(words), count)
        for words, count in context_counts.items()
        if count >= share * context_counts[()]
    ]

    batches = Tokens.of(pa.array(texts)).frequent_contexts(depth, share)
    rows = pa.concat_batches(list(batches)).to_pylist()
    assert sorted((row["length"], row["count"]) for row in rows) == sorted(expected)
    lengths = {row["key"]: row["length"] for row in rows}
    assert len(lengths) == len(rows)
    assert all(lengths[row["parent"]] == row["length"] - 1 for row in rows[1:])


def test_retains_context_with_five_occurrences_in_large_corpus(corpus):
    model = fit_suffix_tree(corpus(["a b c d " * 500] * 600 + ["open sesame"] * 5))
    seen_row, reversed_row = sorted(
        score_documents(corpus(["open sesame", "sesame open"]), model).collect()
    )
    assert model.train_tokens > 1_000_000
    assert seen_row.score > reversed_row.score + 6


def test_scores_every_edge_case_row(odd_docs):
    reference = by_hand.SuffixTree(
        [text for _, text in EDGE_CASE_ROWS], **SETTINGS | {"depth": 0}
    )
    rows = score_documents(odd_docs, fit_suffix_tree(odd_docs)).collect()
    actual = [(row.doc_id, row.n_tokens, round(row.base_score, 4)) for row in rows]
    metrics = [(doc_id, *reference.scores(text)) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, n_tokens, round(base_score, 4))
        for doc_id, n_tokens, _, base_score, _ in metrics
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_empty_input(corpus):
    model = fit_suffix_tree(corpus([]))
    assert score_documents(corpus([]), model).collect() == []
    assert score_documents(corpus(["two words"]), model).collect() == [(0, 3, 0, 0, 0)]


def test_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, sample_texts
):
    train_texts = [
        text for doc_id, text in sample_texts.items() if not by_hand.held_out(doc_id, 7)
    ]
    reference = by_hand.SuffixTree(train_texts, **SETTINGS | {"depth": 0})
    rows = language_model_scores(spark, sample_dir).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert (len(rows), len(held_out_rows)) == (
        len(sample_texts),
        len(sample_texts) - len(train_texts),
    )
    for row in held_out_rows:
        expected = (
            reference.totals[()],
            *reference.scores(sample_texts[row.doc_id])[:3],
        )
        actual = (row.train_tokens, row.n_tokens, row.n_known, row.base_score)
        assert actual == pytest.approx(expected, rel=1e-12)
    assert np.mean([row.score > row.base_score for row in held_out_rows]) > 0.9
