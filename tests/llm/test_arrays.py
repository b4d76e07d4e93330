"""Tests for the array helpers shared by the corpus operators."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from spindlewatch.llm import ragged
from spindlewatch.llm.batches import (
    GROUPS_PER_TASK,
    apply_in_sorted_groups,
    slice_batches,
)
from spindlewatch.llm.keys import KeyIndex, distinct, group_keys
from spindlewatch.llm.words import (
    Words,
    hash_words,
    split_on_punctuation,
    split_on_whitespace,
)
from tests.llm import by_hand

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def to_word_lists(words: Words) -> list[list[bytes]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [flat_words[start:stop] for start, stop in pairwise(words.bounds)]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))), st.booleans())
def test_pack_round_trip(lists, ascending):
    values = np.array([value for values in lists for value in values], np.uint64)
    bounds = ragged.bounds_from_lengths(
        np.array([len(values) for values in lists], int)
    )
    actual, actual_bounds = ragged.unpack(
        ragged.pack(values, bounds, ascending), ascending
    )
    assert (actual.tolist(), actual_bounds.tolist()) == (
        values.tolist(),
        bounds.tolist(),
    )


@hypothesis_settings
@given(st.lists(st.none() | st.text("aZ É\t\n\x0b\x1c\u00a0.")))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    assert to_word_lists(words) == [by_hand.words(text) for text in texts]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 2**16) | st.integers(0, 2**63 - 1))))
def test_pack_wide_round_trip(lists):
    values = np.array([value for values in lists for value in values], np.int64)
    bounds = ragged.bounds_from_lengths(
        np.array([len(values) for values in lists], int)
    )
    actual, actual_bounds = ragged.unpack_wide(ragged.pack_wide(values, bounds))
    assert (actual.tolist(), actual_bounds.tolist()) == (
        values.tolist(),
        bounds.tolist(),
    )


@pytest.mark.parametrize("layout", [{}, {"layout": ragged.LARGE_PART_DTYPES}])
@pytest.mark.parametrize("lengths", [[0], [5000], [3, 0, 1], [5000, 0, 1, 7001]])
def test_short_and_long_lists_round_trip_in_each_layout(lengths, layout):
    bounds = ragged.bounds_from_lengths(np.array(lengths))
    indices = np.arange(bounds[-1], dtype=np.uint64)
    values = ragged.mix64(indices) >> indices % 64
    actual, actual_bounds = ragged.unpack(
        ragged.pack(values, bounds, **layout), **layout
    )
    assert (actual.tolist(), actual_bounds.tolist()) == (
        values.tolist(),
        bounds.tolist(),
    )


def test_word_hashes_match_only_for_equal_words():
    # Synthetic words of each length that differ by one byte or only by case.
    texts = [
        " ".join("a" * i + char + "a" * (length - i) for i in range(length + 1))
        for length in range(70)
        for char in "aAb\0é"
    ] + [None, "", " \t", "a\nb", "a"]
    hashes, bounds = hash_words(pa.array(["skipped", *texts])[1:])
    assert np.diff(bounds).tolist() == [len(by_hand.words(text)) for text in texts]
    words = [word for text in texts for word in by_hand.words(text)]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@hypothesis_settings
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_key_grouping_uses_all_64_bits(values):
    keys = np.array(values, np.uint64)
    assert group_keys(keys)[0].tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )
    unique_keys, inverse = distinct(keys)
    assert (unique_keys.tolist(), unique_keys[inverse].tolist()) == (
        sorted(set(values)),
        values,
    )


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_key_index_finds_only_indexed_keys(size):
    keys = np.append(
        np.arange(size, dtype=np.uint64), ragged.mix64(np.arange(size + 100))
    )
    positions = KeyIndex(keys[: 2 * size]).find(keys)
    assert positions.tolist() == [*range(2 * size), *[-1] * 100]
    assert (KeyIndex(np.repeat(keys[:9], 2)).find(keys[:9]) // 2).tolist() == list(
        range(9)
    )


def test_typographic_punctuation_separates_words():
    words = split_on_punctuation(pa.array(["“Café”—v2.0\u00a0©Ann", "b"]))
    assert to_word_lists(words) == [["café".encode(), b"v2", b"0", b"ann"], [b"b"]]


@hypothesis_settings
@given(st.lists(st.integers(0, 40), min_size=1), st.integers(1, 5))
def test_slices_are_bounded_and_independent_of_input_batching(lengths, batch_size):
    full_batch = pa.record_batch({"text": ["x" * length for length in lengths]})
    input_batches = [
        full_batch[start : start + batch_size]
        for start in range(0, len(full_batch), batch_size)
    ]
    slices = list(slice_batches(input_batches, "text", size=30, row_bytes=1))
    assert slices == list(slice_batches([full_batch], "text", size=30, row_bytes=1))
    assert pa.concat_batches(slices) == full_batch
    for texts in (batch["text"].to_pylist() for batch in slices):
        assert len(texts) == 1 or len("".join(texts)) + len(texts) <= 30


@pytest.mark.parametrize(
    "groups, per_task", [(3, 1), (5 * GROUPS_PER_TASK, GROUPS_PER_TASK)]
)
def test_groups_are_partitioned_evenly_into_bounded_tasks_without_splitting(
    groups, per_task, spark
):
    def describe_group(group, batches):
        ids = pa.concat_batches(list(batches))["id"].to_pylist()
        yield pa.record_batch(
            [[TaskContext.get().partitionId()], [ids]], ["task", "ids"]
        )

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    df = session.range(4 * groups).selectExpr("id", f"id % {groups} - 1 AS group")
    result = apply_in_sorted_groups(
        df, "group", groups, ["id"], describe_group, "task long, ids array<long>"
    )
    partition_ids, members = zip(*result.collect(), strict=True)
    assert sorted(members) == [
        list(range(start, 4 * groups, groups)) for start in range(groups)
    ]
    assert set(Counter(partition_ids).values()) == {per_task}
