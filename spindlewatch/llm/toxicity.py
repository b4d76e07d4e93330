"""Toxicity scoring that compares compressed sizes under a toxic and an ordinary dictionary.

Texts are split into windows of a few words, and each window is compressed with both zstandard
dictionaries. A window is flagged if the toxic one saves a calibrated number of bytes. Logistic
regression maps the fraction of flagged windows and their densest cluster to a probability.

Toxic and ordinary texts share nearly all their vocabulary. So would dictionaries from zstandard's
built-in trainer, which selects segments by frequency, making the size difference mostly noise.
Instead, each dictionary gets the discriminative segments of its class. Both also contain the same
background of frequent words and near misses of those segments, so its effect cancels out.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    endswith,
    greatest,
    lit,
    log,
    xxhash64,
)

from spindlewatch.llm import ragged
from spindlewatch.llm.batches import SLICE_BYTES, apply_in_slices, slice_batches
from spindlewatch.llm.words import split_on_punctuation
from spindlewatch.workspace import checkpoint

# Windows this short are stored without entropy coding, so one matched byte is one byte saved.
WINDOW_WORDS = 4
CANDIDATE_SAVINGS = (1, 2, 3, 4, 6)

# zstandard stores a block uncompressed unless it shrinks by several bytes; padding ensures it does.
_PADDING = b" " + bytes(32)

# Every window becomes a Python object, so use smaller slices than usual.
_WINDOW_SLICE_BYTES = SLICE_BYTES // 4

_SEGMENT_BYTES = range(5, 14)
_MIN_RATE_RATIO = 16
_BACKGROUND_WORDS = 64
_CLUSTER_WINDOWS = 32
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class Dictionaries:
    """The raw content of the two zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic dictionary, and each text's offsets."""
        windows, bounds = _windows(texts)
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(_build_compressor(content).compress, windows)),
                int,
                len(windows),
            )
            for content in (self.ordinary, self.toxic)
        )
        return ordinary_sizes - toxic_sizes, bounds


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the minimum saving that flags a window, and logistic regression weights."""

    dictionaries: Dictionaries
    least_saving: int
    weights: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null counts as empty (no flags)."""

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            savings, bounds = self.dictionaries.savings(texts)
            features = _extract_features(savings >= self.least_saving, bounds)
            return pa.array(_logistic((features * self.weights).sum(axis=1)))

        return apply_in_slices(
            predict_probabilities, "double", text, size=_WINDOW_SLICE_BYTES
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 20_000,
    max_segments: int = 2_000,
) -> ToxicityModel:
    """Train and calibrate on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``rows_per_class`` documents per class are sampled by a hash of their id and reweighted to
    the true class proportions. Each dictionary has up to ``max_segments`` class-specific segments.
    Texts are never collected to the driver.

    Null ids and other label values are ignored. Duplicate labels resolve to the maximum. Texts are
    deduplicated for dictionary training. If either class is missing, the model scores everything 0.
    """
    sample, class_weights = _labelled_sample(docs, labels, rows_per_class)
    if len(class_weights) < 2:
        return ToxicityModel(Dictionaries(b"", b""), 1, (-np.inf, 0.0, 0.0))
    dictionaries = _train_dictionaries(sample, max_segments)

    def extract_candidate_features(texts: pa.Array) -> pa.Array:
        savings, bounds = dictionaries.savings(texts)
        matrix = np.hstack(
            [
                _extract_features(savings >= threshold, bounds)
                for threshold in CANDIDATE_SAVINGS
            ]
        )
        return ragged.to_binary(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        )

    features = apply_in_slices(
        extract_candidate_features, "binary", "text", size=_WINDOW_SLICE_BYTES
    )
    training_data = sample.select(
        "toxic", "copies", features.alias("evidence")
    ).toArrow()
    training_data = training_data.sort_by(
        [(name, "ascending") for name in training_data.column_names]
    )
    targets = training_data["toxic"].to_numpy()
    feature_matrices = ragged.from_binary(training_data["evidence"], float)[0]
    feature_matrices = feature_matrices.reshape(
        len(targets), len(CANDIDATE_SAVINGS), -1
    ).swapaxes(0, 1)
    sample_weights = (
        training_data["copies"].to_numpy() * np.array(class_weights)[targets]
    )
    fits = [
        _fit_logistic_regression(
            matrix, targets, sample_weights / sample_weights.mean()
        )
        for matrix in feature_matrices
    ]
    best_index = int(np.argmin([loss for loss, _ in fits]))
    return ToxicityModel(
        dictionaries, CANDIDATE_SAVINGS[best_index], tuple(fits[best_index][1].tolist())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the model's score, based only on the full ``text``.

    Every row is kept and scored independently, regardless of length. Null and empty texts score the
    same as a text with no flagged windows. An existing ``toxicity`` column is overwritten and all
    others pass through. Empty input produces empty output.
    """
    return docs.withColumn("toxicity", model.score("text"))


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> tuple[DataFrame, list[float]]:
    """Return a stratified sample of labelled documents and each class's inverse sampling rate."""
    valid_labels = checkpoint(
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    ordinary, toxic = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(ordinary.union(toxic)), "doc_id")
        .groupBy("text", "toxic")
        .agg(count("*").alias("copies"))
    )
    class_sizes = sorted(valid_labels.groupBy("toxic").count().collect())
    return checkpoint(sample), [
        max(1, size / rows_per_class) for _, size in class_sizes
    ]


def _train_dictionaries(sample: DataFrame, max_segments: int) -> Dictionaries:
    classes = ("ordinary", "toxic")
    counts = checkpoint(
        sample.mapInArrow(
            _count_segments, "segment binary, ordinary bigint, toxic bigint"
        )
        .groupBy("segment")
        .agg(*(F.sum(name).alias(name) for name in classes))
        .filter(col("ordinary") + col("toxic") > 1)
    )
    totals = counts.filter(F.length("segment") == 0).first()
    if totals is None or not all(totals[name] for name in classes):
        return Dictionaries(b"", b"")
    ordinary, toxic = (
        _select_discriminative_segments(
            counts, totals, target_class, other_class, max_segments
        )
        for target_class, other_class in (classes, classes[::-1])
    )
    whole_words = counts.filter(endswith("segment", lit(b" ")))
    frequent_words = whole_words.orderBy(desc("ordinary"), "segment").limit(
        _BACKGROUND_WORDS
    )
    background = [
        *(
            row.segment
            for row in frequent_words.collect()
            if not row.segment.startswith(tuple(toxic))
        ),
        *(
            near_miss
            for segment in ordinary + toxic
            for near_miss in (segment[:-1], segment[1:])
        ),
    ]
    contents = [
        b"\n".join(class_segments + background) for class_segments in (ordinary, toxic)
    ]
    # Pad so that the match offset of any entry in either dictionary takes the same number of bits.
    padding = b"\n" * 2 ** (max(map(len, contents)) + 128).bit_length()
    return Dictionaries(*(content + padding for content in contents))


def _count_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count prefixes of space-padded words (" word ") by class, counting each word once per text.

    The empty segment is a prefix of every word, so its counts are the class totals.
    """
    for batch in slice_batches(batches, "text"):
        words = split_on_punctuation(batch["text"])
        text_word_keys = np.sort(
            ragged.parent_indices(words.bounds) << 32 | words.codes
        )
        text_indices, codes = np.divmod(
            text_word_keys[ragged.run_bounds(text_word_keys)[:-1]], 1 << 32
        )
        labels = batch["toxic"].to_numpy()[text_indices]
        counts = {
            name: np.bincount(codes[labels == label], minlength=len(words.vocabulary))
            for label, name in enumerate(("ordinary", "toxic"))
        }
        padded_words = pc.binary_join_element_wise(b"", words.vocabulary, b"", b" ")
        for length in (0, *_SEGMENT_BYTES):
            table = pa.table(
                {"segment": pc.binary_slice(padded_words, 0, length), **counts}
            )
            table = table.filter(
                pc.greater_equal(pc.binary_length(padded_words), length)
            )
            segment_counts = table.group_by("segment", use_threads=False).aggregate(
                [(name, "sum") for name in counts]
            )
            yield from segment_counts.rename_columns(["segment", *counts]).to_batches()


def _select_discriminative_segments(
    counts: DataFrame,
    totals: Row,
    target_class: str,
    other_class: str,
    max_segments: int,
) -> list[bytes]:
    """Select segments that are significantly more frequent in ``target_class`` than the other.

    The log-likelihood ratio threshold grows with corpus size to correct for multiple comparisons.
    If one segment is a prefix of another, the higher-scoring one is kept; ties go to the longer.
    """
    total_count = totals[target_class] + totals[other_class]
    segment_count = col(target_class) + col(other_class)
    log_likelihood_ratio = sum(
        col(name)
        * log(greatest(name, lit(1)) / (segment_count * (totals[name] / total_count)))
        for name in (target_class, other_class)
    )
    candidates = counts.filter(
        (
            col(target_class) / totals[target_class]
            >= _MIN_RATE_RATIO * col(other_class) / totals[other_class]
        )
        & (log_likelihood_ratio >= math.log1p(total_count / _MIN_RATE_RATIO))
    )
    ranked = candidates.orderBy(
        log_likelihood_ratio.desc(), F.length("segment").desc(), "segment"
    )
    selected, selected_prefixes = set(), set()
    for segment in (
        bytes(row.segment) for row in ranked.take(max_segments * len(_SEGMENT_BYTES))
    ):
        prefixes = {segment[:end] for end in range(len(segment))}
        if (
            len(selected) < max_segments
            and segment not in selected_prefixes
            and not prefixes & selected
        ):
            selected.add(segment)
            selected_prefixes |= prefixes
    return sorted(selected)


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_punctuation(texts)
    window_counts = -(-np.diff(words.bounds) // WINDOW_WORDS)
    window_indices = ragged.ranges(np.zeros_like(window_counts), window_counts)
    starts = np.repeat(words.bounds[:-1], window_counts) + WINDOW_WORDS * window_indices
    word_lists = pa.ListArray.from_arrays(
        np.append(starts, len(words.codes)), words.vocabulary.take(words.codes)
    )
    # Give each word its own surrounding spaces, so a match cannot consume the next word's space.
    windows = pc.binary_join_element_wise(
        b" ", pc.binary_join(word_lists, b"  "), _PADDING, b""
    )
    return windows.to_numpy(zero_copy_only=False), ragged.bounds_from_lengths(
        window_counts
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # The lazy strategy finds the longest match; faster strategies would stop at a near miss.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=_SEGMENT_BYTES.start,
        search_log=6,
        hash_log=16,
        chain_log=16,
        window_log=20,
    )
    padding = b"\n" * 8
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _extract_features(is_flagged: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, scaled flagged fraction and log densest-cluster size."""
    positions = np.flatnonzero(is_flagged)
    text_indices = np.searchsorted(bounds, positions, "right") - 1
    cluster_ends = np.minimum(positions + _CLUSTER_WINDOWS, bounds[text_indices + 1])
    max_cluster_sizes = np.zeros(len(bounds) - 1, int)
    np.maximum.at(
        max_cluster_sizes,
        text_indices,
        np.searchsorted(positions, cluster_ends) - np.arange(len(positions)),
    )
    flagged_fraction = ragged.segment_sums(is_flagged, bounds) / (np.diff(bounds) + 1)
    return np.column_stack(
        [
            np.ones(len(flagged_fraction)),
            10 * np.sqrt(flagged_fraction),
            np.log1p(max_cluster_sizes),
        ]
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit ridge logistic regression with non-negative feature weights; return loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        probabilities = _logistic(features @ weights)
        gradient = (
            features.T @ (sample_weights * (targets - probabilities))
            - _RIDGE_PENALTY * weights
        )
        hessian = (
            features.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ features
        )
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    if weights[1:].min() < 0:
        feature_mask = np.arange(len(weights)) != 1 + weights[1:].argmin()
        return _fit_logistic_regression(
            features * feature_mask, targets, sample_weights
        )
    log_odds = features @ weights
    return (
        sample_weights @ np.logaddexp(0, np.where(targets, -log_odds, log_odds)),
        weights,
    )
