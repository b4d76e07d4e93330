"""Detect license notices using MinHash LSH for candidates and exact containment to verify them.

Templates are grouped by length. Each group scans a text in sliding windows with 50% overlap, so any
passage up to 25% longer than a template fits entirely in one window. A window containing the
required fraction of a template's shingles has a known minimum Jaccard similarity to it, and each
group uses enough bands to make a collision at that similarity almost certain.

The index is built from the templates alone and shipped in the task closure. No shuffle is required.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spindlewatch.llm import ragged
from spindlewatch.llm.batches import apply_in_slices
from spindlewatch.llm.license_templates import TEMPLATES
from spindlewatch.llm.words import Words, split_on_punctuation

SHINGLE_WORDS = 3
BAND_ROWS = 2

_STRETCH_FACTOR = 1.25
_SHINGLE_BATCH_SIZE = 2048

_MATCHES_SCHEMA = (
    "array<struct<license: string, start: bigint, end: bigint, containment: double>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "containment": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Add ``license_matches``: each notice's license, start, end and containment, in text order.

    A window matches a ``(license, text)`` template if it contains at least a ``containment``
    fraction of the template's three-word shingles. The LSH false negative rate is at most
    ``miss_rate``. Overlapping matches are ranked by matched minus missing shingles, with ties
    broken by shortest span, then license name. Offsets are in code points and ends are exclusive.

    Every row is kept and scanned independently, without truncation. Null or empty text yields no
    matches. An existing ``license_matches`` column is replaced and all other columns pass through.
    Empty input produces an empty DataFrame.
    """
    groups = _build_template_groups(templates, containment, miss_rate)
    matches = apply_in_slices(
        lambda texts: _scan_batch(texts, groups), _MATCHES_SCHEMA, "text"
    )
    return docs.withColumn("license_matches", matches)


def min_lsh_bands(similarity: float, miss_rate: float) -> int:
    """Return the fewest bands keeping false negatives within ``miss_rate`` at ``similarity``."""
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**BAND_ROWS)))


class _Match(NamedTuple):
    license: str
    shared: int
    size: int
    positions: np.ndarray

    def precedence(self) -> tuple:
        first, last = self.positions[[0, -1]]
        return self.size - 2 * self.shared, last - first, self.license, first


class _TemplateGroup:
    """An LSH index of templates that fit within ``stride`` shingles."""

    def __init__(
        self,
        templates: list[tuple[str, str]],
        stride: int,
        containment: float,
        miss_rate: float,
    ):
        self.licenses, template_texts = zip(*templates, strict=True)
        self.stride = stride
        words = split_on_punctuation(pa.array(template_texts))
        self.vocabulary = words.vocabulary
        template_ids, _, shingles = self._shingles(words)
        self.sets = [
            np.unique(shingles[template_ids == i]) for i in range(len(templates))
        ]
        sizes = np.array([len(shingles) for shingles in self.sets])
        self.needed = np.ceil(containment * sizes - 1e-9).astype(int)

        min_similarity = (self.needed / (2 * stride + sizes - self.needed)).min()
        self.seeds = ragged.mix64(
            np.arange(min_lsh_bands(min_similarity, miss_rate) * BAND_ROWS)
        )
        keys = self._band_keys(
            np.concatenate(self.sets), ragged.bounds_from_lengths(sizes)
        )
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.template_of_key = order // keys.shape[1]

    def matches(self, words: Words) -> Iterator[tuple[int, _Match]]:
        """Yield a (text index, match) pair for each verified match in a batch."""
        text_ids, positions, shingles = self._shingles(words)
        starts, lengths = self._windows(text_ids, positions - words.bounds[text_ids])
        for start, stop in ragged.chunk_ranges(
            ragged.bounds_from_lengths(lengths), _SHINGLE_BATCH_SIZE
        ):
            shingle_idx = ragged.ranges(starts[start:stop], lengths[start:stop])
            bounds = ragged.bounds_from_lengths(lengths[start:stop])
            for window, template in self._collisions(
                self._band_keys(shingles[shingle_idx], bounds)
            ):
                candidates = shingle_idx[bounds[window] : bounds[window + 1]]
                matched = candidates[
                    ragged.find(self.sets[template], shingles[candidates]) >= 0
                ]
                num_shared = len(np.unique(shingles[matched]))
                size = len(self.sets[template])
                if num_shared >= self.needed[template]:
                    match = _Match(
                        self.licenses[template], num_shared, size, positions[matched]
                    )
                    yield text_ids[matched[0]], match

    def _shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position and collision-free id of each in-vocabulary shingle.

        Shingles with words outside the template vocabulary cannot contribute to containment, and
        dropping them from a window only increases its similarity to a template.
        """
        word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        word_ids = np.append(word_ids[words.codes], [-1] * SHINGLE_WORDS)
        positions = np.flatnonzero(word_ids >= 0)
        shingles = word_ids[positions]
        for offset in range(1, SHINGLE_WORDS):
            in_vocab = word_ids[positions + offset] >= 0
            positions = positions[in_vocab]
            shingles = (
                shingles[in_vocab] * len(self.vocabulary) + word_ids[positions + offset]
            )
        text_ids = np.searchsorted(words.bounds, positions, "right") - 1
        in_bounds = positions + SHINGLE_WORDS <= words.bounds[text_ids + 1]
        return text_ids[in_bounds], positions[in_bounds], shingles[in_bounds]

    def _windows(
        self, text_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each window with enough shingles to match."""
        block_keys = (text_ids << 32) + offsets // self.stride
        starts = ragged.run_bounds(block_keys)[:-1]
        lengths = np.searchsorted(block_keys, block_keys[starts] + 2) - starts
        can_match = lengths >= self.needed.min()
        return starts[can_match], lengths[can_match]

    def _band_keys(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        hashes = ragged.mix64(ragged.mix64(shingles)[:, None] ^ self.seeds)
        signatures = np.minimum.reduceat(hashes, bounds[:-1])
        return (
            ragged.mix64(signatures).reshape(len(signatures), -1, BAND_ROWS).sum(axis=2)
        )

    def _collisions(self, keys: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the distinct (window, template) pairs that collide in at least one band."""
        starts, stops = (
            np.searchsorted(self.keys, keys.ravel(), side) for side in ("left", "right")
        )
        windows = np.repeat(np.arange(keys.size) // keys.shape[1], stops - starts)
        templates = self.template_of_key[ragged.ranges(starts, stops - starts)]
        pairs = np.unique(windows * len(self.sets) + templates)
        return zip(*np.divmod(pairs, len(self.sets)), strict=True)


def _build_template_groups(
    templates: Sequence[tuple[str, str]], containment: float, miss_rate: float
) -> list[_TemplateGroup]:
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    template_texts = pa.array([text for _, text in templates], pa.string())
    sizes = np.diff(split_on_punctuation(template_texts).bounds) - SHINGLE_WORDS + 1
    by_stride = defaultdict(list)
    for template, size in zip(templates, sizes, strict=True):
        if size < 1:
            raise ValueError(
                f"a template needs at least {SHINGLE_WORDS} words: {template}"
            )
        by_stride[2 ** math.ceil(math.log2(size * _STRETCH_FACTOR))].append(template)
    return [
        _TemplateGroup(group_templates, stride, containment, miss_rate)
        for stride, group_templates in by_stride.items()
    ]


def _scan_batch(texts: pa.Array, groups: list[_TemplateGroup]) -> pa.Array:
    words = split_on_punctuation(texts)
    data, bounds = ragged.from_binary(texts)
    matches_by_text = defaultdict(list)
    for group in groups:
        for text_id, match in group.matches(words):
            matches_by_text[text_id].append(match)

    results = [[] for _ in range(len(texts))]
    for text_id, matches in matches_by_text.items():
        text_start = bounds[text_id]
        char_offsets = text_start + np.flatnonzero(
            data[text_start : bounds[text_id + 1]] & 0xC0 != 0x80
        )
        for match in _resolve_overlaps(matches):
            first = match.positions[0]
            last = match.positions[-1] + SHINGLE_WORDS - 1
            start, end = np.searchsorted(
                char_offsets, [words.starts[first], words.ends[last]]
            )
            results[text_id].append(
                (match.license, start, end, match.shared / match.size)
            )
    return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))


def _resolve_overlaps(matches: list[_Match]) -> list[_Match]:
    """Greedily select matches by precedence and return them in text order.

    A match is dropped if those already selected cover at least half of its shingles.
    """
    covered, selected = set(), []
    for match in sorted(matches, key=_Match.precedence):
        positions = set(match.positions.tolist())
        if 2 * len(positions & covered) < len(positions):
            covered |= positions
            selected.append(match)
    return sorted(selected, key=lambda match: match.positions[0])
