"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from spindlewatch.llm import ragged

_LETTER_OR_DIGIT = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

# UTF-8 lead byte and length for U+0080 to U+00BF and U+2000 to U+2FFF (punctuation and symbols).
_SYMBOL_BLOCKS = ((0xC2, 2), (0xE2, 3))

# Words longer than this are too rare in a batch to benefit from vectorized hashing.
_LONG_WORD_BYTES = 40

# Number of unused bits in a uint64 that holds 0 to 8 bytes.
_SPARE_BITS = 64 - 8 * np.arange(9, dtype=np.uint64)

# Text chunk size that keeps the working arrays in the CPU cache.
_CACHE_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded word occurrences for a batch of texts, in reading order.

    ``codes`` index into ``vocabulary``, so each distinct word is processed once per batch.
    ``bounds`` holds each text's offsets into the occurrences. ``starts`` and ``ends`` are byte
    offsets from the start of the batch.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_on_whitespace(texts: pa.Array, lower: bool = True) -> Words:
    """Tokenize on ASCII whitespace, lowercasing A to Z if ``lower`` is set."""
    data, bounds = ragged.from_binary(texts)
    return _extract_words(
        _ascii_lower(data) if lower else data, bounds, _non_whitespace_mask(data)
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text bounds, tokenizing like :func:`split_on_whitespace`.

    No vocabulary is built. Hashing is vectorized across words, eight bytes at a time.
    """
    # Append a space to each text so that whitespace transitions mark all word boundaries.
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
    data, bounds = ragged.from_binary(padded)
    hashes = [np.zeros(0, np.uint64)]
    counts = np.zeros(len(texts), np.int64)
    for first, stop in ragged.chunk_ranges(bounds, _CACHE_CHUNK_BYTES):
        chunk = data[bounds[first] : bounds[stop]]
        offsets = bounds[first : stop + 1] - bounds[first]
        boundaries = np.flatnonzero(np.diff(_non_whitespace_mask(chunk), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        hashes.append(_hash_spans(_ascii_lower(chunk), starts, ends))
        counts[first:stop] = np.diff(np.searchsorted(starts, offsets))
    return np.concatenate(hashes), ragged.bounds_from_lengths(counts)


def split_on_punctuation(texts: pa.Array) -> Words:
    """Tokenize into runs of letters and digits, lowercasing A to Z."""
    data, bounds = ragged.from_binary(texts)
    in_word = np.frombuffer(bytearray(data).translate(_LETTER_OR_DIGIT), bool)
    for lead_byte, length in _SYMBOL_BLOCKS:
        symbol_offsets = np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
        in_word[symbol_offsets[symbol_offsets < len(data)]] = False
    return _extract_words(_ascii_lower(data), bounds, in_word)


def _ascii_lower(data: np.ndarray) -> np.ndarray:
    return data + (data - np.uint8(65) < 26) * np.uint8(32)


def _non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    return (data != 32) & (data - np.uint8(9) > 4)


def _find_word_boundaries(
    bounds: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    same_word = np.zeros(len(in_word) + 1, bool)
    same_word[1:-1] = in_word[1:] & in_word[:-1]
    same_word[bounds] = False
    return (
        np.flatnonzero(in_word & ~same_word[:-1]),
        np.flatnonzero(in_word & ~same_word[1:]) + 1,
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    # The XOR maps only a space to zero, so zero-padding cannot make two different words equal.
    padded = np.append(data ^ 32, np.zeros(8 + -len(data) % 8, np.uint8))
    blocks = padded.view("<u8")

    def read_uint64(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block_idx = offsets >> 3
        bit_offsets = (offsets << 3 & 63).view(np.uint64)
        values = blocks.take(block_idx) >> bit_offsets
        values |= blocks[1:].take(block_idx) << 64 - bit_offsets
        values <<= _SPARE_BITS.take(remaining, mode="clip")
        return values

    lengths = ends - starts
    hashes = ragged.mix64(read_uint64(starts, lengths))
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[active] - offset
        hashes[active] = ragged.mix64(
            hashes[active] ^ read_uint64(starts[active] + offset, remaining)
        )
        active = active[remaining > 8]
    spans = map(slice, starts[active].tolist(), ends[active].tolist())
    hashes[active] = np.fromiter(
        (xxhash.xxh3_64_intdigest(padded[span]) for span in spans), np.uint64
    )
    return hashes


def _extract_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> Words:
    starts, ends = _find_word_boundaries(bounds, in_word)
    encoded = ragged.to_binary(
        data[in_word], ragged.bounds_from_lengths(ends - starts)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    return Words(
        encoded.dictionary, codes, np.searchsorted(starts, bounds), starts, ends
    )
