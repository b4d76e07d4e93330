"""Task-local ragged arrays, stored as a flat array of values and an array of offsets (bounds).

List ``i`` is ``values[bounds[i]:bounds[i + 1]]``. Arrow uses the same layout for strings and lists,
so whole batches convert between NumPy and Arrow without a loop over rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Dtypes of the successive parts of a varint. The high bit of each part is the continuation bit.
_PART_DTYPES = tuple(map(np.dtype, ("u1", "u1", "u1", "u1", "<u4", "u1")))
LARGE_PART_DTYPES = tuple(map(np.dtype, ("<u4", "<u4", "u1")))
_TAIL_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])

# Above this average size in bytes, copying slices one by one is faster than Arrow's take.
_LONG_PIECE = 1024


def bounds_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive lists with the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def single_list(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a ragged array that holds a single list."""
    return values, np.array([0, len(values)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = bounds_from_lengths(lengths)
    positions = np.repeat(starts - bounds[:-1], lengths)
    positions += np.arange(bounds[-1])
    return positions


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all of the equal-length columns are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero if it is empty. Booleans are summed as integers."""
    totals = np.zeros(
        len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def chunk_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges of lists with at most ``size`` values, or one oversized list."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        yield start, stop
        start = stop


def find(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    positions = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[positions] == queries, positions, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values with the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(31))


def from_binary(
    cells: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Read a string or binary column as ``dtype`` values and bounds. Nulls become empty lists."""
    cells = cells.cast(pa.large_binary())
    if cells.null_count:
        cells = cells.fill_null(b"")
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    _, offsets, data = cells.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        cells.offset : cells.offset + len(cells) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column with the raw bytes of one list in each cell."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def pack(
    values: np.ndarray,
    bounds: np.ndarray,
    ascending: bool = False,
    layout: tuple = _PART_DTYPES,
) -> pa.Array:
    """Varint-encode lists of unsigned integers, so that small values are cheap to shuffle.

    A cell holds the value count, the first part of every value, the second part of those that have
    one, and so on. With ``ascending``, lists are delta-encoded. If most values need four bytes,
    passing ``LARGE_PART_DTYPES`` as the ``layout`` is faster.
    """
    remaining = values.astype(np.uint64)
    if ascending:
        list_starts = bounds[:-1][np.diff(bounds) > 0]
        remaining = np.diff(remaining, prepend=np.uint64(0))
        remaining[list_starts] = values[list_starts]
    sections = [_encode_header(bounds)]
    for dtype in layout:
        bits = 8 * dtype.itemsize - 1
        has_more = remaining >= 1 << bits
        sections.append(
            to_binary(
                remaining.astype(dtype) | has_more * dtype.type(1 << bits), bounds
            )
        )
        if not has_more.any():
            break
        if not has_more.all():
            continued_idx = np.flatnonzero(has_more)
            remaining = remaining[continued_idx]
            bounds = np.searchsorted(continued_idx, bounds)
        remaining >>= bits
    return pc.binary_join_element_wise(*sections, b"")


def unpack(
    cells: pa.Array, ascending: bool = False, layout: tuple = _PART_DTYPES
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column written by :func:`pack` into values and bounds."""
    data, starts, bounds = _parse_header(cells)

    def decode_parts(
        part_index: int, starts: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        parts, starts = _read_section(data, starts, bounds, layout[part_index])
        bits = 8 * parts.itemsize - 1
        continued_idx = np.flatnonzero(parts >= 1 << bits)
        parts = parts & (1 << bits) - 1
        if not len(continued_idx):
            return parts.astype(np.uint64)
        high_bits = decode_parts(
            part_index + 1, starts, np.searchsorted(continued_idx, bounds)
        )
        high_bits <<= bits
        if len(continued_idx) == len(parts):
            return np.bitwise_or(high_bits, parts, out=high_bits)
        values = parts.astype(np.uint64)
        values[continued_idx] = np.bitwise_or(
            high_bits, parts[continued_idx], out=high_bits
        )
        return values

    values = decode_parts(0, starts, bounds)
    if ascending:
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=prefix_sums[1:])
        values = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return values, bounds


def pack_wide(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode lists of non-negative ``int64``: two bytes per value below 2**15, otherwise eight.

    For a mix of small integers and hashes, this is as compact as :func:`pack` and faster.
    """
    is_large = values >= 1 << 15
    heads = values.astype("<u2") | is_large * np.uint16(1 << 15)
    large_idx = np.flatnonzero(is_large)
    high_bits = values[large_idx] >> 15
    tails = np.empty(len(large_idx), _TAIL_DTYPE)
    tails["low"], tails["high"] = high_bits, high_bits >> 32
    sections = to_binary(heads, bounds), to_binary(
        tails, np.searchsorted(large_idx, bounds)
    )
    return pc.binary_join_element_wise(_encode_header(bounds), *sections, b"")


def unpack_wide(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column written by :func:`pack_wide` into values and bounds."""
    data, starts, bounds = _parse_header(cells)
    heads, starts = _read_section(data, starts, bounds, np.dtype("<u2"))
    values = heads.astype(np.int64)
    large_idx = np.flatnonzero(heads >= 1 << 15)
    tails, _ = _read_section(
        data, starts, np.searchsorted(large_idx, bounds), _TAIL_DTYPE
    )
    values[large_idx] = (
        tails["high"].astype(np.int64) << 32 | tails["low"]
    ) << 15 | heads[large_idx] & 0x7FFF
    return values, bounds


def _encode_header(bounds: np.ndarray) -> pa.Array:
    return to_binary(np.diff(bounds).astype("<u4"), np.arange(len(bounds)))


def _parse_header(cells: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the raw bytes of packed cells, each cell's payload offset, and the list bounds."""
    data, cell_bounds = from_binary(cells)
    non_empty = np.diff(cell_bounds) > 0
    lengths = np.zeros(len(cells), np.int64)
    lengths[non_empty], starts = _read_section(
        data, cell_bounds[:-1], bounds_from_lengths(non_empty), np.dtype("<u4")
    )
    return data, starts, bounds_from_lengths(lengths)


def _read_section(
    data: np.ndarray, starts: np.ndarray, bounds: np.ndarray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Read lists sized by ``bounds`` at byte offsets ``starts``; return values and end offsets."""
    ends = starts + np.diff(bounds) * dtype.itemsize
    if len(starts) == 1:
        return data[starts[0] : ends[0]].view(dtype), ends
    if bounds[-1] * dtype.itemsize > _LONG_PIECE * len(starts):
        slices = [data[span] for span in map(slice, starts.tolist(), ends.tolist())]
        return np.concatenate(slices).view(dtype), ends
    slices = to_binary(data, np.append(np.column_stack([starts, ends]), len(data)))
    return from_binary(slices.take(np.arange(0, len(slices), 2)), dtype)[0], ends
