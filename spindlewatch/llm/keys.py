"""Task-local grouping and lookup of 64-bit keys, fast enough to run on every token."""

import numpy as np

from spindlewatch.llm import ragged

_HASH_MULTIPLIERS = ragged.mix64(np.arange(64)) | np.uint64(1)
_COLLISION = -1


def combine_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two values into one key. Each must be either a small integer or a hash."""
    return first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(
        np.uint64
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash each key to a shard id. Consecutive keys are distributed as evenly as hashed keys."""
    shard_ids = keys.view(np.uint64) * np.uint64(0xD1342543DE82EF95)
    shard_ids >>= 32
    shard_ids *= np.uint64(num_shards)
    shard_ids >>= 32
    return shard_ids.view(np.int64)


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of non-negative ``keys`` and the group bounds in that order."""
    order, sorted_keys = sort_keys(keys)
    return order, ragged.run_bounds(sorted_keys)


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of non-negative ``keys`` and the sorted keys.

    Sorting values is several times faster than ``argsort``, so each key's index is packed into its
    low bits. If that truncates bits that affect the order, the nearly sorted keys are sorted again.
    """
    dtype, keys, index_bits = keys.dtype, keys.view(np.uint64), len(keys).bit_length()
    truncated_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    packed = keys >> truncated_bits
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    sorted_keys = keys[order] if truncated_bits else packed >> index_bits
    if truncated_bits and (sorted_keys[1:] < sorted_keys[:-1]).any():
        permutation = np.argsort(sorted_keys, kind="stable")
        order = order[permutation]
        sorted_keys = sorted_keys[permutation]
    return order, sorted_keys.view(dtype)


def get_group_ids(order: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return the group id of each key, given the output of :func:`group_keys`."""
    increments = np.zeros_like(order)
    group_ids = np.empty_like(order)
    increments[runs[1:-1]] = 1
    group_ids[order] = np.cumsum(increments, out=increments)
    return group_ids


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative ``keys`` and the inverse indices."""
    order, sorted_keys = sort_keys(keys)
    runs = ragged.run_bounds(sorted_keys)
    return sorted_keys[runs[:-1]], get_group_ids(order, runs)


class KeyIndex:
    """A multi-level hash table in which colliding keys are rehashed into the next level.

    Only duplicate keys reach the last level, which keeps one of them.
    """

    def __init__(self, keys: np.ndarray):
        # Key ids start at 1 because 0 marks an empty slot.
        self._keys = np.append(np.uint64(0), keys.view(np.uint64))
        self._tables = []
        key_ids = np.arange(1, len(self._keys))
        for multiplier in _HASH_MULTIPLIERS:
            table = np.zeros(4 << max(len(key_ids), 1000).bit_length(), np.int32)
            slots = _hash_slots(self._keys[key_ids], multiplier, table)
            table[slots] = key_ids
            self._tables.append(table)
            overwritten = np.flatnonzero(table.take(slots) != key_ids)
            if not len(overwritten) or multiplier == _HASH_MULTIPLIERS[-1]:
                break
            collision_slots = slots[overwritten]
            is_evicted = np.zeros(len(self._keys), bool)
            is_evicted[table[collision_slots]] = True
            table[collision_slots] = _COLLISION
            key_ids = np.append(key_ids[overwritten], np.flatnonzero(is_evicted))

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the position of each query key among the indexed keys, or -1 if not found."""
        query_keys = query_keys.view(np.uint64)
        key_ids = self._candidates(query_keys, 0).astype(np.int64)
        key_ids *= self._keys.take(key_ids) == query_keys
        key_ids -= 1
        return key_ids

    def _candidates(self, query_keys: np.ndarray, level: int) -> np.ndarray:
        table = self._tables[level]
        key_ids = table.take(_hash_slots(query_keys, _HASH_MULTIPLIERS[level], table))
        collisions = np.flatnonzero(key_ids == _COLLISION)
        if len(collisions):
            key_ids[collisions] = self._candidates(query_keys[collisions], level + 1)
        return key_ids


def _hash_slots(
    keys: np.ndarray, multiplier: np.uint64, table: np.ndarray
) -> np.ndarray:
    slots = keys * multiplier
    slots >>= 65 - len(table).bit_length()
    return slots.view(np.int64)
