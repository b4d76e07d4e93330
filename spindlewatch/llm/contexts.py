"""Executor-side components of a probabilistic suffix tree: contexts, counts and smoothing."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from spindlewatch.llm import ragged
from spindlewatch.llm.keys import (
    KeyIndex,
    distinct,
    sort_keys,
    combine_keys,
    assign_shards,
)
from spindlewatch.llm.words import hash_words

ROOT = 0

# Fixed-point unit for log probabilities, so that sums do not depend on aggregation order.
COST_UNIT = 2.0**-24

# End-of-text marker, also used as the start-of-text context. Words are stored as 64-bit hashes.
_END_SYMBOL = np.uint64(1)

# Symbols at or above this value are hashes; smaller symbols are node ids.
_HASH_FLAG = 1 << 62


@dataclass(frozen=True)
class Tokens:
    """Word hashes and end-of-text markers for a batch of texts, with per-text bounds."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Hash lowercased, whitespace-separated words and append an end marker to each text."""
        hashes, bounds = hash_words(texts)
        return cls(
            np.insert(hashes, bounds[1:], _END_SYMBOL), bounds + np.arange(len(bounds))
        )

    def frequent_contexts(
        self, max_depth: int, min_support: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield the root and each context preceding at least a ``min_support`` fraction of tokens.

        A context's key combines its parent's key with the hash of its leftmost word. Contexts
        never extend past the start of a text.
        """
        total = len(self.hashes)
        min_count = min_support * len(self.hashes)
        yield pa.record_batch(
            {"key": [0], "parent": [0], "count": [total], "length": [0]}
        )
        words, counts = _frequent_values(self.hashes, min_count)
        keys, parents = words, np.zeros_like(words)
        # Index of the frequent word and frequent context ending at each token, or -1 if none.
        word_ids = context_ids = KeyIndex(words).find(self.hashes)
        for length in range(1, max_depth + 1):
            if length > 1:
                # Apriori pruning: count a context only if its prefix and suffix are both frequent.
                is_frequent = context_ids >= 0
                positions = np.flatnonzero(
                    is_frequent & np.roll(is_frequent, 1) & (self.hashes != _END_SYMBOL)
                )
                codes = (
                    context_ids[positions] * len(words)
                    + word_ids[positions - (length - 1)]
                )
                code_dtype = np.uint32 if len(keys) * len(words) < 1 << 32 else np.int64
                frequent_codes, counts = _frequent_values(
                    codes.astype(code_dtype), min_count
                )
                parents = keys[frequent_codes // len(words)]
                keys = combine_keys(parents, words[frequent_codes % len(words)])
                context_ids = np.full(total, -1)
                context_ids[positions] = KeyIndex(frequent_codes.astype(np.int64)).find(
                    codes
                )
            yield pa.record_batch(
                {
                    "key": keys.view(np.int64),
                    "parent": parents.view(np.int64),
                    "count": counts,
                    "length": np.full(len(keys), length),
                }
            )


@dataclass(frozen=True)
class ContextTree:
    """Contexts indexed by node id. A node's parent is its context without the leftmost word.

    Counts are partitioned into ``shards`` by next symbol, so a symbol's probability can be computed
    from a single shard. Words frequent enough to be contexts are also partitioned by the preceding
    word; their unigram counts are the totals of their nodes.
    """

    keys: np.ndarray
    parents: np.ndarray
    lengths: np.ndarray
    shards: int

    def read(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and the deepest node matching the preceding words.

        A symbol is a positive integer: the token's node id if it has one, else 62 bits of its hash.
        """
        word_nodes = self._nodes(tokens.hashes)
        hashed = (tokens.hashes >> 2 | _HASH_FLAG).view(np.int64)
        frontier = nodes = np.roll(word_nodes, 1)
        positions = np.arange(len(nodes))
        for length in range(2, self.lengths.max() + 1):
            extendable = np.flatnonzero(self._extended.take(frontier))
            positions = positions.take(extendable)
            keys = self.keys.take(frontier.take(extendable))
            frontier = self._nodes(
                combine_keys(keys, tokens.hashes.take(positions - length))
            )
            matched = np.flatnonzero(frontier != ROOT)
            positions = positions.take(matched)
            frontier = frontier.take(matched)
            nodes[positions] = frontier
        return np.where(word_nodes == ROOT, hashed, word_nodes), nodes

    def own_nodes(self, symbols: np.ndarray) -> np.ndarray:
        """Return the node id of each symbol, or ``ROOT`` for hashed symbols."""
        return symbols * (symbols < len(self.keys))

    def pairs(
        self, symbols: np.ndarray, nodes: np.ndarray
    ) -> tuple[dict, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (symbol, context node) pairs, packed into one row per shard.

        Also returns the row bounds, the indices that sort the tokens by pair, and the bounds of
        each pair's tokens in that order.
        """
        symbols, pairs = self._numbered_pairs(symbols, nodes)
        order, pairs = sort_keys(pairs)
        runs = ragged.run_bounds(pairs)
        return *self._pair_rows(symbols, pairs[runs[:-1]]), order, runs

    def counted_pairs(self, symbols: np.ndarray, nodes: np.ndarray) -> dict:
        """Return the rows from :meth:`pairs` with a ``counts`` column of pair frequencies."""
        symbols, pairs = self._numbered_pairs(symbols, nodes)
        pairs.sort()
        runs = ragged.run_bounds(pairs)
        rows, bounds = self._pair_rows(symbols, pairs[runs[:-1]])
        return rows | {"counts": ragged.pack(np.diff(runs), bounds)}

    def ancestors(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor selected by ``mask``, including the node itself."""
        nodes = np.arange(len(self.keys))
        for _ in range(self.lengths.max()):
            nodes = np.where(mask[nodes], nodes, self.parents[nodes])
        return nodes

    def _numbered_pairs(
        self, symbols: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol dictionary and a bit-packed (shard, symbol code, node) key per pair."""
        shard_keys = combine_keys(
            self._branches.take(nodes) * (symbols < len(self.keys)), symbols
        )
        pairs = assign_shards(shard_keys, self.shards)
        symbols, codes = factorize_symbols(symbols)
        for indices, dictionary in ((codes, symbols), (nodes, self.keys)):
            pairs <<= len(dictionary).bit_length()
            pairs |= indices
        return symbols, pairs

    def _pair_rows(
        self, symbols: np.ndarray, pairs: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        code_bits = len(symbols).bit_length()
        node_bits = len(self.keys).bit_length()
        shards = pairs >> node_bits + code_bits
        codes = pairs >> node_bits & (1 << code_bits) - 1
        bounds = ragged.run_bounds(shards)
        rows = {
            "shard": shards[bounds[:-1]],
            "symbols": ragged.pack(symbols.take(codes), bounds, ascending=True),
            "nodes": ragged.pack(pairs & (1 << node_bits) - 1, bounds),
        }
        return rows, bounds

    @cached_property
    def _extended(self) -> np.ndarray:
        """Boolean mask of the non-root nodes that have children."""
        return np.bincount(self.parents[self.lengths > 1], minlength=len(self.keys)) > 0

    @cached_property
    def _branches(self) -> np.ndarray:
        return self.ancestors(self.lengths <= 1)

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self.keys)

    def _nodes(self, keys: np.ndarray) -> np.ndarray:
        return np.maximum(self._index.find(keys), ROOT)


def _frequent_values(
    values: np.ndarray, min_count: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values that occur at least ``min_count`` times, and their counts."""
    sorted_values = np.sort(values)
    runs = ragged.run_bounds(sorted_values)
    frequent = np.flatnonzero(np.diff(runs) >= min_count)
    return sorted_values[runs[frequent]], runs[frequent + 1] - runs[frequent]


def factorize_symbols(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``symbols``, returning a sorted dictionary and each symbol's index."""
    codes = symbols.copy()
    hash_idx = np.flatnonzero(symbols >= _HASH_FLAG)
    hashes, hash_codes = distinct(symbols[hash_idx])
    codes[hash_idx] = 0
    hash_offset = codes.max(initial=0) + 1
    codes[hash_idx] = hash_offset + hash_codes
    return np.append(np.arange(hash_offset), hashes), codes


def unpack_columns(symbols: pa.Array, *others: pa.Array) -> tuple[np.ndarray, ...]:
    """Unpack columns into int64 arrays. ``symbols`` must be packed with ``ascending=True``."""
    columns = [ragged.unpack(symbols, ascending=True), *map(ragged.unpack, others)]
    return tuple(values.view(np.int64) for values, _ in columns)


class SymbolCounts:
    """Counts of the distinct (symbol, context node) pairs in one shard, sorted by pair."""

    def __init__(self, symbols: np.ndarray, nodes: np.ndarray, counts: np.ndarray):
        self.symbols = symbols
        self.nodes = nodes
        self.counts = counts

    @classmethod
    def total(cls, *parts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Self:
        """Sum partial ``(symbols, nodes, counts)`` results by pair. Inputs need not be sorted."""
        empty = (np.zeros(0, np.int64),) * 3
        symbols, nodes, counts = map(np.concatenate, zip(empty, *parts, strict=True))
        (symbols, codes), bits = (
            factorize_symbols(symbols),
            int(nodes.max(initial=0)).bit_length(),
        )
        order, pairs = sort_keys(codes << bits | nodes)
        runs = ragged.run_bounds(pairs)
        pairs = pairs.take(runs[:-1])
        counts = np.diff(ragged.bounds_from_lengths(counts.take(order))[runs])
        return cls(symbols.take(pairs >> bits), pairs & (1 << bits) - 1, counts)

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbols, nodes and counts, sorted by pair."""
        return self.symbols, self.nodes, self.counts

    def of(self, symbols: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Look up the count of each (symbol, node) pair, returning zero for unseen pairs."""
        return np.append(self.counts, 0)[self._index.find(combine_keys(nodes, symbols))]

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(combine_keys(self.nodes, self.symbols))


@dataclass(frozen=True)
class Smoothing:
    """Next-symbol distributions that interpolate discounted counts with the parent distribution.

    ``totals`` and ``variety`` hold the total and distinct symbol counts after each node. The root
    uses add-one (Laplace) smoothing, with a single pseudocount shared by all unknown words.
    """

    parents: np.ndarray
    totals: np.ndarray
    variety: np.ndarray
    discount: float
    strength: float

    def inherited(self) -> np.ndarray:
        """Return each node's backoff weight, the mass assigned to its parent's distribution."""
        return (self.strength + self.discount * self.variety) / (
            self.strength + self.totals
        )

    def word_counts(self, counts: SymbolCounts, symbols: np.ndarray) -> np.ndarray:
        """Return the unigram count of each symbol."""
        is_frequent = symbols < len(self.totals)
        unigram_counts = self.totals[symbols * is_frequent]
        rare_idx = np.flatnonzero(~is_frequent)
        unigram_counts[rare_idx] = counts.of(
            symbols[rare_idx], np.full(len(rare_idx), ROOT)
        )
        return unigram_counts

    def root_probabilities(self, word_counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing."""
        return (word_counts + 1) / (self.totals[ROOT] + self.variety[ROOT] + 1)

    def probabilities(
        self, counts: SymbolCounts, symbols: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each symbol given its context node."""
        return self.in_context(
            self.word_counts(counts, symbols), counts, symbols, nodes
        )

    def in_context(
        self,
        word_counts: np.ndarray,
        counts: SymbolCounts,
        symbols: np.ndarray,
        nodes: np.ndarray,
    ) -> np.ndarray:
        """Compute :meth:`probabilities` from precomputed :meth:`word_counts`."""
        positions, levels = np.arange(len(nodes)), []
        while len(non_root := np.flatnonzero(nodes != ROOT)):
            positions = positions[non_root]
            nodes = nodes[non_root]
            levels.append((positions, nodes))
            nodes = self.parents[nodes]
        probs = self.root_probabilities(word_counts)
        for positions, nodes in reversed(levels):
            probs[positions] = self.refined(
                probs[positions], counts.of(symbols[positions], nodes), nodes
            )
        return probs

    def refined(
        self, parent_probs: np.ndarray, pair_counts: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Interpolate the discounted counts at ``nodes`` with their parents' probabilities."""
        discounted = np.maximum(pair_counts - self.discount, 0) / (
            self.strength + self.totals[nodes]
        )
        return discounted + self.inherited()[nodes] * parent_probs
