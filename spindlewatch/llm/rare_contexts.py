"""Suffix tree contexts that are too numerous to broadcast, sharded by context.

A token's stem is the longest hot context that precedes it. Extending the stem by one word gives a
rare context, which is stored in the same shard as all its extensions. Because it is rare, it cannot
skew that shard. Each retained context scales its parent's probability, so in log space the rare
contexts add their own cost to the stem's, and the two can be computed independently.

A token with its context is several times the size of its text, so shards are processed in waves.
Each wave reads the stored tokens and cleans up its shuffle data before the next one starts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from spindlewatch.llm import ragged
from spindlewatch.llm.batches import SLICE_BYTES, apply_in_sorted_groups, slice_batches
from spindlewatch.llm.contexts import (
    COST_UNIT,
    ROOT,
    ContextTree,
    SymbolCounts,
    Smoothing,
    factorize_symbols,
    unpack_columns,
)
from spindlewatch.llm.keys import KeyIndex, group_keys, combine_keys
from spindlewatch.llm.token_blocks import Block, iter_blocks
from spindlewatch.workspace import checkpoint_and_clean_shuffles, temporary_checkpoint

NUM_WAVES = 3

# Minimum tokens per wave. Fewer take too little space to justify another wave.
WAVE_TOKENS = 20_000_000

# A shard's frequent contexts. ``questions`` holds the (symbol, stem) pairs to look up. An entry is
# a symbol seen after the context in ``nodes``. Its parent is the same symbol with one word less of
# context, stored as an index into the questions followed by the entries. Entries are ordered by
# context length, and ``levels`` holds the bounds between lengths.
_FREQUENT_SCHEMA = (
    "shard bigint, questions array<struct<shard: bigint, symbols: binary, nodes: binary>>, "
    "keys binary, levels binary, nodes binary, parents binary, counts binary"
)
_RESPONSES_SCHEMA = "shard bigint, source bigint, probabilities binary"
_TABLE_SCHEMA = (
    "shard bigint, keys binary, backoffs binary, symbols binary, nodes binary, gains binary, "
    "stems array<bigint>"
)
_COSTS_SCHEMA = "shard bigint, block bigint, texts binary, costs binary"


@dataclass(frozen=True)
class Events:
    """Tokens with their stems. ``words[n]`` is the word at lag ``n + 1`` if past the stem, or 0."""

    stems: np.ndarray
    symbols: np.ndarray
    words: list[np.ndarray]

    @staticmethod
    def schema(depth: int) -> str:
        """Return the DDL schema for a shard id and its packed events."""
        word_fields = (f"words_{level} binary" for level in range(depth))
        return ", ".join(["shard bigint", "symbols binary", *word_fields])

    @classmethod
    def unpack(cls, rows: pa.RecordBatch, tree: ContextTree, depth: int) -> Self:
        """Decode events from rows written by :meth:`pack`."""
        words = [
            ragged.unpack_wide(rows[f"words_{level}"])[0] for level in range(depth)
        ]
        stems = tree.own_nodes(words[0])
        words[0] -= stems
        return cls(stems, ragged.unpack_wide(rows["symbols"])[0], words)

    def pack(self, order: np.ndarray, bounds: np.ndarray) -> dict:
        """Encode events as columns, with one row per slice of ``order`` given by ``bounds``.

        Every stem except the root covers the nearest word, so it is stored in that word's slot.
        """
        columns = {"symbols": self.symbols}
        for level, words in enumerate(self.words):
            columns[f"words_{level}"] = words if level else words + self.stems
        return {
            name: ragged.pack_wide(columns[name].take(order), bounds)
            for name in columns
        }

    def follow(self, visit: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        """Traverse rare contexts by length, calling ``visit`` with event indices and context keys.

        ``visit`` returns the positions, within its input, of the events to extend further.
        """
        indices = np.zeros(0, np.int64)
        keys = np.zeros(0, np.uint64)
        is_pending = np.ones(len(self.stems), bool)
        for words in self.words:
            has_word = words != 0
            continued = np.flatnonzero(has_word[indices])
            new = np.flatnonzero(has_word & is_pending)
            is_pending &= ~has_word
            indices = np.append(indices[continued], new)
            keys = _extended(
                np.append(keys[continued], self.stems[new].view(np.uint64)),
                words[indices],
            )
            selected = visit(indices, keys)
            if words is not self.words[-1]:
                indices, keys = indices[selected], keys[selected]


def fit_rare_contexts(
    blocks: DataFrame,
    tree: ContextTree,
    smoothing: Smoothing,
    counts: DataFrame,
    depth: int,
    min_count: float,
    min_divergence: float,
) -> DataFrame:
    """Return one row per shard, with the retained contexts not in ``tree`` and their ``stems``.

    A symbol's cost is the context's backoff, minus a gain if it was seen after that context.
    """

    def route_events(
        wave: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _, block in iter_blocks(batches, tree):
            yield _partition_events(block, tree, depth, tree.lengths < depth, wave)[0]

    def find_frequent(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        events = Events.unpack(pa.concat_batches(list(batches)), tree, depth)
        if columns := _find_frequent_contexts(events, tree, min_count):
            yield pa.record_batch({"shard": [shard]} | columns)

    def look_up_probs(
        row: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        symbol_counts = SymbolCounts(
            *unpack_columns(row["symbols"], row["nodes"], row["counts"])
        )
        for batch in slice_batches(batches, "symbols"):
            (symbols,), (stems, bounds) = unpack_columns(
                batch["symbols"]
            ), ragged.unpack(batch["nodes"])
            probs = smoothing.probabilities(
                symbol_counts, symbols, stems.view(np.int64)
            )
            columns = [batch["asker"], batch["shard"], ragged.to_binary(probs, bounds)]
            yield pa.record_batch(columns, ["shard", "source", "probabilities"])

    def prune(
        row: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        probs = [
            ragged.from_binary(batch["probabilities"], np.float64)[0]
            for batch in batches
        ]
        table = _prune_contexts(row, np.concatenate(probs), smoothing, min_divergence)
        yield pa.record_batch({"shard": row["shard"]} | table)

    def fit_wave(wave: range) -> DataFrame:
        fraction = len(wave) / tree.shards
        events = blocks.mapInArrow(partial(route_events, wave), Events.schema(depth))
        frequent = apply_in_sorted_groups(
            events, "shard", len(wave), [], find_frequent, _FREQUENT_SCHEMA, fraction
        )
        with temporary_checkpoint(frequent) as candidates:
            requests = candidates.select(
                inline("questions"), col("shard").alias("asker")
            )
            responses = _apply_per_shard(
                requests,
                "asker",
                counts,
                tree.shards,
                look_up_probs,
                _RESPONSES_SCHEMA,
                fraction,
            )
            table = _apply_per_shard(
                responses,
                "source",
                candidates,
                len(wave),
                prune,
                _TABLE_SCHEMA,
                fraction,
            )
            return checkpoint_and_clean_shuffles(table)

    return _run_in_waves(fit_wave, tree.shards, int(smoothing.totals[ROOT]))


def compute_rare_costs(
    blocks: DataFrame,
    table: DataFrame,
    tree: ContextTree,
    depth: int,
    stems: np.ndarray,
    tokens: int,
) -> DataFrame:
    """Return the ``rare_cost`` that ``table`` adds to the text of each distinct ``digest``.

    ``tokens`` is the training token count, so the table is read in the waves it was fitted in.
    """

    def build_requests(
        wave: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row, block in iter_blocks(batches, tree):
            rows, positions, bounds = _partition_events(block, tree, depth, stems, wave)
            block_id = row["block"][0].as_py()
            text_idx = ragged.parent_indices(block.bounds)[positions]
            rows = rows.append_column(
                "texts", ragged.pack(text_idx, bounds, ascending=True)
            )
            rows = rows.append_column("block", pa.array(np.full(len(rows), block_id)))
            digest_row = {
                "shard": -1 - block_id,
                "block": block_id,
                "texts": row["digests"][0].as_py(),
            }
            yield from (rows, pa.RecordBatch.from_pylist([digest_row], rows.schema))

    def score_events(
        row: pa.RecordBatch, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        contexts = KeyIndex(ragged.from_binary(row["keys"], np.uint64)[0])
        backoffs = ragged.unpack(row["backoffs"])[0].view(np.int64)
        gains = SymbolCounts(
            *unpack_columns(row["symbols"], row["nodes"], row["gains"])
        )
        for batch in slice_batches(batches, "symbols", SLICE_BYTES // (depth + 1)):
            key_columns = {"shard": batch["shard"], "block": batch["block"]}
            if batch["shard"][0].as_py() < 0:
                null_costs = pa.nulls(len(batch), pa.binary())
                yield pa.record_batch(
                    key_columns | {"texts": batch["texts"], "costs": null_costs}
                )
                continue
            costs = _compute_event_costs(
                Events.unpack(batch, tree, depth), contexts, backoffs, gains
            )
            text_idx, bounds = ragged.unpack(batch["texts"], ascending=True)
            runs = ragged.run_bounds(ragged.parent_indices(bounds), text_idx)
            bounds = np.searchsorted(runs, bounds)
            partial_sums = {
                "texts": ragged.pack(text_idx[runs[:-1]], bounds, ascending=True),
                "costs": ragged.to_binary(ragged.segment_sums(costs, runs), bounds),
            }
            yield pa.record_batch(key_columns | partial_sums)

    def sum_costs(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = pa.concat_batches(list(batches))
        digests = ragged.from_binary(block["texts"][:1], np.int64)[0]
        text_idx = ragged.unpack(block["texts"][1:], ascending=True)[0].view(np.int64)
        totals = np.zeros(len(digests), np.int64)
        np.add.at(totals, text_idx, ragged.from_binary(block["costs"], np.int64)[0])
        yield pa.record_batch({"digest": digests, "rare_cost": totals})

    def score_wave(wave: range) -> DataFrame:
        fraction = len(wave) / tree.shards
        request_schema = f"{Events.schema(depth)}, texts binary, block bigint"
        requests = blocks.mapInArrow(partial(build_requests, wave), request_schema)
        wave_table = table.filter(col("wave") == wave.start).drop("stems", "wave")
        responses = _apply_per_shard(
            requests,
            "block",
            wave_table,
            len(wave),
            score_events,
            _COSTS_SCHEMA,
            fraction,
        )
        schema = "digest bigint, rare_cost bigint"
        totals = apply_in_sorted_groups(
            responses, "block", tree.shards, ["shard"], sum_costs, schema, fraction
        )
        return checkpoint_and_clean_shuffles(totals.distinct())

    costs = _run_in_waves(score_wave, tree.shards, tokens)
    return costs.groupBy("digest").agg(F.sum("rare_cost").alias("rare_cost"))


def _run_in_waves(
    run_wave: Callable[[range], DataFrame], num_shards: int, tokens: int
) -> DataFrame:
    """Call ``run_wave`` on consecutive shard ranges and union the results.

    The ``wave`` column holds the first shard of a row's range. Filtering on it prunes other waves.
    """
    num_waves = max(1, min(NUM_WAVES, num_shards, tokens // WAVE_TOKENS))
    bounds = (num_shards * i // num_waves for i in range(num_waves + 1))
    results = (
        run_wave(range(*span)).withColumn("wave", lit(span[0]))
        for span in pairwise(bounds)
    )
    return reduce(lambda a, b: a.union(b), results)


def _extended(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    keys = combine_keys(keys, words)
    keys ^= keys >> 32
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    return keys


def _partition_events(
    block: Block, tree: ContextTree, depth: int, stem_mask: np.ndarray, wave: range
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return one row per shard of a wave, with the events that extend a stem in ``stem_mask``.

    Also returns the events' token positions and the row bounds.
    """
    # Treat a stem as full length if it is masked out or reaches the start of its text.
    lengths = np.where(stem_mask, tree.lengths, depth).astype(
        np.min_scalar_type(depth)
    )[block.stems]
    for offset in range(depth):
        prefix_idx = block.bounds[:-1][np.diff(block.bounds) > offset] + offset
        lengths[prefix_idx[lengths[prefix_idx] > offset]] = depth
    end_symbol = block.symbols[-1]
    padded = np.append(np.full(depth, end_symbol), block.symbols)

    # Every wave hashes every token to its shard, so use 32-bit arithmetic, which is much faster.
    hashes = block.stems.astype(np.uint32)
    low_bits = padded.astype(np.uint32)
    hashes *= np.uint32(0x9E3779B1)
    for lag in range(1, depth + 1):
        hashes += low_bits[depth - lag : -lag] * (lengths == lag - 1)
    hashes *= np.uint32(0x93D765DD)
    width = 2**32 // tree.shards + 1
    in_wave = (
        (lengths < depth)
        & (hashes >= wave.start * width)
        & (hashes < wave.stop * width)
    )
    positions = np.flatnonzero(in_wave)
    shard_ids = (hashes[positions] // np.int64(width)).astype(
        np.min_scalar_type(tree.shards)
    )

    # Gather words in text order for CPU cache locality, and sort by shard afterwards.
    words = []
    lengths = lengths[positions]
    in_text = np.ones(len(positions), bool)
    for lag in range(1, depth + 1):
        lagged_words = padded[depth - lag :].take(positions)
        words.append(lagged_words * (in_text & (lengths < lag)))
        in_text &= lagged_words != end_symbol
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    bounds = ragged.run_bounds(shard_ids)
    events = Events(
        block.stems.take(positions), block.symbols.take(positions), words
    ).pack(order, bounds)
    rows = pa.record_batch({"shard": shard_ids[bounds[:-1]].astype(np.int64)} | events)
    return rows, positions.take(order), bounds


def _apply_per_shard(
    messages: DataFrame,
    sender_col: str,
    table: DataFrame,
    num_shards: int,
    func: Callable,
    schema: str,
    fraction: float,
) -> DataFrame:
    """Call ``func`` per shard with its ``table`` row, if any, and its messages sorted by sender."""

    def process_shard(
        _: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        num_table_rows = first_batch[sender_col].null_count
        return func(
            first_batch[:num_table_rows], chain([first_batch[num_table_rows:]], batches)
        )

    rows = messages.unionByName(table, True)
    return apply_in_sorted_groups(
        rows, "shard", num_shards, [sender_col], process_shard, schema, fraction
    )


def _find_frequent_contexts(
    events: Events, tree: ContextTree, min_count: float
) -> dict:
    """Count next symbols for contexts with at least ``min_count`` events; return {} if none."""
    contexts, entries = [], []
    entry_by_event = np.full(len(events.stems), -1, np.int32)

    def count_level(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        order, runs = group_keys(keys)
        frequent = np.flatnonzero(np.diff(runs) >= min_count)
        starts = runs[frequent]
        sizes = runs[frequent + 1] - runs[frequent]
        selected = order[ragged.ranges(starts, sizes)]
        nodes = np.repeat(
            sum(map(len, contexts)) + np.arange(len(sizes), dtype=np.int32), sizes
        )
        contexts.append(keys[order[starts]])

        indices = indices[selected]
        order, runs = group_keys(
            _extended(np.repeat(contexts[-1], sizes), events.symbols[indices])
        )
        first_idx = order[runs[:-1]]
        counts = np.diff(runs)
        entry_ids = sum(len(level[0]) for level in entries) + np.arange(
            len(counts), dtype=np.int32
        )
        representatives = indices[first_idx]
        entries.append(
            (representatives, nodes[first_idx], entry_by_event[representatives], counts)
        )
        entry_by_event[indices[order]] = np.repeat(entry_ids, counts)
        return selected

    events.follow(count_level)
    if not any(map(len, contexts)):
        return {}
    representatives, nodes, parents, counts = map(
        np.concatenate, zip(*entries, strict=True)
    )
    lookup_idx = np.flatnonzero(parents < 0)
    representatives = representatives[lookup_idx]
    rows, _, order, runs = tree.pairs(
        events.symbols[representatives], events.stems[representatives]
    )
    parents += len(runs) - 1
    parents[lookup_idx[order]] = ragged.parent_indices(runs)
    requests = pa.record_batch(rows).to_struct_array()
    levels = ragged.bounds_from_lengths([len(level[0]) for level in entries])
    return {
        "questions": pa.ListArray.from_arrays([0, len(requests)], requests),
        "keys": ragged.to_binary(*ragged.single_list(np.concatenate(contexts))),
        "levels": ragged.to_binary(*ragged.single_list(levels)),
        "nodes": ragged.to_binary(*ragged.single_list(nodes)),
        "parents": ragged.to_binary(*ragged.single_list(parents)),
        "counts": ragged.pack(*ragged.single_list(counts)),
    }


def _prune_contexts(
    row: pa.RecordBatch,
    stem_probs: np.ndarray,
    smoothing: Smoothing,
    min_divergence: float,
) -> dict:
    """Prune a :func:`_find_frequent_contexts` row by KL divergence into the shard's table row."""
    requests = row["questions"].flatten()
    num_requests = len(stem_probs)
    symbols, stems = unpack_columns(requests.field("symbols"), requests.field("nodes"))
    keys = ragged.from_binary(row["keys"], np.uint64)[0]
    levels = [
        slice(*span)
        for span in pairwise(ragged.from_binary(row["levels"], np.int64)[0])
    ]
    nodes, parents = (
        ragged.from_binary(row[name], np.int32)[0].astype(np.int64)
        for name in ("nodes", "parents")
    )
    counts = ragged.unpack(row["counts"])[0].view(np.int64)

    smoothing = replace(
        smoothing, totals=np.bincount(nodes, counts), variety=np.bincount(nodes)
    )
    probs = np.append(stem_probs, np.empty(len(nodes)))
    origins = np.arange(num_requests + len(nodes))
    entry_probs = probs[num_requests:]
    request_idx = origins[num_requests:]
    parent_probs = np.empty_like(entry_probs)
    for level in levels:
        parent_probs[level], request_idx[level] = (
            probs[parents[level]],
            origins[parents[level]],
        )
        entry_probs[level] = smoothing.refined(
            parent_probs[level], counts[level], nodes[level]
        )

    backoff_weights = smoothing.inherited()
    unseen_terms = backoff_weights * np.log(backoff_weights)
    corrections = (
        entry_probs * np.log(entry_probs / parent_probs)
        - unseen_terms[nodes] * parent_probs
    )
    retained = unseen_terms + np.bincount(nodes, corrections) >= min_divergence
    for level in reversed(levels):
        child_idx = np.flatnonzero(
            retained[nodes[level]] & (parents[level] >= num_requests)
        )
        retained[nodes[parents[level][child_idx] - num_requests]] = True

    retained_idx = np.flatnonzero(retained[nodes])
    nodes = nodes[retained_idx]
    request_idx = request_idx[retained_idx]
    gains = np.log10(
        entry_probs[retained_idx]
        / (backoff_weights[nodes] * parent_probs[retained_idx])
    )
    symbols, codes = factorize_symbols(symbols)
    gains = SymbolCounts.total(
        (codes[request_idx], (np.cumsum(retained) - 1)[nodes], _quantize_costs(gains))
    )
    return {
        "keys": ragged.to_binary(*ragged.single_list(keys[retained])),
        "backoffs": ragged.pack(
            *ragged.single_list(_quantize_costs(-np.log10(backoff_weights[retained])))
        ),
        "symbols": ragged.pack(
            *ragged.single_list(symbols[gains.symbols]), ascending=True
        ),
        "nodes": ragged.pack(*ragged.single_list(gains.nodes)),
        "gains": ragged.pack(*ragged.single_list(gains.counts)),
        "stems": pa.array(
            [np.flatnonzero(np.bincount(stems[request_idx]))], pa.list_(pa.int64())
        ),
    }


def _compute_event_costs(
    events: Events, contexts: KeyIndex, backoffs: np.ndarray, gains: SymbolCounts
) -> np.ndarray:
    """Return the cost that a shard's retained ``contexts`` add to each event."""
    costs = np.zeros(len(events.stems), np.int64)

    def accumulate_costs(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        nodes = contexts.find(keys)
        matched = np.flatnonzero(nodes >= 0)
        indices, nodes = indices[matched], nodes[matched]
        costs[indices] += backoffs[nodes] - gains.of(events.symbols[indices], nodes)
        return matched

    events.follow(accumulate_costs)
    return costs


def _quantize_costs(costs: np.ndarray) -> np.ndarray:
    return np.rint(costs / COST_UNIT).astype(np.int64)
