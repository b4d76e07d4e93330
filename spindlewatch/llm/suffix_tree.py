"""Variable-order Markov language model implemented as a probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The Power of Amnesia" (1996). A word context is retained if it is
frequent and its next-token distribution diverges from that of its shorter suffix. Each token is
scored using the longest retained context that precedes it.

Hot contexts are bounded in number and replicated to every task. Their next-token counts cover the
whole vocabulary and grow with the corpus, so they are stored in a sharded table, as are all other
contexts (see ``rare_contexts``). During scoring, each block of texts sends lookup requests to the
shards that hold its counts. Words are identified by a 62-bit hash.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, xxhash64

from spindlewatch.llm import ragged
from spindlewatch.llm.batches import (
    apply_in_sorted_groups,
    enumerate_slices,
    slice_batches,
)
from spindlewatch.llm.contexts import (
    COST_UNIT,
    ROOT,
    ContextTree,
    SymbolCounts,
    Smoothing,
    Tokens,
    factorize_symbols,
    unpack_columns,
)
from spindlewatch.llm.keys import group_keys
from spindlewatch.llm.rare_contexts import fit_rare_contexts, compute_rare_costs
from spindlewatch.llm.token_blocks import (
    Block,
    compress_cells,
    decompress_cells,
    iter_blocks,
    materialize_blocks,
)
from spindlewatch.workspace import checkpoint_and_clean_shuffles, temporary_checkpoint

_COUNTS_SCHEMA = "shard bigint, symbols binary, nodes binary, counts binary"
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, digest bigint"

# Each message belongs to a block of texts. If shard >= 0, it is a lookup request (symbols and
# nodes) or a response (costs and word counts). A negative shard marks the block's metadata: the
# document ids, their digests, and one entry per token, in request order, encoded as twice its text
# index, plus one where a new lookup begins.
_MESSAGES_SCHEMA = (
    "shard bigint, block bigint, doc_ids array<bigint>, first binary, second binary"
)
_NO_BLOCK = -1

# Slices emit mostly the same contexts, so each task pre-aggregates this many before the shuffle.
_SLICES_PER_REPORT = 8


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree. ``states`` maps each hot node to its longest retained suffix.

    ``rare`` holds the other retained contexts, and ``stems`` is a mask of the nodes they extend.
    """

    tree: ContextTree
    smoothing: Smoothing
    states: np.ndarray
    counts: DataFrame
    depth: int
    rare: DataFrame
    stems: np.ndarray

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return int(self.smoothing.totals[ROOT])


def fit_suffix_tree(
    docs: DataFrame,
    depth: int = 3,
    min_share: float = 0.0,
    min_count: int = 5,
    min_divergence: float = 0.02,
    discount: float = 0.95,
    strength: float = 30.0,
    shard_tokens: int = 1_000_000,
    hot_share: float = 1e-5,
) -> SuffixTreeModel:
    """Fit on each full ``text``, lower-cased and split on whitespace, plus an end-of-text token.

    A context of up to ``depth`` words is a candidate if it precedes at least ``min_count`` tokens.
    It is retained, with all its suffixes, if the KL divergence of its smoothed distribution from
    its parent's is at least ``min_divergence`` nats. Smoothing subtracts ``discount`` from each
    count and gives the parent a pseudo-count of ``strength``. To prune the model, set ``min_share``
    to the minimum fraction of all tokens that a context must precede.

    Contexts that precede ``hot_share`` of all tokens are replicated to every task; the rest are
    sharded. This affects only where a context is stored, not whether it is retained.

    Null texts are treated as empty, and duplicate rows are each counted. If the input is empty,
    every token is unknown and has probability 1. The model is independent of input partitioning.
    """
    texts = docs.select("text")
    tree = _find_hot_contexts(texts, depth, hot_share, min_count, shard_tokens)

    def get_count_terms(shard: SymbolCounts) -> list[np.ndarray]:
        counted_elsewhere = (shard.nodes == ROOT) & (shard.symbols < len(tree.keys))
        return [shard.counts, ~counted_elsewhere]

    with materialize_blocks(texts, tree) as blocks:
        counts = checkpoint_and_clean_shuffles(_next_symbol_counts(blocks, tree))
        totals, distinct_counts = _sums_by_node(
            counts, len(tree.keys), get_count_terms, 2
        ).astype(np.int64)
        distinct_counts[ROOT] += np.count_nonzero(tree.lengths == 1)
        smoothing = Smoothing(tree.parents, totals, distinct_counts, discount, strength)

        count_threshold = max(min_count, min_share * totals[ROOT])
        rare = fit_rare_contexts(
            blocks, tree, smoothing, counts, depth, count_threshold, min_divergence
        )
    is_stem = np.zeros(len(tree.keys), bool)
    is_stem[rare.select(explode("stems")).distinct().toArrow()[0].to_numpy()] = True

    is_retained = is_stem | (totals >= count_threshold) & (
        _divergences(counts, smoothing) >= min_divergence
    )
    for _ in range(depth):
        is_retained[tree.parents[is_retained]] = True
    return SuffixTreeModel(
        tree, smoothing, tree.ancestors(is_retained), counts, depth, rare, is_stem
    )


def score_documents(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Score the full ``text`` of each document.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the text's log10
    probability under the root (unigram) model, ``base_score``, and the full tree, ``score``.

    Produces one row per input row, including duplicates and null ids. A null or empty text has only
    an end-of-text token, and long texts are not truncated. Other columns are ignored. Empty input
    produces empty output.
    """
    tree = model.tree
    smoothing = model.smoothing
    states = model.states
    texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    texts = texts.withColumn("digest", xxhash64("doc_id", "text", isnull("doc_id")))
    with materialize_blocks(texts.drop("doc_id"), tree) as blocks:
        rare_costs = compute_rare_costs(
            blocks, model.rare, tree, model.depth, model.stems, model.train_tokens
        )
    # Sort so that a retried task produces the same blocks.
    texts = texts.sortWithinPartitions("doc_id", "text")
    requests = texts.mapInArrow(
        lambda batches: _build_lookup_requests(batches, tree, states), _MESSAGES_SCHEMA
    )
    counts = model.counts.toDF("shard", "first", "second", "counts")
    responses = apply_in_sorted_groups(
        requests.unionByName(counts.withColumn("block", lit(_NO_BLOCK)), True),
        "shard",
        tree.shards,
        ["block"],
        lambda shard, batches: _serve_lookup_requests(shard, batches, smoothing),
        _MESSAGES_SCHEMA,
    )
    # A corpus has about as many blocks as a model trained on it has shards.
    scores = apply_in_sorted_groups(
        responses,
        "block",
        tree.shards,
        ["shard"],
        lambda _, batches: [_aggregate_scores(batches, smoothing)],
        _SCORES_SCHEMA,
    )
    return (
        scores.join(rare_costs.hint("merge"), "digest", "left")
        .withColumn("score", col("score") - col("rare_cost") * COST_UNIT)
        .drop("digest", "rare_cost")
    )


def _find_hot_contexts(
    texts: DataFrame, depth: int, hot_share: float, min_count: int, shard_tokens: int
) -> ContextTree:
    """Find, in a single pass, all contexts that may be too frequent for one shard.

    Each slice emits the contexts whose local frequency reaches ``hot_share / 2``. The global
    undercount is therefore below that fraction, so no frequent context is missed, and at most
    ``2 / hot_share`` of each length remain. Retention is decided later from exact counts.
    """

    def count_frequent_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slice_counts = (
            list(Tokens.of(batch["text"]).frequent_contexts(depth, hot_share / 2))
            for batch in _merge_last_slices(slice_batches(batches, "text"))
        )
        while partial_counts := list(
            chain.from_iterable(islice(slice_counts, _SLICES_PER_REPORT))
        ):
            rows = pa.concat_batches(partial_counts)
            order, run_bounds = group_keys(rows["key"].to_numpy())
            counts = pa.array(
                ragged.segment_sums(rows["count"].to_numpy()[order], run_bounds)
            )
            yield rows.drop_columns("count").take(order[run_bounds[:-1]]).append_column(
                "count", counts
            )

    with temporary_checkpoint(
        texts.mapInArrow(
            count_frequent_contexts,
            "key bigint, parent bigint, length bigint, count bigint",
        )
        .groupBy("key", "parent", "length")
        .agg(F.sum("count").alias("count"))
    ) as candidates:
        num_tokens = candidates.agg(F.max("count")).first()[0] or 0
        count_threshold = (
            max(min_count, hot_share * num_tokens) - hot_share / 2 * num_tokens
        )
        hot_contexts = candidates.filter(
            (col("length") > 0) & (col("count") >= count_threshold)
        ).toArrow()
    # Give the most frequent contexts the smallest ids, which pack into fewer bytes.
    hot_contexts = hot_contexts.sort_by([("count", "descending"), ("key", "ascending")])
    keys, parents, lengths = (
        np.append(0, hot_contexts[name].to_numpy())
        for name in ("key", "parent", "length")
    )
    parents = pc.index_in(pa.array(parents), pa.array(keys)).to_numpy().astype(np.int64)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil(num_tokens / shard_tokens))
    return ContextTree(keys.view(np.uint64), parents, lengths, num_shards)


def _merge_last_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the slices with the last two merged, as every context looks frequent in a short one."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if len(buffer) > 2:
            yield buffer.pop(0)
    if buffer:
        yield pa.concat_batches(buffer)


def _next_symbol_counts(blocks: DataFrame, tree: ContextTree) -> DataFrame:
    """Count tokens at their deepest node and roll up to its ancestors, returning a row per shard."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in iter_blocks(batches, tree):
            yield pa.record_batch(tree.counted_pairs(block.symbols, block.stems))

    def merge_counts(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        deepest_counts = SymbolCounts.total()
        for batch in slice_batches(batches, "symbols"):
            deepest_counts = SymbolCounts.total(
                deepest_counts.columns(), unpack_columns(*batch.columns[1:])
            )
        unique_symbols, codes = factorize_symbols(deepest_counts.symbols)
        levels = [(codes, deepest_counts.nodes, deepest_counts.counts)]
        for _ in range(tree.lengths.max()):
            non_root = np.flatnonzero(levels[-1][1] != ROOT)
            symbols, nodes, counts = (column[non_root] for column in levels[-1])
            levels.append((symbols, tree.parents[nodes], counts))
        total = SymbolCounts.total(*levels)
        bounds = np.array([0, len(total.counts)])
        yield pa.record_batch(
            {
                "shard": [shard],
                "symbols": ragged.pack(
                    unique_symbols[total.symbols], bounds, ascending=True
                ),
                "nodes": ragged.pack(total.nodes, bounds),
                "counts": ragged.pack(total.counts, bounds),
            }
        )

    return apply_in_sorted_groups(
        blocks.mapInArrow(count_pairs, _COUNTS_SCHEMA),
        "shard",
        tree.shards,
        [],
        merge_counts,
        _COUNTS_SCHEMA,
    )


def _sums_by_node(
    counts: DataFrame,
    num_nodes: int,
    terms_fn: Callable[[SymbolCounts], list[np.ndarray]],
    num_terms: int,
) -> np.ndarray:
    """Sum each of the ``num_terms`` arrays returned by ``terms_fn`` by node, across all shards."""
    sum_columns = [f"sum_{i}" for i in range(num_terms)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_terms, num_nodes))
        for row in slice_batches(batches, "symbols", size=0):
            shard = SymbolCounts(*unpack_columns(*row.columns[1:]))
            sums += [
                np.bincount(shard.nodes, values, num_nodes)
                for values in terms_fn(shard)
            ]
        nonzero_nodes = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_nodes, *sums[:, nonzero_nodes]], ["node", *sum_columns]
        )

    partial_sums = counts.mapInArrow(
        sum_partition, ", ".join(["node bigint", *(f"{n} double" for n in sum_columns)])
    )
    totals = (
        partial_sums.groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .toArrow()
    )
    node_ids = totals["node"].to_numpy()
    return np.array(
        [
            np.bincount(node_ids, totals[name].to_numpy(), num_nodes)
            for name in sum_columns
        ]
    )


def _divergences(counts: DataFrame, smoothing: Smoothing) -> np.ndarray:
    """Compute the Kullback-Leibler divergence of each node's distribution from its parent's.

    A symbol never seen after a node gets the parent's probability times the backoff weight. The sum
    first assumes that all symbols are unseen, then adds a correction for each observed symbol.
    """
    backoff_weights = smoothing.inherited()

    def compute_corrections(shard: SymbolCounts) -> list[np.ndarray]:
        parent_probs = smoothing.probabilities(
            shard, shard.symbols, smoothing.parents[shard.nodes]
        )
        node_probs = smoothing.refined(parent_probs, shard.counts, shard.nodes)
        unseen_terms = (backoff_weights * np.log(backoff_weights))[
            shard.nodes
        ] * parent_probs
        return [node_probs * np.log(node_probs / parent_probs) - unseen_terms]

    return (
        backoff_weights * np.log(backoff_weights)
        + _sums_by_node(counts, len(backoff_weights), compute_corrections, 1)[0]
    )


def _to_message_batch(
    shards, blocks, doc_ids, first: pa.Array, second: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": np.full(len(first), shards),
            "block": np.full(len(first), blocks),
            "doc_ids": (
                pa.nulls(len(first), pa.list_(pa.int64()))
                if doc_ids is None
                else doc_ids
            ),
            "first": first,
            "second": second,
        }
    )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], tree: ContextTree, states: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block_id, batch in enumerate_slices(batches, "text"):
        block = Block.of(batch["text"], tree)
        requests, _, order, run_bounds = tree.pairs(block.symbols, states[block.stems])
        yield _to_message_batch(
            requests["shard"], block_id, None, requests["symbols"], requests["nodes"]
        )
        token_refs = np.repeat(
            np.arange(0, 2 * len(batch), 2, np.int32), np.diff(block.bounds)
        )[order]
        token_refs[run_bounds[1:-1]] += 1
        doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
        digests = ragged.to_binary(
            batch["digest"].to_numpy(), np.array([0, len(batch)])
        )
        token_refs = compress_cells(
            ragged.pack(token_refs, np.array([0, len(token_refs)]))
        )
        yield _to_message_batch(-1 - block_id, block_id, doc_ids, digests, token_refs)


def _serve_lookup_requests(
    shard: int, batches: Iterator[pa.RecordBatch], smoothing: Smoothing
) -> Iterator[pa.RecordBatch]:
    if shard < 0:
        yield from (batch.drop_columns("counts") for batch in batches)
        return
    first_batch = next(batches)
    counts = SymbolCounts.total()
    if first_batch["block"][0].as_py() == _NO_BLOCK:
        counts = SymbolCounts(
            *unpack_columns(
                *first_batch[:1].select(["first", "second", "counts"]).columns
            )
        )
        first_batch = first_batch[1:]
    for batch in slice_batches(chain([first_batch], batches), "first"):
        (symbols,), (nodes, bounds) = unpack_columns(batch["first"]), ragged.unpack(
            batch["second"]
        )
        word_counts = smoothing.word_counts(counts, symbols)
        costs = -np.log10(
            smoothing.in_context(word_counts, counts, symbols, nodes.view(np.int64))
        )
        costs = ragged.pack(
            np.rint(costs / COST_UNIT), bounds, layout=ragged.LARGE_PART_DTYPES
        )
        word_counts = ragged.pack(word_counts, bounds)
        yield _to_message_batch(
            shard, batch["block"].to_numpy(), None, costs, word_counts
        )


def _aggregate_scores(
    batches: Iterator[pa.RecordBatch], smoothing: Smoothing
) -> pa.RecordBatch:
    messages = pa.concat_batches(list(batches))
    metadata, responses = messages[:1], messages[1:]
    costs = ragged.unpack(responses["first"], layout=ragged.LARGE_PART_DTYPES)[0]
    word_counts = ragged.unpack(responses["second"])[0]
    token_refs = ragged.unpack(decompress_cells(metadata["second"]))[0].view(np.int64)
    text_indices = token_refs >> 1
    pair_indices = np.cumsum(token_refs & 1)
    base_log_probs = np.log10(smoothing.root_probabilities(word_counts))
    return pa.record_batch(
        {
            "doc_id": metadata["doc_ids"].flatten(),
            "n_tokens": np.bincount(text_indices),
            "n_known": np.bincount(
                text_indices, (word_counts > 0)[pair_indices]
            ).astype(np.int64),
            "base_score": np.bincount(text_indices, base_log_probs[pair_indices]),
            "score": np.bincount(text_indices, costs[pair_indices]) * -COST_UNIT,
            "digest": ragged.from_binary(metadata["first"], np.int64)[0],
        }
    )
