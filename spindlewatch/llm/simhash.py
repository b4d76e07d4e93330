"""Near-duplicate detection with SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated first. A small tree built from a sample partitions the fingerprint
space into shards. Each fingerprint has one home shard and also queries shards whose boundary is
within the search radius, so every close pair is found regardless of the sample. Each shard searches
its own tree and emits a spanning forest, which is linear in shard size even if all pairs are close.
"""

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from spindlewatch.llm import duplicate_groups, ragged
from spindlewatch.llm.batches import (
    SLICE_BYTES,
    apply_in_sorted_groups,
    apply_in_slices,
)
from spindlewatch.llm.vantage_tree import VantageTree
from spindlewatch.llm.words import split_on_whitespace
from spindlewatch.workspace import checkpoint

# Matches the seed of Spark's xxhash64, so that shingle hashes can be reproduced in SQL.
HASH_SEED = 42

_SHARD_FINGERPRINTS = 250_000
_SAMPLE_PER_SHARD = 32
_MAX_SAMPLE_SIZE = 2_000_000
_MIN_SHARD_SIZE = 2_000
_LEAF_SIZE = 48

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a 64-bit SimHash as a bigint. A bit is set if over half the shingle hashes set it.

    Text is split on whitespace and A to Z are lowercased. Repeated shingles count each time, and a
    text with fewer than ``shingle_words`` words is one shingle. Null or blank text hashes to zero.
    """
    return apply_in_slices(
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "bigint",
        text,
        size=SLICE_BYTES // 4,
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. The result is exact. Null and empty texts share
    fingerprint zero. Duplicate rows are all returned. A row with a null id is linked like any other
    but never labels its component, so a component of only such rows has a null ``component_id``.
    Texts are hashed in full, other columns are ignored, and empty input gives empty output.
    """
    grouped = _group_by_fingerprint(docs, [], shingle_words, max_distance)
    return grouped.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by row content.
    """
    key = duplicate_groups.row_key().alias("key")
    grouped = _group_by_fingerprint(docs, [key], shingle_words, max_distance)
    return duplicate_groups.deduplicate_by_component(docs, grouped)


def hamming_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Link the distinct fingerprints in ``node`` into the same components as all close pairs."""
    shard_tree = _build_shard_tree(nodes)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["node"].to_numpy().view(np.uint64)
            home_shards = np.empty(len(points), int)
            point_idx, leaves = shard_tree.leaves_near(points, 0)
            home_shards[point_idx] = leaves
            query_idx, target_shards = shard_tree.leaves_near(points, max_distance)
            # A close pair that spans two shards only needs to be probed in one direction.
            should_route = target_shards >= home_shards[query_idx]
            query_idx = query_idx[should_route]
            target_shards = target_shards[should_route]
            yield pa.record_batch(
                {
                    "shard": target_shards,
                    "node": batch["node"].take(query_idx),
                    "at_home": target_shards == home_shards[query_idx],
                }
            )

    routed = nodes.select("node").mapInArrow(
        route_to_shards, "shard bigint, node bigint, at_home boolean"
    )
    return apply_in_sorted_groups(
        routed,
        "shard",
        len(shard_tree.leaf_bounds) - 1,
        [desc("at_home")],
        lambda _, batches: _spanning_links(batches, max_distance),
        "node bigint, neighbour bigint",
    )


def _group_by_fingerprint(
    docs: DataFrame, extra_columns: list[Column], shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("node")
    members = checkpoint(docs.select("doc_id", fingerprint, *extra_columns))
    nodes = duplicate_groups.distinct_nodes(members)
    return duplicate_groups.assign_components(
        members, nodes, hamming_links(nodes, max_distance)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_on_whitespace(texts)
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, shingle_words)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = ragged.ranges(words.bounds[:-1], counts)
    widths = np.repeat(widths, counts)
    tokens = words.vocabulary.take(words.codes[ragged.ranges(starts, widths)])
    shingles = pc.binary_join(
        pa.ListArray.from_arrays(ragged.bounds_from_lengths(widths), tokens), b" "
    )
    digests = map(xxhash.xxh64_intdigest, shingles.to_numpy(False), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8", len(shingles))

    # A histogram of byte values takes an eighth of the operations of counting each bit.
    offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    bit_counts = np.hstack(
        [
            np.bincount(offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    bits = np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
    return pa.array(bits.view("<i8").ravel())


def _build_shard_tree(nodes: DataFrame) -> VantageTree:
    """Build a tree with one leaf per shard from up to about ``_MAX_SAMPLE_SIZE`` fingerprints."""
    count = nodes.count()
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    shard_size = min(_SHARD_FINGERPRINTS, max(_MIN_SHARD_SIZE, count // cores))
    sample_modulus = math.ceil(
        max(shard_size / _SAMPLE_PER_SHARD, count / _MAX_SAMPLE_SIZE)
    )
    sample = (
        nodes.filter(xxhash64("node") % sample_modulus == 0).select("node").toArrow()
    )
    return VantageTree(sample["node"].to_numpy().view(np.uint64), _SAMPLE_PER_SHARD)


def _spanning_links(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's spanning forest. Its own points must come first; probes are streamed."""
    home_batches, probe_batches = [], []
    for batch in batches:
        home_batches.append(batch.filter(batch["at_home"]))
        if len(home_batches[-1]) < len(batch):
            probe_batches = [batch[len(home_batches[-1]) :]]
            break
    tree = VantageTree(
        pa.concat_batches(home_batches)["node"].to_numpy().view(np.uint64), _LEAF_SIZE
    )
    roots = np.arange(len(tree.points))
    for query_idx, match_idx in tree.matches(tree.points, distance):
        roots = _union_roots(roots, query_idx, match_idx)
    for batch in chain(probe_batches, batches):
        points = batch["node"].to_numpy().view(np.uint64)
        neighbours = np.full(len(points), -1)
        for query_idx, match_idx in tree.matches(points, distance):
            # Link each probe to one of its matches, and union its other matches with that one.
            is_unlinked = neighbours[query_idx] < 0
            neighbours[query_idx[is_unlinked]] = match_idx[is_unlinked]
            roots = _union_roots(roots, neighbours[query_idx], match_idx)
        yield _to_link_batch(
            points[neighbours >= 0], tree.points[neighbours[neighbours >= 0]]
        )
    is_child = roots != np.arange(len(roots))
    yield _to_link_batch(tree.points[is_child], tree.points[roots[is_child]])


def _union_roots(
    roots: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each point's root. Sets merge into the smaller root."""
    while (disjoint := roots[first] != roots[second]).any():
        first = roots[first[disjoint]]
        second = roots[second[disjoint]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _to_link_batch(nodes: np.ndarray, neighbours: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"node": nodes.view(np.int64), "neighbour": neighbours.view(np.int64)}
    )
