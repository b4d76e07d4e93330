"""SpotSigs fingerprints for near-duplicate detection, built from the words after stop words.

Based on Theobald, Siddharth and Paepcke, "SpotSigs" (2008). Menus, tables and advertisements have
few stop words, so they barely affect a fingerprint. Two sets can reach a Jaccard threshold only if
their sizes are close, so sets are partitioned by size, and a comparison exits early once the
threshold is unreachable.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    log,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from spindlewatch.llm import duplicate_groups, ragged
from spindlewatch.llm.batches import apply_in_slices, unique_column_name
from spindlewatch.llm.words import split_on_punctuation
from spindlewatch.operators.blocks import cogroup_in_blocks
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.workspace import checkpoint

# Stop words (articles, auxiliaries, etc.) for English, French, German and Spanish.
COMMON_WORDS = tuple("""
    a an and are as at be by for had has have in is it of on or that the this to was were with
    au ce dans de des du en est et il la le les pour que qui sur un une
    auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y
    """.split())

_SIGNATURE_DTYPE = np.dtype(">u4")
_SIGNATURE_HEX_DIGITS = 2 * _SIGNATURE_DTYPE.itemsize
_COMPARISON_BATCH_SIZE = 64
_BLOCK_SETS = 256


@dataclass(frozen=True)
class SignatureExtractor:
    """Extracts spot signatures from text.

    A signature is the hash of a word in ``anchors`` and ``chain`` following non-anchor words, taken
    with a stride of ``distance`` and truncated at the end of the text. Punctuation and ASCII case
    are ignored. If a text contains no anchors, every word is treated as an anchor.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain: int = 2
    distance: int = 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the sorted, distinct signatures of the full text, as eight hex digits each.

        Null texts and texts without words produce an empty fingerprint.
        """
        return apply_in_slices(self.fingerprints, "string", text)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute :meth:`fingerprint` for an Arrow array of texts within a task."""
        words = split_on_punctuation(texts)
        hashes = words.vocabulary_hashes()[words.codes]
        text_indices = ragged.parent_indices(words.bounds)
        is_anchor = pc.is_in(words.vocabulary, pa.array(self.anchors, pa.binary()))
        is_anchor = is_anchor.to_numpy(zero_copy_only=False)[words.codes]
        starts = np.flatnonzero(
            is_anchor
            | (ragged.segment_sums(is_anchor, words.bounds) == 0)[text_indices]
        )

        content_positions = np.append(np.flatnonzero(~is_anchor), len(is_anchor))
        content_offsets = np.cumsum(~is_anchor)[starts]
        signatures = hashes[starts]
        for step in range(1, self.chain + 1):
            next_positions = content_positions.take(
                content_offsets + step * self.distance - 1, mode="clip"
            )
            in_bounds = next_positions < words.bounds[text_indices[starts] + 1]
            signatures[in_bounds] = (
                ragged.mix64(signatures[in_bounds]) ^ hashes[next_positions[in_bounds]]
            )

        keys = np.sort(text_indices[starts] << 32 | (signatures >> 32).astype(np.int64))
        keys = keys[ragged.run_bounds(keys)[:-1]]
        digits = np.frombuffer(
            keys.astype(_SIGNATURE_DTYPE).tobytes().hex().encode(), np.uint8
        )
        bounds = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
        return ragged.to_binary(digits, bounds * _SIGNATURE_HEX_DIGITS).view(
            pa.string()
        )


def compare_text_columns(
    docs: DataFrame,
    other_columns: Sequence[str],
    threshold: float = 0.8,
    spotter: SignatureExtractor = SignatureExtractor(),
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_columns``, such as revisions.

    Adds ``fingerprint`` and, for each other column ``x``: ``x_fingerprint``, ``near_x`` (Jaccard
    similarity) and ``matches_x`` (whether :func:`matching_groups` would link the pair). Null texts
    and texts without words match only each other. Every row is kept and processed independently,
    regardless of length. Existing columns with these names are overwritten and all others pass
    through. Empty input produces empty output.
    """
    output_types = {"fingerprint": "string"}
    for name in other_columns:
        output_types |= {f"{name}_fingerprint": "string", f"near_{name}": "double"}
        output_types |= {f"matches_{name}": "boolean"}

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        columns = [spotter.fingerprints(texts)]
        base_sets = _decode_signature_sets(columns[0])
        for fingerprints in map(spotter.fingerprints, other_texts):
            pairs = list(
                zip(base_sets, _decode_signature_sets(fingerprints), strict=True)
            )
            pruned_scores = [pruned_jaccard(*pair, threshold) for pair in pairs]
            # Pruned pairs are non-matches; recompute them in full only to report their similarity.
            similarities = [
                score or pruned_jaccard(*pair, 0)
                for score, pair in zip(pruned_scores, pairs, strict=True)
            ]
            columns += [
                fingerprints,
                pa.array(similarities, pa.float64()),
                pa.array(map(bool, pruned_scores)),
            ]
        return pa.StructArray.from_arrays(columns, list(output_types))

    fields = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in output_types.items()
    )
    result_column = unique_column_name(docs, "comparison")
    compared = docs.withColumn(
        result_column,
        apply_in_slices(compare_batch, f"struct<{fields}>", "text", *other_columns),
    )
    return compared.withColumns(
        {name: col(result_column)[name] for name in output_types}
    ).drop(result_column)


def pruned_jaccard(first: np.ndarray, second: np.ndarray, threshold: float) -> float:
    """Return the Jaccard similarity of two sorted sets, exiting early with 0 if below ``threshold``."""
    shorter, longer = sorted((first, second), key=len)
    if not len(shorter):
        return float(not len(longer))
    width = _partition_width(threshold)
    if math.log(len(longer)) // width - math.log(len(shorter)) // width > 1:
        return 0.0
    max_overlap = len(shorter)
    for start in range(0, len(shorter), _COMPARISON_BATCH_SIZE):
        chunk = shorter[start : start + _COMPARISON_BATCH_SIZE]
        max_overlap -= np.count_nonzero(
            longer.take(longer.searchsorted(chunk), mode="clip") != chunk
        )
        if (
            upper_bound := max_overlap / (len(shorter) + len(longer) - max_overlap)
        ) < threshold:
            return 0.0
    return upper_bound


def matching_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    spotter: SignatureExtractor = SignatureExtractor(),
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Documents are linked if their Jaccard similarity is at least ``threshold``, and ``component_id``
    is the smallest id in the connected component. No match is missed. Null and empty texts form one
    component. Duplicate rows are preserved, a null id is never used as a component label, and other
    columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    members = checkpoint(
        docs.select("doc_id", spotter.fingerprint("text").alias("fingerprint"))
    )
    members = members.withColumn("node", xxhash64("fingerprint"))
    signature_sets = checkpoint(
        members.select(col("node").alias("id"), "fingerprint").distinct()
    )
    postings = checkpoint(
        _prefix_filter_signatures(signature_sets, threshold).join(
            signature_sets.hint("merge"), "id"
        )
    )

    def assign_cells(partition: Column) -> DataFrame:
        partitioned = postings.withColumn("partition", partition)
        return partitioned.select(
            xxhash64("signature", "partition").alias("cell"), *signature_sets.columns
        )

    size_partition = floor(
        log(length("fingerprint") / _SIGNATURE_HEX_DIGITS) / _partition_width(threshold)
    )
    edges = cogroup_in_blocks(
        assign_cells(size_partition),
        assign_cells(explode(array(size_partition, size_partition + 1))),
        (_BLOCK_SETS, _BLOCK_SETS),
        lambda indexed, probes: _spanning_links(indexed, probes, threshold),
        "node bigint, neighbour bigint",
    )
    nodes = duplicate_groups.distinct_nodes(members)
    grouped = duplicate_groups.assign_components(members, nodes, edges)
    return grouped.select("doc_id", "fingerprint", "component_id")


def _partition_width(threshold: float) -> float:
    """Return the width, in log set size, that keeps matches in the same or adjacent partitions."""
    return 1e-6 - math.log(threshold) if threshold else math.inf


def _decode_signature_sets(
    fingerprints: pa.Array | pa.ChunkedArray,
) -> list[np.ndarray]:
    digits, bounds = ragged.from_binary(fingerprints)
    signatures = np.frombuffer(
        bytes.fromhex(digits.tobytes().decode()), _SIGNATURE_DTYPE
    )
    return np.split(signatures.astype(np.uint32), bounds[1:-1] // _SIGNATURE_HEX_DIGITS)


def _prefix_filter_signatures(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix: its globally rarest signatures, of which any match must share one.

    Signatures unique to one set rank first and are dropped, leaving most sets with an empty prefix.
    """
    occurrences = signature_sets.select(
        "id",
        (length("fingerprint") / _SIGNATURE_HEX_DIGITS).alias("size"),
        explode(
            regexp_extract_all("fingerprint", lit("." * _SIGNATURE_HEX_DIGITS), 0)
        ).alias("signature"),
    )
    frequencies = occurrences.groupBy("signature").agg(count("*").alias("holders"))
    shared_signatures = join_lookup(
        occurrences, frequencies.filter(col("holders") > 1), ["signature"]
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("holders"), "signature")
    return (
        shared_signatures.withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= col("size") * threshold - 1e-9)
        .select("id", "signature")
    )


def _spanning_links(indexed: pa.Table, probes: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest of one block's matches, skipping pairs already connected."""
    indexed_ids = indexed["id"].to_numpy()
    probe_ids = probes["id"].to_numpy()
    ids, inverse = np.unique(
        np.concatenate([indexed_ids, probe_ids]), return_inverse=True
    )
    indexed_nodes = inverse[: len(indexed)]
    probe_nodes = inverse[len(indexed) :]
    indexed_sets = _decode_signature_sets(indexed["fingerprint"])
    components = np.arange(len(ids))
    edges = []
    for probe_node, signatures in zip(
        probe_nodes, _decode_signature_sets(probes["fingerprint"]), strict=True
    ):
        for row in np.flatnonzero(components[indexed_nodes] != components[probe_node]):
            indexed_component = components[indexed_nodes[row]]
            probe_component = components[probe_node]
            if indexed_component != probe_component and pruned_jaccard(
                signatures, indexed_sets[row], threshold
            ):
                components[components == probe_component] = indexed_component
                edges.append((ids[probe_node], indexed_ids[row]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "neighbour"]
    )
