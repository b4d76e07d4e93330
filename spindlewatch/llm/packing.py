"""Pack similar documents into training sequences using BM25 retrieval.

This follows Staniszewski et al., "Structured Packing in LLM Training Improves Long Context
Utilization" (2023). Index terms are token ids, so corpus-wide statistics are bounded by the
vocabulary size. Documents are partitioned into balanced shards by their anchor, the token with the
smallest hash (MinHash): two documents share an anchor with probability equal to the Jaccard
similarity of their token sets. Each shard builds an inverted index, and each seed document
retrieves its neighbours from its own shard's index.

Texts are read and tokenized once, and their token ids are shuffled once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, lit, pmod, xxhash64

from spindlewatch.llm import ragged
from spindlewatch.llm.batches import apply_in_sorted_groups, slice_batches
from spindlewatch.llm.bpe import ENCODE_BYTES, TOKEN_ID, Tokenizer
from spindlewatch.workspace import checkpoint

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Per-document overhead in tokens, so shards of very short documents are also bounded in size.
_DOCUMENT_WEIGHT = 256

# A term in at least this fraction of a shard's documents is cheaper to store as a dense row than
# as a posting list.
_DENSE_FRACTION = 1 / 16

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    window: int = 4096,
    shard_tokens: int = 1_500_000,
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``window`` tokens.

    Each sequence starts with a seed document and is filled with its highest-scoring unused
    neighbours; ties go to the smaller id. Overflow from the last document seeds the next sequence,
    so only the final sequence of each shard (about ``shard_tokens`` tokens) needs padding.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, ``length``,
    ``doc_tokens``, ``sequence_id``, its ``offset`` in that sequence and its ``token_ids``. Sequence
    ids are unique but not consecutive. The result is independent of input partitioning.

    Every row is packed in full, including duplicates and rows with a null id. A null or empty text
    encodes to just ``end_id``. Other columns are ignored, and empty input gives empty output.
    """
    vocab_size = max(tokenizer.size, end_id + 1)
    token_dtype = np.min_scalar_type(vocab_size - 1)
    encoded = checkpoint(_encode_with_anchors(docs, tokenizer, end_id, token_dtype))
    anchor_stats = (
        encoded.groupBy("anchor")
        .agg(count("*").alias("documents"), F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("anchor")
    )
    doc_counts, token_counts = (
        anchor_stats[name].to_numpy() for name in ("documents", "tokens")
    )
    doc_freqs = _document_frequencies(encoded, vocab_size, token_dtype)
    corpus_stats = CorpusStats(
        np.log1p((doc_counts.sum() - doc_freqs + 0.5) / (doc_freqs + 0.5)),
        token_counts.sum() / max(doc_counts.sum(), 1),
    )

    def pack_shard(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_id = shard << 32
        # Only heavily duplicated rows can make a shard oversized; it is then packed in chunks.
        chunk_bytes, row_bytes = (
            token_dtype.itemsize * size for size in (2 * shard_tokens, _DOCUMENT_WEIGHT)
        )
        for chunk in slice_batches(batches, "ids", chunk_bytes, row_bytes):
            ids, bounds = ragged.from_binary(chunk["ids"], token_dtype)
            order = retrieval_order(
                InvertedIndex(ids, bounds, corpus_stats), np.diff(bounds), window
            )
            yield _split_into_pieces(
                chunk.take(order), token_dtype, window, sequence_id
            )
            sequence_id += -(-len(ids) // window)

    weights = token_counts + _DOCUMENT_WEIGHT * doc_counts
    num_shards = -(-int(weights.sum()) // shard_tokens)
    sharded = _shard_by_anchor(encoded, anchor_stats["anchor"], weights, num_shards)
    return apply_in_sorted_groups(
        sharded, "shard", num_shards, ["doc_id", "ids"], pack_shard, _PIECES_SCHEMA
    )


@dataclass(frozen=True)
class CorpusStats:
    """Corpus-wide BM25 statistics: per-term IDF and mean document length."""

    idf: np.ndarray
    mean_length: float


class InvertedIndex:
    """Per-shard index mapping each term to the documents containing it, with BM25 weights."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, corpus_stats: CorpusStats):
        self.size = len(bounds) - 1
        doc_idx, self.terms, term_freqs = _term_counts(
            ids, bounds, len(corpus_stats.idf)
        )
        self.term_bounds = np.searchsorted(doc_idx, np.arange(self.size + 1))
        length_norm = K1 * (1 - B + B * np.diff(bounds) / corpus_stats.mean_length)
        weights = (
            corpus_stats.idf[self.terms]
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm[doc_idx])
        )

        doc_freqs = np.bincount(self.terms, minlength=len(corpus_stats.idf))
        self.is_dense = doc_freqs >= _DENSE_FRACTION * self.size
        self.row_of = np.cumsum(self.is_dense) - 1
        self.rows = np.zeros((self.is_dense.sum(), self.size), np.float32)
        dense_mask = self.is_dense[self.terms]
        self.rows[self.row_of[self.terms[dense_mask]], doc_idx[dense_mask]] = weights[
            dense_mask
        ]

        sparse_idx = np.flatnonzero(~dense_mask)
        sparse_idx = sparse_idx[np.argsort(self.terms[sparse_idx], kind="stable")]
        self.documents = doc_idx[sparse_idx]
        self.weights = weights[sparse_idx]
        self.list_lengths = np.where(self.is_dense, 0, doc_freqs)
        self.list_starts = ragged.bounds_from_lengths(self.list_lengths)

    def scores(self, seed_doc: int) -> np.ndarray:
        """Return the BM25 score of every document, using all terms in ``seed_doc`` as the query."""
        terms = self.terms[self.term_bounds[seed_doc] : self.term_bounds[seed_doc + 1]]
        postings = ragged.ranges(self.list_starts[terms], self.list_lengths[terms])
        sparse_scores = np.bincount(
            self.documents[postings], self.weights[postings], self.size
        )
        return sparse_scores + self.rows[self.row_of[terms[self.is_dense[terms]]]].sum(
            axis=0
        )


def retrieval_order(
    index: InvertedIndex, lengths: np.ndarray, window: int
) -> list[int]:
    """Return the order in which to concatenate a shard's documents."""
    unused = np.ones(index.size, bool)
    order = []
    packed_tokens = 0
    while len(order) < index.size:
        if packed_tokens % window:
            scores = index.scores(order[-1])
            target_tokens = packed_tokens + -packed_tokens % window
        else:
            scores = np.zeros(index.size)
            target_tokens = packed_tokens + 1
        scores = np.where(unused, scores, -1.0)
        while packed_tokens < target_tokens and len(order) < index.size:
            best_doc = int(scores.argmax())
            scores[best_doc], unused[best_doc] = -1, False
            order.append(best_doc)
            packed_tokens += int(lengths[best_doc])
    return order


def _encode_with_anchors(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, token_dtype: np.dtype
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            ragged.mix64(np.arange(max(tokenizer.size, end_id + 1))) >> 33
        ).astype(np.int32)
        hashes[end_id] = np.iinfo(np.int32).max
        for batch in slice_batches(batches, "text", ENCODE_BYTES):
            ids, bounds = tokenizer.encode(batch["text"])
            ids = np.insert(ids.astype(token_dtype), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ragged.to_binary(ids, bounds),
                    "tokens": np.diff(bounds),
                    "anchor": np.minimum.reduceat(hashes[ids], bounds[:-1]),
                }
            )

    texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(
        encode, "doc_id bigint, ids binary, tokens bigint, anchor int"
    )


def _term_counts(
    ids: np.ndarray, bounds: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (document index, term, term frequency) arrays, sorted by document and term."""
    key_offsets = np.arange(len(bounds)) * vocab_size
    keys = (
        np.repeat(
            key_offsets[:-1].astype(np.min_scalar_type(key_offsets[-1])),
            np.diff(bounds),
        )
        + ids
    )
    keys.sort()
    runs = ragged.run_bounds(keys)
    doc_idx, terms = np.divmod(keys[runs[:-1]], vocab_size)
    return doc_idx.astype(np.intp), terms.astype(ids.dtype), np.diff(runs)


def _document_frequencies(
    encoded: DataFrame, vocab_size: int, token_dtype: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            _, terms, _ = _term_counts(
                *ragged.from_binary(batch["ids"], token_dtype), vocab_size
            )
            doc_freqs += np.bincount(terms, minlength=vocab_size)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "term bigint, holders bigint"
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    return np.bincount(
        totals["term"].to_numpy(), totals["holders"].to_numpy(), vocab_size
    )


def _shard_by_anchor(
    encoded: DataFrame, anchors: pa.ChunkedArray, weights: np.ndarray, num_shards: int
) -> DataFrame:
    """Range-partition documents by anchor into equal-weight shards; a hot anchor spans several."""
    cumulative_weights = ragged.bounds_from_lengths(weights)
    shards_per_token = num_shards / max(cumulative_weights[-1], 1)
    anchor_ranges = pa.table(
        {
            "anchor": anchors,
            "origin": cumulative_weights[:-1] * shards_per_token,
            "extent": weights * shards_per_token,
        }
    )
    hash_fraction = pmod(xxhash64("doc_id", "ids"), lit(1 << 30)) / (1 << 30)
    shard = floor(col("origin") + hash_fraction * col("extent"))
    # Safe to broadcast: the number of anchors is bounded by the vocabulary size.
    with_ranges = encoded.join(
        broadcast(encoded.sparkSession.createDataFrame(anchor_ranges)), "anchor"
    )
    return with_ranges.select(shard.alias("shard"), "doc_id", "ids")


def _split_into_pieces(
    ordered_docs: pa.RecordBatch,
    token_dtype: np.dtype,
    window: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids, bounds = ragged.from_binary(ordered_docs["ids"], token_dtype)
    piece_bounds = np.union1d(bounds, np.arange(0, len(ids), window))
    starts = piece_bounds[:-1]
    doc_idx = np.searchsorted(bounds, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": ordered_docs["doc_id"].take(doc_idx),
            "start": starts - bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(bounds)[doc_idx],
            "sequence_id": first_sequence_id + starts // window,
            "offset": starts % window,
            "token_ids": ragged.to_binary(ids.astype(TOKEN_ID), piece_bounds),
        }
    )
