"""Texts encoded against a context tree and materialized so later passes can skip tokenization."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from spindlewatch.llm import ragged
from spindlewatch.llm.batches import enumerate_slices
from spindlewatch.llm.contexts import ContextTree, Tokens
from spindlewatch.workspace import temporary_checkpoint

_BLOCKS_SCHEMA = "block bigint, digests binary, symbols binary, deep binary, stems binary, bounds binary"


@dataclass(frozen=True)
class Block:
    """A tokenized slice: each token's symbol and longest hot context (stem), plus text offsets."""

    symbols: np.ndarray
    stems: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, tree: ContextTree) -> Self:
        """Tokenize ``texts`` and look up the tokens in ``tree``."""
        tokens = Tokens.of(texts)
        return cls(*tree.read(tokens), tokens.bounds)

    @classmethod
    def unpack(cls, row: pa.RecordBatch, tree: ContextTree) -> Self:
        """Deserialize a block from a row written by :meth:`pack`."""
        symbols = ragged.unpack_wide(decompress_cells(row["symbols"]))[0]
        stems = tree.own_nodes(np.roll(symbols, 1))
        has_stored_stem = np.unpackbits(ragged.from_binary(row["deep"])[0]).view(bool)
        stems[np.flatnonzero(has_stored_stem)] = ragged.unpack_wide(row["stems"])[0]
        return cls(
            symbols,
            stems,
            ragged.unpack(row["bounds"], ascending=True)[0].view(np.int64),
        )

    def pack(self, tree: ContextTree) -> dict:
        """Serialize to the columns of one row, omitting stems implied by the preceding symbol."""
        has_stored_stem = self.stems != tree.own_nodes(np.roll(self.symbols, 1))
        return {
            "symbols": compress_cells(
                ragged.pack_wide(*ragged.single_list(self.symbols))
            ),
            "deep": ragged.to_binary(*ragged.single_list(np.packbits(has_stored_stem))),
            "stems": ragged.pack_wide(*ragged.single_list(self.stems[has_stored_stem])),
            "bounds": ragged.pack(*ragged.single_list(self.bounds), ascending=True),
        }


def materialize_blocks(
    texts: DataFrame, tree: ContextTree
) -> AbstractContextManager[DataFrame]:
    """Temporarily checkpoint one numbered row per slice of ``text``, with ``digest`` if present."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate_slices(batches, "text"):
            has_digest = "digest" in batch.schema.names
            digests = batch["digest"].to_numpy().tobytes() if has_digest else b""
            columns = Block.of(batch["text"], tree).pack(tree)
            yield pa.record_batch({"block": [block_id], "digests": [digests]} | columns)

    return temporary_checkpoint(texts.mapInArrow(encode_blocks, _BLOCKS_SCHEMA))


def iter_blocks(
    batches: Iterator[pa.RecordBatch], tree: ContextTree
) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Yield each row written by :func:`materialize_blocks` with its deserialized block."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    return ((row, Block.unpack(row, tree)) for row in rows)


def compress_cells(cells: pa.Array) -> pa.Array:
    """Compress packed cells with zstandard, since Spark's default codec does no entropy coding."""
    return pa.array(
        [zstandard.compress(cell, level=1) for cell in cells.to_pylist()], pa.binary()
    )


def decompress_cells(cells: pa.Array) -> pa.Array:
    """Decompress cells produced by :func:`compress_cells`."""
    return pa.array(
        [zstandard.decompress(cell) for cell in cells.to_pylist()], pa.binary()
    )
