"""Helpers for passing rows to vectorized task code in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, pmod

from spindlewatch.llm import ragged

# Vectorized code needs tens of bytes of memory per byte of text, so batches are processed in slices.
SLICE_BYTES = 4 << 20

# Callers limit each group to a few megabytes, so this many groups make a typically sized task.
GROUPS_PER_TASK = 16

# Slice ids reserved per partition. A prime stride distributes the partitions' first slices evenly.
_MAX_SLICES_PER_TASK = 2**31 - 1


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    col_name: str,
    size: int = SLICE_BYTES,
    row_bytes: int = 8,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into slices of at most ``size`` bytes of ``col_name``, or one oversized row.

    Each row adds ``row_bytes`` of overhead. Slice boundaries are independent of the input batching.
    """
    buffer, remaining_bytes = [], size
    for batch in batches:
        offsets = ragged.bounds_from_lengths(_byte_lengths(batch[col_name]) + row_bytes)
        start = 0
        while start < len(batch):
            stop = (
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes, "right"))
                - 1
            )
            stop = max(stop, start + (not buffer))
            buffer.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if stop < len(batch):
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], size
    if buffer:
        yield pa.concat_batches(buffer)
    _release_memory()


def enumerate_slices(
    batches: Iterable[pa.RecordBatch], col_name: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each slice from :func:`slice_batches` with an id that is unique across tasks."""
    return enumerate(
        slice_batches(batches, col_name),
        TaskContext.get().partitionId() * _MAX_SLICES_PER_TASK,
    )


def apply_in_slices(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, in slices of about ``size`` bytes of the first column."""

    def apply(*arrays: pa.Array) -> pa.Array:
        slice_ranges = ragged.chunk_ranges(
            ragged.bounds_from_lengths(_byte_lengths(arrays[0])), size
        )
        results = [
            func(*(array[start:stop] for array in arrays))
            for start, stop in slice_ranges
        ]
        _release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)(*columns)


def apply_in_sorted_groups(
    df: DataFrame,
    key_col: str,
    num_groups: int,
    sort_cols: Sequence[Column | str],
    func: Callable[[int, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    partition_fraction: float = 1.0,
) -> DataFrame:
    """Shuffle by ``key_col`` and stream each sorted group through ``func(key, batches)``.

    Unlike ``applyInArrow`` on a table, this never holds a whole group in memory. Keys are numeric
    and are assigned to partitions round-robin, because hash partitioning would cause heavy skew.
    The partition count scales with the expected ``num_groups`` to keep task size stable.

    If ``df`` is only part of a job, ``partition_fraction`` sets its share of the session's shuffle
    partitions, provided that this leaves no core idle.
    """

    def split_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(ragged.run_bounds(batch[key_col].to_numpy())):
                yield batch[start:stop]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in groupby(
            split_by_key(batches), lambda batch: batch[key_col][0].as_py()
        ):
            yield from func(key, group)

    # Set the count explicitly: Spark coalesces partitions by byte size, which understates this work.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    num_partitions = max(
        round(partition_fraction * num_partitions),
        min_partitions,
        -(-num_groups // GROUPS_PER_TASK),
    )
    partitioned_df = df.repartitionById(
        num_partitions, pmod(key_col, num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions(key_col, *sort_cols).mapInArrow(
        apply, schema
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _release_memory() -> None:
    """Release unused Arrow memory. Workers outlive their tasks and would retain it while idle."""
    pa.default_memory_pool().release_unused()


def _byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()
