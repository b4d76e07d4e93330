"""Restore the original files from a line table (``path``, ``line_no``, ``line``)."""

import os
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length

from spindlewatch import filesystem
from spindlewatch.functions.numbers import floor_div
from spindlewatch.sources.tables import LINES, read_table
from spindlewatch.workspace import scratch_folder

LINES_PER_CHUNK = 20_000


def restore_files(
    lines: DataFrame, root: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> None:
    """Write each path's lines, in order and LF-terminated, to a new file under ``root``.

    On a mounted file system, large files are split into chunks written at their own byte offsets,
    so multiple tasks can write one file in parallel. Files there are never truncated, so writes
    are idempotent even if a duplicate task attempt runs late. Other file systems support only
    sequential writes, so a single task streams each file.
    """
    tree = filesystem.TaskFolder.of(lines.sparkSession, root)
    df = lines.select("path", "line_no", concat("line", lit("\n")).alias("text"))
    if not filesystem.is_mounted(tree.uri):
        df = df.repartition("path").withColumn("offset", lit(None).cast("bigint"))
    elif df.filter(col("line_no") > lines_per_chunk).isEmpty():
        df = df.repartition("path").withColumn("offset", lit(0))
    else:
        df = _with_chunk_offsets(df, lines_per_chunk)
    sorted_df = df.sortWithinPartitions("path", "line_no").select(
        "path", "offset", "text"
    )
    written_paths = sorted_df.mapInArrow(partial(_write_chunks, tree), "path string")
    written_paths.write.format("noop").mode("append").save()


@contextmanager
def restored_tree(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory of raw files restored from the line table in ``data_dir``."""
    with scratch_folder(spark) as root:
        restore_files(read_table(spark, data_dir, LINES), root)
        yield root


def _with_chunk_offsets(df: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Repartition lines by chunk and add each chunk's byte ``offset`` within its file."""
    df = df.withColumn("piece", floor_div(col("line_no"), lines_per_chunk))
    chunk_sizes = df.groupBy("path", "piece").agg(
        F.sum(octet_length("text")).alias("size")
    )
    end_offset = F.sum("size").over(Window.partitionBy("path").orderBy("piece"))
    offsets = chunk_sizes.select(
        "path", "piece", (end_offset - col("size")).alias("offset")
    )
    return df.repartition("path", "piece").join(
        offsets.hint("shuffle_hash"), ["path", "piece"]
    )


def _write_chunks(
    tree: filesystem.TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = tree.open()
    segments = (segment for batch in batches for segment in _concat_chunk_lines(batch))
    for (path, offset), chunk in groupby(segments, itemgetter("path", "offset")):
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"not a plain relative path: {path!r}")
        with _open_at(fs, f"{base_path}/{path}", offset) as file:
            for segment in chunk:
                file.write(segment["data"])
        yield pa.record_batch({"path": [path]})


def _concat_chunk_lines(batch: pa.RecordBatch) -> list[dict]:
    """Concatenate a sorted batch's lines into one byte string per chunk, preserving order."""
    chunk_keys = ["path", "offset"]
    segments = (
        pa.table(batch)
        .group_by(chunk_keys, use_threads=False)
        .aggregate([("text", "list")])
    )
    segments = segments.sort_by([(name, "ascending") for name in chunk_keys])
    data = pc.binary_join(segments["text_list"].cast(pa.list_(pa.binary())), b"")
    return segments.select(chunk_keys).append_column("data", data).to_pylist()


def _open_at(fs: pyarrow.fs.FileSystem, path: str, offset: int | None) -> BinaryIO:
    """Open a file for a full write or, given an ``offset``, to write one chunk in place."""
    fs.create_dir(posixpath.dirname(path))
    if offset is None:
        return fs.open_output_stream(path, compression=None)
    descriptor = os.open(path, os.O_WRONLY | os.O_CREAT, 0o666)
    os.lseek(descriptor, offset, os.SEEK_SET)
    return os.fdopen(descriptor, "wb")
