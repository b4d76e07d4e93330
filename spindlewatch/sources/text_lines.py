"""Read files as raw lines, including blank and malformed ones. Large files are split across tasks.

Only a line feed terminates a line. Spark's text reader is used where possible, but it needs its
paths in driver memory and skips files whose names start with ``_`` or ``.``. Those files, and
paths listed in a DataFrame, are read by :func:`scan_listed`.

A scan returns each ``line``, without its line ending, and its ``path``. A line's position is given
by the byte offset of its file split (``split_start``) and a ``sequence`` number that is consecutive
within that split.
"""

import codecs
import io
import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    replace,
    sequence,
    substr,
    url_decode,
    when,
)

from spindlewatch import filesystem
from spindlewatch.functions.text import strip_line_ending
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.session import one_listing_task_per_core
from spindlewatch.sources.tables import batch_bytes, create_small_dataframe
from spindlewatch.workspace import checkpoint_to_parquet

Globs = str | Sequence[str]

# Sort keys that restore the original line order within a file.
FILE_ORDER = ("split_start", "sequence")

SPLIT_BYTES = 16 << 20
_SPLITS_PER_TASK = 16

_SCAN_SCHEMA = "path string, split_start bigint, sequence bigint, line string"


def scan_lines(spark: SparkSession, globs: Globs, root: str | None = None) -> DataFrame:
    """Scan the lines of all files matching one or more globs.

    If ``root`` is given, globs and paths are relative to it, and a glob with no matches yields no
    rows. Otherwise, a glob with no matches raises an error.
    """
    prefix = f"{filesystem.escape_glob(root)}/" if root else ""
    scans = []
    for glob in [globs] if isinstance(globs, str) else globs:
        try:
            with one_listing_task_per_core(spark):
                raw_lines = spark.read.text(prefix + glob, lineSep="\n")
            scans.append(
                _with_file_position(
                    raw_lines, monotonically_increasing_id().alias("sequence")
                )
            )
        except AnalysisException as error:
            if not root or error.getCondition() != "PATH_NOT_FOUND":
                raise
        if hidden_files := _find_hidden_files(spark, prefix + glob):
            scans.append(_scan_paths(spark, hidden_files))
    lines = reduce(
        lambda a, b: a.union(b),
        scans or [create_small_dataframe(spark, [], _SCAN_SCHEMA)],
    )
    return _with_relative_paths(lines, root) if root else lines


def stream_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream lines of CSV files landing under ``root``, except files matching :func:`is_hidden`."""
    raw_lines = (
        spark.readStream.options(recursiveFileLookup="true", pathGlobFilter="*.csv")
        # By default, Spark skips files more than a week older than the newest one.
        .options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes(spark)).text(
            filesystem.escape_glob(root), lineSep="\n"
        )
    )
    return _with_relative_paths(_with_file_position(raw_lines), root)


def is_hidden(path: Column) -> Column:
    """Check whether Spark skips ``path`` when listing the directory it is relative to.

    Spark skips names that start with a dot, or with an underscore unless they look like a partition
    or a Parquet summary file, and directories that are still being copied.
    """
    return path.rlike(
        r"(^|/)(?!_metadata|_common_metadata)(\.|_[^=/]*(/|\z)|[^/]*\._COPYING_/)"
    )


def scan_listed(
    files: DataFrame, root: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Scan the files in a materialized listing of ``path`` (under ``root``) and ``size_bytes``.

    The listing is never collected to the driver. An unreadable file fails the job.
    """
    spark = files.sparkSession
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // (split_bytes * _SPLITS_PER_TASK),
    )
    split_starts = sequence(lit(0), col("size_bytes") - 1, lit(split_bytes))
    return (
        files.filter(col("size_bytes") > 0)
        .select("path", explode(split_starts).alias("split_start"))
        .repartition(num_partitions if total_bytes else 1, "path", "split_start")
        .mapInArrow(
            partial(_read_splits, filesystem.TaskFolder.of(spark, root), split_bytes),
            _SCAN_SCHEMA,
        )
        .withColumn("line", strip_line_ending(col("line")))
    )


def without_headers(lines: DataFrame, line_expr: Column) -> DataFrame:
    """Drop each file's first line, returning ``path`` and ``line_expr`` aliased as ``line``.

    ``lines`` must come directly from a scan. Spark SQL cannot access the previous row without a
    shuffle, so the projected lines go through Arrow, where headers are detected at file boundaries.
    """
    projected = lines.select(
        "path", line_expr.alias("line"), (col("split_start") == 0).alias("opens")
    )
    return projected.mapInArrow(_drop_first_lines, "path string, line string")


def build_line_table(lines: DataFrame, scratch_dir: str) -> DataFrame:
    """Convert a scan to a line table of ``path``, 1-based ``line_no`` and ``line``.

    Each split is offset by the number of preceding lines, so no single task sorts or holds a whole
    file. The scan is checkpointed to ``scratch_dir`` first, because Spark may split the files
    differently on recomputation if the cluster has been resized.
    """
    lines = checkpoint_to_parquet(lines, scratch_dir)
    lines_before = F.sum("lines").over(
        Window.partitionBy("path").orderBy("split_start")
    )
    lines_before = lines_before - col("lines")
    offsets = (
        lines.groupBy("path", "split_start")
        .agg(count("*").alias("lines"), F.min("sequence").alias("first"))
        .select("path", "split_start", (lines_before + 1 - col("first")).alias("shift"))
    )
    return join_lookup(lines, offsets, ["path", "split_start"]).select(
        "path", (col("sequence") + col("shift")).alias("line_no"), "line"
    )


def count_data_lines(lines: DataFrame, *group_by: Column | str) -> DataFrame:
    """Count a scan's non-header lines by ``path`` and ``group_by`` into a ``lines`` column.

    Runs in a single pass by counting all lines, then subtracting one from the group that contains
    the header. A large file may produce several rows per group, and counts may be zero.
    """
    counts = lines.groupBy("path", "split_start", *group_by).agg(
        count("*").alias("lines"), F.min("sequence").alias("sequence")
    )
    min_sequence = F.min("sequence").over(Window.partitionBy("path", "split_start"))
    has_header = (col("split_start") == 0) & (col("sequence") == min_sequence)
    return counts.withColumn("lines", col("lines") - has_header.cast("int")).drop(
        *FILE_ORDER
    )


def source_path() -> Column:
    """Return the URL-decoded source file path of a row read by a Spark file source."""
    uri = col("_metadata.file_path")
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)


def _with_file_position(raw_lines: DataFrame, *extra_columns: Column) -> DataFrame:
    return raw_lines.select(
        source_path().alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        *extra_columns,
        strip_line_ending(col("value")).alias("line"),
    )


def _with_relative_paths(lines: DataFrame, root: str) -> DataFrame:
    prefix_length = (
        len(filesystem.qualify_path(lines.sparkSession, root).rstrip("/")) + 1
    )
    return lines.withColumn("path", substr("path", lit(prefix_length + 1)))


def _find_hidden_files(spark: SparkSession, glob: str) -> dict[str, int]:
    """Find the CSV files that Spark skips among a glob's matches or in matched directories."""
    file_sizes = filesystem.glob_sizes(spark, glob, "[_.]*.csv")
    if not glob.endswith(".csv"):
        file_sizes |= filesystem.glob_sizes(spark, f"{glob}/*", "[_.]*.csv")
    is_skipped = spark._jvm.org.apache.spark.util.HadoopFSUtils.shouldFilterOutPathName
    return {
        path: size
        for path, size in file_sizes.items()
        if is_skipped(path.rpartition("/")[2])
    }


def _scan_paths(spark: SparkSession, file_sizes: dict[str, int]) -> DataFrame:
    root_uri = re.match("[^:]+:(//[^/]*)?/", next(iter(file_sizes)))[0]
    files = [(path.removeprefix(root_uri), size) for path, size in file_sizes.items()]
    lines = scan_listed(
        create_small_dataframe(spark, files, "path string, size_bytes bigint"), root_uri
    )
    return lines.withColumn("path", concat(lit(root_uri), "path"))


def _read_splits(
    tree: filesystem.TaskFolder, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the lines of each file split. A line belongs to the split in which it starts."""
    fs, base_path = tree.open()
    for split in (row for batch in batches for row in batch.to_pylist()):
        path, start = split["path"], split["split_start"]
        with io.BufferedReader(fs.open_input_file(f"{base_path}/{path}")) as stream:
            stream.seek(max(0, start - 1))
            data = stream.read(split_bytes - (start == 0)) + stream.readline()
        data = data.partition(b"\n")[2] if start else data.removeprefix(codecs.BOM_UTF8)
        if data:
            text = pa.array([data.removesuffix(b"\n").decode(errors="replace")])
            lines = pc.split_pattern(text, "\n").flatten()
            metadata = {
                name: pa.repeat(value, len(lines)) for name, value in split.items()
            }
            yield pa.record_batch(
                metadata | {"sequence": np.arange(len(lines)), "line": lines}
            )


def _drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    previous_path = pa.nulls(1, pa.string())
    for batch in filter(len, batches):
        first_split_paths = pc.if_else(
            batch["opens"], batch["path"].cast(pa.string()), None
        )
        is_same_file = pc.equal(
            first_split_paths, pa.concat_arrays([previous_path, first_split_paths[:-1]])
        ).fill_null(False)
        previous_path = first_split_paths[-1:]
        yield batch.drop_columns("opens").filter(
            pc.or_(is_same_file, first_split_paths.is_null())
        )
