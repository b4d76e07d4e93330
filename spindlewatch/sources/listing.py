"""Distributed listing of a directory tree, without reading the data.

Unlike Spark's file sources, the listing includes hidden and empty files.
"""

import io
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from spindlewatch.filesystem import TaskFolder
from spindlewatch.sources.tables import create_small_dataframe

_ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes bigint"


def is_csv(path: Column) -> Column:
    """Check whether a path, at any depth, has a ``.csv`` extension."""
    return path.endswith(".csv")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files, returning ``path`` (relative to ``root``) and ``size_bytes``.

    Second-level directories are distributed across tasks. Each task holds one directory's entries
    in memory at a time.
    """
    tree = TaskFolder.of(spark, root)
    entries = (
        create_small_dataframe(spark, _list_entries(*tree.open(), ""), _ENTRY_SCHEMA)
        .mapInPandas(partial(_expand_folders, tree, False), _ENTRY_SCHEMA)
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInPandas(partial(_expand_folders, tree, True), _ENTRY_SCHEMA)
    )
    return entries.where(~col("is_folder")).drop("is_folder")


def read_header_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the first line of each CSV file under ``root`` into a line table, skipping the rest."""
    files = list_files(spark, root).where(is_csv(col("path"))).select("path")
    return files.repartition(spark.sparkContext.defaultParallelism, "path").mapInPandas(
        partial(_read_first_lines, TaskFolder.of(spark, root)),
        "path string, line_no bigint, line string",
    )


def _list_entries(
    fs: FileSystem, base_path: str, subdir: str
) -> list[tuple[str, bool, int]]:
    return [
        (
            entry.path.removeprefix(f"{base_path}/"),
            entry.type == FileType.Directory,
            entry.size or 0,
        )
        for entry in fs.get_file_info(FileSelector(f"{base_path}/{subdir}".rstrip("/")))
    ]


def _expand_folders(
    tree: TaskFolder, recursive: bool, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    fs, base_path = tree.open()
    for batch in batches:
        yield batch[~batch["is_folder"]]
        pending_dirs = list(batch["path"][batch["is_folder"]])
        while pending_dirs:
            entries = _list_entries(fs, base_path, pending_dirs.pop())
            pending_dirs += [
                path for path, is_folder, _ in entries if is_folder and recursive
            ]
            yield pd.DataFrame(entries, columns=batch.columns)


def _read_first_lines(
    tree: TaskFolder, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    fs, base_path = tree.open()

    def read_first_line(path: str) -> str:
        with io.BufferedReader(fs.open_input_file(f"{base_path}/{path}")) as stream:
            return stream.readline().removesuffix(b"\n").decode(errors="replace")

    for batch in batches:
        yield batch.assign(line_no=1, line=batch["path"].map(read_first_line))
