"""Read daily CSV files from zip archives, which Spark's built-in readers do not support.

Archive members are distributed across tasks to avoid skew from uneven archive sizes. Python only
decompresses them, emitting blocks of complete lines in size-bounded batches. Splitting and
parsing, the bulk of the work, run in the JVM.

Extracted rows have ``archive_id``, ``file_name``, ``member``, the member's ``header`` and a
``text`` block of complete lines starting at ``first_line_no``. If extraction fails, the row holds
the archive's ``error`` instead of data.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindlewatch.filesystem import TaskFolder
from spindlewatch.operators.lookup import join_lookup
from spindlewatch.operators.ranking import with_rank
from spindlewatch.sources.listing import list_files
from spindlewatch.workspace import checkpoint

BLOCK_BYTES = 1 << 20
_BATCH_BYTES = 16 << 20

# Small row groups let many tasks read one large archive in parallel. Parquet must check the row
# group size every few rows, because each row holds an entire block.
_BLOCK_TABLE_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "16",
}

_ORIGIN_SCHEMA = "archive_id bigint, file_name string, error string"
_BLOCK_SCHEMA = (
    f"{_ORIGIN_SCHEMA}, member string, header string, first_line_no bigint, text string"
)
_SLOT_SCHEMA = f"{_ORIGIN_SCHEMA}, slot int"
_MEMBER_SCHEMA = f"{_SLOT_SCHEMA}, member string, data binary, compress_type int, file_size bigint, CRC bigint"

# Central directory fields needed to decompress and verify a member.
_ENTRY_FIELDS = ("compress_type", "file_size", "CRC")

# The fixed-size part of a local file header ends with the file name and extra field lengths.
_LOCAL_HEADER = "<26xHH"

# Raised for truncated, corrupt or encrypted archives and unsupported compression methods. Storage
# errors are excluded so that they fail the task and Spark retries it.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)
_BZIP2_CORRUPTION_MESSAGE = "Invalid data stream"


@dataclass(frozen=True)
class ExtractionResult:
    """The ``rows`` of valid archives, and the ``unreadable`` archives with one error each."""

    rows: DataFrame
    unreadable: DataFrame


def extract_uploads(archives: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Extract the archives in a DataFrame of ``archive_id``, ``file_name`` and ``content``.

    The task that reads an upload only splits it into members, which are shuffled still compressed.
    """

    def split_members(upload: dict) -> Iterator[dict]:
        content = upload["content"]
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for index, entry in enumerate(_list_csv_members(archive)):
                archive.open(entry).close()
                field_lengths = struct.unpack_from(
                    _LOCAL_HEADER, content, entry.header_offset
                )
                start = (
                    entry.header_offset
                    + struct.calcsize(_LOCAL_HEADER)
                    + sum(field_lengths)
                )
                data = content[start : start + entry.compress_size]
                metadata = {name: getattr(entry, name) for name in _ENTRY_FIELDS}
                yield metadata | {"slot": index, "member": entry.filename, "data": data}

    def decompress_member(member: dict) -> Iterator[dict]:
        entry = zipfile.ZipInfo(member["member"])
        entry.compress_size = len(member["data"])
        for name in _ENTRY_FIELDS:
            setattr(entry, name, member[name])
        stream = zipfile.ZipExtFile(io.BytesIO(member["data"]), "r", entry)
        yield from _read_member_blocks(stream, member["member"], block_bytes)

    uploads = archives.select("archive_id", "file_name", "content")
    parallelism = uploads.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(uploads.rdd.getNumPartitions(), parallelism)
    members = _flat_map_with_errors(uploads, split_members, _MEMBER_SCHEMA).repartition(
        num_partitions, "archive_id", "slot"
    )
    return _flat_map_with_errors(members, decompress_member, _BLOCK_SCHEMA)


def extract_zip_files(
    spark: SparkSession, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Extract zip files of any size under ``root``, assigning ``archive_id`` in path order.

    Each task seeks directly to its assigned members.
    """
    root_dir = TaskFolder.of(spark, root)
    parallelism = spark.sparkContext.defaultParallelism

    def open_archive(archive: dict) -> BinaryIO:
        fs, base_path = root_dir.open()
        return io.BufferedReader(
            fs.open_input_file(f"{base_path}/{archive['file_name']}"), 1 << 20
        )

    def enumerate_members(row: dict) -> Iterator[dict]:
        with open_archive(row) as source, zipfile.ZipFile(source) as archive:
            yield from (
                {"slot": index} for index in range(len(_list_csv_members(archive)))
            )

    def decompress_member(row: dict) -> Iterator[dict]:
        with open_archive(row) as source, zipfile.ZipFile(source) as archive:
            entry = _list_csv_members(archive)[row["slot"]]
            yield from _read_member_blocks(
                archive.open(entry), entry.filename, block_bytes
            )

    files = list_files(spark, root).where(col("path").endswith(".zip"))
    files = with_rank(
        files.select(col("path").alias("file_name")), ["file_name"], "archive_id"
    )
    members = _flat_map_with_errors(
        files.repartition(parallelism, "archive_id"), enumerate_members, _SLOT_SCHEMA
    )
    return _flat_map_with_errors(
        members.repartition(4 * parallelism, "archive_id", "slot"),
        decompress_member,
        _BLOCK_SCHEMA,
    )


def drop_corrupt_archives(extracted: DataFrame, scratch_dir: str) -> ExtractionResult:
    """Drop all rows of any archive with an error. Accepts extracted rows or a summary of them.

    Corruption may only surface at the last byte, so rows are materialized in ``scratch_dir`` first.
    """
    extracted.write.options(**_BLOCK_TABLE_OPTIONS).parquet(f"{scratch_dir}/inflated")
    materialized = extracted.sparkSession.read.schema(extracted.schema).parquet(
        f"{scratch_dir}/inflated"
    )
    unreadable = checkpoint(
        materialized.dropna(subset="error")
        .groupBy("archive_id", "file_name")
        .agg(F.min("error").alias("error"))
    )
    rows = materialized.where(col("error").isNull()).drop("file_name", "error")
    valid_rows = join_lookup(
        rows, unreadable.select("archive_id"), ["archive_id"], "left_anti"
    )
    return ExtractionResult(valid_rows, unreadable)


def _flat_map_with_errors(
    df: DataFrame, map_fn: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    """Flat-map rows with ``map_fn``. On corruption, end that row's output with an error row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_row(row: dict) -> Iterator[dict]:
        try:
            yield from [row] if row.get("error") else map_fn(row)
        except (*_CORRUPTION_ERRORS, OSError) as error:
            if (
                not isinstance(error, _CORRUPTION_ERRORS)
                and str(error) != _BZIP2_CORRUPTION_MESSAGE
            ):
                raise
            yield {"error": f"{type(error).__name__}: {error}"}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in process_row(row):
                buffer.append(
                    result | {name: row[name] for name in ("archive_id", "file_name")}
                )
                buffer_size += sum(
                    len(result.get(name) or "") for name in ("header", "text", "data")
                )
                if buffer_size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _list_csv_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [
        member
        for member in archive.infolist()
        if member.filename.endswith(".csv")
        and not member.filename.split("/")[-1].startswith(".")
    ]


def _read_member_blocks(
    stream: BinaryIO, member: str, block_bytes: int
) -> Iterator[dict]:
    """Yield blocks of complete lines. A header-only member yields one to preserve its columns."""
    first_line = stream.readline()
    header = (
        first_line.decode("utf-8-sig", "replace").removesuffix("\n").removesuffix("\r")
    )
    line_no, has_more = 2, bool(first_line)
    while has_more:
        data = stream.read(block_bytes) + stream.readline()
        text = data.decode(errors="replace")
        yield {
            "member": member,
            "header": header,
            "first_line_no": line_no,
            "text": text,
        }
        line_no += data.count(b"\n")
        has_more = len(data) >= block_bytes
