"""Test zip archive ingestion against Python's zipfile and csv modules."""

import csv
import io
import re
import zipfile
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from spindlewatch.operators.named_fields import OTHER_FIELDS, NamedLines
from spindlewatch.plans.ingest.archives import (
    LINEAGE_COLUMNS,
    STANDARD_COLUMNS,
    archive_inferred_load,
    archive_model_counts,
    archive_union_by_name,
    run_model_counts,
)
from spindlewatch.sources.archives import extract_uploads, drop_corrupt_archives
from spindlewatch.sources.tables import ARCHIVES, read_table
from tests import made_up
from tests.by_hand import real_day
from tests.comparison import assert_rows, read_report_rows


def integer(text: str | None, bits: int = 64) -> int | None:
    limit = 2 ** (bits - 1)
    if re.fullmatch("[+-]?[0-9]+", text or "") and -limit <= int(text) < limit:
        return int(text)
    return None


TYPE_VALIDATORS = {
    "int": lambda text: integer(text, 32) is not None,
    "bigint": lambda text: integer(text) is not None,
    "double": re.compile(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    ).fullmatch,
    "date": real_day,
    "boolean": lambda text: text.lower() in ("true", "false"),
}


def unzip(folder: str) -> tuple[list[tuple[int, str, list[str]]], set[int]]:
    """Return (archive ID, name, lines) for each daily CSV, and the IDs of unreadable archives."""
    members, unreadable_ids = [], set()
    for upload in pq.read_table(f"{folder}/snapshot_archives.parquet").to_pylist():
        try:
            archive = zipfile.ZipFile(io.BytesIO(upload["content"]))
            members += [
                (upload["archive_id"], name, split_lines(archive.read(name)))
                for name in archive.namelist()
                if name.endswith(".csv") and not Path(name).name.startswith(".")
            ]
        except (zipfile.BadZipFile, zlib.error):
            unreadable_ids.add(upload["archive_id"])
    return members, unreadable_ids


def split_lines(content: bytes) -> list[str]:
    return re.split("\r?\n", content.decode("utf-8-sig") + "\n")


def fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def records(members):
    """Yield each data line's lineage and its non-empty values keyed by column name."""
    for archive_id, name, (header, *lines) in members:
        column_names = fields(header)
        for line_no, line in enumerate(lines, 2):
            values = dict(reversed(list(zip(column_names, fields(line)))))
            non_empty = {key: text for key, text in values.items() if text}
            if line:
                yield (archive_id, name, line_no), non_empty


def test_model_counts_skip_headers_and_report_unreadable_archives(
    on_every_folder, tmp_path
):
    def check(spark, folder):
        output, (members, unreadable_ids) = tmp_path / Path(folder).name, unzip(folder)
        lines = [
            line for *_, member_lines in members for line in member_lines[1:] if line
        ]
        expected = Counter(f"{line},,".split(",")[2] for line in lines)
        assert_rows(archive_model_counts(spark, folder, str(output)), expected.items())
        saved = read_report_rows(output / "model_counts")
        assert {row["model"]: int(row["drive_days"]) for row in saved} == expected
        reported = read_report_rows(output / "unreadable_archives")
        assert {int(row["archive_id"]) for row in reported} == unreadable_ids

    on_every_folder(check)


def test_members_are_unioned_by_column_name(on_every_folder, tmp_path):
    def cast_values(values):
        for name, sql_type in STANDARD_COLUMNS.items():
            yield (
                integer(values.get(name)) if sql_type == "bigint" else values.get(name)
            )

    def check(spark, folder):
        output, (members, _) = tmp_path / Path(folder).name, unzip(folder)
        expected = [
            (*lineage, *cast_values(values)) for lineage, values in records(members)
        ]
        assert_rows(archive_union_by_name(spark, folder, str(output)), expected)
        names = {name for *_, lines in members for name in fields(lines[0])}
        saved_df = spark.read.parquet(f"{output}/stacked")
        assert len(saved_df.columns) == len(
            {*LINEAGE_COLUMNS, *STANDARD_COLUMNS, *names, OTHER_FIELDS}
        )

    on_every_folder(check)


def test_schema_inference_picks_first_type_matching_all_values(
    on_every_folder, tmp_path
):
    def infer_type(values):
        matching_types = (
            name
            for name, is_valid in TYPE_VALIDATORS.items()
            if values and all(map(is_valid, values))
        )
        return next(matching_types, "string")

    def check(spark, folder):
        output, (members, _) = tmp_path / Path(folder).name, unzip(folder)
        rows = [values for _, values in records(members)]
        names = {name for *_, lines in members for name in fields(lines[0])}
        columns = {name: [row[name] for row in rows if name in row] for name in names}
        expected = [
            (name, infer_type(values), len(values), len(rows))
            for name, values in columns.items()
        ]
        assert_rows(archive_inferred_load(spark, folder, str(output)), expected)
        saved_df = spark.read.parquet(f"{output}/typed").drop(
            *LINEAGE_COLUMNS, OTHER_FIELDS
        )
        non_null_counts = [
            len(column.drop_null()) for column in saved_df.toArrow().columns
        ]
        sql_types = [sql_type for _, sql_type in saved_df.dtypes]
        assert_rows(zip(sql_types, non_null_counts), [row[1:3] for row in expected])

    on_every_folder(check)


def test_splitting_members_into_blocks_preserves_all_rows(
    spark_at_scale, folders, tmp_path
):
    members, _ = unzip(folders["odd"])
    uploads_df = read_table(spark_at_scale, folders["odd"], ARCHIVES)
    extracted_df = extract_uploads(uploads_df, block_bytes=100)
    lines = NamedLines.from_blocks(
        drop_corrupt_archives(extracted_df, f"{tmp_path}/scratch").rows
    )
    unioned_df = lines.rows.select(*LINEAGE_COLUMNS, lines.value("model"))
    assert_rows(
        unioned_df,
        [(*lineage, values.get("model")) for lineage, values in records(members)],
    )

    counts = run_model_counts(extracted_df, str(tmp_path)).collect()
    saved = [list(row.values()) for row in read_report_rows(tmp_path / "model_counts")]
    sorted_counts = sorted(counts, key=lambda row: (-row.drive_days, row.model))
    assert saved == [[row.model, str(row.drive_days)] for row in sorted_counts]


def create_archives_df(spark, *contents: bytes):
    rows = [
        {"archive_id": n, "file_name": "a.zip", "content": c}
        for n, c in enumerate(contents)
    ]
    return spark.createDataFrame(made_up.table(ARCHIVES, rows))


def test_single_archive_is_extracted_by_multiple_tasks(spark):
    archive = made_up.make_zip_archive({f"{i}.csv": "a\n1" for i in range(40)})
    partition_ids = (
        extract_uploads(create_archives_df(spark, archive))
        .select(spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == 40 and len(set(partition_ids)) > 3


def test_corrupt_member_is_reported_for_every_compression_method(spark, tmp_path):
    methods = (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    )
    text = "\n".join(map(str, range(500)))
    intact = [
        made_up.make_zip_archive({"a.csv": text, "b.csv": text}, method)
        for method in methods
    ]
    # Simulate corruption by zeroing bytes in the middle of the first member's data.
    corrupt = [content[:60] + bytes(40) + content[100:] for content in intact]
    extracted = drop_corrupt_archives(
        extract_uploads(create_archives_df(spark, *intact, *corrupt)), str(tmp_path)
    )
    assert_rows(
        extracted.rows.groupBy("archive_id").count(), [(n, 2) for n in range(4)]
    )
    assert_rows(extracted.unreadable.select("archive_id"), [(n,) for n in range(4, 8)])
