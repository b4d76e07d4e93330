"""Test restoring raw files from a line table, listing them, and reading them across splits."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from spindlewatch import filesystem
from spindlewatch.catalog import load_reference_sql
from spindlewatch.plans.ingest.scans import csv_positional_scan
from spindlewatch.plans.profiling.files import failure_count_crosscheck
from spindlewatch.sinks.file_tree import restore_files
from spindlewatch.sources.listing import list_files
from spindlewatch.sources.tables import LINES, read_table, create_small_dataframe
from spindlewatch.sources.text_lines import build_line_table, scan_lines, scan_listed
from tests import made_up
from tests.comparison import assert_matches_sql, assert_rows


@pytest.fixture
def tiny_splits(spark):
    """Return a session that produces many input splits and Arrow batches even for small files."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


def read_file_tree(root: Path) -> dict[str, bytes]:
    files = filter(Path.is_file, root.rglob("*"))
    return {path.relative_to(root).as_posix(): path.read_bytes() for path in files}


@pytest.mark.parametrize(
    ("mounted", "lines_per_piece"), [(True, 50), (True, 10_000), (False, 50)]
)
def test_restore_is_byte_exact_and_idempotent(
    mounted, lines_per_piece, tiny_splits, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(filesystem, "is_mounted", lambda _: mounted)
    made_up.write_text_files(tmp_path / "original", made_up.generate_edge_case_files())
    lines_df = read_table(tiny_splits, folders["odd"], LINES)
    for _ in range(2):
        restore_files(lines_df, str(tmp_path / "restored"), lines_per_piece)
    assert read_file_tree(tmp_path / "restored") == read_file_tree(
        tmp_path / "original"
    )


def test_partial_retry_does_not_truncate_files(spark, folders, tmp_path):
    lines_df = read_table(spark, folders["odd"], LINES)
    restore_files(lines_df, str(tmp_path))
    expected = read_file_tree(tmp_path)
    restore_files(lines_df.filter("line_no <= 3"), str(tmp_path))
    assert read_file_tree(tmp_path) == expected


def test_restore_rejects_path_traversal(spark, tmp_path):
    schema = "path string, line_no bigint, line string"
    with pytest.raises(PythonException, match="not a plain relative path"):
        restore_files(
            create_small_dataframe(spark, [("../outside.csv", 1, "x")], schema),
            f"{tmp_path}/root",
        )
    assert not read_file_tree(tmp_path)


def test_listing_includes_hidden_empty_and_nested_files(spark, tmp_path):
    files = {
        **made_up.generate_edge_case_files(),
        "a/b/c/d/_hidden": ["x"],
        ".empty": [],
    }
    listing_df = list_files(spark, made_up.write_text_files(tmp_path, files))
    assert_rows(
        listing_df,
        [(path, len(data)) for path, data in read_file_tree(tmp_path).items()],
    )


@pytest.mark.parametrize("reader", ["spark", "tasks"])
def test_lines_are_numbered_across_splits(reader, tiny_splits, tmp_path):
    files = made_up.generate_edge_case_files()
    root = made_up.write_text_files(tmp_path / "tree [1]", files)
    expected = [
        (
            row["path"],
            row["line_no"],
            row["line"].removeprefix("\ufeff").removesuffix("\r"),
        )
        for row in made_up.make_line_rows(files)
        if row["path"].endswith(".csv")
    ]
    if reader == "spark":
        scan = scan_lines(tiny_splits, ["*/*.csv", "*/*/*.csv", "*/*/*/*.csv"], root)
    else:
        scan = scan_listed(
            list_files(tiny_splits, root).filter("path LIKE '%.csv'"), root, 41
        )
    assert_rows(build_line_table(scan, f"{tmp_path}/scratch"), expected)


@pytest.mark.parametrize("query", [failure_count_crosscheck, csv_positional_scan])
def test_header_is_skipped_only_in_first_split(query, tiny_splits, folders):
    assert_matches_sql(
        query(tiny_splits, folders["odd"]), load_reference_sql(query), folders["odd"]
    )
