"""Test that columns are matched by name despite irregular headers. All files are synthetic."""

import re

import pytest

from spindlewatch.operators.named_fields import NamedLines
from spindlewatch.plans.ingest.archives import (
    archive_inferred_load,
    archive_union_by_name,
)
from spindlewatch.plans.ingest.quarantine import ingest_with_quarantine
from spindlewatch.plans.ingest.scans import csv_inferred_load
from spindlewatch.sources.tables import LINES, read_table
from tests import made_up
from tests.comparison import assert_rows

MANY_FIELDS = {f"n{i}": str(i) for i in range(10_001)}
FILES = {
    "q/f/good.csv": [f"{made_up.HEADER},note,smart_9_raw", "2025-07-01,A,M,5,0,x,70"],
    "q/f/upper.csv": [f"{made_up.HEADER},SMART_9_RAW", "2025-07-01,B,M,5,1,high"],
    "q/f/wide.csv": [
        ",".join([made_up.HEADER, *MANY_FIELDS]),
        ",".join(["2025-07-01,C,M,5,0", *MANY_FIELDS.values()]),
    ],
}


def write(folder, files) -> str:
    content = made_up.make_zip_archive(
        {path: "\n".join(lines) for path, lines in files.items()}
    )
    archives = [{"archive_id": 1, "file_name": "all.zip", "content": content}]
    lines = made_up.make_line_rows(files)
    return made_up.write_data_folder(
        folder, snapshot_lines=lines, snapshot_archives=archives
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write(tmp_path_factory.mktemp("headers"), FILES)


@pytest.mark.parametrize(
    ("job", "table"),
    [(ingest_with_quarantine, "lines"), (archive_union_by_name, "stacked")],
)
def test_irregular_headers_preserve_data_and_keep_schema_narrow(
    job, table, spark, folder, tmp_path
):
    hours_df = job(spark, folder, str(tmp_path)).select("serial_number", "smart_9_raw")
    assert_rows(hours_df, [("A", 70), ("B", None), ("C", None)])
    assert hours_df.dtypes[1] == ("smart_9_raw", "bigint")
    stored_df = spark.read.parquet(f"{tmp_path}/{table}")
    rows = sorted(
        stored_df.select("serial_number", "SMART_9_RAW_", "other_fields").collect()
    )
    assert rows == [("A", None, None), ("B", "high", None), ("C", None, MANY_FIELDS)]
    assert len(stored_df.columns) < 20


def test_every_column_is_profiled_and_counted(spark, folder):
    profile = {
        row[0]: row[1:] for row in archive_inferred_load(spark, folder).collect()
    }
    assert len(profile) == len(MANY_FIELDS) + 8
    assert profile["n10000"] == profile["smart_9_raw"] == ("int", 1, 3)
    assert profile["SMART_9_RAW"] == ("string", 1, 3)
    summary_df = csv_inferred_load(spark, folder).select("int_values", "string_values")
    assert_rows(summary_df, [(3, 3), (2, 3), (len(MANY_FIELDS) + 2, 2)])


def test_inferred_load_reports_type_counts_per_file(spark, tmp_path):
    files = {
        "q/f/a.csv": [
            "\ufeffn,,n,day,ok\r",
            "1,x,y,2025-07-01,TRUE,z\r",
            "n,,n,day,ok\r",
            "",
            ",",
        ],
        "q/f/b.csv": ["size,n,N,day", "1e3,3000000000,7,", "2,,8", '"",,9,2025-07-02'],
        "q/f/c.csv": ["n"],
        "q/shallow.csv": ["n", "text"],
    }
    folder = write(tmp_path / "data", files)
    expected = [
        ("q/f/a.csv", 2, 0, 1, 0, 1, 1, 0),
        ("q/f/b.csv", 3, 3, 1, 2, 1, 0, 0),
        ("q/f/c.csv", 0, 0, 0, 0, 0, 0, 0),
    ]
    for _ in range(2):
        assert_rows(csv_inferred_load(spark, folder, f"{tmp_path}/output"), expected)


def test_lines_are_split_once_and_shuffled_once_without_broadcasts(
    spark_at_scale, folder, capsys
):
    lines = NamedLines.from_lines(read_table(spark_at_scale, folder, LINES))
    lines.table(dict.fromkeys(lines.names, "bigint"), ["path"]).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"\) Exchange\nInput .*\bline#", plan))
        == plan.count("split(line#")
        == 1
    )
