"""Check that no daily CSV reader drops lines or files. All malformed data is synthetic."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException, PythonException

from spindlewatch.catalog import get_queries
from spindlewatch.filesystem import TaskFolder
from spindlewatch.plans.ingest import nightly
from spindlewatch.sources.day_files import read_day_files
from spindlewatch.sources.tables import create_small_dataframe
from tests import made_up
from tests.comparison import assert_rows

DAY = "2025-07-01"
FILES = {
    "q/f/odd.csv": [made_up.HEADER, " \t", "", f"{DAY},A,M\rX,1,1", f"{DAY},B,M,٣,١\r"],
    "q/f/headless.csv": ["", f"{DAY},C,M,3,1"],
    "q/f/long.csv": [
        made_up.HEADER,
        f"{DAY},D,M,4,0" + "," * 21_000,
        f'{DAY},E,"M",5,1' + ",x" * 21_000,
    ],
    "q/f/_x.csv": [made_up.HEADER, f"{DAY},F,M,6,1"],
    "q/f/.y.csv": [made_up.HEADER, f"{DAY},G,M,7,0"],
    "q/f/_a=b.csv": [made_up.HEADER, f"{DAY},H,M,8,0"],
    "q/_dir/2025-07-02_export.csv": [made_up.HEADER, f"{DAY},I,M,9,0"],
}
EXPECTED_ROWS = [
    ("q/f/odd.csv", " \t", None, None, None, None),
    ("q/f/odd.csv", DAY, "A", "M\rX", 1, 1),
    ("q/f/odd.csv", DAY, "B", "M", None, None),
    ("q/f/headless.csv", DAY, "C", "M", 3, 1),
    ("q/f/long.csv", DAY, "D", "M", 4, 0),
    ("q/f/long.csv", DAY, "E", "M", 5, 1),
    ("q/f/_x.csv", DAY, "F", "M", 6, 1),
    ("q/f/.y.csv", DAY, "G", "M", 7, 0),
    ("q/f/_a=b.csv", DAY, "H", "M", 8, 0),
    ("q/_dir/2025-07-02_export.csv", DAY, "I", "M", 9, 0),
]
ROW_AND_FAILURE_COUNTS = list(zip(FILES, [3, 1, 2, 1, 1, 1, 1], [1, 1, 1, 1, 0, 0, 0]))

EXPECTED = {
    "csv_positional_scan": ("*", EXPECTED_ROWS),
    "stream_file_ingest": ("*", [row[1:] for row in EXPECTED_ROWS[1:]]),
    "failure_rate_report": ("model drive_days failures", [("M", 8, 3), ("M\rX", 1, 1)]),
    "ingest_new_files": ("path table_rows failures", ROW_AND_FAILURE_COUNTS),
    "failure_count_crosscheck": (
        "path data_lines parsed_failures",
        ROW_AND_FAILURE_COUNTS,
    ),
    "dataset_profile": ("csv_files row_count failure_count", [(7, 11, 4)]),
    "study_reconciliation": (
        "model profile_days report_days agrees sql_list_no",
        [("", 2, 0, False, None), ("M", 7, 8, False, 2), ('"M"', 1, 0, False, None)]
        + [("M\rX", 1, 1, True, 1)],
    ),
    "misdated_rows": (
        "file_day other_day_rows undated_rows",
        [(None, 0, 1), *[(None, 0, 0)] * 5, (date(2025, 7, 2), 1, 0)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    lines = made_up.make_line_rows(FILES)
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("files"), snapshot_lines=lines
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_reads_all_lines_and_files(name, spark, folder):
    columns, rows = EXPECTED[name]
    assert_rows(get_queries()[name](spark, folder).select(columns.split()), rows)


def test_reads_globs_and_folders_and_rejects_missing_path(spark, tmp_path):
    root = made_up.write_text_files(tmp_path, FILES)
    df = read_day_files(spark, [f"{root}/q/f", f"{root}/q/_dir/*.csv"])
    assert_rows(
        df, [(f"file:{root}/{path}", *values) for path, *values in EXPECTED_ROWS]
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_day_files(spark, f"{root}/misspelt/*.csv")


def test_unreadable_file_is_not_marked_as_loaded(spark, tmp_path, monkeypatch):
    listing_df = create_small_dataframe(
        spark, [("q/f/gone.csv", 10)], "path string, size_bytes bigint"
    )
    monkeypatch.setattr(nightly, "list_files", lambda *_: listing_df)
    load = nightly.NightlyLoad(spark, f"{tmp_path}/output")
    with pytest.raises(PythonException, match="gone.csv"):
        load.run(str(tmp_path))
    assert_rows(load.loaded_files.read(), [])


def test_task_folder_uses_per_bucket_s3_settings():
    settings = {
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.bucket.fleet.endpoint.region": "eu-north-1",
    }
    fs, path = TaskFolder("s3a://fleet/raw/", settings).open()
    assert (fs.region, path) == ("eu-north-1", "fleet/raw")


def test_reads_filesystem_configured_only_in_session(spark, tmp_path):
    root = made_up.write_text_files(tmp_path, FILES)
    session = spark.newSession()
    mount_key = "fs.viewfs.mounttable.fleet.link./raw"
    session.conf.set(mount_key, f"file://{root}")
    df = read_day_files(session, "*/_dir/*.csv", "viewfs://fleet/raw")
    assert_rows(df, EXPECTED_ROWS[-1:])
    assert (
        TaskFolder.of(session, "viewfs://fleet/raw").settings[mount_key]
        == f"file://{root}"
    )
