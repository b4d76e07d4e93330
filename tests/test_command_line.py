"""End-to-end tests for each CLI command. All drives and malformed lines are synthetic."""

import pytest

from spindlewatch.catalog import get_queries
from spindlewatch.cli import main
from spindlewatch.sinks.tables import open_table
from tests import made_up
from tests.comparison import assert_rows, read_report_rows

HEADER = f"{made_up.HEADER},smart_9_raw"
DAY_FILES = {
    "q3/feed/2025-07-01.csv": [
        HEADER,
        "2025-07-01,A1,ST one,100,1,5",
        "2025-07-01,A2,ST one,-1,0,6",
        "2025-07-01,B1,st rare,300,0,7",
        "2025-07-01,C1,WDC two,400,x,8",
        "2025-07-01,D1,,500,1,9",
        "2025-07-01,E1,Plain,600,0",
    ],
    "q1/feed/2026-01-01.csv": [
        HEADER,
        "2026-01-01,A2,ST one,200,0,30",
        "2026-01-01,C1,WDC two,400,0,32",
        "2026-01-01,E1,Plain,600,0,34",
    ],
}


@pytest.fixture
def data(tmp_path):
    made_up.write_text_files(tmp_path / "data", DAY_FILES)
    return tmp_path / "data"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def command(spark, output):
    return lambda *args: main([*map(str, args), "--output", str(output)])


def values(folder, *columns):
    return [
        tuple(row[column] for column in columns) for row in read_report_rows(folder)
    ]


def test_report_writes_single_ranked_file_and_overwrites_on_rerun(
    command, data, output, capsys
):
    globs = [data / "q3/*/*.csv", data / "q1/*/*.csv"]
    command("report", "--input", *globs, "--min-drive-days", 2, "--sql")
    saved = [
        ",".join(row.values())
        for row in read_report_rows(output / "failure_rate_by_model")
    ]
    assert saved == [
        "Seagate,ST one,3,1,150.0,12166.6667,1,4,1,9125.0,0.75,3041.6667",
        "Other,Plain,2,0,600.0,0.0,2,2,0,0.0,1.0,0.0",
        "WDC,WDC two,2,0,400.0,0.0,2,2,0,0.0,1.0,0.0",
    ]
    stdout = capsys.readouterr().out
    assert "Drive-days kept: 8" in stdout
    assert stdout.count("12166.6667") == 2

    command("report", "--input", data / "*/*/*.csv")
    assert read_report_rows(output / "failure_rate_by_model") == []


def test_profile_writes_all_reports_and_overwrites_on_rerun(command, data, output):
    command("profile", "--data", data, "--min-drive-days", 2)
    metrics = ("csv_files", "row_count", "unique_models", "failure_count")
    assert values(output / "figures", *metrics) == [("2", "9", "5", "2")]
    assert values(output / "folder_sizes", "folder") == [
        *zip(["q1", "q1/feed", "q3", "q3/feed"])
    ]
    assert values(output / "header", "header") == [(HEADER,)]
    assert values(output / "columns", "column_no", "column_name")[-1] == (
        "6",
        "smart_9_raw",
    )
    assert values(output / "first_rows", "serial_number") == [
        *zip(["A1", "A2", "B1", "C1", "D1"])
    ]
    assert values(output / "last_rows", "serial_number") == [*zip(["A2", "C1", "E1"])]
    assert values(output / "top_models", "model")[:3] == [
        *zip(["ST one", "WDC two", "Plain"])
    ]
    assert values(output / "top_capacities", "capacity_bytes")[:2] == [
        ("600",),
        ("400",),
    ]
    by_model = values(output / "failure_rate_by_model", "model", "drive_days")
    assert by_model == [("ST one", "3"), ("Plain", "2"), ("WDC two", "2")]
    by_quarter = values(output / "failure_rate_by_quarter", "quarter", "drive_days")
    assert by_quarter == [("2025_Q3", "6"), ("2026_Q1", "3")]

    new_lines = [f"2026-01-02,F{i},Plain,600,0,1" for i in range(8)]
    made_up.write_text_files(data, {"q1/feed/2026-01-02.csv": [HEADER, *new_lines]})
    command("profile", "--data", data)
    assert values(output / "figures", *metrics) == [("3", "17", "5", "2")]
    assert values(output / "last_rows", "serial_number") == [
        *zip(["F3", "F4", "F5", "F6", "F7"])
    ]
    assert read_report_rows(output / "failure_rate_by_model") == []


def test_header_check_fails_when_leading_columns_are_swapped(command, data, output):
    assert command("check-headers", "--data", data) == 0
    made_up.write_text_files(
        data, {"q1/export.csv": ["date,model,serial_number,capacity_bytes,failure"]}
    )
    assert command("check-headers", "--data", data) == 1
    assert values(output / "unsafe_files", "path") == [("q1/export.csv",)]


def test_convert_partitions_by_quarter_and_is_idempotent(command, data, output, spark):
    for _ in range(2):
        command("convert", "--data", data)
    loaded_df = spark.read.parquet(f"{output}/lines/outcome=loaded")
    assert_rows(
        loaded_df.groupBy("quarter").sum("smart_9_raw"),
        [("2025_Q3", 18), ("2026_Q1", 96)],
    )
    assert (output / "lines/outcome=loaded/quarter=2026_Q1").is_dir()
    path, lines = next(iter(DAY_FILES.items()))
    reasons = {5: "bad_failure", 6: "no_model", 7: "field_count"}
    expected = [
        (path, line_no, lines[line_no - 1], reason)
        for line_no, reason in reasons.items()
    ]
    quarantine_df = spark.read.parquet(f"{output}/lines/outcome=quarantined")
    assert_rows(quarantine_df.select("path", "line_no", "line", "reason"), expected)


@pytest.mark.parametrize(
    ("name", "table", "kept"),
    # The streaming load quarantines the line with no model.
    [("load-new", "drive_days", 6), ("watch", "records", 5)],
)
def test_incremental_load_adds_only_late_file(
    name, table, kept, command, data, output, spark
):
    command(name, "--data", data)
    made_up.write_text_files(
        data, {"q3/feed/2025-06-30.csv": [HEADER, "2025-06-30,A1,ST one,100,0,1"]}
    )
    command(name, "--data", data)
    daily_counts_df = (
        open_table(spark, f"{output}/{table}").read().groupBy("date").count()
    )
    assert_rows(
        daily_counts_df, [("2025-06-30", 1), ("2025-07-01", kept), ("2026-01-01", 3)]
    )


def test_csv_files_are_loaded_with_inferred_types(command, data, output, spark):
    command("infer", "--input", data / "*/*/*.csv")
    typed_df = spark.read.parquet(f"{output}/typed").select(
        "date", "failure", "smart_9_raw"
    )
    assert ([dtype for _, dtype in typed_df.dtypes], typed_df.count()) == (
        ["date", "string", "int"],
        9,
    )


def test_reconcile_output_matches_report_command(command, data, output):
    for name in ("reconcile", "report"):
        command(name, "--input", data / "*/*/*.csv", "--min-drive-days", 2)
    saved = read_report_rows(output / "report/failure_rate_by_model")
    assert saved == read_report_rows(output / "failure_rate_by_model")
    for folder in ("profile/failure_rate_by_model", "sql/worst_models"):
        assert values(output / folder, "model") == [
            *zip(["ST one", "Plain", "WDC two"])
        ]
    assert read_report_rows(output / "sql/agreement") == [{"sql_equals_report": "true"}]


def test_zip_files_are_read_in_place(command, tmp_path, output):
    archive = made_up.make_zip_archive(
        {path: "\n".join(lines) for path, lines in DAY_FILES.items()}
    )
    (tmp_path / "zips").mkdir()
    (tmp_path / "zips/whole.zip").write_bytes(archive)
    (tmp_path / "zips/cut.zip").write_bytes(archive[:-30])
    (tmp_path / "zips/empty.zip").write_bytes(b"")
    command("unzip", "count", "--data", tmp_path / "zips")
    counts = dict(values(output / "model_counts", "model", "drive_days"))
    assert counts == {
        "ST one": "3",
        "Plain": "2",
        "WDC two": "2",
        "": "1",
        "st rare": "1",
    }
    assert values(output / "unreadable_archives", "file_name") == [
        ("cut.zip",),
        ("empty.zip",),
    ]


def test_run_executes_query_by_name(command, folders, output, spark):
    command("run", "afr_by_quarter", "--data", folders["odd"])
    assert len(read_report_rows(output / "failure_rate_by_quarter")) == 3
    command("run", "top_models", "--data", folders["odd"])
    assert spark.read.parquet(f"{output}/result").count() == 20


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_queries().keys()
