"""Streaming results are independent of arrival order, batching, restarts and batch replays."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spindlewatch.catalog import get_queries, load_reference_sql
from spindlewatch.sinks.tables import open_table
from spindlewatch.sources.tables import REVISIONS, SNAPSHOTS, read_snapshots
from spindlewatch.streaming.alerts import stream_smart_alerts
from spindlewatch.streaming.drives import stream_silent_drives
from spindlewatch.streaming.ingest import start_file_ingest
from spindlewatch.streaming.rates import stream_weekly_afr
from spindlewatch.streaming.runner import StreamTarget
from tests import made_up
from tests.by_hand import real_day
from tests.comparison import assert_matches_sql, assert_rows

TABLE_STREAMS = {
    name: query_fn
    for name, query_fn in get_queries().items()
    if name.startswith("stream_") and name != "stream_file_ingest"
}


def copy_to_landing(source_dir: str, landing_dir: Path, *part_numbers: int) -> str:
    """Copy the given part files of each streaming source table to the landing directory."""
    for table in (SNAPSHOTS, REVISIONS):
        (landing_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        for part_file in Path(source_dir, f"{table}.parquet").iterdir():
            if int(part_file.stem) in part_numbers:
                shutil.copy(part_file, landing_dir / f"{table}.parquet")
    return str(landing_dir)


def crash_before_commit(run_job) -> None:
    """Run a job and inject a failure after a batch is written but before Spark commits it."""
    original_each_batch = StreamTarget.each_batch

    def failing_each_batch(target, df, name, process_batch, *mode_args):
        def process_and_fail(*batch_args):
            process_batch(*batch_args)
            raise InterruptedError("stopped by the test")

        return original_each_batch(target, df, name, process_and_fail, *mode_args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamTarget, "each_batch", failing_each_batch)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_job()


@pytest.mark.parametrize("name", TABLE_STREAMS)
def test_matches_reference_sql_after_out_of_order_batches_and_crash(
    name, spark, folders, tmp_path
):
    query_fn = TABLE_STREAMS[name]
    source_dir = folders["odd"]
    output_dir = f"{tmp_path}/output"
    landing_dir = copy_to_landing(source_dir, tmp_path / "landing", 2)
    query_fn(spark, landing_dir, output_dir)
    copy_to_landing(source_dir, tmp_path / "landing", 0, 1)
    crash_before_commit(lambda: query_fn(spark, landing_dir, output_dir))
    assert_matches_sql(
        query_fn(spark, landing_dir, output_dir),
        load_reference_sql(query_fn),
        source_dir,
    )


def test_file_ingest_is_idempotent_across_resent_files_and_crashes(spark, tmp_path):
    def run_ingest():
        target = StreamTarget(f"{tmp_path}/output")
        return start_file_ingest(spark, f"{tmp_path}/landing", target).finish()

    lines = [made_up.HEADER, "2025-07-01,A,M,,0", "7/4/25,A,M,5,0", "2025-07-01,,M,5,0"]
    made_up.write_text_files(tmp_path / "landing", {"a.csv": lines})
    run_ingest()
    made_up.write_text_files(
        tmp_path / "landing", {"resent/a.csv": [*lines, "2025-07-01,A,M,,1"]}
    )
    crash_before_commit(run_ingest)
    expected = [("2025-07-01", None, 0), ("2025-07-01", None, 1), ("7/4/25", 5, 0)]
    assert_rows(run_ingest().select("date", "capacity_bytes", "failure"), expected)

    made_up.write_text_files(
        tmp_path / "landing", {"_late/a.csv": [*lines, "2025-07-02,A,M,5,0"]}
    )
    crash_before_commit(run_ingest)
    assert run_ingest().count() == run_ingest().count() == 4
    dropped_df = open_table(spark, f"{tmp_path}/output/dropped_lines").read()
    assert_rows(
        dropped_df.select("path"), [("a.csv",), ("resent/a.csv",), ("_late/a.csv",)]
    )


def test_batch_rewrites_only_buckets_with_reporting_or_newly_silent_drives(
    spark, tmp_path
):
    # Every third row is in the file that arrives first.
    reports = [("01", "quiet"), ("05", "busy"), ("05", "busy"), ("03", "recent")]
    rows = [made_up.make_snapshot(f"2025-08-{day}", serial) for day, serial in reports]
    source_dir = made_up.write_data_folder(tmp_path / "all", drive_snapshots=rows)
    for part_numbers, expected in (([0], []), ([1, 2], [("quiet",)])):
        silent_df = stream_silent_drives(
            spark,
            copy_to_landing(source_dir, tmp_path / "in", *part_numbers),
            str(tmp_path),
        )
        assert_rows(silent_df.select("serial_number"), expected)
    for table_name in ("delivery_spells", "silences"):
        assert len(open_table(spark, f"{tmp_path}/{table_name}").changed_since(1)) == 1


def test_late_reading_retracts_one_alert_and_updates_another(spark, tmp_path):
    def make_reading(day, sectors):
        return made_up.make_snapshot(f"2025-08-{day:02}", "A", smart_5_raw=sectors)

    # Every third row is in the file that arrives first.
    readings = [(1, 0), (3, 6), (7, 15), (5, 12), (3, 6), (7, 15), (9, 30)]
    source_dir = made_up.write_data_folder(
        tmp_path / "all",
        drive_snapshots=[make_reading(*reading) for reading in readings],
    )
    alerts_df = stream_smart_alerts(
        spark, copy_to_landing(source_dir, tmp_path / "in", 0), f"{tmp_path}/out"
    )
    assert_rows(alerts_df.select("reading", "increase"), [(12, 12), (30, 18)])
    alerts_df = stream_smart_alerts(
        spark, copy_to_landing(source_dir, tmp_path / "in", 1, 2), f"{tmp_path}/out"
    )
    assert_rows(alerts_df.select("reading", "increase"), [(30, 15)])


def test_rows_past_lateness_threshold_are_stored_unchanged(spark, folders, tmp_path):
    stream_weekly_afr(spark, folders["odd"], str(tmp_path))
    late_rows = [
        row
        for row in read_snapshots(spark, folders["odd"]).collect()
        if (event_date := real_day(row.date))
        and (row.delivered_at.date() - event_date).days > 7
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/late_rows"), late_rows)
