"""Test the output, crash recovery and idempotency of jobs that maintain stored tables."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from spindlewatch.catalog import load_reference_sql
from spindlewatch.operators import key_filter
from spindlewatch.plans.fleet.lifetimes import drive_lifetimes, update_drive_table
from spindlewatch.plans.ingest.compaction import compact, store_deliveries
from spindlewatch.plans.ingest.dedupe import run_dedupe
from spindlewatch.plans.ingest.nightly import NightlyLoad
from spindlewatch.plans.ingest.revisions import (
    apply_revisions,
    merge_revisions,
    store_base_rows,
)
from spindlewatch.plans.reliability.release import current_release, run_release
from spindlewatch.sinks.tables import StoredTable, open_table
from spindlewatch.sources.tables import REVISIONS, SNAPSHOTS, read_snapshots, read_table
from tests import made_up
from tests.by_hand import real_day
from tests.comparison import assert_matches_sql, assert_rows, read_report_rows
from tests.made_up import make_revision, make_snapshot


def create_table_df(spark, table: str, *rows: dict):
    return spark.createDataFrame(made_up.table(table, rows))


def data_files(folder) -> set:
    return {(path, path.stat().st_mtime_ns) for path in folder.rglob("*.parquet")}


def test_nightly_load_crash_before_checkpoint_creates_no_duplicates(
    spark, tmp_path, crash_once
):
    def write_landing_file(name, *lines):
        return made_up.write_text_files(
            tmp_path / "landing", {f"q/f/{name}": [made_up.HEADER, *lines]}
        )

    load = NightlyLoad(spark, f"{tmp_path}/output")
    load.run(write_landing_file("a.csv", "2025-07-01,A,M,1,0"))
    crash_once(
        StoredTable, "publish", lambda table, *_: table.path.endswith("loaded_files")
    )
    with pytest.raises(InterruptedError):
        load.run(
            write_landing_file("b.csv", "2025-07-02,A,M,1,1", "2025-07-02,A,M,1,1")
        )
    assert load.run(write_landing_file("c.csv")) == 2
    expected = [("q/f/a.csv", 1, 1, 0), ("q/f/b.csv", 2, 2, 2), ("q/f/c.csv", 2, 0, 0)]
    assert_rows(load.rows_per_file(), expected)
    assert load.drive_days.read().count() == 3


def test_merge_is_atomic_and_idempotent(spark, folders, tmp_path, crash_once):
    folder, output = folders["odd"], str(tmp_path)
    revisions = read_table(spark, folder, REVISIONS)
    store_base_rows(read_snapshots(spark, folder), output)
    table = open_table(spark, f"{output}/drive_days")
    base_rows = table.read().collect()
    crash_once(StoredTable, "publish", lambda stored, *_: stored.path == table.path)
    with pytest.raises(InterruptedError):
        apply_revisions(revisions.filter("op = 'delete'"), output)
    assert_rows(table.read(), base_rows)
    for _ in range(2):
        assert_matches_sql(
            apply_revisions(revisions, output),
            load_reference_sql(merge_revisions),
            folder,
        )
    invalid_rows = {
        row
        for row in revisions.collect()
        if not (row.op in ("upsert", "delete") and row.serial_number and row.date)
    }
    assert_rows(open_table(spark, f"{output}/rejected_revisions").read(), invalid_rows)


def test_single_revision_rewrites_one_partition_with_snapshot_isolation(
    spark, tmp_path
):
    rows = [
        make_snapshot(f"2025-07-0{day}", serial) for day in (1, 2, 3) for serial in "AB"
    ]
    store_base_rows(create_table_df(spark, SNAPSHOTS, *rows), str(tmp_path))
    table = open_table(spark, f"{tmp_path}/drive_days")
    files_before = data_files(tmp_path)
    pre_merge_df = table.read()
    revision_df = create_table_df(
        spark, REVISIONS, make_revision(1, "2025-07-02", "A", failure=1)
    )
    assert_rows(
        apply_revisions(revision_df, str(tmp_path)).selectExpr("sum(failure)"), [(1,)]
    )

    new_files = [path for path, _ in data_files(tmp_path) - files_before]
    assert files_before < data_files(tmp_path)
    assert {path.parent.name for path in new_files} == {"part=2025-07-02"}
    assert spark.read.parquet(*map(str, new_files)).count() == 2
    assert_rows(pre_merge_df.selectExpr("count(*)", "sum(failure)"), [(6, 0)])
    assert [folder.rpartition("/")[2] for folder in table.superseded()] == [
        "part=2025-07-02"
    ]


def test_most_rows_bypass_shuffle_when_key_filter_is_at_capacity(
    spark_at_scale, monkeypatch, capsys
):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 125)
    df = spark_at_scale.range(100_000).withColumn("payload", col("id") * 2)
    candidate_df, unmatched_df = key_filter.split_by_keys(
        df, spark_at_scale.range(1000)
    )
    assert candidate_df.filter("id < 1000").count() == 1000
    assert 95_000 < unmatched_df.count() == 100_000 - candidate_df.count()
    unmatched_df.explain("formatted")
    assert not re.search(
        r"\) Sort|\) Exchange\nInput .*payload", capsys.readouterr().out
    )


def test_drive_table_is_independent_of_batch_order(spark, folders, tmp_path):
    snapshots = read_snapshots(spark, folders["odd"])
    for batch_id in (2, 0, 2, 1):
        batch_df = snapshots.filter(
            pmod(F.hash("serial_number", "date"), lit(3)) == batch_id
        )
        drives = update_drive_table(
            batch_df, f"batch {batch_id}", str(tmp_path), buckets=4
        )
    assert_matches_sql(drives, load_reference_sql(drive_lifetimes), folders["odd"])


def test_applies_equal_or_earlier_timestamps_and_skips_replayed_batches(
    spark, tmp_path
):
    def ingest_batch(serial, day, hour, failure):
        row = make_snapshot(
            day, serial, failure=failure, delivered_at=datetime(2025, 7, 9, hour)
        )
        drives = update_drive_table(
            create_table_df(spark, SNAPSHOTS, row), serial, str(tmp_path)
        )
        return dict(drives.select("serial_number", "status").collect())

    ingest_batch("A", "2025-07-01", 3, 0)
    assert ingest_batch("B", "2025-07-01", 3, 1) == {"A": "active", "B": "failed"}
    assert len(open_table(spark, f"{tmp_path}/drives").changed_since(1)) == 1
    assert ingest_batch("C", "2025-07-02", 2, 1) == {
        "A": "removed",
        "B": "failed",
        "C": "failed",
    }
    files_before = data_files(tmp_path)
    ingest_batch("B", "2025-07-01", 3, 1)
    assert data_files(tmp_path) == files_before


@pytest.mark.parametrize(("keys_per_filter", "ranges"), [(10**6, 1), (150, 2)])
def test_dedupe_keeps_rows_intact_and_reconciles_row_counts(
    keys_per_filter, ranges, spark, folders, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_filter, "KEYS_PER_FILTER", keys_per_filter)
    snapshots = read_snapshots(spark, folders["odd"])
    deduped_rows = run_dedupe(snapshots, str(tmp_path)).collect()
    input_rows = snapshots.collect()
    invalid_rows = [
        row for row in input_rows if not (row.serial_number and real_day(row.date))
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/unusable"), invalid_rows)
    assert {row[: len(snapshots.columns)] for row in deduped_rows} <= set(input_rows)
    assert sum(row.versions for row in deduped_rows) + len(invalid_rows) == len(
        input_rows
    )
    assert len({(row.serial_number, row.day) for row in deduped_rows}) == len(
        deduped_rows
    )
    assert len(list(tmp_path.glob("snapshots/from_date=*"))) == ranges


def test_compaction_validates_rows_and_skips_compacted_partitions(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    original_stage = StoredTable.stage
    initial_df = create_table_df(
        spark, SNAPSHOTS, *(make_snapshot(date(2025, m, 2), "A") for m in (7, 7, 8))
    )
    late_df = create_table_df(
        spark,
        SNAPSHOTS,
        make_snapshot("2025-07-03", "A", delivered_at=datetime(2026, 1, 1)),
    )
    store_deliveries(initial_df, path)
    compact(spark, path)
    store_deliveries(late_df, path)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differ"):
        patch.setattr(
            StoredTable,
            "stage",
            lambda table, rows, **_: original_stage(table, rows.distinct()),
        )
        compact(spark, path)
    assert_rows(compact(spark, path), initial_df.union(late_df).collect())
    assert len(compact(spark, path).inputFiles()) == 2
    table = open_table(spark, path)
    assert (table.manifest().version, table.changed_since(2)) == (4, {"2025-07"})


def test_release_reconciles_row_counts_and_publishes_atomically(
    spark, tmp_path, crash_once
):
    rows = [
        make_snapshot(f"2025-07-0{day}", "A", failure=int(day == 3))
        for day in (1, 1, 2, 3, 4)
    ]
    invalid_key_rows = [rows[0] | {"date": "7/1/25"}, rows[0] | {"serial_number": ""}]
    snapshots = create_table_df(spark, SNAPSHOTS, *rows, *invalid_key_rows)
    revision_rows = [
        make_revision(1, "2025-07-02", "A", "delete"),
        make_revision(2, "2025-07-01", "A", "DELETE"),
    ]
    revisions = create_table_df(spark, REVISIONS, *revision_rows)
    run_release(snapshots, revisions, str(tmp_path))
    crash_once(StoredTable, "publish")
    with pytest.raises(InterruptedError):
        run_release(snapshots.limit(0), revisions, str(tmp_path))

    release = current_release(spark, str(tmp_path))
    assert_rows(release.drive_days.select(F.day("day")), [(1,), (3,)])
    assert [
        row["drive_days"] for row in read_report_rows(Path(release.reports, "rates"))
    ] == ["2"]
    outcomes = dict(
        row.values() for row in read_report_rows(Path(release.reports, "input_rows"))
    )
    exclusion_reasons = (
        "after_failure",
        "bad_date",
        "deleted",
        "no_serial",
        "unknown_op",
    )
    assert outcomes == {
        "kept": "2",
        "superseded": "2",
        **dict.fromkeys(exclusion_reasons, "1"),
    }
