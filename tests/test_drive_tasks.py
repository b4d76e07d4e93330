"""Check that drive history partition counts scale with fleet size without changing results."""

import pytest
from pyspark.sql.functions import count, row_number

from spindlewatch.operators import drives
from spindlewatch.plans.reliability.release import resolve_drive_days
from spindlewatch.sources.tables import REVISIONS
from tests import made_up


def fleet(spark, num_drives: int, num_skewed_rows: int = 0):
    """Build ten daily snapshots per drive, plus skewed rows that share one placeholder serial."""
    return spark.range(10 * num_drives + num_skewed_rows).selectExpr(
        f"IF(id < {10 * num_drives}, concat('S', id DIV 10), 'none') AS serial_number",
        "concat('2025-07-1', id % 10) AS date",
        "'M' AS model",
        "1L AS capacity_bytes",
        "0 AS failure",
        "TIMESTAMP_NTZ '2025-08-01' AS delivered_at",
    )


@pytest.mark.parametrize(("size", "copies"), [(500, 0), (2000, 0), (500, 3000)])
def test_partition_size_stays_bounded_as_fleet_grows(spark, monkeypatch, size, copies):
    monkeypatch.setattr(drives, "ROWS_PER_TASK", 500)
    drive_days_df = drives.aggregate_drive_days(
        fleet(spark, size, copies), count("*").alias("rows")
    )
    partitions = (
        drive_days_df.withColumn(
            "nth", row_number().over(drives.drive_history_window())
        )
        .rdd.glom()
        .collect()
    )
    rows = [row for partition in partitions for row in partition]
    assert max(map(len, partitions)) < 1000
    assert len(rows) == 10 * (size + bool(copies))
    assert sum(row.rows for row in rows) == 10 * size + copies
    assert all(row.nth == row.day.day - 9 for row in rows)


def test_release_resolves_drive_days_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(drives, "ROWS_PER_TASK", 500)
    revisions = made_up.table(
        REVISIONS, [made_up.make_revision(1, "2025-07-10", "new", "delete")]
    )
    resolved_df = resolve_drive_days(
        fleet(spark, 2000), spark.createDataFrame(revisions)
    )
    partitions = resolved_df.rdd.glom().collect()
    assert max(map(len, partitions)) < 1000
    assert (
        sorted(row.outcome for partition in partitions for row in partition)
        == ["deleted"] + ["kept"] * 20_000
    )
