"""Test that drive samples contain complete histories, have the right size and are deterministic."""

import math
from collections import Counter
from pathlib import Path

import pytest

from spindlewatch.plans.fleet.selection import sample_drives, sample_drive_histories
from spindlewatch.sources.tables import read_snapshots
from tests import made_up
from tests.by_hand import drives_by_model
from tests.comparison import assert_rows


def test_samples_full_histories_for_ten_percent_of_drives_per_model(
    on_every_folder, tmp_path
):
    def check(spark, folder):
        output = tmp_path / Path(folder).name
        summary = sample_drive_histories(spark, folder, str(output))
        sample_rows = (
            spark.read.parquet(f"{output}/sample")
            .select("serial_number", "weight")
            .collect()
        )
        row_counts = Counter(serial for serial, _ in sample_rows)
        weights = dict(sample_rows)
        expected = []
        for model, drives in drives_by_model(folder).items():
            sampled_serials = drives.keys() & row_counts.keys()
            weight = len(drives) / math.ceil(len(drives) / 10)
            assert len(sampled_serials) == math.ceil(len(drives) / 10)
            assert all(
                row_counts[serial] == len(drives[serial]) for serial in sampled_serials
            )
            assert all(weights[serial] == weight for serial in sampled_serials)
            estimate = sum(map(row_counts.get, sampled_serials)) * weight
            expected.append(
                (model, len(drives), len(sampled_serials), weight, estimate)
            )
        assert_rows(summary, expected)

    on_every_folder(check)


def test_sample_depends_on_seed_not_row_order(spark, folders):
    def sample_serials(snapshots, seed):
        return {
            row.serial_number for row in sample_drives(snapshots, seed=seed).collect()
        }

    snapshots = read_snapshots(spark, folders["sample"])
    assert (
        sample_serials(snapshots, 0)
        == sample_serials(snapshots.repartition(7), 0)
        != sample_serials(snapshots, 1)
    )


def test_weighted_sample_estimates_total_drive_days(spark, tmp_path):
    rows = [
        made_up.make_snapshot("2025-07-01", f"S{n}")
        for n in range(3000)
        for _ in range(1 + n % 9)
    ]
    folder = made_up.write_data_folder(tmp_path, drive_snapshots=rows)
    [summary] = sample_drive_histories(spark, folder).collect()
    assert summary.estimated_drive_days == pytest.approx(len(rows), rel=0.1)
