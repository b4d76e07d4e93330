"""Test the nearest-neighbor search for failed drives against brute-force pairwise distances."""

import math
from collections import defaultdict

import pytest

from spindlewatch.plans.modelling.lookalikes import (
    WEAR_ATTRIBUTES,
    find_nearest_failures,
)
from spindlewatch.sources.tables import read_snapshots
from tests import made_up
from tests.comparison import assert_rows, connect


def test_neighbor_distance_is_within_tolerance_at_each_rank(on_every_folder):
    features_sql = ", ".join(
        f"ln(1 + greatest(max(smart_{n}_raw), 0)::DOUBLE)" for n in WEAR_ATTRIBUTES
    )

    def check(spark, folder):
        with connect(folder) as connection:
            drives = connection.sql(
                f"SELECT serial_number, [{features_sql}], bool_or(failure = 1) FROM drive_snapshots "
                "WHERE serial_number <> '' GROUP BY 1"
            ).fetchall()
        failures = {serial: vector for serial, vector, failed in drives if failed}
        running = {serial: vector for serial, vector, failed in drives if not failed}
        neighbors = defaultdict(list)
        for row in sorted(
            find_nearest_failures(
                read_snapshots(spark, folder), cell_drives=8
            ).collect()
        ):
            neighbors[row.serial_number].append(row)
        assert neighbors.keys() == running.keys()
        for serial, rows in neighbors.items():
            exact_distances = {
                other: math.dist(running[serial], vector)
                for other, vector in failures.items()
            }
            assert [row.match_no for row in rows] == [1, 2, 3, 4, 5]
            assert len({row.failed_serial for row in rows}) == 5
            for row, best_distance in zip(rows, sorted(exact_distances.values())):
                assert row.distance == pytest.approx(exact_distances[row.failed_serial])
                assert row.distance <= 1.05 * best_distance + 1e-9

    on_every_folder(check)


def test_fewer_failures_than_requested_neighbors(spark, tmp_path):
    rows = [
        made_up.make_snapshot("2025-07-01", "running", smart_5_raw=-4),
        made_up.make_snapshot("2025-07-01", "twin", failure=1),
        made_up.make_snapshot("2025-07-01", "worn", failure=1, smart_5_raw=9),
    ]
    snapshots = read_snapshots(
        spark, made_up.write_data_folder(tmp_path, drive_snapshots=rows)
    )
    expected = [("running", 1, "twin", 0.0), ("running", 2, "worn", math.log(10))]
    assert_rows(find_nearest_failures(snapshots), expected)
