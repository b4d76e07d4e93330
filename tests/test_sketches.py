"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from spindlewatch.plans.smart.sketches import (
    approx_distinct_drives,
    approx_frequent_readings,
    approx_smart_quantiles,
)
from tests import made_up
from tests.by_hand import group_rows, readings, snapshot_rows


def check_distinct_drives(spark, folder):
    serials = defaultdict(list)
    drive_days = group_rows(snapshot_rows(folder), "model", "day", "serial_number")
    for (model, day, serial), rows in drive_days.items():
        for month in ("all", f"{day:%Y-%m}"):
            serials[model, month] += [serial] * len(rows)
    result = approx_distinct_drives(spark, folder).collect()
    assert sorted(row[:2] for row in result) == sorted(serials)
    for model, month, drive_days, estimate in result:
        exact = len(set(serials[model, month]))
        assert drive_days == len(serials[model, month])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def check_quantiles(spark, folder):
    expected = {
        (model, attribute, percentile): values
        for model, rows in group_rows(snapshot_rows(folder), "model").items()
        for attribute in (5, 9, 194, 241)
        if (values := sorted(readings(rows, attribute)))
        for percentile in (50, 90, 99)
    }
    result = approx_smart_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in result) == sorted(expected)
    for row in result:
        values, quantile = expected[row[:3]], row.percentile / 100
        low_rank = bisect_left(values, row.approx_value)
        high_rank = bisect_right(values, row.approx_value)
        assert row.readings == len(values)
        assert low_rank < high_rank
        assert low_rank <= (quantile + 0.01) * len(values) + 1
        assert high_rank >= (quantile - 0.01) * len(values) - 1


def check_frequent_readings(spark, folder):
    table = pq.read_table(f"{folder}/drive_snapshots.parquet")
    unmatched_rows = {
        row[:2]: row for row in approx_frequent_readings(spark, folder).collect()
    }
    for name in (name for name in table.column_names if name.endswith("_raw")):
        counts = Counter(table[name].drop_null().to_pylist())
        non_null_count = counts.total()
        for value, count in counts.items():
            if row := unmatched_rows.pop((int(name.split("_")[1]), value), None):
                assert row.readings == non_null_count
                assert count >= 0.01 * non_null_count
                assert abs(row.approx_rows - count) <= 0.005 * non_null_count
            else:
                assert count < 0.02 * non_null_count
    assert not unmatched_rows


def test_distinct_drives(on_every_folder):
    on_every_folder(check_distinct_drives)


def test_quantiles(on_every_folder):
    on_every_folder(check_quantiles)


def test_frequent_readings(on_every_folder):
    on_every_folder(check_frequent_readings)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    rows = [
        made_up.make_snapshot(
            "2025-07-01", f"S{n}", smart_9_raw=2**60 + n, smart_5_raw=n % 45 and n
        )
        for n in range(60_000)
    ]
    folder = made_up.write_data_folder(tmp_path, drive_snapshots=rows)
    for check in (check_distinct_drives, check_quantiles, check_frequent_readings):
        check(spark, folder)
