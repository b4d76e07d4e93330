"""Test the physical plan properties that determine query cost at scale."""

import re

import pytest

from spindlewatch.catalog import get_queries

# Per query: the columns its single scan may read (out of 200) and the expected shuffle count.
PLAN_BUDGETS = {
    "top_models": ({"model"}, 1),
    "failure_rate_sql_top20": ({"model", "failure"}, 2),
    "clean_snapshots": ({"date", "model", "capacity_bytes", "failure"}, 0),
    "afr_manufacturer_rollup": ({"date", "model", "failure"}, 2),
    "afr_rolling_30d": ({"date", "model", "failure"}, 2),
    "afr_change_points": ({"date", "model", "failure"}, 2),
    "capacity_backfill": ({"date", "serial_number", "capacity_bytes"}, 1),
    "fleet_turnover": ({"date", "serial_number", "model", "failure"}, 3),
    "write_load_by_model": ({"date", "serial_number", "model", "smart_241_raw"}, 3),
}


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plan_has_single_pruned_scan_and_expected_shuffles(
    name, spark, folders, capsys
):
    expected_columns, expected_shuffles = PLAN_BUDGETS[name]
    get_queries()[name](spark, folders["sample"]).explain("formatted")
    plan = capsys.readouterr().out
    [read_schema] = re.findall("ReadSchema: struct<(.*)>", plan)
    assert {field.split(":")[0] for field in read_schema.split(",")} == expected_columns
    assert len(re.findall(r"\) Exchange", plan)) == expected_shuffles
    assert len(re.findall(r"try_cast\(date", plan)) <= 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)
