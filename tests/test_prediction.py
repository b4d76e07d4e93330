"""Test failure predictions for drive-day coverage, labels, data leakage and held-out accuracy."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from spindlewatch.plans.modelling.prediction import (
    failure_prediction,
    remaining_life_estimate,
    run_failure_prediction,
    run_life_estimate,
)
from spindlewatch.sources.tables import read_snapshots
from tests.by_hand import group_rows, readings, snapshot_rows
from tests.comparison import assert_rows, connect, read_report_rows

WARNINGS_PER_DAY_SQL = """
SELECT serial_number, date, count(DISTINCT name) FILTER (reading > 0) AS warnings
FROM (SELECT serial_number, date, COLUMNS('^smart_(5|187|188|197|198)_raw$') FROM drive_snapshots)
UNPIVOT INCLUDE NULLS (reading FOR name IN (COLUMNS('^smart_')))
GROUP BY ALL
"""


def scored_days(folder):
    """Yield each pre-failure drive-day from 2026 on with its rows, days to failure and follow-up days."""
    for serial, rows in group_rows(snapshot_rows(folder), "serial_number").items():
        rows_by_day = group_rows(rows, "day")
        failure_date = min(
            group_rows([row for row in rows if row["failure"] == 1], "day"),
            default=None,
        )
        for day, day_rows in rows_by_day.items():
            days_to_failure = failure_date and (failure_date - day).days
            if day >= date(2026, 1, 1) and (
                failure_date is None or days_to_failure > 0
            ):
                yield serial, day, day_rows, days_to_failure, (
                    max(rows_by_day) - day
                ).days


def area_under_roc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_every_held_out_drive_day_has_risk_score(on_every_folder):
    def check(spark, folder):
        result = failure_prediction(spark, folder).collect()
        expected = [
            (serial, day, days_to_failure is not None and days_to_failure <= 30)
            for serial, day, _, days_to_failure, _ in scored_days(folder)
        ]
        assert_rows([row[:3] for row in result], expected)
        assert all(0 <= row.risk <= 1 for row in result)

    on_every_folder(check)


def test_every_held_out_day_with_bad_sectors_has_life_estimate(on_every_folder):
    def compute_label(days_to_failure, follow_up_days):
        if days_to_failure:
            return min(days_to_failure, 30)
        return 30 if follow_up_days >= 30 else None

    def check(spark, folder):
        result = remaining_life_estimate(spark, folder).collect()
        expected = [
            (serial, day, compute_label(days_to_failure, follow_up_days))
            for serial, day, rows, days_to_failure, follow_up_days in scored_days(
                folder
            )
            if any(value > 0 for value in readings(rows, 5) + readings(rows, 197))
        ]
        assert_rows([row[:3] for row in result], expected)
        assert all(1 <= row.predicted_days <= 30 for row in result)

    on_every_folder(check)


@pytest.mark.parametrize("job", [run_failure_prediction, run_life_estimate])
def test_scores_do_not_leak_future_data(job, spark, folders, tmp_path):
    def get_january_scores(snapshots):
        scores_df = job(snapshots, str(tmp_path)).rows.where(col("day") < "2026-02-01")
        return [(serial, day, score) for serial, day, _, score in scores_df.collect()]

    snapshots = read_snapshots(spark, folders["sample"])
    full_data_scores = get_january_scores(snapshots)
    assert full_data_scores
    assert_rows(
        get_january_scores(snapshots.where("date < '2026-02'")),
        full_data_scores,
        tolerance=1e-6,
    )


def test_held_out_risk_auc_beats_warning_count_baseline(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    scores = failure_prediction(spark, folder, str(tmp_path))
    scores = scores.withColumn("date", col("day").cast("string")).toArrow().to_pandas()
    with connect(folder) as connection:
        scores = scores.merge(connection.sql(WARNINGS_PER_DAY_SQL).df())
    aucs = {
        "risk": area_under_roc(scores["risk"], scores["fails_in_30d"]),
        "baseline": area_under_roc(scores["warnings"], scores["fails_in_30d"]),
    }
    assert aucs["risk"] > aucs["baseline"] > 0.5
    reported = read_report_rows(tmp_path / "risk_quality")
    assert {
        row["scorer"]: float(row["area_under_roc"]) for row in reported
    } == pytest.approx(aucs)


def test_life_estimate_beats_mean_baseline_on_held_out_days(spark, data_root, tmp_path):
    result = remaining_life_estimate(spark, f"{data_root}/sf0.1", str(tmp_path))
    labelled = result.dropna().toArrow().to_pandas()
    mse = ((labelled["predicted_days"] - labelled["actual_days"]) ** 2).mean()
    assert labelled["predicted_days"].corr(labelled["actual_days"]) > 0.3
    assert mse < labelled["actual_days"].var(ddof=0)
    [reported] = read_report_rows(tmp_path / "life_quality")
    assert float(reported["mean_squared_error"]) == pytest.approx(mse)
