"""Test Weibull fits, hazard regression, anomaly scores, PCA and clustering against brute force."""

import math

import numpy as np
import pytest

from spindlewatch.plans.modelling.geometry import (
    smart_anomaly_scores,
    smart_principal_components,
)
from spindlewatch.plans.modelling.hazard import hazard_regression
from spindlewatch.plans.modelling.health_clusters import drive_health_clusters
from spindlewatch.plans.modelling.survival import weibull_life_fit
from tests import made_up
from tests.by_hand import (
    drives_by_model,
    failures,
    group_rows,
    log_feature_vector,
    ternary_search_argmax,
    readings,
    snapshot_rows,
)
from tests.comparison import assert_rows, read_report_rows


def fit_weibull_by_search(
    lifetimes: list[tuple[float, float, bool]],
) -> tuple[float, float]:
    entry_ages, exit_ages, failed = map(np.array, zip(*lifetimes, strict=True))

    def mle_scale(k):
        return ((exit_ages**k - entry_ages**k).sum() / failed.sum()) ** (1 / k)

    def log_likelihood(k):
        s = mle_scale(k)
        log_hazards = math.log(k / s) + (k - 1) * np.log(exit_ages[failed] / s)
        return log_hazards.sum() - ((exit_ages / s) ** k - (entry_ages / s) ** k).sum()

    shape = ternary_search_argmax(log_likelihood, 0.2, 10)
    return shape, mle_scale(shape)


def test_weibull_fit_maximizes_likelihood(on_every_folder):
    def check(spark, folder):
        expected = []
        for model, drives in drives_by_model(folder).items():
            lifetimes = [
                (min(hours) / 24, max(hours) / 24 + 1, failures(rows) > 0)
                for rows in drives.values()
                if (hours := [value for value in readings(rows, 9) if value >= 0])
            ]
            failure_count = sum(failed for *_, failed in lifetimes)
            if lifetimes:
                fit = (
                    fit_weibull_by_search(lifetimes)
                    if failure_count >= 3
                    else (None, None)
                )
                expected.append((model, len(lifetimes), failure_count, *fit))
        assert_rows(weibull_life_fit(spark, folder), expected, tolerance=1e-5)

    on_every_folder(check)


def test_hazard_regression_converges_to_zero_gradient(on_every_folder):
    def build_features(row):
        return {
            "intercept": 1,
            "age_years": row["smart_9_raw"] / 8760,
            "heat": (row["smart_194_raw"] - 30) / 10,
            **{
                f"smart_{n}": (row[f"smart_{n}_raw"] or 0) > 0
                for n in (5, 187, 197, 198)
            },
        }

    def is_valid(row):
        has_valid_age = row["smart_9_raw"] is not None and row["smart_9_raw"] >= 0
        return (
            has_valid_age
            and row["failure"] in (0, 1)
            and 1 <= (row["smart_194_raw"] or 0) <= 99
        )

    def check(spark, folder):
        valid_rows = list(filter(is_valid, snapshot_rows(folder)))
        result = hazard_regression(spark, folder).collect()
        assert [row.training_rows for row in result] == [len(valid_rows)] * 7
        weights = np.log([row.odds_ratio for row in result])
        features = np.array(
            [[x[row.term] for row in result] for x in map(build_features, valid_rows)]
        )
        features = features.reshape(-1, len(result))
        residuals = 1 / (1 + np.exp(-features @ weights)) - [
            row["failure"] for row in valid_rows
        ]
        assert residuals @ features + weights == pytest.approx(0, abs=1e-6)

    on_every_folder(check)


def test_anomaly_scores_are_mahalanobis_distances(on_every_folder):
    attributes = (5, 187, 188, 197, 198, 199)

    def check(spark, folder):
        expected = []
        for model, drives in drives_by_model(folder).items():
            points = np.array(
                [log_feature_vector(rows, attributes) for rows in drives.values()]
            )
            offsets = points - points.mean(axis=0)
            covariance = offsets.T @ offsets / len(points) + 0.01 * np.eye(6)
            expected += [
                (
                    serial,
                    model,
                    len(drives),
                    1 + offset @ np.linalg.solve(covariance, offset),
                )
                for serial, offset in zip(drives, offsets, strict=True)
            ]
        assert_rows(smart_anomaly_scores(spark, folder), expected, tolerance=1e-7)

    on_every_folder(check)


def test_principal_components_match_svd(on_every_folder):
    attributes = (5, 9, 12, 187, 188, 197, 198, 199)

    def check(spark, folder):
        expected = []
        if drives := group_rows(snapshot_rows(folder), "serial_number"):
            points = np.array(
                [log_feature_vector(rows, attributes) for rows in drives.values()]
            )
            _, singular_values, components = np.linalg.svd(points - points.mean(axis=0))
            for component_no, (sigma, component) in enumerate(
                zip(singular_values[:3], components), 1
            ):
                loadings = (
                    component
                    * np.sign(max(component, key=abs))
                    * (abs(component) >= 1e-6)
                )
                variance_ratio = sigma**2 / (singular_values**2).sum()
                expected += [
                    (component_no, *entry, variance_ratio)
                    for entry in zip(attributes, loadings)
                ]
        assert_rows(smart_principal_components(spark, folder), expected, tolerance=1e-7)

    on_every_folder(check)


def test_clusters_converge_with_inertia_at_most_warning_count_baseline(on_every_folder):
    def compute_centroid_distances(points, labels):
        unique_labels, labels = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [
                points[labels == label].mean(axis=0)
                for label in range(len(unique_labels))
            ]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[np.arange(len(points)), labels], squared_distances.min(
            axis=1
        )

    def check(spark, folder):
        drives = group_rows(snapshot_rows(folder), "serial_number")
        result = {
            row.serial_number: row
            for row in drive_health_clusters(spark, folder).collect()
        }
        assert result.keys() == drives.keys()
        if not drives:
            return
        points = np.array(
            [
                log_feature_vector(rows, (5, 187, 188, 197, 198))
                for rows in drives.values()
            ]
        )
        _, warning_counts, failed, clusters = map(list, zip(*map(result.get, drives)))
        assert warning_counts == list((points > 0).sum(axis=1))
        assert failed == [failures(rows) > 0 for rows in drives.values()]
        assert set(clusters) == set(range(5))
        assigned_dist, nearest_dist = compute_centroid_distances(points, clusters)
        assert (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.99
        assert (
            assigned_dist.sum()
            <= compute_centroid_distances(points, np.minimum(warning_counts, 4))[
                0
            ].sum()
        )

    on_every_folder(check)


def test_two_distinct_points_produce_two_saved_clusters(spark, tmp_path):
    rows = [
        made_up.make_snapshot("2025-07-01", "A", smart_5_raw=1),
        made_up.make_snapshot("2025-07-01", "B", smart_5_raw=1, failure=1),
        made_up.make_snapshot("2025-07-01", "C", smart_5_raw=900),
    ]
    folder = made_up.write_data_folder(tmp_path / "data", drive_snapshots=rows)
    result = drive_health_clusters(spark, folder, str(tmp_path)).orderBy(
        "serial_number"
    )
    assert [row.cluster for row in result.collect()] in ([0, 0, 1], [1, 1, 0])
    saved = read_report_rows(tmp_path / "clusters")
    assert {(row["drives"], row["failed_share"]) for row in saved} == {
        ("2", "0.5"),
        ("1", "0.0"),
    }
