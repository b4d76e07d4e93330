"""Test confidence intervals, bootstrapping, shrinkage and site adjustment against their definitions."""

import math

import numpy as np
import pytest

from spindlewatch.plans.reliability.shrinkage import afr_shrunk_estimates
from spindlewatch.plans.reliability.site_adjustment import afr_adjusted_for_site
from spindlewatch.plans.reliability.uncertainty import (
    afr_confidence_intervals,
    afr_rank_stability,
)
from tests import made_up
from tests.by_hand import (
    failures,
    group_rows,
    ternary_search_argmax,
    compute_failure_stats,
    snapshot_rows,
)
from tests.comparison import assert_rows


def poisson_cdf(count: int, mean: float) -> float:
    return sum(
        math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
        for n in range(count + 1)
    )


def test_confidence_intervals_are_equal_tailed_at_95_percent(on_every_folder):
    def check(spark, folder):
        models = group_rows(snapshot_rows(folder), "model")
        result = afr_confidence_intervals(spark, folder).collect()
        expected = [
            (model, *compute_failure_stats(rows)) for model, rows in models.items()
        ]
        assert_rows([row[:4] for row in result], expected)
        for row in result:
            low, high = (
                bound * row.drive_days / 36500 for bound in (row.afr_low, row.afr_high)
            )
            assert poisson_cdf(row.failures, high) == pytest.approx(0.025)
            if row.failures:
                assert poisson_cdf(row.failures - 1, low) == pytest.approx(0.975)
            else:
                assert low == 0

    on_every_folder(check)


def test_site_adjustment_matches_iterative_proportional_fitting(on_every_folder):
    def refit(groups, key, other_effects):
        exposures = {
            name: sum(other_effects[row[key]] for row in rows)
            for name, rows in groups.items()
        }
        return {
            name: exposure and failures(groups[name]) / exposure
            for name, exposure in exposures.items()
        }

    def check(spark, folder):
        valid_rows = [
            row for row in snapshot_rows(folder) if row["model"] and row["datacenter"]
        ]
        models = group_rows(valid_rows, "model")
        sites = group_rows(valid_rows, "datacenter")
        factors = dict.fromkeys(sites, 1.0)
        for _ in range(25):
            rates = refit(models, "datacenter", factors)
            factors = refit(sites, "model", rates)
        scale = (
            sum(factors[row["datacenter"]] / len(valid_rows) for row in valid_rows)
            * 36500
        )
        expected = [
            (name, *compute_failure_stats(models[name]), rates[name] * scale)
            for name in models
        ]
        assert_rows(afr_adjusted_for_site(spark, folder), expected)

    on_every_folder(check)


def test_shrunk_rates_use_maximum_likelihood_prior(on_every_folder):
    def check(spark, folder):
        models = group_rows(snapshot_rows(folder), "model")
        totals = [
            (model, *compute_failure_stats(rows)) for model, rows in models.items()
        ]

        def log_likelihood(a, b):
            return sum(
                math.lgamma(a + failure_count)
                - math.lgamma(a)
                + a * math.log(b)
                - (a + failure_count) * math.log(b + drive_days)
                for _, drive_days, failure_count, _ in totals
            )

        def mle_rate(a):
            return math.exp(
                ternary_search_argmax(
                    lambda log_rate: log_likelihood(a, math.exp(log_rate)), -10, 25
                )
            )

        shape = ternary_search_argmax(
            lambda a: log_likelihood(a, mle_rate(a)), 0.01, 100
        )
        rate = mle_rate(shape)
        expected = [
            (*row, (row[2] + shape) / (row[1] + rate) * 36500) for row in totals
        ]
        assert_rows(afr_shrunk_estimates(spark, folder), expected, tolerance=1e-4)

    on_every_folder(check)


def test_shrunk_rate_is_zero_without_failures(spark, tmp_path):
    folder = made_up.write_data_folder(
        tmp_path, drive_snapshots=[made_up.make_snapshot("2025-07-01", "A")]
    )
    assert_rows(afr_shrunk_estimates(spark, folder), [("STA-1", 1, 0, 0.0, 0.0)])


def test_rank_stability_matches_drive_level_bootstrap(on_every_folder):
    def bootstrap_rates(rows, rng):
        drives = np.array(
            [
                compute_failure_stats(history)
                for history in group_rows(rows, "serial_number").values()
            ]
        )
        resample_totals = drives[
            rng.integers(len(drives), size=(4000, len(drives)))
        ].sum(axis=1)
        return resample_totals[:, 1] / resample_totals[:, 0]

    def check(spark, folder):
        valid_rows = [
            row
            for row in snapshot_rows(folder)
            if row["model"] and row["serial_number"]
        ]
        models = {
            model: rows
            for model, rows in group_rows(valid_rows, "model").items()
            if len(rows) >= len(valid_rows) / 200
        }
        result = {row.model: row for row in afr_rank_stability(spark, folder).collect()}
        assert result.keys() == models.keys()
        rng = np.random.default_rng(1)
        rates = np.array([bootstrap_rates(rows, rng) for rows in models.values()])
        for (model, rows), model_rates in zip(models.items(), rates, strict=True):
            probability = ((rates > model_rates).sum(axis=0) < 5).mean()
            assert result[model][1:4] == pytest.approx(compute_failure_stats(rows))
            assert result[model].worst_five_chance == pytest.approx(
                probability, abs=0.05
            )
        assert_rows(afr_rank_stability(spark, folder), result.values())

    on_every_folder(check)
